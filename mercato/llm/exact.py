"""Find exact copies of texts with two passes over a Bloom filter.

The first pass sets each text's digest as a few bits of a filter and keeps the bits that were
set more than once. In the second pass a text whose bits aren't all among them is unique for
certain: its row goes straight to the result. Only rows that may repeat are shuffled and
grouped, so a false hit costs some work and never a wrong result.

The first pass moves bit numbers with their counts, and texts themselves are never moved. The filter has about 24 bits a row up to a bound; beyond
it, the filter fills up and more digests are grouped, with the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import written
from mercato.sources import read_table

BLANKS = " \t\n\x0b\x0c\r"
PROBES = 3
#: One bitmap holds 32,768 bits; the whole filter has 32 MB at most.
BITMAP_BITS, MAX_BITMAPS = 32768, 8192


def normalized(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit("")), BLANKS, F.coalesce(text, F.lit("")))


def _places(digest: str, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(k)), F.lit(bits)) for k in range(PROBES)]


def possibly_repeated(rows: DataFrame, digest: str, count: int) -> Column:
    """Whether a digest may occur more than once in ``rows``, by a filter of all their digests."""
    bitmaps = min(MAX_BITMAPS, max(1, -(-24 * count // BITMAP_BITS)))
    bits = bitmaps * BITMAP_BITS
    twice = (rows.select(F.explode(F.array(*_places(digest, bits))).alias("place"))
             .groupBy("place").agg(F.count("*").alias("n")).where("n > 1"))
    # bitmap_bucket_number counts from 1 and starts a bucket one place late, hence the division.
    maps = (twice.groupBy((F.col("place") / BITMAP_BITS).cast("int").alias("part"))
            .agg(F.bitmap_construct_agg((F.col("place") % BITMAP_BITS)).alias("bits")))
    filled = maps.agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias("m")).select(
        F.transform(F.sequence(F.lit(0), F.lit(bitmaps - 1)), lambda p: F.element_at("m", p)))
    bitmap = written(filled.toDF("bits"), "filter").scalar()

    def is_set(place: Column) -> Column:
        within = (place % BITMAP_BITS).cast("int")
        byte = F.conv(F.hex(F.substring(F.get(bitmap, (place / BITMAP_BITS).cast("int")), (within / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.coalesce(F.getbit(byte.cast("int"), within % 8) == 1, F.lit(False))

    return reduce(Column.__and__, map(is_set, _places(digest, bits)))


def exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the copy that stays: the one with the
    most characters, then the smallest id), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are the same without ASCII white space; null counts as empty, and
    all empty texts are copies of each other. Rows that repeat an id count each, and those
    with the id that stays are all marked kept. A row without an id stays only if no copy has
    one. Other columns are left out."""
    digests = written(docs.select(
        F.col(id).alias("id"), F.sha2(normalized(F.col(text)), 256).alias("digest"),
        F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("length")), "digests")
    flagged = digests.withColumn("repeats", possibly_repeated(digests, "digest", digests.count()))
    first = F.struct(F.col("id").isNull().alias("missing"), (-F.col("length")).alias("length"), "id")
    groups = written(flagged.where("repeats").groupBy("digest").agg(
        F.min(first).alias("first"), F.count("*").alias("group_size")).where("group_size > 1")
        .select("digest", F.col("first.id").alias("keep_id"), "group_size"), "copies")
    alone = flagged.where("not repeats").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    grouped = flagged.where("repeats").join(groups, "digest", "left").select(
        "id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), "digest")
    return alone.union(grouped).select(
        F.col("id").alias(id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(read_table(spark, folder, "documents"))
