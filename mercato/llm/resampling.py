"""Draw the documents that look most like a target collection (importance resampling).

Each run of words counts into one of a fixed number of buckets. A bucket's gain says how much
more frequent it is in the target than in the corpus, and a document's weight is the sum of the
gains of its runs: one look-up in an array for each. Adding Gumbel noise to the weights and
taking the highest scores draws without replacement, in proportion to the weights' exponentials.

The scores are ranked by parallel sorting with regular sampling. Every task sorts its own run of
rows and gives a regular sample of it; splitters taken from all samples cut the runs into
segments of about equal size; the segments are exchanged, each is sorted by one task, and the
number of rows in the segments before it turns places into exact ranks. Only segments that hold
drawn documents move.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.words import LETTERS, Words, documents, map_texts
from mercato.session import written
from mercato.sources import read_table

#: Segments hold about this many rows, unless there would be too many of them. Splitters come
#: from SAMPLES rows for each segment, so their number is bounded too.
SEGMENT_ROWS, MOST_SEGMENTS, SAMPLES = 100_000, 4096, 16
#: Longer words are rare; the rest of them is handled one by one.
COMMON_LENGTH = 48

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_steps() -> np.ndarray:
    """What each byte does to a CRC-32 (reflected polynomial 0xEDB88320)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1).astype(np.uint32)
    return steps


_STEPS = _crc_steps()


def _extend(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each text in ``sums`` with ``data[start:end]`` added, for all of them at once."""
    order = np.argsort(starts - ends, kind="stable")  # longest first
    starts, lengths = starts[order], (ends - starts)[order]
    crc = ~sums[order]
    for at in range(min(COMMON_LENGTH, int(lengths[0])) if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -at))  # so many are longer than ``at``
        crc[:n] = _STEPS[(crc[:n] ^ data[starts[:n] + at]) & np.uint32(255)] ^ (crc[:n] >> np.uint32(8))
    crc = ~crc
    for i in range(int(np.searchsorted(-lengths, -COMMON_LENGTH))):
        crc[i] = zlib.crc32(data[starts[i] + COMMON_LENGTH:starts[i] + lengths[i]].tobytes(), int(crc[i]))
    out = np.empty_like(crc)
    out[order] = crc
    return out


def feature_buckets(words: Words, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: the index of each run's first word, and the run's bucket."""
    data = _LOWER[words.data]
    blank = np.frombuffer(b" ", np.uint8)
    first = np.arange(len(words.starts))
    sums = np.zeros(len(first), np.uint32)
    for n in range(1, longest + 1):
        if n > 1:
            kept = words.room[first] >= n
            first, sums = first[kept], sums[kept]
            sums = _extend(sums, blank, np.zeros(len(first), np.int64), np.ones(len(first), np.int64))
        last = first + n - 1
        sums = _extend(sums, data, words.starts[last], words.ends[last])
        yield first, sums % np.uint32(buckets)


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words fall into each bucket. Each task returns its own counts, a row for a
    bucket, so that no more than ``buckets`` numbers reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for _, words in documents(batches, text, LETTERS):
            for _, found in feature_buckets(words, longest, buckets):
                totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in map_texts(texts.select(text), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down.
    One is added to every count, so that buckets missing on either side have a gain too."""
    size = len(corpus)
    likelier = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def weigh(docs: DataFrame, text: str, gains: np.ndarray, longest: int) -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``n_features`` and ``weight``, the sum of the gains."""
    others = [f for f in docs.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in documents(batches, text, LETTERS):
            features, weight = np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
            for first, found in feature_buckets(words, longest, len(gains)):
                ends = np.searchsorted(first, words.first)
                sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(gains[found])])
                features += np.diff(ends)
                weight += np.diff(sums[ends])
            yield pa.RecordBatch.from_arrays([rows.column(f.name) for f in others] + [
                pa.array(words.counts.astype(np.int64)), pa.array(features), pa.array(weight)],
                [f.name for f in others] + ["n_words", "n_features", "weight"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in others]
    return map_texts(docs.select(*[f.name for f in others], text), run, ", ".join(kinds + ["n_words long", "n_features long", "weight long"]))


def gumbel_noise(id: Column, seed: int) -> Column:
    """1000 times a Gumbel variate, rounded down, that depends on the seed and the id alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def rank_highest(rows: DataFrame, by: str, id: str, share: float) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, ... for the given share of them with the highest ``by`` (ties: the
    smallest ``id``, nulls first), else null. The share is rounded down to whole rows."""
    key = F.struct((-F.col(by)).alias("by"), F.col(id).alias("id"))
    run = rows.withColumn("_key", key).sortWithinPartitions("_key")
    runs = written(run.withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "runs")
    count = runs.count()
    drawn = int(count * Fraction(str(share)))
    segments = min(MOST_SEGMENTS, count // SEGMENT_ROWS + 1)
    step = max(1, count // (segments * SAMPLES))
    samples = runs.where(F.col("_at") % step == step // 2).select("_key")
    every = Window.orderBy("_key")
    regular = samples.select("_key", F.row_number().over(every).alias("n"), F.count("*").over(Window.partitionBy()).alias("all"))
    cuts = regular.where(F.floor(F.col("n") * segments / F.col("all")) > F.floor((F.col("n") - 1) * segments / F.col("all")))
    splitters = written(cuts.where("n < all").agg(F.array_sort(F.collect_list("_key")).alias("splitters")), "splitters").scalar()

    # Binary search: how many splitters are at or below the row's key.
    strides = F.array(*[F.lit(1 << i) for i in reversed(range(segments.bit_length()))])
    segment = F.aggregate(strides, F.lit(0), lambda low, stride: F.when(
        F.coalesce(F.get("_splitters", low + stride - 1) <= F.col("_key"), F.lit(False)), low + stride).otherwise(low))
    exchanged = runs.withColumn("_splitters", splitters).withColumn("_segment", segment).drop("_splitters")
    sizes = {r["_segment"]: r["count"] for r in exchanged.groupBy("_segment").count().collect()}  # MOST_SEGMENTS rows at most
    before = [sum(n for s, n in sizes.items() if s < i) for i in range(segments)]
    offset = F.get(F.array(*map(F.lit, before)), F.col("_segment")).cast("long")
    place = offset + F.row_number().over(Window.partitionBy("_segment").orderBy("_key"))
    needed = exchanged.where(offset < drawn).select(*rows.columns, place.alias("rank"))
    rest = exchanged.where(offset >= drawn).select(*rows.columns, F.lit(None).cast("long").alias("rank"))
    return needed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).union(rest)


def resample(docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", share: float = 0.1,
             least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_features``, ``weight``, ``score`` and ``rank``, which is set for
    those drawn: the given share of all documents with at least ``least_words`` words.

    ``target`` has texts like those wanted, in a column of the same name. Words are runs of ASCII
    letters and digits and of all other characters beyond ASCII, in lower case. Null and empty
    texts have no features and weight 0. Rows that repeat an id get the same noise and are ranked
    each. Without target texts, all words that the corpus has count against a document in
    proportion to their frequency. An empty table gives an empty result. Other columns are left out."""
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    weighed = weigh(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", gains, longest)
    scored = written(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scores")
    ranked = rank_highest(scored.where(F.col("n_words") >= least_words), "score", "id", share)
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.union(short).select(F.col("id").alias(id), "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, by single words, and the ranks of the tenth drawn."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), longest=1, seed=2024)
