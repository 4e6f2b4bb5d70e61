"""Mix sources of text to target weights by Sainte-Laguë apportionment.

The mix is made of equal blocks of words. Each source's documents, in a seeded order, form one
stream that is cut into blocks. Every block of the mix is a seat, and seats go to the sources
with the highest quotients ``target / (2 * seats held + 1)``. The method never takes a seat back
when more are given out, so the seats of the first shard, of the first two shards and so on give
whole quotas for each shard which add up to the quotas of the mix.

A source that gets more seats than it has blocks repeats them, each equally often but for one.
Which blocks come first is drawn by a seeded permutation of their numbers, computed for each
block alone, so no source is ever sorted or gathered. Texts are read once, for their word counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import written
from mercato.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Rows whose place in their source's stream is found by one task.
STRETCH_ROWS = 10_000
#: Two primes below 2**24; one of them shares no factor with a number of blocks.
STEPS = (16777213, 16777199)


def capped_targets(sources: DataFrame, most: int) -> Column:
    """``target`` of each source: its share by ``weight`` of all words, but no more than ``most`` times
    its own ``source_size``; what is over goes to the other sources by weight.

    ``level`` is the number of words for each unit of weight. Sources are filled up in the order
    in which they reach their limit, so the level sought is the highest one met on the way."""
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    waiting = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) - filled) / waiting
    levels = sources.withColumn("level", level)
    return levels.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("level").over(Window.partitionBy()))).drop("level")


def apportion(sources: DataFrame, shards: int, block: int, most: int) -> DataFrame:
    """``source`` and ``quotas``: its seats in the first shard, in the first two, and so on.

    Every source first gets the seats that are certain: dividing the targets by slightly more than
    the size of a block can't give out too many. Only the few seats left, fewer than there are
    sources, are ranked by their quotients."""
    everyone = Window.partitionBy("shard")
    seats = F.round(F.sum("target").over(everyone) / block * F.col("shard") / shards)
    voters = sources.where("target > 0").select(
        "source", "target", (most * F.ceil(F.col("source_size") / block)).alias("limit"),
        F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("shard"))
    voters = voters.select("*", seats.alias("seats"), F.count("*").over(everyone).alias("n"),
                           (F.col("target") / F.sum("target").over(everyone)).alias("share"))
    certain = F.floor(F.greatest(F.col("seats") - F.col("n") / 2, F.lit(0)) * F.col("share") + F.lit(0.5))
    voters = voters.withColumn("certain", F.when(F.col("seats") > F.col("n") / 2, certain).otherwise(0))
    voters = voters.withColumn("left", F.col("seats") - F.sum("certain").over(everyone))
    further = F.ceil((F.col("left") + 2 * F.col("n")) * F.col("share")) + 2
    bids = voters.select("*", F.explode(F.sequence(F.lit(0).cast("long"), further)).alias("further")).withColumn(
        "held", F.col("certain") + F.col("further") - 1)
    # The bid for seat ``held`` + 1; the first row of each source only keeps it in the result.
    quotient = F.when((F.col("further") > 0) & (F.col("held") < F.col("limit")), F.col("target") / (2 * F.col("held") + 1))
    ranked = bids.withColumn("place", F.row_number().over(everyone.orderBy(quotient.desc_nulls_last(), F.col("source").asc_nulls_last())))
    won = F.count_if(quotient.isNotNull() & (F.col("place") <= F.col("left")))
    totals = ranked.groupBy("source", "shard").agg((F.first("certain") + won).cast("long").alias("quota"))
    return totals.groupBy("source").agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "quota"))), lambda q: q.quota).alias("quotas"))


def _in_stream(sized: DataFrame) -> DataFrame:
    """``sized`` with ``start``: the words of the same source before the row, in a seeded order.

    Rows are dealt to stretches by their hash; only each stretch's total is summed along a source."""
    stretches = sized.count() // STRETCH_ROWS + 1
    rows = sized.withColumn("stretch", F.pmod("drawn", F.lit(stretches)))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("stretch").alias("at"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "stretch").orderBy("drawn", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return rows.join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at"))).select(
        *sized.columns, (F.col("before") + F.col("within")).alias("start"))


def mix_sources(docs: DataFrame, weight: Column, id: str = "doc_id", source: str = "source", text: str = "text",
                shards: int = 16, block: int = 512, most: int = 3, seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``source``, ``size`` (its words), ``source_size``, ``target`` (both
    of its source) and ``parts``, what the mix takes of it: an array of ``shard``, ``first`` (word, from
    0) and ``words``, with one entry for each time that a block is used.

    ``weight`` is an expression over a table of ``source`` and ``source_size``; it must be positive. A
    source is repeated ``most`` times at most. Rows without a source form one. Documents without
    words (null texts too) have size 0 and no parts. Repeated ids are documents of their own. An
    empty table gives an empty mix. Other columns are left out."""
    if min(shards, block, most) < 1:
        raise ValueError("shards, block and most must be at least 1")
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), words.alias("size"),
                                F.xxhash64(F.lit(seed), F.col(id)).alias("drawn")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written(capped_targets(totals.withColumn("weight", weight.cast("double")), most), "targets")
    plan = sources.join(apportion(sources, shards, block, most).withColumnRenamed("source", "to"),
                        F.col("source").eqNullSafe(F.col("to")), "left").select(
        F.col("source").alias("of"), "source_size", "target", F.coalesce("quotas", F.array().cast("array<bigint>")).alias("quotas"),
        F.ceil(F.col("source_size") / block).alias("blocks"))
    rows = _in_stream(sized).join(written(plan, "quotas"), F.col("source").eqNullSafe(F.col("of")))

    low, high, blocks = F.col("start"), F.col("start") + F.col("size"), F.col("blocks")
    step = F.when(blocks % STEPS[0] != 0, STEPS[0]).otherwise(STEPS[1])

    def uses(number: Column) -> Column:
        first = F.greatest(number * block, low)
        turn = F.pmod(number * step + F.pmod(F.xxhash64(F.lit(seed), "source"), blocks), blocks)  # its place in each round
        rounds = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda r: turn + r * blocks),
                          lambda seat: seat < F.element_at("quotas", -1))
        return F.transform(rounds, lambda seat: F.struct(
            F.size(F.filter("quotas", lambda q: q <= seat)).alias("shard"), (first - low).alias("first"),
            (F.least((number + 1) * block, high) - first).alias("words")))

    numbers = F.sequence(F.floor(low / block), F.floor((high - 1) / block))
    parts = F.when((F.col("size") > 0) & (F.size("quotas") > 0), F.flatten(F.transform(numbers, uses)))
    return rows.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target",
                       F.coalesce(parts, F.array().cast("array<struct<shard:int,first:bigint,words:bigint>>")).alias("parts"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes. In the order of their names, the
    sources weigh 1, 2, 3, 1, and so on. Blocks are short, so that small sources meet their targets too."""
    weight = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    mixed = mix_sources(read_table(spark, folder, "documents"), (weight - 1) % 3 + 1, block=16)
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda sum, part: sum + part.words)
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
