"""Order at scale: sorted tables, positions, and running figures that no single task computes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(df: DataFrame, order_col: str, value_col: str, out: str,
                       block_rows: int = 1_000_000) -> DataFrame:
    """Add ``out``: the maximum of ``value_col`` over all rows strictly before each row in
    ``order_col`` order (a ``(file, row)`` struct); nulls are ignored.

    A single window over the whole table would run in one task. Rows are instead cut into
    blocks of ``block_rows`` consecutive rows of a file: a running max inside each block
    (one task per block), plus the max of all earlier blocks, from a window over one row per
    block."""
    block = F.struct(F.col(f"{order_col}.file").alias("file"),
                     F.floor(F.col(f"{order_col}.row") / block_rows).alias("b"))
    rows = df.withColumn("__block", block)
    per_block = rows.groupBy("__block").agg(F.max(value_col).alias("__block_max"))
    earlier = per_block.select(
        F.col("__block").alias("__blk"),
        F.max("__block_max").over(Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__before_block"))
    inside = F.max(value_col).over(Window.partitionBy("__block").orderBy(order_col)
                                   .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("__inside", inside)
    joined = rows.join(earlier, rows["__block"] == earlier["__blk"], "left")
    return joined.withColumn(out, F.greatest("__inside", "__before_block")) \
        .drop("__block", "__blk", "__inside", "__before_block")


def sorted_nulls_last(by: Sequence[str], ascending: bool = True, then: Sequence[str] = ()) -> list[Column]:
    """Sort keys with nulls last in both directions; ties go by ``then``, ascending."""
    return [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c in by] + [F.col(c).asc_nulls_last() for c in then]


def sort_rows(df: DataFrame, order: Sequence[Column], parts: int | None = None) -> DataFrame:
    """The whole table in order, from its first partition to its last.

    Each task sorts one range of the keys. Written as Parquet, every file and row group then covers a
    narrow range, and a filter on the first key skips all others. ``parts`` is the number of ranges."""
    ranges = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    return ranges.sortWithinPartitions(*order)


def with_positions(table: DataFrame, name: str) -> DataFrame:
    """Add each row's position from 1 in a table read straight from files, by file name and row.

    Only one row a file is gathered: the number of rows in the files before it. That is
    sent to all tasks, so the table itself isn't shuffled."""
    rows = table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    counts = rows.groupBy("__file").agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("__file", F.coalesce(before, F.lit(0)).alias("__before"))
    return rows.join(F.broadcast(counts), "__file").select(*table.columns, (F.col("__before") + F.col("__row") + 1).alias(name))


def totals_before(events: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """For each ``key`` and ``time`` in ``events``, the sums of ``values`` over the key's strictly earlier events.

    Sums are taken within each day, and over the days before it. So a key with a large share of all
    events is spread over as many tasks as it has days."""
    moments = events.groupBy(key, time).agg(*[F.sum(v).alias(v) for v in values]).withColumn("__day", F.to_date(time))
    earlier = (Window.unboundedPreceding, -1)
    days = moments.groupBy(key, "__day").agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(key).orderBy("__day").rowsBetween(*earlier)
    days = days.select(key, "__day", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"__{v}") for v in values])
    within = Window.partitionBy(key, "__day").orderBy(time).rowsBetween(*earlier)
    moments = moments.select(key, time, "__day", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(v) for v in values])
    return moments.join(days, [key, "__day"]).select(key, time, *[(F.col(v) + F.col(f"__{v}")).alias(v) for v in values])
