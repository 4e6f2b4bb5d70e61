"""Joins, aggregates, latest-row picks and ranks.

Operators here avoid windows over natural keys: a window puts every row of a key in one
task, so a key holding a large share of the rows would stall the stage. Aggregates with
map-side partial aggregation, joined back to the rows, spread such keys instead, and AQE can
split a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def left_join(df: DataFrame, right: DataFrame, on: str | Sequence[str],
              cols: Sequence[str] | None = None) -> DataFrame:
    """Left outer equi-join adding ``cols`` of ``right``; unmatched rows keep nulls.

    The planner broadcasts ``right`` only when its measured size is under the broadcast
    threshold, and shuffles both sides otherwise."""
    keys = [on] if isinstance(on, str) else list(on)
    if cols is not None:
        right = right.select(*keys, *[c for c in cols if c not in keys])
    return df.join(right, keys, "left")


def left_join_keys(df: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left outer join on differently named keys, keeping **both** key columns."""
    return df.join(right, df[left_on] == right[right_on], "left")


def lookup_with_fallback(df: DataFrame, mapping: DataFrame, on: str, value: str, out: str) -> DataFrame:
    """Translate ``on`` through ``mapping`` into ``out``; a miss keeps the source value."""
    m = mapping.select(F.col(on).alias("__lookup_key"), F.col(value).alias("__lookup_value"))
    joined = df.join(m, df[on] == m["__lookup_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__lookup_value"), F.col(on))) \
                 .drop("__lookup_key", "__lookup_value")


def find_orphans(df: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or matches no parent row (anti join)."""
    pk = parent.select(F.col(parent_key or key).alias("__parent_key")).distinct()
    return df.join(pk, df[key] == pk["__parent_key"], "left_anti")


def join_audit(df: DataFrame, right: DataFrame, on: str, name: str) -> DataFrame:
    """One row: rows before and after a left join on ``on``, and rows left unmatched
    (a null key included). A key that ``right`` repeats makes ``rows_after`` the larger."""
    marker = right.select(F.col(on).alias("__audit_key"), F.lit(True).alias("__matched"))
    joined = df.select(on).join(marker, F.col(on) == F.col("__audit_key"), "left")
    before = df.agg(F.count(F.lit(1)).alias("rows_before"))
    after = joined.agg(F.count(F.lit(1)).alias("rows_after"),
                       F.count_if(F.col("__matched").isNull()).alias("unmatched"))
    return before.crossJoin(after).select(F.lit(name).alias("lookup"), "rows_before", "rows_after", "unmatched")


def drop_exact_duplicates(df: DataFrame, order_col: str | None = None) -> DataFrame:
    """Drop exact copies over every column but ``order_col`` (nulls compare equal); a kept
    row takes the smallest ``order_col`` of its copies, i.e. its first copy's position."""
    if order_col is None:
        return df.distinct()
    data = [c for c in df.columns if c != order_col]
    return df.groupBy(*data).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def group_first(keys: Sequence[str], cols: Sequence[str], order_col: str) -> list[Column]:
    """Aggregates: per column, the first **non-null** value in ``order_col`` order."""
    return [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in cols]


def group_concat_distinct(col: str, sep: str = ", ") -> Column:
    """Aggregate: distinct non-null values sorted by code point, joined with ``sep``;
    null for a group without values."""
    s = F.array_sort(F.collect_set(F.col(col)))
    return F.when(F.size(s) > 0, F.array_join(s, sep))


def count_rows_per_key(df: DataFrame, keys: Sequence[str], name: str = "__rows") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def flag_repeated_keys(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Mark **every** row whose key occurs on two or more rows (nulls compare equal).

    Counts are partially aggregated before the shuffle and joined back, so a hot key is
    counted on many tasks instead of gathered into one."""
    keys = list(keys)
    counts = count_rows_per_key(df, keys).where(F.col("__rows") > 1) \
        .select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], F.lit(True).alias("__repeated"))
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"__key{i}"))
        cond = c if cond is None else cond & c
    out = df.join(counts, cond, "left")
    return out.select(*[F.col(c) for c in df.columns],
                      F.coalesce(F.col("__repeated"), F.lit(False)).alias(flag))


def _sort_key(orders: Sequence[tuple[str, bool]]) -> Column:
    """Struct whose maximum is the preferred row. Each item is (column, nulls_preferred):
    the largest value wins, and with nulls_preferred a null beats any value. Otherwise nulls
    lose, as they sort first."""
    fields = []
    for i, (c, nulls_win) in enumerate(orders):
        if nulls_win:
            fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def keep_latest(df: DataFrame, keys: Sequence[str], orders: Sequence[tuple[str, bool]]) -> DataFrame:
    """One row per key: the row with the greatest ``orders`` key ("latest wins").

    ``orders`` lists (column, nulls_preferred) from most to least significant; each column
    prefers its largest value, and with nulls_preferred a null beats any value. Remaining
    columns break any tie left, so the winner never depends on partitioning.

    Runs as a maximum over whole rows, which hold each column once: map-side partial aggregation
    keeps one candidate per key and partition, so no task ever holds all rows of a key."""
    keys = list(keys)
    ordered = [c for c, _ in orders]
    fields = list(orders) + [(c, False) for c in df.columns if c not in keys and c not in ordered]
    picked = df.groupBy(*keys).agg(F.max(_sort_key(fields)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.v{i}").alias(c) for i, (c, _) in enumerate(fields)]).select(*df.columns)


def trim_edge_periods(df: DataFrame, period: str, head: int = 1, tail: int = 2) -> DataFrame:
    """Drop the first ``head`` and last ``tail`` rows in ``period`` order.

    Meant for already aggregated series (one row per month), so the global window over a
    few hundred rows is cheap."""
    w = Window.orderBy(F.col(period))
    n = Window.partitionBy()
    ranked = df.withColumn("__pos", F.row_number().over(w)).withColumn("__n", F.count(F.lit(1)).over(n))
    return ranked.where((F.col("__pos") > head) & (F.col("__pos") <= F.col("__n") - tail)) \
                 .drop("__pos", "__n")


def top_k(df: DataFrame, by: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``by`` order; with ``rank_col``, numbered 1..k.

    ``orderBy(..).limit(k)`` plans as ``TakeOrderedAndProject``: each partition keeps its
    own top k, so only k rows per partition move."""
    top = df.orderBy(*by).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(*by)
    return top.withColumn(rank_col, F.row_number().over(w)).select(rank_col, *df.columns)


def top_k_per_group(df: DataFrame, group: Sequence[str], by: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``by`` order, numbered 1..k.

    ``row_number() <= k`` plans as a ``WindowGroupLimit`` before and after the shuffle, so
    each task forwards at most k rows per group."""
    w = Window.partitionBy(*group).orderBy(*by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
