"""Table profiles computed on the cluster and returned as small DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import is_lowercase


def _unpivot_one_row(row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row DataFrame with columns ``names`` into one row per column."""
    items = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).cast("bigint").alias(value_col))
                      for n in names])
    return row.select(F.inline(items))


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and, per column, type, null and non-null counts, from one pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + \
           [F.count_if(F.col(c).isNull()).alias(f"__nulls_{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                               F.col(f"__nulls_{i}").alias("nulls")) for i, c in enumerate(cols)])
    return row.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("rows"),
                      F.inline(items)) \
              .select("table_name", "column_name", "data_type", "rows", "nulls",
                      (F.col("rows") - F.col("nulls")).alias("non_nulls"))


def surplus_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row, ``surplus``: rows minus distinct values of ``cols`` (all columns when None),
    two nulls counting as equal.

    A grouped count with map-side combine, so repeated values collapse before the shuffle."""
    cols = list(cols or df.columns)
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("surplus"))


def profile_cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column, one row per column."""
    cols = list(cols or df.columns)
    row = df.agg(*[F.count_distinct(F.col(c)).alias(f"__d{i}") for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").cast("bigint").alias("distinct_values"))
                      for i, c in enumerate(cols)])
    return row.select(F.inline(items))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Each distinct value (null included) with its row count."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def length_histogram(df: DataFrame, col: str, name: str = "length") -> DataFrame:
    """Rows per character length of ``col``; nulls left out."""
    return df.where(F.col(col).isNotNull()).groupBy(F.length(F.col(col)).alias(name)) \
             .agg(F.count(F.lit(1)).alias("rows"))


def all_lowercase(df: DataFrame, col: str) -> DataFrame:
    """One row: whether every non-null value is lower case (Python ``islower``: at least one
    cased letter, none upper or title case), and how many rows fail. Empty input gives true."""
    c = F.col(col)
    bad = F.count_if(c.isNotNull() & ~F.coalesce(is_lowercase(c), F.lit(False)))
    return df.agg(bad.alias("non_lowercase_rows")) \
             .select((F.col("non_lowercase_rows") == 0).alias("all_lowercase"), "non_lowercase_rows")


def count_anomalies(df: DataFrame, conditions: Mapping[str, Column], name_col: str = "anomaly") -> DataFrame:
    """Rows meeting each condition (a null condition counts as no), one pass, one row each."""
    row = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__a{i}")
                   for i, cond in enumerate(conditions.values())])
    items = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(f"__a{i}").cast("bigint").alias("rows"))
                      for i, n in enumerate(conditions)])
    return row.select(F.inline(items))
