"""Row-level repairs: projections, filters, flags, fills and conditional corrections."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.text import replace_whole
from mercato.session import written


def project(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Column subset in the given order; all columns when ``cols`` is None."""
    return df.select(*(cols or df.columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def fix_misspelt_headers(df: DataFrame, wrong: str = "lenght", right: str = "length") -> DataFrame:
    """Rename every column whose name contains ``wrong``."""
    return rename_columns(df, {c: c.replace(wrong, right) for c in df.columns if wrong in c})


def filter_bounds(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Keep rows whose listed columns lie in their inclusive ``(lo, hi)`` range; nulls drop."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        cond = cond & F.col(c).between(lo, hi)
    return df.where(cond)


def filter_positive(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is > 0 (null drops)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def flag_missing_when(df: DataFrame, cond: Column, required: Sequence[str], flag: str) -> DataFrame:
    """True when ``cond`` holds and any ``required`` column is null; false otherwise,
    also when ``cond`` is null."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    return df.withColumn(flag, F.coalesce(cond & any_null, F.lit(False)))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls of each listed column by a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def column_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One row: the exact median (mean of the two middle values for an even count) of each column's
    non-null values; null for a column with none.

    The middle is selected, not sorted for. A quantile summary, which is never off by more than one
    ``accuracy``-th of the rows, gives two values with the middle between them. A second pass counts
    the rows below, and only the few distinct values in between are put in order."""
    near = [F.lit(0.5 - 3 / accuracy), F.lit(0.5 + 3 / accuracy)]
    bounds = df.agg(*[F.struct(F.count(c).alias("n"), F.percentile_approx(F.col(c).cast("double"), F.array(*near), accuracy).alias("near"))
                      .alias(f"__bounds{i}") for i, c in enumerate(cols)])

    def entry(i: int, c: str) -> Column:
        value, low, high = F.col(c).cast("double"), F.get(f"__bounds{i}.near", F.lit(0)), F.get(f"__bounds{i}.near", F.lit(1))
        return F.when(value <= high, F.struct(F.lit(i).alias("column"), F.col(f"__bounds{i}.n").alias("n"), F.when(value >= low, value).alias("value")))

    found = F.filter(F.array(*[entry(i, c) for i, c in enumerate(cols)]), lambda e: e.isNotNull())
    # One row of bounds; values below them are counted together, as null.
    counts = df.select(*cols).crossJoin(F.broadcast(bounds)).select(F.inline(found)).groupBy("column", "n", "value").agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("column").orderBy(F.col("value").asc_nulls_first()))
    ranked = counts.withColumn("upto", upto)

    def holds(rank: Column) -> Column:
        return ((rank > F.col("upto") - F.col("rows")) & (rank <= F.col("upto"))).cast("int")

    middle = F.col("value") * (holds(F.floor((F.col("n") + 1) / 2)) + holds(F.floor(F.col("n") / 2) + 1)) / 2
    return ranked.agg(*[F.sum(F.when(F.col("column") == i, middle)).alias(c) for i, c in enumerate(cols)])


def fill_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with its exact median over all rows of ``df``.

    The medians are one row, so broadcasting them is safe at any scale."""
    meds = column_medians(df, cols).select([F.col(c).alias(f"__median_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(meds))
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"__median_{c}")) for c in cols}) \
              .drop(*[f"__median_{c}" for c in cols])


def clean_spellings(df: DataFrame, col: str, cleaned: Callable[[str], Column], among: DataFrame | None = None) -> DataFrame:
    """Apply ``cleaned`` to each distinct value of ``col`` once, and put the results in its place.

    Meant for costly functions of columns with few spellings, such as names of places. The spellings
    are written as a table first, so the planner knows whether they are few enough to be broadcast.
    ``among`` may name a table that holds them all and is cheaper to read than ``df``."""
    spellings = written((df if among is None else among).select(F.col(col).alias("__spelling")).where("__spelling is not null").distinct()
                        .select("__spelling", cleaned("__spelling").alias("__cleaned")), "spellings")
    joined = df.join(spellings, F.col(col) == F.col("__spelling"), "left")
    return joined.withColumn(col, F.col("__cleaned")).drop("__spelling", "__cleaned")


def replace_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value replacement in one pass; other values are unchanged."""
    return df.withColumn(col, replace_whole(col, mapping))


def update_where(df: DataFrame, cond: Column, col: str, value: object) -> DataFrame:
    """Set ``col`` to ``value`` where ``cond`` is true (a null condition changes nothing)."""
    return df.withColumn(col, F.when(cond, F.lit(value)).otherwise(F.col(col)))


def correct_and_flag(df: DataFrame, cond: Column, col: str, value: object, flag: str) -> DataFrame:
    """Record ``cond`` on the **old** value as ``flag`` (null gives false), then set ``col``
    to ``value`` where it held."""
    return df.withColumns({
        flag: F.coalesce(cond, F.lit(False)),
        col: F.when(cond, F.lit(value)).otherwise(F.col(col)),
    })
