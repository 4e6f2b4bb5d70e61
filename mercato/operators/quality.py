"""Data-quality rules and suites.

A rule yields a violation count; a suite runs all its rules without stopping and reports
``check, violations, status``. Any number of suites run as one job: each table is scanned once,
and each row gives an entry for every rule that it matters to. Entries are counted by rule and
key before and after a single shuffle, so uniqueness, foreign keys and row counts of all tables
share it, and rules without a key shrink to one entry a task.

Keys are compared by 128 bits of hash. Among 10**12 different keys, the chance that any two share
them is below one in 10**14.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from mercato.functions.text import normalize_text


@dataclass(frozen=True)
class Check:
    """One rule. ``violations`` is computed from the schema alone; otherwise ``entries`` gives tables with
    a condition for the rows that count, their key (or None), and whether they count as the checked
    table's (``own``) or the other's. ``total`` makes the violations of the rule from, for each key, the
    number of own and other rows."""

    name: str
    violations: Callable[[DataFrame], int] | None = None
    entries: Callable[[DataFrame], Iterator[tuple[DataFrame, Column, Column | None, bool]]] | None = None
    total: str = "rows"


def _totals() -> dict[str, Column]:
    """Violations of a rule, as aggregates over its keys."""
    own, other = F.col("own"), F.col("other")
    return {"rows": F.sum(own), "copies": F.sum(own - 1), "orphans": F.sum(F.when(other == 0, own).otherwise(0)),
            "difference": F.abs(F.sum(own) - F.sum(other))}


def _key(columns: Sequence[Column]) -> Column:
    """Equal for equal values, nulls included, and else different."""
    parts = [part for c in columns for part in (c.isNull(), c)]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))


def _rows(name: str, violated: Callable[[DataFrame], Column]) -> Check:
    """A rule that each row keeps or breaks; a null condition keeps it."""
    return Check(name, entries=lambda df: iter([(df, F.coalesce(violated(df), F.lit(False)), None, True)]))


def check_not_null(name: str, cols: Sequence[str] | None = None) -> Check:
    def cond(df: DataFrame) -> Column:
        any_null = F.lit(False)
        for c in cols or df.columns:
            any_null = any_null | F.col(c).isNull()
        return any_null
    return _rows(name, cond)


def check_no_duplicate_rows(name: str) -> Check:
    return check_unique(name, None)


def check_unique(name: str, keys: Sequence[str] | None) -> Check:
    """Violations: rows beyond the first of each key (all columns when None); two nulls are equal."""
    return Check(name, entries=lambda df: iter([(df, F.lit(True), _key([F.col(c) for c in keys or df.columns]), True)]), total="copies")


def check_has_column(name: str, col: str) -> Check:
    return Check(name, violations=lambda df: 0 if col in df.columns else 1)


def check_lacks_substring(name: str, substring: str) -> Check:
    return Check(name, violations=lambda df: sum(substring in c for c in df.columns))


def check_is_timestamp(name: str, col: str) -> Check:
    def count(df: DataFrame) -> int:
        ok = col in df.columns and isinstance(df.schema[col].dataType, (TimestampType, TimestampNTZType))
        return 0 if ok else 1
    return Check(name, violations=count)


def check_length(name: str, col: str, n: int) -> Check:
    return _rows(name, lambda df: ~F.length(F.col(col)).eqNullSafe(F.lit(n)))


def check_range(name: str, cols: Sequence[str], lo: float | None = None, hi: float | None = None,
                lo_strict: bool = False, allow_null: bool = False) -> Check:
    """Violation when any column is out of range; null fails unless ``allow_null``."""
    def cond(df: DataFrame) -> Column:
        bad = F.lit(False)
        for c in cols:
            ok = F.lit(True)
            if lo is not None:
                ok = ok & ((F.col(c) > lo) if lo_strict else (F.col(c) >= lo))
            if hi is not None:
                ok = ok & (F.col(c) <= hi)
            bad = bad | ~F.coalesce(ok, F.lit(allow_null))
        return bad
    return _rows(name, cond)


def check_forbidden_values(name: str, col: str, values: Sequence[str]) -> Check:
    return _rows(name, lambda df: F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def check_forbidden_combination(name: str, cond: Column) -> Check:
    return _rows(name, lambda df: F.coalesce(cond, F.lit(False)))


def check_normalized(name: str, col: str) -> Check:
    return _rows(name, lambda df: ~F.coalesce(F.col(col) == normalize_text(col), F.lit(False)))


def check_time_order(name: str, earlier: str, later: str) -> Check:
    return _rows(name, lambda df: F.coalesce(F.col(later) < F.col(earlier), F.lit(False)))


def check_row_count(name: str, other: DataFrame) -> Check:
    """Violations: by how many rows the table differs from ``other``."""
    return Check(name, entries=lambda df: iter([(df, F.lit(True), None, True), (other, F.lit(True), None, False)]), total="difference")


def check_foreign_key(name: str, key: str, parent: DataFrame, parent_key: str | None = None) -> Check:
    """Violations: rows whose key is null or matches no parent row."""
    def entries(df: DataFrame) -> Iterator[tuple[DataFrame, Column, Column | None, bool]]:
        yield df, F.lit(True), _key([F.col(key).cast("string")]), True
        yield parent, F.col(parent_key or key).isNotNull(), _key([F.col(parent_key or key).cast("string")]), False
    return Check(name, entries=entries, total="orphans")


@dataclass
class Suite:
    """Rules over one table, run together."""

    checks: list[Check] = field(default_factory=list)

    def run(self, df: DataFrame) -> DataFrame:
        """One row per rule in declaration order: ``check, violations, status``."""
        return run_suites([("", df, self)]).drop("table_name")


def run_suites(suites: Sequence[tuple[str, DataFrame, Suite]]) -> DataFrame:
    """Run all rules of all suites, each over its table, in one job: ``table_name, check, violations,
    status``, numbered in order by ``__pos``. Pass the same DataFrame object wherever a table recurs, and
    it is scanned once."""
    rules, scans = [], {}
    for table_name, df, suite in suites:
        for check in suite.checks:
            at = len(rules)
            fixed = check.violations(df) if check.violations else None
            rules.append({"pos": at, "table_name": table_name, "check": check.name, "total": check.total, "fixed": fixed})
            for table, counts, key, own in check.entries(df) if check.entries else ():
                entry = F.struct(F.lit(at).alias("rule"), (key if key is not None else F.lit(None).cast("struct<a:bigint,b:bigint>")).alias("key"),
                                 F.lit(int(own)).alias("own"), F.lit(int(not own)).alias("other"))
                scans.setdefault(id(table), (table, []))[1].append(F.when(counts, entry))
    kind = "array<struct<pos:int,table_name:string,check:string,total:string,fixed:bigint>>"
    listed = suites[0][1].sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rules)), kind)))
    violations = F.coalesce("fixed", F.lit(0)).cast("bigint")
    if scans:
        entries = reduce(DataFrame.union, [table.select(F.explode(F.filter(F.array(*found), lambda e: e.isNotNull())).alias("e")).select("e.*")
                                           for table, found in scans.values()])
        keys = entries.groupBy("rule", "key").agg(F.sum("own").alias("own"), F.sum("other").alias("other"))
        totals = _totals()
        counted = keys.groupBy("rule").agg(*[c.alias(f"_{name}") for name, c in totals.items()])
        listed = listed.join(counted, F.col("pos") == F.col("rule"), "left")
        found = F.coalesce(*[F.when(F.col("total") == name, F.col(f"_{name}")) for name in totals])
        violations = F.coalesce("fixed", found, F.lit(0)).cast("bigint")
    return listed.select(F.col("pos").alias("__pos"), "table_name", "check", violations.alias("violations"), status(violations).alias("status"))


def status(violations: Column) -> Column:
    return F.when(violations == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def finish(report: DataFrame) -> DataFrame:
    """Drop the ordering column of a suite result."""
    return report.orderBy("__pos").drop("__pos")


def summarize(report: DataFrame) -> DataFrame:
    """Totals of a report: ``checks, passed, failed``."""
    return report.agg(F.count(F.lit(1)).alias("checks"),
                      F.count_if(F.col("status") == "PASS").alias("passed"),
                      F.count_if(F.col("status") == "FAIL").alias("failed"))
