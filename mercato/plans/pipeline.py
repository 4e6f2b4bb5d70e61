"""The end-to-end refresh: raw -> silver -> gold -> checks -> warehouse.

The lake records every table that it has completed, with the state of the raw files behind it. A
run stopped partway (lost driver, cancelled job, ``stop_after``) goes on when :func:`run_medallion` is
called with a lake of the same folder and run id: complete tables stay, the rest are built, and
the tables end up as one uninterrupted run would leave them. New raw rows are picked up likewise.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans import checks as C
from mercato.plans.lake import TABLES, Lake
from mercato.plans.publish import load_warehouse
from mercato.schemas import GOLD_TABLES, SILVER_TABLES


class StoppedEarly(RuntimeError):
    """Raised when a run stops at ``stop_after``."""


def run_medallion(lake: Lake, warehouse=None, refuse_on_failure: bool = False, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) one full refresh and return the validation report.

    Checks run before the load; with ``refuse_on_failure`` a failed check stops the load. ``stop_after``
    names a table (``gold/dim_customers``) after which the run ends early."""
    keys = list(TABLES)
    lake.refresh(keys[:keys.index(stop_after) + 1] if stop_after else keys)
    if stop_after:
        raise StoppedEarly(stop_after)
    state = hashlib.sha1("".join(map(lake.state, keys)).encode()).hexdigest()

    def done(key: str) -> bool:
        return (record := lake.record(key)) is not None and record.state == state

    if not done("checks/validation_totals"):
        report = lake.save("checks", "validation_report", C.validation_report(
            {n: lake.silver(n) for n in SILVER_TABLES}, {n: lake.gold(n) for n in GOLD_TABLES}))
        lake.save("checks", "validation_totals", C.report_totals(report), state)
    report = lake.read("checks", "validation_report")
    if warehouse is not None and not done("warehouse/rows_loaded"):
        loaded = load_warehouse({n: lake.gold(n) for n in GOLD_TABLES}, warehouse, report, refuse_on_failure)
        lake.save("warehouse", "rows_loaded", loaded, state)
    return report


def row_digests(rows: DataFrame, n: int) -> DataFrame:
    """128 bits of the SHA-256 of each row, and ``n``. Versions are compared by them, as whole rows are several times
    larger to shuffle. Equal rows have equal digests: nulls equal nulls but not empty texts, and -0.0 equals 0.0."""
    values = [(F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).cast("string").alias(c) for c, kind in rows.dtypes]
    return rows.select(F.unhex(F.substring(F.sha2(F.to_json(F.struct(*values)), 256), 1, 32)).alias("_row"), F.lit(n).alias("_n"))


def refresh_changed(lake: Lake) -> DataFrame:
    """Bring the lake up to date after a delivery and report, for each table, whether it was rebuilt, its rows
    before and after, and how many rows were added and removed (an altered row counts in both)."""
    before = {key: lake.record(key) for key in TABLES}
    rebuilt = set(lake.refresh())
    parts = []
    for key in TABLES:
        old, new = before[key], lake.record(key)
        fixed = [F.lit(key.split("/")[1]).alias("table_name"), F.lit(key in rebuilt).alias("rebuilt"),
                 F.lit(old.figures["rows"] if old else 0).cast("long").alias("rows_before"), F.lit(new.figures["rows"]).cast("long").alias("rows_after")]
        if key not in rebuilt:
            parts.append(lake.spark.range(1).select(*fixed, F.lit(0).cast("long").alias("added_rows"), F.lit(0).cast("long").alias("removed_rows")))
            continue
        versions = row_digests(lake.read_version(new), 1)
        if old:
            versions = versions.union(row_digests(lake.read_version(old), -1))
        changes = versions.groupBy("_row").agg(F.sum("_n").alias("_n"))
        parts.append(changes.agg(F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)).alias("added_rows"),
                                 F.coalesce(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.lit(0)).alias("removed_rows"))
                     .select(*fixed, "added_rows", "removed_rows"))
    return lake.save("figures", "changes", reduce(DataFrame.union, parts))
