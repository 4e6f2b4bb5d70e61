"""Tables that are kept up to date by key, one slice at a time.

Rows are dealt to slices by a hash of their key, and each slice is a partition folder. A batch of
changes adds its new keys as further files, and rewrites only the slices in which it replaces a row.
Rows that the table holds already are left alone. So applying a batch again changes nothing, and a
stream may repeat its last one after a stop.

Only keys and hashes of stored rows are shuffled, never the rows themselves.

Spark puts rewritten folders in place after all of them are written. Should the driver die in that
moment, a slice can be missing: rebuild the table from its source then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from mercato.session import SMALL_FILES, written

SLICE = "_slice"
#: Slices of a table unless its writer says otherwise. Large tables need more, so that a small batch
#: rewrites little. All writers of a table must use the same number.
SLICES = 16


def read_slices(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The whole table, empty if no batch has been applied yet."""
    return _stored(spark, path, schema).drop(SLICE)


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """With the slice as a column. Filters on it choose the folders that are read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(p)
    return spark.read.schema(StructType([*schema.fields, StructField(SLICE, IntegerType())])).parquet(path)


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [left[k].eqNullSafe(right[k]) for k in keys]


@dataclass
class Changes:
    """What a batch changes in a table: rows with new keys, and rows that replace stored ones. ``none``: it is
    known that there are neither."""

    added: DataFrame
    replacing: DataFrame
    none: bool = False


def find_changes(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                 combine: Callable[[DataFrame], DataFrame] | None = None) -> Changes:
    """Compare a written ``batch`` with the ``stored`` rows. For ``combine`` see :func:`apply_batch`.

    Rows are compared by 64 bits for their keys and 64 for their values. Where only the keys' bits agree, the rows
    themselves decide, so keys that share their bits, or occur several times, are merged rightly too."""
    values = [c for c in batch.columns if c not in keys]

    def bits(*cols: str) -> Column:  # hashes pass over nulls, so these are hashed as flags
        return F.xxhash64(F.lit(0), *cols, *[F.col(c).isNull() for c in cols])

    def hashed(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select(bits(*keys).alias("_key"), bits(*values).alias("_hash"), F.lit(is_new).alias("_new"))

    met = hashed(stored, False).union(hashed(batch, True)).groupBy("_key").agg(
        F.count_if("_new").alias("_batch"), F.count_if(~F.col("_new")).alias("_stored"),
        (F.min("_hash") == F.max("_hash")).alias("_equal")).where("_batch > 0 AND _stored > 0")
    known = written(met.select("_key", F.expr("_equal AND _batch = 1 AND _stored = 1").alias("_same")), "known-keys")
    met_before, same = known.count(), known.where("_same").count()
    added = replacing = none = batch.limit(0)
    if met_before < batch.count():
        added = batch.withColumn("_key", bits(*keys)).join(known, "_key", "left_anti").select(*batch.columns)
    if same < met_before:
        differing = written(known.where("NOT _same").select("_key"), "differing-keys")  # few: the planner then sees their size

        def contested(rows: DataFrame) -> DataFrame:
            return rows.withColumn("_key", bits(*keys)).join(differing, "_key", "left_semi").select(*batch.columns)

        replacing = contested(batch)
        if combine:
            old = contested(stored)
            replacing = combine(old.unionByName(replacing)).select(*batch.columns).subtract(old)
        replacing = written(replacing, "replacing")
    return Changes(added, replacing, added is none and (replacing is none or replacing.count() == 0))


def apply_changes(path: str, changes: Changes, keys: Sequence[str], slice_by: Sequence[str] | None = None, slices: int = SLICES) -> None:
    """Write ``changes`` to the table at ``path``. They must not read it: files of rewritten slices go."""
    if changes.none:
        return
    number = F.pmod(F.xxhash64(*(slice_by or keys)), F.lit(slices)).cast("int")

    def write(rows: DataFrame, mode: str) -> None:
        rows.write.mode(mode).options(**SMALL_FILES, partitionOverwriteMode="dynamic").partitionBy(SLICE).parquet(path)

    replacing = changes.replacing.withColumn(SLICE, number)
    touched = [r[0] for r in replacing.select(SLICE).distinct().collect()]  # at most ``slices`` numbers
    if touched:
        stored = _stored(replacing.sparkSession, path, changes.replacing.schema).where(F.col(SLICE).isin(touched))
        kept = stored.join(changes.replacing, _same_key(stored, changes.replacing, keys), "left_anti")
        write(kept.unionByName(replacing.repartition(SLICE)), "overwrite")
    write(changes.added.withColumn(SLICE, number).repartition(SLICE), "append")


def apply_batch(path: str, batch: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame] | None = None,
                slice_by: Sequence[str] | None = None, slices: int = SLICES) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` and return the batch as a table of its own.

    A row of the batch replaces the stored one with the same ``keys`` (nulls match nulls). With ``combine``,
    the batch is passed to it first, then those of its rows whose keys are stored, together with the stored
    ones; it returns one row for each key. ``slice_by`` may name some of the keys, to keep rows that share
    them in a slice."""
    batch = written(combine(batch) if combine else batch, "batch", small=True)
    stored = read_slices(batch.sparkSession, path, batch.schema)
    apply_changes(path, find_changes(stored, batch, keys, combine), keys, slice_by, slices)
    return batch
