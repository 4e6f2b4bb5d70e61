"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job of the library; a cluster adds its own resources.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.scheduler.mode": "FAIR",
}

#: Write options for Parquet tables of ids. Ids of random hex digits take half the space with them; Spark's default
#: codec can't shorten those.
SMALL_FILES = {"compression": "zstd"}


def build_session(master: str | None = None, app_name: str = "mercato", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder for written tables and checkpoints that every executor can reach:
    ``spark.checkpoint.dir`` as the session names it. A local session that names none gets a
    new folder of its own; on a cluster that would scatter the files, so it is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("spark.checkpoint.dir is not set; name a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="mercato-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def written(df: DataFrame, name: str, long_values: bool = False, small: bool = False) -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and return the written table.

    This cuts the lineage: a lost executor recomputes from the table, and the planner knows
    the table's size. For values of a megabyte and more set ``long_values``: Parquet else only
    ends a page after a hundred rows, and compresses it in memory outside the heap. ``small`` files take
    half the space where most columns are ids, for some more time."""
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    pages = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "4"} if long_values else {}
    df.write.options(**pages, **(SMALL_FILES if small else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
