"""Read raw tables stored as Parquet (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column holding a row's position in its files: (file path, row index within the file).
FILE_ORDER = "_file_order"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_file_order(df: DataFrame, name: str = FILE_ORDER) -> DataFrame:
    """Add the row's file position, ordered by file path, then row index within the file.

    Works on a DataFrame read straight from Parquet files. Splits of one file read in
    parallel keep their true row index, so the order does not depend on partitioning."""
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


def read_bronze(spark: SparkSession, folder: str, name: str, file_order: bool = False) -> DataFrame:
    """Read one raw table, optionally with its file-order column."""
    df = read_table(spark, folder, name)
    return with_file_order(df) if file_order else df
