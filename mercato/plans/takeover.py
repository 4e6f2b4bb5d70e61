"""Take over silver tables that are kept as CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercato.schemas import SILVER_TABLES, silver_schema
from mercato.sources.csv import scan_csv_keep_empty


def read_silver_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The silver tables in ``folder``, one CSV file or folder each, typed by header name whatever the order
    of columns. Texts of reviews are kept as they stand; elsewhere an empty field is a missing value."""
    def read(name: str) -> DataFrame:
        schema = silver_schema(name)
        texts = [f.name for f in schema if isinstance(f.dataType, StringType)] if name == "reviews" else []
        return scan_csv_keep_empty(spark, f"{folder.rstrip('/')}/{name}", schema, texts)
    return {name: read(name) for name in SILVER_TABLES}


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """``rows``, ``nulls`` and ``empty_texts`` of every column, from one pass over each table."""
    def profile(name: str, df: DataFrame) -> DataFrame:
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.count("*").alias("rows"), F.count_if(F.col(f.name).isNull()).alias("nulls"),
                            (F.count_if(F.col(f.name) == "") if isinstance(f.dataType, StringType) else F.lit(0).cast("long")).alias("empty_texts"))
                   for f in df.schema]
        return df.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))
    return reduce(DataFrame.union, [profile(name, df) for name, df in tables.items()])
