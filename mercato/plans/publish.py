"""Publishing gold tables: CSV folders, warehouse tables, and a CSV round trip of raw tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.schemas import bronze_schema
from mercato.session import SMALL_FILES
from mercato.sources.csv import scan_csv_typed, sink_csv


def _rows(df: DataFrame, name: str, col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(col)).select(F.lit(name).alias("table_name"), col)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_csv(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Overwrite one CSV folder (header in every part file) per table; report the rows
    read back from each folder."""
    parts = []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        sink_csv(df, path)
        back = scan_csv_typed(df.sparkSession, path, df.schema)
        parts.append(_rows(back, name, "rows_written"))
    return _union(parts)


def csv_round_trip(spark: SparkSession, raw: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each raw table as CSV, read it back typed by header name, and count rows that
    do not match a row of the original copy for copy (a multiset difference)."""
    parts = []
    for name, df in raw.items():
        path = f"{folder.rstrip('/')}/{name}"
        sink_csv(df, path)
        back = scan_csv_typed(spark, path, bronze_schema(name)).select(*df.columns)
        read = back.agg(F.count(F.lit(1)).alias("rows_read"))
        bad = back.exceptAll(df).agg(F.count(F.lit(1)).alias("mismatched_rows"))
        parts.append(read.crossJoin(bad).select(F.lit(name).alias("table_name"), "rows_read", "mismatched_rows"))
    return _union(parts)


@dataclass
class CatalogWarehouse:
    """Tables in the session catalog, as views of Parquet folders under ``location``. Each load writes new
    folders; publishing only points the views at them, so readers always find whole tables."""

    location: str
    database: str = "default"

    def stage(self, name: str, df: DataFrame) -> str:
        path = f"{self.location.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        df.write.options(**SMALL_FILES).parquet(path)
        return path

    def publish(self, spark: SparkSession, staged: Mapping[str, str]) -> None:
        for name, path in staged.items():
            spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT * FROM parquet.`{path}`")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(f"{self.database}.{name}")


@dataclass
class JdbcWarehouse:
    """A relational database reached over JDBC; connection settings come from the caller.

    Executors write their partitions to staging tables, over at most ``num_partitions`` connections.
    Publishing renames them in one transaction, which databases with transactional DDL, such as
    PostgreSQL, show to readers all at once."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    num_partitions: int = 8
    batch_size: int = 10_000

    def stage(self, name: str, df: DataFrame) -> str:
        props = {**self.properties, "batchsize": str(self.batch_size), "numPartitions": str(self.num_partitions)}
        df.write.mode("overwrite").jdbc(self.url, f"{name}__new", properties=props)
        return f"{name}__new"

    @staticmethod
    def swap(staged: Mapping[str, str]) -> list[str]:
        """The statements that put staged tables in the place of the old ones."""
        return [statement for name, new in staged.items() for statement in (
            f"ALTER TABLE IF EXISTS {name} RENAME TO {name}__old", f"ALTER TABLE {new} RENAME TO {name}",
            f"DROP TABLE IF EXISTS {name}__old")]

    def publish(self, spark: SparkSession, staged: Mapping[str, str]) -> None:
        jvm = spark.sparkContext._jvm
        settings = jvm.java.util.Properties()
        for key, value in self.properties.items():
            settings.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, settings)
        try:
            connection.setAutoCommit(False)
            for sql in self.swap(staged):
                connection.createStatement().execute(sql)
            connection.commit()
        finally:
            connection.close()  # without a commit, nothing has changed

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.jdbc(self.url, name, properties=self.properties)


class ValidationFailed(RuntimeError):
    pass


def load_warehouse(tables: Mapping[str, DataFrame], warehouse, report: DataFrame | None = None,
                   refuse_on_failure: bool = False) -> DataFrame:
    """Replace all tables in ``warehouse`` together; report the rows that a reader now finds in each.

    Tables are transferred under other names first. Only when all are complete do they take the
    place of the old ones, so a load that fails leaves readers those. With ``refuse_on_failure``,
    nothing is loaded when ``report`` (a validation report) holds a failed check."""
    if report is not None and refuse_on_failure and not report.where("status = 'FAIL'").isEmpty():
        raise ValidationFailed("validation failed; warehouse left unchanged")
    spark = next(iter(tables.values())).sparkSession
    warehouse.publish(spark, {name: warehouse.stage(name, df) for name, df in tables.items()})
    return _union([_rows(warehouse.read(spark, name), name, "rows_loaded") for name in tables])


# Reference SQL (DuckDB): the row counts each publishing job must report.

def _counts_sql(items: list[tuple[str, str]], col: str) -> str:
    return "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS {col} FROM {src}"
                               for name, src in items)


def _gold_count_sql(col: str) -> str:
    from mercato.plans import sqltext as q
    from mercato.plans.gold import gold_ctes
    from mercato.schemas import GOLD_TABLES
    return q.with_ctes(gold_ctes(*GOLD_TABLES), _counts_sql([(n, n) for n in GOLD_TABLES], col))


EXPORT_GOLD_CSV_SQL = _gold_count_sql("rows_written")
LOAD_GOLD_WAREHOUSE_SQL = _gold_count_sql("rows_loaded")
CSV_ROUND_TRIP_BRONZE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(0 AS BIGINT) AS mismatched_rows FROM {t}"
    for t in ("customers_info", "geolocation_data", "sellers_info", "category_translation", "products_info",
              "orders_info", "order_items", "order_payments", "order_reviews"))
