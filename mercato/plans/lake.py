"""The lake: raw tables in, silver and gold tables written once and read back.

Writing each layer cuts the lineage (a lost executor recomputes from the last written table,
not from the raw files) and lets every downstream job read a compact, typed Parquet table whose
size the planner knows.

Every written table has a record beside it: where it lies, which state of its inputs it was built
from, and the figures counted while it was written. A table is used again only while its inputs
are unchanged, down to the raw files, so new raw rows reach everything built from them. The
records also let a stopped run go on: what is complete and current isn't built again.

Tables keyed by order are written in buckets of ``order_id``. Joins and groupings on that key then
read their part of each table side by side, without a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from mercato.operators.ordering import with_positions
from mercato.plans import gold as G
from mercato.plans import silver as S
from mercato.schemas import GOLD_TABLES, SILVER_OF
from mercato.session import SMALL_FILES
from mercato.sources.bronze import FILE_ORDER, read_bronze
from mercato.sources.files import fingerprint, read_text, write_text


@dataclass(frozen=True)
class Table:
    """How a table is made from the tables it ``reads``, in that order.

    ``figures`` gives aggregates that are counted while the table is written. ``marks`` gives columns
    that only they need; they may use windows, and aren't written."""

    reads: tuple[str, ...]
    plan: Callable[..., DataFrame]
    figures: Callable[[], dict[str, Column]] = dict
    marks: Callable[[], dict[str, Column]] = dict
    by_order: bool = False


def _first_of(*keys: str) -> Column:
    """1 for one row of each key, 2 and more for its copies."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))


def _distinct(name: str) -> Column:
    return F.count_if((F.col(f"_{name}") == 1) & F.col(name).isNotNull())


def _looked_up(name: str) -> Callable[[], dict[str, Column]]:
    return lambda: {f"null_{c}": F.count_if(F.col(c).isNull()) for c in G.LOOKED_UP[name]}


TABLES: dict[str, Table] = {
    "silver/customers": Table(("bronze/customers_info",), S.clean_customers),
    "silver/geolocation": Table(("bronze/geolocation_data",), S.clean_geolocation),
    "silver/sellers": Table(("bronze/sellers_info",), S.clean_sellers),
    "silver/translation": Table(
        ("bronze/category_translation",), S.clean_category_translation,
        lambda: {f"distinct_{c}": _distinct(c) for c in S.TRANSLATION_COLUMNS},
        lambda: {f"_{c}": _first_of(c) for c in S.TRANSLATION_COLUMNS}),
    "silver/order_items": Table(("bronze/order_items",), S.clean_order_items, S.order_items_figures, by_order=True),
    "silver/products": Table(("bronze/products_info",), S.clean_products),
    "silver/orders": Table(("bronze/orders_info",), S.clean_orders, S.orders_figures, by_order=True),
    "silver/payments": Table(
        ("bronze/order_payments",), S.clean_payments, S.payments_figures,
        lambda: {"_copy": _first_of("order_id", "payment_sequential")}, by_order=True),
    "silver/reviews": Table(("bronze/order_reviews",), S.clean_reviews, by_order=True),
    "gold/dim_customers": Table(("silver/customers", "silver/geolocation"), G.dim_customers),
    "gold/dim_products": Table(("silver/products", "silver/translation"), G.dim_products, _looked_up("dim_products")),
    "gold/dim_sellers": Table(("silver/sellers",), G.dim_sellers),
    "gold/fact_orders": Table(("silver/orders", "silver/order_items", "silver/payments", "silver/reviews"),
                              G.fact_orders, _looked_up("fact_orders"), by_order=True),
    "gold/fact_order_items": Table(("silver/order_items", "silver/orders", "silver/products", "silver/sellers"),
                                   G.fact_order_items, _looked_up("fact_order_items"), by_order=True),
}
RAW_OF = {v: k for k, v in SILVER_OF.items()}


@dataclass
class Written:
    """The record of a written table."""

    path: str
    state: str
    figures: dict[str, int] = field(default_factory=dict)
    buckets: int = 0


class Lake:
    """Silver and gold tables derived from the raw tables in ``bronze_dir``.

    ``silver(name)`` and ``gold(name)`` return the written table, building it (and what it needs) if it
    is missing or its inputs have changed; ``build(layer, name)`` builds it anew. Each version has its
    own folder, so results that read an earlier one stay valid. A lake opened again with the same
    ``root`` and ``run_id`` goes on where the last one stopped.

    ``buckets`` is the number of buckets of order tables, the session's number of shuffle partitions
    unless given. Tables that are joined need the same number."""

    def __init__(self, spark: SparkSession, bronze_dir: str, root: str, run_id: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.bronze_dir = bronze_dir.rstrip("/")
        self.run_dir = f"{root.rstrip('/')}/{run_id or uuid.uuid4().hex}"
        self._records: dict[str, Written] = {}
        self._given_buckets = buckets

    @cached_property
    def buckets(self) -> int:
        return self._given_buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def bronze(self, raw_name: str, file_order: bool = False) -> DataFrame:
        return read_bronze(self.spark, self.bronze_dir, raw_name, file_order=file_order)

    def state(self, key: str) -> str:
        """Changes when the raw files behind the table do."""
        layer, name = key.split("/")
        if layer == "bronze":
            return fingerprint(self.spark, f"{self.bronze_dir}/{name}.parquet")
        return hashlib.sha1("".join(self.state(k) for k in TABLES[key].reads).encode()).hexdigest()

    def record(self, key: str) -> Written | None:
        """The newest complete version of a table, current or not."""
        if key not in self._records and (text := read_text(self.spark, f"{self.run_dir}/{key}.json")):
            self._records[key] = Written(**json.loads(text))
        return self._records.get(key)

    def is_current(self, key: str) -> bool:
        record = self.record(key)
        return record is not None and record.state == self.state(key)

    def _source(self, key: str) -> DataFrame:
        layer, name = key.split("/")
        if layer == "bronze":
            # A number as position: tasks group pings by hash then, where text in it would make them sort all pings.
            return with_positions(self.bronze(name), FILE_ORDER) if name == "geolocation_data" else self.bronze(name)
        return self._get(layer, name)

    def plan(self, layer: str, name: str) -> DataFrame:
        """The unwritten plan of a table (its inputs are read from the lake)."""
        table = TABLES[f"{layer}/{name}"]
        return table.plan(*map(self._source, table.reads))

    def save(self, layer: str, name: str, df: DataFrame, state: str = "", table: Table | None = None) -> DataFrame:
        """Write ``df`` as the newest version of a table, count its figures on the way, and return it as written."""
        key, path = f"{layer}/{name}", f"{self.run_dir}/{layer}/{name}-{uuid.uuid4().hex}"
        table = table or Table((), lambda: df)
        buckets = self.buckets if table.by_order else 0
        if buckets:
            df = df.repartition(buckets, "order_id")
        counted = Observation()
        marks = table.marks()
        rows = df.withColumns(marks).observe(counted, F.count("*").alias("rows"), *[c.alias(n) for n, c in table.figures().items()])
        writer = rows.drop(*marks).write.options(**SMALL_FILES)
        if buckets:
            writer.bucketBy(buckets, "order_id").option("path", path).format("parquet").saveAsTable(self._table(path))
        else:
            writer.parquet(path)
        record = Written(path, state, {k: int(v or 0) for k, v in counted.get.items()}, buckets)
        write_text(self.spark, f"{self.run_dir}/{key}.json", json.dumps(vars(record)))
        self._records[key] = record
        return self.read(layer, name)

    @staticmethod
    def _table(path: str) -> str:
        """Buckets are known to the catalog only, so each version has a name there."""
        return "mercato_" + path.rsplit("/", 1)[-1].replace("-", "_")

    def build(self, layer: str, name: str) -> DataFrame:
        """Build and write the table from current inputs, and return it."""
        key = f"{layer}/{name}"
        state = self.state(key)  # taken first: rows that arrive while it is built make it stale
        return self.save(layer, name, self.plan(layer, name), state, TABLES[key])

    def read(self, layer: str, name: str) -> DataFrame:
        """The newest version of a table, current or not."""
        return self.read_version(self.record(f"{layer}/{name}"))

    def read_version(self, record: Written) -> DataFrame:
        if not record.buckets:
            return self.spark.read.parquet(record.path)
        name = self._table(record.path)
        if not self.spark.catalog.tableExists(name):  # written by another session
            columns = self.spark.read.parquet(record.path)._jdf.schema().toDDL()
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                           f"CLUSTERED BY (order_id) INTO {record.buckets} BUCKETS LOCATION '{record.path}'")
        return self.spark.table(name)

    def figures(self, layer: str, name: str) -> dict[str, int]:
        """What was counted while the table was written: its rows, suspect rows that were kept, and rows
        that a look-up left unmatched."""
        self._get(layer, name)
        return self.record(f"{layer}/{name}").figures

    def _get(self, layer: str, name: str) -> DataFrame:
        return self.read(layer, name) if self.is_current(f"{layer}/{name}") else self.build(layer, name)

    def silver(self, name: str) -> DataFrame:
        return self._get("silver", name)

    def gold(self, name: str) -> DataFrame:
        return self._get("gold", name)

    def refresh(self, keys: Iterable[str] = TABLES, at_once: int = 8) -> list[str]:
        """Bring tables up to date and return those that had to be built.

        A table is built as soon as its inputs are ready, and several at once, each in a scheduler pool
        of its own; a small table then doesn't wait for a large one's last tasks. If one fails, those
        that don't need it are still completed, so a later run only builds the rest."""
        jobs: dict[str, Future] = {}

        def bring_up_to_date(key: str) -> bool:
            for other in TABLES[key].reads:
                if other in jobs:
                    jobs[other].result()
            if self.is_current(key):
                return False
            self.spark.sparkContext.setLocalProperty("spark.scheduler.pool", key)
            self.build(*key.split("/"))
            return True

        # Inputs come before what reads them, so a waiting job never keeps the one it waits for from starting.
        with ThreadPoolExecutor(at_once) as pool:
            for key in keys:
                jobs[key] = pool.submit(inheritable_thread_target(self.spark)(bring_up_to_date), key)
        return [key for key, job in jobs.items() if job.result()]


__all__ = ["GOLD_TABLES", "Lake", "RAW_OF", "TABLES", "Table", "Written"]
