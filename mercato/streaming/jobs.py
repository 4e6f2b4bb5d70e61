"""Streaming jobs. Each reads a folder of Parquet files as a stream (files in name order,
rows in file order), keeps its progress and state in a checkpoint folder, and drains what
has arrived (``availableNow``), so a stopped job restarted on the same checkpoint resumes
where it stopped without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import normalize_text, parse_timestamp, zero_pad
from mercato.plans import silver as S
from mercato.schemas import bronze_schema
from mercato.sources.bronze import FILE_ORDER
from mercato.streaming.slices import apply_batch, read_slices


#: Bytes of raw files taken in one batch. Each batch has a fixed cost and may rewrite the whole table that it changes, so
#: their number must not grow with the number of files.
BATCH_SIZE = 1 << 30


def read_stream(spark: SparkSession, source: str, raw_name: str, files_per_batch: int | None = None,
                file_order: bool = False) -> DataFrame:
    """Stream the raw table ``raw_name`` from Parquet files matching ``source``, in batches of :data:`BATCH_SIZE`
    or of ``files_per_batch`` files."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    df = spark.readStream.schema(bronze_schema(raw_name)).option(*limit).parquet(source)
    if file_order:
        df = df.withColumn(FILE_ORDER, F.struct(F.col("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("row")))
    return df


def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _keep_current(spark: SparkSession, changes: DataFrame, keys: list[str], checkpoint: str, sink: str) -> DataFrame:
    """Drain a streaming aggregate into the table at ``sink``: each batch replaces the rows of the keys
    that it changed. Repeating a batch after a restart changes nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        apply_batch(sink, batch, keys)
    _drain(changes.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return read_slices(spark, sink, changes.schema)


def hourly_orders(stream: DataFrame) -> DataFrame:
    """Orders and delivered orders per purchase hour (a streaming aggregate)."""
    ts = parse_timestamp("order_purchase_timestamp")
    df = stream.select(ts.alias("ts"), normalize_text("order_status").alias("status")).where(F.col("ts").isNotNull())
    return df.groupBy(F.window("ts", "1 hour").start.alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status") == "delivered").alias("delivered"))


def run_hourly_orders(spark: SparkSession, source: str, checkpoint: str, sink: str) -> DataFrame:
    """Drain ``source`` into the hourly counts."""
    return _keep_current(spark, hourly_orders(read_stream(spark, source, "orders_info")), ["hour"], checkpoint, sink)


def windowed_orders(stream: DataFrame, window: str = "1 day", watermark: str = "2 days") -> DataFrame:
    """Orders per purchase-time window; rows older than the watermark when they arrive are
    dropped, and a window is emitted once the watermark passes its end."""
    ts = parse_timestamp("order_purchase_timestamp").cast("timestamp")
    df = stream.select(ts.alias("ts")).where(F.col("ts").isNotNull()).withWatermark("ts", watermark)
    w = F.window("ts", window)
    return df.groupBy(w).agg(F.count(F.lit(1)).alias("orders")).select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"), "orders")


def run_windowed_orders(spark: SparkSession, source: str, checkpoint: str, sink: str, window: str = "1 day",
                        watermark: str = "2 days", files_per_batch: int = 1) -> DataFrame:
    """Append finished windows to a Parquet folder (exactly once through the file sink log).

    The watermark moves on after each batch, so ``files_per_batch`` should be the number of files that
    arrive together: rows are late against earlier arrivals, not against their own."""
    agg = windowed_orders(read_stream(spark, source, "orders_info", files_per_batch), window, watermark)
    _drain(agg.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return spark.read.parquet(sink)


def daily_revenue(stream_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines, revenue and freight per purchase day: streamed order lines joined to the static
    silver orders (lines of unknown or undated orders are left out)."""
    dated = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("day")) \
        .where(F.col("day").isNotNull())
    df = stream_items.select("order_id", "price", "freight_value").join(dated, "order_id", "inner")
    return df.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"),
                                 F.sum("freight_value").alias("freight"))


def run_daily_revenue(spark: SparkSession, source: str, orders: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Drain ``source`` into the daily totals."""
    return _keep_current(spark, daily_revenue(read_stream(spark, source, "order_items"), orders), ["day"], checkpoint, sink)


REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_creation_date")


def run_review_dedup(spark: SparkSession, source: str, checkpoint: str, sink: str) -> DataFrame:
    """Keep the current version of each review in the sink, by the latest-review rule.

    The sink is the only state: a batch is merged into it. Beside the columns returned it holds the
    answer time, which the rule needs; comments only decide between copies that are equal in all of these."""
    def write(batch: DataFrame, batch_id: int) -> None:
        apply_batch(sink, batch, ["review_id"], S.latest_reviews)

    reviews = S.parse_reviews(read_stream(spark, source, "order_reviews")).select(*REVIEW_COLUMNS, "review_answer_timestamp")
    _drain(reviews.writeStream.foreachBatch(write), checkpoint)
    return read_slices(spark, sink, reviews.schema).select(*REVIEW_COLUMNS)


def run_orders_to_silver(spark: SparkSession, source: str, checkpoint: str, sink: str) -> DataFrame:
    """Clean raw orders as they arrive and append them to the silver orders folder; the file
    sink's commit log makes each order land once across restarts."""
    cleaned = S.clean_orders(read_stream(spark, source, "orders_info"))
    _drain(cleaned.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return spark.read.parquet(sink)


PING_KEY = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
            "geolocation_state")


def run_zip_centroids(spark: SparkSession, source: str, checkpoint: str, sink: str) -> DataFrame:
    """Maintain per-zip centroids incrementally.

    One table holds each distinct raw ping (padded zip and the four raw values) with its first file
    position. A batch merges its pings into the slices of their zips, then computes the centroids of
    just those zips anew from them."""
    pings_path, centroids_path = f"{sink}/pings", f"{sink}/centroids"
    zip_code = "geolocation_zip_code_prefix"
    stream = read_stream(spark, source, "geolocation_data", file_order=True).withColumn(zip_code, zero_pad(zip_code))

    def first_position(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*PING_KEY).agg(F.min(FILE_ORDER).alias(FILE_ORDER))

    def write(batch: DataFrame, batch_id: int) -> None:
        pings = apply_batch(pings_path, batch, PING_KEY, first_position, slice_by=[zip_code])
        zips = pings.select(zip_code).distinct()
        stored = read_slices(batch.sparkSession, pings_path, pings.schema)
        apply_batch(centroids_path, S.clean_geolocation(stored.join(zips, zip_code, "left_semi")), [zip_code])

    _drain(stream.writeStream.foreachBatch(write), checkpoint)
    return read_slices(spark, centroids_path, bronze_schema("geolocation_data"))
