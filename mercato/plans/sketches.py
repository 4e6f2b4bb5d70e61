"""Approximate answers with bounded memory: HyperLogLog++ distinct counts, quantile
summaries, and mergeable heavy-hitter summaries."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import hours_between, month_bucket
from mercato.plans.reports import _dated_person_orders


def approx_distinct_buyers_by_month(fact_orders: DataFrame, dim_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying people per purchase month from a HyperLogLog++ sketch per month
    (relative standard deviation ``rsd``; small counts are exact)."""
    po = _dated_person_orders(fact_orders, dim_customers)
    return po.groupBy(month_bucket("order_purchase_timestamp").alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))


def approx_delivery_days_quantiles(fact_orders: DataFrame, dim_customers: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile delivery hours per customer state from a quantile
    summary (rank error at most n / ``accuracy``)."""
    df = fact_orders.join(dim_customers.select("customer_id", "customer_state"), "customer_id", "left") \
        .select("customer_state", hours_between("order_purchase_timestamp", "order_delivered_customer_date").alias("h")) \
        .where(F.col("h").isNotNull())
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "customer_state", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_median_order_value_by_month(fact_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median item total of orders per purchase month."""
    df = fact_orders.where(F.col("total_price").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    return df.groupBy(month_bucket("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("total_price").cast("double"), 0.5, accuracy).alias("median_total"))


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Trim a counter set to at most ``k`` counters (mergeable summary): subtract the
    (k+1)-th largest count and keep what stays positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    trimmed = counts - cut
    return trimmed[trimmed > 0]


def heavy_hitter_candidates(df: DataFrame, col: str, k: int = 1000) -> DataFrame:
    """Values that may occur in more than 1/(k+1) of the rows, from a Misra-Gries summary of
    at most ``k`` counters per task, merged and trimmed again on one small stage."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for b in batches:
            summary = _misra_gries(summary.add(b[col].value_counts(), fill_value=0).astype("int64"), k)
        yield pd.DataFrame({col: summary.index.astype(object), "n": summary.values.astype("int64")})

    schema = f"{col} string, n bigint"
    partial = df.select(col).where(F.col(col).isNotNull()).mapInPandas(summarize, schema)
    merged = partial.groupBy(col).agg(F.sum("n").alias("n"))
    return merged.orderBy(F.col("n").desc(), F.col(col)).limit(k).select(col)


def approx_heavy_hitter_products(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines. Candidates come from the bounded
    summaries; their line counts are then counted exactly against a broadcast of their
    ids, of which there are at most ``2 / share``."""
    k = math.ceil(2 / share)
    candidates = heavy_hitter_candidates(order_items, "product_id", k)
    total = order_items.agg(F.count(F.lit(1)).alias("__n"))
    counts = order_items.select("product_id").join(F.broadcast(candidates), "product_id", "inner") \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("lines") >= F.lit(share) * F.col("__n")) \
        .select("product_id", "lines", (F.col("lines") / F.col("__n")).alias("share"))
