"""Connected components of sellers linked through shared buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.components import connected_components


def seller_components(fact_order_items: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Each seller's component: the smallest seller id reachable through shared buyers, and
    the component's size.

    Every person links their sellers to the smallest one of them, so a buyer of many sellers
    adds as many edges, not all pairs. Lines without a customer link nothing."""
    bought = fact_order_items.join(dim_customers.select("customer_id", "customer_unique_id"), "customer_id") \
        .select("customer_unique_id", "seller_id").distinct()
    least = bought.groupBy("customer_unique_id").agg(F.min("seller_id").alias("least"))
    found = connected_components(bought.join(least, "customer_unique_id").select("seller_id", "least"))
    labels = fact_order_items.select("seller_id").distinct().join(found.withColumnRenamed("id", "seller_id"), "seller_id", "left") \
        .select("seller_id", F.coalesce("component", "seller_id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select("seller_id", "component", "component_size")
