"""Gold jobs: the star schema built from silver tables.

Dimensions keep their silver grain. Facts keep the grain of their driving table: child
tables are aggregated to the order before they are joined, so a join never multiplies rows.
All joins are left outer equi-joins; the planner broadcasts a side only when its measured
size is under the broadcast threshold and shuffles otherwise, and the three lookups of
``fact_orders`` share one hash partitioning on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.relational import (
    group_concat_distinct,
    join_audit,
    keep_latest,
    left_join,
    left_join_keys,
    lookup_with_fallback,
)
from mercato.plans import sqltext as q
from mercato.plans.silver import SILVER_SQL

GEOLOCATION_COLUMNS = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                       "geolocation_city", "geolocation_state")
# Latest review per order: latest creation (null latest), later answer (null latest),
# greater review id.
ORDER_REVIEW_WINNER = (("review_creation_date", True), ("review_answer_timestamp", True), ("review_id", False))


def dim_customers(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Silver customers with the zip-level coordinates, city and state of their padded zip;
    customers with no matching zip keep nulls."""
    out = left_join_keys(customers, geolocation, "customer_zip_code_prefix", "geolocation_zip_code_prefix")
    return out.select(*[customers[c] for c in customers.columns], *[geolocation[c] for c in GEOLOCATION_COLUMNS])


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Silver products with the English category, falling back to the source name."""
    out = lookup_with_fallback(products, translation, "product_category_name", "product_category_name_english",
                               "product_category_name_english")
    return out.select(*products.columns, "product_category_name_english")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """A copy of silver sellers."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def order_item_aggregates(items: DataFrame) -> DataFrame:
    """Per order: line count, price and freight totals, distinct products and sellers.

    Distinct counts use ``size(collect_set)``: lines of one order are few, and it needs one
    shuffle where two ``count_distinct`` would expand every row twice."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("nums_items"),
        F.sum("price").cast("decimal(18,2)").alias("total_price"),
        F.sum("freight_value").cast("decimal(18,2)").alias("total_freight"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("nums_unique_products"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("nums_unique_sellers"),
    )


def order_payment_aggregates(payments: DataFrame) -> DataFrame:
    """Per order: paid total, distinct payment types joined with ``, ``, payment rows."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(18,2)").alias("total_payment_value"),
        group_concat_distinct("payment_type").alias("payment_types"),
        F.count(F.lit(1)).alias("nums_payments"),
    )


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Each order's latest silver review."""
    cols = ["order_id", "review_id", "review_score", "review_creation_date", "review_answer_timestamp", "has_comment"]
    return keep_latest(reviews.select(*cols), ["order_id"], ORDER_REVIEW_WINNER)


def fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per silver order with item, payment and latest-review aggregates; an order
    without items, payments or reviews gets nulls in that group's columns."""
    out = left_join(orders, order_item_aggregates(items), "order_id")
    out = left_join(out, order_payment_aggregates(payments), "order_id")
    out = left_join(out, latest_review_per_order(reviews), "order_id", ["review_score", "has_comment"])
    return out.select(*orders.columns, "nums_items", "total_price", "total_freight", "nums_unique_products",
                      "nums_unique_sellers", "total_payment_value", "payment_types", "nums_payments",
                      "review_score", "has_comment")


#: The silver table that each gold table has one row per row of, and columns that are null
#: where a look-up found nothing.
SOURCE_OF = {"dim_customers": "customers", "dim_products": "products", "dim_sellers": "sellers",
             "fact_orders": "orders", "fact_order_items": "order_items"}
LOOKED_UP = {"dim_products": ("product_category_name_english",),
             "fact_orders": ("nums_items", "total_payment_value", "review_score"),
             "fact_order_items": ("customer_id", "product_category_name", "seller_city")}


def build_report(spark: SparkSession, gold: dict[str, dict[str, int]], source_rows: dict[str, int]) -> DataFrame:
    """``table_name``, ``figure`` and ``value`` from the figures counted while each gold table was written
    (its rows and its nulls per looked-up column), and the rows of the table it starts from."""
    rows = [(name, figure, value) for name, figures in gold.items()
            for figure, value in {"source_rows": source_rows[name], **figures}.items()]
    return spark.createDataFrame(rows, "table_name string, figure string, value bigint")


# Orders come last: lines then return to their order's bucket for this look-up, and are written from there.
FACT_ORDER_ITEMS_LOOKUPS = (
    ("products", "product_id", ("product_category_name",)),
    ("sellers", "seller_id", ("seller_city", "seller_state")),
    ("orders", "order_id", ("customer_id",)),
)


def fact_order_items(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Silver order lines with the order's customer, the product's untranslated category and
    the seller's location. Lines of dropped products stay, with a null category."""
    parents = {"orders": orders, "products": products, "sellers": sellers}
    out = items
    for name, key, cols in FACT_ORDER_ITEMS_LOOKUPS:
        out = left_join(out, parents[name], key, list(cols))
    return out.select(*items.columns, "customer_id", "product_category_name", "seller_city", "seller_state")


def fact_order_items_audit(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rows before and after each lookup of :func:`fact_order_items`, and unmatched rows."""
    parents = {"orders": orders, "products": products, "sellers": sellers}
    out = None
    for name, key, _ in FACT_ORDER_ITEMS_LOOKUPS:
        part = join_audit(items, parents[name], key, name)
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the gold tables, over the raw tables.

def silver_ctes(*names: str) -> dict[str, str]:
    return {f"silver_{n}": SILVER_SQL[n] for n in names}


DIM_CUSTOMERS_BODY = """
SELECT c.*, g.geolocation_zip_code_prefix, g.geolocation_lat, g.geolocation_lng, g.geolocation_city,
       g.geolocation_state
FROM silver_customers c LEFT JOIN silver_geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix"""
DIM_CUSTOMERS_SQL = q.with_ctes(silver_ctes("customers", "geolocation"), DIM_CUSTOMERS_BODY)

DIM_PRODUCTS_BODY = """
SELECT p.*, coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name_english
FROM silver_products p LEFT JOIN silver_translation t ON p.product_category_name = t.product_category_name"""
DIM_PRODUCTS_SQL = q.with_ctes(silver_ctes("products", "translation"), DIM_PRODUCTS_BODY)

DIM_SELLERS_SQL = q.with_ctes(silver_ctes("sellers"), "SELECT * FROM silver_sellers")

FACT_ORDERS_BODY = """
SELECT o.*, i.nums_items, i.total_price, i.total_freight, i.nums_unique_products, i.nums_unique_sellers,
       p.total_payment_value, p.payment_types, p.nums_payments, r.review_score, r.has_comment
FROM silver_orders o
LEFT JOIN (SELECT order_id, CAST(count(*) AS BIGINT) AS nums_items, CAST(sum(price) AS DECIMAL(18,2)) AS total_price,
                  CAST(sum(freight_value) AS DECIMAL(18,2)) AS total_freight,
                  CAST(count(DISTINCT product_id) AS BIGINT) AS nums_unique_products,
                  CAST(count(DISTINCT seller_id) AS BIGINT) AS nums_unique_sellers
           FROM silver_order_items GROUP BY order_id) i ON o.order_id = i.order_id
LEFT JOIN (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_payment_value,
                  string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_types,
                  CAST(count(*) AS BIGINT) AS nums_payments
           FROM silver_payments GROUP BY order_id) p ON o.order_id = p.order_id
LEFT JOIN (SELECT order_id, review_score, has_comment FROM (
             SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC NULLS FIRST,
                    review_answer_timestamp DESC NULLS FIRST, review_id DESC NULLS LAST,
                    review_score DESC NULLS LAST, has_comment DESC NULLS LAST) AS rn
             FROM silver_reviews) WHERE rn = 1) r ON o.order_id = r.order_id"""
FACT_ORDERS_SQL = q.with_ctes(silver_ctes("orders", "order_items", "payments", "reviews"), FACT_ORDERS_BODY)

FACT_ORDER_ITEMS_BODY = """
SELECT i.*, o.customer_id, p.product_category_name, s.seller_city, s.seller_state
FROM silver_order_items i
LEFT JOIN silver_orders o ON i.order_id = o.order_id
LEFT JOIN silver_products p ON i.product_id = p.product_id
LEFT JOIN silver_sellers s ON i.seller_id = s.seller_id"""
FACT_ORDER_ITEMS_SQL = q.with_ctes(silver_ctes("order_items", "orders", "products", "sellers"), FACT_ORDER_ITEMS_BODY)

GOLD_BODIES = {
    "dim_customers": DIM_CUSTOMERS_BODY,
    "dim_products": DIM_PRODUCTS_BODY,
    "dim_sellers": "SELECT * FROM silver_sellers",
    "fact_orders": FACT_ORDERS_BODY,
    "fact_order_items": FACT_ORDER_ITEMS_BODY,
}
GOLD_SQL = {
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_sellers": DIM_SELLERS_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
}


def gold_ctes(*names: str) -> dict[str, str]:
    """Silver and gold CTEs needed to state queries over the named gold tables."""
    silver_needs = {
        "dim_customers": ("customers", "geolocation"),
        "dim_products": ("products", "translation"),
        "dim_sellers": ("sellers",),
        "fact_orders": ("orders", "order_items", "payments", "reviews"),
        "fact_order_items": ("order_items", "orders", "products", "sellers"),
    }
    needed: list[str] = []
    for n in names:
        for s in silver_needs[n]:
            if s not in needed:
                needed.append(s)
    ctes = silver_ctes(*needed)
    ctes.update({n: GOLD_BODIES[n] for n in names})
    return ctes
