"""Profiles and audits of the raw, silver and gold tables.

Everything is computed on the cluster and returned as a small DataFrame. The ``*_SQL``
constants restate each query in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import clean_city, parse_timestamp, zero_pad
from mercato.operators.cleaning import column_medians
from mercato.operators.profiling import (
    all_lowercase,
    count_anomalies,
    distinct_values,
    length_histogram,
    profile_cardinality,
    profile_columns,
    surplus_rows,
)
from mercato.operators.relational import find_orphans, group_concat_distinct, top_k
from mercato.plans import gold as G
from mercato.plans import sqltext as q
from mercato.plans.gold import gold_ctes
from mercato.plans.silver import (
    GEOLOCATION_CITY_FIXES,
    PRODUCT_DIMENSIONS,
    SELLER_CITY_FIXES,
    SILVER_GEOLOCATION_PINGS_SQL,
    geolocation_kept_pings,
    silver_ctes_for,
)
from mercato.schemas import BRONZE_TABLES, NATURAL_KEYS, TEXT_TIMESTAMPS


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_bronze_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: type, rows, nulls and non-nulls."""
    return _union([profile_columns(raw[t], t) for t in BRONZE_TABLES])


def duplicate_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, surplus exact copies, surplus natural keys (null without a key)."""
    parts = []
    for t in BRONZE_TABLES:
        df = raw[t]
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        dup = surplus_rows(df).select(F.col("surplus").alias("duplicate_rows"))
        keys = NATURAL_KEYS[t]
        dk = surplus_rows(df, keys).select(F.col("surplus").alias("duplicate_keys")) if keys else \
            df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("duplicate_keys"))
        parts.append(rows.crossJoin(dup).crossJoin(dk).select(F.lit(t).alias("table_name"), "rows",
                                                              "duplicate_rows", "duplicate_keys"))
    return _union(parts)


def column_cardinality(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null values of every raw column."""
    return _union([profile_cardinality(raw[t]).select(F.lit(t).alias("table_name"), "column_name", "distinct_values")
                   for t in BRONZE_TABLES])


def customer_state_values(customers: DataFrame) -> DataFrame:
    return distinct_values(customers, "customer_state")


def zip_length_histogram(customers: DataFrame) -> DataFrame:
    return length_histogram(customers, "customer_zip_code_prefix", "zip_length")


def customer_city_lowercase(customers: DataFrame) -> DataFrame:
    return all_lowercase(customers, "customer_city")


def anomaly_counts(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Suspicious values the cleaners keep, counted over raw rows."""
    p = parse_timestamp("order_purchase_timestamp")
    return _union([
        count_anomalies(items, {"price_not_positive": F.col("price") <= 0,
                                "freight_negative": F.col("freight_value") < 0}),
        count_anomalies(payments, {"payment_value_negative": F.col("payment_value") < 0,
                                   "installments_zero": F.col("payment_installments") == 0,
                                   "payment_type_not_defined": F.col("payment_type") == "not_defined"}),
        count_anomalies(orders, {"delivered_before_purchase": parse_timestamp("order_delivered_customer_date") < p,
                                 "approved_before_purchase": parse_timestamp("order_approved_at") < p}),
    ])


def bronze_timestamp_conformance(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw text timestamp column: non-null values and those that fail to parse."""
    parts = []
    for t, cols in TEXT_TIMESTAMPS.items():
        df = raw[t]
        row = df.agg(*[F.count(F.col(c)).alias(f"__n{i}") for i, c in enumerate(cols)],
                     *[F.count_if(F.col(c).isNotNull() & parse_timestamp(c).isNull()).alias(f"__u{i}")
                       for i, c in enumerate(cols)])
        items = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                   F.col(f"__n{i}").cast("bigint").alias("non_null_values"),
                                   F.col(f"__u{i}").cast("bigint").alias("unparsable_values"))
                          for i, c in enumerate(cols)])
        parts.append(row.select(F.inline(items)))
    return _union(parts)


def preview_orders(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest orders by purchase time (then order id)."""
    df = orders.where(F.col("order_purchase_timestamp").isNotNull()) \
        .select("order_id", "order_status", "order_purchase_timestamp")
    return top_k(df, [F.col("order_purchase_timestamp").asc(), F.col("order_id").asc()], n)


def orphan_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Silver order lines whose product is not in silver products."""
    return find_orphans(items, products, "product_id").select("order_id", "order_item_id", "product_id")


FOREIGN_KEYS = (
    ("fact_orders.customer_id->dim_customers", "fact_orders", "customer_id", "dim_customers"),
    ("fact_order_items.customer_id->dim_customers", "fact_order_items", "customer_id", "dim_customers"),
    ("fact_order_items.seller_id->dim_sellers", "fact_order_items", "seller_id", "dim_sellers"),
    ("fact_order_items.product_id->dim_products", "fact_order_items", "product_id", "dim_products"),
    ("order_items.order_id->orders", "order_items", "order_id", "orders"),
    ("order_payments.order_id->orders", "payments", "order_id", "orders"),
    ("order_reviews.order_id->orders", "reviews", "order_id", "orders"),
)


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows, rows with a null key, rows whose key has no parent."""
    parts = []
    for relation, child, key, parent in FOREIGN_KEYS:
        c = tables[child].select(key)
        pk = tables[parent].select(F.col(key).alias("__pk")).distinct().withColumn("__hit", F.lit(True))
        j = c.join(pk, F.col(key) == F.col("__pk"), "left")
        parts.append(j.agg(F.count(F.lit(1)).alias("child_rows"), F.count_if(F.col(key).isNull()).alias("null_keys"),
                           F.count_if(F.col(key).isNotNull() & F.col("__hit").isNull()).alias("missing"))
                     .select(F.lit(relation).alias("relation"), "child_rows", "null_keys", "missing"))
    return _union(parts)


def repeat_customers(customers: DataFrame) -> DataFrame:
    """People with two or more customer ids, with their distinct padded zips."""
    return customers.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("customer_ids"),
        F.count_distinct(zero_pad("customer_zip_code_prefix")).alias("distinct_zips")) \
        .where(F.col("customer_ids") >= 2)


def product_dimension_medians(products: DataFrame) -> DataFrame:
    return column_medians(products, PRODUCT_DIMENSIONS)


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    return G.latest_review_per_order(reviews).select("order_id", "review_id", "review_score", "review_creation_date",
                                                     "has_comment")


def canonical_city_names(pings: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every raw city spelling with its cleaned name. Spellings are counted first, so the
    accent UDF sees each distinct spelling once."""
    def spellings(df: DataFrame, col: str, source: str, fixes: dict[str, str]) -> DataFrame:
        counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw_city")) \
            .agg(F.count(F.lit(1)).alias("rows"))
        return counts.select(F.lit(source).alias("source"), "raw_city",
                             clean_city("raw_city", fixes).alias("clean_city"), "rows")
    return spellings(pings, "geolocation_city", "geolocation", GEOLOCATION_CITY_FIXES) \
        .unionByName(spellings(sellers, "seller_city", "sellers", SELLER_CITY_FIXES))


def status_date_inconsistent_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status_date_inconsistent")).select(
        "order_id", F.col("order_approved_at").isNull().alias("missing_approved"),
        F.col("order_delivered_carrier_date").isNull().alias("missing_carrier"),
        F.col("order_delivered_customer_date").isNull().alias("missing_delivered"))


def zip_city_conflicts(pings: DataFrame) -> DataFrame:
    """Zips whose kept, cleaned pings name two or more cities."""
    kept = geolocation_kept_pings(pings)
    return kept.groupBy("geolocation_zip_code_prefix").agg(
        F.count_distinct("geolocation_city").alias("cities"),
        group_concat_distinct("geolocation_city").alias("city_list"),
        F.count(F.lit(1)).alias("pings")).where(F.col("cities") >= 2)


def customers_without_geolocation(dim_customers: DataFrame) -> DataFrame:
    agg = dim_customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("geolocation_zip_code_prefix").isNull()).alias("unmatched"))
    return agg.withColumn("unmatched_share", F.col("unmatched") / F.col("customers"))


# Reference SQL (DuckDB).

CUSTOMER_STATE_VALUES_SQL = """
SELECT customer_state, CAST(count(*) AS BIGINT) AS rows FROM customers_info GROUP BY 1"""

ZIP_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(customer_zip_code_prefix) AS INTEGER) AS zip_length, CAST(count(*) AS BIGINT) AS rows
FROM customers_info WHERE customer_zip_code_prefix IS NOT NULL GROUP BY 1"""

CUSTOMER_CITY_LOWERCASE_SQL = """
SELECT count(*) FILTER (WHERE customer_city IS NOT NULL
         AND NOT coalesce(customer_city = lower(customer_city) AND customer_city <> upper(customer_city), false)) = 0
         AS all_lowercase,
       CAST(count(*) FILTER (WHERE customer_city IS NOT NULL
         AND NOT coalesce(customer_city = lower(customer_city) AND customer_city <> upper(customer_city), false))
         AS BIGINT) AS non_lowercase_rows
FROM customers_info"""

_PURCHASE = q.ts("order_purchase_timestamp")
ANOMALY_COUNTS_SQL = f"""
SELECT 'price_not_positive' AS anomaly, CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS rows FROM order_items
UNION ALL SELECT 'freight_negative', CAST(count(*) FILTER (WHERE freight_value < 0) AS BIGINT) FROM order_items
UNION ALL SELECT 'payment_value_negative', CAST(count(*) FILTER (WHERE payment_value < 0) AS BIGINT) FROM order_payments
UNION ALL SELECT 'installments_zero', CAST(count(*) FILTER (WHERE payment_installments = 0) AS BIGINT) FROM order_payments
UNION ALL SELECT 'payment_type_not_defined', CAST(count(*) FILTER (WHERE payment_type = 'not_defined') AS BIGINT)
  FROM order_payments
UNION ALL SELECT 'delivered_before_purchase',
  CAST(count(*) FILTER (WHERE {q.ts('order_delivered_customer_date')} < {_PURCHASE}) AS BIGINT) FROM orders_info
UNION ALL SELECT 'approved_before_purchase',
  CAST(count(*) FILTER (WHERE {q.ts('order_approved_at')} < {_PURCHASE}) AS BIGINT) FROM orders_info"""

BRONZE_TIMESTAMP_CONFORMANCE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null_values, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({q.ts(c)}) IS NULL) AS BIGINT) AS unparsable_values FROM {t}"
    for t, cols in TEXT_TIMESTAMPS.items() for c in cols)

PREVIEW_ORDERS_SQL = q.with_ctes(silver_ctes_for("orders"), """
SELECT CAST(row_number() OVER (ORDER BY order_purchase_timestamp, order_id) AS INTEGER) AS rank, order_id,
       order_status, order_purchase_timestamp
FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL
ORDER BY order_purchase_timestamp, order_id LIMIT 5""")

ORPHAN_ORDER_ITEMS_SQL = q.with_ctes(silver_ctes_for("order_items", "products"), """
SELECT order_id, order_item_id, product_id FROM silver_order_items i
WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = i.product_id)""")

_FK_TABLES = {"fact_orders": "fact_orders", "fact_order_items": "fact_order_items", "dim_customers": "dim_customers",
              "dim_sellers": "dim_sellers", "dim_products": "dim_products", "order_items": "silver_order_items",
              "orders": "silver_orders", "payments": "silver_payments", "reviews": "silver_reviews"}
FOREIGN_KEY_REPORT_SQL = q.with_ctes(
    gold_ctes("dim_customers", "dim_products", "dim_sellers", "fact_orders", "fact_order_items"),
    "\nUNION ALL ".join(
        f"SELECT '{rel}' AS relation, CAST(count(*) AS BIGINT) AS child_rows, "
        f"CAST(count(*) FILTER (WHERE c.{key} IS NULL) AS BIGINT) AS null_keys, "
        f"CAST(count(*) FILTER (WHERE c.{key} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {_FK_TABLES[parent]} p WHERE p.{key} = c.{key})) AS BIGINT) AS missing "
        f"FROM {_FK_TABLES[child]} c"
        for rel, child, key, parent in FOREIGN_KEYS))

REPEAT_CUSTOMERS_SQL = f"""
SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS customer_ids,
       CAST(count(DISTINCT {q.pad('customer_zip_code_prefix')}) AS BIGINT) AS distinct_zips
FROM customers_info GROUP BY 1 HAVING count(*) >= 2"""

PRODUCT_DIMENSION_MEDIANS_SQL = "SELECT " + ", ".join(
    f"CAST(median({c}) AS DOUBLE) AS {c}" for c in PRODUCT_DIMENSIONS) + " FROM products_info"

LATEST_REVIEW_PER_ORDER_SQL = q.with_ctes(silver_ctes_for("reviews"), """
SELECT order_id, review_id, review_score, review_creation_date, has_comment FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC NULLS FIRST,
         review_answer_timestamp DESC NULLS FIRST, review_id DESC NULLS LAST, review_score DESC NULLS LAST,
         has_comment DESC NULLS LAST) AS rn
  FROM silver_reviews) WHERE rn = 1""")

CANONICAL_CITY_NAMES_SQL = f"""
SELECT 'geolocation' AS source, geolocation_city AS raw_city,
       {q.mapping(q.accents(q.norm('geolocation_city')), GEOLOCATION_CITY_FIXES)} AS clean_city,
       CAST(count(*) AS BIGINT) AS rows
FROM geolocation_data WHERE geolocation_city IS NOT NULL GROUP BY geolocation_city
UNION ALL
SELECT 'sellers', seller_city, {q.mapping(q.accents(q.norm('seller_city')), SELLER_CITY_FIXES)},
       CAST(count(*) AS BIGINT)
FROM sellers_info WHERE seller_city IS NOT NULL GROUP BY seller_city"""

STATUS_DATE_INCONSISTENT_ORDERS_SQL = q.with_ctes(silver_ctes_for("orders"), """
SELECT order_id, order_approved_at IS NULL AS missing_approved, order_delivered_carrier_date IS NULL AS missing_carrier,
       order_delivered_customer_date IS NULL AS missing_delivered
FROM silver_orders WHERE status_date_inconsistent""")

ZIP_CITY_CONFLICTS_SQL = f"""
SELECT geolocation_zip_code_prefix, CAST(count(DISTINCT geolocation_city) AS BIGINT) AS cities,
       string_agg(DISTINCT geolocation_city, ', ' ORDER BY geolocation_city) AS city_list,
       CAST(count(*) AS BIGINT) AS pings
FROM ({SILVER_GEOLOCATION_PINGS_SQL})
GROUP BY 1 HAVING count(DISTINCT geolocation_city) >= 2"""

CUSTOMERS_WITHOUT_GEOLOCATION_SQL = q.with_ctes(gold_ctes("dim_customers"), """
SELECT customer_state, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS BIGINT) AS unmatched,
       count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) / count(*) AS unmatched_share
FROM dim_customers GROUP BY 1""")

JOIN_AUDIT_FACT_ORDER_ITEMS_SQL = q.with_ctes(silver_ctes_for("order_items", "orders", "products", "sellers"), """
SELECT 'orders' AS lookup, CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)) AS BIGINT)
       AS unmatched FROM silver_order_items i
UNION ALL
SELECT 'products', count(*), count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = i.product_id))
FROM silver_order_items i
UNION ALL
SELECT 'sellers', count(*), count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_sellers s WHERE s.seller_id = i.seller_id))
FROM silver_order_items i""")


def _declared(table: str) -> list[tuple[str, str]]:
    from mercato.schemas import BRONZE_DDL
    return [tuple(part.split(" ", 1)) for part in re.split(r",\s+", BRONZE_DDL[table])]


PROFILE_BRONZE_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count({c}) AS BIGINT) AS non_nulls FROM {t}"
    for t in BRONZE_TABLES for c, ty in _declared(t))

DUPLICATE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows, "
    + (f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(NATURAL_KEYS[t])} FROM {t})) AS BIGINT)"
       if NATURAL_KEYS[t] else "CAST(NULL AS BIGINT)")
    + f" AS duplicate_keys FROM {t}"
    for t in BRONZE_TABLES)

COLUMN_CARDINALITY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {t}"
    for t in BRONZE_TABLES for c, _ in _declared(t))
