"""Silver jobs: one cleaned table per raw table.

Each job is a pure ``DataFrame -> DataFrame`` function; the step order is part of the
result (for instance, geolocation drops exact copies before repairing cities, so spelling
variants of one ping each count in the zip's mean). The ``*_SQL`` constants restate each
job in DuckDB SQL over the raw tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import clean_city, normalize_text, parse_timestamp, zero_pad
from mercato.operators.cleaning import (
    clean_spellings,
    correct_and_flag,
    fill_constant,
    fill_median,
    filter_bounds,
    filter_positive,
    fix_misspelt_headers,
    flag_missing_when,
    replace_values,
    update_where,
)
from mercato.operators.relational import (
    drop_exact_duplicates,
    flag_repeated_keys,
    group_first,
    keep_latest,
)
from mercato.plans import sqltext as q
from mercato.schemas import TEXT_TIMESTAMPS
from mercato.sources.bronze import FILE_ORDER

# Whole-value fixes of city names that accent stripping cannot catch: abbreviations, a
# missing blank and a mis-encoded "ã".
GEOLOCATION_CITY_FIXES = {
    "saopaulo": "sao paulo",
    "sp": "sao paulo",
    "sa£o paulo": "sao paulo",
    "rj": "rio de janeiro",
    "bh": "belo horizonte",
}
SELLER_CITY_FIXES = {"sp": "sao paulo", "sbc": "sao bernardo do campo"}

# Inclusive bounding box of the country's coordinates.
COUNTRY_BOUNDS = {"geolocation_lat": (-34.0, 5.0), "geolocation_lng": (-74.0, -35.0)}

PRODUCT_DIMENSIONS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
ORDER_DATES = TEXT_TIMESTAMPS["orders_info"]
# Dates a delivered order must have.
DELIVERED_REQUIRES = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
# Latest-review rule: latest creation (null latest), then later answer (null latest), then
# greater order id.
REVIEW_WINNER = (("review_creation_date", True), ("review_answer_timestamp", True), ("order_id", False))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Pad zips and flag people with several customer ids; no row is dropped and the city
    is left as delivered."""
    df = customers.withColumn("customer_zip_code_prefix", zero_pad("customer_zip_code_prefix"))
    return flag_repeated_keys(df, ["customer_unique_id"], "is_repeat_customer")


def geolocation_kept_pings(pings: DataFrame) -> DataFrame:
    """Geolocation steps before the per-zip aggregate: pad, drop exact copies, repair city
    and state, apply the bounding box. ``pings`` carries the file-order column."""
    df = pings.withColumn("geolocation_zip_code_prefix", zero_pad("geolocation_zip_code_prefix"))
    df = drop_exact_duplicates(df, FILE_ORDER)
    df = clean_spellings(df, "geolocation_city", lambda city: clean_city(city, GEOLOCATION_CITY_FIXES), among=pings)
    df = update_where(df, (F.col("geolocation_city") == "rio de janeiro") & (F.col("geolocation_state") == "AC"),
                      "geolocation_state", "RJ")
    return filter_bounds(df, COUNTRY_BOUNDS)


def clean_geolocation(pings: DataFrame) -> DataFrame:
    """One row per padded zip: mean coordinates, and the first non-null city and state in
    file order. The aggregate is partial before the shuffle, so a zip holding a large share
    of all pings is summed on many tasks."""
    kept = geolocation_kept_pings(pings)
    return kept.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("geolocation_lat"),
        F.avg("geolocation_lng").alias("geolocation_lng"),
        *group_first(["geolocation_zip_code_prefix"], ["geolocation_city", "geolocation_state"], FILE_ORDER),
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Pad zips, normalize city names and expand two abbreviations, whatever the state."""
    return sellers.withColumns({
        "seller_zip_code_prefix": zero_pad("seller_zip_code_prefix"),
        "seller_city": clean_city("seller_city", SELLER_CITY_FIXES),
    }).select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


#: Their distinct values are counted while the table is written, to confirm that it maps one to one.
TRANSLATION_COLUMNS = ("product_category_name", "product_category_name_english")


def clean_category_translation(translation: DataFrame) -> DataFrame:
    """Rows pass unchanged."""
    return translation.select(*TRANSLATION_COLUMNS)


def clean_order_items(items: DataFrame) -> DataFrame:
    """Parse the shipping limit; bad prices and freights are kept (see :func:`order_items_figures`)."""
    return items.withColumn("shipping_limit_date", parse_timestamp("shipping_limit_date")).select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")


def order_items_figures() -> dict[str, Column]:
    """Suspect lines that are kept."""
    return {"price_not_positive": F.count_if(F.col("price") <= 0), "freight_negative": F.count_if(F.col("freight_value") < 0)}


def clean_products(products: DataFrame) -> DataFrame:
    """Fix ``*_lenght`` headers, flag and fill missing categories, fill missing dimensions
    with exact medians over all rows, then keep rows whose four dimensions are positive."""
    df = fix_misspelt_headers(products)
    df = df.withColumn("missing_listing_info", F.col("product_category_name").isNull())
    df = fill_constant(df, {"product_category_name": "unknown"})
    df = fill_median(df, PRODUCT_DIMENSIONS)
    df = filter_positive(df, PRODUCT_DIMENSIONS)
    return df.select("product_id", "product_category_name", "product_name_length", "product_description_length",
                     "product_photos_qty", *PRODUCT_DIMENSIONS, "missing_listing_info")


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse the five dates, normalize status and flag delivered orders missing a date."""
    df = orders.withColumns({c: parse_timestamp(c) for c in ORDER_DATES})
    df = df.withColumn("order_status", normalize_text("order_status"))
    df = flag_missing_when(df, F.col("order_status") == "delivered", DELIVERED_REQUIRES, "status_date_inconsistent")
    return df.select("order_id", "customer_id", "order_status", *ORDER_DATES, "status_date_inconsistent")


def orders_figures() -> dict[str, Column]:
    """Orders with impossible dates, which are kept."""
    bought = F.col("order_purchase_timestamp")
    return {"delivered_before_purchase": F.count_if(F.col("order_delivered_customer_date") < bought),
            "approved_before_purchase": F.count_if(F.col("order_approved_at") < bought)}


def clean_payments(payments: DataFrame) -> DataFrame:
    """Relabel ``not_defined`` as ``unknown``; correct 0 instalments to 1 and flag it."""
    df = replace_values(payments, "payment_type", {"not_defined": "unknown"})
    df = correct_and_flag(df, F.col("payment_installments") == 0, "payment_installments", 1,
                          "installments_corrected")
    return df.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
                     "installments_corrected")


def payments_figures() -> dict[str, Column]:
    """Suspect payments that are kept. ``_copy`` numbers the rows of each payment."""
    return {"payment_value_negative": F.count_if(F.col("payment_value") < 0),
            "payment_type_unknown": F.count_if(F.col("payment_type") == "unknown"),
            "duplicate_key_pairs": F.count_if(F.col("_copy") > 1)}


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Review row repairs before de-duplication: parse dates, flag comments **before**
    filling empty text, fill title and message with ``''``."""
    df = reviews.withColumns({c: parse_timestamp(c) for c in TEXT_TIMESTAMPS["order_reviews"]})
    df = df.withColumn("has_comment", F.col("review_comment_message").isNotNull())
    return fill_constant(df, {"review_comment_title": "", "review_comment_message": ""})


def latest_reviews(parsed: DataFrame) -> DataFrame:
    """One row per review id by the latest-review rule."""
    return keep_latest(parsed, ["review_id"], REVIEW_WINNER)


def flag_multiple_reviews(kept: DataFrame) -> DataFrame:
    """Mark the reviews of orders that have several. An order has few, so they are counted side by side in one
    task: rows move once, and stay there where the table is stored by order."""
    several = F.count("*").over(Window.partitionBy("order_id")) > 1
    return kept.withColumn("order_has_multiple_reviews", several).select(
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp", "order_has_multiple_reviews", "has_comment")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Parse, flag comments, keep the latest copy per review id, then flag orders that
    still have several reviews."""
    base = parse_reviews(reviews).select(
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp", "has_comment")
    return flag_multiple_reviews(latest_reviews(base))


# Reference SQL (DuckDB) for each silver table, over the raw tables.

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, {q.pad('customer_zip_code_prefix')} AS customer_zip_code_prefix,
       customer_city, customer_state,
       count(*) OVER (PARTITION BY customer_unique_id) > 1 AS is_repeat_customer
FROM customers_info"""

_GEO_CITY = q.mapping(q.accents(q.norm("geolocation_city")), GEOLOCATION_CITY_FIXES)
SILVER_GEOLOCATION_PINGS_SQL = f"""
SELECT * FROM (
  SELECT zip AS geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, city AS geolocation_city,
         CASE WHEN city = 'rio de janeiro' AND geolocation_state = 'AC' THEN 'RJ' ELSE geolocation_state END
           AS geolocation_state, pos
  FROM (
    SELECT zip, geolocation_lat, geolocation_lng, {_GEO_CITY.replace('geolocation_city', 'raw_city')} AS city,
           geolocation_state, pos
    FROM (
      SELECT zip, geolocation_lat, geolocation_lng, raw_city, geolocation_state, min(pos) AS pos
      FROM (SELECT {q.pad('geolocation_zip_code_prefix')} AS zip, geolocation_lat, geolocation_lng,
                   geolocation_city AS raw_city, geolocation_state, row_number() OVER () AS pos
            FROM geolocation_data)
      GROUP BY ALL
    )
  )
)
WHERE geolocation_lat BETWEEN -34 AND 5 AND geolocation_lng BETWEEN -74 AND -35"""

SILVER_GEOLOCATION_SQL = f"""
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng,
       arg_min(geolocation_city, pos) FILTER (WHERE geolocation_city IS NOT NULL) AS geolocation_city,
       arg_min(geolocation_state, pos) FILTER (WHERE geolocation_state IS NOT NULL) AS geolocation_state
FROM ({SILVER_GEOLOCATION_PINGS_SQL})
GROUP BY geolocation_zip_code_prefix"""

SILVER_SELLERS_SQL = f"""
SELECT seller_id, {q.pad('seller_zip_code_prefix')} AS seller_zip_code_prefix,
       {q.mapping(q.accents(q.norm('seller_city')), SELLER_CITY_FIXES)} AS seller_city, seller_state
FROM sellers_info"""

SILVER_TRANSLATION_SQL = """
SELECT product_category_name, product_category_name_english FROM category_translation"""

SILVER_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, {q.ts('shipping_limit_date')} AS shipping_limit_date,
       price, freight_value
FROM order_items"""

_MEDIANS = ", ".join(f"median({c}) AS m_{c}" for c in PRODUCT_DIMENSIONS)
_FILLED = ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in PRODUCT_DIMENSIONS)
SILVER_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
         product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
         product_photos_qty, {_FILLED}, product_category_name IS NULL AS missing_listing_info
  FROM products_info, (SELECT {_MEDIANS} FROM products_info)
)
WHERE {' AND '.join(f'{c} > 0' for c in PRODUCT_DIMENSIONS)}"""

_ORDER_TS = ", ".join(f"{q.ts(c)} AS {c}" for c in ORDER_DATES)
SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, {', '.join(ORDER_DATES)},
       coalesce(order_status = 'delivered' AND (order_approved_at IS NULL OR order_delivered_carrier_date IS NULL
                OR order_delivered_customer_date IS NULL), false) AS status_date_inconsistent
FROM (SELECT order_id, customer_id, {q.norm('order_status')} AS order_status, {_ORDER_TS} FROM orders_info)"""

SILVER_PAYMENTS_SQL = """
SELECT order_id, payment_sequential,
       CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS payment_type,
       CASE WHEN payment_installments = 0 THEN 1 ELSE payment_installments END AS payment_installments,
       payment_value, coalesce(payment_installments = 0, false) AS installments_corrected
FROM order_payments"""

SILVER_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp, count(*) OVER (PARTITION BY order_id) > 1 AS order_has_multiple_reviews, has_comment
FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
      review_creation_date DESC NULLS FIRST, review_answer_timestamp DESC NULLS FIRST, order_id DESC NULLS LAST,
      review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST,
      has_comment DESC NULLS LAST) AS rn
  FROM (
    SELECT review_id, order_id, review_score, coalesce(review_comment_title, '') AS review_comment_title,
           coalesce(review_comment_message, '') AS review_comment_message,
           {q.ts('review_creation_date')} AS review_creation_date,
           {q.ts('review_answer_timestamp')} AS review_answer_timestamp,
           review_comment_message IS NOT NULL AS has_comment
    FROM order_reviews
  )
)
WHERE rn = 1"""

SILVER_SQL = {
    "customers": SILVER_CUSTOMERS_SQL,
    "geolocation": SILVER_GEOLOCATION_SQL,
    "sellers": SILVER_SELLERS_SQL,
    "translation": SILVER_TRANSLATION_SQL,
    "order_items": SILVER_ORDER_ITEMS_SQL,
    "products": SILVER_PRODUCTS_SQL,
    "orders": SILVER_ORDERS_SQL,
    "payments": SILVER_PAYMENTS_SQL,
    "reviews": SILVER_REVIEWS_SQL,
}


def silver_ctes_for(*names: str) -> dict[str, str]:
    """CTEs ``silver_<name>`` for reference queries over silver tables."""
    return {f"silver_{n}": SILVER_SQL[n] for n in names}
