"""Business reports over the gold star schema.

Each report takes gold (or silver) DataFrames and returns a small result. Aggregates run
partially on every task before their shuffle; windows appear only over already aggregated
series (months, days), whose size grows with the time span, not with the data. The
``*_SQL`` constants restate each report in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import days_between, elapsed_days, hours_between, month_bucket
from mercato.operators.relational import top_k, top_k_per_group, trim_edge_periods
from mercato.plans import sqltext as q
from mercato.plans.gold import gold_ctes
from mercato.plans.silver import silver_ctes_for

MONEY = "decimal(28,2)"


def _money_sum(c) -> F.Column:
    return F.sum(c).cast(MONEY)


def _zero_if_null(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)"))


def items_with_english_category(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Order lines with their product's English category; lines whose product is absent from
    the dimension are left out."""
    return fact_order_items.join(dim_products.select("product_id", "product_category_name_english"),
                                 "product_id", "inner")


def top_categories_by_revenue(fact_order_items: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` English categories with the largest item revenue (price, no freight), over
    all order statuses; ties by category ascending."""
    rev = items_with_english_category(fact_order_items, dim_products) \
        .groupBy("product_category_name_english").agg(_money_sum("price").alias("revenue"))
    return top_k(rev, [F.col("revenue").desc(), F.col("product_category_name_english").asc()], k)


TOP_CATEGORIES_BY_REVENUE_SQL = q.with_ctes(gold_ctes("fact_order_items", "dim_products"), """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_category_name_english) AS INTEGER) AS rank,
       product_category_name_english, revenue
FROM (SELECT p.product_category_name_english, CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue
      FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id GROUP BY 1)
ORDER BY rank LIMIT 10""")


def monthly_item_revenue(fact_orders: DataFrame) -> DataFrame:
    """Item revenue per observed purchase month; itemless orders count 0."""
    return fact_orders.where(F.col("order_purchase_timestamp").isNotNull()) \
        .groupBy(month_bucket("order_purchase_timestamp").alias("month")) \
        .agg(_money_sum(_zero_if_null("total_price")).alias("revenue"))


def monthly_revenue(fact_orders: DataFrame, head: int = 1, tail: int = 2) -> DataFrame:
    """Monthly item revenue without the first ``head`` and last ``tail`` observed months,
    which are partial."""
    return trim_edge_periods(monthly_item_revenue(fact_orders), "month", head, tail)


MONTHLY_REVENUE_SQL = q.with_ctes(gold_ctes("fact_orders"), """
SELECT month, revenue FROM (
  SELECT month, revenue, row_number() OVER (ORDER BY month) AS pos, count(*) OVER () AS n
  FROM (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
               CAST(sum(coalesce(total_price, 0)) AS DECIMAL(28,2)) AS revenue
        FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1))
WHERE pos > 1 AND pos <= n - 2""")


def delivery_days_by_review_score(fact_orders: DataFrame) -> DataFrame:
    """Mean floored purchase-to-delivery days per review score, all statuses."""
    df = fact_orders.select("review_score", elapsed_days("order_purchase_timestamp",
                                                         "order_delivered_customer_date").alias("d"))
    return df.where(F.col("review_score").isNotNull() & F.col("d").isNotNull()) \
        .groupBy("review_score").agg(F.avg("d").alias("avg_delivery_days"), F.count(F.lit(1)).alias("orders"))


DELIVERY_DAYS_BY_REVIEW_SCORE_SQL = q.with_ctes(gold_ctes("fact_orders"), f"""
SELECT review_score, avg(d) AS avg_delivery_days, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT review_score, {q.floor_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS d
      FROM fact_orders)
WHERE review_score IS NOT NULL AND d IS NOT NULL GROUP BY review_score""")


def _with_customer_state(fact_order_items: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return fact_order_items.join(dim_customers.select("customer_id", "customer_state"), "customer_id", "left")


def revenue_by_customer_state(fact_order_items: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, item revenue, freight and mean ticket per customer state (lines without a
    customer form the null state)."""
    agg = _with_customer_state(fact_order_items, dim_customers).groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"), _money_sum("price").alias("revenue"),
        _money_sum("freight_value").alias("freight"))
    return agg.withColumn("avg_ticket", F.col("revenue").cast("double") / F.col("orders"))


REVENUE_BY_CUSTOMER_STATE_SQL = q.with_ctes(gold_ctes("fact_order_items", "dim_customers"), """
SELECT customer_state, orders, revenue, freight, CAST(revenue AS DOUBLE) / orders AS avg_ticket FROM (
  SELECT c.customer_state, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
         CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue, CAST(sum(f.freight_value) AS DECIMAL(28,2)) AS freight
  FROM fact_order_items f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY 1)""")


def seller_scorecard(fact_order_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per seller: lines, distinct orders, revenue, mean review score and late share of its
    distinct orders."""
    lines = fact_order_items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        _money_sum("price").alias("revenue"))
    facts = fact_orders.select("order_id", "review_score", "order_delivered_customer_date",
                               "order_estimated_delivery_date")
    per_order = fact_order_items.select("seller_id", "order_id").distinct().join(facts, "order_id", "left")
    both = F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    scores = per_order.groupBy("seller_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        (F.count_if(both & late) / F.nullif(F.count_if(both), F.lit(0))).alias("late_share"))
    return lines.join(scores, "seller_id", "left") \
        .select("seller_id", "lines", "orders", "revenue", "avg_review_score", "late_share")


SELLER_SCORECARD_SQL = q.with_ctes(gold_ctes("fact_order_items", "fact_orders"), """
SELECT l.seller_id, l.lines, l.orders, l.revenue, s.avg_review_score, s.late_share
FROM (SELECT seller_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(sum(price) AS DECIMAL(28,2)) AS revenue FROM fact_order_items GROUP BY 1) l
LEFT JOIN (
  SELECT so.seller_id, avg(o.review_score) AS avg_review_score,
         count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
                          AND o.order_delivered_customer_date > o.order_estimated_delivery_date)
         / nullif(count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL
                                   AND o.order_estimated_delivery_date IS NOT NULL), 0) AS late_share
  FROM (SELECT DISTINCT seller_id, order_id FROM fact_order_items) so
  LEFT JOIN fact_orders o ON so.order_id = o.order_id GROUP BY 1) s ON l.seller_id = s.seller_id""")


def late_delivery_rate_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders (both dates known), late ones, late share and
    mean days late over late orders."""
    d, e = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    df = orders.where(F.col("order_purchase_timestamp").isNotNull() & d.isNotNull() & e.isNotNull())
    agg = df.groupBy(month_bucket("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(d > e).alias("late"),
        F.avg(F.when(d > e, days_between(e, d))).alias("avg_days_late"))
    return agg.select("month", "delivered", "late", (F.col("late") / F.col("delivered")).alias("late_share"),
                      "avg_days_late")


LATE_DELIVERY_RATE_BY_MONTH_SQL = q.with_ctes(silver_ctes_for("orders"), f"""
SELECT month, delivered, late, late / delivered AS late_share, avg_days_late FROM (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS delivered,
         CAST(count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS BIGINT) AS late,
         avg(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date
             THEN {q.frac_days('order_estimated_delivery_date', 'order_delivered_customer_date')} END) AS avg_days_late
  FROM silver_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
  GROUP BY 1)""")


def person_orders(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders with the buying person (``customer_unique_id``); orders without a customer
    are left out."""
    return fact_orders.join(dim_customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")


def customer_lifetime_value(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per person: orders, first and last purchase, item revenue and payments."""
    return person_orders(fact_orders, dim_customers).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        _money_sum(_zero_if_null("total_price")).alias("revenue"),
        _money_sum(_zero_if_null("total_payment_value")).alias("paid"))


CUSTOMER_LIFETIME_VALUE_SQL = q.with_ctes(gold_ctes("fact_orders", "dim_customers"), """
SELECT c.customer_unique_id, CAST(count(*) AS BIGINT) AS orders, min(o.order_purchase_timestamp) AS first_purchase,
       max(o.order_purchase_timestamp) AS last_purchase,
       CAST(sum(coalesce(o.total_price, 0)) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(coalesce(o.total_payment_value, 0)) AS DECIMAL(28,2)) AS paid
FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id GROUP BY 1""")


def _dated_person_orders(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return person_orders(fact_orders, dim_customers).where(F.col("order_purchase_timestamp").isNotNull())


def _month_index(ts: F.Column) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def cohort_retention(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """People by month of first purchase, and how many of each cohort buy in each later month."""
    po = _dated_person_orders(fact_orders, dim_customers) \
        .select("customer_unique_id", _month_index(F.col("order_purchase_timestamp")).alias("m")).distinct()
    first = po.groupBy("customer_unique_id").agg(F.min("m").alias("c"))
    joined = po.join(first, "customer_unique_id")
    cells = joined.groupBy("c", (F.col("m") - F.col("c")).alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("buyers"))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = cells.join(sizes, "c")
    cohort = F.format_string("%04d-%02d", F.floor(F.col("c") / 12), F.col("c") % 12 + 1)
    return out.select(cohort.alias("cohort"), F.col("month_offset").cast("int"), "buyers", "cohort_size",
                      (F.col("buyers") / F.col("cohort_size")).alias("retention"))


_PERSON_MONTHS = """
SELECT DISTINCT cu.customer_unique_id,
       year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) - 1 AS m
FROM fact_orders o JOIN dim_customers cu ON o.customer_id = cu.customer_id
WHERE o.order_purchase_timestamp IS NOT NULL"""
COHORT_RETENTION_SQL = q.with_ctes({
    **gold_ctes("fact_orders", "dim_customers"),
    "person_months": _PERSON_MONTHS,
    "firsts": "SELECT customer_unique_id, min(m) AS c FROM person_months GROUP BY 1",
    "sizes": "SELECT c, count(*) AS cohort_size FROM firsts GROUP BY 1",
}, """
SELECT strftime(make_date(CAST(f.c // 12 AS BIGINT), CAST(f.c % 12 + 1 AS BIGINT), 1), '%Y-%m') AS cohort,
       CAST(pm.m - f.c AS INTEGER) AS month_offset, CAST(count(*) AS BIGINT) AS buyers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, count(*) / s.cohort_size AS retention
FROM person_months pm JOIN firsts f ON pm.customer_unique_id = f.customer_unique_id JOIN sizes s ON s.c = f.c
GROUP BY f.c, pm.m, s.cohort_size""")


def rfm_values(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Recency (calendar days from the last purchase to the day after the newest purchase in
    the data), frequency and monetary value per person."""
    po = _dated_person_orders(fact_orders, dim_customers)
    per = po.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last"), F.count(F.lit(1)).alias("frequency"),
        _money_sum(_zero_if_null("total_price")).alias("monetary"))
    ref = per.agg(F.date_add(F.to_date(F.max("last")), 1).alias("ref_day"))
    return per.crossJoin(F.broadcast(ref)).select(
        "customer_unique_id", F.datediff("ref_day", F.to_date("last")).cast("int").alias("recency_days"),
        "frequency", "monetary")


RFM_VALUES_SQL = q.with_ctes(gold_ctes("fact_orders", "dim_customers"), """
SELECT customer_unique_id, CAST(date_diff('day', CAST(last AS DATE), ref_day) AS INTEGER) AS recency_days,
       frequency, monetary
FROM (SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last, CAST(count(*) AS BIGINT) AS frequency,
             CAST(sum(coalesce(o.total_price, 0)) AS DECIMAL(28,2)) AS monetary
      FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1) p,
     (SELECT CAST(max(o.order_purchase_timestamp) AS DATE) + 1 AS ref_day
      FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE o.order_purchase_timestamp IS NOT NULL) r""")


def payment_type_share_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows and value per purchase month and type, with the type's share of the
    month's value."""
    df = payments.join(orders.select("order_id", "order_purchase_timestamp"), "order_id", "inner") \
        .where(F.col("order_purchase_timestamp").isNotNull())
    agg = df.groupBy(month_bucket("order_purchase_timestamp").alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), _money_sum("payment_value").alias("value"))
    total = F.sum("value").over(Window.partitionBy("month"))
    return agg.withColumn("value_share", F.col("value").cast("double") / F.nullif(total.cast("double"), F.lit(0.0)))


PAYMENT_TYPE_SHARE_BY_MONTH_SQL = q.with_ctes(silver_ctes_for("payments", "orders"), """
SELECT month, payment_type, payments, value,
       CAST(value AS DOUBLE) / nullif(CAST(sum(value) OVER (PARTITION BY month) AS DOUBLE), 0) AS value_share
FROM (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, p.payment_type,
             CAST(count(*) AS BIGINT) AS payments, CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS value
      FROM silver_payments p JOIN silver_orders o ON p.order_id = o.order_id
      WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)""")


def installments_profile(payments: DataFrame) -> DataFrame:
    """Payments, value and mean value per payment type and instalment count."""
    agg = payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), _money_sum("payment_value").alias("value"))
    return agg.withColumn("avg_value", F.col("value").cast("double") / F.col("payments"))


INSTALLMENTS_PROFILE_SQL = q.with_ctes(silver_ctes_for("payments"), """
SELECT payment_type, payment_installments, payments, value, CAST(value AS DOUBLE) / payments AS avg_value
FROM (SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS payments,
             CAST(sum(payment_value) AS DECIMAL(28,2)) AS value FROM silver_payments GROUP BY 1, 2)""")


def category_review_scores(fact_order_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Mean review score and share of scores <= 2 per English category, over distinct
    (order, category) pairs with a score."""
    pairs = items_with_english_category(fact_order_items, dim_products) \
        .select("order_id", "product_category_name_english").distinct()
    scored = pairs.join(fact_orders.select("order_id", "review_score"), "order_id", "inner") \
        .where(F.col("review_score").isNotNull())
    return scored.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("review_score").alias("avg_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share"))


CATEGORY_REVIEW_SCORES_SQL = q.with_ctes(gold_ctes("fact_order_items", "dim_products", "fact_orders"), """
SELECT pc.product_category_name_english, CAST(count(*) AS BIGINT) AS orders, avg(o.review_score) AS avg_score,
       avg(CASE WHEN o.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM (SELECT DISTINCT f.order_id, p.product_category_name_english
      FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id) pc
JOIN fact_orders o ON pc.order_id = o.order_id
WHERE o.review_score IS NOT NULL GROUP BY 1""")


def revenue_rollup_state_city(fact_order_items: DataFrame) -> DataFrame:
    """Item revenue and lines by seller state and city, with state subtotals and a grand
    total; ``grouping_id`` tells a subtotal from a group whose value is null."""
    agg = fact_order_items.rollup("seller_state", "seller_city").agg(
        _money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("__g"))
    level = F.when(F.col("__g") == 0, "city").when(F.col("__g") == 1, "state").otherwise("total")
    return agg.select(level.alias("level"), "seller_state", "seller_city", "revenue", "lines")


REVENUE_ROLLUP_STATE_CITY_SQL = q.with_ctes(gold_ctes("fact_order_items"), """
SELECT CASE grouping(seller_state, seller_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       seller_state, seller_city, CAST(sum(price) AS DECIMAL(28,2)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM fact_order_items GROUP BY ROLLUP (seller_state, seller_city)""")

PIVOT_YEARS = (2016, 2017, 2018)


def category_year_pivot(fact_order_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame,
                        years: tuple[int, ...] = PIVOT_YEARS) -> DataFrame:
    """Item revenue per English category, one column per purchase year (0 when none)."""
    df = items_with_english_category(fact_order_items, dim_products) \
        .join(fact_orders.select("order_id", F.year("order_purchase_timestamp").alias("year")), "order_id", "left")
    piv = df.groupBy("product_category_name_english").pivot("year", list(years)).agg(_money_sum("price"))
    return piv.select("product_category_name_english",
                      *[F.coalesce(F.col(str(y)), F.lit(0)).cast(MONEY).alias(f"rev_{y}") for y in years])


CATEGORY_YEAR_PIVOT_SQL = q.with_ctes(gold_ctes("fact_order_items", "dim_products", "fact_orders"), """
SELECT p.product_category_name_english,
       CAST(coalesce(sum(f.price) FILTER (WHERE year(o.order_purchase_timestamp) = 2016), 0) AS DECIMAL(28,2)) AS rev_2016,
       CAST(coalesce(sum(f.price) FILTER (WHERE year(o.order_purchase_timestamp) = 2017), 0) AS DECIMAL(28,2)) AS rev_2017,
       CAST(coalesce(sum(f.price) FILTER (WHERE year(o.order_purchase_timestamp) = 2018), 0) AS DECIMAL(28,2)) AS rev_2018
FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id
LEFT JOIN fact_orders o ON f.order_id = o.order_id GROUP BY 1""")


def cumulative_monthly_revenue(fact_orders: DataFrame) -> DataFrame:
    """Monthly item revenue with running total and change from the previous observed month."""
    m = monthly_item_revenue(fact_orders)
    w = Window.orderBy("month")
    return m.select("month", "revenue",
                    F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY).alias("cumulative"),
                    (F.col("revenue") - F.lag("revenue").over(w)).cast(MONEY).alias("prev_change"))


CUMULATIVE_MONTHLY_REVENUE_SQL = q.with_ctes(gold_ctes("fact_orders"), """
SELECT month, revenue,
       CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DECIMAL(28,2)) AS prev_change
FROM (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
             CAST(sum(coalesce(total_price, 0)) AS DECIMAL(28,2)) AS revenue
      FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)""")


def customer_purchase_gaps(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Days between each order of a person and their previous one (by purchase time, then
    order id)."""
    po = _dated_person_orders(fact_orders, dim_customers).select(
        "customer_unique_id", "order_id", "order_purchase_timestamp")
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    df = po.select("*", F.lag("order_id").over(w).alias("prev_order_id"),
                   F.lag("order_purchase_timestamp").over(w).alias("prev_ts"))
    return df.where(F.col("prev_order_id").isNotNull()).select(
        "customer_unique_id", "order_id", "prev_order_id",
        days_between("prev_ts", "order_purchase_timestamp").alias("gap_days"))


CUSTOMER_PURCHASE_GAPS_SQL = q.with_ctes(gold_ctes("fact_orders", "dim_customers"), f"""
SELECT customer_unique_id, order_id, prev_order_id, {q.frac_days('prev_ts', 'order_purchase_timestamp')} AS gap_days
FROM (SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
             lag(o.order_id) OVER w AS prev_order_id, lag(o.order_purchase_timestamp) OVER w AS prev_ts
      FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE o.order_purchase_timestamp IS NOT NULL
      WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id))
WHERE prev_order_id IS NOT NULL""")


def top_products_per_category(fact_order_items: DataFrame, dim_products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the largest item revenue in each English category."""
    rev = items_with_english_category(fact_order_items, dim_products) \
        .groupBy("product_category_name_english", "product_id").agg(_money_sum("price").alias("revenue"))
    top = top_k_per_group(rev, ["product_category_name_english"],
                          [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return top.select("product_category_name_english", "rank", "product_id", "revenue")


TOP_PRODUCTS_PER_CATEGORY_SQL = q.with_ctes(gold_ctes("fact_order_items", "dim_products"), """
SELECT product_category_name_english, rank, product_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_category_name_english ORDER BY revenue DESC, product_id)
         AS INTEGER) AS rank
  FROM (SELECT p.product_category_name_english, f.product_id, CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue
        FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id GROUP BY 1, 2))
WHERE rank <= 3""")


def review_response_time_by_score(reviews: DataFrame) -> DataFrame:
    """Mean hours from review creation to answer per score, and answers before creation."""
    c, a = F.col("review_creation_date"), F.col("review_answer_timestamp")
    df = reviews.where(F.col("review_score").isNotNull() & c.isNotNull() & a.isNotNull())
    return df.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(hours_between(c, a)).alias("avg_hours"),
        F.count_if(a < c).alias("negative_answers"))


REVIEW_RESPONSE_TIME_BY_SCORE_SQL = q.with_ctes(silver_ctes_for("reviews"), f"""
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews,
       avg({q.frac_hours('review_creation_date', 'review_answer_timestamp')}) AS avg_hours,
       CAST(count(*) FILTER (WHERE review_answer_timestamp < review_creation_date) AS BIGINT) AS negative_answers
FROM silver_reviews
WHERE review_score IS NOT NULL AND review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
GROUP BY 1""")


def freight_ratio_by_state(fact_order_items: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Freight as a share of item price per customer state."""
    agg = _with_customer_state(fact_order_items, dim_customers).groupBy("customer_state").agg(
        _money_sum("price").alias("price"), _money_sum("freight_value").alias("freight"))
    return agg.withColumn("freight_ratio",
                          F.col("freight").cast("double") / F.nullif(F.col("price").cast("double"), F.lit(0.0)))


FREIGHT_RATIO_BY_STATE_SQL = q.with_ctes(gold_ctes("fact_order_items", "dim_customers"), """
SELECT customer_state, price, freight, CAST(freight AS DOUBLE) / nullif(CAST(price AS DOUBLE), 0) AS freight_ratio
FROM (SELECT c.customer_state, CAST(sum(f.price) AS DECIMAL(28,2)) AS price,
             CAST(sum(f.freight_value) AS DECIMAL(28,2)) AS freight
      FROM fact_order_items f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY 1)""")


def seller_customer_flows(fact_order_items: DataFrame, dim_customers: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Lines, orders, mean freight and mean floored delivery days per (seller state,
    customer state); null states are ordinary groups.

    Lines are added up by order first, which needs no shuffle where both facts lie in buckets of ``order_id``.
    The sums then move once, to their customer. An order's id goes with them only if the order is listed
    several times, as it could else be counted twice in a pair."""
    pair = ["seller_state", "customer_state"]
    days = elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
    orders = fact_orders.groupBy("order_id").agg(F.sum(days).alias("days"), F.count(days).alias("dated"), F.count("*").alias("listed"))
    sums = fact_order_items.groupBy("order_id", "customer_id", "seller_state").agg(
        F.count("*").alias("lines"), F.count("freight_value").alias("charged"), F.sum(F.col("freight_value").cast("double")).alias("freight"))
    sums = sums.join(orders, "order_id", "left").select(
        "customer_id", "seller_state", "lines", "charged", "freight", "days", "dated",
        F.col("order_id").isNotNull().cast("bigint").alias("orders"), F.when(F.col("listed") > 1, F.col("order_id")).alias("repeated"))
    # A customer listed twice in a state repeats the lines there, but not the orders.
    states = dim_customers.repartition("customer_id").groupBy("customer_id", "customer_state").agg(F.count("*").alias("copies"))
    located = sums.join(states, "customer_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    by_line, by_order = ["lines", "charged", "freight"], ["orders", "days", "dated"]
    totals = located.groupBy(*pair, "repeated").agg(
        *[F.sum(F.col(c) * F.col("copies")).alias(c) for c in by_line],
        *[F.when(F.col("repeated").isNull(), F.sum(c)).otherwise(F.max(c)).alias(c) for c in by_order])
    return totals.groupBy(*pair).agg(*[F.sum(c).alias(c) for c in by_line + by_order]).select(
        *pair, "lines", "orders", F.try_divide("freight", "charged").alias("avg_freight"),
        F.try_divide("days", "dated").alias("avg_delivery_days"))


SELLER_CUSTOMER_FLOWS_SQL = q.with_ctes(gold_ctes("fact_order_items", "dim_customers", "fact_orders"), f"""
SELECT a.seller_state, a.customer_state, a.lines, a.orders, a.avg_freight, d.avg_delivery_days
FROM (SELECT f.seller_state, c.customer_state, CAST(count(*) AS BIGINT) AS lines,
             CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders, avg(CAST(f.freight_value AS DOUBLE)) AS avg_freight
      FROM fact_order_items f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY 1, 2) a
LEFT JOIN (
  SELECT seller_state, customer_state, avg(d) AS avg_delivery_days FROM (
    SELECT DISTINCT f.seller_state, c.customer_state, f.order_id
    FROM fact_order_items f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id) p
  JOIN (SELECT order_id, {q.floor_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS d
        FROM fact_orders) o ON p.order_id = o.order_id
  GROUP BY 1, 2) d
ON a.seller_state IS NOT DISTINCT FROM d.seller_state AND a.customer_state IS NOT DISTINCT FROM d.customer_state""")


def delivery_distance_by_state(fact_order_items: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame,
                               geolocation: DataFrame) -> DataFrame:
    """Mean and maximum great-circle distance from the seller's to the customer's zip
    centroid, per customer state."""
    from mercato.functions import haversine_km

    cust = dim_customers.select("customer_id", "customer_state", F.col("geolocation_lat").alias("c_lat"),
                                F.col("geolocation_lng").alias("c_lng"))
    sell = dim_sellers.join(geolocation, dim_sellers["seller_zip_code_prefix"] == geolocation["geolocation_zip_code_prefix"],
                            "inner").select("seller_id", F.col("geolocation_lat").alias("s_lat"),
                                            F.col("geolocation_lng").alias("s_lng"))
    df = fact_order_items.select("customer_id", "seller_id") \
        .join(cust, "customer_id", "inner").join(sell, "seller_id", "inner") \
        .where(F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull()
               & F.col("s_lat").isNotNull() & F.col("s_lng").isNotNull())
    km = haversine_km("s_lat", "s_lng", "c_lat", "c_lng")
    return df.groupBy("customer_state").agg(F.count(F.lit(1)).alias("lines"), F.avg(km).alias("avg_km"),
                                            F.max(km).alias("max_km"))


DELIVERY_DISTANCE_BY_STATE_SQL = q.with_ctes({**gold_ctes("fact_order_items", "dim_customers", "dim_sellers"),
                                              **silver_ctes_for("geolocation")}, """
SELECT customer_state, CAST(count(*) AS BIGINT) AS lines, avg(km) AS avg_km, max(km) AS max_km FROM (
  SELECT c.customer_state,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(c.geolocation_lat) - radians(g.geolocation_lat)) / 2), 2)
           + cos(radians(g.geolocation_lat)) * cos(radians(c.geolocation_lat))
             * pow(sin((radians(c.geolocation_lng) - radians(g.geolocation_lng)) / 2), 2)))) AS km
  FROM fact_order_items f JOIN dim_customers c ON f.customer_id = c.customer_id
  JOIN dim_sellers s ON f.seller_id = s.seller_id
  JOIN silver_geolocation g ON s.seller_zip_code_prefix = g.geolocation_zip_code_prefix
  WHERE c.geolocation_lat IS NOT NULL AND c.geolocation_lng IS NOT NULL
    AND g.geolocation_lat IS NOT NULL AND g.geolocation_lng IS NOT NULL)
GROUP BY 1""")


def order_status_funnel(fact_orders: DataFrame) -> DataFrame:
    """Orders, orders with items, item revenue and share of all orders per status."""
    agg = fact_orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.count("nums_items").alias("with_items"),
        _money_sum(_zero_if_null("total_price")).alias("revenue"))
    total = agg.agg(F.sum("orders").alias("__all"))
    return agg.crossJoin(F.broadcast(total)).select(
        "order_status", "orders", "with_items", "revenue", (F.col("orders") / F.col("__all")).alias("share"))


ORDER_STATUS_FUNNEL_SQL = q.with_ctes(gold_ctes("fact_orders"), """
SELECT order_status, orders, with_items, revenue, orders / sum(orders) OVER () AS share
FROM (SELECT order_status, CAST(count(*) AS BIGINT) AS orders, CAST(count(nums_items) AS BIGINT) AS with_items,
             CAST(sum(coalesce(total_price, 0)) AS DECIMAL(28,2)) AS revenue FROM fact_orders GROUP BY 1)""")


def basket_size_distribution(fact_orders: DataFrame) -> DataFrame:
    """Orders and mean item total per number of lines (0 for orders without items)."""
    return fact_orders.groupBy(F.coalesce(F.col("nums_items"), F.lit(0)).cast("bigint").alias("nums_items")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("total_price").cast("double")).alias("avg_total_price"))


BASKET_SIZE_DISTRIBUTION_SQL = q.with_ctes(gold_ctes("fact_orders"), """
SELECT CAST(coalesce(nums_items, 0) AS BIGINT) AS nums_items, CAST(count(*) AS BIGINT) AS orders,
       avg(CAST(total_price AS DOUBLE)) AS avg_total_price
FROM fact_orders GROUP BY 1""")


def daily_revenue_anomalies(fact_orders: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Purchase days whose item revenue is more than ``threshold`` population standard
    deviations from the mean of the previous ``days`` calendar days (absent days count 0)."""
    daily = fact_orders.where(F.col("order_purchase_timestamp").isNotNull()) \
        .groupBy(F.to_date("order_purchase_timestamp").alias("day")) \
        .agg(_money_sum(_zero_if_null("total_price")).alias("revenue"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    series = calendar.join(daily, "day", "left") \
        .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)))
    w = Window.orderBy("day")
    trailing = w.rowsBetween(-days, -1)
    rev = F.col("revenue").cast("double")
    df = series.select("day", "revenue", F.row_number().over(w).alias("__pos"),
                       F.avg(rev).over(trailing).alias("trailing_mean"),
                       F.stddev_pop(rev).over(trailing).alias("trailing_std"))
    df = df.where((F.col("__pos") > days) & (F.col("trailing_std") > 0))
    z = (F.col("revenue").cast("double") - F.col("trailing_mean")) / F.col("trailing_std")
    return df.select("day", "revenue", "trailing_mean", "trailing_std", z.alias("z")) \
        .where(F.abs(F.col("z")) > threshold)


DAILY_REVENUE_ANOMALIES_SQL = q.with_ctes(gold_ctes("fact_orders"), """
SELECT day, revenue, trailing_mean, trailing_std, (CAST(revenue AS DOUBLE) - trailing_mean) / trailing_std AS z
FROM (
  SELECT day, revenue, row_number() OVER w AS pos,
         avg(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_mean,
         stddev_pop(CAST(revenue AS DOUBLE)) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS trailing_std
  FROM (SELECT CAST(cal.day AS DATE) AS day, CAST(coalesce(d.revenue, 0) AS DECIMAL(28,2)) AS revenue
        FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day
              FROM (SELECT CAST(order_purchase_timestamp AS DATE) AS day FROM fact_orders
                    WHERE order_purchase_timestamp IS NOT NULL)) cal
        LEFT JOIN (SELECT CAST(order_purchase_timestamp AS DATE) AS day, sum(coalesce(total_price, 0)) AS revenue
                   FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1) d
        ON CAST(cal.day AS DATE) = d.day)
  WINDOW w AS (ORDER BY day))
WHERE pos > 28 AND trailing_std > 0 AND abs((CAST(revenue AS DOUBLE) - trailing_mean) / trailing_std) > 3""")
