"""What sellers and sales channels bring: records as known at each sale, late deliveries, and the
value of customers by the channel that won them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import normalize_text
from mercato.operators.ordering import totals_before
from mercato.operators.relational import keep_latest
from mercato.plans import sqltext as q
from mercato.plans.silver import REVIEW_WINNER, parse_reviews, silver_ctes_for

RECORD = ("prior_orders", "prior_delivered", "prior_late", "prior_reviews", "prior_score")


def seller_history_at_purchase(orders: DataFrame, items: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """One row per order and seller: the seller's record just before the purchase.

    Everything that changes a record is an event with a time: a sale, its delivery, a review, and the
    newer copy that takes a review's place. An event counts once both it and the sale that it belongs
    to have happened. A record is then the sum over the seller's earlier events."""
    sales = items.select("order_id", "seller_id").distinct().join(orders.where("order_purchase_timestamp is not null"), "order_id").select(
        "order_id", "seller_id", F.col("order_purchase_timestamp").alias("sold"), F.col("order_delivered_customer_date").alias("delivered"),
        F.col("order_estimated_delivery_date").alias("promised"))

    def events(rows: DataFrame, time, **values) -> DataFrame:
        return rows.select("seller_id", F.greatest("sold", time).alias("at"),
                           *[F.coalesce(values.get(v, F.lit(0)), F.lit(0)).cast("long").alias(v) for v in RECORD])

    late = (F.col("delivered") > F.col("promised")).cast("int")
    dated = parse_reviews(raw_reviews).where("review_creation_date is not null")
    copies = keep_latest(dated, ["review_id", "review_creation_date"], REVIEW_WINNER[1:])
    following = F.lead("review_creation_date").over(Window.partitionBy("review_id").orderBy("review_creation_date"))
    known = copies.withColumn("replaced", following).where("review_score is not null").select(
        "order_id", "review_score", F.col("review_creation_date").alias("created"), "replaced")
    reviewed = sales.join(known, "order_id")
    happened = reduce(DataFrame.union, [
        events(sales, F.col("sold"), prior_orders=F.lit(1)),
        events(sales.where("delivered is not null"), F.col("delivered"), prior_delivered=F.lit(1), prior_late=late),
        events(reviewed, F.col("created"), prior_reviews=F.lit(1), prior_score=F.col("review_score")),
        events(reviewed.where("replaced is not null"), F.col("replaced"), prior_reviews=F.lit(-1), prior_score=-F.col("review_score"))])
    records = totals_before(happened, "seller_id", "at", RECORD)
    mean = F.when(F.col("prior_reviews") > 0, F.col("prior_score") / F.col("prior_reviews"))
    return sales.join(records.withColumnRenamed("at", "sold"), ["seller_id", "sold"]).select(
        "order_id", "seller_id", F.col("sold").alias("order_purchase_timestamp"), *RECORD[:4], mean.alias("prior_avg_score"))


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, the lines delivered late, by whether the seller handed them over in time."""
    late = orders.where("order_delivered_customer_date > order_estimated_delivery_date").select(
        "order_id", F.col("order_delivered_carrier_date").alias("handed_over"))
    in_time = F.col("handed_over") <= F.col("shipping_limit_date")
    return items.join(late, "order_id").groupBy("seller_id").agg(
        F.count("*").alias("late_lines"), F.count_if(~in_time).alias("late_handovers"), F.count_if(in_time).alias("carrier_delays"),
        F.count_if(in_time.isNull()).alias("unknown"))


def customer_value_by_first_channel(customers: DataFrame, orders: DataFrame, items: DataFrame, checkouts: DataFrame) -> DataFrame:
    """People by the channel of their first order, with all that they ordered since."""
    spent = items.groupBy("order_id").agg(F.sum("price").alias("spent"))
    bought = orders.where("order_purchase_timestamp is not null").join(spent, "order_id", "left").join(customers, "customer_id")
    people = bought.groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchase_timestamp", "order_id")).order_id.alias("order_id"), F.count("*").alias("orders"),
        F.sum("spent").alias("spent"))
    channel = normalize_text("sales_channel")
    won = people.join(checkouts.select("order_id", F.when(channel != "", channel).alias("channel")), "order_id", "left")
    return won.groupBy(F.coalesce("channel", F.lit("unknown")).alias("sales_channel")).agg(
        F.count("*").alias("people"), F.count_if(F.col("orders") > 1).alias("repeat_people"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


# Reference SQL (DuckDB), over the raw tables.

_SALES = """
SELECT DISTINCT i.order_id, i.seller_id, o.order_purchase_timestamp AS sold, o.order_delivered_customer_date AS delivered,
       o.order_estimated_delivery_date AS promised
FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id WHERE o.order_purchase_timestamp IS NOT NULL"""
_DATED_REVIEWS = f"""
SELECT *, row_number() OVER (ORDER BY created, answered NULLS LAST, order_id, review_score NULLS FIRST) AS place FROM (
  SELECT review_id, order_id, review_score, {q.ts('review_creation_date')} AS created, {q.ts('review_answer_timestamp')} AS answered
  FROM order_reviews) WHERE created IS NOT NULL"""
SELLER_HISTORY_AT_PURCHASE_SQL = q.with_ctes(
    {**silver_ctes_for("orders", "order_items"), "sales": _SALES, "dated": _DATED_REVIEWS,
     "before": "SELECT t.order_id AS at_order, t.sold AS at_time, p.* FROM sales t JOIN sales p ON p.seller_id = t.seller_id AND p.sold < t.sold",
     "known": """SELECT b.at_order, b.seller_id, v.review_score FROM before b JOIN dated v ON v.order_id = b.order_id AND v.created < b.at_time
WHERE NOT EXISTS (SELECT 1 FROM dated w WHERE w.review_id = v.review_id AND w.created < b.at_time AND w.place > v.place)"""}, """
SELECT t.order_id, t.seller_id, t.sold AS order_purchase_timestamp, coalesce(n, 0) AS prior_orders, coalesce(d, 0) AS prior_delivered,
       coalesce(l, 0) AS prior_late, coalesce(k, 0) AS prior_reviews, score AS prior_avg_score
FROM sales t
LEFT JOIN (SELECT at_order, seller_id, count(*) AS n, count(*) FILTER (WHERE delivered < at_time) AS d,
                  count(*) FILTER (WHERE delivered < at_time AND delivered > promised) AS l FROM before GROUP BY ALL) b
  ON b.at_order = t.order_id AND b.seller_id = t.seller_id
LEFT JOIN (SELECT at_order, seller_id, count(review_score) AS k, avg(review_score) AS score FROM known GROUP BY ALL) r
  ON r.at_order = t.order_id AND r.seller_id = t.seller_id""")

LATE_DELIVERY_CAUSES_SQL = q.with_ctes(silver_ctes_for("orders", "order_items"), """
SELECT seller_id, count(*) AS late_lines,
       count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late_handovers,
       count(*) FILTER (WHERE order_delivered_carrier_date <= shipping_limit_date) AS carrier_delays,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL OR shipping_limit_date IS NULL) AS unknown
FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
WHERE order_delivered_customer_date > order_estimated_delivery_date GROUP BY seller_id""")

CUSTOMER_VALUE_BY_FIRST_CHANNEL_SQL = q.with_ctes(silver_ctes_for("orders"), f"""
SELECT coalesce(nullif({q.norm('k.sales_channel')}, ''), 'unknown') AS sales_channel, count(*) AS people,
       count(*) FILTER (WHERE p.orders > 1) AS repeat_people, CAST(sum(p.orders) AS BIGINT) AS orders,
       CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM (SELECT customer_unique_id, arg_min(o.order_id, (order_purchase_timestamp, o.order_id)) AS order_id, count(*) AS orders,
             sum((SELECT sum(price) FROM order_items i WHERE i.order_id = o.order_id)) AS revenue
      FROM silver_orders o JOIN customers_info c ON o.customer_id = c.customer_id
      WHERE order_purchase_timestamp IS NOT NULL GROUP BY customer_unique_id) p
LEFT JOIN order_checkouts k ON p.order_id = k.order_id GROUP BY 1""")
