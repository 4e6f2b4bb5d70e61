"""Reports and profiles on a small made-up shop, with expected results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from mercato.operators import profiling as P
from mercato.operators.relational import find_orphans
from mercato.plans import reports as R
from mercato.plans.profiles import preview_orders


def rows(df):
    return {tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()}


@pytest.fixture(scope="module")
def shop(spark):
    """Ann buys twice under two customer ids, once late; Bob's order has no lines; one order has no date."""
    orders = spark.sql("""SELECT o order_id, c customer_id, s order_status, cast(b as timestamp_ntz) order_purchase_timestamp,
        cast(d as timestamp_ntz) order_delivered_customer_date, cast(e as timestamp_ntz) order_estimated_delivery_date,
        bigint(n) nums_items, cast(p as decimal(18,2)) total_price, cast(v as decimal(18,2)) total_payment_value, int(r) review_score FROM VALUES
        ('o1', 'a1', 'delivered', '2018-01-01 12:00:00', '2018-01-05 12:00:00', '2018-01-04 00:00:00', 2, 30, 35, 1),
        ('o2', 'a2', 'delivered', '2018-01-11 00:00:00', '2018-01-12 00:00:00', '2018-01-20 00:00:00', 1, 10, 12, 5),
        ('o3', 'b1', 'canceled', '2018-02-01 00:00:00', NULL, '2018-02-09 00:00:00', NULL, NULL, NULL, NULL),
        ('o4', 'b2', 'shipped', NULL, NULL, NULL, 1, 5, 5, 4) t(o, c, s, b, d, e, n, p, v, r)""")
    customers = spark.sql("SELECT * FROM VALUES ('a1', 'ann', 'SP'), ('a2', 'ann', 'RJ'), ('b1', 'bob', 'SP'), ('b2', 'bob', 'SP') "
                          "t(customer_id, customer_unique_id, customer_state)")
    items = spark.sql("""SELECT o order_id, c customer_id, p product_id, s seller_id, cast(x as decimal(10,2)) price, cast(f as decimal(10,2)) freight_value
        FROM VALUES ('o1', 'a1', 'p1', 's1', 20, 2), ('o1', 'a1', 'p2', 's1', 10, 1), ('o2', 'a2', 'p2', 's2', 10, 5), ('o4', 'b2', 'gone', 's1', 5, 0)
        t(o, c, p, s, x, f)""")
    products = spark.sql("SELECT * FROM VALUES ('p1', 'toys'), ('p2', 'toys') t(product_id, product_category_name_english)")
    return orders, customers, items, products


def test_order_reports(shop):
    orders = shop[0]
    assert rows(R.late_delivery_rate_by_month(orders)) == {("2018-01", 2, 1, 0.5, 1.5)}
    assert rows(R.order_status_funnel(orders)) == {
        ("delivered", 2, 2, D(40), 0.5), ("canceled", 1, 0, D(0), 0.25), ("shipped", 1, 1, D(5), 0.25)}
    assert rows(R.basket_size_distribution(orders)) == {(0, 1, None), (1, 2, 7.5), (2, 1, 30.0)}


def test_person_reports(shop):
    orders, customers = shop[:2]
    first, second, third = dt.datetime(2018, 1, 1, 12), dt.datetime(2018, 1, 11), dt.datetime(2018, 2, 1)
    assert rows(R.customer_lifetime_value(orders, customers)) == {("ann", 2, first, second, D(40), D(47)), ("bob", 2, third, third, D(5), D(5))}
    assert rows(R.rfm_values(orders, customers)) == {("ann", 22, 2, D(40)), ("bob", 1, 1, D(0))}
    assert rows(R.customer_purchase_gaps(orders, customers)) == {("ann", "o2", "o1", 9.5)}


def test_line_reports(shop):
    orders, customers, items, products = shop
    assert rows(R.seller_scorecard(items, orders)) == {("s1", 3, 2, D(35), 2.5, 1.0), ("s2", 1, 1, D(10), 5.0, 0.0)}
    assert rows(R.freight_ratio_by_state(items, customers)) == {("SP", D(35), D(3), 0.0857), ("RJ", D(10), D(5), 0.5)}
    assert rows(R.top_products_per_category(items, products)) == {("toys", 1, "p1", D(20)), ("toys", 2, "p2", D(20))}
    assert rows(find_orphans(items, products, "product_id").select("order_id")) == {("o4",)}


def test_flows_count_orders_once(spark, shop):
    """Besides the shop: order o5 is listed for two customers of one state, and one of them is listed twice."""
    orders, customers, items, _ = shop
    twice = spark.createDataFrame([("o5", "c1", 3), ("o5", "c2", 6)], "o string, c string, days int")
    bought = F.to_timestamp_ntz(F.lit("2018-01-01 00:00:00"))
    orders = orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date").union(
        twice.select("o", bought, bought + F.expr("make_dt_interval(days)")))
    customers = customers.select("customer_id", "customer_state").union(spark.sql("SELECT * FROM VALUES ('c1', 'BA'), ('c2', 'BA'), ('c2', 'BA')"))
    state = F.when(F.col("seller_id") == "s1", "PR")
    items = items.select("order_id", "customer_id", "freight_value", state.alias("seller_state")).union(
        twice.select("o", "c", F.col("days").cast("decimal(10,2)"), F.lit("PR"))).union(
        spark.sql("SELECT 'o6', NULL, cast(4 AS decimal(10,2)), NULL"))
    assert rows(R.seller_customer_flows(items, customers, orders)) == {
        ("PR", "SP", 3, 2, 1.0, 4.0), (None, "RJ", 1, 1, 5.0, 1.0), ("PR", "BA", 3, 1, 5.0, 4.5), (None, None, 1, 1, 4.0, None)}


def test_profiles(spark):
    df = spark.createDataFrame([("são paulo", 1), ("São Paulo", 1), (None, 1), ("12", 2), ("12", None)], "city string, n int")
    assert rows(P.profile_columns(df, "t")) == {("t", "city", "string", 5, 1, 4), ("t", "n", "int", 5, 1, 4)}
    assert rows(P.distinct_values(df, "n")) == {(1, 3), (2, 1), (None, 1)}
    assert rows(P.length_histogram(df, "city")) == {(9, 2), (2, 2)}
    assert rows(P.all_lowercase(df, "city")) == {(False, 3)}
    assert rows(P.all_lowercase(df.where("city LIKE 's%' OR city IS NULL"), "city")) == {(True, 0)}
    assert rows(P.profile_cardinality(df)) == {("city", 3), ("n", 2)}
    assert rows(P.surplus_rows(df, ["city"])) == {(1,)} and rows(P.surplus_rows(df.limit(0))) == {(0,)}


def test_preview_is_in_purchase_order(shop):
    assert [r.order_id for r in preview_orders(shop[0], 2).collect()] == ["o1", "o2"]
