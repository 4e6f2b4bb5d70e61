"""Silver, gold and report results equal their reference SQL on the odd tables (nulls,
repeated rows and repeated keys)."""

import pytest

from mercato.plans import reports as R
from mercato.plans.gold import GOLD_SQL
from mercato.plans.silver import SILVER_SQL
from tests.oracle import frames_equal


@pytest.mark.parametrize("name", list(SILVER_SQL))
def test_silver_matches_sql(lake, odd, name):
    ok, msg = frames_equal(lake.silver(name), SILVER_SQL[name], odd)
    assert ok, msg


@pytest.mark.parametrize("name", list(GOLD_SQL))
def test_gold_matches_sql(lake, odd, name):
    ok, msg = frames_equal(lake.gold(name), GOLD_SQL[name], odd)
    assert ok, msg


def test_reports_match_sql(lake, odd):
    g = lake.gold
    cases = [
        (R.top_categories_by_revenue(g("fact_order_items"), g("dim_products")), R.TOP_CATEGORIES_BY_REVENUE_SQL),
        (R.monthly_revenue(g("fact_orders")), R.MONTHLY_REVENUE_SQL),
        (R.delivery_days_by_review_score(g("fact_orders")), R.DELIVERY_DAYS_BY_REVIEW_SCORE_SQL),
        (R.cohort_retention(g("fact_orders"), g("dim_customers")), R.COHORT_RETENTION_SQL),
        (R.revenue_rollup_state_city(g("fact_order_items")), R.REVENUE_ROLLUP_STATE_CITY_SQL),
    ]
    for df, sql in cases:
        ok, msg = frames_equal(df, sql, odd)
        assert ok, msg


def test_fact_grain_and_revenue_agree(lake):
    from pyspark.sql import functions as F
    fo, fi = lake.gold("fact_orders"), lake.gold("fact_order_items")
    assert fo.count() == lake.silver("orders").count()
    assert fi.count() == lake.silver("order_items").count()
    a = fo.agg(F.sum("total_price")).collect()[0][0]
    b = fi.agg(F.sum("price")).collect()[0][0]
    assert a == b


def test_results_survive_repartitioning(lake, odd, spark):
    from mercato.plans.silver import clean_geolocation
    from mercato.sources.bronze import read_bronze
    pings = read_bronze(spark, odd, "geolocation_data", file_order=True).repartition(7)
    ok, msg = frames_equal(clean_geolocation(pings), SILVER_SQL["geolocation"], odd)
    assert ok, msg
