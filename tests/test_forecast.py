"""The demand forecast against a repeat of the last known month, on months that it hasn't seen."""

from pyspark.sql import functions as F

from mercato.plans.learning import forecast_demand, monthly_category_demand

NAME = "product_category_name_english"


def test_forecast_beats_repeating_the_last_month(spark, sf001, tmp_path):
    from mercato.plans.lake import Lake
    lake = Lake(spark, sf001, str(tmp_path))
    demand = monthly_category_demand(*[lake.gold(t) for t in ("fact_order_items", "dim_products", "fact_orders")]).cache()
    first, last = demand.agg(F.min("m"), F.max("m")).first()
    off = {"forecast": 0.0, "repeat": 0.0}
    for known in range(last - 8, last - 3):  # five forecasts of three months each
        orders = {(r[NAME], r.m): r.orders for r in demand.collect()}
        for r in forecast_demand(demand.where(F.col("m") <= known)).collect():
            year, month = map(int, r.month.split("-"))
            real = orders.get((r[NAME], year * 12 + month - 1), 0)
            off["forecast"] += abs(r.forecast_orders - real)
            off["repeat"] += abs(orders.get((r[NAME], known), 0) - real)
    assert off["forecast"] < 0.9 * off["repeat"], off


def test_forecast_of_a_steady_a_growing_and_a_new_category(spark):
    rows = [("steady", m, 9) for m in range(24204, 24210)] + [("double", 24204 + i, 2 ** (i + 3) - 1) for i in range(6)] + [("new", 24209, 5)]
    found = {(r[0], r.months_ahead): r for r in forecast_demand(spark.createDataFrame(rows, f"{NAME} string, m int, orders bigint"), 2).collect()}
    assert found["steady", 1].month == "2017-07" and abs(found["steady", 2].forecast_orders - 9) < 1e-6
    assert abs(found["double", 2].forecast_orders - (2 ** 10 - 1)) < 1e-6
    assert found["new", 1].trailing_mean_orders == 5 / 6 and len(found) == 6
    one = forecast_demand(spark.createDataFrame([(None, 24204, 3)], f"{NAME} string, m int, orders bigint"), 1).collect()
    assert [round(r.forecast_orders, 6) for r in one] == [3]
    assert forecast_demand(spark.createDataFrame([], f"{NAME} string, m int, orders bigint")).collect() == []
