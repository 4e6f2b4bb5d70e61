"""The lake follows its raw tables, counts figures while writing, keeps orders in buckets and resumes."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.operators.ordering import sort_rows, sorted_nulls_last, totals_before, with_positions
from mercato.operators.cleaning import column_medians
from mercato.plans.lake import TABLES, Lake
from mercato.plans.pipeline import StoppedEarly, refresh_changed, row_digests, run_medallion
from mercato.plans.publish import CatalogWarehouse, JdbcWarehouse, ValidationFailed, load_warehouse
from mercato.plans.reports import seller_customer_flows
from mercato.plans.sellers import customer_value_by_first_channel, late_delivery_causes, seller_history_at_purchase
from mercato.plans.takeover import read_silver_csv
from mercato.schemas import BRONZE_TABLES, bronze_schema, silver_schema
from mercato.sources import read_table


@pytest.fixture
def raw(spark, tiny):
    """A folder of small raw tables that the test may add rows to."""
    folder = tempfile.mkdtemp(prefix="mercato-raw-", dir="/tmp")
    for name in BRONZE_TABLES:
        read_table(spark, tiny, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def deliver(spark, folder, name, *rows):
    spark.createDataFrame(list(rows), bronze_schema(name)).write.mode("append").parquet(f"{folder}/{name}.parquet")


def order(id, bought="2018-01-05 10:00:00"):
    return id, "made-up customer", "delivered", bought, bought, bought, bought, bought


def test_new_raw_rows_reach_every_report(spark, raw):
    def delivered():
        return sum(r.orders for r in jobs.order_status_funnel(spark, raw).collect())

    before = delivered()
    deliver(spark, raw, "orders_info", order("new order"))
    assert delivered() == before + 1
    deliver(spark, raw, "orders_info", order("another"))
    jobs.clean_orders(spark, raw)
    assert delivered() == before + 2
    checks = {r.check: r.violations for r in jobs.check_gold_customers_orders(spark, raw).collect()}
    assert checks["fact_orders_row_count"] == 0 and checks["fact_orders_customer_exists"] >= 2


def test_a_delivery_rebuilds_only_what_it_affects(spark, raw):
    lake = Lake(spark, raw, tempfile.mkdtemp(prefix="mercato-lake-", dir="/tmp"))
    assert set(lake.refresh()) == set(TABLES) and lake.refresh() == []
    rows = lake.figures("silver", "orders")["rows"]
    deliver(spark, raw, "orders_info", order("new"), order("newer", None))
    report = {r.table_name: r for r in refresh_changed(lake).collect()}
    assert {n for n, r in report.items() if r.rebuilt} == {"orders", "fact_orders", "fact_order_items"}
    assert tuple(report["orders"]) == ("orders", True, rows, rows + 2, 2, 0)
    assert tuple(report["fact_order_items"])[4:] == (0, 0) and tuple(report["sellers"])[4:] == (0, 0)


def test_rows_have_one_digest_only_if_they_are_equal(spark):
    day = dt.datetime(2018, 1, 5, 10)
    rows = [("a", None, 0.0, day), ("a", None, -0.0, day), ("a", "", 0.0, day), (None, "a", 0.0, day), ("a", None, None, day),
            ("a", None, 0.0, day + dt.timedelta(microseconds=1)), ('a","y":"b', None, 0.0, day), ("a", "b", 0.0, day)]
    digests = [bytes(r._row) for r in row_digests(spark.createDataFrame(rows, "x string, y string, z double, t timestamp_ntz").coalesce(1), 1).collect()]
    assert digests[0] == digests[1] and len(set(digests)) == len(rows) - 1 and {len(d) for d in digests} == {16}


def test_stored_tables_halve_the_space_of_ids(spark, raw):
    lake = Lake(spark, raw, tempfile.mkdtemp(prefix="mercato-lake-", dir="/tmp"))
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("order_id")).coalesce(1)
    lake.save("gold", "ids", ids)
    path = lake.record("gold/ids").path
    assert sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path) if f.endswith(".parquet")) < 20_000 * 24


def test_figures_equal_counts_of_the_written_tables(spark, lake):
    items, orders, payments = (lake.silver(n) for n in ("order_items", "orders", "payments"))
    assert lake.figures("silver", "order_items") == {"rows": items.count(), "price_not_positive": items.where("price <= 0").count(),
                                                     "freight_negative": items.where("freight_value < 0").count()}
    assert lake.figures("silver", "orders")["approved_before_purchase"] == orders.where("order_approved_at < order_purchase_timestamp").count()
    keys = payments.select("order_id", "payment_sequential")
    assert lake.figures("silver", "payments")["duplicate_key_pairs"] == keys.count() - keys.distinct().count() > 0
    assert lake.figures("silver", "translation") == {"rows": 71, "distinct_product_category_name": 71, "distinct_product_category_name_english": 71}
    assert lake.figures("gold", "fact_orders")["null_review_score"] == lake.gold("fact_orders").where("review_score is null").count()


def test_order_facts_are_joined_without_a_shuffle(spark, lake):
    for name in ("orders", "order_items", "payments", "reviews"):
        lake.silver(name)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lake.plan("gold", "fact_orders")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_large_tables_move_once_for_each_key(spark, lake, odd):
    """Without broadcasts, as for large tables: reviews move to their id and their order, lines to their product, seller and order,
    and for the flows between states only sums of lines move, to their customer, and the customers."""
    facts = [lake.gold(name) for name in ("fact_order_items", "dim_customers", "fact_orders")]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def moves(df):
            return re.findall(r"Exchange hashpartitioning\(([a-z_]+)", df._jdf.queryExecution().executedPlan().toString())

        reviews = lake.plan("silver", "reviews").repartition(lake.buckets, "order_id")
        assert sorted(moves(reviews)) == ["order_id", "review_id"]
        lines = lake.plan("gold", "fact_order_items").repartition(lake.buckets, "order_id")
        assert sorted(moves(lines)) == ["order_id", "product_id", "product_id", "seller_id", "seller_id"]
        flows = seller_customer_flows(*facts)
        assert sorted(moves(flows)) == ["customer_id", "customer_id", "seller_state", "seller_state"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_stopped_run_goes_on_where_it_stopped(spark, raw):
    root = tempfile.mkdtemp(prefix="mercato-lake-", dir="/tmp")
    with pytest.raises(StoppedEarly):
        run_medallion(Lake(spark, raw, root, "run"), stop_after="gold/dim_customers")
    stopped = Lake(spark, raw, root, "run")
    done = {k: stopped.record(k).path for k in TABLES if stopped.record(k)}
    assert "gold/dim_customers" in done and "gold/fact_orders" not in done
    report = run_medallion(Lake(spark, raw, root, "run"))
    resumed = Lake(spark, raw, root, "run")
    assert report.count() == 60 and {k: resumed.record(k).path for k in done} == done
    spark.sql(f"DROP TABLE {Lake._table(resumed.record('silver/orders').path)}")  # as in another session
    assert resumed.silver("orders").count() == resumed.figures("silver", "orders")["rows"]


def test_a_failed_load_leaves_readers_the_old_tables(spark):
    class Breaking(CatalogWarehouse):
        def stage(self, name, df):
            if name == "b":
                raise ConnectionError("made-up failure")
            return super().stage(name, df)

    folder = tempfile.mkdtemp(prefix="mercato-warehouse-", dir="/tmp")
    warehouse = jobs.catalog_warehouse(spark, folder, "load_test")
    report = load_warehouse({"a": spark.range(1), "b": spark.range(2)}, warehouse)
    assert {tuple(r) for r in report.collect()} == {("a", 1), ("b", 2)}
    new = {"a": spark.range(5), "b": spark.range(6).withColumn("more", F.lit(1))}
    with pytest.raises(ConnectionError):
        load_warehouse(new, Breaking(folder, "load_test"))
    with pytest.raises(ValidationFailed):
        load_warehouse(new, warehouse, spark.createDataFrame([("FAIL",)], "status string"), refuse_on_failure=True)
    assert [warehouse.read(spark, t).count() for t in "ab"] == [1, 2]
    load_warehouse(new, warehouse)
    assert [warehouse.read(spark, t).count() for t in "ab"] == [5, 6]


def test_a_database_swaps_tables_in_one_go():
    assert JdbcWarehouse.swap({"t": "t__new"}) == [
        "ALTER TABLE IF EXISTS t RENAME TO t__old", "ALTER TABLE t__new RENAME TO t", "DROP TABLE IF EXISTS t__old"]


@pytest.mark.parametrize("ascending", [True, False])
def test_sorted_tables_keep_nulls_last_and_skip_other_months(spark, ascending):
    rows = [(i, None if i % 50 == 0 else dt.datetime(2017, 1 + i % 12, 1 + i % 7)) for i in range(3000)]
    order = sorted_nulls_last(["t"], ascending, ["i"])
    path = tempfile.mkdtemp(prefix="mercato-sort-", dir="/tmp") + "/t"
    sort_rows(spark.createDataFrame(rows, "i int, t timestamp_ntz").repartition(5), order, parts=12).write.parquet(path)
    table = spark.read.parquet(path)
    found = [tuple(r)[:2] for r in with_positions(table, "n").orderBy("n").collect()]
    dated = sorted((r for r in rows if r[1]), key=lambda r: ((r[1] - dt.datetime(2017, 1, 1)) * (1 if ascending else -1), r[0]))
    assert found == dated + [r for r in rows if not r[1]]
    assert [r.n for r in with_positions(table, "n").orderBy("n").collect()] == list(range(1, 3001))
    june = table.where("t >= '2017-06-01' and t < '2017-07-01'").select(F.input_file_name()).distinct().count()
    assert june <= 3 < len([f for f in os.listdir(path) if f.endswith(".parquet")])


def test_medians_are_exact(spark):
    import random
    random.seed(2)
    rows = [(random.gauss(0, 1), i % 3, None, i) for i in range(30_001)] + [(None, None, None, None)]
    df = spark.createDataFrame(rows, "a double, b int, c double, d long")
    for part in (df, df.where("d > 0"), df.where("d < 2"), df.where("d < 1"), df.where("d < 0")):
        for accuracy in (100, 10_000):
            assert column_medians(part, df.columns, accuracy).first() == part.agg(*[F.median(c) for c in df.columns]).first()


def test_totals_before_are_strictly_earlier(spark):
    day = dt.datetime(2020, 1, 1)
    rows = [("a", day, 1), ("a", day, 2), ("a", day + dt.timedelta(hours=5), 4), ("a", day + dt.timedelta(days=9), 8), ("b", day, 16)]
    got = {(r.k, r.t): r.v for r in totals_before(spark.createDataFrame(rows, "k string, t timestamp_ntz, v long"), "k", "t", ["v"]).collect()}
    assert got == {("a", day): 0, ("a", day + dt.timedelta(hours=5)): 3, ("a", day + dt.timedelta(days=9)): 7, ("b", day): 0}


def test_seller_records_don_t_look_ahead(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, silver_schema(name))

    def day(n):
        return dt.datetime(2018, 1, n)

    # Made-up orders: 1 is delivered late on the 9th, 2 is bought before that, 3 after it.
    orders = table("orders", [(i, "c", "delivered", bought, None, handed, came, due, False) for i, bought, handed, came, due in [
        ("1", day(1), day(4), day(9), day(5)), ("2", day(5), None, day(6), day(5)), ("3", day(10), None, None, None), ("4", None, None, None, None)]])
    items = table("order_items", [(o, n, "p", s, day(3), None, None) for o, n, s in [("1", 1, "s"), ("1", 2, "s"), ("2", 1, "s"), ("3", 1, "s"), ("3", 2, "z"), ("4", 1, "s")]])
    reviews = spark.createDataFrame([("r", "1", 2, None, None, "2018-01-04 00:00:00", None), ("r", "1", 5, None, None, "2018-01-07 00:00:00", None),
                                     ("q", "2", 4, None, None, "2018-01-10 00:00:00", None)], bronze_schema("order_reviews"))
    got = {(r.order_id, r.seller_id): tuple(r)[3:] for r in seller_history_at_purchase(orders, items, reviews).collect()}
    assert got == {("1", "s"): (0, 0, 0, 0, None), ("2", "s"): (1, 0, 0, 1, 2.0), ("3", "s"): (2, 2, 2, 1, 5.0), ("3", "z"): (0, 0, 0, 0, None)}
    assert [tuple(r) for r in late_delivery_causes(orders, items).collect()] == [("s", 3, 2, 0, 1)]

    people = spark.createDataFrame([("c", "p", None, None, None)], bronze_schema("customers_info"))
    checkouts = spark.createDataFrame([("1", " Email "), ("2", "app")], "order_id string, sales_channel string")
    assert [tuple(r) for r in customer_value_by_first_channel(people, orders, items, checkouts).collect()] == [("email", 1, 1, 3, 0)]


def test_silver_csv_keeps_texts_of_reviews(spark):
    folder = tempfile.mkdtemp(prefix="mercato-csv-", dir="/tmp")
    for name in ("customers", "geolocation", "sellers", "translation", "order_items", "products", "orders", "payments"):
        with open(f"{folder}/{name}", "w") as f:
            f.write(",".join(silver_schema(name).names) + "\n")
    with open(f"{folder}/sellers", "w") as f:
        f.write("seller_city,seller_id,seller_state,seller_zip_code_prefix\nNA,s,,01310\n")
    with open(f"{folder}/reviews", "w") as f:
        f.write('review_score,review_id,order_id,review_comment_title,review_comment_message\n,r,o,,"NA"\n4.0,q,o,null," two\nlines"\n')
    tables = read_silver_csv(spark, folder)
    assert [tuple(r) for r in tables["sellers"].collect()] == [("s", "01310", None, None)]
    assert {r.review_id: (r.review_score, r.review_comment_title, r.review_comment_message) for r in tables["reviews"].collect()} == {
        "r": (None, "", "NA"), "q": (4, "null", " two\nlines")}
