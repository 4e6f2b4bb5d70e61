"""Edge cases of the column functions and row-level operators, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from mercato.functions import clean_city, elapsed_days, parse_timestamp, zero_pad
from mercato.operators import cleaning as C
from mercato.operators import relational as R
from mercato.operators.profiling import surplus_rows
from mercato.plans.silver import GEOLOCATION_CITY_FIXES, clean_products, clean_reviews


def col(df, c):
    return [r[0] for r in df.select(c).collect()]


def test_zero_pad_never_truncates(spark):
    df = spark.createDataFrame([("1310",), ("01310",), ("123456",), (None,)], "z string")
    assert col(df.select(zero_pad("z").alias("z")), "z") == ["01310", "01310", "123456", None]


def test_city_normalization(spark):
    df = spark.createDataFrame([("\t São Paulo ",), ("SP",), ("sa£o paulo",), ("spa",), (None,),
                                ("4º centenário",), ("łódź",), ("delivered ",)], "c string")
    out = col(df.select(clean_city("c", GEOLOCATION_CITY_FIXES).alias("c")), "c")
    assert out == ["sao paulo", "sao paulo", "sao paulo", "spa", None, "4o centenario", "łodz", "delivered"]


def test_parse_timestamp_is_strict(spark):
    df = spark.createDataFrame([("junk",), ("2018-02-30 00:00:00",), ("",), ("2018",), ("2018-01-01 24:00:00",),
                                ("2018-01-02 03:04:05",), ("31/12/2017 10:00:00",)], "s string")
    out = col(df.select(parse_timestamp("s").alias("t")), "t")
    assert out == [None] * 5 + [dt.datetime(2018, 1, 2, 3, 4, 5), None]


def test_elapsed_days_floors(spark):
    df = spark.createDataFrame([("2018-01-01 23:00:00", "2018-01-02 01:00:00"),
                                ("2018-01-02 01:00:00", "2018-01-01 23:00:00")], "a string, b string")
    out = col(df.select(elapsed_days(parse_timestamp("a"), parse_timestamp("b")).alias("d")), "d")
    assert out == [0, -1]


def test_filter_bounds_inclusive_and_drops_null(spark):
    df = spark.createDataFrame([(-34.0, -35.0), (5.01, -50.0), (None, -50.0)], "lat double, lng double")
    out = C.filter_bounds(df, {"lat": (-34, 5), "lng": (-74, -35)}).collect()
    assert [tuple(r) for r in out] == [(-34.0, -35.0)]


def test_flag_missing_when(spark):
    df = spark.createDataFrame([("delivered", None), ("canceled", None), (None, None), ("delivered", "x")],
                               "s string, d string")
    out = col(C.flag_missing_when(df, F.col("s") == "delivered", ["d"], "f"), "f")
    assert out == [True, False, False, False]


def test_update_where_fixes_state(spark):
    df = spark.createDataFrame([("rio de janeiro", "AC"), ("rio branco", "AC")], "c string, s string")
    out = col(C.update_where(df, (F.col("c") == "rio de janeiro") & (F.col("s") == "AC"), "s", "RJ"), "s")
    assert out == ["RJ", "AC"]


def test_correct_and_flag_uses_old_value(spark):
    df = spark.createDataFrame([(0,), (3,), (None,)], "n int")
    out = C.correct_and_flag(df, F.col("n") == 0, "n", 1, "fixed").collect()
    assert [tuple(r) for r in out] == [(1, True), (3, False), (None, False)]


def test_median_fill_then_drop_non_positive(spark):
    rows = [(f"p{i}", "c", 1, 1, 1, w, 1.0, 1.0, 1.0) for i, w in enumerate([0.0, 100.0, 200.0, 1000.0, None])]
    df = spark.createDataFrame(rows, "product_id string, product_category_name string, product_name_lenght int, "
                               "product_description_lenght int, product_photos_qty int, product_weight_g double, "
                               "product_length_cm double, product_height_cm double, product_width_cm double")
    out = {r.product_id: r.product_weight_g for r in clean_products(df).collect()}
    assert out == {"p1": 100.0, "p2": 200.0, "p3": 1000.0, "p4": 150.0}


def test_group_first_skips_nulls_in_file_order(spark):
    df = spark.createDataFrame([("z", None, 0), ("z", "b", 1), ("z", "a", 2)], "k string, c string, o int")
    out = df.groupBy("k").agg(*R.group_first(["k"], ["c"], "o")).collect()
    assert out[0]["c"] == "b"


def test_concat_distinct_sorted(spark):
    df = spark.createDataFrame([("o", "voucher"), ("o", "credit_card"), ("o", "voucher")], "k string, t string")
    assert df.groupBy("k").agg(R.group_concat_distinct("t").alias("t")).collect()[0]["t"] == "credit_card, voucher"


def test_repeated_keys_and_surplus(spark):
    df = spark.createDataFrame([("a", "u1"), ("b", "u1"), ("c", "u2")], "id string, u string")
    flags = {r.id: r.f for r in R.flag_repeated_keys(df, ["u"], "f").collect()}
    assert flags == {"a": True, "b": True, "c": False}
    assert surplus_rows(df, ["u"]).collect()[0][0] == 1


def test_keep_latest_prefers_null_date(spark):
    df = spark.createDataFrame([("r", dt.datetime(2018, 1, 1), "x"), ("r", dt.datetime(2018, 1, 2), "y"),
                                ("r", None, "z")], "k string, d timestamp_ntz, v string")
    assert R.keep_latest(df, ["k"], [("d", True)]).collect()[0]["v"] == "z"


def test_reviews_flag_comment_before_fill(spark):
    # Made-up review rows for the test.
    df = spark.createDataFrame([("r1", "o1", 5, None, None, "2018-01-01 00:00:00", "2018-01-02 00:00:00"),
                                ("r2", "o2", 4, None, "ok", "2018-01-01 00:00:00", "2018-01-02 00:00:00")],
                               "review_id string, order_id string, review_score int, review_comment_title string, "
                               "review_comment_message string, review_creation_date string, "
                               "review_answer_timestamp string")
    out = {r.review_id: (r.review_comment_message, r.has_comment) for r in clean_reviews(df).collect()}
    assert out == {"r1": ("", False), "r2": ("ok", True)}


def test_trim_edge_periods(spark):
    from mercato.plans.reports import monthly_revenue
    rows = [("o1", "2018-01-05 00:00:00", 1.0), ("o2", "2018-02-05 00:00:00", 2.0), ("o3", "2018-04-05 00:00:00", None),
            ("o4", "2018-05-05 00:00:00", 4.0), ("o5", "2018-06-05 00:00:00", 5.0)]
    df = spark.createDataFrame(rows, "order_id string, ts string, p double").select(
        parse_timestamp("ts").alias("order_purchase_timestamp"), F.col("p").cast("decimal(18,2)").alias("total_price"))
    out = {r.month: float(r.revenue) for r in monthly_revenue(df).collect()}
    assert out == {"2018-02": 2.0, "2018-04": 0.0}
