"""Operations reports and typed loading, on small made-up rows with expected results by hand."""

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators.relational import keep_latest
from mercato.plans import operations as O
from mercato.plans.checks import report_totals
from mercato.session import shared_work_dir
from mercato.sources.csv import infer_types, load_inferred, scan_csv


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_complaint_terms_ignore_case_accents_and_repeats(spark):
    # Made-up comments.
    reviews = spark.createDataFrame([(1, "Péssimo, PESSIMO pessimo!"), (5, "bom"), (2, "bom 10x"), (None, "bom"), (1, ""), (1, "123"), (4, "Bom")],
                                    "review_score int, review_comment_message string")
    got = {r.word: (r.reviews, r.low_reviews, round(r.lift, 6)) for r in O.complaint_terms(reviews).collect()}
    assert got == {"pessimo": (1, 1, 2.0), "bom": (3, 1, round(2 / 3, 6)), "x": (1, 1, 2.0)}
    happy = O.complaint_terms(reviews.where("review_score > 3")).collect()
    assert [(r.word, r.reviews, r.lift) for r in happy] == [("bom", 2, None)]
    assert O.complaint_terms(reviews.limit(0)).count() == 0


def test_daily_open_orders(spark):
    orders = spark.createDataFrame([
        ("delivered", "2018-01-01", "2018-01-04", "2018-01-02"),  # open 1-3, overdue 3
        ("delivered", "2018-01-02", "2018-01-02", "2018-01-01"),  # never open at a day's end
        (None, "2018-01-05", None, None),                         # open from 5, never overdue
        ("shipped", "2018-01-02", None, "2017-12-01"),            # open and overdue from 2
        ("canceled", "2017-12-01", None, None), ("delivered", "2017-12-01", None, None), ("shipped", None, None, None),
    ], "order_status string, p string, d string, e string").select(
        "order_status", F.col("p").cast("timestamp_ntz").alias("order_purchase_timestamp"),
        F.col("d").cast("timestamp_ntz").alias("order_delivered_customer_date"),
        F.col("e").cast("timestamp_ntz").alias("order_estimated_delivery_date"))
    got = O.daily_open_orders(orders)
    assert [(r.day.day, r.open_orders, r.overdue_orders) for r in got.orderBy("day").collect()] == [
        (1, 1, 0), (2, 2, 1), (3, 2, 2), (4, 1, 1), (5, 2, 1)]
    assert O.daily_open_orders(orders.limit(0)).count() == 0


def test_payment_reconciliation(spark):
    money = Decimal
    items = spark.createDataFrame([("even", money("5"), money("1")), ("even", money("4"), money("0")), ("unpaid", money("3"), money("1")),
                                   ("twice", money("2"), money("0"))], "order_id string, price decimal(18,2), freight_value decimal(18,2)")
    payments = spark.createDataFrame([("even", 1, None, money("10")), ("twice", 1, None, money("2")), ("twice", 1, None, money("2")),
                                      ("unknown", 1, 1, money("7"))],
                                     "order_id string, payment_sequential int, payment_installments int, payment_value decimal(18,2)")
    orders = spark.createDataFrame([("even", "x"), ("unpaid", " Canceled\t"), ("twice", None)], "order_id string, order_status string")
    got = O.payment_reconciliation(orders, items, payments)
    assert _rows(got) == {("unpaid", "canceled", 4, 0, 0, -4), ("twice", None, 2, 4, 2, 0), ("unknown", None, 0, 7, 0, 7)}
    assert {t for c, t in got.dtypes if c not in ("order_id", "order_status")} == {"decimal(28,2)"}


def test_address_versions_follow_runs_of_orders(spark):
    customers = spark.createDataFrame([("c1", "ann", "1000", "A", "SP"), ("c2", "ann", "01000", "a", "SP"), ("c3", "ann", "20000", "B", "RJ"),
                                       ("c4", "ann", "1000", "A2", "SP"), ("c5", "bob", None, "C", "MG")],
                                      "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    orders = spark.createDataFrame([("o1", "c1", "2018-01-31 10:00:00"), ("o2", "c2", "2018-02-01 10:00:00"), ("o3", "c3", "2018-02-02 10:00:00"),
                                    ("o4", "c4", "2018-02-03 10:00:00"), ("o5", "c1", "2018-04-03 10:00:00"), ("o6", "c3", "junk"),
                                    ("o7", "c5", "2018-02-03 10:00:00")], "order_id string, customer_id string, order_purchase_timestamp string")
    day = lambda m, d: dt.datetime(2018, m, d, 10)
    assert _rows(O.person_address_history(customers, orders)) == {
        ("ann", 1, "01000", "A", "SP", day(1, 31), day(2, 2), 2),
        ("ann", 2, "20000", "B", "RJ", day(2, 2), day(2, 3), 1),
        ("ann", 3, "01000", "A2", "SP", day(2, 3), None, 2)}


def test_rows_with_invalid_dates_are_set_aside_whole(spark):
    raw = spark.createDataFrame([("a", 1, "2018-01-02 03:04:05"), ("b", 1, None), ("c", 2, "2018-02-30 00:00:00"), ("c", 2, "2018-02-30 00:00:00"), ("d", 1, "")],
                                "order_id string, order_item_id int, shipping_limit_date string")
    columns = {"lines": ["shipping_limit_date"], "sound": ["shipping_limit_date"]}
    sound = raw.where("order_id < 'c'")
    split = O.type_timestamps({"lines": raw}, columns)["lines"]
    assert _rows(split.accepted) == {("a", 1, dt.datetime(2018, 1, 2, 3, 4, 5)), ("b", 1, None)}
    assert split.quarantined.exceptAll(raw).count() == 0 and split.quarantined.count() == 3
    found = O.invalid_timestamps({"lines": split.quarantined}, {"lines": ["shipping_limit_date"]}, {"lines": "order_id"})
    assert sorted(map(tuple, found.collect())) == [("lines", "shipping_limit_date", "c", 2, "2018-02-30 00:00:00")] * 2 + [
        ("lines", "shipping_limit_date", "d", 1, "")]
    assert O.type_timestamps({"sound": sound}, columns, strict=True)["sound"].accepted.count() == 2
    accepted = lambda: glob.glob(f"{shared_work_dir(spark).removeprefix('file:')}/sound-accepted-*")
    before = accepted()
    with pytest.raises(ValueError, match="invalid dates in lines"):
        O.type_timestamps({"sound": sound, "lines": raw}, columns, strict=True)
    assert accepted() == before  # not even the sound table


def test_csv_types_follow_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text('whole,big,number,text,none,date\n007,1,1.5,a,NA,2018-01-01\n -3 ,99999999999999999999,2e3,1,,2018-01-02\nNA,2,-4,"x\n""y""",null,\n')
    text = scan_csv(spark, str(tmp_path / "t.csv"))
    types = infer_types(text)
    assert _rows(types) == {("whole", 3, 1, "bigint"), ("big", 3, 0, "double"), ("number", 3, 0, "double"), ("text", 3, 0, "string"),
                            ("none", 3, 3, "double"), ("date", 3, 1, "string")}
    tables, report = load_inferred(spark, {"t": str(tmp_path / "t.csv")})
    typed = tables["t"]
    assert _rows(report) == {("t", *row) for row in _rows(types)}
    assert [r.whole for r in typed.orderBy("number").collect()] == [None, 7, -3] and dict(typed.dtypes)["big"] == "double"


def test_latest_row_prefers_nulls_only_where_told(spark):
    rows = spark.createDataFrame([("k", None, 1, "a"), ("k", 9, 2, "b"), ("n", 1, None, "a"), ("n", 1, 3, None), ("n", 1, 3, "z")],
                                 "key string, x int, y int, z string")
    assert _rows(keep_latest(rows, ["key"], [("x", True), ("y", False)])) == {("k", None, 1, "a"), ("n", 1, 3, "z")}


def test_totals_of_a_report(spark):
    report = spark.createDataFrame([("PASS",), ("FAIL",), ("PASS",)], "status string")
    assert tuple(report_totals(report).first()) == (3, 2, 1)
