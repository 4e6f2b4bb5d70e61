"""Merging raw reviews batch by batch gives the full rebuild, whatever the cut."""

import os
import tempfile

from pyspark.sql import functions as F

from mercato.plans import gold, silver
from mercato.plans.incremental import apply_order_batch, apply_review_batch
from mercato.plans.silver import SILVER_SQL
from mercato.streaming.slices import apply_batch, read_slices
from tests.oracle import frames_equal


def test_review_batches_equal_rebuild(spark, odd):
    raw = spark.read.parquet(f"{odd}/order_reviews.parquet").withColumn("__b", F.col("_metadata.row_index") % 3)
    path = tempfile.mkdtemp(prefix="mercato-merge-", dir="/tmp") + "/reviews"
    for b in (2, 0, 1, 0):  # one batch is applied twice
        out = apply_review_batch(path, raw.where(F.col("__b") == b).drop("__b"))
    ok, msg = frames_equal(out, SILVER_SQL["reviews"], odd)
    assert ok, msg


def test_a_batch_rewrites_only_the_slices_it_touches(spark):
    path = tempfile.mkdtemp(prefix="mercato-merge-", dir="/tmp") + "/t"
    rows = spark.range(1000).selectExpr("id k", "'old' v").union(spark.createDataFrame([(None, "old")], "k long, v string"))
    apply_batch(path, rows, ["k"], slices=8)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    before = files()
    change = spark.createDataFrame([(5, "new")], "k long, v string")
    for _ in range(2):
        apply_batch(path, change, ["k"], slices=8)
        found = {r.k: r.v for r in read_slices(spark, path, rows.schema).collect()}
        assert found == {**dict.fromkeys([None, *range(1000)], "old"), 5: "new"}
    assert len(before - files()) == 1
    apply_batch(path, spark.createDataFrame([(None, "new")], "k long, v string"), ["k"], slices=8)
    assert read_slices(spark, path, rows.schema).where("k is null").collect() == [(None, "new")]
    apply_batch(path, change.limit(0), ["k"], slices=8)
    assert read_slices(spark, path, rows.schema).count() == 1001


def test_new_keys_leave_stored_files_alone(spark):
    path = tempfile.mkdtemp(prefix="mercato-merge-", dir="/tmp") + "/t"

    def apply(rows, combine=None):
        """The files that went and the number of those that came."""
        before = {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
        apply_batch(path, rows, ["k"], combine, slices=2)
        after = {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
        return before - after, len(after - before)

    old = spark.range(100).selectExpr("id k", "if(id = 0, null, 1) v", "if(id = 0, 1, null) w")
    apply(old)
    assert apply(old) == (set(), 0)
    assert apply(old.selectExpr("k + 100 k", "v", "w")) == (set(), 2)
    largest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"), F.max("w").alias("w"))
    assert apply(old.where("k = 5").selectExpr("k", "0 v", "w"), largest) == (set(), 0)
    gone, came = apply(old.where("k = 0").selectExpr("k", "w v", "v w"))
    assert gone and came
    found = {r.k: (r.v, r.w) for r in read_slices(spark, path, old.schema).collect()}
    assert found == {**{k: (1, None) for k in range(200)}, 100: (None, 1)}


def test_order_batches_equal_rebuild(spark):
    """Review r1 first belongs to order a of the first batch, then to order b of the second. Order a is sent
    again with one more line. The made-up orders, lines and payments hold nulls and a repeated payment."""
    day = "2018-01-0{} 10:00:00".format
    orders = spark.createDataFrame(
        [(1, "a", "c1", "delivered", day(1)), (1, "x", "c2", None, None), (2, "b", "c3", " Shipped ", day(2)), (3, "a", "c1", "delivered", day(1))],
        "b int, order_id string, customer_id string, order_status string, order_purchase_timestamp string").selectExpr(
        "*", "order_purchase_timestamp order_approved_at", "string(null) order_delivered_carrier_date",
        "'no date' order_delivered_customer_date", "string(null) order_estimated_delivery_date")
    items = spark.sql("""SELECT b, o order_id, i order_item_id, p product_id, 's' seller_id, string(null) shipping_limit_date,
        decimal(1.5) price, decimal(2) freight_value FROM VALUES (1, 'a', 1, 'p'), (2, 'b', 1, 'p'), (3, 'a', 1, 'p'), (3, 'a', 2, 'q') t(b, o, i, p)""")
    payments = spark.sql("""SELECT b, o order_id, 1 payment_sequential, k payment_type, 1 payment_installments, decimal(3.5) payment_value
        FROM VALUES (1, 'a', 'voucher'), (1, 'a', 'voucher'), (3, 'a', 'voucher'), (3, 'a', 'voucher'), (2, 'none', 'voucher') t(b, o, k)""")
    reviews = spark.createDataFrame(
        [(1, "r1", "a", 5, "good", day(3)), (1, "r0", "a", 2, None, day(2)), (2, "r1", "b", 1, None, day(4))],
        "b int, review_id string, order_id string, review_score int, review_comment_message string, review_creation_date string"
    ).selectExpr("*", "string(null) review_comment_title", "review_creation_date review_answer_timestamp")
    raw = [orders, items, payments, reviews]
    folder = tempfile.mkdtemp(prefix="mercato-merge-", dir="/tmp")

    def apply(b):
        return apply_order_batch(folder, *[t.where(F.col("b") == b).drop("b") for t in raw], slices=2)

    assert {r.order_id: r.review_score for r in apply(1).collect()} == {"a": 5, "x": None}
    assert {r.order_id: r.review_score for r in apply(2).collect()} == {"a": 2, "b": 1, "x": None}
    last = apply(3).collect()
    whole = [t.where("b != 1 OR order_id = 'x'").drop("b") for t in raw[:3]] + [reviews.drop("b")]
    clean = (silver.clean_orders, silver.clean_order_items, silver.clean_payments, silver.clean_reviews)
    rebuilt = gold.fact_orders(*[f(t) for f, t in zip(clean, whole)]).collect()
    by_id = lambda rows: {r.order_id: r for r in rows}
    assert len(last) == 3 and by_id(last) == by_id(rebuilt)
    assert by_id(apply(2).collect()) == by_id(last)
