"""Streams over many small files. The rows are made up."""

import tempfile

from pyspark.sql import functions as F

from mercato.streaming import jobs as SJ


def batches(spark, checkpoint):
    return spark.read.text(f"{checkpoint}/commits/*").select(F.input_file_name()).distinct().count()


def test_batches_do_not_grow_with_the_number_of_files(spark):
    folder = tempfile.mkdtemp(prefix="mercato-stream-", dir="/tmp")
    spark.range(40).selectExpr(
        "string(id) order_id", "'c' customer_id", "' Delivered' order_status", "'2018-01-01 10:30:00' order_purchase_timestamp",
        *[f"string(null) {c}" for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
                                        "order_estimated_delivery_date")]).repartition(10).write.parquet(f"{folder}/source")
    found = SJ.run_hourly_orders(spark, f"{folder}/source", f"{folder}/checkpoint", f"{folder}/sink").collect()
    assert [(r.orders, r.delivered) for r in found] == [(40, 40)]
    assert batches(spark, f"{folder}/checkpoint") == 1


def test_a_later_copy_of_a_review_replaces_an_earlier_one(spark):
    folder = tempfile.mkdtemp(prefix="mercato-stream-", dir="/tmp")
    day = "2018-01-0{} 10:00:00".format

    def arrive(*rows):
        spark.createDataFrame(rows, "review_id string, order_id string, review_score int, review_creation_date string").selectExpr(
            "review_id", "order_id", "review_score", "string(null) review_comment_title", "string(null) review_comment_message",
            "review_creation_date", "review_creation_date review_answer_timestamp").repartition(3).write.mode("append").parquet(f"{folder}/source")
        found = SJ.run_review_dedup(spark, f"{folder}/source", f"{folder}/checkpoint", f"{folder}/sink").collect()
        return {r.review_id: (r.order_id, r.review_score) for r in found}

    assert arrive(("r", "a", 1, day(2)), ("r", "b", 2, day(1)), ("s", "a", 3, day(1))) == {"r": ("a", 1), "s": ("a", 3)}
    assert arrive(("r", "c", 4, day(3)), ("s", "d", 5, None), ("t", "e", 1, day(1))) == {"r": ("c", 4), "s": ("d", 5), "t": ("e", 1)}
    assert batches(spark, f"{folder}/checkpoint") == 2
