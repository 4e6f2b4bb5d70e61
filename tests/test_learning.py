"""Models are trained and applied in sessions that have also written tables."""

from pyspark.sql import Observation
from pyspark.sql import functions as F


def test_a_model_with_a_training_summary_scores_after_an_observed_write(spark):
    from pyspark.ml.classification import LogisticRegression

    from mercato.plans.learning import _fit_predict
    counted = Observation()
    spark.range(9).observe(counted, F.count("*").alias("rows")).collect()
    assert counted.get == {"rows": 9}
    rows = spark.range(200).selectExpr("id", "double(id % 10) x", "string(id % 3) kind", "int(id % 10 > 4) label")
    model = LogisticRegression(labelCol="label", featuresCol="features")
    found = _fit_predict(rows.where("id < 100"), rows.where("id >= 100"), ["x"], ["kind"], "label", model)
    assert found.where("prediction = label").count() == 100


def test_segments_stop_though_sums_differ_in_their_last_digits(spark):
    """Three dimensions of irrational values in many parts: each step adds them in another order."""
    from pyspark.sql import DataFrame

    from mercato.plans.learning import customer_segments
    rfm = spark.range(0, 20000, 1, 16).selectExpr(
        "string(id) customer_unique_id", "int(hash(id, 1) % 400) recency_days", "1 + int(pow(hash(id, 2) % 100 / 60D, 4)) frequency",
        "abs(hash(id, 3) % 100000) / 7D monetary")
    found: DataFrame = customer_segments(rfm).cache()
    dims = ("recency", "frequency", "monetary")
    centres = {r.cluster: r[1:] for r in found.groupBy("cluster").agg(*[F.avg(f"z_{d}") for d in dims]).collect()}
    assert set(centres) == set(range(5))

    def distance(point, centre):
        return sum((p - c) ** 2 for p, c in zip(point, centre))

    for r in found.collect():
        own = [r[f"c_{d}"] for d in dims]
        point = [r[f"z_{d}"] for d in dims]
        assert distance(own, centres[r.cluster]) < 1e-18
        assert distance(point, own) <= min(distance(point, c) for c in centres.values()) + 1e-9
