"""Models trained with Spark ML on gold facts: customer segments, low-review risk and
delivery time. Splits are deterministic: an order (or person) is held out for testing when
the last character of its id is 0, 1, 2 or 3."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import elapsed_days, haversine_km, hours_between, normalize_text
from mercato.session import shared_work_dir, written

TEST_SUFFIXES = ("0", "1", "2", "3")


def is_test(col: str) -> F.Column:
    return F.substring(F.col(col), -1, 1).isin(list(TEST_SUFFIXES))


def standardized_rfm(rfm: DataFrame) -> DataFrame:
    """recency, frequency and log(1 + monetary) standardized by population mean and
    deviation (a zero deviation gives 0)."""
    feats = {"z_recency": F.col("recency_days").cast("double"), "z_frequency": F.col("frequency").cast("double"),
             "z_monetary": F.log1p(F.col("monetary").cast("double"))}
    df = rfm.select("customer_unique_id", *[v.alias(k) for k, v in feats.items()])
    stats = df.agg(*[F.avg(k).alias(f"m_{k}") for k in feats], *[F.stddev_pop(k).alias(f"s_{k}") for k in feats])
    df = df.crossJoin(F.broadcast(stats))
    return df.select("customer_unique_id", *[
        F.when(F.col(f"s_{k}") > 0, (F.col(k) - F.col(f"m_{k}")) / F.col(f"s_{k}")).otherwise(F.lit(0.0)).alias(k)
        for k in feats])


#: Centres that move less than this have stopped: tasks add their sums in any order, so the last digits of a
#: centre change for ever. One person of a thousand million who changes the cluster moves it further.
STILL = 1e-12
MOST_STEPS = 2**31 - 1


def customer_segments(rfm: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means on standardized RFM features, run until centres stop moving. Each person gets
    the nearest centre; centres are reported as the mean of their members."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    z = written(standardized_rfm(rfm), "rfm")
    cols = ["z_recency", "z_frequency", "z_monetary"]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=MOST_STEPS, tol=STILL, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).drop("features").withColumn("cluster", F.col("cluster").cast("int"))
    centres = assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"c_{c[2:]}") for c in cols])
    return assigned.join(F.broadcast(centres), "cluster").select(
        "customer_unique_id", *cols, "cluster", "c_recency", "c_frequency", "c_monetary")


def _order_features(fact_orders: DataFrame, dim_customers: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    items = fact_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("seller_id").alias("sellers"),
        F.max("freight_value").cast("double").alias("max_freight"))
    cust = dim_customers.select("customer_id", "customer_state", "geolocation_lat", "geolocation_lng",
                                F.substring("customer_zip_code_prefix", 1, 2).cast("double").alias("zip2"))
    p = "order_purchase_timestamp"
    return fact_orders.join(cust, "customer_id", "left").join(items, "order_id", "left").select(
        "*",
        elapsed_days(p, "order_delivered_customer_date").cast("double").alias("delivery_days"),
        hours_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("late_hours"),
        hours_between(p, "order_approved_at").alias("approval_hours"),
        elapsed_days(p, "order_estimated_delivery_date").cast("double").alias("promised_days"),
        F.hour(p).cast("double").alias("hour"), F.dayofweek(p).cast("double").alias("dow"),
        F.month(p).cast("double").alias("month"))


def _kept_features(df: DataFrame, *columns: str) -> DataFrame:
    """The columns that a model needs, written once. Training passes over its rows hundreds of times, in as many
    tasks as the table has parts: a join leaves a part for each shuffle partition, a small table has few."""
    return written(df.select(*columns), "features")


def _fit_predict(train: DataFrame, test: DataFrame, numeric: list[str], categorical: list[str], label: str, model):
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler

    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    imputed = [f"{c}_f" for c in numeric]
    imp = Imputer(inputCols=numeric, outputCols=imputed, strategy="median")
    asm = VectorAssembler(inputCols=imputed + [f"{c}_idx" for c in categorical], outputCol="features",
                          handleInvalid="keep")
    fitted = Pipeline(stages=[*idx, imp, asm, model]).fit(train)
    if getattr(fitted.stages[-1], "hasSummary", False):
        # The summary of the training refers to the session and would travel to the tasks with the model, which
        # fails once the session has observed a write. A model read from its file has none.
        path = f"{shared_work_dir(train.sparkSession)}/model-{uuid.uuid4().hex}"
        fitted.save(path)
        fitted = PipelineModel.load(path)
    return fitted.transform(test)


def low_review_classifier(fact_orders: DataFrame, dim_customers: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Probability that an order gets a score of 1 or 2, from delivery, price and location
    facts (never the review columns); one row per held-out order."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import vector_to_array

    df = _order_features(fact_orders, dim_customers, fact_order_items).where(
        F.col("review_score").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()) \
        .withColumn("label", (F.col("review_score") <= 2).cast("int"))
    df = df.withColumn("price", F.col("total_price").cast("double")).withColumn(
        "freight", F.col("total_freight").cast("double")).withColumn("paid", F.col("total_payment_value").cast("double"))
    numeric = ["delivery_days", "late_hours", "approval_hours", "promised_days", "price", "freight", "paid",
               "lines", "sellers", "max_freight", "geolocation_lat", "geolocation_lng", "zip2", "hour", "dow"]
    categorical = ["customer_state", "order_status"]
    df = _kept_features(df, "order_id", "label", *numeric, *categorical)
    train, test = df.where(~is_test("order_id")), df.where(is_test("order_id"))
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7, maxBins=64)
    out = _fit_predict(train, test, numeric, categorical, "label", gbt)
    return out.select("order_id", F.col("label").cast("int"),
                      vector_to_array("probability")[1].alias("probability"))


def delivery_days_regression(fact_orders: DataFrame, dim_customers: DataFrame, fact_order_items: DataFrame,
                             dim_sellers: DataFrame, dim_products: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Floored delivery days predicted from facts known at purchase; one row per held-out order."""
    from pyspark.ml.regression import GBTRegressor

    geo = geolocation.select(F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
                             F.col("geolocation_lat").alias("s_lat"), F.col("geolocation_lng").alias("s_lng"))
    sellers = dim_sellers.join(geo, "seller_zip_code_prefix", "left").select(
        "seller_id", "seller_state", F.substring("seller_zip_code_prefix", 1, 2).cast("double").alias("szip2"),
        "s_lat", "s_lng")
    lines = fact_order_items.drop("seller_city", "seller_state").join(sellers, "seller_id", "left").join(
        dim_products.select("product_id", "product_weight_g", "product_length_cm", "product_height_cm",
                            "product_width_cm"), "product_id", "left")
    per_order = lines.groupBy("order_id").agg(
        F.min("seller_state").alias("seller_state"), F.avg("szip2").alias("szip2"), F.avg("s_lat").alias("s_lat"),
        F.avg("s_lng").alias("s_lng"), F.sum("product_weight_g").alias("weight"),
        F.sum(F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume"))
    df = _order_features(fact_orders, dim_customers, fact_order_items).join(per_order, "order_id", "left") \
        .where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
    df = df.withColumn("target", elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")) \
        .withColumn("label", F.col("target").cast("double")) \
        .withColumn("price", F.col("total_price").cast("double")) \
        .withColumn("freight", F.col("total_freight").cast("double")) \
        .withColumn("distance_km", haversine_km("s_lat", "s_lng", "geolocation_lat", "geolocation_lng"))
    numeric = ["price", "freight", "lines", "sellers", "max_freight", "geolocation_lat", "geolocation_lng", "zip2",
               "szip2", "s_lat", "s_lng", "distance_km", "weight", "volume", "hour", "dow", "month"]
    categorical = ["customer_state", "seller_state"]
    df = _kept_features(df, "order_id", "target", "label", *numeric, *categorical)
    train, test = df.where(~is_test("order_id")), df.where(is_test("order_id"))
    gbt = GBTRegressor(labelCol="label", featuresCol="features", maxIter=60, maxDepth=5, seed=7, maxBins=64,
                       lossType="absolute")
    out = _fit_predict(train, test, numeric, categorical, "label", gbt)
    return out.select("order_id", F.col("target").cast("bigint"), F.col("prediction").cast("double"))


def monthly_category_demand(fact_order_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Distinct orders per English category and purchase month."""
    from mercato.plans.reports import items_with_english_category
    lines = items_with_english_category(fact_order_items, dim_products) \
        .join(fact_orders.select("order_id", "order_purchase_timestamp"), "order_id", "inner") \
        .where(F.col("order_purchase_timestamp").isNotNull())
    m = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1
    return lines.groupBy("product_category_name_english", m.alias("m")).agg(
        F.count_distinct("order_id").alias("orders"))


def forecast_demand(demand: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast each category's ``orders`` for the ``horizon`` months after the last full one.

    ``demand`` has a row for each ``product_category_name_english`` and month ``m`` with orders; absent
    months count 0. The forecast follows a straight line through the logarithms of all full months. Months at
    either end with under a tenth of the median month's orders are partial and left out."""
    name = "product_category_name_english"
    months = demand.groupBy("m").agg(F.sum("orders").alias("n"))
    full = F.broadcast(months.crossJoin(months.agg((F.median("n") / 10).alias("least"))).where("n >= least")
                       .agg(F.min("m").alias("first_m"), F.max("m").alias("last_m")))
    nothing = demand.select(name).distinct().crossJoin(full).select(
        name, F.explode(F.sequence("first_m", "last_m")).alias("m"), F.lit(0).cast("bigint").alias("orders"))
    known = demand.crossJoin(full).where("m BETWEEN first_m AND last_m").select(name, "m", "orders")
    series = known.union(nothing).groupBy(name, "m").agg(F.sum("orders").alias("orders")).withColumn("level", F.log1p("orders"))
    lines = series.groupBy(name).agg(
        F.max("m").alias("last_m"), F.avg("orders").alias("trailing_mean_orders"), F.avg("level").alias("level"),
        F.avg("m").alias("middle"), F.coalesce(F.regr_slope("level", "m"), F.lit(0.0)).alias("slope"))
    ahead = lines.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")) \
        .withColumn("m", F.col("last_m") + F.col("months_ahead"))
    expected = F.expm1(F.col("level") + F.col("slope") * (F.col("m") - F.col("middle")))
    return ahead.select(name, F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("month"), "months_ahead",
                        F.greatest(expected, F.lit(0.0)).alias("forecast_orders"), "trailing_mean_orders")


def category_demand_forecast(fact_order_items: DataFrame, dim_products: DataFrame, fact_orders: DataFrame,
                             horizon: int = 3) -> DataFrame:
    """Monthly orders expected for each English category, see :func:`forecast_demand`."""
    return forecast_demand(monthly_category_demand(fact_order_items, dim_products, fact_orders), horizon)


def repeat_purchase_propensity(fact_orders: DataFrame, dim_customers: DataFrame, checkouts: DataFrame,
                               follow_up_days: int = 90) -> DataFrame:
    """Chance that a person orders again, from the facts and the checkout of their first order;
    trained on persons whose id does not end in 0-3, scored on those that do.

    People whose first order is less than ``follow_up_days`` before the last one in the data
    have had no time to return, so they are neither learnt from nor scored."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    from mercato.plans.reports import _dated_person_orders

    po = _dated_person_orders(fact_orders, dim_customers)
    first = po.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min_by(F.struct("order_id", "total_price", "total_freight", "nums_items", "review_score", "order_purchase_timestamp",
                          "order_delivered_customer_date", "order_estimated_delivery_date"), F.struct("order_purchase_timestamp", "order_id")).alias("f"))
    seen = F.broadcast(po.agg(F.max("order_purchase_timestamp").alias("last")))
    first = first.crossJoin(seen).where(elapsed_days("f.order_purchase_timestamp", "last") >= follow_up_days)
    visit = checkouts.select(
        F.col("order_id").alias("__order"), normalize_text("sales_channel").alias("sales_channel"),
        F.col("pages_viewed").cast("double").alias("pages"), F.col("newsletter_optin").cast("double").alias("newsletter"),
        F.col("account_created").cast("double").alias("account"))
    df = first.join(visit, F.col("f.order_id") == F.col("__order"), "left").select(
        "sales_channel", "pages", "newsletter", "account",
        "customer_unique_id", (F.col("orders") > 1).cast("int").alias("label"),
        F.col("f.total_price").cast("double").alias("price"), F.col("f.total_freight").cast("double").alias("freight"),
        F.col("f.nums_items").cast("double").alias("lines"), F.col("f.review_score").cast("double").alias("score"),
        elapsed_days("f.order_purchase_timestamp", "f.order_delivered_customer_date").cast("double").alias("days"),
        hours_between("f.order_estimated_delivery_date", "f.order_delivered_customer_date").alias("late_hours"),
        F.month("f.order_purchase_timestamp").cast("double").alias("month"))
    numeric = ["price", "freight", "lines", "score", "days", "late_hours", "month", "pages", "newsletter", "account"]
    categorical = ["sales_channel"]
    df = _kept_features(df, "customer_unique_id", "label", *numeric, *categorical)
    train, test = df.where(~is_test("customer_unique_id")), df.where(is_test("customer_unique_id"))
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01)
    out = _fit_predict(train, test, numeric, categorical, "label", lr)
    return out.select("customer_unique_id", "label", vector_to_array("probability")[1].alias("probability"))
