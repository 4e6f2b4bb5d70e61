"""Runnable jobs: one function per query, each taking ``(spark, bronze_dir)``.

``bronze_dir`` holds the raw tables as ``<name>.parquet``. Jobs that build silver or gold
tables write them into a run folder under the session's ``spark.checkpoint.dir`` (the
cluster's shared folder) and return the written table; reports read those tables, building
them first when this run has not written them yet. One :class:`~mercato.plans.lake.Lake` is
kept per session and raw folder, so a sequence of jobs builds each table once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mercato.operators.ordering import sort_rows, sorted_nulls_last, with_positions
from mercato.plans import checks as C
from mercato.plans import gold as G
from mercato.plans import operations as O
from mercato.plans import profiles as P
from mercato.plans import reports as R
from mercato.plans import sellers as V
from mercato.plans import silver as S
from mercato.plans.lake import Lake
from mercato.schemas import BRONZE_TABLES, GOLD_TABLES, SILVER_OF, TEXT_TIMESTAMPS
from mercato.session import shared_work_dir

_LAKES: dict[tuple[str, str], Lake] = {}


def lake_for(spark: SparkSession, bronze_dir: str) -> Lake:
    """The process's lake for this session and raw folder."""
    key = (spark.sparkContext.applicationId, bronze_dir.rstrip("/"))
    if key not in _LAKES:
        _LAKES[key] = Lake(spark, bronze_dir, f"{shared_work_dir(spark)}/mercato-lake")
    return _LAKES[key]


def _raw(lake: Lake) -> dict[str, DataFrame]:
    return {t: lake.bronze(t) for t in BRONZE_TABLES}


# Silver jobs: build, overwrite and return each silver table.

def clean_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("silver", "customers")


def clean_geolocation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("silver", "geolocation")


def clean_sellers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("silver", "sellers")


def clean_category_translation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("silver", "translation")


def clean_order_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("silver", "order_items")


def clean_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("silver", "products")


def clean_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("silver", "orders")


def clean_payments(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("silver", "payments")


def clean_reviews(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("silver", "reviews")


# Gold jobs.

def build_dim_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("gold", "dim_customers")


def build_dim_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("gold", "dim_products")


def build_dim_sellers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("gold", "dim_sellers")


def build_fact_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("gold", "fact_orders")


def build_fact_order_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return lake_for(spark, bronze_dir).build("gold", "fact_order_items")


# Reports over gold.

def top_categories_by_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.top_categories_by_revenue(lake.gold("fact_order_items"), lake.gold("dim_products"))


def monthly_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.monthly_revenue(lake_for(spark, bronze_dir).gold("fact_orders"))


def delivery_days_by_review_score(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.delivery_days_by_review_score(lake_for(spark, bronze_dir).gold("fact_orders"))


def revenue_by_customer_state(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.revenue_by_customer_state(lake.gold("fact_order_items"), lake.gold("dim_customers"))


def seller_scorecard(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.seller_scorecard(lake.gold("fact_order_items"), lake.gold("fact_orders"))


def late_delivery_rate_by_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.late_delivery_rate_by_month(lake_for(spark, bronze_dir).silver("orders"))


def customer_lifetime_value(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.customer_lifetime_value(lake.gold("fact_orders"), lake.gold("dim_customers"))


def cohort_retention(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.cohort_retention(lake.gold("fact_orders"), lake.gold("dim_customers"))


def rfm_values(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.rfm_values(lake.gold("fact_orders"), lake.gold("dim_customers"))


def payment_type_share_by_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.payment_type_share_by_month(lake.silver("payments"), lake.silver("orders"))


def installments_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.installments_profile(lake_for(spark, bronze_dir).silver("payments"))


def category_review_scores(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.category_review_scores(lake.gold("fact_order_items"), lake.gold("dim_products"), lake.gold("fact_orders"))


def revenue_rollup_state_city(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.revenue_rollup_state_city(lake_for(spark, bronze_dir).gold("fact_order_items"))


def category_year_pivot(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.category_year_pivot(lake.gold("fact_order_items"), lake.gold("dim_products"), lake.gold("fact_orders"))


def cumulative_monthly_revenue(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.cumulative_monthly_revenue(lake_for(spark, bronze_dir).gold("fact_orders"))


def customer_purchase_gaps(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.customer_purchase_gaps(lake.gold("fact_orders"), lake.gold("dim_customers"))


def top_products_per_category(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.top_products_per_category(lake.gold("fact_order_items"), lake.gold("dim_products"))


def review_response_time_by_score(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.review_response_time_by_score(lake_for(spark, bronze_dir).silver("reviews"))


def freight_ratio_by_state(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.freight_ratio_by_state(lake.gold("fact_order_items"), lake.gold("dim_customers"))


def seller_customer_flows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.seller_customer_flows(lake.gold("fact_order_items"), lake.gold("dim_customers"), lake.gold("fact_orders"))


def delivery_distance_by_state(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return R.delivery_distance_by_state(lake.gold("fact_order_items"), lake.gold("dim_customers"),
                                        lake.gold("dim_sellers"), lake.silver("geolocation"))


def order_status_funnel(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.order_status_funnel(lake_for(spark, bronze_dir).gold("fact_orders"))


def basket_size_distribution(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.basket_size_distribution(lake_for(spark, bronze_dir).gold("fact_orders"))


def daily_revenue_anomalies(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return R.daily_revenue_anomalies(lake_for(spark, bronze_dir).gold("fact_orders"))


# Checks.

def _check_silver(spark: SparkSession, bronze_dir: str, name: str) -> DataFrame:
    return C.check_silver(name, lake_for(spark, bronze_dir).silver(name))


def check_silver_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _check_silver(spark, bronze_dir, "customers")


def check_silver_geolocation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _check_silver(spark, bronze_dir, "geolocation")


def check_silver_sellers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _check_silver(spark, bronze_dir, "sellers")


def check_silver_translation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _check_silver(spark, bronze_dir, "translation")


def check_silver_order_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _check_silver(spark, bronze_dir, "order_items")


def check_silver_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _check_silver(spark, bronze_dir, "products")


def check_silver_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _check_silver(spark, bronze_dir, "orders")


def check_silver_payments(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _check_silver(spark, bronze_dir, "payments")


def check_silver_reviews(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return _check_silver(spark, bronze_dir, "reviews")


def check_gold_customers_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return C.check_gold_customers_orders(lake.gold("dim_customers"), lake.gold("fact_orders"), lake.silver("orders"))


def check_gold_products_sellers_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return C.check_gold_products_sellers_items(lake.gold("dim_products"), lake.gold("dim_sellers"),
                                               lake.gold("fact_order_items"), lake.gold("dim_customers"),
                                               lake.silver("order_items"))


def validation_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """All checks; the totals of passed and failed ones are written beside the report."""
    lake = lake_for(spark, bronze_dir)
    silver = {n: lake.silver(n) for n in SILVER_OF.values()}
    gold = {n: lake.gold(n) for n in GOLD_TABLES}
    report = lake.save("checks", "validation_report", C.validation_report(silver, gold))
    lake.save("checks", "validation_totals", C.report_totals(report))
    return report


# Profiles and audits.

def profile_bronze_columns(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.profile_bronze_columns(_raw(lake_for(spark, bronze_dir)))


def duplicate_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.duplicate_counts(_raw(lake_for(spark, bronze_dir)))


def column_cardinality(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.column_cardinality(_raw(lake_for(spark, bronze_dir)))


def customer_state_values(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.customer_state_values(lake_for(spark, bronze_dir).bronze("customers_info"))


def zip_length_histogram(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.zip_length_histogram(lake_for(spark, bronze_dir).bronze("customers_info"))


def customer_city_lowercase(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.customer_city_lowercase(lake_for(spark, bronze_dir).bronze("customers_info"))


def anomaly_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return P.anomaly_counts(lake.bronze("order_items"), lake.bronze("order_payments"), lake.bronze("orders_info"))


def bronze_timestamp_conformance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.bronze_timestamp_conformance(_raw(lake_for(spark, bronze_dir)))


def preview_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.preview_orders(lake_for(spark, bronze_dir).silver("orders"))


def join_audit_fact_order_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return G.fact_order_items_audit(lake.silver("order_items"), lake.silver("orders"), lake.silver("products"),
                                    lake.silver("sellers"))


def orphan_order_items(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return P.orphan_order_items(lake.silver("order_items"), lake.silver("products"))


def foreign_key_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    tables = {n: lake.gold(n) for n in GOLD_TABLES}
    tables.update({n: lake.silver(n) for n in ("order_items", "orders", "payments", "reviews")})
    return P.foreign_key_report(tables)


def repeat_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.repeat_customers(lake_for(spark, bronze_dir).bronze("customers_info"))


def product_dimension_medians(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.product_dimension_medians(lake_for(spark, bronze_dir).bronze("products_info"))


def latest_review_per_order(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.latest_review_per_order(lake_for(spark, bronze_dir).silver("reviews"))


def canonical_city_names(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return P.canonical_city_names(lake.bronze("geolocation_data"), lake.bronze("sellers_info"))


def status_date_inconsistent_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.status_date_inconsistent_orders(lake_for(spark, bronze_dir).silver("orders"))


def zip_city_conflicts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.zip_city_conflicts(lake_for(spark, bronze_dir).bronze("geolocation_data", file_order=True))


def customers_without_geolocation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return P.customers_without_geolocation(lake_for(spark, bronze_dir).gold("dim_customers"))


# File order, publishing and the end-to-end refresh.

def late_arriving_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.arrivals import late_arriving_orders as late
    return late(lake_for(spark, bronze_dir).bronze("orders_info", file_order=True))


def _gold_tables(lake: Lake) -> dict[str, DataFrame]:
    return {n: lake.gold(n) for n in GOLD_TABLES}


def export_gold_csv(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.publish import export_csv
    lake = lake_for(spark, bronze_dir)
    return export_csv(_gold_tables(lake), f"{lake.run_dir}/export/csv")


def csv_round_trip_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.publish import csv_round_trip
    lake = lake_for(spark, bronze_dir)
    return csv_round_trip(spark, _raw(lake), f"{lake.run_dir}/round_trip/csv")


WAREHOUSE_DATABASE = "mercato_gold"


def catalog_warehouse(spark: SparkSession, location: str, database: str = WAREHOUSE_DATABASE):
    """The session catalog as warehouse: readers find each gold table as a view of its newest version."""
    from mercato.plans.publish import CatalogWarehouse
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return CatalogWarehouse(location=location, database=database)


def load_gold_warehouse(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.publish import load_warehouse
    lake = lake_for(spark, bronze_dir)
    report = validation_report(spark, bronze_dir)  # written, so every check has run before the load
    warehouse = catalog_warehouse(spark, f"{lake.run_dir}/warehouse")
    return load_warehouse(_gold_tables(lake), warehouse, report, refuse_on_failure=False)


def run_medallion_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.pipeline import run_medallion
    lake = Lake(spark, bronze_dir, f"{shared_work_dir(spark)}/mercato-refresh")
    return run_medallion(lake, catalog_warehouse(spark, f"{lake.run_dir}/warehouse"))


def restart_medallion_after_stop(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """A refresh stopped after the first gold table, then resumed from the tables it completed."""
    from mercato.plans.pipeline import StoppedEarly, run_medallion
    root, run_id = f"{shared_work_dir(spark)}/mercato-refresh", uuid.uuid4().hex
    warehouse = catalog_warehouse(spark, f"{root}/{run_id}/warehouse")
    try:
        run_medallion(Lake(spark, bronze_dir, root, run_id), warehouse, stop_after="gold/dim_customers")
    except StoppedEarly:
        pass
    return run_medallion(Lake(spark, bronze_dir, root, run_id), warehouse)


def gold_build_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Build the gold tables and write, beside them, their rows and unmatched look-ups."""
    lake = lake_for(spark, bronze_dir)
    report = G.build_report(spark, {t: lake.figures("gold", t) for t in GOLD_TABLES},
                            {t: lake.figures("silver", s)["rows"] for t, s in G.SOURCE_OF.items()})
    return lake.save("gold", "build_report", report)


def sort_fact_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Write the order fact in purchase order and number the orders from the oldest and from the newest on.
    Orders without a purchase time come last either way."""
    lake = lake_for(spark, bronze_dir)
    time, orders = ["order_purchase_timestamp"], lake.gold("fact_orders")
    oldest = lake.save("gold", "fact_orders_by_purchase", sort_rows(orders, sorted_nulls_last(time, True, ["order_id"])))
    newest = lake.save("gold", "orders_newest_first", sort_rows(
        orders.select("order_id", *time), sorted_nulls_last(time, False, ["order_id"])))
    return with_positions(oldest, "oldest_first").select("order_id", *time, "oldest_first").join(
        with_positions(newest, "newest_first").select("order_id", "newest_first"), "order_id")


# Operations.

def seller_history_at_purchase(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return V.seller_history_at_purchase(lake.silver("orders"), lake.silver("order_items"), lake.bronze("order_reviews"))


def late_delivery_causes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return V.late_delivery_causes(lake.silver("orders"), lake.silver("order_items"))


def customer_value_by_first_channel(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return V.customer_value_by_first_channel(lake.bronze("customers_info"), lake.silver("orders"), lake.bronze("order_items"),
                                             lake.bronze("order_checkouts"))


def complaint_terms(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return O.complaint_terms(lake_for(spark, bronze_dir).silver("reviews"))


def daily_open_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return O.daily_open_orders(lake_for(spark, bronze_dir).silver("orders"))


def payment_reconciliation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return O.payment_reconciliation(lake.bronze("orders_info"), lake.bronze("order_items"), lake.bronze("order_payments"))


def person_address_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    lake = lake_for(spark, bronze_dir)
    return O.person_address_history(lake.bronze("customers_info"), lake.bronze("orders_info"))


def quarantine_bad_timestamps(spark: SparkSession, bronze_dir: str, strict: bool = False) -> DataFrame:
    """Type the dates of orders, lines and reviews; rows with an impossible date are set aside whole.
    With ``strict``, one such date is an error, and nothing is accepted."""
    lake = lake_for(spark, bronze_dir)
    split = O.type_timestamps({t: lake.bronze(t) for t in TEXT_TIMESTAMPS}, TEXT_TIMESTAMPS, strict)
    return O.invalid_timestamps({t: s.quarantined for t, s in split.items()}, TEXT_TIMESTAMPS,
                                {"orders_info": "order_id", "order_items": "order_id", "order_reviews": "review_id"})


# Sketches, graphs, baskets and models.

def approx_distinct_buyers_by_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.sketches import approx_distinct_buyers_by_month as f
    lake = lake_for(spark, bronze_dir)
    return f(lake.gold("fact_orders"), lake.gold("dim_customers"))


def approx_delivery_days_quantiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.sketches import approx_delivery_days_quantiles as f
    lake = lake_for(spark, bronze_dir)
    return f(lake.gold("fact_orders"), lake.gold("dim_customers"))


def approx_heavy_hitter_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.sketches import approx_heavy_hitter_products as f
    return f(lake_for(spark, bronze_dir).bronze("order_items"))


def approx_median_order_value_by_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.sketches import approx_median_order_value_by_month as f
    return f(lake_for(spark, bronze_dir).gold("fact_orders"))


def seller_customer_components(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.graph import seller_components
    lake = lake_for(spark, bronze_dir)
    return seller_components(lake.gold("fact_order_items"), lake.gold("dim_customers"))


def category_pair_cooccurrence(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.baskets import category_pair_cooccurrence as f
    lake = lake_for(spark, bronze_dir)
    return f(lake.gold("fact_order_items"), lake.gold("dim_products"))


def frequent_category_sets(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.baskets import frequent_category_sets as f
    lake = lake_for(spark, bronze_dir)
    return f(lake.gold("fact_order_items"), lake.gold("dim_products"))


def customer_segments_kmeans(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.learning import customer_segments
    return customer_segments(rfm_values(spark, bronze_dir))


def low_review_classifier(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.learning import low_review_classifier as f
    lake = lake_for(spark, bronze_dir)
    return f(lake.gold("fact_orders"), lake.gold("dim_customers"), lake.gold("fact_order_items"))


def delivery_days_regression(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.learning import delivery_days_regression as f
    lake = lake_for(spark, bronze_dir)
    return f(lake.gold("fact_orders"), lake.gold("dim_customers"), lake.gold("fact_order_items"),
             lake.gold("dim_sellers"), lake.gold("dim_products"), lake.silver("geolocation"))


def category_demand_forecast(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.learning import category_demand_forecast as f
    lake = lake_for(spark, bronze_dir)
    return f(lake.gold("fact_order_items"), lake.gold("dim_products"), lake.gold("fact_orders"))


def repeat_purchase_propensity(spark: SparkSession, bronze_dir: str) -> DataFrame:
    from mercato.plans.learning import repeat_purchase_propensity as f
    lake = lake_for(spark, bronze_dir)
    return f(lake.gold("fact_orders"), lake.gold("dim_customers"), lake.bronze("order_checkouts"))
