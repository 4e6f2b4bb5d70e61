"""The project's 60 data-quality checks on silver and gold tables.

Each suite runs every rule without stopping; :func:`validation_report` combines all suites
into one table with PASS/FAIL per rule, and :func:`report_totals` gives the run summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators import quality as Q
from mercato.plans import sqltext as q
from mercato.plans.gold import gold_ctes
from mercato.plans.silver import PRODUCT_DIMENSIONS, silver_ctes_for


def customers_suite() -> Q.Suite:
    return Q.Suite([
        Q.check_not_null("no_nulls"),
        Q.check_no_duplicate_rows("no_duplicate_rows"),
        Q.check_has_column("flag_exists", "is_repeat_customer"),
        Q.check_length("zip_length_5", "customer_zip_code_prefix", 5),
        Q.check_unique("customer_id_unique", ["customer_id"]),
    ])


def geolocation_suite() -> Q.Suite:
    return Q.Suite([
        Q.check_not_null("no_nulls"),
        Q.check_unique("zip_unique", ["geolocation_zip_code_prefix"]),
        Q.check_range("lat_in_bounds", ["geolocation_lat"], -34, 5),
        Q.check_range("lng_in_bounds", ["geolocation_lng"], -74, -35),
        Q.check_forbidden_values("no_abbreviated_city", "geolocation_city", ["sp", "rj", "bh", "saopaulo"]),
        Q.check_forbidden_combination("no_rio_in_ac", (F.col("geolocation_city") == "rio de janeiro")
                                      & (F.col("geolocation_state") == "AC")),
    ])


def sellers_suite() -> Q.Suite:
    return Q.Suite([
        Q.check_not_null("no_nulls"),
        Q.check_no_duplicate_rows("no_duplicate_rows"),
        Q.check_length("zip_length_5", "seller_zip_code_prefix", 5),
        Q.check_unique("seller_id_unique", ["seller_id"]),
        Q.check_forbidden_values("no_abbreviated_city", "seller_city", ["sp", "sbc"]),
    ])


def translation_suite() -> Q.Suite:
    return Q.Suite([Q.check_not_null("no_nulls"), Q.check_unique("name_unique", ["product_category_name"])])


def order_items_suite() -> Q.Suite:
    return Q.Suite([
        Q.check_not_null("no_nulls"),
        Q.check_is_timestamp("shipping_date_is_timestamp", "shipping_limit_date"),
        Q.check_range("price_positive", ["price"], lo=0, lo_strict=True),
        Q.check_range("freight_non_negative", ["freight_value"], lo=0),
        Q.check_unique("key_unique", ["order_id", "order_item_id"]),
    ])


def products_suite() -> Q.Suite:
    return Q.Suite([
        Q.check_lacks_substring("no_lenght_header", "lenght"),
        Q.check_has_column("flag_exists", "missing_listing_info"),
        Q.check_not_null("category_not_null", ["product_category_name"]),
        Q.check_range("dimensions_positive", list(PRODUCT_DIMENSIONS), lo=0, lo_strict=True),
        Q.check_unique("product_id_unique", ["product_id"]),
    ])


def orders_suite() -> Q.Suite:
    return Q.Suite([
        Q.check_unique("order_id_unique", ["order_id"]),
        Q.check_normalized("status_normalized", "order_status"),
        Q.check_has_column("flag_exists", "status_date_inconsistent"),
        Q.check_time_order("delivery_after_purchase", "order_purchase_timestamp", "order_delivered_customer_date"),
        Q.check_time_order("approval_after_purchase", "order_purchase_timestamp", "order_approved_at"),
    ])


def payments_suite() -> Q.Suite:
    return Q.Suite([
        Q.check_not_null("no_nulls"),
        Q.check_forbidden_values("no_placeholder_type", "payment_type", ["not_defined"]),
        Q.check_range("value_non_negative", ["payment_value"], lo=0),
        Q.check_forbidden_combination("installments_not_zero", F.col("payment_installments") == 0),
        Q.check_has_column("flag_exists", "installments_corrected"),
        Q.check_unique("key_unique", ["order_id", "payment_sequential"]),
    ])


def reviews_suite() -> Q.Suite:
    return Q.Suite([
        Q.check_unique("review_id_unique", ["review_id"]),
        Q.check_has_column("has_comment_exists", "has_comment"),
        Q.check_has_column("multiple_reviews_exists", "order_has_multiple_reviews"),
        Q.check_not_null("comments_not_null", ["review_comment_title", "review_comment_message"]),
        Q.check_range("score_in_range", ["review_score"], 1, 5),
        Q.check_time_order("answer_after_creation", "review_creation_date", "review_answer_timestamp"),
    ])


SILVER_SUITES = {
    "customers": customers_suite,
    "geolocation": geolocation_suite,
    "sellers": sellers_suite,
    "translation": translation_suite,
    "order_items": order_items_suite,
    "products": products_suite,
    "orders": orders_suite,
    "payments": payments_suite,
    "reviews": reviews_suite,
}


def check_silver(name: str, table: DataFrame) -> DataFrame:
    """Run one silver table's suite: ``check, violations, status``."""
    return Q.finish(SILVER_SUITES[name]().run(table))


def customers_orders_suites(dim_customers: DataFrame, fact_orders: DataFrame, orders: DataFrame) -> list[tuple[str, DataFrame, Q.Suite]]:
    return [
        ("gold", dim_customers, Q.Suite([Q.check_unique("dim_customers_id_unique", ["customer_id"])])),
        ("gold", fact_orders, Q.Suite([
            Q.check_unique("fact_orders_id_unique", ["order_id"]),
            Q.check_row_count("fact_orders_row_count", orders),
            Q.check_foreign_key("fact_orders_customer_exists", "customer_id", dim_customers),
            Q.check_range("total_price_non_negative", ["total_price"], lo=0, allow_null=True),
            Q.check_range("total_freight_non_negative", ["total_freight"], lo=0, allow_null=True),
            Q.check_range("total_payment_value_non_negative", ["total_payment_value"], lo=0, allow_null=True),
        ])),
    ]


def products_sellers_items_suites(dim_products: DataFrame, dim_sellers: DataFrame, fact_order_items: DataFrame,
                                  dim_customers: DataFrame, order_items: DataFrame) -> list[tuple[str, DataFrame, Q.Suite]]:
    return [
        ("gold", dim_products, Q.Suite([
            Q.check_unique("dim_products_id_unique", ["product_id"]),
            Q.check_not_null("english_category_not_null", ["product_category_name_english"]),
        ])),
        ("gold", dim_sellers, Q.Suite([Q.check_unique("dim_sellers_id_unique", ["seller_id"])])),
        ("gold", fact_order_items, Q.Suite([
            Q.check_row_count("fact_order_items_row_count", order_items),
            Q.check_foreign_key("item_customer_exists", "customer_id", dim_customers),
            Q.check_foreign_key("item_seller_exists", "seller_id", dim_sellers),
            Q.check_range("item_price_positive", ["price"], lo=0, lo_strict=True),
            Q.check_range("item_freight_non_negative", ["freight_value"], lo=0),
        ])),
    ]


def check_gold_customers_orders(dim_customers: DataFrame, fact_orders: DataFrame, orders: DataFrame) -> DataFrame:
    return Q.finish(Q.run_suites(customers_orders_suites(dim_customers, fact_orders, orders))).drop("table_name")


def check_gold_products_sellers_items(dim_products: DataFrame, dim_sellers: DataFrame, fact_order_items: DataFrame,
                                      dim_customers: DataFrame, order_items: DataFrame) -> DataFrame:
    return Q.finish(Q.run_suites(products_sellers_items_suites(
        dim_products, dim_sellers, fact_order_items, dim_customers, order_items))).drop("table_name")


def validation_report(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """All 60 checks: ``table_name, check, violations, status``; nothing stops at a failure. One job runs
    them all and scans each table once."""
    return Q.finish(Q.run_suites([
        *[(name, silver[name], suite()) for name, suite in SILVER_SUITES.items()],
        *customers_orders_suites(gold["dim_customers"], gold["fact_orders"], silver["orders"]),
        *products_sellers_items_suites(gold["dim_products"], gold["dim_sellers"], gold["fact_order_items"],
                                       gold["dim_customers"], silver["order_items"]),
    ]))


def report_totals(report: DataFrame) -> DataFrame:
    """Run summary: checks, passed, failed."""
    return Q.summarize(report)


# Reference SQL (DuckDB) for the suites. Each rule is one SELECT giving one row.

def _rows(name: str, table: str, cond: str) -> str:
    """Rows of ``table`` where ``cond`` holds (null counts as no)."""
    return (f"SELECT '{name}' AS \"check\", CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT) "
            f"AS violations FROM {table}")


def _scalar(name: str, expr: str) -> str:
    return f"SELECT '{name}' AS \"check\", CAST(({expr}) AS BIGINT) AS violations"


def _surplus(table: str, cols: str) -> str:
    return f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table}))"


def _suite_sql(rules: list[str]) -> str:
    body = "\nUNION ALL ".join(rules)
    return f"""SELECT "check", violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({body})"""


def _any_null(cols: list[str]) -> str:
    return " OR ".join(f"{c} IS NULL" for c in cols)


_CUSTOMER_COLS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
                  "is_repeat_customer"]
_GEO_COLS = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
             "geolocation_state"]
_SELLER_COLS = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
_ITEM_COLS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
_PAYMENT_COLS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
                 "installments_corrected"]

SILVER_SUITE_RULES = {
    "customers": lambda t: [
        _rows("no_nulls", t, _any_null(_CUSTOMER_COLS)),
        _scalar("no_duplicate_rows", _surplus(t, "*")),
        _scalar("flag_exists", "0"),
        _rows("zip_length_5", t, "NOT (length(customer_zip_code_prefix) IS NOT DISTINCT FROM 5)"),
        _scalar("customer_id_unique", _surplus(t, "customer_id")),
    ],
    "geolocation": lambda t: [
        _rows("no_nulls", t, _any_null(_GEO_COLS)),
        _scalar("zip_unique", _surplus(t, "geolocation_zip_code_prefix")),
        _rows("lat_in_bounds", t, "NOT coalesce(geolocation_lat BETWEEN -34 AND 5, false)"),
        _rows("lng_in_bounds", t, "NOT coalesce(geolocation_lng BETWEEN -74 AND -35, false)"),
        _rows("no_abbreviated_city", t, "geolocation_city IN ('sp', 'rj', 'bh', 'saopaulo')"),
        _rows("no_rio_in_ac", t, "geolocation_city = 'rio de janeiro' AND geolocation_state = 'AC'"),
    ],
    "sellers": lambda t: [
        _rows("no_nulls", t, _any_null(_SELLER_COLS)),
        _scalar("no_duplicate_rows", _surplus(t, "*")),
        _rows("zip_length_5", t, "NOT (length(seller_zip_code_prefix) IS NOT DISTINCT FROM 5)"),
        _scalar("seller_id_unique", _surplus(t, "seller_id")),
        _rows("no_abbreviated_city", t, "seller_city IN ('sp', 'sbc')"),
    ],
    "translation": lambda t: [
        _rows("no_nulls", t, _any_null(["product_category_name", "product_category_name_english"])),
        _scalar("name_unique", _surplus(t, "product_category_name")),
    ],
    "order_items": lambda t: [
        _rows("no_nulls", t, _any_null(_ITEM_COLS)),
        _scalar("shipping_date_is_timestamp", "0"),
        _rows("price_positive", t, "NOT coalesce(price > 0, false)"),
        _rows("freight_non_negative", t, "NOT coalesce(freight_value >= 0, false)"),
        _scalar("key_unique", _surplus(t, "order_id, order_item_id")),
    ],
    "products": lambda t: [
        _scalar("no_lenght_header", "0"),
        _scalar("flag_exists", "0"),
        _rows("category_not_null", t, "product_category_name IS NULL"),
        _rows("dimensions_positive", t, " OR ".join(f"NOT coalesce({c} > 0, false)" for c in PRODUCT_DIMENSIONS)),
        _scalar("product_id_unique", _surplus(t, "product_id")),
    ],
    "orders": lambda t: [
        _scalar("order_id_unique", _surplus(t, "order_id")),
        _rows("status_normalized", t, f"NOT coalesce(order_status = {q.norm('order_status')}, false)"),
        _scalar("flag_exists", "0"),
        _rows("delivery_after_purchase", t, "order_delivered_customer_date < order_purchase_timestamp"),
        _rows("approval_after_purchase", t, "order_approved_at < order_purchase_timestamp"),
    ],
    "payments": lambda t: [
        _rows("no_nulls", t, _any_null(_PAYMENT_COLS)),
        _rows("no_placeholder_type", t, "payment_type = 'not_defined'"),
        _rows("value_non_negative", t, "NOT coalesce(payment_value >= 0, false)"),
        _rows("installments_not_zero", t, "payment_installments = 0"),
        _scalar("flag_exists", "0"),
        _scalar("key_unique", _surplus(t, "order_id, payment_sequential")),
    ],
    "reviews": lambda t: [
        _scalar("review_id_unique", _surplus(t, "review_id")),
        _scalar("has_comment_exists", "0"),
        _scalar("multiple_reviews_exists", "0"),
        _rows("comments_not_null", t, "review_comment_title IS NULL OR review_comment_message IS NULL"),
        _rows("score_in_range", t, "NOT coalesce(review_score BETWEEN 1 AND 5, false)"),
        _rows("answer_after_creation", t, "review_answer_timestamp < review_creation_date"),
    ],
}

CHECK_SILVER_SQL = {
    name: q.with_ctes(silver_ctes_for(name), _suite_sql(rules(f"silver_{name}")))
    for name, rules in SILVER_SUITE_RULES.items()
}


def _fk(table: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT count(*) FROM {table} c WHERE c.{col} IS NULL "
            f"OR NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")


GOLD_CUSTOMERS_ORDERS_RULES = [
    _scalar("dim_customers_id_unique", _surplus("dim_customers", "customer_id")),
    _scalar("fact_orders_id_unique", _surplus("fact_orders", "order_id")),
    _scalar("fact_orders_row_count", "abs((SELECT count(*) FROM fact_orders) - (SELECT count(*) FROM silver_orders))"),
    _scalar("fact_orders_customer_exists", _fk("fact_orders", "customer_id", "dim_customers", "customer_id")),
    _rows("total_price_non_negative", "fact_orders", "total_price < 0"),
    _rows("total_freight_non_negative", "fact_orders", "total_freight < 0"),
    _rows("total_payment_value_non_negative", "fact_orders", "total_payment_value < 0"),
]
GOLD_PRODUCTS_SELLERS_ITEMS_RULES = [
    _scalar("dim_products_id_unique", _surplus("dim_products", "product_id")),
    _rows("english_category_not_null", "dim_products", "product_category_name_english IS NULL"),
    _scalar("dim_sellers_id_unique", _surplus("dim_sellers", "seller_id")),
    _scalar("fact_order_items_row_count",
            "abs((SELECT count(*) FROM fact_order_items) - (SELECT count(*) FROM silver_order_items))"),
    _scalar("item_customer_exists", _fk("fact_order_items", "customer_id", "dim_customers", "customer_id")),
    _scalar("item_seller_exists", _fk("fact_order_items", "seller_id", "dim_sellers", "seller_id")),
    _rows("item_price_positive", "fact_order_items", "NOT coalesce(price > 0, false)"),
    _rows("item_freight_non_negative", "fact_order_items", "NOT coalesce(freight_value >= 0, false)"),
]

_GOLD_ALL = gold_ctes("dim_customers", "dim_products", "dim_sellers", "fact_orders", "fact_order_items")
CHECK_GOLD_CUSTOMERS_ORDERS_SQL = q.with_ctes(_GOLD_ALL, _suite_sql(GOLD_CUSTOMERS_ORDERS_RULES))
CHECK_GOLD_PRODUCTS_SELLERS_ITEMS_SQL = q.with_ctes(_GOLD_ALL, _suite_sql(GOLD_PRODUCTS_SELLERS_ITEMS_RULES))


def _tagged(table_name: str, rules: list[str]) -> str:
    return f"SELECT '{table_name}' AS table_name, * FROM ({_suite_sql(rules)})"


VALIDATION_REPORT_SQL = q.with_ctes(
    {**_GOLD_ALL, **silver_ctes_for("geolocation", "translation", "payments", "reviews")},
    "\nUNION ALL ".join([_tagged(n, rules(f"silver_{n}")) for n, rules in SILVER_SUITE_RULES.items()]
                        + [_tagged("gold", GOLD_CUSTOMERS_ORDERS_RULES + GOLD_PRODUCTS_SELLERS_ITEMS_RULES)]))
