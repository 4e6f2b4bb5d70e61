"""Small inputs with expected rows by hand."""

from decimal import Decimal

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from mercato.operators.components import connected_components
from mercato.operators.relational import join_audit
from mercato.plans.baskets import category_pair_cooccurrence
from mercato.plans.gold import fact_orders
from mercato.plans.graph import seller_components
from mercato.plans.lake import Lake
from mercato.sources.csv import scan_csv_typed


def test_components_of_a_long_chain_and_odd_edges(spark):
    chain = spark.range(300).selectExpr("id a", "id + 1 b")
    odd = spark.createDataFrame([(900, 900), (None, 5), (800, 700), (700, 800), (701, 700)], "a long, b long")
    got = {r.id: r.component for r in connected_components(chain.union(odd)).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 700: 700, 701: 700, 800: 700}
    assert connected_components(chain.limit(0)).count() == 0


def test_sellers_linked_by_a_chain_of_buyers(spark):
    # Buyer i bought from sellers i and i + 1; seller s999 has one buyer, s998 an unknown one.
    lines = spark.range(150).selectExpr("string(id) customer_id", "explode(array(format_string('s%03d', id), format_string('s%03d', id + 1))) seller_id") \
        .union(spark.createDataFrame([("x", "s999"), (None, "s998")], "customer_id string, seller_id string"))
    people = spark.range(150).selectExpr("string(id) customer_id", "string(id) customer_unique_id") \
        .union(spark.createDataFrame([("x", "x")], "customer_id string, customer_unique_id string"))
    got = {(r.component, r.component_size) for r in seller_components(lines, people).collect()}
    assert got == {("s000", 151), ("s999", 1), ("s998", 1)}


def test_category_pairs(spark):
    lines = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o1", "b2"), ("o1", "c"), ("o2", "b"), ("o2", "a"), ("o3", "a"), ("o4", "?")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame([("a", "A"), ("b", "B"), ("b2", "B"), ("c", "C")], "product_id string, product_category_name_english string")
    got = category_pair_cooccurrence(lines, products)
    assert {tuple(r) for r in got.collect()} == {("A", "B", 2), ("A", "C", 1), ("B", "C", 1)}
    assert dict(got.dtypes) == {"category_a": "string", "category_b": "string", "orders": "bigint"}


def test_join_audit_shows_multiplied_rows(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("a",)], "k string")
    assert tuple(join_audit(left, right, "k", "r").first()) == ("r", 3, 4, 2)


def test_whole_numbers_with_a_decimal_point(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n,s\n4.0,a\n7,b\n4.5,c\nx,d\n,e\n")
    got = scan_csv_typed(spark, str(tmp_path / "t.csv"), StructType([StructField("n", IntegerType()), StructField("s", StringType())]))
    assert {r.s: r.n for r in got.collect()} == {"a": 4, "b": 7, "c": None, "d": None, "e": None}


def test_a_rebuilt_table_leaves_the_earlier_result_readable(spark, tiny, work_dir):
    lake = Lake(spark, tiny, work_dir)
    first, second = lake.build("silver", "sellers"), lake.build("silver", "sellers")
    assert sorted(first.collect()) == sorted(second.collect()) == sorted(lake.silver("sellers").collect())


def test_order_totals(spark):
    orders = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    items = spark.createDataFrame([("o1", "p", "s", Decimal("1.50"), Decimal("0.25")), ("o1", "q", "s", Decimal("2.00"), Decimal("0.25"))],
                                  "order_id string, product_id string, seller_id string, price decimal(18,2), freight_value decimal(18,2)")
    payments = spark.createDataFrame([("o2", "voucher", Decimal("3.00"))], "order_id string, payment_type string, payment_value decimal(18,2)")
    reviews = spark.createDataFrame([], "order_id string, review_id string, review_score int, review_creation_date timestamp_ntz, "
                                        "review_answer_timestamp timestamp_ntz, has_comment boolean")
    fact = fact_orders(orders, items, payments, reviews)
    types = dict(fact.dtypes)
    assert {types[c] for c in ("total_price", "total_freight", "total_payment_value")} == {"decimal(18,2)"}
