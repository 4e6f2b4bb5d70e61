"""Every kind of rule seen to pass and to fail, on small rows built here."""

from pyspark.sql import functions as F

from mercato.operators import quality as Q


def run(suite, df):
    return {r.check: (r.violations, r.status) for r in Q.finish(suite.run(df)).collect()}


def test_rules_pass_and_fail(spark):
    good = spark.createDataFrame([("a", "01310", 1.0, "x"), ("b", "22222", 2.0, "y")], "id string, z string, p double, c string")
    bad = spark.createDataFrame([("a", "1310", None, "sp"), ("a", "1310", None, "sp")], "id string, z string, p double, c string")
    suite = Q.Suite([
        Q.check_not_null("nn"), Q.check_no_duplicate_rows("dup"), Q.check_unique("uniq", ["id"]),
        Q.check_length("len", "z", 5), Q.check_range("pos", ["p"], lo=0, lo_strict=True),
        Q.check_range("opt", ["p"], lo=0, allow_null=True), Q.check_forbidden_values("city", "c", ["sp"]),
        Q.check_has_column("flag", "c"), Q.check_lacks_substring("hdr", "lenght"), Q.check_normalized("norm", "c"),
    ])
    ok = run(suite, good)
    assert all(s == "PASS" for _, s in ok.values()), ok
    ko = run(suite, bad)
    assert ko["nn"] == (2, "FAIL") and ko["dup"] == (1, "FAIL") and ko["uniq"] == (1, "FAIL")
    assert ko["len"] == (2, "FAIL") and ko["pos"] == (2, "FAIL") and ko["opt"] == (0, "PASS")
    assert ko["city"] == (2, "FAIL") and ko["flag"] == (0, "PASS")


def test_foreign_key_and_time_order(spark):
    parent = spark.createDataFrame([("c1",)], "customer_id string")
    child = spark.createDataFrame([("c1", 1, 2), ("c2", 2, 1), (None, None, 1)], "customer_id string, a int, b int")
    res = run(Q.Suite([Q.check_foreign_key("fk", "customer_id", parent), Q.check_time_order("order", "a", "b"),
                       Q.check_row_count("count", parent),
                       Q.check_forbidden_combination("combo", F.col("a") == 2)]), child)
    assert res == {"fk": (2, "FAIL"), "order": (1, "FAIL"), "count": (2, "FAIL"), "combo": (1, "FAIL")}
