"""Categories bought together: pair co-occurrence and frequent category sets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.reports import items_with_english_category


def order_category_sets(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per order, its distinct English categories sorted by code point."""
    return items_with_english_category(fact_order_items, dim_products) \
        .groupBy("order_id").agg(F.array_sort(F.collect_set("product_category_name_english")).alias("items"))


def category_pair_cooccurrence(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Orders containing each unordered pair of distinct categories.

    An order has few categories, so its pairs are few too; counts are summed within each task
    before they are shuffled."""
    sets = order_category_sets(fact_order_items, dim_products).where(F.size("items") > 1)
    later = F.transform("items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(
        a.alias("category_a"), b.alias("category_b"))))
    return sets.select(F.inline(F.flatten(later))).groupBy("category_a", "category_b").agg(F.count("*").alias("orders"))


def frequent_category_sets(fact_order_items: DataFrame, dim_products: DataFrame, min_share: float = 0.001,
                           max_size: int = 3) -> DataFrame:
    """Category sets of 1..``max_size`` contained in at least ceil(min_share * N) of the N
    orders with categorized lines, mined with FP-growth."""
    from pyspark.ml.fpm import FPGrowth

    sets = order_category_sets(fact_order_items, dim_products).cache()
    n = sets.count()
    if n == 0:
        return sets.sparkSession.createDataFrame([], "categories string, size int, orders bigint, support double")
    per_mille = round(min_share * 1000)
    need = -(-n * per_mille // 1000) if abs(min_share * 1000 - per_mille) < 1e-12 else int(np.ceil(min_share * n))
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n).fit(sets)
    found = model.freqItemsets.where(F.size("items") <= max_size)
    return found.select(F.array_join(F.array_sort("items"), " | ").alias("categories"),
                        F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint").alias("orders"),
                        (F.col("freq") / F.lit(n)).alias("support"))


# Reference SQL (DuckDB).

def _sets_sql() -> dict[str, str]:
    from mercato.plans.gold import gold_ctes
    ctes = gold_ctes("fact_order_items", "dim_products")
    ctes["order_cats"] = """
SELECT DISTINCT f.order_id, p.product_category_name_english AS cat
FROM fact_order_items f JOIN dim_products p ON f.product_id = p.product_id"""
    return ctes


def _with(ctes: dict[str, str], body: str) -> str:
    from mercato.plans import sqltext as q
    return q.with_ctes(ctes, body)


CATEGORY_PAIR_COOCCURRENCE_SQL = _with(_sets_sql(), """
SELECT a.cat AS category_a, b.cat AS category_b, CAST(count(*) AS BIGINT) AS orders
FROM order_cats a JOIN order_cats b ON a.order_id = b.order_id AND a.cat < b.cat GROUP BY 1, 2""")

FREQUENT_CATEGORY_SETS_SQL = _with({**_sets_sql(), "n": "SELECT count(DISTINCT order_id) AS n FROM order_cats",
                                    "need": "SELECT CAST(ceil(n / 1000.0) AS BIGINT) AS need, n FROM n"}, """
SELECT categories, size, orders, orders / n AS support FROM (
  SELECT a.cat AS categories, 1 AS size, CAST(count(*) AS BIGINT) AS orders FROM order_cats a GROUP BY 1
  UNION ALL
  SELECT a.cat || ' | ' || b.cat, 2, CAST(count(*) AS BIGINT) FROM order_cats a
  JOIN order_cats b ON a.order_id = b.order_id AND a.cat < b.cat GROUP BY 1
  UNION ALL
  SELECT a.cat || ' | ' || b.cat || ' | ' || c.cat, 3, CAST(count(*) AS BIGINT) FROM order_cats a
  JOIN order_cats b ON a.order_id = b.order_id AND a.cat < b.cat
  JOIN order_cats c ON a.order_id = c.order_id AND b.cat < c.cat GROUP BY 1
), need WHERE orders >= need""")
