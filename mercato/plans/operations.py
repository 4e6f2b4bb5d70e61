"""Day-to-day questions of a shop's operations: what is under way, what doesn't balance, where
buyers lived, what unhappy reviews say, and which delivered rows carry impossible dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import normalize_text, parse_timestamp, zero_pad
from mercato.functions.text import strip_accents
from mercato.session import written

MONEY = "decimal(28,2)"


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """How much more often than usual a comment holding a word has a score of 1 or 2.

    A word is a run of letters, without case and accents, and counts once a review. Reviews
    without a score or without a word are left out."""
    text = strip_accents(F.lower("review_comment_message"))
    words = reviews.where("review_score IS NOT NULL").select(
        (F.col("review_score") <= 2).alias("low"),
        F.array_distinct(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1)).alias("words"))
    words = written(words.where(F.size("words") > 0), "review-words")
    total = words.agg(F.count("*").alias("n"), F.count_if("low").alias("n_low"))
    per_word = words.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"), F.count_if("low").alias("low_reviews"))
    lift = (F.col("low_reviews") / F.col("reviews")) / (F.col("n_low") / F.col("n"))
    return per_word.crossJoin(F.broadcast(total)).select(
        "word", "reviews", "low_reviews", F.when(F.col("n_low") > 0, lift).alias("lift"))


def daily_open_orders(orders: DataFrame) -> DataFrame:
    """Orders under way, and those of them overdue, at the end of each day.

    An order is open from its purchase date to the day before its delivery, and overdue on those
    of these days that follow its estimate. It adds one where such a span starts and takes one
    off where it ends, so only a row per day is left to be summed up."""
    status = F.coalesce("order_status", F.lit(""))
    spans = orders.where(F.col("order_purchase_timestamp").isNotNull() & ~status.isin("canceled", "unavailable")
                         & ((status != "delivered") | F.col("order_delivered_customer_date").isNotNull())).select(
        F.to_date("order_purchase_timestamp").alias("bought"), F.to_date("order_delivered_customer_date").alias("until"),
        F.date_add(F.to_date("order_estimated_delivery_date"), 1).alias("late"))
    late_from = F.when(F.col("late").isNotNull(), F.greatest("bought", "late"))

    def changes(start: Column, name: str) -> list[Column]:
        real = start.isNotNull() & (F.col("until").isNull() | (F.col("until") > start))
        return [F.struct(F.when(real, day).alias("day"), *[F.lit(step if n == name else 0).alias(n) for n in ("open", "overdue")])
                for day, step in ((start, 1), (F.col("until"), -1))]

    steps = spans.select(F.inline(F.array(*changes(F.col("bought"), "open"), *changes(late_from, "overdue")))) \
        .where("day IS NOT NULL").groupBy("day").agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    days = spans.agg(F.min("bought").alias("a"), F.max("bought").alias("b")).select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(steps, "day", "left").select("day", *[
        F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far).cast("bigint").alias(f"{c}_orders") for c in ("open", "overdue")])


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from what their lines cost, or hold payments sent twice.

    ``resent_value`` is what surplus exact copies of payment rows add to ``paid_value``."""
    cost = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).cast(MONEY).alias("items_value"))
    value = F.col("payment_value").cast(MONEY)
    paid = payments.groupBy(*payments.columns).agg(F.count("*").cast("decimal(10,0)").alias("__copies")) \
        .groupBy("order_id").agg(F.sum(value * F.col("__copies")).cast(MONEY).alias("paid_value"),
                                 F.sum(value * (F.col("__copies") - 1)).cast(MONEY).alias("resent_value"))
    both = cost.join(paid, "order_id", "full").na.fill(0, ["items_value", "paid_value", "resent_value"])
    off = both.withColumn("difference", (F.col("paid_value") - F.col("resent_value") - F.col("items_value")).cast(MONEY)) \
        .where("difference != 0 OR resent_value != 0")
    known = orders.select("order_id", normalize_text("order_status").alias("order_status"))
    return off.join(known, "order_id", "left").select(
        "order_id", "order_status", "items_value", "paid_value", "resent_value", "difference")


def _merge_runs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per run of consecutive rows of a key with the same zip: its first row, with all orders."""
    order = Window.partitionBy(*keys).orderBy("valid_from", "order_id")
    moved = (~F.lag("zip").over(order).eqNullSafe(F.col("zip"))).cast("int")
    runs = rows.withColumn("__moved", moved).withColumn("__run", F.sum("__moved").over(order))
    first = F.min(F.struct("valid_from", "order_id", "zip", "customer_city", "customer_state")).alias("f")
    return runs.groupBy(*keys, "__run").agg(first, F.sum("orders").alias("orders")).select(*keys, "f.*", "orders")


def person_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each person's addresses as dated versions, one per run of orders with the same zip.

    Runs are merged within months first, so that a person with very many orders reaches the
    last step as a few rows."""
    bought = orders.select("order_id", "customer_id", parse_timestamp("order_purchase_timestamp").alias("valid_from"))
    people = customers.select("customer_id", "customer_unique_id", zero_pad("customer_zip_code_prefix").alias("zip"),
                              "customer_city", "customer_state")
    rows = bought.where("valid_from IS NOT NULL").join(people.where("zip IS NOT NULL"), "customer_id").drop("customer_id") \
        .withColumns({"orders": F.lit(1).cast("bigint"), "month": F.trunc("valid_from", "month")})
    versions = _merge_runs(_merge_runs(rows, ["customer_unique_id", "month"]), ["customer_unique_id"])
    order = Window.partitionBy("customer_unique_id").orderBy("valid_from", "order_id")
    return versions.select(
        "customer_unique_id", F.row_number().over(order).alias("version"), "zip", "customer_city", "customer_state",
        "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "orders")


@dataclass
class TypedRows:
    """A raw table split by its dates: ``accepted`` has them typed, ``quarantined`` is unchanged."""

    accepted: DataFrame
    quarantined: DataFrame


def _invalid(c: str) -> Column:
    return F.col(c).isNotNull() & parse_timestamp(c).isNull()


def type_timestamps(raw: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]], strict: bool = False) -> dict[str, TypedRows]:
    """Write each table's rows whose dates are all valid, typed, and the others as they are.

    With ``strict``, an invalid date in any table is an error, and no table's rows are accepted."""
    bad = {t: reduce(Column.__or__, [_invalid(c) for c in columns[t]]) for t in raw}
    quarantined = {t: written(df.where(bad[t]), f"{t}-quarantined") for t, df in raw.items()}
    faulty = [t for t, df in quarantined.items() if strict and not df.isEmpty()]
    if faulty:
        raise ValueError(f"invalid dates in {', '.join(faulty)}")
    return {t: TypedRows(written(df.where(~bad[t]).withColumns({c: parse_timestamp(c) for c in columns[t]}), f"{t}-accepted"),
                         quarantined[t]) for t, df in raw.items()}


def invalid_timestamps(quarantined: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]],
                       ids: Mapping[str, str]) -> DataFrame:
    """One row per invalid date in the quarantined tables, with the text as delivered."""
    parts = []
    for table, df in quarantined.items():
        line = F.col("order_item_id") if "order_item_id" in df.columns else F.lit(None).cast("int")
        found = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), _invalid(c).alias("bad"))
                          for c in columns[table]])
        parts.append(df.select(F.lit(table).alias("table_name"), F.col(ids[table]).alias("record_id"),
                               line.alias("order_item_id"), F.inline(found)).where("bad"))
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "record_id", "order_item_id", "raw_value")
