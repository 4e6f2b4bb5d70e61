"""Incremental maintenance of silver reviews and of the order fact: batches are merged by key
instead of rebuilding the tables from all raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.relational import left_join
from mercato.plans import gold as G
from mercato.plans import silver as S
from mercato.session import written
from mercato.streaming.slices import SLICES, Changes, apply_batch, apply_changes, find_changes, read_slices

REVIEW_BASE = ("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
               "review_creation_date", "review_answer_timestamp", "has_comment")


def apply_review_batch(path: str, raw_batch: DataFrame, slices: int = SLICES) -> DataFrame:
    """Merge a batch of raw reviews into the table at ``path`` and return the silver reviews.

    The batch is parsed as in the silver job; for each review id the winner of the stored row and
    the batch copies is kept by the latest-review rule, which is associative, so any cut of the raw
    rows into batches gives the full rebuild. Whether an order has several reviews depends on rows
    in all slices, so that flag is computed anew over the merged table and isn't stored."""
    batch = S.parse_reviews(raw_batch).select(*REVIEW_BASE)
    apply_batch(path, batch, ["review_id"], S.latest_reviews, slices=slices)
    return S.flag_multiple_reviews(read_slices(raw_batch.sparkSession, path, batch.schema))


REVIEWED = ("review_score", "has_comment")


def apply_order_batch(folder: str, orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                      slices: int = SLICES) -> DataFrame:
    """Merge a batch of raw rows into the order fact kept in ``folder`` and return the whole fact.

    A batch brings each of its orders whole, with all lines and payments known so far; they replace what
    an earlier batch brought. Reviews may come in any batch. As a review id counts only once, a review can
    also leave an order of an earlier batch for another one, and then that order's row changes too.

    The fact is written before the reviews. If the job stops in between, applying the batch again finds
    the same orders to change. Applying any earlier batch again changes nothing."""
    spark, facts_path, reviews_path = orders.sparkSession, f"{folder}/fact_orders", f"{folder}/reviews"
    new_reviews = written(S.latest_reviews(S.parse_reviews(reviews).select(*REVIEW_BASE)), "new-reviews", small=True)
    new = G.fact_orders(S.clean_orders(orders), S.clean_order_items(items), S.clean_payments(payments), new_reviews.limit(0))
    schema = new.schema
    new = written(new.drop(*REVIEWED), "new-orders", small=True)

    known = read_slices(spark, reviews_path, new_reviews.schema)
    reviewed = find_changes(known, new_reviews, ["review_id"], S.latest_reviews)
    facts = read_slices(spark, facts_path, schema).drop(*REVIEWED)
    ordered = find_changes(facts, new, ["order_id"])
    if reviewed.none and ordered.none:
        return read_slices(spark, facts_path, schema)

    # Orders whose own rows stay, but which gain or lose a review. Most reviews come with their order, so these are few.
    changed = ordered.added.select("order_id").union(ordered.replacing.select("order_id"))
    replaced = known.join(reviewed.replacing.select("review_id"), "review_id", "left_semi")
    others = written(reviewed.added.select("order_id").union(reviewed.replacing.select("order_id")).union(replaced.select("order_id"))
                     .where("order_id IS NOT NULL").distinct().join(changed, "order_id", "left_anti"), "other-orders")
    replacing = ordered.replacing.unionByName(facts.join(others, "order_id", "left_semi"))

    # Their latest reviews, from what the table of reviews will hold.
    earlier = written(known.select("order_id").join(changed.union(others), "order_id", "left_semi").distinct(), "reviewed-orders")
    rivals = known.join(earlier, "order_id", "left_semi").join(reviewed.replacing.select("review_id"), "review_id", "left_anti")
    rivals = rivals.select(*REVIEW_BASE).unionByName(reviewed.replacing).unionByName(reviewed.added)
    latest = written(G.latest_review_per_order(rivals).select("order_id", *REVIEWED), "latest-reviews")

    def with_review(rows: DataFrame) -> DataFrame:
        return left_join(rows, latest, "order_id").select(*schema.names)

    apply_changes(facts_path, Changes(with_review(ordered.added), written(with_review(replacing), "replacing")), ["order_id"], slices=slices)
    apply_changes(reviews_path, reviewed, ["review_id"], slices=slices)
    return read_slices(spark, facts_path, schema)
