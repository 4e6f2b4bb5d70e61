"""Prepare a corpus for training: drop toxic texts, copies and benchmark leaks, then tokenize.

Each stage takes the documents that the one before it kept, written as a table, and returns
those that it keeps, with their columns. The last one returns them with their tokens.

The first stage numbers the rows, and the later ones drop rows by that number: ids may repeat or
be missing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import bpe, contamination, exact, similar, toxicity
from mercato.session import written
from mercato.sources import read_table


#: The column with each row's own number.
ROW = "_row"


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose number isn't in ``dropped``."""
    return docs.join(written(dropped, "dropped"), ROW, "left_anti")


def _one_of_each(docs: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """``docs`` with one row of each group in ``groups`` (row numbers and their ``group``): one with
    an id if there is any, then the first by ``order``, by id and by number."""
    groups = written(groups, "groups")
    first = F.struct(F.col("doc_id").isNull(), *order, "doc_id", ROW)
    kept = docs.select(ROW, first.alias("first")).join(groups, ROW).groupBy("group").agg(F.min("first").alias("first"))
    return _without(docs, groups.join(kept.select(f"first.{ROW}"), ROW, "left_anti").select(ROW))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic, by a model of the labelled ones,
    and number their rows."""
    model = toxicity.train_on(docs, read_table(spark, sf_dir, "labels"), ~toxicity.held_out())
    clean = toxicity.score_texts(docs, model, into="_toxicity").where("_toxicity < 0.5")
    return clean.select(*docs.columns, F.monotonically_increasing_id().alias(ROW))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the most characters, then the smallest id, of each group of equal texts."""
    copies = exact.exact_copies(docs, ROW).where("group_size > 1")
    return _one_of_each(docs, copies.select(ROW, F.col("keep_id").alias("group")), -F.char_length(F.coalesce("text", F.lit(""))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    linked = similar.similar_documents(docs, ROW).where("n_links > 0")
    return _one_of_each(docs, linked.select(ROW, F.col("class_id").alias("group")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no run of ten words with a benchmark item."""
    index = written(contamination.build_index(docs, ROW), "positions", long_values=True)
    found = contamination.find_phrases(index, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0").select(F.col("id").alias(ROW)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with its token ids (``tokens``, little-endian unsigned 32-bit) and count."""
    vocabulary = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(docs.select("doc_id", "source", "lang", "text"), "text", vocabulary)
    return encoded.select("doc_id", "source", "lang", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_copies), ("near dedup", drop_near_copies),
          ("decontamination", drop_benchmark_leaks), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokenized corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
