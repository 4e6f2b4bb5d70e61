"""Find benchmark passages in training texts with a positional inverted index.

The index is distributed by document: each row holds a segment of about a megabyte of text,
with the sorted hashes of its distinct words and, for each, the list of its positions. It is
written once and answers any number of searches without touching the texts again.

A search takes phrases, looks up how often each of their words occurs in the segment, and
starts from the rarest word's positions, moved back by the word's place in the phrase. Word
after word, rarer ones first, these lists of possible starts are intersected with the other
words' lists. With ``slack`` above 0 a word may lie that many places away from where the rarest
one puts it, within the same document, which finds near matches as well as exact ones.

Documents are never shuffled. Phrases travel to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.words import LETTERS, documents, find_words, map_texts, text_buffer
from mercato.session import written
from mercato.sources import read_table

WINDOW = 10
#: Words in one block of phrases (8 bytes each) and possible starts held at once.
BLOCK_WORDS, MAX_STARTS = 4_000_000, 2_000_000


def build_index(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment of ``docs``: its number, ``ids`` and ``first`` (each document's first word),
    ``terms`` (sorted word hashes), ``term_first`` and ``positions`` (by term, as steps)."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in documents(batches, "text", LETTERS):
            order = np.argsort(words.hashes, kind="stable").astype(np.int32)
            terms, first = np.unique(words.hashes[order], return_index=True)
            ids = batch.column("id")
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)]
                + [pa.array([a.tobytes()], pa.binary()) for a in (
                    words.first.astype(np.int32), terms, first.astype(np.int32), np.diff(order, prepend=np.int32(0)))],
                ["ids", "first", "terms", "term_first", "positions"])

    kind = docs.schema[id].dataType.simpleString()
    return map_texts(
        docs.select(F.col(id).alias("id"), F.col(text).alias("text")), index, f"ids array<{kind}>, first binary, terms binary, term_first binary, positions binary"
    ).withColumn("segment", F.monotonically_increasing_id())


class Phrases:
    """Word hashes of phrases, one row each, and the item that each belongs to."""

    def __init__(self, items: pa.Array, texts: list, window: int):
        data, offsets = text_buffer(pa.array(texts, pa.string()))
        words = find_words(data, offsets, LETTERS)
        starts, lengths, owners = ([np.zeros(0, np.int64)] for _ in range(3))
        for item, (low, n) in enumerate(zip(words.first, words.counts)):
            count = max(n - window + 1, min(n, 1))
            starts.append(low + np.arange(count))
            lengths.append(np.full(count, min(n, window)))
            owners.append(np.full(count, item))
        starts, self.length, self.owner = (np.concatenate(x).astype(np.int64) for x in (starts, lengths, owners))
        places = starts[:, None] + np.arange(window)
        self.used = np.arange(window) < self.length[:, None]
        self.terms = np.where(self.used, words.hashes[np.minimum(places, max(0, len(words.hashes) - 1))], 0) \
            if len(starts) else np.zeros((0, window), np.uint64)
        self.items = items


def _search(segment: dict, phrases: Phrases, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Each match's phrase and first word in the segment."""
    terms, term_first = np.frombuffer(segment["terms"], np.uint64), np.frombuffer(segment["term_first"], np.int32)
    positions = np.cumsum(np.frombuffer(segment["positions"], np.int32), dtype=np.int64)
    first = np.frombuffer(segment["first"], np.int32)
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.terms):
        return none, none
    bounds = np.append(term_first, len(positions)).astype(np.int64)
    term = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    known = terms[term] == phrases.terms
    possible = np.flatnonzero((known | ~phrases.used).all(axis=1))
    count = np.where(phrases.used, (bounds[1:] - bounds[:-1])[term], np.iinfo(np.int64).max)[possible]
    rarest_first = np.argsort(count, axis=1, kind="stable")
    # A term's positions as one sorted list: the term in the upper half, the position in the lower.
    listed = np.repeat(np.arange(len(terms)), np.diff(bounds)) << 32 | positions
    found = [(none, none)]
    load = np.cumsum(count.min(axis=1, initial=np.iinfo(np.int64).max)) if len(possible) else none
    for block in np.split(np.arange(len(possible)), np.flatnonzero(np.diff(load // MAX_STARTS)) + 1) if len(load) else []:
        phrase, offset = possible[block], rarest_first[block, 0]
        anchor = term[phrase, offset]
        n = bounds[anchor + 1] - bounds[anchor]
        row = np.repeat(np.arange(len(block)), n)
        start = positions[bounds[anchor][row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)] - offset[row]
        doc = np.searchsorted(first, start + offset[row], "right") - 1
        inside = (start >= first[doc]) & (start + phrases.length[phrase[row]] <= first[doc + 1])
        row, start, doc = row[inside], start[inside], doc[inside]
        for k in range(1, phrases.terms.shape[1]):
            offset = rarest_first[block, k][row]
            word = term[phrase[row], offset] << 32
            due = word | np.maximum(start + offset - slack, first[doc])
            latest = word | np.minimum(start + offset + slack, first[doc + 1] - 1)
            near = listed[np.minimum(np.searchsorted(listed, due), len(listed) - 1)]
            there = (near >= due) & (near <= latest) | ~phrases.used[phrase[row], offset]
            row, start, doc = row[there], start[there], doc[there]
        found.append((phrase[row], start))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _phrase_blocks(items: DataFrame, id: str, text: str, window: int) -> Iterator[Phrases]:
    kind = items.limit(0).select(id).toArrow().schema.field(0).type
    ids, texts, size = [], [], 0
    for row in items.select(id, text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") // 2 * window
        if size > BLOCK_WORDS:
            yield Phrases(pa.array(ids, kind), texts, window)
            ids, texts, size = [], [], 0
    yield Phrases(pa.array(ids, kind), texts, window)


def _lists(doc: np.ndarray, docs: int, values: pa.Array) -> pa.Array:
    """Values sorted by document as one list for each document."""
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.bincount(doc, minlength=docs))])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def find_phrases(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                 window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Search every run of ``window`` consecutive words of each item (a shorter item as a
    whole). One row per indexed document: ``id``, ``n_words``, ``n_hit`` (words inside a
    match), ``spans`` (the matched stretches, ``low`` to before ``high``, counted in words)
    and ``items`` (ids of the items with a match, without order).

    Words are runs of ASCII letters and digits and of any characters beyond ASCII; A-Z equal
    a-z. Null and empty texts have no words and match nothing. Items that share an id count
    as one; an item without an id marks words but isn't listed."""
    session = index.sparkSession
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def searched(phrases) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = phrases.value
            for batch in batches:
                for i, segment in enumerate(batch.drop_columns("ids").to_pylist()):
                    ids = batch.column("ids")[i].values
                    first = np.frombuffer(segment["first"], np.int32).astype(np.int64)
                    phrase, start = _search(segment, known, slack)
                    doc = np.searchsorted(first, start, "right") - 1
                    pairs = np.unique(np.stack([doc, known.owner[phrase]]), axis=1)
                    pairs = pairs[:, known.items.is_valid().to_numpy(zero_copy_only=False)[pairs[1]]]
                    # One place is left free after each document, so that no stretch crosses over.
                    first += np.arange(len(first))
                    edges = np.zeros(first[-1] + 1, np.int64)
                    np.add.at(edges, start + doc, 1)
                    np.add.at(edges, start + doc + known.length[phrase], -1)
                    low, high = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False)).reshape(-1, 2).T
                    doc = np.searchsorted(first, low, "right") - 1
                    spans = pa.StructArray.from_arrays([pa.array(x - first[doc]) for x in (low, high)], ["low", "high"])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(ids), segment["segment"])), pa.array(np.arange(len(ids))), ids,
                        pa.array(np.diff(first) - 1), _lists(doc, len(ids), spans),
                        _lists(pairs[0], len(ids), known.items.take(pa.array(pairs[1])))],
                        ["segment", "place", "id", "n_words", "spans", "items"])

        return map_texts(index, search, f"segment long, place long, id {kind}, n_words long, "
                                        "spans array<struct<low:long,high:long>>, "
                                        f"items array<{items.schema[item_id].dataType.simpleString()}>")

    parts = [searched(session.sparkContext.broadcast(p)) for p in _phrase_blocks(items, item_id, text, window)]
    found = parts[0]
    if len(parts) > 1:
        found = reduce(DataFrame.union, parts).groupBy("segment", "place").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a.end, s.high).alias("end"),
                              (a.n + F.greatest(s.high - F.greatest(s.low, a.end), F.lit(0))).alias("n")),
        lambda a: a.n)
    return found.select("id", "n_words", covered.alias("n_hit"), "spans", F.array_distinct("items").alias("items"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document shares a run of ten words with, and how many of its
    words such runs cover."""
    index = written(build_index(read_table(spark, folder, "documents")), "positions", long_values=True)
    found = find_phrases(index, read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
