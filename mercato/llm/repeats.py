"""Remove passages that occur more than once in a corpus.

A passage repeats when a window of ``window`` consecutive words starts anywhere else too,
in another document or the same one. The search has four steps:

1. Index. Every document is cut into non-overlapping reference blocks of half a window, so
   that each window holds one whole block. The hashes of all blocks are written as a table
   and folded into a Bloom filter of bounded size.
2. Probe. Every rolling run of a block's length looks itself up in the filter. A hit is an
   anchor; only windows around anchors can repeat. A document's own blocks always find
   themselves, so those count as anchors only if the block occurs twice.
3. Extend. The windows around anchors are counted by their full hash. Windows that turn out
   to stand alone are written with their position. What is left are the exact repeats, and
   neighbouring ones merge into passages of maximal length.
4. Remove every word that such a passage covers, in one more pass over the texts.

The search moves only hashes between tasks, first merged within each task, so one passage in a
third of all documents costs a few rows a task. The last pass joins the texts with the positions found. The filter's size is bounded: beyond about 30 million
blocks it lets more windows through to the exact count, which makes the job slower, not less
exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.words import PLAIN, Words, documents, map_texts, mix, signed
from mercato.session import written
from mercato.sources import read_table

WINDOW = 35
#: A filter has at most 2**28 bits (32 MB); each executor's Python workers hold a copy.
MAX_FILTER_BITS, PART_BITS, PROBES = 28, 20, 4
_TWICE = np.uint64(0x5851F42D4C957F2D)


def _part(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The part of a filter of ``2**bits`` bits that a hash belongs to, by its top bits."""
    return hashes >> np.uint64(64 - bits + PART_BITS) if bits > PART_BITS else np.zeros_like(hashes)


def _place(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64((1 << PART_BITS) - 1)


class _Filter:
    """Bloom filter of block hashes; a block seen twice is also in it under a second hash."""

    def __init__(self, parts: dict[int, bytes], bits: int):
        self.bits = bits
        self.bytes = np.zeros(1 << (bits - 3), np.uint8)
        for part, data in parts.items():
            at = part << (PART_BITS - 3)
            self.bytes[at:at + len(data)] = np.frombuffer(data, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        out, found, part = np.zeros(len(hashes), bool), np.arange(len(hashes)), _part(hashes, self.bits)
        for _ in range(PROBES):  # each look-up only handles what the last one left
            place = part << np.uint64(PART_BITS) | _place(hashes)
            hit = (self.bytes[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            found, part, hashes = found[hit], part[hit], mix(hashes[hit])
        out[found] = True
        return out


def _blocks(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the hash of a block from there on, and whether a reference block starts there."""
    size, room = (window + 1) // 2, words.room
    position = np.arange(len(room)) - np.repeat(words.first[:-1], words.counts)
    return words.windows(size), (position % size == 0) & (room >= size)


def _candidates(words: Words, window: int, known: _Filter) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a window with an anchor starts, and those windows' hashes."""
    size, room = (window + 1) // 2, words.room
    hashes, reference = _blocks(words, window)
    anchor = known.has(np.where(reference, mix(hashes ^ _TWICE), hashes)) & (room >= size)
    seen = np.concatenate([np.zeros(1, np.int64), np.cumsum(anchor)])
    at = np.flatnonzero(room >= window)
    at = at[seen[at + window - size + 1] > seen[at]]
    return at, words.windows(window)[at]


def _counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    return values, first, np.minimum(counts, 2)


def reference_blocks(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``hash`` of every distinct reference block and ``n``, 1 or 2: once or more often."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in documents(batches, text, PLAIN):
            hashes, reference = _blocks(words, window)
            reference &= np.repeat(words.counts >= window, words.counts)
            values, _, n = _counted(hashes[reference])
            yield pa.RecordBatch.from_pydict({"hash": signed(values), "n": n.astype(np.int64)})

    found = map_texts(docs.select(text), index, "hash long, n long")
    return found.groupBy("hash").agg(F.least(F.sum("n"), F.lit(2)).alias("n"))


def block_filter(blocks: DataFrame) -> _Filter:
    """Fold a table of blocks into one Bloom filter, part by part on the executors."""
    count = blocks.count()
    bits = min(MAX_FILTER_BITS, max(PART_BITS, (24 * count).bit_length()))

    def build(part: pa.Table) -> pa.Table:
        hashes = part["hash"].to_numpy().view(np.uint64)
        hits = np.zeros(1 << PART_BITS, bool)
        for _ in range(PROBES):
            hits[_place(hashes)] = True
            hashes = mix(hashes)
        return pa.table({"part": part["part"][:1], "bits": [np.packbits(hits, bitorder="little").tobytes()]})

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, n = batch.column("hash").to_numpy().view(np.uint64), batch.column("n").to_numpy()
            hashes = np.concatenate([hashes, mix(hashes[n > 1] ^ _TWICE)])
            yield pa.RecordBatch.from_pydict({"part": _part(hashes, bits).astype(np.int32), "hash": signed(hashes)})

    parts = blocks.mapInArrow(keys, "part int, hash long").groupBy("part").applyInArrow(build, "part int, bits binary")
    return _Filter({r["part"]: bytes(r["bits"]) for r in parts.collect()}, bits)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and ``kept_text``, the
    words outside repeated passages joined by single spaces.

    Words are runs without white space, compared as they are. Null and empty texts have no
    words and an empty ``kept_text``; texts shorter than ``window`` words stay whole. Rows
    that repeat an id are judged each by its own text. Other columns are left out."""
    spark = docs.sparkSession
    keyed = docs.select(F.col(id).alias("id"), F.col(text).alias("text"),
                        F.xxhash64(F.col(id), F.col(text)).alias("key"))
    known = spark.sparkContext.broadcast(block_filter(written(reference_blocks(keyed, "text", window), "blocks")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in documents(batches, "text", PLAIN):
            at, hashes = _candidates(words, window, known.value)
            values, first, n = _counted(hashes)
            doc = np.searchsorted(words.first, at[first], "right") - 1
            yield pa.RecordBatch.from_pydict({
                "hash": signed(values), "n": n.astype(np.int64), "key": batch.column("key").to_numpy()[doc],
                "position": at[first] - words.first[doc]})

    counted = (map_texts(keyed.select("key", "text"), windows, "hash long, n long, key long, position long")
               .groupBy("hash").agg(F.sum("n").alias("n"), F.max("key").alias("key"), F.max("position").alias("position")))
    alone = written(counted.where("n = 1").groupBy("key").agg(F.collect_list("position").alias("alone")), "alone")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in documents(batches, "text", PLAIN):
            at, _ = _candidates(words, window, known.value)
            repeated = np.zeros(len(words.starts) + 1, bool)
            repeated[at] = True
            single = batch.column("alone")
            doc = np.repeat(words.first[:-1], single.value_lengths().fill_null(0).to_numpy())
            repeated[doc + single.flatten().to_numpy()] = False
            at = np.flatnonzero(repeated)
            edges = np.bincount(at, minlength=len(repeated) + window) - np.bincount(at + window, minlength=len(repeated) + window)
            removed = np.cumsum(edges)[:len(words.starts)] > 0
            total = np.concatenate([np.zeros(1, np.int64), np.cumsum(removed)])
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(words.counts), pa.array(np.diff(total[words.first])),
                _joined(words, ~removed)], ["id", "n_words", "n_removed", "kept_text"])

    kind = docs.schema[id].dataType.simpleString()
    cleaned = map_texts(keyed.join(alone, "key", "left").select("id", "text", "alone"), clean,
                        f"id {kind}, n_words long, n_removed long, kept_text string")
    return cleaned.withColumnRenamed("id", id)


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by single spaces."""
    doc = np.repeat(np.arange(len(words.counts)), words.counts)[keep]
    last = np.ones(len(doc), bool)
    last[:-1] = doc[1:] != doc[:-1]
    starts, ends = words.starts[keep], words.ends[keep]
    size = len(words.data) + 1
    inside = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size))[:-1] > 0
    data, spaces = words.data.copy(), ends[~last]  # white space follows every word but a document's last
    data[spaces], inside[spaces] = 32, True
    lengths = np.concatenate([np.zeros(1, np.int64), np.cumsum(inside)])[words.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(words.counts), [
        None, pa.py_buffer(lengths.astype(np.int64).tobytes()), pa.py_buffer(data[inside].tobytes())]).cast(pa.string())


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and a digest of what is left without repeated passages."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
