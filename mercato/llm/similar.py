"""Link documents whose sets of word n-grams have a high Jaccard similarity.

1. Sketch. Each document's set of n-grams becomes a few MinHash values in bands; the number
   of bands and of values in a band follow from the similarity and recall asked for.
2. Merge. Documents with equal n-gram sets are one node from here on, however many they are.
3. Shuffle on band hashes. Nodes that share a band's hash meet in a bucket. Buckets with the
   same members are checked once; a large bucket is cut into chunks, and each pair of chunks
   is a task of its own, so no task's memory grows with the bucket.
4. Verify. A task compares the full n-gram sets of its nodes as sparse matrix products. Every
   pair counts in the first band that it shares only. A task returns each node's number of
   links and the smallest node it is connected to, never the pairs themselves.
5. Connect. The tasks' links join up to classes of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.words import PLAIN, Words, documents, map_texts, mix, signed
from mercato.operators.components import connected_components
from mercato.session import written
from mercato.sources import read_table

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
MAX_HASHES = 128
#: Nodes of one bucket that one task compares with each other, and cells of its matrix at once.
CHUNK, CELLS = 1024, 1 << 22
#: An n-gram's hash keeps this many bits; the others number the documents of a slice.
GRAM_BITS = 44


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and hashes per band: the longest bands, so the fewest false candidates, with
    which a pair of just this similarity shares a band with probability ``recall``."""
    for rows in range(max_hashes, 0, -1):
        chance = similarity ** rows
        bands = 1 if chance == 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance)) if chance > 1e-12 else max_hashes + 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("more hashes are needed for this recall")


def gram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``n``-grams of each document, sorted, and where each document's begin.
    Of a document with fewer words, all its words are one n-gram."""
    grams, used = words.windows(n), words.room >= n
    for k in range(1, n):
        short = words.first[:-1][words.counts == k]
        grams[short], used[short] = words.windows(k)[short], True
    doc = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)[used]
    grams = np.unique(doc << np.uint64(GRAM_BITS) | grams[used] >> np.uint64(64 - GRAM_BITS))
    first = np.searchsorted(grams, np.arange(len(words.counts) + 1, dtype=np.uint64) << np.uint64(GRAM_BITS))
    return grams & np.uint64((1 << GRAM_BITS) - 1), first


def _sketches(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    factors = np.random.default_rng(11).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in documents(batches, "text", PLAIN):
            grams, first = gram_sets(words, n)
            size = np.diff(first)
            full = np.flatnonzero(size)
            out = np.zeros((len(full), bands), np.uint64)
            total = np.zeros(len(size), np.uint64)
            if len(full):
                grams = mix(grams + np.uint64(1))
                total[full] = np.add.reduceat(mix(grams), first[full])
                for k, factor in enumerate(factors):
                    lowest = np.minimum.reduceat(grams * factor, first[full])
                    out[:, k // rows] = mix(out[:, k // rows] * np.uint64(31) + lowest + np.uint64(k // rows))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(size), pa.array(signed(total)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size > 0)]) * bands, pa.int32()),
                                         pa.array(signed(out.ravel())))], ["id", "size", "total", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return map_texts(docs, sketch, f"id {kind}, size long, total long, bands array<long>")


def _tasks(nodes: DataFrame) -> DataFrame:
    """For each node to compare, the list of its tasks: bucket, band and pair of chunks."""
    placed = nodes.select("id", "copies", "bands", F.posexplode("bands").alias("band", "bucket"))
    buckets = placed.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"), F.min("band").alias("band"))
    once = buckets.where("n > 1").groupBy("n", "members").agg(F.min(F.struct("band", "bucket")).alias("b"))
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("id"), "chunks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda c: F.struct(F.least(c, "own").alias("low"), F.greatest(c, "own").alias("high")))
    return (placed.drop("band").join(written(once.select("b.bucket", "b.band", chunks.alias("chunks")), "buckets"), "bucket")
            .withColumn("own", own).select("id", "copies", "bands", F.struct("bucket", "band", "own", pairs.alias("pairs")).alias("task"))
            .groupBy("id").agg(F.first("copies").alias("copies"), F.first("bands").alias("bands"),
                               F.collect_list("task").alias("tasks")))


def _compare(similarity: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links among the nodes of one task."""
        size = group.num_rows
        sets = group["grams"].combine_chunks()
        counts = sets.value_lengths().to_numpy()
        grams, owner = sets.flatten().to_numpy(), np.repeat(np.arange(size), counts)
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], owner[order]
        new = np.diff(grams, prepend=grams[0] - 1) != 0
        gram = np.cumsum(new) - 1
        shared = np.bincount(gram)[gram] > 1
        owner, gram = owner[shared], np.cumsum(new[shared]) - 1
        common = np.zeros((size, size), np.float32)
        step = max(1, CELLS // size)
        for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, step):
            a, b = np.searchsorted(gram, (low, low + step))
            has = np.zeros((size, step), np.float32)
            has[owner[a:b], gram[a:b] - low] = 1
            common += has @ has.T
        linked = common * (1 + similarity) >= similarity * (counts[:, None] + counts) - 1e-3
        np.fill_diagonal(linked, False)
        bands = np.stack(group["bands"].combine_chunks().flatten().to_numpy().reshape(size, -1), axis=1)
        for earlier in bands[:group["band"][0].as_py()]:
            linked &= earlier[:, None] != earlier
        if group["low"][0] != group["high"][0]:
            own = group["own"].to_numpy()
            linked &= own[:, None] != own
        root, before = np.arange(size), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(linked, root, size).min(axis=1))
        links = linked @ group["copies"].to_numpy()
        found = np.flatnonzero(links)
        return pa.table({"id": group["id"].take(found), "links": links[found], "root": group["id"].take(root[found])})
    return compare


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = WORDS,
                      similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` (the smallest id among the documents
    that links connect it with, itself included) and ``n_links`` (other documents at least
    this similar to it).

    Words are runs without white space, compared as they are. A text of fewer than ``words``
    words is one n-gram and links to equal ones only. Null and empty texts, and rows without
    an id, link to nothing. Rows that repeat an id are one document with several texts. Other
    columns are left out."""
    bands, rows = choose_bands(similarity, recall)
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketches = written(_sketches(docs, words, bands, rows), "sketches")
    nodes = written(sketches.where("size > 0 and id is not null").groupBy("total", "size").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "nodes")

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in documents(batches, "text", PLAIN):
            grams, first = gram_sets(found, words)
            rows = []
            for i, row in enumerate(batch.select(["id", "copies", "bands", "tasks"]).to_pylist()):
                own = grams[first[i]:first[i + 1]].astype(np.int64)
                rows += [{**row, **task, **pair, "grams": own} for task in row.pop("tasks") for pair in task.pop("pairs")]
                if len(rows) > 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    id_type = docs.limit(0).select("id").toArrow().schema.field(0).type
    schema = pa.schema([("id", id_type), ("copies", pa.int64()), ("bands", pa.list_(pa.int64())), ("bucket", pa.int64()),
                        ("band", pa.int32()), ("own", pa.int32()), ("low", pa.int32()), ("high", pa.int32()),
                        ("grams", pa.list_(pa.int64()))])
    compared = map_texts(
        docs.join(_tasks(nodes), "id"), attach, f"id {kind}, copies long, bands array<long>, bucket long, band int, own int, low int, high int, grams array<long>")
    links = written(compared.groupBy("bucket", "low", "high").applyInArrow(
        _compare(similarity), f"id {kind}, links long, root {kind}"), "links")
    classes = connected_components(links.select("id", "root"))
    merged = (nodes.select("id", "total", "size", "copies").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(classes, "id", "left").select(
                  "total", "size", F.coalesce("component", "id").alias("class_id"),
                  (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    known = F.col("id").isNotNull()
    return sketches.select("id", "total", "size").join(written(merged, "classes"), ["total", "size"], "left").select(
        F.col("id").alias(id), F.when(known, F.coalesce("class_id", "id")).alias("class_id"),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return similar_documents(read_table(spark, folder, "documents"))
