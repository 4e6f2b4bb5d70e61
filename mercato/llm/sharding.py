"""Deal rows out to shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring of slots. A key's hash is a slot, and
the next point clockwise names its shard. Each shard may take only so many rows: keys that
find it full continue clockwise to the next shard with room. The quotas add up to the number
of rows, so shard counts differ by one at most, and a new shard moves few other rows.

The walk along the ring needs only the number of rows per slot, a table whose size doesn't
depend on the data. Rows are then numbered within their slot, which says for each both its
shard and its place there. Texts are never moved.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import written
from mercato.sources import read_table

SLOTS, VIRTUAL_NODES = 1 << 14, 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, slots: int = SLOTS) -> list[tuple[int, int]]:
    """(slot, shard) of each virtual node in order; a shard's points don't depend on how many
    other shards there are."""
    return sorted((zlib.crc32(f"shard {s} point {v}".encode()) % slots, s) for s in range(shards) for v in range(virtual_nodes))


def _allot(counts: dict[int, int], shards: int, virtual_nodes: int) -> list[dict]:
    """Cut each slot's rows, numbered from 0, into runs for one shard each."""
    points = ring(shards, virtual_nodes)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, runs, point = [0] * shards, [], 0
    for slot, left in sorted(counts.items()):
        while point < len(points) and points[point][0] < slot:
            point += 1
        at, low = point, 0
        while left:
            shard = points[at % len(points)][1]
            if n := min(left, room[shard]):
                runs.append({"slot": slot, "low": low, "high": low + n, "shard": shard, "shift": filled[shard] - low})
                room[shard], filled[shard], low, left = room[shard] - n, filled[shard] + n, low + n, left - n
            at += 1
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``place`` (0, 1, ... within the shard).

    Shard counts differ by one at most. Rows with equal or null keys share a slot and may be
    split over shards when one is full. Columns named ``shard`` or ``place`` are replaced."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")
    others = [F.col(c).alias(f"row_{i}") for i, c in enumerate(rows.columns)]
    placed = written(rows.select(slot.alias("slot"), F.xxhash64(key).alias("hash"), *others), "slots")
    counts = {r["slot"]: r["count"] for r in placed.groupBy("slot").count().collect()}  # SLOTS rows at most
    kind = "array<struct<slot:int,low:long,high:long,shard:int,shift:long>>"
    runs = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(_allot(counts, shards, virtual_nodes))), kind)))
    order = Window.partitionBy("slot").orderBy("hash", *[f"row_{i}" for i, f in enumerate(rows.schema) if f.name == key])
    numbered = placed.withColumn("n", F.row_number().over(order) - 1)
    joined = numbered.join(runs, (numbered.slot == runs.slot) & (F.col("n") >= F.col("low")) & (F.col("n") < F.col("high")))
    kept = [F.col(f"row_{i}").alias(c) for i, c in enumerate(rows.columns) if c not in ("shard", "place")]
    return joined.select(*kept, "shard", (F.col("n") + F.col("shift")).alias("place"))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place, with its size and checksum for later verification."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
