"""Mixing to target weights: apportionment, limits and block selection."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from mercato.llm.mixing import apportion, capped_targets, mix_sources

DOCS = "doc_id long, source string, text string, shard int"


def words(n):
    return " ".join(["w"] * n)


def highest_quotients(targets, limits, seats):
    """Give out seats one by one."""
    held = Counter()
    for _ in range(seats):
        bids = [(-Fraction(t) / (2 * held[s] + 1), s) for s, t in targets.items() if t and held[s] < limits[s]]
        held[min(bids)[1]] += 1
    return held


def test_seats_go_to_the_highest_quotients(spark):
    sizes = {f"s{i}": size for i, size in enumerate([5000, 40, 40, 7, 1, 900, 3001, 0, 64, 333])}
    rows = spark.createDataFrame([(s, n, float(n)) for s, n in sizes.items()], "source string, source_size long, target double")
    block, shards = 10, 7
    found = {r.source: r.quotas for r in apportion(rows, shards, block, most=3).collect()}
    total = sum(sizes.values()) / block
    for shard in range(1, shards + 1):
        held = highest_quotients(sizes, {s: 3 * -(-n // block) for s, n in sizes.items()}, round(total * shard / shards))
        assert {s: q[shard - 1] for s, q in found.items() if q[shard - 1]} == dict(held)


def test_targets_stop_at_the_limit_and_share_out_the_rest(spark):
    rows = [("a", 10, 5.0), ("b", 100, 1.0), ("c", 1000, 1.0), ("d", 40, 2.0), (None, 0, 3.0)]
    found = {r.source: r.target for r in capped_targets(
        spark.createDataFrame(rows, "source string, source_size long, weight double"), 3).collect()}
    assert found == pytest.approx({"a": 30, "d": 120, "b": 300, "c": 700, None: 0})
    assert sum(found.values()) == pytest.approx(1150)


def test_mix_takes_each_source_to_its_target_in_every_shard(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", words(i % 50 + 1), 0) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs, F.when(F.col("source") == "hot", 1).otherwise(2), shards=4, block=8).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(600))
    taken, by_shard = Counter(), defaultdict(Counter)
    for r in mixed:
        used = Counter(w for p in r.parts for w in range(p.first, p.first + p.words))
        assert all(0 <= w < r.size and n <= 3 for w, n in used.items())
        assert max(used.values(), default=0) - (min(used.values(), default=0) if len(used) == r.size else 0) <= 1
        for p in r.parts:
            taken[r.source] += p.words
            by_shard[p.shard][r.source] += p.words
    targets = {r.source: r.target for r in mixed}
    # A stream ends in a shorter block, which may be used three times.
    assert all(abs(taken[s] - t) <= 4 * 8 for s, t in targets.items())
    assert set(by_shard) == {0, 1, 2, 3}
    assert all(abs(n[s] - t / 4) <= 4 * 8 for n in by_shard.values() for s, t in targets.items())
    again = mix_sources(docs.repartition(5), F.when(F.col("source") == "hot", 1).otherwise(2), shards=4, block=8).collect()
    assert {r.doc_id: r for r in again} == {r.doc_id: r for r in mixed}


def test_missing_values_repeated_rows_and_empty_tables(spark):
    rows = [(None, None, None, 1), (1, None, "a b", 1), (1, None, "a b", 1), (2, "x", "", 1), (3, "y", " \t ", 1), (4, "y", words(30_000), 1)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), F.lit(1), block=4).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in mixed) == Counter(
        {(None, None, 0): 1, (1, None, 2): 2, (2, "x", 0): 1, (3, "y", 0): 1, (4, "y", 30_000): 1})
    assert sum(p.words for r in mixed for p in r.parts if r.source is None) == 12  # three times its four words
    empty = mix_sources(spark.createDataFrame([], DOCS), F.lit(1))
    assert empty.columns == ["doc_id", "source", "size", "source_size", "target", "parts"] and empty.count() == 0
