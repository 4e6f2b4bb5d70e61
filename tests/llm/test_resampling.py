"""Importance resampling against a plain version of the same formulas."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from mercato.llm import resampling
from mercato.llm.resampling import rank_highest, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, rank int, weight int"


def plain_scores(docs, target, longest, buckets, seed):
    def features(text):
        found = WORD.findall((text or "").translate(FOLD))
        runs = [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        return [zlib.crc32(r.encode()) % buckets for r in runs]

    corpus, wanted = (Counter(b for text in texts for b in features(text)) for texts in ([d[1] for d in docs], target))
    size, wanted_size = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    out = []
    for id, text, *_ in docs:
        found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * wanted_size))) for b in found)
        drawn = int(hashlib.sha256(f"{seed}:{'' if id is None else id}".encode()).hexdigest()[:8], 16)
        out.append((id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_equal_the_plain_formulas(spark, longest):
    long_word = "Ab" * 500
    docs = [(1, "The cat sat, the CAT ran.", 0, 0), (2, None, 0, 0), (3, "", 0, 0), (4, "Ünï çödé 日本語 x9", 0, 0),
            (5, f"{long_word} tail {long_word}", 0, 0), (5, "repeated id", 0, 0), (None, "no id", 0, 0), (6, "word " * 20_000, 0, 0)]
    target = ["the cat", None, "日本語 text"]
    found = resample(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(t,) for t in target], "text string"),
                     longest=longest, buckets=97, seed=7)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found.collect()) == Counter(plain_scores(docs, target, longest, 97, 7))


def test_ranks_are_exact_over_many_segments_and_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 100)
    rows = [(i, 5 if i % 3 else i * 7919 % 1000) for i in range(5000)] + [(None, 5), (1, 5)]  # two thirds tie
    ranked = rank_highest(spark.createDataFrame(rows, "id long, score long").repartition(6), "score", "id", 0.3)
    order = sorted(rows, key=lambda r: (-r[1], r[0] is not None, r[0] or 0))
    drawn = ranked.where("rank is not null").orderBy("rank").collect()
    assert [r["rank"] for r in drawn] == list(range(1, 1501))
    assert [(r.id, r.score) for r in drawn] == order[:1500]
    assert ranked.count() == len(rows)


def test_short_documents_are_not_drawn(spark):
    docs = spark.createDataFrame([(i, "word " * i, 0, 0) for i in range(40)], DOCS)
    found = {r.doc_id: r["rank"] for r in resample(docs, docs, share=0.5, least_words=20).collect()}
    assert sorted(r for r in found.values() if r) == list(range(1, 11)) and all(found[i] is None for i in range(20))


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "one two", 0, 0)], DOCS)
    assert resample(none, some).collect() == [] and resample(some, none).count() == 1
