"""The corpus queries, digests included, against brute force over small tables. All texts are made up."""

import collections
import hashlib
import os
import re
import struct

import pytest
import tiktoken

from mercato.llm import bpe, contamination, exact, repeats, sharding
from tests.llm.test_operators import prose

SHARED = " ".join(prose(1, 50))
TEXTS = [" ".join(prose(k, 70)) for k in range(4)] + [
    None, "", " \n", "ka", "KA", "ka  lo", "kalo", f"{SHARED} end", f"start {SHARED}", SHARED * 2, " ".join(prose(2, 70)[:40]).upper(),
    "ka " * 80, "lo " * 35, " ".join(prose(9, 20_000)), "漢字 🙂 it's ½ <|endoftext|> 1234  \r\n"]
ITEMS = [("i2", " ".join(prose(2, 70)[5:30])), ("i10", "ka"), ("i1", SHARED), ("i3", None), ("i4", "not here at all"), ("i5", " ".join(prose(9, 20_000)[-10:]))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "web") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len(TEXTS)
    return {r[0]: tuple(r[1:]) for r in rows}


def test_tokenized_documents(spark, folder):
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).ranks
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        expected[i] = (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(text or ""))
    assert by_id(bpe.tokenized_documents(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_benchmark_overlap(spark, folder):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = collections.defaultdict(set)
    for item, text in ITEMS:
        words = split(text)
        for k in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[k:k + 10])].add(item)
    expected = {}
    for i, text in enumerate(TEXTS):
        words, hit, items = split(text), set(), set()
        for k in range(len(words)):
            for size in {len(w) for w in windows}:
                if k + size <= len(words) and tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    items |= windows[tuple(words[k:k + size])]
        expected[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    found = by_id(contamination.benchmark_overlap(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found == expected


def test_deduplicated_passages(spark, folder):
    words = [re.findall(r"[^ \t-\r]+", text or "") for text in TEXTS]
    seen = collections.Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    expected = {}
    for i, w in enumerate(words):
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for p in range(k, k + 35)}
        expected[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert by_id(repeats.deduplicated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_exact_duplicate_documents(spark, folder):
    normal = [re.sub(r"[ \t-\r]", "", text or "") for text in TEXTS]
    expected = {}
    for i, text in enumerate(normal):
        group = [k for k, other in enumerate(normal) if other == text]
        keep = min(group, key=lambda k: (-len(TEXTS[k] or ""), k))
        expected[i] = (keep, len(group), keep == i, sha(text))
    assert by_id(exact.exact_duplicate_documents(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_document_shards(spark, folder):
    found = by_id(sharding.document_shards(spark, folder), "size", "shard", "slot")
    assert {i: r[0] for i, r in found.items()} == {i: len((t or "").encode()) + 1 for i, t in enumerate(TEXTS)}
    slots = collections.defaultdict(list)
    for _, shard, slot in found.values():
        slots[shard].append(slot)
    assert set(slots) == set(range(16)) and {len(s) for s in slots.values()} == {1, 2}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
