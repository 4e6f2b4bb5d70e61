"""Corpus operators against brute force, round trips and held-out rows. All texts are made up."""

import base64
import collections
import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from mercato.llm import bpe, contamination, exact, licenses, repeats, secrets, sharding, similar, toxicity, warc

SYLLABLES = "ka lo mi té ru sa ven dor pil gan".split()


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def words_of(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, ties, blanks, a null and a very long text."""
    shared, long = prose(1, 60), prose(2, 30_000)
    out = [" ".join(prose(k, 120)) for k in range(10, 22)]
    out += [out[0], out[0].replace(" ", "\n\t"), out[1], None, "", " \n", "ka", "ka lo", "ka lo", " ".join(long)]
    out += [" ".join(prose(k, 40) + shared + prose(k + 50, 9)) for k in range(30, 36)]
    out += [" ".join(prose(99, 200)[:k] + ["Changed"] + prose(99, 200)[k:]) for k in (5, 50, 120, 190)]
    out += ["ka " * 90, "x" * 50_000, "漢字 🙂 ²½ it's they'll _a_ \x1c   1234  end  "]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_exact_copies(docs, texts, empty):
    plain = {i: "".join(words_of(t)) for i, t in texts.items()}
    for row in exact.exact_copies(docs).collect():
        group = [i for i in texts if plain[i] == plain[row.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), keep == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()
    assert exact.exact_copies(empty).count() == 0


def test_filter_lets_unique_digests_pass(spark):
    rows = spark.range(5000).selectExpr("sha2(string(id % 4900), 256) digest", "id % 4900 < 100 twice")
    flagged = rows.withColumn("repeats", exact.possibly_repeated(rows, "digest", 5000))
    assert flagged.where("twice and not repeats").count() == 0
    assert flagged.where("repeats and not twice").count() < 100


def test_repeated_passages(docs, texts, empty):
    words = {i: words_of(t) for i, t in texts.items()}
    seen = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    for row in repeats.remove_repeats(docs).collect():
        w = words[row.doc_id]
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(w), len(gone), kept)
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("chunk", [3, 1024])
def test_similar_documents(docs, texts, empty, chunk, monkeypatch):
    monkeypatch.setattr(similar, "CHUNK", chunk)
    sets = {}
    for i, t in texts.items():
        w = words_of(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: [j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    got = {r.doc_id: r for r in similar.similar_documents(docs).collect()}
    for i in sets:
        group, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - group
            group, todo = group | new, todo + list(new)
        assert (got[i].n_links, got[i].class_id) == (len(links[i]), min(group))
    assert similar.similar_documents(empty).count() == 0


def test_band_choice_reaches_recall():
    for similarity in (0.7, 0.8, 0.9):
        bands, rows = similar.choose_bands(similarity, 0.99)
        assert 1 - (1 - similarity ** rows) ** bands >= 0.99 and bands * rows <= similar.MAX_HASHES


@pytest.mark.parametrize("block", [100, 4_000_000])
def test_phrases(spark, docs, texts, empty, block, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
    items = [(1, " ".join(prose(12, 30)[4:24]).upper().replace("TÉ", "té")), (2, "pilpilpil nowhere"), (3, None), (4, "KA, lo!"),
             (5, " ".join(prose(1, 60)[50:])), (None, " ".join(prose(13, 12)))]
    index = contamination.build_index(docs).cache()
    found = contamination.find_phrases(index, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.id: r for r in found.collect()}
    assert len(got) == len(texts)
    assert (got[2].n_hit, got[2].items) == (20, [1]) and got[2].spans[0].low == 4
    assert (got[3].n_hit, got[3].items) == (12, [])
    assert got[26].items == [5] and got[26].n_hit == 10 and sorted(got[19].items) == [4]
    assert got[16].n_words == 0 and got[16].n_hit == 0
    near = spark.createDataFrame([(1, " ".join(prose(12, 30)[4:9] + prose(12, 30)[10:15]))], "item_id long, text string")
    assert contamination.find_phrases(index, near).where("n_hit > 0").count() == 0
    assert [r.id for r in contamination.find_phrases(index, near, slack=1).where("n_hit > 0").collect()] == [2]
    assert contamination.find_phrases(contamination.build_index(empty), near).count() == 0


@pytest.mark.parametrize("slack", [0, 1])
def test_near_phrases_stay_inside_one_document(spark, slack):
    texts = ["aa bb cc dd", "ee bb cc", "bb xx cc ee", None, "cc ee bb", "bb cc ee"]
    index = contamination.build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    phrase = ["bb", "cc", "ee"]

    def near(words):
        return any(all(phrase[k] in words[max(0, start + k - slack):start + k + slack + 1] for k in range(3))
                   for start in range(len(words) - 2))

    found = contamination.find_phrases(index, spark.createDataFrame([(1, " ".join(phrase))], "item_id long, text string"), slack=slack)
    assert {r.id for r in found.where("n_hit > 0").collect()} == {i for i, t in enumerate(texts) if near((t or "").split())}


def test_byte_pairs_round_trip(docs, texts):
    vocabulary = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, "text", vocabulary), "tokens", vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert memoryview(bytes(row.tokens)).cast("I").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_archive_returns_exact_records(spark):
    pages = spark.createDataFrame([(1, "http://a.example/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "b", None), (4, "c", ""),
                                   (5, "d", "a\r\n\r\nWARC/1.1\r\n")], "page_id long, url string, html string")
    got = {int(r.id): r for r in warc.read_archive(*warc.write_archive(pages)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "4"), 4: ("response", None), 5: ("response", None)}
    assert bytes(got[5].record).endswith(b"Content-Length: 15\r\n\r\na\r\n\r\nWARC/1.1\r\n")
    assert got[1].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert bytes(got[1].payload).decode() == "<p>é</p>" and got[1].payload_bytes == 9
    large = warc.read_archive(*warc.write_archive(pages, least_bytes=5))
    assert {r.id for r in large.where("record_type = 'revisit'").collect()} == {"1"}


def test_archive_as_warc_files(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, "b", "<p>é</p>"), (3, "c", None), (4, "d", "a\r\n\r\nWARC/1.1\r\n")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    archived = warc.read_archive(*warc.write_archive(spark.read.parquet(str(tmp_path / "pages.parquet"))))
    warc.export_warc(archived, str(tmp_path / "warc"))
    records = []
    for file in (tmp_path / "warc").glob("part-*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head = data.index(b"\r\n\r\n") + 4
            size = head + int(re.search(rb"\r\nContent-Length: (\d+)\r\n\r\n", data[:head])[1])
            assert data.startswith(b"WARC/1.1\r\n") and data[size:size + 4] == b"\r\n\r\n"
            records.append(data[:size])
            data = data[size + 4:]
    assert sorted(records) == sorted(bytes(r.record) for r in archived.collect()) and len(records) == 4
    described = warc.archived_pages(spark, str(tmp_path)).collect()
    assert {r.record_sha256 for r in described} == {hashlib.sha256(r).hexdigest() for r in records}


def test_shards_are_even_and_mostly_stay(spark):
    rows = spark.range(3001).selectExpr("nullif(id, 5) key", "id place")
    before = sharding.assign_shards(rows, "key", 7).collect()
    sizes = collections.Counter(r.shard for r in before)
    assert sum(sizes.values()) == 3001 and max(sizes.values()) - min(sizes.values()) == 1
    for shard, size in sizes.items():
        assert sorted(r.place for r in before if r.shard == shard) == list(range(size))
    after = {r.key: r.shard for r in sharding.assign_shards(rows, "key", 8).collect()}
    assert sum(after[r.key] != r.shard for r in before) / 3001 < 0.35  # dealing anew would move seven in eight
    assert sharding.assign_shards(rows.limit(0), "key", 3).count() == 0


def test_toxicity_on_unseen_and_altered_insults(spark):
    insults = ["grumblehead", "snotwaffle"]  # made-up insults
    rows = []
    for i in range(600):
        words = prose(i, 40)
        if i % 4 == 0:
            words[7], words[20] = insults[i % 8 // 4], insults[i % 8 // 4]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on(data.drop("toxic"), data.drop("text"), ~toxicity.held_out())
    scored = toxicity.score_texts(data.where(toxicity.held_out()), model).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) / len(scored) > 0.95
    odd = spark.createDataFrame([(1, "ka lo you g-rumble-head mi grummblehead"), (2, None), (3, ""), (4, "ka lo mi")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_texts(odd, model).collect()}
    assert score[1] > 0.5 > max(score[2], score[3], score[4])


def test_feature_products_are_the_kernel():
    insults = ["grumblehead", "grummblehead", "snotwaffle", "kalomite", "42"]  # made-up insults and a number
    model = toxicity._with_landmarks([w.encode() for w in insults])
    texts = insults + ["grumblehead snotwaffle snotwaffle"]
    words = toxicity.find_words(*toxicity.text_buffer(pa.array(texts)), toxicity.TOKENS)
    rows, number = model.kernel(words.data, words.starts[:4], words.ends[:4])
    features, kernel = model.sums(words), rows[number]
    assert kernel[0, 1] > 0.3 and kernel[0, 2] == 0
    assert np.allclose(features[:4] @ features[:4].T, kernel[:, :4]) and not features[4].any()
    assert np.allclose(features[5] @ features[:4].T, kernel[0, :4] + 2 * kernel[2, :4])


def test_licenses_with_changes(spark):
    mit = " ".join(licenses.TEMPLATES["MIT", "text"].split())
    rows = [(1, "ka lo. Released under the MIT license! mi"), (2, "Copyright ka. " + mit.replace("free of charge", "gratis").lower() + " lo"),
            (3, None), (4, "released the license under"), (5, mit + "\n" + mit)]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.license, r.kind) for r in got] == [(1, "MIT", "notice"), (2, "MIT", "text"), (5, "MIT", "text"), (5, "MIT", "text")]
    assert got[0].passage == "Released under the MIT license" and got[0].first_word == 2
    assert 0.95 < got[1].coverage < 1 and got[2].coverage == 1


def test_licenses_that_differ_by_a_word(spark):
    expected = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "Licensed under the GNU General Public License, version 3.0 or later": "GPL-3.0-or-later",
        "released under the GNU Lesser General Public License v2.1": "LGPL-2.1-only", "licensed under GPLv3+": "GPL-3.0-or-later",
        "Licensed under CC BY-NC 3.0": "CC-BY-NC-3.0", "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "https://creativecommons.org/licenses/by-sa/4.0/": "CC-BY-SA-4.0", "SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: MIT-1": None, "Licensed under the GNU General Public License, version 2.7": None}
    for (name, kind), text in licenses.TEMPLATES.items():
        if kind in ("text", "header"):
            expected["ka lo " + text.replace("without", "lacking", 1) + " mi té"] = name
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string").repartition(4)
    got = collections.defaultdict(list)
    for r in licenses.find_licenses(rows).collect():
        got[r.doc_id].append(r.license)
    wrong = {text[:60]: (name, got[i]) for i, (text, name) in enumerate(expected.items()) if got[i] != [name] * (name is not None)}
    assert not wrong


def test_secrets_apart_from_false_alarms(spark):
    rows = []
    for i in range(400):  # made-up findings
        value, words = hashlib.sha1(str(i).encode()).hexdigest(), prose(i, 8)
        line = f'api_token = "{value}"' if i % 2 else f"commit {value}" if i % 4 else f"phone {zlib.crc32(value.encode()):020d}"
        rows.append((i, "src/main.py" if i % 3 else "tests/a.py", " ".join(words[:4] + [line] + words[4:]), i % 2))
    data = spark.createDataFrame(rows, "doc_id long, source string, text string, is_secret int")
    trained = secrets.train(data.where("doc_id < 300"))
    found = secrets.find_secrets(data.where("doc_id >= 300").withColumnRenamed("is_secret", "truth"), trained).collect()
    assert len(found) == 100 and sum(r.is_secret == bool(r.truth) for r in found) >= 95
    nothing = spark.createDataFrame([(1, None, None), (2, "a", "")], "doc_id long, source string, text string")
    assert secrets.find_secrets(nothing, trained).count() == 0


def test_every_secret_of_a_text_without_blanks(spark):
    one, two = (hashlib.sha1(x).hexdigest() for x in (b"1", b"2"))  # made-up secrets
    rows = [(1, f'{{"path":"com/some-long-path-name","token":"{one}","access_key_of_service":"{two}"}}'),
            (2, f"ka lo {one},{two} mi"), (3, "com/some-long-path-name,1"), (4, None)]
    found = secrets.candidates(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "word", "place").collect()
    path = "com/some-long-path-name"
    assert [tuple(r) for r in found] == [
        (1, 0, 0, path, '  {"path":"', '","token":"'), (1, 0, 1, one, path + '","token":"', '","'),
        (1, 0, 3, two, 'access_key_of_service":"', ""),
        (2, 2, 0, one, "ka lo ", ","), (2, 2, 1, two, one + ",", "mi")]
    long = spark.createDataFrame([(1, f'"{one}",' * 20_000 + "1," * 500_000)], "doc_id long, text string")
    assert secrets.candidates(long).count() == 20_000


def test_short_dotted_and_symbol_bearing_secrets_are_candidates(spark):
    # Made-up secrets.
    lines = {'password = "hunter2!x" ka': "hunter2!x", "password: Xk#9$vT@q2LmZp!8": "Xk#9$vT@q2LmZp!8", "lo bearer abcd.efgh.ijkl": "abcd.efgh.ijkl",
             "token=abcdef,": "abcdef", "mi aGVsbG8.d29ybGQ.Zm9vYmFy.": "aGVsbG8.d29ybGQ.Zm9vYmFy", "export KEY='p w'": None, "plain words, no value": None}
    found = {r.doc_id: r.candidate for r in secrets.candidates(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()}
    assert [found.get(i) for i in range(len(lines))] == list(lines.values())


def test_secrets_of_forms_never_trained_on(spark):
    def finding(i: int, held_out: bool):  # made-up findings
        value = hashlib.sha256(str(i).encode())
        code, text, word = value.hexdigest(), base64.b64encode(value.digest()).decode(), prose(i, 1)[0]
        short = f"{text[:4]}{'!#$%&'[i % 5]}{text[9:13]}"
        seen = [(1, f'token = "{code[:40]}"'), (1, f"api_key: {text}"), (1, f"password={short}"), (0, f"commit {code[:40]}"), (0, f"note: {word}"),
                (0, f"order {zlib.crc32(value.digest()):016d}")]
        new = [(1, f'my_secret="{text[:24]}"'), (1, f"Authorization: Bearer {text[:10]}.{text[10:30]}"), (1, f'"pwd": "{short}"'), (0, f"md5 {code[:32]}"),
               (0, f'name = "{word}"'), (0, f"version {code[:16]}")]
        return (new if held_out else seen)[i % 6]

    rows = []
    for i in range(900):
        label, line = finding(i, i >= 600)
        words = prose(i, 8)
        rows.append((i, "src/main.py", " ".join(words[:4] + [line] + words[4:]), label))
    data = spark.createDataFrame(rows, "doc_id long, source string, text string, truth int")
    trained = secrets.train(data.where("doc_id < 600"), label="truth")
    flagged = {r.doc_id for r in secrets.find_secrets(data.where("doc_id >= 600"), trained).where("is_secret").collect()}
    truth = {r[0] for r in rows[600:] if r[3]}
    assert len(flagged & truth) / len(truth) >= 0.9 and len(flagged & truth) / len(flagged) >= 0.9


def test_one_label_or_none_has_nothing_to_tell_apart(spark):
    texts = spark.createDataFrame([(1, "ka lo", None, "a"), (2, "token=abcdef", 1, "a"), (3, None, 1, "a")], "doc_id long, text string, label int, source string")
    for rows, expected in ((texts, 1.0), (texts.limit(0), 0.0), (texts.withColumn("label", F.lit(0)), 0.0)):
        model = toxicity.train_on(rows, rows, F.lit(True), label="label")
        assert {r.score for r in toxicity.score_texts(texts, model).collect()} == {expected}
        assert {r.probability for r in secrets.find_secrets(texts, secrets.train(rows, label="label")).collect()} == {expected}


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_licenses_with_words_put_in(spark, share):
    expected, rows = {}, []
    for (name, kind), text in licenses.TEMPLATES.items():
        if kind == "text":
            words = text.split()
            at = int(len(words) * share)
            rows.append((len(rows), " ".join(prose(1, 9) + words[:at] + prose(2, 60) + words[at:] + prose(3, 5))))
            expected[len(rows) - 1] = [name]
    got = collections.defaultdict(list)
    for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect():
        got[r.doc_id].append(r.license)
        assert r.coverage > 0.95
    assert got == expected
