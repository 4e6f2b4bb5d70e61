"""The corpus pipeline on rows whose ids repeat or are missing. All texts are made up."""

import os

import corpus_pipeline
from mercato.llm import bpe
from tests.llm.test_operators import prose


def test_rows_are_dropped_one_by_one(spark, tmp_path):
    labelled = []
    for i in range(300):
        words = prose(i, 40)
        if i % 4 == 0:
            words[7] = words[20] = "grumblehead"  # a made-up insult
        labelled.append((i, " ".join(words), int(i % 4 == 0)))
    text = {k: " ".join(prose(1000 + k, 60)) for k in range(8)}
    near = text[3] + " changed"
    rows = [(1000, text[0]), (1000, text[0]),  # a row that arrives twice
            (1001, text[1]), (1002, text[1]), (1002, text[2]),  # a copy whose id has another text too
            (1003, text[3]), (1004, near), (1004, text[4]), (None, near),
            (None, text[5]), (None, text[5]), (None, text[6]), (1006, text[6]),
            (None, text[7]), (1007, text[7] + " ka lo mi")]  # both hold a benchmark item
    docs = [(i, t, "made up", "xx") for i, t in [r[:2] for r in labelled] + rows]
    for name, data, schema in (
            ("documents", docs, "doc_id long, text string, source string, lang string"),
            ("labels", [(i, toxic) for i, _, toxic in labelled], "doc_id long, toxic int"),
            ("benchmark", [(1, " ".join(text[7].split()[20:35]))], "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    vocabulary = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), "tokens", vocabulary).where("doc_id is null or doc_id >= 1000").collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded).decode()) for r in found) == sorted([
        (1000, text[0]), (1001, text[1]), (1002, text[2]), (1003, text[3]), (1004, text[4]), (0, text[5]), (1006, text[6])])
