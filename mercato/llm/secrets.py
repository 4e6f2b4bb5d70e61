"""Find secrets such as access tokens in texts, and set false alarms aside.

A candidate is any value after an assignment or after a word such as ``password``, however short and
whatever its symbols, and any long run of letters, digits and dots elsewhere that holds a digit or
changes from small to capital letters. A random forest, trained on findings that
people have labelled, tells secrets from checksums, numbers and identifiers by the candidate's
length and character changes, by how much of it is made of dictionary words, by the path it was
found under and by the words around it.

All steps are DataFrame functions and run inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH, DICTIONARY_WORDS = 16, 300
SECRET_WORDS = "token|secret|passw|pwd|credential|api.?key|access.?key|private.?key|auth|bearer"
HARMLESS_WORDS = "commit|checksum|digest|sha-?[0-9]+|md5|hash|uuid|revision|version|order|invoice|phone|card"
#: Stands before a word that the word before it makes a value, as in ``password: ...``.
_MARK = "\x01"
_ASSIGNED = f"[=:{_MARK}]"
#: Quoted values, other values, and long runs.
_CANDIDATE = (f"(?<={_ASSIGNED}[\"'`])[^\"'`]{{4,}}|(?<={_ASSIGNED})[^\"'`,;]{{4,}}"
              f"|[A-Za-z0-9+/_.\\-]{{{LEAST_LENGTH - 1},}}[A-Za-z0-9+/_]={{0,2}}")
_MIXED = "[0-9]|[a-z][A-Z]"
TEST_PATHS = "(^|/)(tests?|examples?|docs?|fixtures?|vendor|node_modules)(/|$)|\\.(lock|md|sum)$"
FEATURES = ("length", "changes", "case_changes", "hex_share", "digit_share", "symbol_share", "variety", "dictionary", "test_path",
            "secret_near", "harmless_near", "assigned", "quoted")


def candidates(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` without the text, one row per candidate: ``word`` and ``place`` (its word's number in
    the text and its own among that word's long runs), ``candidate``, and its surroundings ``before`` and ``after``.

    Before a word's first run stand the two words before and the word's start, before a later
    one the previous run and what lies between. After it comes what lies before the next run,
    or else the next word. So surroundings stay short where a text has no white space."""
    words = F.split(F.coalesce(F.col(text), F.lit("")), "\\s+")

    def findings(plain: Column, at: Column) -> Column:
        is_value = F.when(at > 0, F.lower(F.element_at("_words", at)).rlike(f"([=:]|{SECRET_WORDS})[\"'`]?$"))  # counts from 1
        word = F.when(is_value, F.concat(F.lit(_MARK), plain)).otherwise(plain)
        # \G ties each match to the end of the one before, so a long word is read once.
        runs, between = (F.regexp_extract_all(word, F.lit(f"(?s)\\G(.*?)({_CANDIDATE})"), F.lit(k)) for k in (2, 1))
        near = lambda step: F.coalesce(F.get("_words", at + step), F.lit(""))

        def finding(part: Column, place: Column) -> Column:
            start = F.when(place == 0, F.concat_ws(" ", near(-2), near(-1), part["between"])).otherwise(
                F.concat(part["previous"], part["between"]))
            return F.struct(at.alias("word"), place.alias("place"), part["run"].alias("candidate"), F.replace(start, F.lit(_MARK), F.lit("")).alias("before"),
                            part["between"].rlike(f"{_ASSIGNED}[\"'`]?$").alias("assigned"),
                            F.coalesce(part["next"], near(1)).alias("after"))

        parts = F.arrays_zip(runs.alias("run"), between.alias("between"), F.concat(F.array(F.lit("")), runs).alias("previous"),
                             F.slice(between, 2, F.greatest(F.size(between), F.lit(1))).alias("next"))
        found = F.filter(F.transform(parts, finding), lambda f: f["assigned"] | f["candidate"].rlike(_MIXED))
        return F.when(is_value | plain.rlike("[=:].{4}") | ((F.length(plain) >= LEAST_LENGTH) & plain.rlike(_MIXED)), found)

    others = [c for c in texts.columns if c not in (text, "word", "place", "candidate", "before", "after", "assigned")]
    found = texts.select(*others, words.alias("_words")).select(
        *others, F.explode(F.flatten(F.filter(F.transform("_words", findings), lambda f: f.isNotNull()))).alias("_found"))
    return found.select(*others, "_found.*").drop("assigned")


def described(findings: DataFrame, dictionary: list[str], path: str) -> DataFrame:
    """``findings`` with the columns that the forest looks at."""
    found, length = F.col("candidate"), F.length("candidate")
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    share = lambda kept: F.length(F.regexp_replace(found, kept, "")) / length
    flag = lambda text, pattern: F.coalesce(F.lower(text).rlike(pattern), F.lit(False)).cast("double")
    return findings.withColumns({
        "length": length.cast("double"),
        "changes": F.regexp_count(found, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")) / length,
        "case_changes": F.regexp_count(found, F.lit("[a-z](?=[A-Z])|[A-Z](?=[a-z])")) / length,
        "hex_share": share("[^0-9a-f]"), "digit_share": share("[^0-9]"), "symbol_share": share("[A-Za-z0-9]"),
        "variety": F.size(F.array_distinct(F.split(found, ""))) / length,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(found), known, "")) / length,
        "test_path": flag(F.col(path).cast("string"), TEST_PATHS),
        "secret_near": flag(F.col("before"), SECRET_WORDS), "harmless_near": flag(F.col("before"), HARMLESS_WORDS),
        "assigned": flag(F.col("before"), "[=:]\\s*[\"']?$"), "quoted": flag(F.col("before"), "[\"']$")})


def dictionary_of(findings: DataFrame) -> list[str]:
    """The most common longer words around labelled findings."""
    rows = (findings.select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), "[^a-z]+")).alias("word"))
            .where(F.length("word") >= 4).groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS))
    return [r["word"] for r in rows.collect()]


def train(labelled: DataFrame, text: str = "text", path: str = "source", label: str = "is_secret") -> tuple[list[str], PipelineModel | float]:
    """Fit a dictionary and a forest to labelled texts with a finding each. Rows without a label
    are left out. If all have one label there is nothing to tell apart: the model is then the
    probability 0 or 1 for every candidate, and 0 without labelled findings."""
    found = candidates(labelled.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double")), text).cache()
    least, most = found.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return [], most or 0.0
    words = dictionary_of(found)
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=8, seed=5)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(described(found, words, path))
    found.unpersist()
    return words, model


def find_secrets(texts: DataFrame, trained: tuple[list[str], PipelineModel | float], text: str = "text", path: str = "source") -> DataFrame:
    """``texts`` without the text, one row per candidate, with ``word``, ``place``, ``candidate``,
    ``before`` and ``after`` as in :func:`candidates`, ``probability`` and ``is_secret``.

    False alarms stay in the result with ``is_secret`` false. Null and empty texts have no
    candidates; a null path tells nothing. Columns with these names are replaced."""
    words, model = trained
    clash = [c for c in texts.columns if c in (*FEATURES, "features", "rawPrediction", "probability", "prediction", "is_secret")]
    found = candidates(texts.drop(*clash), text)
    if isinstance(model, float):
        return found.withColumn("probability", F.lit(model)).withColumn("is_secret", F.col("probability") >= 0.5)
    found = model.transform(described(found, words, path))
    return (found.withColumn("probability", vector_to_array("probability")[1]).withColumn("is_secret", F.col("probability") >= 0.5)
            .drop(*FEATURES, "features", "rawPrediction", "prediction"))
