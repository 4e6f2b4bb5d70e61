"""Score texts for insults with a subsequence string kernel and a linear support vector machine.

Two words are alike if they share three-letter subsequences. A subsequence may skip letters,
up to a span of five, and weighs less the more it skips; so ``i-d-i-o-t`` and ``idioot`` stay
close to ``idiot``. The kernel of two texts sums a power of this likeness over their words.

Landmarks are words from labelled texts, mostly ones typical of toxic texts. A text is
described by its kernel values with the landmarks, multiplied by the inverse square root of the
landmarks' own kernel (Nyström features); on these the machine is trained. Subsequences of landmarks are looked up in one small table, so that scoring a text
takes a few array operations and no pairwise string comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.words import BLANKS, Words, alphabet, documents, find_words, map_texts, take_runs, text_buffer
from mercato.sources import read_table

#: Labelled texts that training reads at most, and words that serve as landmarks.
MAX_LABELLED, LANDMARKS = 4_000, 64
#: Likeness below CLOSE counts as none; a text's kernel value sums the others' POWER.
DECAY, SPAN, CLOSE, POWER = 0.7, 5, 0.6, 4
_PATTERNS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]

TOKENS = alphabet(BLANKS, fold_case=True)
# Symbol of each byte: 1 to 26 for letters, 27 to 31 for parts of other characters, 0 for the
# start of a word. Digits and punctuation are left out of words altogether.
_SYMBOLS = np.zeros(256, np.uint8)
_SYMBOLS[65:91] = _SYMBOLS[97:123] = np.arange(1, 27)
_SYMBOLS[128:] = 27 + np.arange(128) % 5


def _subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """The words' gapped three-letter subsequences: word, code and weight, by pattern of gaps."""
    lengths = ends - starts
    word = np.repeat(np.arange(len(starts)), lengths)
    symbols = _SYMBOLS[data[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(len(word))]]
    word, symbols = word[symbols > 0], symbols[symbols > 0]
    head = np.flatnonzero(np.diff(word, prepend=-1))
    word, symbols = np.insert(word, head, word[head]), np.insert(symbols, head, 0).astype(np.int32)
    for a, b in _PATTERNS:
        if len(word) > b:
            same = word[:-b] == word[b:]
            code = symbols[:-b] << 10 | symbols[a:len(symbols) - b + a] << 5 | symbols[b:]
            yield word[:-b][same], code[same], DECAY ** (b - 2)


@dataclass(frozen=True)
class Model:
    """The trained machine. The entries ``ends[c]`` to ``ends[c + 1]`` of ``landmark`` and
    ``value`` say in which landmarks the subsequence with code ``c`` occurs, and how much it
    weighs there; ``best`` is the most that it weighs in any."""
    size: int
    ends: np.ndarray
    landmark: np.ndarray
    value: np.ndarray
    best: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    root: np.ndarray
    slope: float = 1.0
    bias: float = 0.0

    def kernel(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The kernel of words with the landmarks, for those close to any, and each word's row there or -1."""
        own, most = np.full(len(starts), 1e-9), np.zeros(len(starts))
        found = []
        for word, code, weight in _subsequences(data, starts, ends):
            own += np.bincount(word, minlength=len(starts)) * weight ** 2
            most += np.bincount(word, self.best[code], minlength=len(starts)) * weight
            found.append((word, code, weight))
        own = np.sqrt(own)
        near = np.flatnonzero(most >= CLOSE * own)  # no other word can be close to any landmark
        number = np.full(len(starts), -1)
        number[near] = np.arange(len(near))
        cells, values = [np.zeros(0, np.int64)], [np.zeros(0)]
        for word, code, weight in found:
            word, code = number[word], code[number[word] >= 0]
            entries = self.ends[code + 1] - self.ends[code]
            at = take_runs(np.arange(len(self.landmark)), self.ends[code], entries)
            cells.append(np.repeat(word[word >= 0], entries) * self.size + self.landmark[at])
            values.append(self.value[at] * weight)
        alike = np.bincount(np.concatenate(cells), np.concatenate(values), len(near) * self.size).reshape(-1, self.size)
        alike = alike / own[near, None]
        word, landmark = np.nonzero(alike >= CLOSE)
        kernel = np.zeros_like(alike)
        kernel[word, landmark] = np.minimum(alike[word, landmark], 1) ** POWER
        number[near[~kernel.any(axis=1)]] = -1
        return kernel, number

    def sums(self, words: Words) -> np.ndarray:
        """Each document's Nyström features: its kernel values with the landmarks, times the inverse square
        root of the landmarks' own kernel. Their products approximate the kernel of two documents."""
        _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        kernel, number = self.kernel(words.data, words.starts[first], words.ends[first])
        row = number[inverse]
        close = row >= 0
        out = np.zeros((len(words.counts), self.size))
        doc = np.repeat(np.arange(len(words.counts)), words.counts)[close]
        if len(doc):
            begin = np.flatnonzero(np.diff(doc, prepend=-1))
            out[doc[begin]] = np.add.reduceat(kernel[row[close]], begin)
        return out @ self.root

    def features(self, words: Words) -> np.ndarray:
        """The Nyström features and the document's length, both on a logarithmic scale, so that neither long
        texts nor repeated words outweigh all others."""
        sums = np.column_stack([self.sums(words), words.counts])
        return np.sign(sums) * np.log1p(np.abs(sums))

    def score(self, words: Words) -> np.ndarray:
        if not self.size:  # there was nothing to tell apart
            return np.full(len(words.counts), self.bias)
        margin = ((self.features(words) - self.centre) / self.scale) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.bias, -30, 30)))


def _landmarks(words: Words, labels: np.ndarray, count: int) -> list[bytes]:
    """Words in many more toxic than other texts, then the most common words of other texts."""
    doc = np.repeat(np.arange(len(labels)), words.counts)
    seen = [Counter(), Counter()]
    for label in (0, 1):
        of = labels[doc] == label
        pairs = np.unique(np.stack([doc[of].astype(np.uint64), words.hashes[of]]), axis=1)
        hashes, n = np.unique(pairs[1], return_counts=True)
        seen[label].update(dict(zip(hashes.tolist(), n.tolist())))
    share = max(labels.sum(), 1) / max((1 - labels).sum(), 1)
    typical = {h: n / (n + seen[0][h] * share + 1.5) for h, n in seen[1].items() if n > 1}
    chosen = sorted(typical, key=lambda h: (-typical[h], h))[:count * 3 // 4]
    chosen += [h for h, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0]))[:count] if h not in chosen][:count - len(chosen)]
    values, first = np.unique(words.hashes, return_index=True)
    at = first[np.searchsorted(values, np.array(chosen, np.uint64))]
    return [words.data[s:e].tobytes() for s, e in zip(words.starts[at], words.ends[at])]


def _with_landmarks(landmarks: list[bytes]) -> Model:
    ends = np.cumsum([len(w) for w in landmarks])
    data = np.frombuffer(b"".join(landmarks), np.uint8)
    table, own = np.zeros((1 << 15, len(landmarks)), np.float32), np.full(len(landmarks), 1e-9)
    for word, code, weight in _subsequences(data, np.append(0, ends[:-1]), ends):
        np.add.at(table, (code, word), weight)
        own += np.bincount(word, minlength=len(landmarks)) * weight ** 2
    table /= np.sqrt(own).astype(np.float32)
    code, landmark = np.nonzero(table)
    ends, none = np.searchsorted(code, np.arange(len(table) + 1)), np.zeros(0)
    model = Model(len(landmarks), ends, landmark, table[code, landmark].astype(float), table.max(axis=1), none, none, none, none)
    lengths = np.array([len(w) for w in landmarks])
    rows, number = model.kernel(data, np.cumsum(lengths) - lengths, np.cumsum(lengths))
    own = np.where((number >= 0)[:, None], rows[number], 0) if len(rows) else np.zeros((len(landmarks),) * 2)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    kept = values > 1e-6  # words without subsequences have no kernel
    return replace(model, root=(vectors[:, kept] / np.sqrt(values[kept])) @ vectors[:, kept].T)


def _newton(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float, steps: int = 30) -> np.ndarray:
    """Weights with least squared hinge loss; the last column of ``x`` is constant."""
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        short = y * (x @ w) < 1
        a = x[short] * cost[short, None]
        new = np.linalg.solve(a.T @ x[short] + np.diag(penalty), a.T @ y[short])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def train(texts: list[str | None], labels: list[int], landmarks: int = LANDMARKS) -> Model:
    """Fit landmarks, the machine and the scale of its scores to labelled texts. If all have one label,
    every text gets it as its score; without any, 0."""
    y = np.array(labels, int)
    if len(set(labels)) < 2:
        none = np.zeros(0)
        return Model(0, none, none, none, none, none, none, none, none, bias=float(y.any()))
    words = find_words(*text_buffer(pa.array(texts, pa.large_string())), TOKENS)
    model = _with_landmarks(_landmarks(words, y, landmarks))
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.large_string())})
    x = np.concatenate([model.features(part) for _, part in documents(iter([batch]), "text", TOKENS)])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 0.05
    x, sign = np.column_stack([(x - centre) / scale, np.ones(len(y))]), 2 * y - 1
    weights = _newton(x, sign, np.ones(len(y)), ridge=5.0)
    margin = x @ weights
    slope, bias = 1.0, 0.0
    for _ in range(50):  # logistic regression of the label on the margin
        p = 1 / (1 + np.exp(-np.clip(slope * margin + bias, -30, 30)))
        v = p * (1 - p) + 1e-6
        hessian = np.array([[(v * margin ** 2).sum() + 1, (v * margin).sum()], [(v * margin).sum(), v.sum() + 1e-3]])
        slope, bias = np.array([slope, bias]) - np.linalg.solve(hessian, [((p - y) * margin).sum() + slope - 1, (p - y).sum()])
    return replace(model, centre=centre, scale=scale, weights=weights, slope=float(slope), bias=float(bias))


def train_on(docs: DataFrame, labels: DataFrame, learn: Column, id: str = "doc_id", text: str = "text",
             label: str = "toxic", most: int = MAX_LABELLED) -> Model:
    """Train on the labelled rows that ``learn`` selects, at most ``most`` of them by hash of the
    id. Rows without a label are left out."""
    chosen = (labels.select(id, label).where(F.col(label).isNotNull() & learn)
              .orderBy(F.xxhash64(id), id).limit(most))
    rows = docs.select(id, text).join(chosen, id).select(text, label).toArrow()
    return train(rows[text].to_pylist(), rows[label].to_pylist())


def score_texts(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1, in ``into``. Null and empty
    texts get the score of a text without words. A column named like ``into`` is replaced."""
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in documents(batches, text, TOKENS):
            yield batch.append_column(into, pa.array(shared.value.score(words)))

    return map_texts(docs, run, docs.withColumn(into, F.lit(0.0)).schema)


def held_out(id: str = "doc_id") -> Column:
    """One row in five, by checksum of the id, that no model learns from."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model of the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_on(docs, read_table(spark, folder, "labels"), ~held_out())
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
