"""Find licence texts and notices in documents, also slightly altered ones.

The templates' three-word runs are winnowed: of every few neighbouring runs, the one with the
lowest hash is a fingerprint. An inverted index of these fingerprints picks the candidates, a
template and the place where it would start in a document. Each candidate is then aligned with
the document word by word within a narrow band, which gives the share of the template that is
there and the passage that it covers. Short notices aren't aligned but must occur word for word.
Of templates that fit the same passage, the one with the most words in common stays.

The index holds the templates only, so it is small and goes to every task. Documents are read
once and never shuffled. Equal surroundings are aligned once per task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mercato.llm.license_texts import TELLING, TEMPLATES
from mercato.llm.words import LETTERS, Words, documents, find_words, map_texts, text_buffer
from mercato.sources import read_table

#: Words in a fingerprint, runs that compete for one, and words that an alignment may shift.
RUN, WINNOW, BAND = 3, 3, 8
COVERAGE = 0.8
#: Share of a longer text's fingerprints that must lie in place before it is aligned.
IN_PLACE, LONGER = 0.1, 50
#: What makes another name or version of the words before it, as in MIT-0 or 2.1.
_GOES_ON = re.compile(rb"-[A-Za-z0-9]|\.[1-9]")


def _holds(words: bytes, phrase: bytes) -> bool:
    at = words.find(phrase)
    while at % 8 and at >= 0:
        at = words.find(phrase, at + 1)
    return at >= 0


def _hashes(texts: list[str]) -> list[np.ndarray]:
    words = find_words(*text_buffer(pa.array(texts, pa.string())), LETTERS)
    return [words.hashes[low:high] for low, high in zip(words.first, words.first[1:])]


class Index:
    """Templates as word hashes, with their fingerprints and where in a template each lies."""

    def __init__(self, templates: dict[tuple[str, str], str | tuple[str, ...]]):
        flat = [(name, text, isinstance(texts, tuple)) for name, texts in templates.items()
                for text in (texts if isinstance(texts, tuple) else (texts,))]
        self.names, self.exact = [f[0] for f in flat], [f[2] for f in flat]
        words = find_words(*text_buffer(pa.array([f[1] for f in flat], pa.string())), LETTERS)
        runs = words.windows(RUN)
        # One run finds an exact wording: the one that the fewest wordings share.
        sharing = Counter(run for i in np.flatnonzero(self.exact) for run in runs[words.first[i]:max(words.first[i + 1] - RUN + 1, words.first[i])].tolist())
        self.words, marks = [], set()
        for i, (low, high) in enumerate(zip(words.first, words.first[1:])):
            self.words.append(words.hashes[low:high])
            last = max(high - RUN + 1, low)
            if self.exact[i]:
                if last > low:
                    best = min(range(low, last), key=lambda at: sharing[int(runs[at])])
                    marks.add((int(runs[best]), i, best - int(low)))
                continue
            for at in range(low, max(last - WINNOW + 1, low + (last > low))):
                best = at + int(np.argmin(runs[at:min(at + WINNOW, last)]))
                marks.add((int(runs[best]), i, best - int(low)))
        marks = sorted(marks)
        self.hashes = np.array([m[0] for m in marks], np.uint64)
        self.template, self.place = (np.array([m[k] for m in marks], np.int64) for k in (1, 2))
        size = np.array([len(w) for w in self.words], np.int64)
        self.band = BAND + size // 200
        self.least = np.where(size > LONGER, np.bincount(self.template, minlength=len(size)) * IN_PLACE, 1)
        self.phrases = [p.tobytes() for p in _hashes(list(TELLING))]
        self.telling = [None if e else self.told(w.tobytes()) for w, e in zip(self.words, self.exact)]

    def told(self, words: bytes) -> list[bool]:
        """Which of the telling phrases the words hold."""
        return [_holds(words, p) for p in self.phrases]

    def likely(self, doc: np.ndarray, template: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The candidates that enough others agree with on about where the template starts, by
        document and template, and those first that most agree with exactly."""
        # Documents follow each other, so a start tells the document too.
        key = template * (1 << 40) + start
        sorted_keys = np.sort(key)
        agree = lambda within: np.searchsorted(sorted_keys, key + within, "right") - np.searchsorted(sorted_keys, key - within, "left")
        near, order = agree(self.band[template]), np.lexsort((start, -agree(0), template, doc))
        return order[(near >= self.least[template])[order]]

    def candidates(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each run that is a fingerprint: its number, the template and the place there."""
        low, high = np.searchsorted(self.hashes, runs, "left"), np.searchsorted(self.hashes, runs, "right")
        at = np.flatnonzero(high > low)
        n = (high - low)[at]
        entry = np.repeat(low[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(at, n), self.template[entry], self.place[entry]


@lru_cache(maxsize=20_000)
def align(template: bytes, text: bytes, band: int = BAND) -> tuple[int, int, int, int, int]:
    """Best local alignment of two sequences of word hashes within a band around a shift of
    ``band``: words in common, and first and last-plus-one word in ``text`` and in ``template``.
    A common word counts 1; a replaced, missing or added one costs a half."""
    a, b = np.frombuffer(template, np.uint64).tolist(), np.frombuffer(text, np.uint64).tolist()
    best, above = (0, 0, 0, 0, 0, 0), {}
    for i, word in enumerate(a):
        row = {}
        for j in range(i, min(i + 2 * band + 1, len(b))):
            score, common, start, own = above.get(j - 1, (0, 0, j, i))
            same = word == b[j]
            cell = (score + 1, common + 1, start, own) if same else (score - 0.5, common, start, own)
            for score, common, start, own in (above.get(j, (0, 0, j, i)), row.get(j - 1, (0, 0, j, i))):
                cell = max(cell, (score - 0.5, common, start, own))
            row[j] = cell if cell[0] > 0 else (0, 0, j + 1, i + 1)
            if same and row[j][0] > best[0]:
                best = (*row[j], j + 1, i + 1)
        above = row
    return best[1], best[2], best[4], best[3], best[5]


def chain(pieces: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Of the aligned pieces of a template, those that follow each other in the text and in the template
    and have the most words in common. Between them lie words that were put in or left out."""
    pieces = sorted(pieces, key=lambda p: (p[1], p[3]))
    best: list[tuple[int, list]] = []
    for piece in pieces:
        common, first, _, own_first, _ = piece
        before = max((b for b in best if b[1][-1][2] <= first + RUN and b[1][-1][4] <= own_first + RUN), default=(0, []), key=lambda b: b[0])
        best.append((before[0] + common, before[1] + [piece]))
    return max(best, key=lambda b: b[0])[1]


def _piece(own: np.ndarray, low: int, high: int, words: Words, doc: int, start: int, band: int) -> tuple[int, int, int, int, int]:
    """Align words ``low`` to ``high`` of a template that starts at about word ``start``: words in common, and first
    and last-plus-one word in the text and in the template."""
    begin = start + low - band
    around = words.hashes[max(begin, int(words.first[doc])):max(min(start + high + band, int(words.first[doc + 1])), 0)]
    pad = np.zeros(max(int(words.first[doc]) - begin, 0), np.uint64)
    common, first, last, own_first, own_last = align(own[low:high].tobytes(), np.concatenate([pad, around]).tobytes(), band)
    return common, begin + first, begin + last, low + own_first, low + own_last


def find_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text", templates: dict[tuple[str, str], str | tuple[str, ...]] = TEMPLATES,
                  coverage: float = COVERAGE) -> DataFrame:
    """One row per passage that holds at least ``coverage`` of a template's words in order: the
    row's id, ``license``, ``kind``, ``coverage``, ``first_word`` and ``n_words`` of the passage,
    and the ``passage`` itself.

    A template that is a tuple lists wordings, of which one must be there in full; others must
    agree with the passage in the phrases that tell licences apart. Passages don't overlap by half.

    Words are runs of letters and digits; case doesn't count. A template that occurs several
    times has several rows. Null and empty texts have none. Templates of fewer than three words
    are never found."""
    shared = docs.sparkSession.sparkContext.broadcast(Index(templates))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch, words in documents(batches, text, LETTERS):
            at, template, place = index.candidates(np.where(words.room >= RUN, words.windows(RUN), 0))
            found, tried, aligned = {}, {}, {}
            doc = np.searchsorted(words.first, at, "right") - 1
            likely = index.likely(doc, template, at - place)
            for d, t, start in zip(*(x[likely].tolist() for x in (doc, template, at - place))):
                own, name, band = index.words[t], index.names[t], int(index.band[t])
                before = tried.setdefault((d, t), [])
                if any(abs(start - b) <= (0 if index.exact[t] else band // 2) for b in before):
                    continue  # that alignment covered this one
                before.append(start)
                if index.exact[t]:
                    first, last, common = start, start + len(own), len(own)
                    if first < words.first[d] or not np.array_equal(words.hashes[first:last], own):
                        continue
                    after = words.data[words.ends[last - 1]:min(words.ends[last - 1] + 2, words.offsets[d + 1])].tobytes()
                    if _GOES_ON.match(after):
                        continue
                    if after.startswith(b"+"):
                        name = (name[0].replace("-only", "-or-later"), name[1])
                else:
                    # Words put into the text may tear one telling phrase apart and move others away.
                    wide = slice(max(start - len(own), int(words.first[d])), min(start + 2 * len(own), int(words.first[d + 1])))
                    around = index.told(words.hashes[wide].tobytes())
                    if sum(own_has and not has for own_has, has in zip(index.telling[t], around)) > 1:
                        continue
                    if (piece := _piece(own, 0, len(own), words, d, start, band))[0] >= RUN:
                        aligned.setdefault((d, t), []).append(piece)
                    continue
                found.setdefault(d, []).append((-common, -common / len(own), first, last, name))
            for (d, t), pieces in aligned.items():
                size = len(index.words[t])
                while pieces:  # a template may be there several times
                    parts = chain(pieces)
                    # Short pieces before and after them have few fingerprints, so these are looked up here.
                    first, last = parts[0][1], parts[-1][2]
                    for low, high, after in ((0, parts[0][3], first - size), (parts[-1][4], size, last)):
                        hits = (doc == d) & (template == t) & (place >= low) & (place < high) & (at >= after) & (at < after + size)
                        if high - low > RUN and hits.any():
                            starts, n = np.unique((at - place)[hits], return_counts=True)
                            piece = _piece(index.words[t], low, high, words, d, int(starts[np.argmax(n)]), int(index.band[t]))
                            parts = chain(parts + [piece]) if piece[0] >= RUN else parts
                    pieces = [p for p in pieces if p[2] <= parts[0][1] or p[1] >= parts[-1][2]]
                    common = min(sum(p[0] for p in parts), size)
                    held = np.concatenate([words.hashes[p[1]:p[2]] for p in parts])
                    if common / size >= coverage and index.told(held.tobytes()) == index.telling[t]:
                        found.setdefault(d, []).append((-common, -common / size, parts[0][1], parts[-1][2], index.names[t]))
            rows = []
            for d, passages in found.items():
                kept = []
                for common, share, first, last, name in sorted(passages):
                    if all(2 * (min(last, k[1]) - max(first, k[0])) < last - first for k in kept):
                        kept.append((first, last))
                        rows.append((batch.column(id)[d].as_py(), *name, -share, first - int(words.first[d]), last - first,
                                     words.data[words.starts[first]:words.ends[last - 1]].tobytes().decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((
                    batch.schema.field(id).type, pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()))],
                [id, "license", "kind", "coverage", "first_word", "n_words", "passage"])

    kind = docs.schema[id].dataType.simpleString()
    return map_texts(
        docs.select(id, text), run, f"`{id}` {kind}, license string, kind string, coverage double, first_word long, n_words long, passage string")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text or notice in the documents, with its passage."""
    return find_licenses(read_table(spark, folder, "documents"))
