"""Byte-level BPE encoding and decoding.

All new words of a batch are laid out as one linked list of bytes. A queue keeps, for each
merge rank, the list positions at which that merge is possible; a two-level bitmap over the
ranks finds the lowest one that has any. That merge is made wherever it still applies (other
entries are stale and skipped), and the pairs that it creates are queued in turn. A word of a
million bytes therefore costs no more per byte than a short one, and numpy handles all places
of a rank at once.

Words recur, so each Python worker remembers the tokens of recent ones.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.words import map_texts, take_runs
from mercato.sources import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts of letters up to U+024F without fractions and raised digits, for
#: which the standard library's classes agree with the pattern's and which it splits faster.
COMMON = re.compile(r"[\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]*")
COMMON_SPLIT = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Words whose tokens a worker remembers, and bytes of text between two uses of the queue.
REMEMBERED, SLICE_BYTES = 120_000, 1 << 22
_NONE = np.int32(2**31 - 1)


class RankQueue:
    """List positions by merge rank. ``pop`` returns the lowest rank and its positions."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words, self.summary = {}, 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, low, high in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[low:high])
            else:
                self.buckets[rank] = [positions[low:high]]
                self.words[rank >> 8] = self.words.get(rank >> 8, 0) | 1 << (rank & 255)
                self.summary |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.summary &= self.summary - 1
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


class BytePairs:
    """A vocabulary of byte strings by rank; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:k]] << 32) | ranks[t[k:]]: r for t, r in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = _Numbering()
        self.tokens, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], _NONE)

    def merge(self, words: list[bytes], singly: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """All words' tokens, and how many each word has. ``singly`` makes one merge of a word
        at a time, which matters if a merge enables one of lower rank."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths, size = np.array([len(w) for w in words], np.int64), len(data)
        owner = np.append(np.repeat(np.arange(len(words)), lengths), -1)
        token = np.append(self.byte_ids[data], _NONE)  # one place more: the end of every list
        ends = np.cumsum(lengths)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends[lengths > 0] - 1] = before[(ends - lengths)[lengths > 0]] = after[size] = size
        alive = np.ones(size + 1, bool)
        rank = self._rank(token, token[after])
        queue, unsure = RankQueue(), set()
        at = np.flatnonzero(rank != _NONE)
        queue.push(rank[at], at)
        while queue.summary:
            lowest, at = queue.pop()
            at = at[rank[at] == lowest]
            if len(at) > 1:
                chained = np.append(False, after[at[:-1]] == at[1:])
                if chained.any():  # of overlapping pairs, take every other one from the left
                    place = np.arange(len(at))
                    at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
                if singly:
                    rest = np.append(False, owner[at[1:]] == owner[at[:-1]])
                    if rest.any():
                        queue.push(np.full(rest.sum(), lowest), at[rest])
                        at = at[~rest]
            if not len(at):
                continue
            gone = after[at]
            alive[gone], rank[gone] = False, _NONE
            token[at], after[at] = lowest, after[gone]
            before[after[at]] = at
            at = np.concatenate([before[at], at])
            rank[at] = new = self._rank(token[at], token[after[at]])
            at, new = at[new != _NONE], new[new != _NONE]
            if len(at):
                queue.push(new, at)
                if not singly and new.min() < lowest:
                    unsure.update(owner[at[new < lowest]].tolist())
        alive[size] = False
        tokens, counts = token[alive].astype(np.uint32), np.bincount(owner[alive], minlength=len(words))
        if unsure:
            unsure = sorted(unsure)
            again, n = self.merge([words[i] for i in unsure], singly=True)
            parts, again = np.split(tokens, np.cumsum(counts)[:-1]), np.split(again, np.cumsum(n)[:-1])
            for i, part in zip(unsure, again):
                parts[i], counts[i] = part, len(part)
            tokens = np.concatenate(parts)
        return tokens, counts

    def learn(self) -> None:
        """Encode the words numbered since the last call."""
        new = [w.encode() for w in list(self.known)[len(self.ends) - 1:]]
        whole = np.array([self.ranks.get(w, -1) for w in new], np.int64)
        tokens, counts = self.merge([w if r < 0 else b"" for w, r in zip(new, whole)])
        out = np.zeros(len(tokens) + (whole >= 0).sum(), np.uint32)
        counts[whole >= 0] = 1
        ends = np.cumsum(counts)
        single = np.zeros(len(out), bool)
        single[ends[whole >= 0] - 1] = True
        out[single], out[~single] = whole[whole >= 0], tokens
        self.tokens, self.ends = np.concatenate([self.tokens, out]), np.concatenate([self.ends, self.ends[-1] + ends])


class _Numbering(dict):
    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def split_words(text: str) -> list[str]:
    """The text cut into the words that are encoded separately."""
    return COMMON_SPLIT.findall(text) if COMMON.fullmatch(text) else regex.findall(SPLIT, text)


def load_ranks(path: str) -> BytePairs:
    """Read a rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())})


def _binary(data: np.ndarray, ends: list[int]) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(np.array([0, *ends], np.int64).tobytes()), pa.py_buffer(data.tobytes())]).cast(pa.binary())


def encode(docs: DataFrame, text: str, vocabulary: BytePairs, into: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``into``, as little-endian unsigned
    32-bit integers. There are no special tokens: their names are ordinary text. Null and
    empty texts have no tokens. A column named like ``into`` is replaced."""
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value

        def flush(batch: pa.RecordBatch, numbers: list[np.ndarray]) -> pa.RecordBatch:
            pairs.learn()
            out, ends, end = [], [], 0
            for n in numbers:
                out.append(take_runs(pairs.tokens, pairs.ends[n], pairs.ends[n + 1] - pairs.ends[n]))
                end += 4 * len(out[-1])
                ends.append(end)
            if len(pairs.known) > REMEMBERED:
                pairs.forget()
            return batch.append_column(into, _binary(np.concatenate(out), ends))

        for batch in batches:
            low, size, numbers = 0, 0, []
            for i, value in enumerate(batch.column(text)):
                value = value.as_py() or ""
                words = split_words(value)
                numbers.append(np.fromiter(map(pairs.known.__getitem__, words), np.int64, len(words)))
                size += len(value)
                if size > SLICE_BYTES or i == batch.num_rows - 1:
                    yield flush(batch.slice(low, i + 1 - low), numbers)
                    low, size, numbers = i + 1, 0, []

    return map_texts(docs, run, docs.withColumn(into, F.lit(b"")).schema)


def decode(docs: DataFrame, tokens: str, vocabulary: BytePairs, into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids in ``tokens`` stand for in ``into``; null has none.
    A column named like ``into`` is replaced."""
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared.value
        for batch in batches:
            out, ends, end = [np.zeros(0, np.uint8)], [], 0
            for value in batch.column(tokens):
                ids = np.frombuffer(value.as_py() or b"", "<u4")
                out.append(take_runs(pairs.bytes, pairs.starts[ids], pairs.lengths[ids]))
                end += len(out[-1])
                ends.append(end)
            yield batch.append_column(into, _binary(np.concatenate(out), ends))

    return map_texts(docs, run, docs.withColumn(into, F.lit(b"")).schema)


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text that they
    decode to. ``tokenizers`` is the folder of the rank file, by default $TOKENIZER_DIR."""
    vocabulary = load_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), "text", vocabulary).drop("text")
    return decode(encoded, "tokens", vocabulary).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
