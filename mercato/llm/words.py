"""Word and word-window hashes of whole Arrow batches, computed with numpy.

A batch's text column is one long byte buffer with document offsets. Words, their 64-bit
hashes and the hashes of runs of words come from array operations over that buffer, so no
Python code runs per word. Two different word runs share a hash with a chance of about
one in 2**57 or less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text handled at once; temporary arrays take about thirty times as much.
SLICE_BYTES = 1 << 16

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_FACTOR, _WORD_FACTOR = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


@dataclass(frozen=True)
class Alphabet:
    """Which bytes of UTF-8 text make up words, and what each of them counts as."""
    is_word: np.ndarray
    values: np.ndarray


def alphabet(separators: bytes, fold_case: bool = False) -> Alphabet:
    """Words are the longest runs without ``separators`` (ASCII bytes). ``fold_case`` makes
    A-Z equal to a-z; the letters must then both be outside ``separators``."""
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    values = _BYTE_VALUES.copy()
    if fold_case:
        values[65:91] = values[97:123]
    return Alphabet(is_word, values)


BLANKS = b" \t\n\x0b\x0c\r"
#: Runs of anything but white space, unchanged.
PLAIN = alphabet(BLANKS)
#: Runs of ASCII letters and digits and of all characters beyond ASCII, in lower case.
LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of an odd factor and of its inverse, modulo 2**64, grown on demand."""

    def __init__(self, factor: int):
        self.factors = factor, pow(factor, -1, 2**64)
        self.kept = np.empty(0, np.uint64), np.empty(0, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.kept[0]) < n:
            size = 1 << max(10, int(n - 1).bit_length())
            self.kept = tuple(_powers(f, size) for f in self.factors)
        return self.kept[0][:n], self.kept[1][:n]


_byte_powers, _word_powers = _Powers(_BYTE_FACTOR), _Powers(_WORD_FACTOR)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass(frozen=True)
class Words:
    """The words of several documents: byte spans, hashes, and each document's first word
    (``first`` has one entry more than there are documents)."""
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def room(self) -> np.ndarray:
        """For each word, how many words its document has from there on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def windows(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on; meaningful where ``room >= n``."""
        size = len(self.hashes)
        if size < n:
            return np.zeros(size, np.uint64)
        up, down = _word_powers(size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up, dtype=np.uint64)])
        out = np.zeros(size, np.uint64)
        out[:size - n + 1] = mix((sums[n:] - sums[:-n]) * down[:size - n + 1])
        return out


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and document offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, letters: Alphabet) -> Words:
    """The words of the documents that ``offsets`` cuts ``data`` into."""
    inside = letters.is_word[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(inside):
        before[1:], after[:-1] = inside[:-1], inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(inside))]
        before[0] = after[-1] = False
        before[cuts] = after[cuts - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):  # hash words slice by slice; a longer word makes a longer slice
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + SLICE_BYTES, "right")))
        at, end = starts[low], ends[high - 1]
        up, down = _byte_powers(end - at)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters.values[data[at:end]] * up, dtype=np.uint64)])
        s, e = starts[low:high] - at, ends[low:high] - at
        hashes[low:high] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        low = high
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def map_texts(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` for rows with long texts. By default Spark hands over up to 64 MB at once,
    of which a Python worker and the JVM each hold several copies; this lowers the session's
    setting to 8 MB."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()  # the worker process lives on for later tasks

    return df.mapInArrow(run_and_release, schema)


def documents(batches: Iterator[pa.RecordBatch], text: str, letters: Alphabet,
              slice_bytes: int = 16 * SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Cut Arrow batches into runs of whole documents with about ``slice_bytes`` of text
    each, and find their words."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(text))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + slice_bytes, "right")) - 1)
            yield (batch.slice(low, high - low),
                   find_words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], letters))
            low = high


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` for each start and length, joined."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed longs."""
    return hashes.view(np.int64)
