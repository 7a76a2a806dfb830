"""Text columns of Arrow batches as numpy bytes, and the words in them."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Text that is worked on at once, unless a single document is longer; the arrays made from it take 50 to 100 times this.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def release_memory() -> None:
    """Give memory that earlier work in this process has freed back to the system; Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def column_slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text; null text becomes empty."""
    release_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        group = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0)), dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            rows = batch.slice(start, end - start)
            filled = pc.fill_null(rows[text], "").cast(pa.large_string())
            yield rows.set_column(rows.schema.get_field_index(text), text, filled)
    release_memory()


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offset of each text in them (one more than texts)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """The ranges of ``data`` between neighbouring offsets as an Arrow array, without a copy."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


@dataclass(frozen=True)
class Words:
    """Words of several texts: byte range of each word, and the index of each text's first word (one more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def documents(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def inside(self, count: int) -> np.ndarray:
        """Which of ``count`` bytes are in a word."""
        steps = np.zeros(count + 1, np.int8)
        steps[self.starts] = 1
        steps[self.ends] -= 1
        return np.cumsum(steps[:-1], dtype=np.int8).view(bool)


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = ~IS_SPACE) -> Words:
    """Maximal runs of bytes for which ``in_word`` holds (else: no ASCII white space), none across texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    joints = offsets[1:-1]
    joined = joints[inside[joints] & inside[joints + 1]]  # a text that ends in a word before one that starts with one
    begins[joined] = True
    finishes[joined] = True
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes), np.searchsorted(starts, offsets))


LETTER, NUMBER, SPACE, OTHER, NOTHING = range(5)
CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\p{White_Space}+"}


@functools.cache
def character_classes() -> np.ndarray:
    """The class of each Unicode code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in CLASS_PATTERNS.items():
        for run in regex.findall(pattern, points):
            classes[np.frombuffer(run.encode("utf-32-le"), np.uint32)] = kind
    return classes


def code_points(data: np.ndarray) -> np.ndarray:
    """The Unicode code points of UTF-8 bytes."""
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)


def _powers(base: int, count: int) -> np.ndarray:
    """base^0 to base^count, modulo 2^64."""
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A reversible scrambling of 64-bit values, so that all bits depend on all."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def hash_ranges(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each codes[start:end]: equal ranges have equal hashes wherever they are."""
    powers, inverses = _powers(BASE, len(codes)), _powers(INVERSE, len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return hash_ranges(BYTE_CODES[data], words.starts, words.ends)
