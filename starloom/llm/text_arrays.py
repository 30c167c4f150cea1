"""Whole texts as numpy arrays: byte slices, word hashes and word windows.

Word-level operators read texts as Arrow columns.  These helpers hash every
word of a slice of texts at once, so no Python code runs per word.  Slices are
cut by bytes, which keeps a task's memory flat whatever the row count; a text
longer than a slice forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 1 << 20
_RNG = np.random.default_rng(20250101)
_BASE = 0x9E3779B97F4A7C15


def _letter_values(word_bytes: np.ndarray) -> np.ndarray:
    """A random value per byte, 0 for separators, equal for A-Z and a-z."""
    values = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    values[~word_bytes] = 0
    values[65:91] = values[97:123]
    return values


def _bytes_except(*ranges: tuple[int, int]) -> np.ndarray:
    kept = np.ones(256, bool)
    for low, high in ranges:
        kept[low : high + 1] = False
    return kept


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = _letter_values(_bytes_except((0x09, 0x0D), (0x20, 0x20)))
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
LETTER_WORDS = _letter_values(_bytes_except((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)))


class Words(NamedTuple):
    """Words of a slice of texts; text ``i`` has the words
    ``bounds[i]:bounds[i + 1]``, and ``starts`` are byte positions in the slice."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray


class Windows(NamedTuple):
    """Windows of consecutive words: hash, index of the text, first word."""

    hashes: np.ndarray
    texts: np.ndarray
    first_words: np.ndarray


def bounded_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small in bytes, since texts vary in length."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def with_text(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, under their names, after bounding batch sizes."""
    bounded_batches(docs.sparkSession)
    return docs.select(*columns)


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets of each text in them); null is empty."""
    binary = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    if not len(binary):
        return
    offsets = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(binary):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(binary))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, SLICE_BYTES), _powers(pow(_BASE, -1, 2**64), SLICE_BYTES)


def hash_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SPACED_WORDS) -> Words:
    """64-bit hashes of all words of a slice, ignoring the case of A-Z.

    A word's hash is a polynomial of its letters; one pass sums them per word.
    """
    up, down = (_UP, _DOWN) if len(data) <= SLICE_BYTES else (
        _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data)))
    values = letters[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts)
    values *= up[: len(data)]
    hashes = mix(np.add.reduceat(values, starts) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts)


def hash_windows(words: Words, size: int) -> Windows:
    """Hashes of all windows of ``size`` words; a text with fewer words, but
    not none, has one window of all its words."""
    counts = np.diff(words.bounds)
    texts = np.repeat(np.arange(len(counts)), counts)
    places, ends = np.arange(len(texts)), np.repeat(words.bounds[1:], counts)
    kept = (places + size <= ends) | (places == np.repeat(words.bounds[:-1], counts))
    places, texts, ends = places[kept], texts[kept], ends[kept]
    up, down = (_UP, _DOWN) if len(words.hashes) <= SLICE_BYTES else (
        _powers(_BASE, len(words.hashes)), _powers(pow(_BASE, -1, 2**64), len(words.hashes)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up[: len(words.hashes)])])
    return Windows(mix((sums[np.minimum(places + size, ends)] - sums[places]) * down[places]), texts, places)
