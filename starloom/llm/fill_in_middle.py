"""Documents rearranged so that a model learns to fill in their middle.

A text is cut into units, runs of letters and single other characters, and
two cuts between units part it into prefix, middle and suffix.  Eight bytes of
UTF-8 are looked at at a time: arithmetic on whole 64-bit words marks the bytes
that end a unit, and counts of marked bits lead to the word and the byte at
which any unit ends.  So no text is ever split into a list of its units.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starloom.llm.text_arrays import text_slices, with_text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentages of texts that stay as they are, and of the others that begin with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20

_ONES = 0x0101010101010101
_HIGH = np.uint64(0x80 * _ONES)


class Units(NamedTuple):
    """Bits that mark a unit's last byte, and how many there are up to the end
    of each word."""

    ends: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return int(self.counts[-1])

    def length(self, units: int) -> int:
        """Bytes that the first ``units`` units take."""
        if not units:
            return 0
        word = int(np.searchsorted(self.counts, units))
        bits = int(self.ends[word])
        for _ in range(units - 1 - (int(self.counts[word - 1]) if word else 0)):
            bits &= bits - 1
        return word * 8 + ((bits & -bits).bit_length() + 7) // 8


def _following(marks: np.ndarray) -> np.ndarray:
    """Each byte's mark moved to the byte before it."""
    moved = marks >> np.uint64(8)
    moved[:-1] |= marks[1:] << np.uint64(56)
    return moved


def find_units(text: np.ndarray) -> Units:
    """Units of a text in UTF-8.

    A byte ends one unless the next byte continues its character or both are
    ASCII letters.
    """
    padded = np.zeros(len(text) // 8 * 8 + 8, np.uint8)
    padded[: len(text)] = text
    words = padded.view("<u8")
    # Bytes without their top bit and in lower case; adding carries into the top bit from a on, and beyond z.
    folded = (words & ~_HIGH) | np.uint64(0x20 * _ONES)
    letters = (folded + np.uint64((0x80 - ord("a")) * _ONES)) & ~(folded + np.uint64((0x7F - ord("z")) * _ONES)) & ~words & _HIGH
    continued = words & ~(words << np.uint64(1)) & _HIGH
    ends = _HIGH & ~_following(continued) & ~(letters & _following(letters))
    ends[-1] &= np.uint64((1 << len(text) % 8 * 8) - 1)
    return Units(ends, np.cumsum(np.bitwise_count(ends), dtype=np.int64))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[start : start + 4], "big") for start in range(0, 16, 4)]


def _rearrange(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        for row, end, data, offsets in text_slices(batch["text"]):
            found = []
            for doc_id, start, stop in zip(ids[row:end], offsets[:-1], offsets[1:]):
                units, text = find_units(data[start:stop]), data[start:stop].tobytes()
                one, other, keeps, turns = _draws(seed, doc_id)
                if not text or keeps % 100 >= 100 - PLAIN or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    found.append((len(units), "plain", None, None, text))
                    continue
                first, second = (units.length(cut) for cut in sorted((one % (len(units) + 1), other % (len(units) + 1))))
                prefix, middle, suffix = text[:first], text[first:second], text[second:]
                if turns % 100 < SUFFIX_FIRST:
                    form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
                else:
                    form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
                found.append((len(units), form, len(prefix.decode()), len(middle.decode()), output))
            counts, forms, prefixes, middles, outputs = zip(*found)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(row, end - row), "n": pa.array(counts, pa.int64()),
                "form": pa.array(forms, pa.string()), "prefix_chars": pa.array(prefixes, pa.int64()),
                "middle_chars": pa.array(middles, pa.int64()),
                "text": pa.array(outputs, pa.binary()).cast(pa.string())})


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and the new text of
    every row of ``docs``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` (unchanged, without character counts): a tenth of the texts, empty
    and null ones, and those that hold one of the marks already.  Cuts and forms
    depend on the seed and doc_id alone, so repeated rows have the same result;
    a null doc_id is drawn for like any other.  Other columns are ignored.
    """
    return with_text(docs, "doc_id", "text").mapInArrow(
        functools.partial(_rearrange, seed=seed),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def restored_text(text: str = "text", form: str = "form"):
    """The original text, as a column, from a new one and its form."""
    parts = F.split(text, "<[PSM]>")
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(text)))
