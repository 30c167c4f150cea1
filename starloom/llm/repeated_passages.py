"""Passages that several documents share, by sparse suffixes.

Only suffixes at minimiser positions are kept: in every stretch of words the
one whose first words hash lowest.  Equal passages choose equal positions, so
each shared passage has a kept suffix in all its documents, and sorting brings
these together.  Matches are then extended left and right to all stretches of
the full length around them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from starloom.llm.tables import keep_neighbours, stored
from starloom.llm.text_arrays import hash_windows, hash_words, text_slices, with_text

#: Words of the shortest passage that counts.
PASSAGE_WORDS = 50
#: First words of a suffix by which it is chosen and sorted.
SUFFIX_WORDS = 25
_CHOICES = PASSAGE_WORDS - SUFFIX_WORDS + 1


def minimisers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the first words, text and word number of the suffixes to keep."""
    words = hash_words(data, offsets)
    windows = hash_windows(words, SUFFIX_WORDS)
    numbers = windows.first_words - words.bounds[windows.texts]
    if len(numbers) < _CHOICES:
        return windows.hashes[:0], numbers[:0], numbers[:0]
    # The place in the low bits breaks ties and tells where the minimum is.
    bits = np.uint64(max(len(numbers), 1)).item().bit_length()
    low = np.uint64((1 << bits) - 1)
    least = (windows.hashes & ~low) | np.arange(len(numbers), dtype=np.uint64)
    span = 1
    while span < _CHOICES:
        step = min(span, _CHOICES - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    inside = windows.texts[: len(least)] == windows.texts[_CHOICES - 1 :]
    chosen = np.unique((least[inside] & low).astype(np.int64))
    return windows.hashes[chosen], windows.texts[chosen], numbers[chosen]


def _choose_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for start, _, data, offsets in text_slices(batch["text"]):
            hashes, texts, numbers = minimisers(data, offsets)
            yield pa.record_batch({
                "suffix": hashes.view(np.int64), "doc_id": pa.array(doc_ids[texts + start], pa.int64()), "word": numbers})


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches of the full length that contain a matched suffix's first words."""
    for batch in batches:
        doc_ids, matches = batch["doc_id"].to_numpy(), batch["words"]
        for start, end, data, offsets in text_slices(batch["text"]):
            words = hash_words(data, offsets)
            windows = hash_windows(words, PASSAGE_WORDS)
            own = matches.slice(start, end - start)
            texts = np.repeat(np.arange(end - start), own.value_lengths().to_numpy())
            places = words.bounds[texts] + own.flatten().to_numpy()
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edges, np.maximum(places - _CHOICES + 1, words.bounds[texts]), 1)
            np.add.at(edges, places + 1, -1)
            near = np.cumsum(edges)[windows.first_words] > 0
            near &= windows.first_words + PASSAGE_WORDS <= words.bounds[windows.texts + 1]
            texts = windows.texts[near]
            yield pa.record_batch({
                "passage": windows.hashes[near].view(np.int64), "doc_id": pa.array(doc_ids[texts + start], pa.int64()),
                "word": windows.first_words[near] - words.bounds[texts]})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every stretch of at least 50 words that occurs elsewhere too, in another
    document or in the same one: doc_id, start and end (word numbers), first_doc_ids (smallest
    doc_id of each passage in it), and repeat, false where the stretch is the first occurrence of all it holds.

    Words are separated by ASCII white space and compared ignoring the case of
    A-Z.  Overlapping passages form one stretch.  Null, empty and short texts
    have none.  doc_id must be unique and not null; other columns are ignored.
    """
    suffixes = stored(with_text(docs, "doc_id", "text").mapInArrow(
        _choose_suffixes, "suffix long, doc_id long, word long"), "suffixes")
    matched = keep_neighbours(suffixes, "suffix", order=("doc_id", "word"))
    by_document = matched.groupBy("doc_id").agg(F.collect_list("word").alias("words"))
    near = stored(docs.select("doc_id", "text").join(by_document, "doc_id").mapInArrow(
        _extend, "passage long, doc_id long, word long"), "passages")
    place = F.struct("doc_id", "word")
    shared = near.groupBy("passage").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1")
    found = near.join(shared.select("passage", "first"), "passage")
    by_place = Window.partitionBy("doc_id").orderBy("word")
    gap = F.col("word") > F.lag("word", 1, -PASSAGE_WORDS - 1).over(by_place) + PASSAGE_WORDS
    stretches = found.withColumn("gap", gap.cast("int")).withColumn("stretch", F.sum("gap").over(by_place))
    return stretches.groupBy("doc_id", "stretch").agg(
        F.min("word").alias("start"), (F.max("word") + PASSAGE_WORDS).alias("end"),
        F.array_sort(F.collect_set("first.doc_id")).alias("first_doc_ids"),
        F.max(F.col("first") != place).alias("repeat"),
    ).drop("stretch")
