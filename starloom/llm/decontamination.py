"""Find passages of benchmark items in training documents.

Each task indexes its own shard of the documents and looks up every window of
the benchmark in it, so no documents are shuffled.  Only runs of benchmark words that are
long enough to hold a window enter the index; nothing else can match.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starloom.llm.phrase_index import PhraseIndex
from starloom.llm.tables import stored
from starloom.llm.text_arrays import LETTER_WORDS, hash_windows, hash_words, text_slices, with_text

WINDOW = 10
#: Words of a shard's index; a task with more builds several.
SHARD_WORDS = 1 << 19
#: Benchmark words sent to every task at once; a larger benchmark takes several passes.
PASS_WORDS = 2_000_000
_SCHEMA = (
    "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
)


class Phrases(NamedTuple):
    """Distinct windows of the benchmark as rows of word numbers (from 1), the
    hash of each word in order, and pairs of window and item."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray
    owners: np.ndarray
    items: np.ndarray


def benchmark_phrases(items: list[tuple[str, str]], size: int = WINDOW) -> Phrases:
    """Windows of ``size`` words of (id, text) items; an item with fewer words,
    but not none, is one window."""
    texts = pa.array([text for _, text in items], pa.string())
    names = np.array([name for name, _ in items], object)
    rows, owners, hashes = [np.zeros((0, size), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, _, data, offsets in text_slices(texts):
        words = hash_words(data, offsets, LETTER_WORDS)
        found = hash_windows(words, size)
        places = found.first_words[:, None] + np.arange(size)
        inside = places < words.bounds[found.texts + 1][:, None]
        rows.append(np.where(inside, np.append(words.hashes, np.uint64(0))[np.minimum(places, len(words.hashes))], 0))
        owners.append(found.texts + first)
        hashes.append(found.hashes)
    table, owner, hashed = np.vstack(rows), np.concatenate(owners), np.concatenate(hashes)
    _, firsts, windows = np.unique(hashed, return_index=True, return_inverse=True)
    table = table[firsts]
    lengths = (table != 0).sum(axis=1)
    vocabulary = np.unique(table[table != 0])
    numbers = np.where(table != 0, np.searchsorted(vocabulary, table) + 1, 0)
    return Phrases(vocabulary, numbers, lengths, windows, owner, names)


class _Shard:
    """Runs of benchmark words of some documents, waiting for their index."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.doc_ids: list[int | None] = []
        self.n_words: list[np.ndarray] = []
        self.runs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, doc_ids: list, data: np.ndarray, offsets: np.ndarray) -> None:
        words = hash_words(data, offsets, LETTER_WORDS)
        counts = np.diff(words.bounds)
        vocabulary = self.phrases.vocabulary
        if len(vocabulary) and len(words.hashes):
            places = np.searchsorted(vocabulary, words.hashes)
            places[places == len(vocabulary)] = 0
            known = vocabulary[places] == words.hashes
            begins = known.copy()
            begins[1:] &= ~known[:-1]
            texts = words.bounds[:-1][counts > 0]
            begins[texts] = known[texts]
            runs = np.cumsum(begins) - 1
            lengths = np.bincount(runs[known], minlength=int(begins.sum()))
            kept = np.flatnonzero(known)
            kept = kept[lengths[runs[kept]] >= self.phrases.lengths.min()]
            if len(kept):
                gaps = np.concatenate([[0], np.cumsum(begins[kept[1:]])])
                symbols, owners, numbers = np.zeros((3, len(kept) + int(gaps[-1]) + 1), np.int64)
                at = np.arange(len(kept)) + gaps
                symbols[at] = places[kept] + 1
                text = np.searchsorted(words.bounds, kept, "right") - 1
                owners[at], numbers[at] = text + len(self.doc_ids), kept - words.bounds[text]
                self.runs.append((symbols, owners, numbers))
                self.size += len(symbols)
        self.doc_ids += doc_ids
        self.n_words.append(counts)

    def results(self) -> pa.RecordBatch:
        docs, phrases = len(self.doc_ids), self.phrases
        n_hit, spans, items = np.zeros(docs, np.int64), np.zeros((0, 3), np.int64), np.zeros((0, 2), np.int64)
        if self.runs:
            symbols, owners, numbers = (np.concatenate(part) for part in zip(*self.runs))
            found, positions = PhraseIndex(symbols).search(phrases.words, phrases.lengths)
            edges = np.zeros(len(symbols) + 1, np.int64)
            np.add.at(edges, positions, 1)
            np.add.at(edges, positions + phrases.lengths[found], -1)
            hit = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
            starts, ends = (np.flatnonzero(edge) for edge in (hit[1:] & ~hit[:-1], hit[:-1] & ~hit[1:]))
            spans = np.column_stack([owners[starts], numbers[starts], numbers[ends - 1] + 1])
            n_hit = np.bincount(owners[hit[1:-1]], minlength=docs)
            items = self._items(owners[positions], found)
        names = phrases.items[items[:, 1]] if len(items) else np.zeros(0, object)
        pairs = sorted(set(zip(items[:, 0].tolist(), names.tolist())))
        item_ends = np.searchsorted([doc for doc, _ in pairs], np.arange(docs + 1)) if pairs else np.zeros(docs + 1)
        span_ends = np.searchsorted(spans[:, 0], np.arange(docs + 1))
        span_rows = pa.StructArray.from_arrays([pa.array(spans[:, 1]), pa.array(spans[:, 2])], ["start", "end"])
        return pa.record_batch({
            "doc_id": pa.array(self.doc_ids, pa.int64()), "n_words": pa.array(np.concatenate(self.n_words), pa.int64()),
            "n_hit": pa.array(n_hit, pa.int64()),
            "items": pa.ListArray.from_arrays(
                pa.array(item_ends, pa.int32()), pa.array([name for _, name in pairs], pa.string())),
            "spans": pa.ListArray.from_arrays(pa.array(span_ends, pa.int32()), span_rows)})

    def _items(self, owners: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Distinct pairs of document and item, by the items of each window."""
        hits = np.unique(np.column_stack([owners, found]), axis=0)
        by_window = np.argsort(self.phrases.windows, kind="stable")
        windows = self.phrases.windows[by_window]
        low, high = (np.searchsorted(windows, hits[:, 1], side) for side in ("left", "right"))
        counts = high - low
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return np.unique(np.column_stack([
            np.repeat(hits[:, 0], counts), self.phrases.owners[by_window[places]]]), axis=0)


def _scan(batches: Iterator[pa.RecordBatch], phrases) -> Iterator[pa.RecordBatch]:
    shard = _Shard(phrases.value)
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        for start, end, data, offsets in text_slices(batch["text"]):
            shard.add(doc_ids[start:end], data, offsets)
            if shard.size >= SHARD_WORDS or len(shard.doc_ids) >= SHARD_WORDS:
                yield shard.results()
                shard = _Shard(phrases.value)
    if shard.doc_ids:
        yield shard.results()


def _passes(benchmark: DataFrame, pass_words: int) -> Iterator[Phrases]:
    items, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text")
    for name, text in rows.toLocalIterator():
        items.append((name, text))
        size += len((text or "").split())
        if size >= pass_words:
            yield benchmark_phrases(items)
            items, size = [], 0
    yield benchmark_phrases(items)


def _merge(passes: DataFrame) -> DataFrame:
    """One row per document from the rows that several passes gave it."""
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    grouped = passes.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    joined = F.aggregate(
        "spans", F.expr("cast(array() as array<struct<start: long, end: long>>)"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                F.greatest(F.try_element_at(done, F.lit(-1))["end"], span["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(span))))
    merged = grouped.withColumn("spans", joined)
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return merged.select("doc_id", "n_words", hits.alias("n_hit"), "items", "spans")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, pass_words: int = PASS_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a passage of the
    benchmark), the ids of the items found, and spans of word numbers to remove.

    Texts are compared as words of ASCII letters, digits and other characters
    beyond ASCII, ignoring the case of A-Z.  A null text has no words; items
    without words are never found; an item without id is called ``null``; equal
    items are all listed.  Repeated rows and rows without doc_id each have a result.
    An empty benchmark leaves every document clean.
    """
    context = docs.sparkSession.sparkContext
    passes = [context.broadcast(phrases) for phrases in _passes(benchmark, pass_words)]

    def scan(texts: DataFrame, phrases) -> DataFrame:
        return with_text(texts, "doc_id", "text").mapInArrow(functools.partial(_scan, phrases=phrases), _SCHEMA)

    if len(passes) == 1:
        return scan(docs, passes[0])
    # A document's rows from several passes are merged by its place, as doc_ids may repeat.
    placed = stored(docs.select(F.monotonically_increasing_id().alias("place"), "doc_id", "text"), "placed-documents")
    texts = placed.select(F.col("place").alias("doc_id"), "text")
    merged = _merge(functools.reduce(DataFrame.unionByName, (scan(texts, phrases) for phrases in passes)))
    return placed.select("place", "doc_id").join(merged.withColumnRenamed("doc_id", "place"), "place").drop("place")
