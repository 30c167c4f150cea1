"""A quality classifier on statistics of whole texts.

Random Fourier features turn ridge regression on the statistics into an
approximation of one with a Gaussian kernel.  Partitions sum their share of the
normal equations, whose size depends on the number of features only; isotonic
regression then turns raw scores into probabilities.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starloom.config import materialize
from starloom.llm.text_arrays import hash_words, text_slices, with_text

FEATURES = 192
RIDGE = 1e-4
#: Raw scores are calibrated in this many steps between -1 and 2.
STEPS = 3000


def _byte_classes() -> np.ndarray:
    """Upper case, digits, sentence marks, other symbols, spaces, line ends, non-ASCII."""
    classes = np.zeros((256, 7))
    for column, members in enumerate((
        range(65, 91), range(48, 58), b".,;:'\"-()", b"!#$%&*+/<=>?@[\\]^_`{|}~", b" \t", b"\n\r", range(128, 256),
    )):
        classes[list(members), column] = 1
    return classes


_CLASSES = _byte_classes()


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text of a slice: length, words, word length,
    share of distinct words and of the commonest word, entropy of the bytes,
    and shares of kinds of bytes."""
    texts, sizes = len(offsets) - 1, np.diff(offsets)
    owners = np.repeat(np.arange(texts) * 256, sizes)
    histogram = np.bincount(owners + data, minlength=texts * 256).reshape(texts, 256)
    shares = histogram / np.maximum(sizes, 1)[:, None]
    entropy = -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=1)
    words = hash_words(data, offsets)
    counts = np.diff(words.bounds)
    variety = np.zeros((texts, 2))
    for text in np.flatnonzero(counts):
        repeats = np.unique(words.hashes[words.bounds[text] : words.bounds[text + 1]], return_counts=True)[1]
        variety[text] = len(repeats) / counts[text], repeats.max() / counts[text]
    kinds = shares @ _CLASSES
    letters = sizes * (1 - kinds[:, 4] - kinds[:, 5])
    return np.column_stack([
        np.log1p(sizes), np.log1p(counts), np.log1p(letters / np.maximum(counts, 1)), variety, entropy, kinds])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(data, offsets) for _, _, data, offsets in text_slices(batch["text"])]
        if rows:
            table = np.vstack(rows)
            ends = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "stats": pa.ListArray.from_arrays(ends, table.ravel())})


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text; null counts as empty."""
    return with_text(docs, "doc_id", "text").mapInArrow(_measure, "doc_id long, stats array<double>")


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        inputs = len(self.mean)
        directions = random.normal(0, 1 / np.sqrt(inputs), (inputs, FEATURES))
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((stats - self.mean) / self.scale @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(stats))])

    def steps(self, stats: np.ndarray) -> np.ndarray:
        raw = self.features(stats) @ self.weights
        return np.clip((raw + 1) * STEPS / 3, 0, STEPS - 1).astype(np.int64)


def _stats_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch["stats"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _sum_batches(batches: Iterator[pa.RecordBatch], measure: Callable) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if len(batch):
            total = total + measure(_stats_of(batch), batch["label"].to_numpy().astype(float))
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"cell": pa.array(np.arange(len(total)), pa.int32()), "value": total})


def _summed(labelled: DataFrame, measure: Callable) -> np.ndarray:
    """Sum a fixed number of cells over all labelled rows; only sums reach the driver."""
    parts = labelled.select("stats", "label").mapInArrow(
        functools.partial(_sum_batches, measure=measure), "cell int, value double")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([row["value"] for row in sorted(cells, key=lambda row: row["cell"])])


def _moments(stats: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(stats)], stats.sum(axis=0), (stats**2).sum(axis=0)])


def _normal_equations(stats: np.ndarray, labels: np.ndarray, model: QualityModel) -> np.ndarray:
    features = model.features(stats)
    return np.concatenate([(features.T @ features).ravel(), features.T @ labels])


def _step_counts(stats: np.ndarray, labels: np.ndarray, model: QualityModel) -> np.ndarray:
    steps = model.steps(stats)
    return np.concatenate([np.bincount(steps, minlength=STEPS), np.bincount(steps, labels, STEPS)])


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Non-decreasing share of positives by step: neighbours that fall are
    pooled; between pools it rises in a straight line."""
    pools: list[list[float]] = []
    for step in np.flatnonzero(counts):
        pools.append([positives[step], counts[step], step, step])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            hits, rows, _, last = pools.pop()
            pools[-1][0] += hits
            pools[-1][1] += rows
            pools[-1][3] = last
    shares = np.repeat([hits / rows for hits, rows, _, _ in pools], 2)
    edges = [edge for _, _, first, last in pools for edge in (first, last)]
    return np.interp(np.arange(len(counts)), edges, shares)


def fit(labelled: DataFrame) -> QualityModel | None:
    """Fit on rows of doc_id, stats and label (0 or 1); every fourth document,
    by a hash of its id, serves calibration instead.  None without enough rows."""
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    sums = _summed(labelled.where(~calibrates), _moments)
    if not len(sums):
        return None
    mean, square = np.split(sums[1:] / sums[0], 2)
    model = QualityModel(mean, np.sqrt(np.maximum(square - mean**2, 1e-6)))
    sums = _summed(labelled.where(~calibrates), functools.partial(_normal_equations, model=model))
    size = FEATURES + 1
    gram, target = sums[:-size].reshape(size, size), sums[-size:]
    model = model._replace(weights=np.linalg.solve(gram + RIDGE * gram[-1, -1] * np.eye(size), target))
    counts = _summed(labelled.where(calibrates), functools.partial(_step_counts, model=model))
    if not len(counts):
        return None
    return model._replace(calibrated=isotonic(*np.split(counts, 2)))


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel | None, unfitted: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model.calibrated[model.steps(_stats_of(batch))] if model and len(batch) else np.full(len(batch), unfitted)
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})


def score_quality(docs: DataFrame, labels: DataFrame, unfitted: float = 0.0) -> DataFrame:
    """doc_id and score (0 to 1) for every row of ``docs``.

    ``labels`` has doc_id and label; rows with a null in either teach nothing,
    and of repeated doc_ids the largest label counts.  Scores depend on the text
    alone.  Null and empty texts are scored like any other; with too few
    labelled texts for a model every score is ``unfitted``; other columns are ignored.
    """
    stats = materialize(document_statistics(docs))
    known = labels.where("label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    model = fit(materialize(stats.join(known, "doc_id")))
    return stats.mapInArrow(functools.partial(_score, model=model, unfitted=unfitted), "doc_id long, score double")
