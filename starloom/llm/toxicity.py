"""Toxicity of whole texts, judged by how their words are spelled.

Two words are alike when they share three-letter subsequences in which letters
may be left out or put in between; wider ones count less.  A support vector
machine with this kernel learns from the words of labelled documents, in the
space that a few hundred landmark words span.  Its decision is linear in the
subsequences, so scoring needs only one table of their weights, and no word is
ever compared with another.

Few words of a toxic document are insults.  So each word counts as evidence, by
how much more often words with its decision stand in toxic than in harmless
documents, and a document's score follows from the sum over its words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starloom.llm.quality_model import isotonic
from starloom.llm.tables import stored
from starloom.llm.text_arrays import text_slices, with_text

#: Words that span the machine's space, half of them the most telling ones.
LANDMARKS = 192
#: Labelled documents to learn from, at most: a sample by the hash of doc_id.
#: This many ids and labels are small enough to send to all executors.
TRAINING_TEXTS = 20_000
#: Words that the machine learns from, at most: the commonest and a sample of
#: the others.  Longer words than the second number are not learned from.
TRAINING_WORDS, TRAINING_LETTERS = 50_000, 40
RIDGE = 1e-5
#: Decisions between -LIMIT and LIMIT are told apart in this many levels.
LIMIT, LEVELS = 1.5, 600
#: A word is an insult if its decision is this many times as frequent in toxic
#: documents; it counts as at most the second number.
INSULT, STRONGEST = 5.0, 150.0
#: Steps between the letters of a subsequence, and how much an added step weighs.
STEPS = [(first, second) for first in (1, 2, 3) for second in (1, 2, 3) if first + second <= 4]
DECAY = 0.6

BORDER = 0
_ALPHABET = np.frombuffer(b"_abcdefghijklmnopqrstuvwxyz12345", np.uint8)


def _letters_of_bytes() -> np.ndarray:
    """1 to 26 for A-Z and a-z, 27 to 31 for letters beyond ASCII (by their last
    bytes), 0 for what is skipped."""
    letters = np.zeros(256, np.uint8)
    letters[65:91] = letters[97:123] = np.arange(1, 27)
    letters[128:192] = 27 + np.arange(64) % 5
    return letters


_LETTERS = _letters_of_bytes()
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Spelling(NamedTuple):
    """Letters of all words of a slice with a border before each and after the
    last; ``borders`` are their places, ``texts`` the text of each word."""

    letters: np.ndarray
    borders: np.ndarray
    texts: np.ndarray


def spell(data: np.ndarray, offsets: np.ndarray) -> Spelling:
    """Words are runs of letters between white space: digits and marks inside
    are skipped, and single letters in a row, as in ``s p a c e d``, are one word."""
    places = np.flatnonzero(_LETTERS[data])
    texts = np.searchsorted(offsets, places, "right") - 1
    gaps = np.cumsum(_SPACES[data])[places] + texts
    starts = np.flatnonzero(np.append(True, gaps[1:] != gaps[:-1])) if len(places) else np.zeros(0, np.int64)
    single = np.diff(np.append(starts, len(places))) == 1
    owners = texts[starts]
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (owners[1:] == owners[:-1])
    starts, owners = starts[~joined], owners[~joined]
    borders = np.append(starts, len(places)) + np.arange(len(starts) + 1)
    letters = np.zeros(len(places) + len(borders), np.int32)
    inside = np.ones(len(letters), bool)
    inside[borders] = False
    letters[inside] = _LETTERS[data[places]]
    return Spelling(letters, borders, owners)


def _subsequences(spelling: Spelling) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of steps: where subsequences within a word begin (a mask),
    their codes, and their weight.  Borders may begin or end one."""
    letters, borders, _ = spelling
    room = np.repeat(borders[1:], np.diff(borders)) - np.arange(borders[-1])
    for first, second in STEPS:
        count = len(letters) - first - second
        if count > 0:
            codes = (letters[:count] << 10) | (letters[first : count + first] << 5) | letters[first + second :]
            yield room[:count] >= first + second, codes, DECAY ** (first + second - 2)


def _lengths(spelling: Spelling) -> np.ndarray:
    """Length of each word's vector, taking its subsequences as all different."""
    sizes = np.diff(spelling.borders)
    squares = sum(np.maximum(sizes + 1 - sum(steps), 0) * DECAY ** (2 * (sum(steps) - 2)) for steps in STEPS)
    return np.sqrt(np.maximum(squares, 1))


def _spell_words(words: list[str]) -> Spelling:
    """Words as ``_training_words`` writes them."""
    letters = np.searchsorted(np.sort(_ALPHABET), np.frombuffer(f"_{'_'.join(words)}_".encode(), np.uint8))
    letters = np.argsort(_ALPHABET, kind="stable")[letters].astype(np.int32)
    return Spelling(letters, np.flatnonzero(letters == BORDER), np.arange(len(words)))


def _project(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Sum the rows of ``weights`` that a word's subsequences name, for each word."""
    spelling = _spell_words(words)
    owners = np.repeat(np.arange(len(words)), np.diff(spelling.borders))
    found = [(owners[np.flatnonzero(kept)], codes[kept], np.full(kept.sum(), weight, np.float32))
             for kept, codes, weight in _subsequences(spelling)]
    rows, codes, values = (np.concatenate(parts) for parts in zip(*found))
    order = np.argsort(rows, kind="stable")
    rows, codes, values = rows[order], codes[order], values[order]
    sums = np.zeros((len(words), weights.shape[1]), np.float32)
    edges = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    sums[rows[edges]] = np.add.reduceat(weights[codes] * values[:, None], edges)
    return sums / _lengths(spelling)[:, None].astype(np.float32)


def _landmark_space(landmarks: list[str]) -> np.ndarray:
    """Weights of subsequences that map a word into the landmarks' space."""
    vectors = np.zeros((len(_ALPHABET) ** 3, len(landmarks)), np.float32)
    spelling = _spell_words(landmarks)
    owners, lengths = np.repeat(np.arange(len(landmarks)), np.diff(spelling.borders)), _lengths(spelling)
    for kept, codes, weight in _subsequences(spelling):
        rows = owners[np.flatnonzero(kept)]
        np.add.at(vectors, (codes[kept], rows), weight / lengths[rows])
    values, directions = np.linalg.eigh(vectors.T @ vectors)
    return vectors @ (directions / np.sqrt(np.maximum(values, 1e-2))).astype(np.float32)


def _support_vector_machine(points: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Smallest weighted sum of squared hinge losses, by Newton's method."""
    solution, ridge = np.zeros(points.shape[1]), np.full(points.shape[1], RIDGE)
    for _ in range(20):
        missing = 1 - labels * (points @ solution)
        near = missing > 0
        close = points[near]
        scaled = close * weights[near, None].astype(np.float32)
        slope = ridge * solution - scaled.T @ (labels[near] * missing[near]).astype(np.float32)
        step = np.linalg.solve(np.diag(ridge) + scaled.T @ close, slope)
        solution -= step
        if np.abs(step).max() < 1e-4:
            break
    return solution


class ToxicityModel(NamedTuple):
    """Weights of subsequences, the decision without any, the evidence of each
    level of decisions, and the logarithm of toxic to harmless documents."""

    weights: np.ndarray
    start: float
    evidence: np.ndarray
    prior: float

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score and number of insults per text of a slice."""
        spelling = spell(data, offsets)
        sums = np.zeros(len(spelling.letters), np.float32)
        for kept, codes, weight in _subsequences(spelling):
            sums[: len(codes)] += self.weights[codes] * (kept * np.float32(weight))
        texts, words = len(offsets) - 1, len(spelling.texts)
        decisions = np.add.reduceat(sums, spelling.borders[:-1]) / _lengths(spelling) if words else np.zeros(0)
        found = self.evidence[_levels(decisions + self.start)]
        odds = self.prior + np.bincount(spelling.texts, found, texts)
        insults = np.bincount(spelling.texts[found > 1], minlength=texts)
        return np.column_stack([1 / (1 + np.exp(-np.clip(odds, -50, 50))), insults])


def _levels(decisions: np.ndarray) -> np.ndarray:
    return np.clip((decisions / LIMIT + 1) * LEVELS / 2, 0, LEVELS - 1).astype(np.int64)


def _evidence(decisions: np.ndarray, toxic: np.ndarray, harmless: np.ndarray) -> np.ndarray:
    """How much more of the toxic than of the harmless documents' words stand on
    each level, as a logarithm that never falls with the decision.

    All words but insults count alike: languages and subjects differ in their
    ordinary words, and many small differences would add up.
    """
    levels = _levels(decisions)
    bad = np.bincount(levels, toxic, LEVELS) / toxic.sum()
    good = np.bincount(levels, harmless, LEVELS) / harmless.sum()
    shares = np.clip(isotonic(bad + good, bad), 0, STRONGEST / (1 + STRONGEST))
    ratios = shares / (1 - shares)
    ordinary = ratios < INSULT
    return np.log(np.where(ordinary, bad[ordinary].sum() / good[ordinary].sum(), ratios))


def fit(words: pd.DataFrame, landmarks: list[str], prior: float) -> ToxicityModel | None:
    """Learn from words with the numbers of toxic and harmless documents that
    hold them: ``toxic`` and ``harmless`` teach the machine, ``later_toxic`` and
    ``later_harmless`` its decisions' evidence.  ``stands_for`` weighs the word.
    None if any of the four is zero throughout."""
    counts = [words[name].to_numpy(float) * words["stands_for"].to_numpy(float)
              for name in ("toxic", "harmless", "later_toxic", "later_harmless")]
    if not all(count.any() for count in counts):
        return None
    space, spelled = _landmark_space(landmarks), words["word"].tolist()
    points = np.vstack([_project(spelled[start : start + 4000], space) for start in range(0, len(words), 4000)])
    points = np.column_stack([points, np.ones(len(points), np.float32)])
    rows = [np.flatnonzero(count) for count in counts[:2]]
    solution = _support_vector_machine(
        points[np.concatenate(rows)], np.repeat([1.0, -1.0], [len(part) for part in rows]),
        np.concatenate([count[part] / count.sum() for count, part in zip(counts, rows)]))
    return ToxicityModel(
        (space @ solution[:-1]).astype(np.float32), solution[-1], _evidence(points @ solution, *counts[2:]), prior)


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words with the name of its count."""
    for batch in batches:
        counts = batch["count"].to_pylist()
        for row, _, data, offsets in text_slices(batch["text"]):
            spelling = spell(data, offsets)
            written = _ALPHABET[spelling.letters].tobytes().decode()
            words = written[1:-1].split("_") if len(spelling.texts) else []
            pairs = {(text, word) for text, word in zip(spelling.texts.tolist(), words) if len(word) <= TRAINING_LETTERS}
            yield pa.record_batch({
                "word": pa.array([word for _, word in pairs], pa.string()),
                "count": pa.array([counts[row + text] for text, _ in pairs], pa.string())})


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, label 0 or 1) names.

    A bounded sample of these texts and of their words teaches the model.  None if either label is missing or no labelled text has a word.
    """
    known = stored(
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS), "toxicity-labels")
    # A third of the documents shows how often decisions are right.
    kind = F.concat(F.when(F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0, "later_").otherwise(""),
                    F.when(F.col("label") == 1, "toxic").otherwise("harmless"))
    taught = with_text(docs, "doc_id", "text").join(
        F.broadcast(known.withColumn("count", kind)), "doc_id").select("text", "count")
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    expected = F.col("documents") * sizes[1] / (sizes[0] + sizes[1])
    counted = stored(
        taught.mapInArrow(_training_words, "word string, count string").groupBy("word").agg(
            F.count("*").alias("documents"),
            *(F.count_if(F.col("count") == name).alias(name) for name in ("toxic", "harmless", "later_toxic", "later_harmless")))
        .withColumn("telling", (F.col("toxic") + F.col("later_toxic") - expected) / F.sqrt(expected + 1)), "spelled-words")
    telling = [row["word"] for row in counted.orderBy(F.desc("telling"), "word").limit(LANDMARKS // 2).collect()]
    common = [row["word"] for row in counted.orderBy(F.desc("documents"), "word").limit(LANDMARKS).collect()]
    # Priority sampling: a word's chance grows with its documents, and each
    # word that is rarer than the limit stands for others like it.
    chance = (F.shiftrightunsigned(F.xxhash64("word"), 11) + 1) / 2.0**53
    sample = counted.withColumn("priority", F.col("documents") / chance).orderBy(
        F.desc("priority"), "word").limit(TRAINING_WORDS + 1).drop("telling").toPandas()
    limit = sample["priority"].iloc[-1] if len(sample) > TRAINING_WORDS else 0.0
    sample = sample[:TRAINING_WORDS]
    sample["stands_for"] = np.maximum(1.0, limit / sample["documents"])
    landmarks = list(dict.fromkeys([*telling, *common]))[:LANDMARKS]
    return fit(sample, landmarks, float(np.log(sizes[1] / sizes[0])))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.judge(data, offsets) for _, _, data, offsets in text_slices(batch["text"])] if model else []
        table = np.vstack(found) if found else np.zeros((len(batch), 2))
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "score": table[:, 0], "insults": table[:, 1].astype(np.int64)})


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1) and the number of insults for every row of ``docs``.

    ``labels`` has doc_id and label; rows with a null in either teach nothing,
    and of repeated doc_ids the largest label counts.  Scores depend on the text
    alone: a null or empty text and one without letters score below the share of
    toxic labels.  Without labels of both kinds all scores are 0.  Repeated rows
    are scored alike; other columns are ignored.
    """
    model = learn_toxicity(docs, labels)
    return with_text(docs, "doc_id", "text").mapInArrow(
        functools.partial(_score, model=model), "doc_id long, score double, insults long")
