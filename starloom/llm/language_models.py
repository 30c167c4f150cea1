"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over character 4-grams.
Counts come from all labelled texts, and models keep all n-grams.  Spark tables
hold them and give the cost of every n-gram that the texts in question have.
Tasks receive these costs in parts of a fixed size, of which there are more in
larger corpora, and add them up.  A text goes to the language under which its
characters cost the fewest bits on average.  Characters are UTF-16 units.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from starloom.config import materialize
from starloom.llm.text_arrays import with_text

ORDER = 4
#: Size of the n-gram costs that a task holds at a time.
PART_BYTES = 1 << 26
_SLICE_CHARS = 1 << 19
_SPACE = 32
_LETTERS = np.array([chr(unit).isalpha() or 0xD800 <= unit < 0xE000 for unit in range(1 << 16)])


def letter_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character 4-grams of lower-cased texts, packed into 64 bits, and where
    each text's begin.  Runs of anything but letters count as one space."""
    padding = np.full(ORDER - 1, _SPACE, np.uint16)
    units = [u for text in texts for u in (padding, np.frombuffer(text.lower().encode("utf-16-le", "surrogatepass"), "<u2"))]
    bounds = np.cumsum([0, *(len(a) + len(b) for a, b in zip(units[::2], units[1::2]))])
    joined = np.concatenate([*units, padding[:0]])
    letters = _LETTERS[joined]
    joined = np.where(letters, joined, _SPACE).astype(np.uint64)
    starts = np.zeros(len(joined), bool)
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    for k in range(ORDER - 1):
        places = bounds[:-1] + k
        kept[places], starts[places] = True, True
    joined, starts = joined[kept], starts[kept]
    codes = joined.copy()
    for k in range(1, ORDER):
        codes[k:] |= joined[:-k] << np.uint64(16 * k)
    ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
    own = np.concatenate([[0], np.cumsum(~starts)])[ends]
    return codes[~starts], own


def _text_groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _SLICE_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _merge(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    firsts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, int)
    return codes[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, (codes, counts) in known.items():
            yield pa.record_batch({
                "lang": pa.array([lang] * len(codes), pa.string()), "ngram": codes.view(np.int64), "count": counts})

    for batch in batches:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts.setdefault(lang, []).append(text or "")
        for lang, own in texts.items():
            for group in _text_groups(own):
                found = np.unique(letter_ngrams(group)[0], return_counts=True)
                if lang in known:
                    found = _merge(*(np.concatenate(pair) for pair in zip(known[lang], found)))
                known[lang] = found
        if sum(len(codes) for codes, _ in known.values()) > 2_000_000:
            yield from rows()
            known.clear()
    yield from rows()


def count_ngrams(texts: DataFrame) -> DataFrame:
    """lang, ngram and count of all n-grams of each language's texts."""
    return (
        with_text(texts, "lang", "text").mapInArrow(_count_ngrams, "lang string, ngram long, count long")
        .groupBy("lang", "ngram").agg(F.sum("count").alias("count")))


def _suffix(order: int) -> Column:
    return F.col("ngram").bitwiseAND(F.lit((1 << 16 * order) - 1))


def _with_shares(ngrams: DataFrame, lower: DataFrame | None) -> DataFrame:
    """Add ``share``, the probability of each n-gram's last character after the
    ones before: counts are discounted, and what that leaves goes to the share
    of the suffix in ``lower``."""
    once, twice = F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    discounts = ngrams.groupBy("language").agg(
        F.least(F.greatest(once / F.greatest(once + 2 * twice, F.lit(1)), F.lit(0.1)), F.lit(0.9)).alias("discount"))
    context = Window.partitionBy("language", F.shiftrightunsigned("ngram", 16))
    rows = ngrams.withColumns({
        "total": F.sum("count").over(context), "kinds": F.count_if(F.col("count") > 0).over(context),
    }).join(F.broadcast(discounts), "language")
    if lower is None:
        rows = rows.withColumn("rest", F.lit(1 / (1 << 16)))
    else:
        rows = rows.join(lower.select("language", F.col("ngram").alias("suffix"), F.col("share").alias("rest")), ["language", "suffix"])
    seen = F.when(F.col("count") > 0, (F.col("count") - F.col("discount")) / F.col("total")).otherwise(0.0)
    left = F.when(F.col("total") > 0, F.col("discount") * F.col("kinds") / F.col("total")).otherwise(1.0)
    return rows.select("language", "ngram", (seen + left * F.col("rest")).alias("share"))


def ngram_costs(counts: DataFrame, languages: list[str]) -> DataFrame:
    """ngram and bits, its cost under each language, for every n-gram that
    ``counts`` has with a null lang."""
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    every = F.explode(F.sequence(F.lit(0), F.lit(len(languages) - 1)))
    level = (
        counts.where("lang IS NOT NULL").select(place.alias("language"), "ngram", "count")
        .union(counts.where("lang IS NULL").select(every.alias("language"), "ngram", F.lit(0).cast("long").alias("count")))
        .groupBy("language", "ngram").agg(F.sum("count").alias("count")))
    levels = []
    for order in range(ORDER - 1, -1, -1):
        level = materialize(level.withColumn("suffix", _suffix(order)))
        levels.append(level)
        # Shorter n-grams count the different characters before them.
        level = level.groupBy("language", F.col("suffix").alias("ngram")).agg(F.count_if(F.col("count") > 0).alias("count"))
    shares = None
    for level in reversed(levels):
        shares = _with_shares(level, shares)
    costs = F.array_sort(F.collect_list(F.struct("language", (-F.log2("share")).cast("float").alias("bits"))))
    return shares.groupBy("ngram").agg(costs["bits"].alias("bits")).where(F.size("bits") == len(languages))


def _add_bits(batches: Iterator[pa.RecordBatch], part) -> Iterator[pa.RecordBatch]:
    known, bits = part.value
    for batch in batches:
        texts = [text or "" for text in batch["text"].to_pylist()]
        sums, chars = [np.zeros((0, bits.shape[1]))], [np.zeros(0, np.int64)]
        for group in _text_groups(texts):
            codes, bounds = letter_ngrams(group)
            places = np.searchsorted(known, codes)
            places[known[places] != codes] = len(known) - 1
            costs = np.zeros((len(codes) + 1, bits.shape[1]))
            np.cumsum(bits[places], axis=0, out=costs[1:], dtype=np.float64)
            sums.append(np.diff(costs[bounds], axis=0))
            chars.append(np.diff(bounds))
        table = np.concatenate(sums)
        ends = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
            "letters": pa.array([any(map(str.isalpha, text)) for text in texts], pa.bool_()),
            "chars": pa.array(np.concatenate(chars), pa.int64()), "bits": pa.ListArray.from_arrays(ends, table.ravel())})


def _text_bits(docs: DataFrame, costs: DataFrame, languages: int, part_bytes: int) -> DataFrame:
    """Per row of ``docs``: doc_id, letters (whether it has any) and costs, the
    average bits per character under each language.

    Each pass over the texts adds the costs of one part of the n-grams."""
    parts = max(1, -(-costs.count() * (8 + 4 * languages) // part_bytes))
    texts = with_text(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), "doc_id", "text", "text_hash")
    passes = []
    for part in range(parts):
        rows = costs.where(F.pmod(F.xxhash64("ngram"), F.lit(parts)) == part).toArrow()
        codes = rows["ngram"].to_numpy().view(np.uint64)
        bits = rows["bits"].combine_chunks().flatten().to_numpy().reshape(-1, languages)
        order = np.argsort(codes)
        # The last row, which no letters have, stands for the n-grams of other parts.
        known = np.append(codes[order], np.uint64(2**64 - 1)), np.vstack([bits[order], np.zeros((1, languages), np.float32)])
        shared = docs.sparkSession.sparkContext.broadcast(known)
        passes.append(materialize(texts.mapInArrow(
            functools.partial(_add_bits, part=shared),
            "doc_id long, text_hash long, letters boolean, chars long, bits array<double>")))
        shared.unpersist()
    # Repeated rows meet here; their sums and lengths grow alike.
    summed = functools.reduce(DataFrame.union, passes).groupBy("doc_id", "text_hash", "letters", "chars").agg(
        (F.count(F.lit(1)) / parts).cast("int").alias("copies"),
        F.array(*(F.sum(F.col("bits")[place]) for place in range(languages))).alias("sums"))
    length = F.greatest("chars", F.lit(1)) * F.col("copies")
    return summed.select(
        "doc_id", "letters", F.transform("sums", lambda total: total / length).alias("costs"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def identify_languages(
    docs: DataFrame, labelled: DataFrame, rejected_share: float = 0.001, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score (0 to 1), bits per
    character, and rejected.

    Models learn from the text and lang of ``labelled``; rows with a null lang
    teach nothing.  lang_pred is null for texts without a letter, and for all
    texts if nothing was learned.  A text is rejected, as in none of the known
    languages, if it costs more bits than all but ``rejected_share`` of the
    texts labelled with a language do.  Ties go to the first language by name.
    Tasks hold about ``part_bytes`` of n-gram costs at a time.
    """
    taught = labelled.where("lang IS NOT NULL")
    asked = docs.select(F.lit(None).cast("string").alias("lang"), "text")
    counts = materialize(count_ngrams(taught.select("lang", "text").union(asked)))
    languages = sorted(row["lang"] for row in counts.where("lang IS NOT NULL").select("lang").distinct().collect())
    if not languages:
        return docs.select(
            "doc_id", F.lit(None).cast("string").alias("lang_pred"), F.lit(None).cast("double").alias("bits"),
            F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    costs = materialize(ngram_costs(counts, languages))
    lowest = F.array_min("costs")
    # Odds of the languages over a stretch of 20 characters.
    odds = F.aggregate("costs", F.lit(0.0), lambda total, cost: total + F.pow(F.lit(2.0), (lowest - cost) * 20))
    best = F.element_at(F.array(*map(F.lit, languages)), F.array_position("costs", lowest).cast("int"))
    found = materialize(_text_bits(docs, costs, len(languages), part_bytes).select(
        "doc_id", F.when(F.col("letters"), best).alias("lang_pred"), F.when(F.col("letters"), lowest).alias("bits"),
        F.when(F.col("letters"), 1 / odds).otherwise(0.0).alias("score")))
    limit = found.join(taught.select("doc_id"), "doc_id", "left_semi").agg(
        F.percentile_approx("bits", 1 - rejected_share, 10_000)).first()[0]
    return found.withColumn("rejected", F.coalesce(F.col("bits") > F.lit(limit), F.lit(True)))
