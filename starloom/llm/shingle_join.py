"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Two similar sets share a shingle among the rarest of each (their prefixes).
Documents with equal sets become one node, nodes with equal prefixes and sizes one
group; nodes are compared within groups and between groups that share a prefix
shingle.  Comparing goes in two rounds: the first checks each group's smallest
node against its other members and one neighbour of the group in the shingles'
lists, which connects most copies with few comparisons; the second checks all
that is left, pairs of nodes in different components.  There, small sketches of
the sets rule out most pairs before any is written.
"""

from __future__ import annotations

import functools
import operator
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starloom.llm.components import connected_components
from starloom.llm.tables import keep_neighbours, stored
from starloom.llm.text_arrays import hash_windows, hash_words, mix, text_slices, with_text

SHINGLE_WORDS = 5
#: Least similarity in percent.
SIMILARITY = 80
#: Counters of the shingle frequencies that every task receives.
COUNTERS = 1 << 20
#: Parts in which the counters are added up.
COUNTER_BLOCKS = 64
#: Longs of the sketch that bounds how much two sets can have in common.
SKETCH_LONGS = 8
#: Bits of the marks that tell tasks which texts may be compared.
MARKS = 1 << 23
SKETCH_FIELDS = [f"bits_{number}" for number in range(SKETCH_LONGS)]
PROFILE = (
    "doc_id long, n_shingles long, set_print binary, prefix_print binary, prefix array<long>, "
    f"sketch struct<{', '.join(f'{bits}: long' for bits in SKETCH_FIELDS)}>")


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, _, data, offsets in text_slices(column):
        windows = hash_windows(hash_words(data, offsets), SHINGLE_WORDS)
        bounds = np.searchsorted(windows.texts, np.arange(len(offsets)))
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield np.unique(windows.hashes[start:end])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_slices(batch["text"]):
            windows = hash_windows(hash_words(data, offsets), SHINGLE_WORDS)
            counts += np.bincount(_counter(windows.hashes), minlength=COUNTERS)
    yield _packed(dict(enumerate(np.split(counts, COUNTER_BLOCKS))))


def _packed(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({
        "block": pa.array(list(blocks), pa.int32()),
        "counts": pa.array([zlib.compress(counts.tobytes(), 1) for counts in blocks.values()], pa.binary())})


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), np.int64)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
            sums[block] = sums.get(block, 0) + _unpacked(counts)
    yield _packed(sums)


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many shingles of the whole corpus fall on each counter.

    Their number is fixed.  Any order of the shingles gives right results;
    these counts only put the frequent ones last.
    """
    schema = "block int, counts binary"
    blocks = with_text(docs, "text").mapInArrow(_count_shingles, schema).repartition("block").mapInArrow(_add_counts, schema)
    counts = np.zeros((COUNTER_BLOCKS, COUNTERS // COUNTER_BLOCKS), np.int64)
    for row in blocks.collect():
        counts[row["block"]] = _unpacked(row["counts"])
    return counts.ravel()


def prefix_length(size: int) -> int:
    """Shingles of a set that any set similar enough must share one of."""
    return size - -(-SIMILARITY * size // 100) + 1 if size else 0


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket of shingles: whether the set has an odd number there."""
    buckets = (mix(shingles) % np.uint64(64 * SKETCH_LONGS)).astype(np.int64)
    odd = np.bincount(buckets, minlength=64 * SKETCH_LONGS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _profile(batches: Iterator[pa.RecordBatch], frequencies) -> Iterator[pa.RecordBatch]:
    counts = frequencies.value
    for batch in batches:
        sizes, prints, groups, prefixes, sketches = [], [], [], [], []
        for shingles in _shingle_sets(batch["text"]):
            order = np.lexsort((shingles, counts[_counter(shingles)]))
            prefix = shingles[order[: prefix_length(len(shingles))]]
            sizes.append(len(shingles))
            prints.append(np.array([mix(shingles).sum(), mix(~shingles).sum()], np.uint64).tobytes())
            groups.append(np.array([mix(prefix).sum(), mix(~prefix).sum()], np.uint64).tobytes())
            prefixes.append(prefix.view(np.int64))
            sketches.append(_sketch(shingles))
        bits = np.array(sketches, np.int64).reshape(-1, SKETCH_LONGS)
        ends = np.cumsum([0, *map(len, prefixes)])
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
            "set_print": pa.array(prints, pa.binary()), "prefix_print": pa.array(groups, pa.binary()),
            "prefix": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int64), *prefixes])),
            "sketch": pa.StructArray.from_arrays(list(map(pa.array, bits.T.copy())), SKETCH_FIELDS)})


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles.view(np.int64) for shingles in _shingle_sets(batch["text"])]
        ends = np.cumsum([0, *map(len, sets)])
        yield pa.record_batch({
            "node": batch["doc_id"],
            "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int64), *sets]))})


def _sizes_match(*sizes: Column) -> Column:
    return F.least(*sizes) * 100 >= F.greatest(*sizes) * SIMILARITY


def _sketches_match() -> Column:
    """Whether the sets of rows a and b can be similar by their sketches: each
    bit in which these differ stands for a shingle that only one set has."""
    apart = functools.reduce(operator.add, (
        F.bit_count(F.col(f"a.sketch.{bits}").bitwiseXOR(F.col(f"b.sketch.{bits}"))) for bits in SKETCH_FIELDS))
    return apart * (100 + SIMILARITY) <= (F.col("a.n_shingles") + F.col("b.n_shingles")) * (100 - SIMILARITY)


def _may_lead(place: Column, size: Column, other_size: Column) -> Column:
    """Whether a shingle at this place of its set can be the first that the set
    shares with a similar one of the other size: enough others must follow it."""
    return (size - place) * (100 + SIMILARITY) >= (size + other_size) * SIMILARITY


def _keep_marked(batches: Iterator[pa.RecordBatch], marks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = (mix(batch["doc_id"].to_numpy().view(np.uint64)) % np.uint64(MARKS)).astype(np.int64)
        yield batch.filter(pa.array(np.unpackbits(marks.value, bitorder="little")[places].astype(bool)))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = (mix(batch["node"].to_numpy().view(np.uint64)) % np.uint64(MARKS)).astype(np.int64)
        yield pa.record_batch({"byte": places // 8, "bits": np.left_shift(1, places % 8)})


def _sets_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The whole shingle sets of all nodes in ``pairs``.

    Marks of a fixed size keep most other texts out of the shuffle; the join
    after them is exact.
    """
    nodes = pairs.select(F.col("one").alias("node")).union(pairs.select("other")).distinct()
    rows = nodes.mapInArrow(_mark, "byte long, bits long").groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow()
    marks = np.zeros(MARKS // 8, np.uint8)
    marks[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(marks)
    marked = with_text(docs, "doc_id", "text").mapInArrow(
        functools.partial(_keep_marked, marks=shared), "doc_id long, text string")
    texts = marked.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
    return stored(texts.mapInArrow(_list_shingles, "node long, shingles array<long>"), "shingle-sets")


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of nodes (one, other) whose whole sets are similar enough."""
    sets = _sets_of(docs, pairs)
    left = sets.select(F.col("node").alias("one"), F.col("shingles").alias("ours"))
    right = sets.select(F.col("node").alias("other"), F.col("shingles").alias("theirs"))
    shared = F.size(F.array_intersect("ours", "theirs"))
    return (
        pairs.join(left, "one").join(right, "other").withColumn("shared", shared)
        .where(F.col("shared") * 100 >= (F.size("ours") + F.size("theirs") - F.col("shared")) * SIMILARITY)
        .select("one", "other"))


def _neighbour_pairs(postings: DataFrame) -> DataFrame:
    """For each group the smaller one that most often precedes or follows it
    in the lists of its shingles."""
    followed = postings.where("next_group IS NOT NULL")
    pairs = followed.where(_sizes_match(F.col("n_shingles"), F.col("next_n_shingles"))).groupBy(
        F.least("group", "next_group").alias("one"), F.greatest("group", "next_group").alias("other")).count()
    return pairs.groupBy("other").agg(F.max_by("one", F.struct("count", "one")).alias("one")).select("one", "other")


def _open_members(rooted: DataFrame) -> DataFrame:
    """Pairs of nodes of one group in different components that may be similar."""
    open_ones = rooted.groupBy("group").agg(
        F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("group")
    rows = rooted.join(open_ones, "group")
    a, b = rows.alias("a"), rows.alias("b")
    apart = F.col("a.root") < F.col("b.root")
    return a.join(b, (F.col("a.group") == F.col("b.group")) & apart & _sketches_match()).select(
        F.col("a.node").alias("one"), F.col("b.node").alias("other"))


def _open_postings(postings: DataFrame) -> DataFrame:
    """Rows of shingles that several components have, as far as the shingle can
    be the first that the node shares with a similar one."""
    lists = postings.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.min("n_shingles").alias("least")).where("low < high")
    return postings.join(lists, "shingle").where(
        _may_lead(F.col("place"), F.col("n_shingles"), F.col("least"))).select(postings.columns)


def _open_pairs(postings: DataFrame) -> DataFrame:
    """Pairs of nodes of different groups and components that share a shingle
    of their prefixes and may be similar."""
    a, b = postings.alias("a"), postings.alias("b")
    apart = (F.col("a.root") < F.col("b.root")) & (F.col("a.group") != F.col("b.group"))
    leads = _may_lead(F.col("a.place"), F.col("a.n_shingles"), F.col("b.n_shingles")) & _may_lead(
        F.col("b.place"), F.col("b.n_shingles"), F.col("a.n_shingles"))
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart & leads & _sketches_match()).select(
        F.col("a.node").alias("one"), F.col("b.node").alias("other")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest
    doc_id reachable over links between similar documents.

    A document's set holds its distinct runs of five words, ignoring the case
    of A-Z; with fewer words, all of them as one.  Documents are linked from a
    Jaccard similarity of 0.8.  Null, empty and blank texts have no shingles
    and no links.  Copies share a component; other columns are ignored; an
    empty table gives no rows.  doc_id must not be null.
    """
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs))
    profiles = stored(with_text(docs, "doc_id", "text").mapInArrow(
        functools.partial(_profile, frequencies=frequencies),
        PROFILE), "shingle-profiles")
    filled = profiles.where("n_shingles > 0")
    nodes = stored(filled.groupBy("n_shingles", "set_print").agg(
        F.min("doc_id").alias("node"), F.first("prefix_print").alias("prefix_print"),
        F.first("sketch").alias("sketch")), "shingle-nodes")
    groups = nodes.groupBy("n_shingles", "prefix_print").agg(F.min("node").alias("group"))
    members = stored(nodes.join(groups, ["n_shingles", "prefix_print"]).select(
        "node", "group", "n_shingles", "sketch"), "shingle-groups")
    lists = filled.join(groups.select(F.col("group").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("group"), "n_shingles", F.posexplode("prefix").alias("place", "shingle"))
    postings = stored(keep_neighbours(
        lists, "shingle", order=("n_shingles", "group"), follow=("group", "n_shingles")), "shingle-postings")

    within = members.where("node != group").select(F.col("group").alias("one"), F.col("node").alias("other"))
    links = _similar(stored(_neighbour_pairs(postings).union(within).distinct(), "shingle-pairs"), docs)
    first = connected_components(links)

    rooted = members.join(first, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_postings = stored(_open_postings(
        postings.select("shingle", "place", "group").join(rooted.drop("sketch"), "group")), "open-postings")
    open_pairs = _open_pairs(open_postings.join(members.select("node", "sketch"), "node"))
    rest = _similar(stored(open_pairs.union(_open_members(rooted)), "shingle-pairs"), docs)
    final = connected_components(first.union(rest))
    found = nodes.join(final, "node", "left").select(
        "n_shingles", "set_print", F.coalesce("root", "node").alias("component_id"))
    return profiles.select("doc_id", "n_shingles", "set_print").join(
        found, ["n_shingles", "set_print"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
