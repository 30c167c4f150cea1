"""Exact deduplication against an index of known text digests.

The index is a table of buckets.  Each bucket holds a minimal perfect hash
over its distinct digests (levels of bit arrays: a digest takes the first
level on which no other digest shares its bit) and, by slot, the full digest,
the id of the document that stays and the number of copies.  A lookup finds
the slot and compares all 32 bytes, so unknown digests are never mistaken for
known ones; those are grouped among themselves.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starloom.config import materialize
from starloom.llm.text_arrays import mix

_INDEX_SCHEMA = (
    "bucket long, rows long, sizes array<int>, bits binary, digests binary, winners binary, copies binary"
)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and SHA-256 of each text with A-Z lower-cased; null counts as empty."""
    folded = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.unhex(F.sha2(folded.cast("binary"), 256)).alias("digest"))


def _level_places(halves: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64(2 * level + 1)
    return (mix(halves[:, 0] * seed + halves[:, 1]) % np.uint64(size)).astype(np.int64)


def _halves(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, :16]).view(np.uint64)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, concatenated level bits and each digest's slot, for
    distinct digests given as rows of 32 bytes."""
    halves, left, base = _halves(digests), np.arange(len(digests)), 0
    sizes, bits, slots = [], [], np.zeros(len(digests), np.int64)
    while len(left):
        size = len(left) * 3 // 2 + 8
        places = _level_places(halves[left], len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        placed = alone[places]
        slots[left[placed]] = base + np.cumsum(alone)[places[placed]] - 1
        base += int(alone.sum())
        sizes.append(size)
        bits.append(alone)
        left = left[~placed]
    return sizes, np.concatenate([*bits, np.zeros(0, bool)]), slots


def find_slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest, -1 where no level has its bit."""
    halves, left, first = _halves(digests), np.arange(len(digests)), 0
    slots, ranks = np.full(len(digests), -1, np.int64), np.cumsum(bits) - 1
    for level, size in enumerate(sizes):
        places = first + _level_places(halves[left], level, size)
        hit = bits[places]
        slots[left[hit]] = ranks[places[hit]]
        left, first = left[~hit], first + size
    return slots


def _digest_rows(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _build_bucket(key: tuple, rows: pa.Table) -> pa.Table:
    digests = _digest_rows(rows["digest"])
    sizes, bits, slots = perfect_hash(digests)
    by_slot = np.argsort(slots)
    winners, copies = (rows[c].to_numpy().astype(np.int64)[by_slot] for c in ("winner", "copies"))
    return pa.table({
        "bucket": pa.array([key[0].as_py()], pa.int64()),
        "rows": pa.array([int(copies.sum())], pa.int64()),
        "sizes": pa.array([sizes], pa.list_(pa.int32())),
        "bits": [np.packbits(bits).tobytes()],
        "digests": [digests[by_slot].tobytes()],
        "winners": [winners.tobytes()],
        "copies": [copies.tobytes()],
    })


def build_index(digests: DataFrame, bucket_keys: int = 100_000) -> tuple[DataFrame, int]:
    """Index the distinct digests; of equal ones the largest doc_id wins.

    Buckets hold about ``bucket_keys`` digests, so a task's memory does not
    depend on the size of the history.  Returns the index and its bucket count.
    """
    spark = digests.sparkSession
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = materialize(digests.groupBy("digest").agg(
        F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies")))
    buckets = max(shuffles, known.count() // bucket_keys + 1)
    index = known.groupBy(_bucket(buckets)).applyInArrow(_build_bucket, _INDEX_SCHEMA)
    return materialize(index), buckets


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def _look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    known = np.zeros(rows.num_rows, bool)
    winners, copies = np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
    if rows.num_rows and index.num_rows:
        digests, slot_of = _digest_rows(rows["digest"]), index.to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(slot_of["bits"], np.uint8), count=sum(slot_of["sizes"])).astype(bool)
        slots = find_slots(digests, slot_of["sizes"], bits)
        stored = np.frombuffer(slot_of["digests"], np.uint8).reshape(-1, 32)
        known = (slots >= 0) & (stored[slots] == digests).all(axis=1)
        winners = np.frombuffer(slot_of["winners"], np.int64)[slots]
        copies = np.frombuffer(slot_of["copies"], np.int64)[slots]
    return pa.table({
        "doc_id": rows["doc_id"], "digest": rows["digest"],
        "keep_id": pa.array(winners, pa.int64(), mask=~known),
        "group_size": pa.array(copies, pa.int64(), mask=~known),
    })


def look_up(digests: DataFrame, index: DataFrame, buckets: int, piece_rows: int = 100_000) -> DataFrame:
    """doc_id, digest, keep_id and group_size; the last two are null for
    digests that the index lacks.

    A bucket asked for by many documents, such as that of a text copied
    millions of times, is looked up in pieces that each get a copy of the
    bucket's index.
    """
    pieces = F.ceil((F.col("rows") + 1) / F.lit(piece_rows)).cast("int")
    counts = index.select("bucket", pieces.alias("pieces")).where("pieces > 1")
    asked = (
        digests.withColumn("bucket", _bucket(buckets)).join(counts, "bucket", "left")
        .withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1))).cast("int"))
        .drop("pieces")
    )
    offered = index.withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    return asked.groupBy("bucket", "piece").cogroup(offered.groupBy("bucket", "piece")).applyInArrow(
        _look_up, "doc_id long, digest binary, keep_id long, group_size long")


def deduplicate(docs: DataFrame, history: DataFrame) -> DataFrame:
    """One row per document of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    A text known from ``history`` points to the history's document with the
    largest doc_id, and group_size counts the history's copies.  Texts that the
    history lacks are grouped among themselves in the same way.  Null and empty
    texts are equal; repeated rows each get a row; other columns are ignored;
    an empty ``docs`` gives no rows.
    """
    index, buckets = build_index(text_digests(history))
    found = materialize(look_up(text_digests(docs), index, buckets))
    new = found.where("keep_id IS NULL").select("doc_id", "digest")
    groups = new.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    both = found.where("keep_id IS NOT NULL").unionByName(new.join(groups, "digest"))
    return both.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
