"""Token ids of a corpus in wavelet-matrix shards.

A shard stores the ids of consecutive documents as bit planes, from the highest
bit to the lowest; each plane orders the ids by the bits above it.  With counts
of set bits per block, a shard answers which id stands at a position, how often
an id occurs and where, all from the packed planes.  Shards are rows of a
Parquet table, so any storage that Spark writes to will do, and a retried task
replaces its own shards only.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from starloom.llm.text_arrays import bounded_batches, with_text

#: Ids after which a shard ends; a longer document gets a shard of its own.
SHARD_TOKENS = 1 << 20
_BLOCK = 512
#: Bytes of words and their ids that a task keeps, with what Python adds to each.
_KEPT_BYTES = 32 << 20
_WORD_BYTES = 200
_SPACE_RUN = re.compile(r"\s \s|\s \Z")
_SHARD_SCHEMA = (
    "part int, shard int, n_tokens long, doc_ids binary, doc_tokens binary, "
    "length long, zeros array<long>, planes array<binary>, ranks array<binary>"
)


class WaveletMatrix:
    """Access, rank and select over a sequence of ids kept as bit planes.

    All queries take and return arrays, one entry per question.
    """

    def __init__(self, length: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.length, self.zeros = length, zeros
        self.planes = [np.frombuffer(plane, ">u8") for plane in planes]
        self.ranks = [np.frombuffer(rank, np.uint32).astype(np.int64) for rank in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        for bit in reversed(range(bits)):
            ones = (ids >> bit & 1).astype(bool)
            packed = np.packbits(ones)
            packed = np.pad(packed, (0, _BLOCK // 8 - len(packed) % (_BLOCK // 8)))
            blocks = np.bitwise_count(packed.reshape(-1, _BLOCK // 8)).sum(axis=1, dtype=np.int64)
            ranks.append((np.cumsum(blocks) - blocks).astype(np.uint32).tobytes())
            planes.append(packed.tobytes())
            zeros.append(len(ids) - int(ones.sum()))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), zeros, planes, ranks)

    def _ones_before(self, level: int, places: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each place: those of the blocks before
        and those of the words of its own block, the last one cut."""
        blocks = places // _BLOCK
        words = self.planes[level].reshape(-1, _BLOCK // 64)[blocks].astype(np.uint64)
        used = np.clip((places % _BLOCK)[:, None] - np.arange(0, _BLOCK, 64), 0, 64)
        cut = np.where(used > 0, words >> np.minimum(64 - used, 63).astype(np.uint64), np.uint64(0))
        return self.ranks[level][blocks] + np.bitwise_count(cut).sum(axis=1, dtype=np.int64)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        values = np.zeros(len(places), np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, places)
            bits = self._ones_before(level, places + 1) - ones
            values = values << 1 | bits
            places = np.where(bits == 1, zeros + ones, places - ones)
        return values

    def _below(self, values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each value's occurrences before ``ends`` start and end below the last plane."""
        low, high = np.zeros(len(values), np.int64), ends
        for level, zeros in enumerate(self.zeros):
            one = values >> (len(self.zeros) - 1 - level) & 1 == 1
            before = self._ones_before(level, low), self._ones_before(level, high)
            low = np.where(one, zeros + before[0], low - before[0])
            high = np.where(one, zeros + before[1], high - before[1])
        return low, high

    def count(self, values: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
        """How often each id occurs before the given positions (default: in all)."""
        low, high = self._below(values, np.full(len(values), self.length) if ends is None else ends)
        return high - low

    def find(self, value: int) -> np.ndarray:
        """All positions of an id, in order."""
        low, high = self._below(np.array([value]), np.array([self.length]))
        places = np.arange(low[0], high[0])
        for level in reversed(range(len(self.zeros))):
            one = value >> (len(self.zeros) - 1 - level) & 1
            bits = np.unpackbits(self.planes[level].view(np.uint8), count=self.length)
            places = np.flatnonzero(bits == one)[places - self.zeros[level] * one]
        return places

    def ids(self) -> np.ndarray:
        """The whole sequence, put back together from the lowest plane up."""
        ids = np.zeros(self.length, np.uint32)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.planes[level].view(np.uint8), count=self.length).astype(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[: self.zeros[level]]
            above[ones] = ids[self.zeros[level] :] | np.uint32(1 << (len(self.zeros) - 1 - level))
            ids = above
        return ids


def _library_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class TextEncoder:
    """Encodes texts as the tokenizers library does.

    A byte-level tokenizer without normaliser always starts a token at a space
    between two words, so each word is encoded once and then looked up; the new
    words of a text go through the library in one call.  Texts
    where that does not hold (runs of white space around a space, special
    tokens, other kinds of tokenizer) go through the library whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (
            not parts.get("normalizer") and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not parts.get("truncation") and not parts.get("padding"))
        self.special = [token["content"] for token in parts.get("added_tokens", [])]
        self.words: dict[str, bytes] = {}
        self.kept = 0
        # Byte-level vocabularies write a space as U+0120.
        starts = [number for token, number in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]
        self.starts_word = np.zeros(self.vocabulary, bool)
        self.starts_word[starts] = True

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if not self.by_word or _SPACE_RUN.search(text) or any(token in text for token in self.special):
            return _library_ids(self.tokenizer, text)
        first, *rest = text.split(" ")
        if self.kept > _KEPT_BYTES:
            self.words.clear()
            self.kept = 0
        self._learn(set(rest).difference(self.words))
        return _library_ids(self.tokenizer, first) + b"".join(map(self.words.__getitem__, rest))

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of new words, each with the space before it."""
        plain = [word for word in words if word and word == word.strip()]
        ids = np.frombuffer(_library_ids(self.tokenizer, "".join(f" {word}" for word in plain)), "<u4")
        data = ids.tobytes()
        bounds = [*(np.flatnonzero(self.starts_word[ids]) * 4).tolist(), len(data)]
        self.words.update(zip(plain, (data[start:end] for start, end in zip(bounds, bounds[1:])), strict=True))
        for word in words.difference(plain):
            self.words[word] = _library_ids(self.tokenizer, f" {word}")
        self.kept += sum(map(len, words)) + _WORD_BYTES * len(words)


def _shard_row(part: int, shard: int, doc_ids: list, texts: list[bytes], bits: int) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    matrix = WaveletMatrix.build(ids, bits)
    blobs = pa.list_(pa.binary())
    return pa.record_batch({
        "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
        "n_tokens": pa.array([len(ids)], pa.int64()),
        "doc_ids": [np.array(doc_ids, "<i8").tobytes()],
        "doc_tokens": [np.array([len(t) // 4 for t in texts], "<i8").tobytes()],
        "length": pa.array([matrix.length], pa.int64()),
        "zeros": pa.array([matrix.zeros], pa.list_(pa.int64())),
        "planes": pa.array([[p.tobytes() for p in matrix.planes]], blobs),
        "ranks": pa.array([[r.astype(np.uint32).tobytes() for r in matrix.ranks]], blobs),
    })


def _encode_shards(batches: Iterator[pa.RecordBatch], definition, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = TextEncoder(definition.value), np.array([end_id], "<u4").tobytes()
    bits = max(encoder.vocabulary, end_id + 1).bit_length()
    part, shard, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            doc_ids.append(doc_id)
            texts.append(encoder.encode(text.as_py() or "") + end)
            size += len(texts[-1]) // 4
            if size >= SHARD_TOKENS:
                yield _shard_row(part, shard, doc_ids, texts, bits)
                shard, doc_ids, texts, size = shard + 1, [], [], 0
    if doc_ids:
        yield _shard_row(part, shard, doc_ids, texts, bits)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode all texts in ascending doc_id order into shards under ``path``.

    ``tokenizer`` is the content of a tokenizers JSON file; ``end_id`` closes
    each document.  Null and empty texts hold the end id alone.  Rows with the
    same doc_id follow each other, ordered by text.  Other columns are ignored.
    doc_id must not be null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = with_text(docs, "doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(
        functools.partial(_encode_shards, definition=shared, end_id=end_id), _SHARD_SCHEMA).write.parquet(path)


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            data = WaveletMatrix(row["length"], row["zeros"], row["planes"], row["ranks"]).ids().astype("<u4").tobytes()
            doc_ids, counts = (np.frombuffer(row[c], "<i8") for c in ("doc_ids", "doc_tokens"))
            ends = np.cumsum(counts)
            sums = [zlib.crc32(data[4 * (end - count) : 4 * end]) for end, count in zip(ends, counts)]
            yield pa.record_batch({
                "doc_id": pa.array(doc_ids), "start": pa.array(row["start"] + ends - counts),
                "n_tokens": pa.array(counts), "ids_crc32": pa.array(sums, pa.int64())})


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids before it in the corpus),
    n_tokens and ids_crc32, decoded from the shards.

    Starts come from token counts alone: first per part, of which there are as
    many as tasks wrote, then within each part.
    """
    bounded_batches(spark)
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens")).select(
        "part", F.coalesce(F.sum("part_tokens").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = shards.select("part", "shard", "n_tokens").join(parts, "part").select(
        "part", "shard", (F.col("part_start") + F.coalesce(
            F.sum("n_tokens").over(before.partitionBy("part").orderBy("shard")), F.lit(0))).alias("start"))
    return shards.drop("n_tokens").join(starts, ["part", "shard"]).mapInArrow(
        _read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long")
