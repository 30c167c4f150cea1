"""Exact token counts at every prefix of a text, for a sentencepiece model.

No piece of the models served here reaches across a space into the next word,
so tokens of a prefix follow from those of the prefix one word shorter:
``count[i] = count[i - 1] + tokens(word i)``.  One pass over the words fills that table, and
truncation and budget questions are searches in it instead of new encodings.
Words repeat, so each is encoded once per worker and looked up afterwards.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from starloom.llm.text_arrays import with_text

_SPACE = "▁"
_CHUNKS = re.compile(" +[^ ]*")
#: Words kept per worker; the table starts afresh when it is full.
_CACHED_WORDS = 400_000


class _WordTokens(dict):
    """Tokens of a chunk of spaces and a word, the first space left out."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model = model

    def __missing__(self, word: str) -> int:
        count = len(self.model.encode(word, num_threads=1))
        if len(word) <= 40:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


class PrefixCounter:
    """Counts tokens of text prefixes exactly as the model's library does."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("the model has pieces that reach across a space")
        self.words = _WordTokens(self.model)

    def table(self, text: str) -> tuple[list[str], list[int]]:
        """The chunks of a text, each a word with the spaces before it, and the
        token count of the prefix that ends with each."""
        if not text:
            return [], []
        text = text.replace(_SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            chunks = [chunk[1:] for chunk in _CHUNKS.findall(" " + text)]
            # A lone last space is a token of its own, which an empty string has not.
            counts = [self.words[chunk] if chunk else 1 for chunk in chunks]
        else:
            chunks = text.split(" ")
            counts = map(self.words.__getitem__, chunks)
        return chunks, list(accumulate(counts))

    def count(self, text: str) -> int:
        counts = self.table(text)[1]
        return counts[-1] if counts else 0

    def fitting(self, text: str, limit: int) -> int:
        """Characters of the longest prefix of whole words within the limit."""
        chunks, counts = self.table(text)
        return _fitting_characters(chunks, counts, limit)


def _fitting_characters(chunks: list[str], counts: list[int], limit: int) -> int:
    words = int(np.searchsorted(counts, limit, "right"))
    return max(0, sum(map(len, chunks[:words])) + words - 1)


@functools.lru_cache(2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def _count_batches(batches: Iterator[pa.RecordBatch], model, limit: int) -> Iterator[pa.RecordBatch]:
    counter = _counter(model.value)
    for batch in batches:
        sizes, tokens, fitting = [], [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            chunks, counts = counter.table(text)
            total = counts[-1] if counts else 0
            sizes.append(len(text.encode()))
            tokens.append(total)
            fitting.append(len(text) if total <= limit else _fitting_characters(chunks, counts, limit))
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
            "n_tokens": pa.array(tokens, pa.int64()), "fitting_chars": pa.array(fitting, pa.int64()),
        })


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, and
    fitting_chars, the characters of the longest prefix of whole words with at
    most ``limit`` tokens (the whole text if it fits).

    ``model`` is the content of a sentencepiece model file.  Null and empty
    texts have no tokens.  Repeated rows each get a row; other columns are
    ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text(docs, "doc_id", "text").mapInArrow(
        functools.partial(_count_batches, model=shared, limit=limit),
        "doc_id long, n_bytes long, n_tokens long, fitting_chars long")
