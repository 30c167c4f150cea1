"""Intermediate tables and neighbours in a sorted table."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from starloom.config import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back: later
    steps start from the files, whichever executors are lost."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _keep_neighbours(batches: Iterator[pa.RecordBatch], key: str, follow: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Rows whose key equals that of the row before or after, or that stand at
    an edge of the partition; each gets the ``follow`` values of the next row with its key."""
    held, before = None, None
    for batch in chain(batches, (None,)):
        table = pa.Table.from_batches([b for b in (held, batch) if b is not None and len(b)]) if held or batch else None
        if table is None or not len(table):
            continue
        table = table.combine_chunks()
        keys = table[key].to_numpy()
        same = np.append(keys[1:] == keys[:-1], False)
        kept = same.copy()
        kept[1:] |= same[:-1]
        if before is None:
            kept[keys == keys[0]] = True
        kept[0] |= before == keys[0]
        if batch is None:
            kept[keys == keys[-1]] = True
        ready = table
        for name in follow:
            nexts = pa.array(np.append(table[name].to_numpy()[1:], 0), mask=~same)
            ready = ready.append_column(f"next_{name}", nexts)
        if batch is not None:
            # The last row waits for the one after it.
            held = table.slice(len(table) - 1).to_batches()[0]
            before = keys[-2] if len(keys) > 1 else before
            ready, kept = ready.slice(0, len(table) - 1), kept[:-1]
        yield from ready.filter(pa.array(kept)).to_batches()


def keep_neighbours(table: DataFrame, key: str, order: tuple[str, ...], follow: tuple[str, ...] = ()) -> DataFrame:
    """Sort by ``key`` (then ``order``) and keep the rows that share it.

    Keys that stand alone go, except some at the edges of partitions.  For each of the
    long columns ``follow``, a row also gets ``next_<name>``, the value in the next row with the same key.
    Rows of one frequent key spread over several partitions; a link across
    their edge is missing.
    """
    schema = T.StructType([*table.schema.fields, *(T.StructField(f"next_{name}", T.LongType()) for name in follow)])
    return table.repartitionByRange(key, *order).sortWithinPartitions(key, *order).mapInArrow(
        functools.partial(_keep_neighbours, key=key, follow=follow), schema)
