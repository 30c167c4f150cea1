"""Keeping the history of user snapshots as a table, load by load.

The table is partitioned by the date a version opened on.  A load compares the
new snapshots with the stored versions of their clients and writes only the
dates on which a version was added or closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.snapshots import apply_snapshot, user_snapshot_history
from starloom.plans.dated_tables import DatedTable, on_dates, store_batch
from starloom.plans.tables import partition_values

CLIENT, OPENED = "pseudo_user_id", "opened_on"


def _dated(history: DataFrame) -> DataFrame:
    return history.withColumn(OPENED, F.to_date("valid_from"))


def load_snapshots(history: DatedTable, snapshots: DataFrame, dates: list[str], scratch_dir: str) -> None:
    """Add the snapshots of ``dates`` to the history; ``snapshots`` also holds
    all that were loaded before.

    Versions only say when a value began.  So a client with a snapshot that is
    older than one already loaded is worked out anew from all of its snapshots;
    file statistics keep the search for these to files that can hold any.
    Repeating a load changes nothing.
    """
    batch = snapshots.where(F.col("snapshot_date").isin(dates))
    if not history.exists():
        history.replace(_dated(user_snapshot_history(batch)))
        return
    loaded = snapshots.where((F.col("snapshot_date") <= max(dates)))
    first = batch.agg(F.min("last_touch_timestamp")).first()[0]
    if first is None:
        return
    seen = loaded.where((F.col("snapshot_date") < max(dates)) & (F.col("last_touch_timestamp") > first)).select(
        CLIENT, "snapshot_date", "last_touch_timestamp")
    late = batch.alias("new").join(seen.alias("old"), CLIENT).where(
        "old.last_touch_timestamp > new.last_touch_timestamp AND old.snapshot_date < new.snapshot_date").select(CLIENT).distinct()
    stored = history.read().join(batch.select(CLIENT), CLIENT, "left_semi")
    others = apply_snapshot(stored.drop(OPENED).join(late, CLIENT, "left_anti"), batch.join(late, CLIENT, "left_anti"))
    versions = _dated(others.unionByName(user_snapshot_history(loaded.join(late, CLIENT, "left_semi"))))
    stored = stored.select(*versions.columns)
    changes = versions.subtract(stored).withColumn("added", F.lit(True)).unionByName(
        stored.subtract(versions).withColumn("added", F.lit(False)))
    written = store_batch(changes, OPENED, scratch_dir)
    touched = partition_values(history.spark, written.path, OPENED, written.schema[OPENED].dataType)
    if touched:
        changes = history.spark.read.schema(written.schema).parquet(written.path).select(*changes.columns)
        kept = history.read().select(*versions.columns).where(on_dates(OPENED, touched)).subtract(changes.where("NOT added").drop("added"))
        history.replace(kept.unionByName(changes.where("added").drop("added")), touched)


def replay_snapshots(history: DatedTable, snapshots: DataFrame, scratch_dir: str, loads: int) -> DataFrame:
    """Load all snapshots but those of the last ``loads`` dates at once, then each
    of these dates on its own; returns the history."""
    dates = sorted(row[0] for row in snapshots.select("snapshot_date").distinct().collect())
    together = dates[: max(len(dates) - loads, 0)]
    for batch in ([together] if together else []) + [[date] for date in dates[len(together) :]]:
        load_snapshots(history, snapshots, batch, scratch_dir)
    return history.read().drop(OPENED) if dates else user_snapshot_history(snapshots)
