"""Daily user snapshots: current state and type-2 history.

A client has at most one snapshot per day, so the per-client windows here are
bounded by the number of snapshot days, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("pseudo_user_id", "valid_from", "valid_to", "user_id", "snapshot_date", "is_current")


def user_snapshot_current(snapshots: DataFrame) -> DataFrame:
    """The most recent snapshot row per client (by date, then last touch)."""
    latest = F.max_by(
        F.struct(
            "user_id",
            F.timestamp_micros("first_touch_timestamp").alias("first_touch_ts"),
            F.timestamp_micros("last_touch_timestamp").alias("last_touch_ts"),
            "snapshot_date",
            F.size("audiences").cast("long").alias("audience_count"),
            F.col("predictions.purchase_score_7d").alias("purchase_score_7d"),
        ),
        F.struct("snapshot_date", "last_touch_timestamp"),
    )
    return snapshots.groupBy("pseudo_user_id").agg(latest.alias("_s")).select("pseudo_user_id", "_s.*")


def _versions(rows: DataFrame) -> DataFrame:
    """Rows that start a new version: the first per client and each whose
    tracked value differs from the previous row's (NULL equals NULL)."""
    w = Window.partitionBy("pseudo_user_id").orderBy("updated_at", "snapshot_date")
    prev = F.lag("user_id").over(w)
    first = F.row_number().over(w) == 1
    return (
        rows.withColumn("_new", first | ~F.col("user_id").eqNullSafe(prev))
        .where("_new")
        .drop("_new")
    )


def _close(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("pseudo_user_id").orderBy("valid_from", "snapshot_date")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).withColumn(
        "is_current", F.col("valid_to").isNull()
    ).select(*HISTORY_COLUMNS)


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "pseudo_user_id", "user_id", "snapshot_date",
        F.timestamp_micros("last_touch_timestamp").alias("updated_at"),
    )


def user_snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 history of ``user_id`` per client, keyed by last-touch time."""
    versions = _versions(snapshot_rows(snapshots)).select(
        "pseudo_user_id", F.col("updated_at").alias("valid_from"), "user_id", "snapshot_date"
    )
    return _close(versions)


def apply_snapshot(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Appends a batch of snapshots to an existing history.

    New versions are rows whose ``user_id`` differs from the client's state
    just before them; the previous open version of a changed client is
    closed. Loading day by day gives the same history as one full build.
    """
    rows = snapshot_rows(batch)
    previous = history.select(
        "pseudo_user_id", F.col("valid_from").alias("updated_at"), "user_id", "snapshot_date"
    )
    combined = previous.withColumn("_old", F.lit(True)).unionByName(rows.withColumn("_old", F.lit(False)))
    fresh = _versions(combined).where(~F.col("_old")).select(
        "pseudo_user_id", F.col("updated_at").alias("valid_from"), "user_id", "snapshot_date"
    )
    kept = history.select("pseudo_user_id", "valid_from", "user_id", "snapshot_date")
    return _close(kept.unionByName(fresh))
