"""Run parameters and session settings shared by every job.

All wall-clock reads of the original warehouse models (``current_date``,
``current_timestamp``) are replaced by the explicit ``as_of`` instant so that
every build is reproducible.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Settings:
    """Parameters of a warehouse build.

    ``start_date`` is the first daily shard (``YYYYMMDD``) that staging reads.
    ``as_of`` is the instant (UTC) that stands in for "now".
    """

    start_date: str = "20250101"
    as_of: dt.datetime = dt.datetime(2025, 3, 2, 0, 0, 0)
    event_lookback_days: int = 3
    session_lookback_days: int = 7
    core_lookback_days: int = 14
    items_active_days: int = 180
    max_stale_hours: float = 24.0
    date_spine_future_days: int = 365
    fiscal_year_start_month: int = 1
    # Event names that the optional exclusion filter drops.
    excluded_events: tuple[str, ...] = ("session_start", "first_visit", "scroll")
    # Event names that count as conversions.
    conversion_events: tuple[str, ...] = ("purchase", "generate_lead", "sign_up")
    accepted_device_categories: tuple[str, ...] = ("desktop", "mobile", "tablet")
    accepted_platforms: tuple[str, ...] = ("WEB", "ANDROID", "IOS")

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()


DEFAULT = Settings()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on.

    Timestamps are UTC instants, adaptive execution re-plans joins and
    coalesces shuffle partitions, and skewed join partitions are split. Written
    timestamps have file statistics, which let time filters skip files.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write and read back.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own, which then also
    becomes the checkpoint folder.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    root = tempfile.mkdtemp(prefix="starloom-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the storage root for one job run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/starloom-runs/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table in a folder of Parquet exports."""
    return os.path.join(data_dir, f"{name}.parquet")


def materialize(df):
    """Write ``df`` to the reliable checkpoint folder and cut its lineage, so
    several consumers read it instead of recomputing it (and a lost executor
    costs a re-read, not a recomputation)."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
