"""Same-day (intraday) events as Structured Streaming jobs.

Intraday export files are read as a file stream with the raw schema. Each
micro-batch is staged like the daily load and loaded into the staging table as
the shards it holds; ``foreachBatch`` writes are idempotent, so a batch
replayed after a failure changes nothing, and the stream's checkpoint records
which files were applied.  Once a date's daily shard is loaded, intraday rows
of that date are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import session_key
from starloom.operators import sessions
from starloom.operators.staging import STAGED_EVENT_COLUMNS, dedupe_events, event_projection
from starloom.plans.dated_tables import DatedTable
from starloom.plans.staging_loads import INTRADAY, SHARD, EventStaging
from starloom.sources.schema import RAW_EVENTS


def intraday_stream(spark: SparkSession, path: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """The intraday export as a file stream with the explicit raw schema.

    ``path`` is the folder new intraday files land in, or a single export
    file, in which case its folder is watched for files of that name.  A
    micro-batch takes waiting files up to ``bytes_per_batch``: each one rewrites the
    dates it touches, so a batch per file would rewrite them once per file.
    """
    reader = (
        spark.readStream.format("parquet")
        .schema(RAW_EVENTS)
        .option("maxBytesPerTrigger", bytes_per_batch)
    )
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return reader.option("pathGlobFilter", hpath.getName()).load(hpath.getParent().toString())
    return reader.load(path)


def stage_intraday(raw: DataFrame) -> DataFrame:
    """Staged rows of intraday shards, deduplicated on ``event_id`` with the
    greatest suffix winning (suffixes share a prefix, so they order by date)."""
    return dedupe_events(event_projection(raw.where(F.col(SHARD).rlike(INTRADAY))))


class StagingSink:
    """``foreachBatch`` target that loads staged intraday rows."""

    def __init__(self, staging: EventStaging, scratch_dir: str, columns: tuple[str, ...] | None = STAGED_EVENT_COLUMNS):
        self.staging = staging
        self.scratch_dir = scratch_dir
        self.columns = columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = stage_intraday(batch)
        # One suffix per calendar day.
        suffixes = [row[0] for row in batch.where(F.col(SHARD).rlike(INTRADAY)).select(SHARD).distinct().collect()]
        self.staging.load(rows.select(*(self.columns or rows.columns)), suffixes, f"{self.scratch_dir}/batch-{batch_id}")


def run_intraday_ingest(spark: SparkSession, intraday_path: str, sink, checkpoint: str) -> None:
    """Consume every intraday file not yet applied, then stop."""
    query = (
        intraday_stream(spark, intraday_path)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- session rollups


class SessionRollupSink:
    """``foreachBatch`` target keeping per-session rollups current.

    Each batch is loaded into an intraday event table; the sessions it
    touches are recomputed from all of their events there and upserted into
    the rollup table, so a replayed batch cannot count an event twice.
    """

    def __init__(self, staging: EventStaging, rollups: DatedTable, scratch_dir: str):
        self.load = StagingSink(staging, scratch_dir, columns=None)
        self.rollups = rollups

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.load(batch, batch_id)
        touched = stage_intraday(batch).where(F.col("ga_session_id").isNotNull()).select(
            session_key("user_pseudo_id", "ga_session_id").alias("_session")).distinct()
        staged = self.load.staging.table.read()
        affected = staged.withColumn("_session", session_key("user_pseudo_id", "ga_session_id")).join(
            touched, "_session", "left_semi")
        rollups = sessions.session_rollup(affected).select(
            session_key("user_pseudo_id", "ga_session_id").alias("_session"), "*",
            F.to_date("session_start_ts").alias("session_start_date"),
        )
        self.rollups.upsert(rollups, "_session", f"{self.load.scratch_dir}/rollup-{batch_id}", keys_only_move_earlier=True)
