"""Readers for the raw export tables.

Daily event shards may be stored as one table with a ``table_suffix`` column
or as one folder per shard; either way they are read with an explicit schema
so Parquet can prune nested columns and push the shard filter to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.schema import RAW_EVENTS, USER_SNAPSHOTS

DAILY_SUFFIX = r"^[0-9]{8}$"
INTRADAY_SUFFIX = r"^intraday_[0-9]{8}$"


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an event export (daily or intraday) with the raw schema."""
    return spark.read.schema(RAW_EVENTS).parquet(path)


def read_user_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USER_SNAPSHOTS).parquet(path)


def daily_shard_filter(start_date: str) -> Column:
    """Daily shards only (8-digit suffix), from ``start_date`` (``YYYYMMDD``) on.

    Eight-digit strings order like the dates they name, so the comparison is a
    plain string predicate that Parquet statistics and partition pruning can use.
    """
    suffix = F.col("table_suffix")
    return (
        (suffix >= F.lit(start_date))
        & suffix.rlike(DAILY_SUFFIX)
        & F.try_to_date(suffix, "yyyyMMdd").isNotNull()
    )


def shard_date(suffix: Column) -> Column:
    """The date named by a shard suffix; NULL for intraday or malformed ones."""
    digits = F.regexp_extract(suffix, r"([0-9]{8})$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def scan_daily_shards(events: DataFrame, start_date: str = "20250101") -> DataFrame:
    """Union of the daily shards from ``start_date`` on; intraday shards are skipped.

    Repeated rows stay repeated. Adds ``shard_date``, the suffix as a date.
    """
    return events.where(daily_shard_filter(start_date)).withColumn(
        "shard_date", shard_date(F.col("table_suffix"))
    )
