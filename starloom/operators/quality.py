"""Data-quality checks.

Each check returns the offending rows (or counts) as a DataFrame; nothing is
collected. A report stores every check's failing rows and counts them from
what was stored, warning instead of stopping the load.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import materialize

#: Most repeated values that every task receives.
SENT_VALUES = 50_000


def check_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """NULL counts per column, 0 when none, from a single aggregate."""
    cols = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_rows"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(pairs))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values found in two or more rows, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_rows(df: DataFrame, column: str) -> DataFrame:
    """All rows whose non-NULL ``column`` value occurs more than once.

    The values are sought first, so whole rows move between tasks only if many repeat.
    """
    dupes = materialize(check_unique(df, column).select(column))
    return df.join(dupes.hint("broadcast" if dupes.count() <= SENT_VALUES else "merge"), column, "left_semi")


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field``, with
    the child's columns in their own order."""
    keys = parent.select(F.col(field).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti").select(*child.columns)


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values outside the list, with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*list(values)))
        .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    )


def rejected_rows(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*list(values)))


def check_freshness(tables: Mapping[str, DataFrame], ts_col: str, as_of: dt.datetime,
                    max_stale_hours: float) -> DataFrame:
    """Per table: newest timestamp, hours since it at ``as_of`` (negative when
    newer) and whether that exceeds the limit. ``ts_col`` holds epoch
    microseconds."""
    rows = [
        df.agg(F.max(ts_col).alias("_newest")).select(
            F.lit(name).alias("table_name"), F.timestamp_micros("_newest").alias("newest_ts"))
        for name, df in tables.items()
    ]
    union = reduce(DataFrame.unionByName, rows)
    hours = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("newest_ts"))) / F.lit(3.6e9)
    return union.select(
        "table_name", "newest_ts", hours.alias("hours_stale"), (hours > max_stale_hours).alias("is_stale")
    )


def quality_report(spark: SparkSession, checks: Mapping[str, DataFrame], store_dir: str) -> DataFrame:
    """Store each check's failing rows under ``store_dir/<check>`` and report
    their counts with ``pass`` or ``warn``; a failure never raises."""
    parts = []
    for name, failing in checks.items():
        path = f"{store_dir}/{name}"
        failing.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("failing_rows"))
                     .select(F.lit(name).alias("check_name"), "failing_rows"))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("status", F.when(F.col("failing_rows") == 0, "pass").otherwise("warn"))


def store_warnings(checks: Mapping[str, DataFrame], store_dir: str) -> None:
    """Store each check's failing rows and log a warning if there are any; never raises for them."""
    for name, failing in checks.items():
        path = f"{store_dir}/{name}"
        failing.write.parquet(path)
        count = failing.sparkSession.read.schema(failing.schema).parquet(path).count()
        if count:
            logging.getLogger(__name__).warning("%s: %d rows, stored in %s", name, count, path)
