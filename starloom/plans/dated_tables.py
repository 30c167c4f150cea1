"""Tables partitioned by date whose dates are replaced one by one.

A write puts new files beside the old ones; then the catalog points each date
to its new folder.  That is one metadata change per date, so a load that is
stopped at any point leaves the old or the new rows of a date, never part of
them, and readers are not disturbed.  Replaced folders stay for a retention rule
of the storage to remove.

A table is read by its name, which is a view with the current columns over the
partitioned data.  Tables last as long as the session's catalog: keep them
between sessions with a metastore.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.plans.tables import partition_values

NO_DATE = "__HIVE_DEFAULT_PARTITION__"
#: Most keys of replaced rows that every task receives; more are matched by a shuffle.
SENT_KEYS = 50_000


class StoredBatch(NamedTuple):
    """Rows waiting to be upserted, written partitioned like their target."""

    path: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())


def store_batch(batch: DataFrame, date_col: str, scratch_dir: str) -> StoredBatch:
    path = f"{scratch_dir}/batch-{uuid.uuid4().hex[:12]}"
    batch.write.partitionBy(date_col).parquet(path)
    return StoredBatch(path, batch.schema)


def on_dates(date_col: str, dates: Iterable) -> Column:
    """Rows of the listed dates, None standing for rows without one."""
    dates = set(dates)
    return F.col(date_col).isin([date for date in dates if date is not None]) | (F.col(date_col).isNull() & F.lit(None in dates))


def without_keys(rows: DataFrame, keys: DataFrame, key: str, count: int) -> DataFrame:
    """``rows`` but those with one of the ``count`` keys; they stay where they are if these are few."""
    if not count:
        return rows
    return rows.join(keys.hint("broadcast" if count <= SENT_KEYS else "merge"), key, "left_anti")


@dataclass(frozen=True)
class DatedTable:
    """A table called ``name`` with its files below ``root``."""

    spark: SparkSession
    name: str
    root: str
    date_col: str
    cluster_cols: tuple[str, ...] = ()

    @classmethod
    def of_run(cls, spark: SparkSession, name: str, run_dir: str, date_col: str, cluster_cols: tuple[str, ...] = ()) -> DatedTable:
        """A table of one job run, with a name of its own."""
        return cls(spark, f"{name}_{run_dir.rsplit('-', 1)[-1]}", run_dir, date_col, cluster_cols)

    @property
    def _data(self) -> str:
        return f"{self.name}_by_date"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, content: DataFrame, dates: Iterable = (), kept: DataFrame | None = None) -> None:
        """Make ``content`` all there is on ``dates`` and on its own dates, besides
        the rows ``kept`` of these dates, which are copied without a shuffle."""
        if not self.exists():
            self._create(content)
        columns = content.columns
        known = self.spark.table(self._data).schema
        for field in content.schema:
            if field.name not in known.fieldNames():
                self.spark.sql(f"ALTER TABLE {self._data} ADD COLUMNS (`{field.name}` {field.dataType.simpleString()})")
            elif field.dataType != known[field.name].dataType:
                raise ValueError(f"{self.name}.{field.name} is {known[field.name].dataType}, not {field.dataType}")
        version = f"{self.root}/{self.name}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        # Spark merges small and splits large dates among the writing tasks.
        rows = content.hint("rebalance", self.date_col)
        if kept is not None:
            rows = rows.unionByName(kept.select(*columns))
        (rows.sortWithinPartitions(self.date_col, *self.cluster_cols)
         .write.partitionBy(self.date_col).parquet(version))
        written = set(partition_values(self.spark, version, self.date_col, content.schema[self.date_col].dataType))
        self._switch(written, written | set(dates), version)
        self._show(columns)

    def _create(self, content: DataFrame) -> None:
        folder = f"{self.root}/{self.name}/created-{uuid.uuid4().hex[:8]}"
        content.limit(0).write.partitionBy(self.date_col).option("path", folder).saveAsTable(self._data)
        self._show(content.columns)

    def _show(self, columns: list[str]) -> None:
        """Make these the table's columns."""
        if not self.exists() or self.read().columns != columns:
            listed = ", ".join(f"`{column}`" for column in columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT {listed} FROM {self._data}")

    def _switch(self, written: set, dates: set, version: str) -> None:
        """Point the catalog to the written dates, new ones first, then drop those
        left without rows."""
        known = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self._data}").collect()}
        folders = {date: f"{self.date_col}={NO_DATE if date is None else date}" for date in sorted(dates, key=str)}
        values = {date: "null" if date is None else repr(str(date)) for date in folders}
        partitions = {date: f"PARTITION (`{self.date_col}` = {value})" for date, value in values.items()}
        fresh = [f"{partitions[date]} LOCATION '{version}/{folders[date]}'"
                 for date in folders if date in written and folders[date] not in known]
        if fresh:
            self.spark.sql(f"ALTER TABLE {self._data} ADD IF NOT EXISTS {' '.join(fresh)}")
        for date in folders:
            if date in written and folders[date] in known:
                self.spark.sql(f"ALTER TABLE {self._data} {partitions[date]} SET LOCATION '{version}/{folders[date]}'")
        for date in folders:
            if date not in written and folders[date] in known:
                self.spark.sql(f"ALTER TABLE {self._data} DROP IF EXISTS {partitions[date]}")

    def stored_rows(self, schema: StructType) -> DataFrame:
        """The table's rows with the columns of ``schema``; those that the table
        does not have now are NULL, even if its files hold older values."""
        table = self.read()
        return table.select(*(
            F.col(field.name) if field.name in table.columns else F.lit(None).cast(field.dataType).alias(field.name)
            for field in schema))

    def upsert(self, batch: DataFrame, key: str, scratch_dir: str, **options) -> None:
        """Store ``batch``, then see :meth:`upsert_stored`."""
        self.upsert_stored(store_batch(batch, self.date_col, scratch_dir), key, **options)

    def upsert_changes(self, batch: DataFrame, key: str, compared_by: tuple[str, ...],
                       searched: Column, scratch_dir: str) -> None:
        """Upsert a batch that recomputes many rows and changes few: the same as
        :meth:`upsert`, but only new and changed rows are stored and moved.

        ``compared_by`` are columns that tell rows apart as ``key`` does.  A batch dealt
        by them is compared with the table where it is; of the table's rows only
        these columns, the date and a hash move.  ``searched`` is true for all rows of
        the table that can have one of the batch's keys.
        """
        if not self.exists() or self.read().columns != batch.columns:
            self.upsert(batch, key, scratch_dir)
            return
        date_col, columns = self.date_col, batch.columns
        # Hashes skip NULLs, so which columns are NULL is hashed too.
        content = F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
        stored_rows = self.read().where(searched)
        old = stored_rows.select(
            *(F.col(name).alias(f"_old_{name}") for name in compared_by), F.col(date_col).alias("_old_date"), content.alias("_old"))
        same = reduce(and_, (F.col(name) == F.col(f"_old_{name}") for name in compared_by))
        changes = batch.join(old.hint("merge"), same, "left").where(~content.eqNullSafe(F.col("_old"))).select(
            *columns, "_old_date", F.col("_old").isNotNull().alias("_replaces"))
        stored = store_batch(changes, date_col, scratch_dir)
        changes = stored.read(self.spark)
        if compared_by != (key,):
            # Rows with a NULL among the compared columns have found no older one yet.
            unsure = reduce(or_, (F.col(name).isNull() for name in compared_by))
            older = stored_rows.where(unsure).select(key, F.col(date_col).alias("_found_date"), content.alias("_found"))
            late = changes.where(unsure).drop("_old_date", "_replaces").join(older, key, "left").where(
                ~content.eqNullSafe(F.col("_found"))).select(
                *columns, F.col("_found_date").alias("_old_date"), F.col("_found").isNotNull().alias("_replaces"))
            changes = changes.where(~unsure).unionByName(late)
        # Distinct dates only: bounded by the calendar, not by the data.
        moves = changes.groupBy(date_col, "_old_date", "_replaces").count().collect()
        dates = {row[date_col] for row in moves} | {row["_old_date"] for row in moves if row["_replaces"]}
        if dates:
            kept = without_keys(self.read().where(on_dates(date_col, dates)), changes.where("_replaces").select(key), key,
                                sum(row["count"] for row in moves if row["_replaces"]))
            self.replace(changes.select(*columns), dates, kept)

    def upsert_stored(self, stored: StoredBatch, key: str, keys_only_move_earlier: bool = False,
                      few_changes: bool = False, old_dates: Iterable | None = None) -> None:
        """Replace the rows whose key is in the batch, insert new keys, delete
        nothing else.  A key that moved to another date keeps no row on its old one.

        The table's columns become the batch's: new ones are NULL on older rows,
        dropped ones disappear.  A dropped column that comes back starts anew, for
        which all dates are written again.  Repeating an upsert changes nothing,
        and mends one that was stopped.

        With ``keys_only_move_earlier`` (as a session's start does when earlier
        events arrive) only dates from the batch's first on are searched for older
        rows.  ``few_changes`` is for batches that recompute rows of most dates:
        they are compared with the stored rows first, and dates without a new or
        changed row keep their files.  A caller who knows on which dates the table has
        older rows of the batch's keys gives these as ``old_dates``; none are searched then.
        """
        date_col, schema = self.date_col, stored.schema
        batch = stored.read(self.spark)
        if not self.exists():
            self.replace(batch)
            return
        incoming = set(partition_values(self.spark, stored.path, date_col, schema[date_col].dataType))
        if not incoming:
            return
        old = self.stored_rows(schema)
        shown, kept_columns = self.read().columns, self.spark.table(self._data).columns
        dates = set(incoming)
        if any(name in kept_columns and name not in shown for name in schema.fieldNames()):
            dates |= {row[0] for row in old.select(date_col).distinct().collect()}
        elif old_dates is not None:
            dates |= set(old_dates)
        else:
            searched = old
            if keys_only_move_earlier and None not in dates:
                searched = searched.where(F.col(date_col) >= F.lit(min(dates)))
            # Distinct dates only: bounded by the calendar, not by the data.
            if few_changes:
                changes = _changed_dates(batch, searched, key, date_col).collect()
                incoming = {row["new_date"] for row in changes}
                dates = incoming | {row["old_date"] for row in changes if row["replaces"]}
            else:
                found = searched.join(batch.select(key), key, "left_semi").select(date_col).distinct()
                dates |= {row[0] for row in found.collect()}
        if not dates:
            return
        batch = batch.where(on_dates(date_col, incoming))
        kept = old.where(on_dates(date_col, dates)).join(batch.select(key), key, "left_anti")
        self.replace(kept.select(*batch.columns).unionByName(batch), dates)


def _changed_dates(batch: DataFrame, target: DataFrame, key: str, date_col: str) -> DataFrame:
    """Dates of the batch rows that are new or differ from the stored row, and
    of the rows that these replace."""
    new, old = batch.alias("new"), target.alias("old")
    same = reduce(and_, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in batch.columns))
    return new.join(old, F.col(f"new.{key}") == F.col(f"old.{key}"), "left").where(~same).select(
        F.col(f"new.{date_col}").alias("new_date"), F.col(f"old.{date_col}").alias("old_date"),
        F.col(f"old.{key}").isNotNull().alias("replaces")).distinct()
