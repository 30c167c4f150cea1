"""Writing tables: whole replacement behind a catalog switch, clustered
layouts and backfills of chosen dates.  Tables that are loaded day by day are in
``dated_tables``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a written table, optionally with the current explicit schema so
    that partitions written before a column change read consistently."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Replace a table in full without readers ever seeing a partial write.

    Each build goes to a fresh version folder; only when it is complete does
    the catalog entry switch to it, in one metadata update. Readers that go
    through the table name see either the old or the new contents.
    """
    version_path = f"{root}/{name}/version-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version_path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version_path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=version_path, source="parquet")
    return spark.table(name)


def write_partitioned(df: DataFrame, path: str, partition_col: str,
                      cluster_cols: tuple[str, ...] = ()) -> None:
    """Write partitioned by date, rows within each file ordered by the
    clustering columns so min/max statistics prune row groups on them.

    Rows are first spread by range over (date, clustering columns), so each
    date's rows go to a few writers in order instead of every task writing a
    small file for every date.
    """
    order = (partition_col, *cluster_cols)
    (
        df.repartitionByRange(*[F.col(c) for c in order])
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        # Dates without new rows go too, whatever the cluster's default is.
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_dates_in_place(df: DataFrame, path: str, partition_col: str, cluster_cols: tuple[str, ...] = (),
                         keep_other_dates: bool = False) -> None:
    """Write rows whose partitions already hold few dates each, without another
    shuffle; rows within each file are ordered by the clustering columns."""
    (
        df.sortWithinPartitions(partition_col, *cluster_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_dates else "static")
        .partitionBy(partition_col)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, partition_col: str,
                         cluster_cols: tuple[str, ...] = ()) -> None:
    """Replace only the partitions present in ``df``; other dates stay."""
    order = (partition_col, *cluster_cols)
    (
        df.repartitionByRange(*[F.col(c) for c in order])
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def partition_values(spark: SparkSession, path: str, partition_col: str, data_type) -> list:
    """Values of ``partition_col`` that have a folder under ``path``, read from
    the file system listing (no Spark job)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{partition_col}="
    raw = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            raw.append(jvm.java.net.URLDecoder.decode(name[len(prefix):], "UTF-8"))
    return [_parse_partition_value(v, data_type) for v in raw]


def _parse_partition_value(text: str, data_type):
    from pyspark.sql.types import DateType, IntegerType, LongType, StringType

    if text == "__HIVE_DEFAULT_PARTITION__":
        return None
    if isinstance(data_type, DateType):
        return dt.date.fromisoformat(text)
    if isinstance(data_type, (IntegerType, LongType)):
        return int(text)
    if isinstance(data_type, StringType):
        return text
    raise TypeError(f"unsupported partition column type {data_type}")
