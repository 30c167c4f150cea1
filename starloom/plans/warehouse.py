"""The full build: staging, dimensions and facts in lineage order.

Staged events are written once, partitioned by event date, and every model
reads them back from Parquet, so the deduplicating shuffle runs once per build
and each model scans only the columns it needs. Every table is overwritten whole;
facts are written partitioned by their date and ordered by their filter columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import DEFAULT, Settings, configure, table_path
from starloom.operators import dimensions, events, orders, pageviews, quality, sessions, staging
from starloom.plans import tables
from starloom.sources import exports

STAGING_PARTITION = "event_date_dt"
STAGING_CLUSTER = ("event_name", "user_pseudo_id", "ga_session_id")

FACT_LAYOUT = {
    "fact_event": ("event_date_dt", ("event_name", "session_key", "user_key")),
    "fact_pageview": ("event_date_dt", ("user_key", "ga_session_id", "sk_page")),
    "fact_sessions": ("session_start_date", ("user_key", "traffic_key")),
    "fact_order": ("order_date", ("user_key", "traffic_key", "device_key", "geo_key")),
    "fact_order_item": ("order_date", ("user_key", "ga_session_id", "item_key")),
}


def write_staging(raw_daily: DataFrame, path: str) -> None:
    """Stage daily shards and write the published columns partitioned by event
    date, replacing the dates the load covers; a rerun over the same shards
    leaves the table unchanged."""
    staged = staging.staged_event_table(staging.stage_events_by_time(raw_daily))
    tables.write_dates_in_place(staged, path, STAGING_PARTITION, STAGING_CLUSTER, keep_other_dates=True)


def read_staging(spark: SparkSession, path: str, schema=None) -> DataFrame:
    return tables.read_table(spark, path, schema)


def build_tables(spark: SparkSession, raw_daily: DataFrame, root: str,
                 settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """Build and write all fifteen tables, ``root/<name>`` each; returns them as
    read back, with their columns even if they are empty."""
    configure(spark)
    built: dict[str, DataFrame] = {}
    wide = staging.stage_events_by_time(raw_daily).drop(*staging.BAG_COLUMNS)
    tables.write_dates_in_place(wide, f"{root}/stg_events", STAGING_PARTITION, STAGING_CLUSTER)
    st = built["stg_events"] = read_staging(spark, f"{root}/stg_events", wide.schema).select(*wide.columns)

    def rebuild(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        built[name] = tables.read_table(spark, f"{root}/{name}", df.schema)
        return built[name]

    items = rebuild("stg_items", staging.stage_items(st))
    rebuild("stg_users", dimensions.stage_users(st))
    rebuild("dim_date", dimensions.dim_date_for_events(st, settings.date_spine_future_days,
                                                       settings.fiscal_year_start_month))
    rebuild("dim_device", dimensions.dim_device(st))
    rebuild("dim_geo", dimensions.dim_geo(st))
    items_dim = rebuild("dim_items", dimensions.dim_items(items, settings.as_of, settings.items_active_days))
    rebuild("dim_page", dimensions.dim_page(st))
    rebuild("dim_traffic", dimensions.dim_traffic(st))
    rebuild("dim_user", dimensions.dim_user(st))

    facts = {
        "fact_event": events.fact_event(st, settings.conversion_events),
        "fact_pageview": pageviews.fact_pageview(st),
        "fact_sessions": sessions.fact_sessions(st, settings.conversion_events),
        "fact_order": orders.fact_order(st),
        "fact_order_item": orders.fact_order_item(st, items_dim),
    }
    for name, df in facts.items():
        partition_col, cluster = FACT_LAYOUT[name]
        # Events come row by row from staging files, which hold a date each.
        write = tables.write_dates_in_place if name == "fact_event" else tables.write_partitioned
        write(df, f"{root}/{name}", partition_col, cluster)
        built[name] = tables.read_table(spark, f"{root}/{name}", df.schema).select(*df.columns)
    return built


def table_counts(built: dict[str, DataFrame]) -> DataFrame:
    """Row count of every written table, read from storage."""
    parts = [
        table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, table in built.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def build_all(spark: SparkSession, raw_daily: DataFrame, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Full refresh of every table; returns each table's name and row count."""
    return table_counts(build_tables(spark, raw_daily, root, settings))


def full_refresh(spark: SparkSession, raw: DataFrame, root: str, settings: Settings) -> DataFrame:
    """Rebuild every table below ``root`` with ``settings``; returns each table's
    rows and, where it has any, its conversions."""
    built = build_tables(spark, exports.scan_daily_shards(raw, settings.start_date), root, settings)
    conversions = {"fact_event": F.count_if("is_conversion"), "fact_sessions": F.coalesce(F.sum("conversions"), F.lit(0))}
    return reduce(DataFrame.unionByName, (
        table.agg(
            F.count("*").alias("table_rows"), conversions.get(name, F.lit(None)).cast("long").alias("conversions"))
        .select(F.lit(name).alias("table_name"), "table_rows", "conversions")
        for name, table in built.items()))


def declared_checks(raw: DataFrame, snapshots: DataFrame, t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The not-null, unique and relationship checks declared on the sources
    and on the built tables, each as a DataFrame of failing rows."""
    checks: dict[str, DataFrame] = {}
    slim_raw = raw.drop("event_params", "user_properties", "items")
    for col in ("event_date", "event_timestamp", "event_name", "user_pseudo_id"):
        checks[f"web_events.not_null.{col}"] = quality.null_rows(slim_raw, col)
    checks["user_snapshots.not_null.pseudo_user_id"] = quality.null_rows(snapshots, "pseudo_user_id")
    checks["user_snapshots.unique.pseudo_user_id"] = quality.duplicate_rows(snapshots, "pseudo_user_id")
    not_null = {
        "stg_events": ("event_id", "event_date_dt", "event_timestamp_utc", "event_name", "user_pseudo_id"),
        "stg_items": ("event_id", "item_index", "item_key", "event_item_key"),
        "stg_users": ("user_key", "user_pseudo_id"),
        "fact_event": ("event_id", "user_key", "date_key", "event_timestamp_utc"),
        "fact_pageview": ("event_id", "page_key", "user_key", "session_key", "date_key"),
        "fact_sessions": (
            "session_key", "user_key", "session_start_ts", "date_key", "user_pseudo_id", "ga_session_id"),
        "fact_order": ("order_key", "transaction_id", "order_ts", "date_key", "user_key"),
        "fact_order_item": (
            "order_item_key", "order_key", "item_key", "date_key", "user_key", "transaction_id"),
        "dim_device": ("device_key", "device_category", "os", "browser"), "dim_geo": ("geo_key",), "dim_items": ("item_key",),
        "dim_traffic": ("traffic_key", "source", "medium"), "dim_page": ("page_key",), "dim_user": ("user_key",),
        "dim_date": ("date_key",),
    }
    unique = {
        "stg_events": "event_id", "stg_items": "event_item_key", "stg_users": "user_key",
        "fact_event": "event_id", "fact_pageview": "event_id", "fact_sessions": "session_key",
        "fact_order": "order_key", "fact_order_item": "order_item_key", "dim_device": "device_key",
        "dim_geo": "geo_key", "dim_items": "item_key", "dim_traffic": "traffic_key",
        "dim_page": "page_key", "dim_user": "user_key", "dim_date": "date_key",
    }
    for name, cols in not_null.items():
        for col in cols:
            checks[f"{name}.not_null.{col}"] = quality.null_rows(t[name], col)
    for name, col in unique.items():
        checks[f"{name}.unique.{col}"] = quality.duplicate_rows(t[name], col)
    relationships = (
        ("stg_items", "event_id", "stg_events", "event_id"),
        ("fact_pageview", "page_key", "dim_page", "page_key"),
        ("fact_order_item", "order_key", "fact_order", "order_key"),
        ("fact_order_item", "item_key", "dim_items", "item_key"),
        ("fact_event", "device_key", "dim_device", "device_key"),
        ("fact_event", "geo_key", "dim_geo", "geo_key"),
        ("fact_sessions", "traffic_key", "dim_traffic", "traffic_key"),
        ("fact_event", "date_key", "dim_date", "date_key"),
    )
    for child, col, parent, field in relationships:
        checks[f"{child}.relationship.{col}"] = quality.check_relationships(
            t[child].select(*{col, _key_of(child)}), col, t[parent], field)
    return checks


def _key_of(table: str) -> str:
    return {
        "stg_items": "event_item_key", "fact_pageview": "event_id", "fact_order_item": "order_item_key",
        "fact_event": "event_id", "fact_sessions": "session_key",
    }[table]


def data_quality_run(spark: SparkSession, data_dir: str, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Build every table, then run all declared checks; failing rows are stored
    and the report warns instead of stopping."""
    configure(spark)
    raw = exports.read_events(spark, table_path(data_dir, "web_events"))
    snaps = exports.read_user_snapshots(spark, table_path(data_dir, "user_snapshots"))
    built = build_tables(spark, exports.scan_daily_shards(raw, settings.start_date), f"{root}/tables", settings)
    return quality.quality_report(spark, declared_checks(raw, snaps, built), f"{root}/failing")
