"""Runnable jobs: each takes a Spark session and the folder holding the raw
exports (``web_events``, ``web_events_intraday``, ``user_snapshots`` as
Parquet) and returns the job's result as a DataFrame.

Jobs that maintain tables write under a fresh folder below the cluster's
``spark.checkpoint.dir`` and return the table as read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import DEFAULT, configure, materialize, new_run_dir, table_path
from starloom.functions import keys, params, urls
from starloom.operators import (
    baskets,
    dimensions,
    events,
    journeys,
    orders,
    pageviews,
    quality,
    reports,
    sessions,
    snapshots,
    staging,
    visits,
)
from starloom.plans import loads, snapshot_loads, staging_loads, tables, warehouse
from starloom.plans.dated_tables import DatedTable
from starloom.plans.staging_loads import EventStaging, on_days
from starloom.sources import exports
from starloom.streaming import intraday

RAW_ID_COLUMNS = ("user_pseudo_id", "event_timestamp", "event_name", "event_bundle_sequence_id", "table_suffix")
VIEWS = ("page_view",)


# ---------------------------------------------------------------- inputs


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the daily event export, as stored."""
    configure(spark)
    return exports.read_events(spark, table_path(data_dir, "web_events"))


def raw_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the intraday export, as stored."""
    configure(spark)
    return exports.read_events(spark, table_path(data_dir, "web_events_intraday"))


def raw_daily(spark: SparkSession, data_dir: str, start_date: str = DEFAULT.start_date) -> DataFrame:
    """Daily shards from ``start_date`` on (intraday and malformed suffixes skipped)."""
    return exports.scan_daily_shards(raw_events(spark, data_dir), start_date)


def staged(spark: SparkSession, data_dir: str, names: tuple[str, ...] = (), **derived: Column) -> DataFrame:
    """The staged events (wide form), computed lazily from the daily shards, with
    ``derived`` columns.  With ``names`` only events called so are staged: copies of
    an event share its name, so the others can go before copies are sought."""
    raw = raw_daily(spark, data_dir)
    return staging.stage_events(raw.where(F.col("event_name").isin(*names)) if names else raw, **derived)


def staged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines of the staged events."""
    return staging.stage_items(staged(spark, data_dir))


def user_snapshots_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily user snapshots, as stored."""
    configure(spark)
    return exports.read_user_snapshots(spark, table_path(data_dir, "user_snapshots"))


# ---------------------------------------------------------------- sources


def scan_daily_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shards from the start date on, with each row's shard date; the
    intraday export is read too, but its suffixes never qualify."""
    both = raw_events(spark, data_dir).unionByName(raw_intraday(spark, data_dir))
    return exports.scan_daily_shards(both, DEFAULT.start_date).select(
        "table_suffix", "shard_date", "event_date", "event_timestamp", "event_name",
        "user_pseudo_id", "event_bundle_sequence_id",
    )


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events inside the default 7-day window ending at the as-of date."""
    return events.lookback_filter(
        staged(spark, data_dir), DEFAULT.as_of_date, DEFAULT.session_lookback_days
    ).select("event_id", "event_date_dt", "event_name")


# ---------------------------------------------------------------- parameters and keys


def extract_string_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page location, title, engagement time and value of each raw row as text, falling back across value slots."""
    ep = "event_params"
    return raw_events(spark, data_dir).select(
        *RAW_ID_COLUMNS,
        *[params.param_str(ep, k).alias(k) for k in ("page_location", "page_title", "engagement_time_msec", "value")],
    )


def extract_int_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement time, session id and number and scroll depth of each raw row as integers (double slot rounded)."""
    ep = "event_params"
    return raw_events(spark, data_dir).select(
        *RAW_ID_COLUMNS,
        *[params.param_int(ep, k).alias(k)
          for k in ("engagement_time_msec", "ga_session_id", "ga_session_number", "percent_scrolled")],
    )


def extract_typed_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session id and number (int slot) and transaction id and currency (string slot) of each raw row, no fallback."""
    ep = "event_params"
    return raw_events(spark, data_dir).select(
        *RAW_ID_COLUMNS,
        params.param_slot(ep, "ga_session_id", "int").alias("ga_session_id"),
        params.param_slot(ep, "ga_session_number", "int").alias("ga_session_number"),
        params.param_slot(ep, "transaction_id", "string").alias("transaction_id"),
        params.param_slot(ep, "currency", "string").alias("currency"),
    )


def pivot_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller-style pivot of five parameters, each from its chosen slot, one row per staged event."""
    spec = [("page_location", "string"), ("ga_session_id", "int"), ("engagement_time_msec", "auto"),
            ("value", "double", "param_value"), ("percent_scrolled", "int")]
    pivoted = F.struct(*params.pivot_columns("event_params", spec))
    return staged(spark, data_dir, pivoted=pivoted).select("event_id", "pivoted.*")


def pivot_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default 54-column pivot of each staged event's parameters (events with an empty bag skipped)."""
    pivoted = F.when(F.size("event_params") > 0, F.struct(*params.pivot_columns("event_params", params.DEFAULT_EVENT_PARAMS)))
    return staged(spark, data_dir, pivoted=pivoted).where("pivoted IS NOT NULL").select("event_id", "pivoted.*")


def pivot_user_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default 16-column pivot of each staged event's user properties (empty bags skipped)."""
    pivoted = F.when(F.size("user_properties") > 0, F.struct(*params.pivot_columns("user_properties", params.DEFAULT_USER_PROPERTIES)))
    return staged(spark, data_dir, pivoted=pivoted).where("pivoted IS NOT NULL").select("event_id", "pivoted.*")


def flatten_event_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device, geo, app, traffic-source, hostname and ecommerce fields of each raw row as prefixed columns."""
    return raw_events(spark, data_dir).select(*RAW_ID_COLUMNS, *staging.struct_columns())


def convert_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microsecond epochs of each raw row as UTC timestamps and the export date as a date."""
    return raw_events(spark, data_dir).select(*RAW_ID_COLUMNS, *staging.time_columns()).select(
        *RAW_ID_COLUMNS, "event_date_dt", "event_timestamp_utc", "event_previous_timestamp_utc",
        "user_first_touch_timestamp_utc", "event_server_timestamp_utc",
    )


def add_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surrogate event key of each raw row (equal identifying fields give equal keys in any shard)."""
    return raw_events(spark, data_dir).select(*RAW_ID_COLUMNS, staging.event_id_column().alias("event_id"))


def add_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product keys of every distinct (item id, name, variant) seen on product lines."""
    items = raw_events(spark, data_dir).select(F.explode("items").alias("it"))
    distinct = (
        items.where(F.col("it.item_id").isNotNull())
        .select(F.col("it.item_id").alias("item_id"), F.col("it.item_name").alias("item_name"),
                F.col("it.item_variant").alias("item_variant"))
        .distinct()
    )
    return distinct.withColumn("item_key", keys.item_key("item_id", "item_name", "item_variant"))


def add_device_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized device fingerprint key of each staged event."""
    return staging.event_context_keys(staged(spark, data_dir)).select("event_id", "device_key")


def add_geo_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (country, region, city) location key of each staged event."""
    return staging.event_context_keys(staged(spark, data_dir)).select("event_id", "geo_key")


def add_traffic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The acquisition fingerprint key of each staged event."""
    return staging.event_context_keys(staged(spark, data_dir)).select("event_id", "traffic_key")


def add_entity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, user, session and canonical page keys of each staged event."""
    return events.with_keys(staged(spark, data_dir)).select(
        "event_id", "date_key", "user_key", "session_key", "page_key")


def add_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and order-line keys of every purchase line (resends share keys)."""
    return orders.fact_keys_for_lines(staged(spark, data_dir))


# ---------------------------------------------------------------- URLs


def _page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_events(spark, data_dir).select(params.param_str("event_params", "page_location").alias("url"))
    return raw.where(F.col("url").isNotNull()).distinct()


def split_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, normalized path and query of every distinct page URL."""
    u = F.col("url")
    return _page_urls(spark, data_dir).select(
        "url", urls.url_host(u).alias("host"), urls.url_path(u).alias("path"), urls.url_query(u).alias("query"))


def strip_tracking_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query of every distinct page URL with tracking and click-id parameters removed."""
    q = urls.url_query(F.col("url"))
    return _page_urls(spark, data_dir).select("url", q.alias("query"), urls.strip_tracking(q).alias("query_clean"))


def canonical_page_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical domain, path, clean query and page key of every distinct page URL."""
    return dimensions.url_components(_page_urls(spark, data_dir)).select(
        "url", "page_domain", "path", "query_clean", "page_key")


# ---------------------------------------------------------------- staging


def staging_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the daily shards into a date-partitioned table, run the load a
    second time to show it changes nothing, and read the table back."""
    run_dir = new_run_dir(spark, "staging")
    path = f"{run_dir}/stg_events"
    for _ in range(2):
        warehouse.write_staging(raw_daily(spark, data_dir), path)
    return warehouse.read_staging(spark, path).select(*staging.STAGED_EVENT_COLUMNS)


def staging_items_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product line with an item id, with item and line keys."""
    return staged_items(spark, data_dir).select(*staging.STAGED_ITEM_COLUMNS)


def staging_users_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client: first and last activity, device and location of the latest event."""
    return dimensions.stage_users(staged(spark, data_dir))


def exclude_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events without the excluded names (session_start, first_visit, scroll)."""
    return events.exclude_events(staged(spark, data_dir), DEFAULT.excluded_events).select("event_id", "event_name")


# ---------------------------------------------------------------- dimensions


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar spanning the staged events' dates and a year ahead."""
    return dimensions.dim_date_for_events(staged(spark, data_dir), DEFAULT.date_spine_future_days,
                                          DEFAULT.fiscal_year_start_month)


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device dimension: normalized fingerprints, latest attributes, classes and activity."""
    return dimensions.dim_device(staged(spark, data_dir))


def classify_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser family and mobile / tablet / desktop flags of each device fingerprint."""
    return dim_device(spark, data_dir).select(
        "device_key", "device_category", "browser", "browser_family", "is_mobile", "is_tablet", "is_desktop")


def os_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per raw operating-system value with its OS family."""
    return dimensions.os_family_counts(staged(spark, data_dir))


def dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension at (country, region, city) grain with activity rollups."""
    return dimensions.dim_geo(staged(spark, data_dir))


def geo_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most specific known level and EU membership of each location."""
    return dimensions.geo_attributes(dim_geo(spark, data_dir))


def dim_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension: latest attributes, first and last seen, price statistics, recent activity."""
    return dimensions.dim_items(staged_items(spark, data_dir), DEFAULT.as_of, DEFAULT.items_active_days)


def item_catalog_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned names, category path and deepest category of each product."""
    return dimensions.item_catalog_attributes(dim_items(spark, data_dir))


def item_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated median and 90th percentile of observed prices per product."""
    return dimensions.item_price_percentiles(staged_items(spark, data_dir))


def item_price_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of observed prices per product (bounded rank error)."""
    return dimensions.item_price_percentiles_approx(staged_items(spark, data_dir))


def dim_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page dimension: canonical pages seen in page views, latest title and view counts."""
    return dimensions.dim_page(staged(spark, data_dir))


def dim_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The acquisition dimension: normalized fingerprints, display names, channel and activity."""
    return dimensions.dim_traffic(staged(spark, data_dir))


def classify_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default channel group, source host and paid / non-paid flags of each traffic fingerprint."""
    fingerprints = dim_traffic(spark, data_dir).select("traffic_key", *dimensions.TRAFFIC_GRAIN)
    return dimensions.classify_channels(fingerprints).select(
        "traffic_key", "channel_grouping", "source_host", "is_paid", "is_nonpaid")


def traffic_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per acquisition fingerprint."""
    return dimensions.traffic_session_counts(staged(spark, data_dir))


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension: activity, latest device and location and latest signed-in customer id."""
    return dimensions.dim_user(staged(spark, data_dir))


# ---------------------------------------------------------------- facts


def fact_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event fact: one narrow row per event with context keys and page attributes."""
    return events.fact_event(staged(spark, data_dir))


def fact_pageview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pageview fact: context keys, in-session order, time on page, entrances and exits."""
    return pageviews.fact_pageview(staged(spark, data_dir, VIEWS))


def pageview_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """View number, next view time, time on page and entrance / exit flags of each page view."""
    views = pageviews.pageviews(staged(spark, data_dir, VIEWS)).select(
        "event_id", "user_pseudo_id", "ga_session_id", "event_timestamp_utc")
    return pageviews.pageview_sequence(views).select(
        "event_id", "view_number_in_session", "next_pageview_ts", "time_on_page_sec", "is_entrance", "is_exit")


def time_since_first_pageview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the same client's first page view, for each page view."""
    views = pageviews.pageviews(staged(spark, data_dir, VIEWS)).select(
        "event_id", "user_pseudo_id", "event_timestamp_utc")
    return pageviews.time_since_first_pageview(views).select(
        "event_id", "user_first_pageview_ts", "time_from_first_pageview_sec")


def pageview_page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical domain, path and clean query on each pageview.

    The page key is a hash of exactly these components, so they are derived
    from the pageview's own URL instead of a lookup in the page dimension.
    """
    views = pageviews.pageviews(staged(spark, data_dir, VIEWS)).select("event_id", F.col("page_location").alias("url"))
    comp = dimensions.url_components(views)
    present = F.col("url").isNotNull()
    return comp.select(
        "event_id",
        F.when(present, F.col("page_key")).alias("page_key"),
        F.when(present, F.col("page_domain")).alias("page_domain"),
        F.when(present, F.col("path")).alias("page_path"),
        F.when(present, F.col("query_clean")).alias("page_query_clean"),
    )


def session_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device, location and traffic of each session's earliest event, and its session number."""
    return sessions.session_first_touch(staged(spark, data_dir))


def session_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location, title, path and host of each session's first page view."""
    return sessions.session_landing_page(staged(spark, data_dir))


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, events, pageviews, engagement, conversions, transactions and revenue per session."""
    return sessions.session_rollup(staged(spark, data_dir))


def fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session fact: first touch, landing page, rollups, duration and engagement flag."""
    return sessions.fact_sessions(staged(spark, data_dir))


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest purchase event's version of each (transaction, line position)."""
    return orders.dedupe_order_lines(orders.purchase_lines(staged(spark, data_dir))).select(
        "transaction_id", "item_index", "event_id", "item_key", "product_item_id", "item_price",
        "item_quantity", "item_revenue")


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct products, quantity and item revenue per purchased transaction."""
    return orders.order_item_rollup(orders.dedupe_order_lines(orders.purchase_lines(staged(spark, data_dir))))


def order_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded value (event total, else line revenue) and quantity per refunded transaction."""
    return orders.order_refunds(staged(spark, data_dir))


def order_line_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded quantity and revenue per (transaction, product key)."""
    return orders.order_line_refunds(staged(spark, data_dir))


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact: one row per transaction from its latest purchase, with lines, refunds and flags."""
    return orders.fact_order(staged(spark, data_dir, orders.ORDER_EVENTS))


def fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line fact: latest lines with product attributes, refunds, net amounts and unit prices."""
    st = staged(spark, data_dir)
    items_dim = dimensions.dim_items(staging.stage_items(st), DEFAULT.as_of, DEFAULT.items_active_days)
    return orders.fact_order_item(st, items_dim)


# ---------------------------------------------------------------- quality


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the export's declared not-null columns."""
    return quality.check_not_null(raw_events(spark, data_dir),
                                  ("event_date", "event_timestamp", "event_name", "user_pseudo_id"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot client ids found in more than one row, with their counts."""
    return quality.check_unique(user_snapshots_table(spark, data_dir), "pseudo_user_id")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pageviews whose page key has no page-dimension row."""
    st = staged(spark, data_dir)
    views = events.with_keys(pageviews.pageviews(st)).select("event_id", "page_key")
    return quality.check_relationships(views, "page_key", dimensions.dim_page(st), "page_key").select(
        "event_id", "page_key")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device categories outside desktop / mobile / tablet, with row counts."""
    raw = raw_events(spark, data_dir).select(F.col("device.category").alias("device_category"))
    return quality.check_accepted_values(raw, "device_category", DEFAULT.accepted_device_categories)


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest event and staleness in hours of the daily and intraday exports at the as-of time."""
    return quality.check_freshness(
        {"web_events": raw_events(spark, data_dir), "web_events_intraday": raw_intraday(spark, data_dir)},
        "event_timestamp", DEFAULT.as_of, DEFAULT.max_stale_hours,
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven fixed checks; failing rows are stored and counted, never fatal."""
    raw = raw_events(spark, data_dir)
    st = staged(spark, data_dir)
    views = events.with_keys(pageviews.pageviews(st)).select("event_id", "page_key")
    checks = {
        "not_null_event_date": quality.null_rows(raw, "event_date"),
        "not_null_user_pseudo_id": quality.null_rows(raw, "user_pseudo_id"),
        "unique_pseudo_user_id": quality.duplicate_rows(user_snapshots_table(spark, data_dir), "pseudo_user_id"),
        "unique_event_id": quality.duplicate_rows(staging.staged_event_table(st), "event_id"),
        "not_null_page_key": quality.null_rows(views, "page_key"),
        "relationship_page_key": quality.check_relationships(views, "page_key", dimensions.dim_page(st), "page_key"),
        "accepted_platform": quality.rejected_rows(raw.drop("event_params", "user_properties", "items"),
                                                   "platform", DEFAULT.accepted_platforms),
    }
    return quality.quality_report(spark, checks, f"{new_run_dir(spark, 'quality')}/failing")


def data_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table, run all declared checks, store failing rows and report warnings."""
    return warehouse.data_quality_run(spark, data_dir, new_run_dir(spark, "dq"))


# ---------------------------------------------------------------- table maintenance


def overwrite_dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension and publish it twice over the same table
    name; the second build fully replaces the first."""
    root = new_run_dir(spark, "dims")
    name = "dim_geo_" + root.rsplit("-", 1)[-1]
    for _ in range(2):
        out = tables.publish_table(spark, dim_geo(spark, data_dir), name, root)
    return out


def write_clustered_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event fact written partitioned by date and sorted by its filter columns, read back."""
    path = f"{new_run_dir(spark, 'clustered')}/fact_event"
    fact = fact_event(spark, data_dir)
    tables.write_partitioned(fact, path, "event_date_dt", ("event_name", "session_key", "user_key"))
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def _staged_before_and_from(spark, data_dir, cutoff: str):
    raw = raw_daily(spark, data_dir)
    before = staging.stage_events(raw.where(F.col("table_suffix") < cutoff))
    after = staging.stage_events(raw.where(F.col("table_suffix") >= cutoff))
    return before, after


def merge_upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows of the shards from 2025-02-15 on into a table of
    the staged rows before it; the merge runs twice."""
    run_dir = new_run_dir(spark, "merge")
    table = DatedTable.of_run(spark, "stg_events", run_dir, "event_date_dt")
    before, after = (staging.staged_event_table(part) for part in _staged_before_and_from(spark, data_dir, "20250215"))
    table.replace(before)
    # Copies of an event share its time. Days are bounded by the calendar.
    day = F.to_date(F.timestamp_micros("event_timestamp"))
    days = raw_daily(spark, data_dir).where(F.col("table_suffix") >= "20250215").select(day).distinct().collect()
    for _ in range(2):
        table.upsert_changes(after, "event_id", ("event_id",), on_days([row[0] for row in days]), f"{run_dir}/scratch")
    return table.read()


def overwrite_event_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2025-02-01 to 2025-02-09 of an event fact built from shards
    before 2025-02-10, replacing only those date partitions."""
    path = f"{new_run_dir(spark, 'backfill')}/fact_event"
    raw = raw_daily(spark, data_dir)
    target = events.fact_event(staging.stage_events(raw.where(F.col("table_suffix") < "20250210")))
    tables.write_partitioned(target, path, "event_date_dt", ("event_name", "session_key", "user_key"))
    full = events.fact_event(staging.stage_events(raw))
    batch = full.where(F.col("event_date_dt").between(dt.date(2025, 2, 1), dt.date(2025, 2, 9)))
    tables.overwrite_partitions(batch, path, "event_date_dt", ("event_name", "session_key", "user_key"))
    return spark.read.schema(target.schema).parquet(path).select(*target.columns)


def sync_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch whose columns differ from the target's: the result takes
    the batch's columns, old rows reading NULL in the new one."""
    run_dir = new_run_dir(spark, "sync")
    table = DatedTable.of_run(spark, "events", run_dir, "event_date_dt")
    before, after = _staged_before_and_from(spark, data_dir, "20250215")
    existing = before.select("event_id", "event_date_dt", "event_name", "page_title")
    batch = after.select("event_id", "event_date_dt", "event_name", "user_pseudo_id")
    table.replace(existing)
    table.upsert(batch, "event_id", f"{run_dir}/scratch")
    return table.read().select(*batch.columns)


def fact_event_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads of the event fact (3-day window), then a repeated load; the table read back."""
    return loads.replay_daily_loads(spark, raw_daily(spark, data_dir), loads.FACT_EVENT,
                                    new_run_dir(spark, "fact-event-loads"))


def fact_sessions_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads of the session fact (7-day window), recomputing touched sessions."""
    return loads.replay_daily_loads(spark, raw_daily(spark, data_dir), loads.FACT_SESSIONS,
                                    new_run_dir(spark, "fact-sessions-loads"))


def fact_pageview_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads of the pageview fact (14-day window), recomputing touched clients."""
    return loads.replay_daily_loads(spark, raw_daily(spark, data_dir), loads.FACT_PAGEVIEW,
                                    new_run_dir(spark, "fact-pageview-loads"))


def fact_order_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads of the order fact (14-day window), recomputing touched transactions."""
    return loads.replay_daily_loads(spark, raw_daily(spark, data_dir), loads.FACT_ORDER,
                                    new_run_dir(spark, "fact-order-loads"))


def fact_order_item_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily loads of the order-line fact (14-day window), recomputing touched transactions."""
    return loads.replay_daily_loads(spark, raw_daily(spark, data_dir), loads.FACT_ORDER_ITEM,
                                    new_run_dir(spark, "fact-order-item-loads"))


def full_star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all fifteen tables in lineage order; returns each table's row count."""
    return warehouse.build_all(spark, raw_daily(spark, data_dir), new_run_dir(spark, "warehouse"))


#: Names under which the refresh report lists the staging tables.
STAGING_JOBS = {"stg_events": "staging_events_load", "stg_items": "staging_items_build", "stg_users": "staging_users_build"}


def full_refresh_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables, then refresh them in the same place from February on with
    other conversion events; rows and conversions of each table but the calendar."""
    root, raw = new_run_dir(spark, "refresh"), raw_events(spark, data_dir)
    warehouse.build_tables(spark, raw_daily(spark, data_dir), root)
    settings = replace(DEFAULT, start_date="20250201", conversion_events=("purchase", "sign_up"))
    return warehouse.full_refresh(spark, raw, root, settings).where("table_name != 'dim_date'").replace(
        STAGING_JOBS, subset=["table_name"])


# ---------------------------------------------------------------- snapshots


def user_snapshot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent snapshot of each client."""
    return snapshots.user_snapshot_current(user_snapshots_table(spark, data_dir))


def user_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each client's signed-in id, kept as a table: the last
    week's snapshots are loaded one date at a time over a first load of the others."""
    run_dir = new_run_dir(spark, "snapshot-history")
    history = DatedTable.of_run(spark, "user_snapshot_history", run_dir, snapshot_loads.OPENED)
    return snapshot_loads.replay_snapshots(
        history, user_snapshots_table(spark, data_dir), f"{run_dir}/scratch", loads=7)


# ---------------------------------------------------------------- marts


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, engaged sessions and session revenue per session start date."""
    return reports.daily_session_summary(fact_sessions(spark, data_dir))


def channel_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, engagement, conversions, transactions and revenue per day and channel."""
    return reports.channel_daily_performance(fact_sessions(spark, data_dir))


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, engaged and other sessions, conversions and revenue per landing page."""
    return reports.landing_page_performance(fact_sessions(spark, data_dir))


def product_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List views, cart additions, purchased and refunded quantity and revenue per day and product."""
    return reports.product_daily_performance(staged_items(spark, data_dir))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked clients, orders and net revenue per signed-in customer id."""
    st = staged(spark, data_dir)
    return reports.customer_value_summary(dimensions.dim_user(st), orders.fact_order(st))


def order_refund_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, refunded orders, gross and net revenue and mismatched orders per order date."""
    return reports.order_refund_daily(fact_order(spark, data_dir))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct clients per event date."""
    return reports.daily_active_users_approx(staged(spark, data_dir))


def _session_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.session_traffic(staged(spark, data_dir, own=journeys.own_traffic()))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that view a product, add one to the cart, begin the checkout and buy, per day and device category."""
    return journeys.purchase_funnel(staged(spark, data_dir))


def sessions_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits told from pauses of over 30 minutes, with the events that carry no session id."""
    return visits.sessions_by_inactivity(staged(spark, data_dir))


def session_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, conversions and revenue by the client's first channel and the session's own."""
    return journeys.session_channel_attribution(_session_traffic(spark, data_dir))


def campaign_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue per channel and campaign by first touch, last touch and equal shares."""
    return journeys.campaign_order_attribution(_session_traffic(spark, data_dir), fact_order(spark, data_dir))


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients by the week they were first seen in, and how many return and order in each later week."""
    # Copies of an event share its client and time, so they add no active week.
    seen = staging.event_projection(raw_daily(spark, data_dir))
    return journeys.acquisition_cohorts(seen, fact_order(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance."""
    lines = orders.dedupe_order_lines(orders.purchase_lines(staged(spark, data_dir)))
    return baskets.products_bought_together(lines.select(F.col("transaction_id").alias("order_key"), "product_item_id"))


def pageview_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits, exit rate and median time on page per canonical page and day."""
    return reports.pageview_exit_pages(fact_pageview(spark, data_dir))


def parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters and user properties that each event carries, with value types and dates."""
    bags = {bag: params.filled_slots(bag) for bag in ("event_params", "user_properties")}
    return reports.parameter_catalog(staged(spark, data_dir, **bags))


def daily_event_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events per name against the week before; anomalous days are stored and logged."""
    found = materialize(reports.daily_event_anomalies(staged(spark, data_dir)))
    quality.store_warnings({"daily_event_anomalies": found.where("is_anomaly")}, f"{new_run_dir(spark, 'anomalies')}/failing")
    return found


# ---------------------------------------------------------------- streams


def intraday_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the intraday export into staging, load the daily shards over it,
    then restart the stream from its checkpoint; returns the staging table."""
    configure(spark)
    run_dir = new_run_dir(spark, "intraday")
    loaded = _event_staging(spark, run_dir)
    sink = intraday.StagingSink(loaded, f"{run_dir}/scratch")
    source = table_path(data_dir, "web_events_intraday")
    intraday.run_intraday_ingest(spark, source, sink, f"{run_dir}/checkpoint")
    shards = raw_daily(spark, data_dir).select("table_suffix").distinct().collect()
    loaded.load(staging.staged_event_table(staged(spark, data_dir)), [row[0] for row in shards], f"{run_dir}/scratch")
    intraday.run_intraday_ingest(spark, source, sink, f"{run_dir}/checkpoint")
    return loaded.table.read()


def _event_staging(spark: SparkSession, run_dir: str) -> EventStaging:
    return EventStaging(DatedTable.of_run(spark, "stg_events", run_dir, "event_date_dt", warehouse.STAGING_CLUSTER),
                        f"{run_dir}/loaded-shards")


def staging_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every intraday and daily shard in a run of its own, in order of their
    dates; one row per load says how many rows the staging table has after it,
    how many are intraday rows, and how many late events the shard brought."""
    run_dir = new_run_dir(spark, "staging-loads")
    raw = raw_events(spark, data_dir).unionByName(raw_intraday(spark, data_dir))
    return staging_loads.replay_loads(spark, raw, _event_staging(spark, run_dir), run_dir)


def intraday_session_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session rollups of the intraday stream, after a restart from the
    checkpoint; returns the rollup table."""
    configure(spark)
    run_dir = new_run_dir(spark, "intraday-sessions")
    source = table_path(data_dir, "web_events_intraday")
    rollups = DatedTable.of_run(spark, "session_rollups", run_dir, "session_start_date")
    sink = intraday.SessionRollupSink(_event_staging(spark, run_dir), rollups, f"{run_dir}/scratch")
    for _ in range(2):
        intraday.run_intraday_ingest(spark, source, sink, f"{run_dir}/checkpoint")
    cols = (*sessions.SESSION_KEYS, *sessions.ROLLUP_COLUMNS)
    return rollups.read().select(*cols)
