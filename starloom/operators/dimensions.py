"""Dimensions: date, device, geography, product, page, traffic and user.

Each dimension is one aggregate over staged rows. Aggregates combine map-side
before their shuffle, so a hot dimension value (one browser, one country)
costs no more than a cold one. Classification rules run after aggregation,
once per dimension row instead of once per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import keys, labels, urls
from starloom.functions.keys import lower_blank, lower_trim_blank


def _order() -> Column:
    return F.struct(F.col("event_timestamp_utc"), F.col("event_id"))


def latest_non_null(c: str | Column, order: Column | None = None) -> Column:
    """The value of the latest row (by time, then event id) where it is not NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.max_by(col, F.when(col.isNotNull(), order if order is not None else _order()))


def latest_non_empty(c: str | Column, order: Column | None = None) -> Column:
    """The value of the latest row where it is neither NULL nor ''."""
    col = F.col(c) if isinstance(c, str) else c
    return F.max_by(col, _when_filled(col, order if order is not None else _order()))


def _when_filled(col: Column, order: Column) -> Column:
    return F.when(col.isNotNull() & (col != ""), order)


# ---------------------------------------------------------------- device


def dim_device(staged: DataFrame) -> DataFrame:
    """Normalized device fingerprints with activity rollups and device classes."""
    grain = staged.select(
        lower_blank("device_category").alias("device_category"),
        lower_blank("device_operating_system").alias("os"),
        lower_blank("device_operating_system_version").alias("os_version"),
        lower_blank("device_web_browser").alias("browser"),
        lower_blank("device_web_browser_version").alias("browser_version"),
        "device_mobile_brand_name", "device_mobile_model_name", "device_mobile_marketing_name",
        "device_mobile_os_hardware_model", "device_language", "device_is_limited_ad_tracking",
        "event_timestamp_utc", "event_id", "user_pseudo_id",
    )
    rolled = grain.groupBy("device_category", "os", "os_version", "browser", "browser_version").agg(
        latest_non_null("device_mobile_brand_name").alias("_brand"),
        latest_non_null("device_mobile_model_name").alias("_model"),
        latest_non_null("device_mobile_marketing_name").alias("_marketing"),
        latest_non_null("device_mobile_os_hardware_model").alias("hardware_model"),
        latest_non_null("device_language").alias("language"),
        latest_non_null("device_is_limited_ad_tracking").alias("_lat"),
        F.min("event_timestamp_utc").alias("first_seen_ts"),
        F.max("event_timestamp_utc").alias("last_seen_ts"),
        F.count(F.lit(1)).alias("events_observed"),
        F.countDistinct("user_pseudo_id").alias("users_observed"),
    )
    return classify_devices(rolled).select(
        keys.sk("device_category", "os", "os_version", "browser", "browser_version").alias("device_key"),
        "device_category", "os", "os_version", "browser", "browser_version",
        lower_blank("_brand").alias("brand"),
        lower_blank("_model").alias("model"),
        lower_blank("_marketing").alias("marketing_name"),
        "hardware_model", "language",
        labels.truthy(F.col("_lat")).alias("limit_ad_tracking"),
        "browser_family", "is_mobile", "is_tablet", "is_desktop",
        "first_seen_ts", "last_seen_ts", "events_observed", "users_observed",
    )


def classify_devices(devices: DataFrame) -> DataFrame:
    """Adds browser family and mobile / tablet / desktop flags to lowercased
    ``device_category`` and ``browser`` columns."""
    cat = F.col("device_category")
    return devices.withColumns({
        "browser_family": labels.browser_family(F.col("browser")),
        "is_mobile": F.coalesce(cat.isin("mobile", "tablet"), F.lit(False)),
        "is_tablet": F.coalesce(cat == "tablet", F.lit(False)),
        "is_desktop": F.coalesce(cat == "desktop", F.lit(False)),
    })


def os_family_counts(staged: DataFrame) -> DataFrame:
    """Events per raw operating-system value with its OS family."""
    return (
        staged.groupBy(F.col("device_operating_system").alias("operating_system"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select("operating_system", labels.os_family(F.col("operating_system")).alias("os_family"), "events")
    )


# ---------------------------------------------------------------- geography


def dim_geo(staged: DataFrame) -> DataFrame:
    """Locations at (country, region, city) grain with activity rollups."""
    grain = staged.select(
        lower_blank("geo_country").alias("country"),
        lower_blank("geo_region").alias("region"),
        lower_blank("geo_city").alias("city"),
        "geo_continent", "geo_sub_continent", "geo_metro",
        "event_timestamp_utc", "event_id", "user_pseudo_id",
    )
    rolled = grain.groupBy("country", "region", "city").agg(
        latest_non_empty("geo_continent").alias("continent"),
        latest_non_empty("geo_sub_continent").alias("sub_continent"),
        latest_non_empty("geo_metro").alias("metro"),
        F.min("event_timestamp_utc").alias("first_seen_ts"),
        F.max("event_timestamp_utc").alias("last_seen_ts"),
        F.countDistinct("user_pseudo_id").alias("users_observed"),
        F.count(F.lit(1)).alias("events_observed"),
    )
    return rolled.select(
        keys.sk("country", "region", "city").alias("geo_key"),
        "country", "region", "city", "continent", "sub_continent", "metro",
        "first_seen_ts", "last_seen_ts", "users_observed", "events_observed",
        F.col("users_observed").alias("user_ids_observed"),
    )


def geo_attributes(geo: DataFrame) -> DataFrame:
    """Most specific known level and EU membership of each location."""
    return geo.select(
        "geo_key",
        labels.geo_scope(F.col("country"), F.col("region"), F.col("city")).alias("geo_scope"),
        labels.is_eu_member(F.col("country")).alias("is_eu_member"),
    )


# ---------------------------------------------------------------- products

ITEM_LATEST = (
    ("product_item_id", "product_item_id"),
    ("item_name", "item_name_latest"),
    ("item_variant", "item_variant_latest"),
    ("item_brand", "item_brand_latest"),
    ("item_category", "item_category"),
    ("item_category2", "item_category2"),
    ("item_category3", "item_category3"),
    ("item_category4", "item_category4"),
    ("item_category5", "item_category5"),
)


def latest_lines(items: DataFrame, *within: str) -> DataFrame:
    """The product lines that give a product its latest attributes, for each
    combination of ``within``.  These few lines stand for all when the latest
    attributes over several combinations are sought."""
    order = ("event_timestamp_utc", "event_id", "item_index")
    line = F.struct(*order, "item_price", *(src for src, _ in ITEM_LATEST))
    picked = F.array(*(F.max_by(line, _when_filled(F.col(src), F.struct(*order))) for src, _ in ITEM_LATEST))
    return items.groupBy("item_key", *within).agg(F.array_distinct(F.array_compact(picked)).alias("lines")).select(
        "item_key", *within, F.inline("lines"))


def dim_items(items: DataFrame, as_of: dt.datetime, active_days: int = 180) -> DataFrame:
    """One row per product key: latest non-empty attributes, first and last
    seen, price statistics and a recent-activity flag."""
    order = F.struct(F.col("event_timestamp_utc"), F.col("event_id"), F.col("item_index"))
    rolled = items.groupBy("item_key").agg(
        *[latest_non_empty(src, order).alias(dst) for src, dst in ITEM_LATEST],
        F.min("event_timestamp_utc").alias("first_seen_ts"),
        F.max("event_timestamp_utc").alias("last_seen_ts"),
        F.count(F.lit(1)).alias("observed_item_rows"),
        F.min("item_price").alias("min_observed_price"),
        F.max("item_price").alias("max_observed_price"),
        F.avg("item_price").alias("avg_observed_price"),
    )
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(active_days)} DAYS")
    return rolled.withColumn("is_active_recent", F.col("last_seen_ts") >= cutoff)


def item_catalog_attributes(dim: DataFrame) -> DataFrame:
    """Cleaned name, brand, variant, a ``" > "``-joined category path and the
    deepest category of each product."""
    levels = F.filter(
        F.array(*[keys.strip_ws(F.col(c)) for c in
                  ("item_category", "item_category2", "item_category3", "item_category4", "item_category5")]),
        lambda x: x.isNotNull() & (x != ""),
    )
    return dim.select(
        "item_key",
        F.lower(keys.strip_ws(F.col("item_name_latest"))).alias("name_clean"),
        F.lower(keys.strip_ws(F.col("item_brand_latest"))).alias("brand_clean"),
        F.lower(keys.strip_ws(F.col("item_variant_latest"))).alias("variant_clean"),
        F.when(F.size(levels) > 0, F.array_join(levels, " > ")).alias("category_path"),
        F.get(levels, F.size(levels) - 1).alias("deepest_category"),
    )


def item_price_percentiles(items: DataFrame, quantiles=(("p50_price", 0.5), ("p90_price", 0.9))) -> DataFrame:
    """Exact, linearly interpolated quantiles of observed prices per product.

    Prices are first counted per (product, price), so memory follows the
    number of distinct prices of a product rather than its row count; a
    running count over the sorted distinct prices then locates the
    neighbours of position ``q * (n - 1)``.
    """
    from pyspark.sql import Window

    counted = (
        items.where(F.col("item_price").isNotNull())
        .groupBy("item_key", "item_price").agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy("item_key").orderBy("item_price")
    whole = Window.partitionBy("item_key")
    ranked = counted.select(
        "item_key", "item_price",
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_c"))
        .alias("_lo"),  # 0-based position of the first copy of this price
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_hi"),
        F.sum("_c").over(whole).alias("_n"),
    )
    aggs = []
    for name, q in quantiles:
        pos = F.lit(q) * (F.col("_n") - 1)
        below = F.floor(pos)
        above = F.ceil(pos)
        frac = pos - below
        v_below = F.max(F.when((F.col("_lo") <= below) & (below < F.col("_hi")), F.col("item_price")))
        v_above = F.max(F.when((F.col("_lo") <= above) & (above < F.col("_hi")), F.col("item_price")))
        aggs.append((name, v_below, v_above, F.max(frac)))
    rolled = ranked.groupBy("item_key").agg(
        *[c.alias(f"{n}_b") for n, c, _, _ in aggs],
        *[c.alias(f"{n}_a") for n, _, c, _ in aggs],
        *[c.alias(f"{n}_f") for n, _, _, c in aggs],
    )
    return rolled.select(
        "item_key",
        *[(F.col(f"{n}_b") + (F.col(f"{n}_a") - F.col(f"{n}_b")) * F.col(f"{n}_f")).alias(n)
          for n, _, _, _ in aggs],
    )


def item_price_percentiles_approx(items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per product with a bounded
    sketch (rank error about ``1 / accuracy`` of the row count)."""
    return (
        items.where(F.col("item_price").isNotNull())
        .groupBy("item_key")
        .agg(F.percentile_approx("item_price", [0.5, 0.9], accuracy).alias("_q"))
        .select("item_key", F.col("_q")[0].alias("p50_price"), F.col("_q")[1].alias("p90_price"))
    )


# ---------------------------------------------------------------- pages


def url_components(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds host, path, query, clean query, domain and page key of a URL column."""
    u = F.col(url_col)
    return df.withColumns({
        "host": urls.url_host(u),
        "path": urls.url_path(u),
        "query": urls.url_query(u),
    }).withColumns({
        "query_clean": urls.strip_tracking(F.col("query")),
        "page_domain": F.lower(F.coalesce(F.col("host"), F.lit(""))),
    }).withColumn(
        "page_key",
        F.md5(F.concat_ws("|", F.col("page_domain"), F.col("path"), F.col("query_clean"))),
    )


def dim_page(staged: DataFrame) -> DataFrame:
    """Canonical pages seen in page views, with latest title and view counts.

    Views are first rolled up per distinct URL, so the URL patterns run once
    per URL instead of once per view; the URL rows then roll up per page key.
    """
    views = staged.where((F.col("event_name") == "page_view") & F.col("page_location").isNotNull())
    titled = F.when(F.col("page_title").isNotNull(),
                    F.struct("event_timestamp_utc", "event_id", "page_title"))
    per_url = views.groupBy(F.col("page_location").alias("url")).agg(
        F.max(titled).alias("_title"),
        F.min("event_timestamp_utc").alias("first_seen_ts"),
        F.max("event_timestamp_utc").alias("last_seen_ts"),
        F.count(F.lit(1)).alias("observed_views"),
    )
    per_page = url_components(per_url).groupBy("page_key", "page_domain", "path", "query_clean").agg(
        F.max("_title").alias("_title"),
        F.min("first_seen_ts").alias("first_seen_ts"),
        F.max("last_seen_ts").alias("last_seen_ts"),
        F.sum("observed_views").alias("observed_views"),
    )
    return per_page.select(
        "page_key", "page_domain",
        F.col("path").alias("page_path"),
        F.col("query_clean").alias("page_query_clean"),
        F.col("_title.page_title").alias("page_title_latest"),
        "first_seen_ts", "last_seen_ts", "observed_views",
    )


def distinct_urls(raw_or_staged: DataFrame, url_col: str = "page_location") -> DataFrame:
    return raw_or_staged.where(F.col(url_col).isNotNull()).select(F.col(url_col).alias("url")).distinct()


# ---------------------------------------------------------------- traffic

TRAFFIC_GRAIN = ("source", "medium", "campaign", "content", "term")


def traffic_grain(staged: DataFrame) -> DataFrame:
    """Events with a session id, with the five normalized traffic values."""
    return staged.where(F.col("ga_session_id").isNotNull()).select(
        lower_trim_blank("traffic_source_source").alias("source"),
        lower_trim_blank("traffic_source_medium").alias("medium"),
        lower_trim_blank("traffic_campaign").alias("campaign"),
        lower_trim_blank("traffic_content").alias("content"),
        lower_trim_blank("traffic_term").alias("term"),
        "event_timestamp_utc", "user_pseudo_id", "ga_session_id",
    )


def classify_channels(traffic: DataFrame) -> DataFrame:
    """Adds channel group, raw source host and paid / non-paid flags."""
    s, m, c, t = (F.col(x) for x in ("source", "medium", "campaign", "term"))
    channel = labels.channel_grouping(s, m, c, t)
    return traffic.withColumn("channel_grouping", channel).withColumns({
        "source_host": labels.source_host(s),
        "is_paid": labels.is_paid(F.col("channel_grouping")),
        "is_nonpaid": labels.is_nonpaid(F.col("channel_grouping")),
    })


def dim_traffic(staged: DataFrame) -> DataFrame:
    """Acquisition fingerprints with display names, channel and rollups."""
    rolled = traffic_grain(staged).groupBy(*TRAFFIC_GRAIN).agg(
        F.min("event_timestamp_utc").alias("first_seen_ts"),
        F.max("event_timestamp_utc").alias("last_seen_ts"),
        F.count(F.lit(1)).alias("events_observed"),
        F.countDistinct("user_pseudo_id").alias("users_observed"),
    )
    classified = classify_channels(rolled)

    def blank_null(c: Column) -> Column:
        return F.when(c != "", c)

    return classified.select(
        keys.sk(*TRAFFIC_GRAIN).alias("traffic_key"),
        *TRAFFIC_GRAIN,
        labels.word_case(blank_null(F.col("source"))).alias("source_display"),
        blank_null(F.col("medium")).alias("medium_display"),
        labels.word_case(blank_null(F.col("campaign"))).alias("campaign_display"),
        labels.word_case(blank_null(F.col("content"))).alias("content_display"),
        blank_null(F.col("term")).alias("term_display"),
        "channel_grouping",
        labels.word_case(blank_null(F.col("source_host"))).alias("source_host"),
        "is_paid", "is_nonpaid",
        "first_seen_ts", "last_seen_ts",
        F.to_date("first_seen_ts").alias("first_seen_date"),
        F.to_date("last_seen_ts").alias("last_seen_date"),
        "events_observed", "users_observed",
    )


def traffic_session_counts(staged: DataFrame) -> DataFrame:
    """Distinct sessions per acquisition fingerprint."""
    g = traffic_grain(staged)
    return g.groupBy(keys.sk(*TRAFFIC_GRAIN).alias("traffic_key")).agg(
        F.countDistinct(keys.session_key("user_pseudo_id", "ga_session_id")).alias("sessions")
    )


# ---------------------------------------------------------------- users


def user_rollup(staged: DataFrame) -> DataFrame:
    """Per client: activity span, latest device and location (one event, NULLs
    kept) and the latest signed-in customer id."""
    last = F.max_by(F.struct(
        F.col("device_category").alias("device_category_latest"),
        F.col("device_operating_system").alias("os_latest"),
        F.col("geo_country").alias("country_latest"),
        F.col("geo_region").alias("region_latest"),
        F.col("geo_city").alias("city_latest"),
    ), _order())
    return (
        staged.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.min("event_timestamp_utc").alias("first_seen_ts"),
            F.max("event_timestamp_utc").alias("last_seen_ts"),
            last.alias("_last"),
            latest_non_null("user_id").alias("user_id"),
        )
        .select(
            keys.user_key("user_pseudo_id").alias("user_key"),
            "user_pseudo_id", "first_seen_ts", "last_seen_ts", "_last.*", "user_id",
        )
    )


STAGED_USER_COLUMNS = (
    "user_key", "user_pseudo_id", "first_seen_ts", "last_seen_ts", "device_category_latest",
    "os_latest", "country_latest", "region_latest", "city_latest",
)


def stage_users(staged: DataFrame) -> DataFrame:
    return user_rollup(staged).select(*STAGED_USER_COLUMNS)


def dim_user(staged: DataFrame) -> DataFrame:
    return user_rollup(staged).select(
        *STAGED_USER_COLUMNS, "user_id",
        F.to_date("first_seen_ts").alias("first_seen_date"),
        F.to_date("last_seen_ts").alias("last_seen_date"),
    )


# ---------------------------------------------------------------- calendar


def dim_date(spark: SparkSession, start: dt.date | Column, end: dt.date | Column,
             fiscal_start_month: int = 1) -> DataFrame:
    """Inclusive day spine with calendar parts, ISO week fields, period bounds,
    boundary flags and the fiscal calendar."""
    s = F.lit(start) if isinstance(start, dt.date) else start
    e = F.lit(end) if isinstance(end, dt.date) else end
    spine = spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY")))).alias("date")
    )
    return date_attributes(spine, fiscal_start_month)


def date_attributes(spine: DataFrame, fiscal_start_month: int = 1) -> DataFrame:
    d = F.col("date")
    month_start = F.trunc(d, "month")
    quarter_start = F.trunc(d, "quarter")
    year_start = F.trunc(d, "year")
    month_end = F.last_day(d)
    quarter_end = F.date_sub(F.add_months(quarter_start, 3), 1)
    year_end = F.date_sub(F.add_months(year_start, 12), 1)
    week_start = F.trunc(d, "week")
    m = int(fiscal_start_month)
    fiscal_month = F.pmod(F.month(d) - m, F.lit(12)) + 1
    fiscal_year_start = F.add_months(F.trunc(F.add_months(d, 1 - m), "year"), m - 1)
    out = spine.select(
        keys.date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.dayofyear(d).cast("long").alias("day_of_year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("yyyymm"),
        F.date_format(d, "yyyy-MM-dd").alias("iso_date"),
        F.weekofyear(d).cast("long").alias("iso_week"),
        F.year(F.date_add(week_start, 3)).cast("long").alias("iso_year"),
        week_start.alias("iso_week_start"),
        F.date_add(week_start, 6).alias("iso_week_end"),
        (F.weekday(d) + 1).cast("long").alias("iso_day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        month_start.alias("month_start"), month_end.alias("month_end"),
        quarter_start.alias("quarter_start"), quarter_end.alias("quarter_end"),
        year_start.alias("year_start"), year_end.alias("year_end"),
        (d == month_start).alias("is_month_start"), (d == month_end).alias("is_month_end"),
        (d == quarter_start).alias("is_quarter_start"), (d == quarter_end).alias("is_quarter_end"),
        (d == year_start).alias("is_year_start"), (d == year_end).alias("is_year_end"),
        F.lit(m).cast("long").alias("fiscal_year_start_month"),
        (F.year(d) + F.when((F.lit(m) > 1) & (F.month(d) >= m), 1).otherwise(0)).cast("long")
        .alias("fiscal_year"),
        fiscal_month.cast("long").alias("fiscal_month_number"),
        (F.floor((fiscal_month - 1) / 3) + 1).cast("long").alias("fiscal_quarter"),
        fiscal_year_start.alias("fiscal_year_start"),
        F.date_sub(F.add_months(fiscal_year_start, 12), 1).alias("fiscal_year_end"),
    )
    return out


def dim_date_for_events(staged: DataFrame, future_days: int = 365, fiscal_start_month: int = 1) -> DataFrame:
    """Calendar covering the staged events' dates plus ``future_days`` ahead."""
    bounds = staged.agg(F.min("event_date_dt").alias("lo"), F.max("event_date_dt").alias("hi"))
    spine = bounds.select(
        F.explode(F.when(F.col("lo").isNotNull(),
                         F.sequence("lo", F.date_add("hi", future_days), F.expr("INTERVAL 1 DAY"))))
        .alias("date")
    )
    return date_attributes(spine, fiscal_start_month)
