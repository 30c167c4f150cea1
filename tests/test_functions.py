"""Column functions on small invented inputs: URLs, channels, devices,
calendar, word casing and parameter lookups."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import labels, params, urls
from starloom.operators import dimensions
from tests.rows import param

URL_CASES = [
    ("https://A.com/x/?UTM_Source=g&id=7#top", "A.com", "/x", "UTM_Source=g&id=7", "id=7"),
    ("https://a.com/", "a.com", "/", None, ""),
    ("https://a.com", "a.com", "/", None, ""),
    ("https://a.com/p?utmost=1&gclid=2", "a.com", "/p", "utmost=1&gclid=2", "utmost=1"),
    ("https://a.com:8080/p?b=2&a=1", "a.com:8080", "/p", "b=2&a=1", "b=2&a=1"),
    ("https://a.com?q=1", "a.com?q=1", "/", "q=1", "q=1"),
    ("not a url", None, "/", None, ""),
    ("http://a.com/p?&utm_x=1&&k", "a.com", "/p", "&utm_x=1&&k", "&&k"),
]


def test_url_parts(spark):
    df = spark.createDataFrame([(c[0],) for c in URL_CASES], "url string")
    got = {r.url: r for r in df.select(
        "url", urls.url_host("url").alias("h"), urls.url_path("url").alias("p"),
        urls.url_query("url").alias("q"), urls.strip_tracking(urls.url_query("url")).alias("c"),
    ).collect()}
    for url, host, path, query, clean in URL_CASES:
        r = got[url]
        assert (r.h, r.p, r.q, r.c) == (host, path, query, clean), url


def test_page_key_ignores_scheme_case_slash_fragment_tracking(spark):
    variants = ["https://a.com/x?id=1", "http://A.com/x/?id=1#f", "https://a.com/x?utm_medium=m&id=1&gclid=9"]
    df = spark.createDataFrame([(u,) for u in variants], "url string")
    keys = {r.k for r in df.select(urls.page_key("url").alias("k")).collect()}
    assert len(keys) == 1
    same = spark.createDataFrame([("https://a.com/",), ("https://a.com",)], "url string")
    assert len({r.k for r in same.select(urls.page_key("url").alias("k")).collect()}) == 1


CHANNELS = [
    ("(direct)", "(none)", "", "", "Direct"),
    ("facebook", "cpm", "", "", "Paid Social"),
    ("facebook", "cpc", "", "", "Organic Social"),
    ("google", "paid", "", "", "Paid Search"),
    ("adnet", "advertisement", "", "", "Paid Search"),
    ("google", "organic", "", "", "Organic Search"),
    ("adnet", "banner", "", "", "Display"),
    ("adnet", "cpv", "", "", "Video"),
    ("crm", "newsletter", "", "", "Email"),
    ("partner", "affiliate", "", "", "Affiliates"),
    ("blog.example.com", "", "", "", "Referral"),
    ("(direct)", "(none)", "x", "", "Unassigned"),
]


def test_channel_rules(spark):
    df = spark.createDataFrame([c[:4] for c in CHANNELS], "source string, medium string, campaign string, term string")
    got = dimensions.classify_channels(df).collect()
    expect = {c[:4]: c[4] for c in CHANNELS}
    for r in got:
        assert r.channel_grouping == expect[(r.source, r.medium, r.campaign, r.term)]
    paid = {r.channel_grouping: (r.is_paid, r.is_nonpaid) for r in got}
    assert paid["Paid Social"] == (True, False) and paid["Affiliates"] == (False, False)
    assert paid["Direct"] == (False, True)


def test_word_case(spark):
    df = spark.createDataFrame([("shop.example.com",), ("(direct)",), ("mIxED case-x",), (None,), ("",)], "s string")
    got = [r.w for r in df.select(labels.word_case(F.col("s")).alias("w")).collect()]
    assert got == ["Shop.Example.Com", "(Direct)", "Mixed Case-X", None, ""]


def test_browser_family_and_os_family(spark):
    df = spark.createDataFrame(
        [("microsoft edge", "Windows 10"), ("mobile safari", " iPadOS "), ("chrome", "Mac OS X"),
         ("samsung browser", "Android"), ("safari chrome", "Chrome OS"), ("lynx", "Plan9"), ("", None)],
        "b string, o string")
    got = df.select(labels.browser_family(F.col("b")).alias("f"), labels.os_family(F.col("o")).alias("o")).collect()
    assert [r.f for r in got] == ["edge", "safari", "chrome", "samsung internet", "chrome", "lynx", ""]
    assert [r.o for r in got] == ["windows", "ios", "macos", "android", "chromeos", "plan9", None]


def test_calendar_iso_week_and_fiscal_year(spark):
    cal = dimensions.dim_date(spark, dt.date(2021, 1, 3), dt.date(2021, 1, 3), fiscal_start_month=4)
    (r,) = cal.collect()
    assert (r.iso_year, r.iso_week, r.iso_week_start, r.iso_day_of_week, r.is_weekend) == (
        2020, 53, dt.date(2020, 12, 28), 7, True)
    assert (r.fiscal_year, r.fiscal_month_number, r.fiscal_quarter) == (2021, 10, 4)
    assert (r.fiscal_year_start, r.fiscal_year_end) == (dt.date(2020, 4, 1), dt.date(2021, 3, 31))


def test_parameter_lookups_take_first_entry(spark):
    bag = [param("k", int_=None, double=2.5), param("k", int_=9), param("s", string=None, double=100.0),
           param("d", double=6999.5), param("t", string="x", int_=1)]
    schema = "bag array<struct<key string, value struct<string_value string, int_value bigint, float_value double, double_value double>>>"
    df = spark.createDataFrame([(bag,), ([],)], schema)
    got = df.select(
        params.param_int("bag", "k").alias("k"), params.param_str("bag", "s").alias("s"),
        params.param_str("bag", "d").alias("d"), params.param_int("bag", "t").alias("t"),
        params.param_str("bag", "missing").alias("m"),
    ).collect()
    assert (got[0].k, got[0].s, got[0].d, got[0].t, got[0].m) == (3, "100", "6999.5", 1, None)
    assert (got[1].k, got[1].s) == (None, None)
