"""Business classification rules as column expressions: channels, devices,
operating systems, locations and display casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.keys import strip_ws

# Sources that count as social networks (compared exactly, lowercased and trimmed).
SOCIAL_SOURCES = (
    "facebook", "fb", "instagram", "ig", "tiktok", "twitter", "x", "linkedin", "pinterest",
    "youtube", "yt", "snapchat", "reddit", "quora", "threads", "wechat", "weibo", "vk", "line",
)
# Sources that count as search engines.
SEARCH_SOURCES = ("google", "bing", "yahoo", "baidu", "duckduckgo")

PAID_CHANNELS = ("Paid Search", "Paid Social", "Display", "Video")
NONPAID_CHANNELS = ("Organic Search", "Organic Social", "Referral", "Email", "Direct")

# European Union member states, lowercased English names.
EU_COUNTRIES = (
    "austria", "belgium", "bulgaria", "croatia", "cyprus", "czechia", "denmark", "estonia",
    "finland", "france", "germany", "greece", "hungary", "ireland", "italy", "latvia",
    "lithuania", "luxembourg", "malta", "netherlands", "poland", "portugal", "romania",
    "slovakia", "slovenia", "spain", "sweden",
)


def word_case(c: Column) -> Column:
    """Upper-case each letter at the start or after a non-alphanumeric
    character, lower-case the others (``shop.example.com`` -> ``Shop.Example.Com``)."""
    pieces = F.split(c, r"(?<=[^\p{L}\p{N}])", -1)
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def source_host(source: Column) -> Column:
    """Host part of a source that looks like a URL, else the source itself."""
    pattern = r"^(?:https?://)?([^/]+)"
    return F.when(source.rlike(pattern), F.regexp_extract(source, pattern, 1)).otherwise(source)


def channel_grouping(source: Column, medium: Column, campaign: Column, term: Column) -> Column:
    """Default channel group by ten ordered rules; the first match wins.

    Inputs are normalized (lowercased, trimmed, never NULL); ``rlike`` is an
    unanchored match.
    """
    host = source_host(source)
    social = source.isin(*SOCIAL_SOURCES)
    search = source.isin(*SEARCH_SOURCES)
    display = medium.rlike("display|banner|cpm")
    return (
        F.when(((medium == "(none)") | source.isin("(direct)", "direct", ""))
               & (campaign == "") & (term == ""), "Direct")
        .when(medium.rlike(r"paid[_\- ]?social") | (social & display), "Paid Social")
        .when(social | medium.isin("social", "social-network", "social-media", "sm"), "Organic Social")
        .when(medium.rlike("cpc|ppc|paidsearch|paid-search|sem") | (search & (medium == "paid")),
              "Paid Search")
        .when(medium.rlike("organic|seo"), "Organic Search")
        .when(display, "Display")
        .when(medium.rlike("video|cpv|trueview"), "Video")
        .when(medium.rlike("email|e-mail|newsletter"), "Email")
        .when(medium.rlike("affiliate"), "Affiliates")
        .when(medium.rlike("referral")
              | (~host.isin("", "(direct)", "direct") & (campaign == "") & (medium == "")),
              "Referral")
        .otherwise("Unassigned")
    )


def is_paid(channel: Column) -> Column:
    return channel.isin(*PAID_CHANNELS)


def is_nonpaid(channel: Column) -> Column:
    return channel.isin(*NONPAID_CHANNELS)


def browser_family(browser: Column) -> Column:
    """Browser family of a lowercased browser name; the first hit wins."""
    return (
        F.when(browser.contains("edge"), "edge")
        .when(browser.contains("firefox"), "firefox")
        .when(browser.contains("samsung"), "samsung internet")
        .when(browser.contains("opera"), "opera")
        .when(browser.contains("safari") & ~browser.contains("chrome"), "safari")
        .when(browser.contains("chrome"), "chrome")
        .otherwise(browser)
    )


def os_family(operating_system: Column) -> Column:
    """OS family from a raw operating-system name; NULL stays NULL."""
    o = F.lower(strip_ws(operating_system))
    return (
        F.when(o.isNull(), F.lit(None).cast("string"))
        .when(o.contains("android"), "android")
        .when(o.contains("ios") | o.contains("ipados") | o.contains("iphone"), "ios")
        .when(o.contains("windows"), "windows")
        .when(o.contains("mac") | o.contains("os x"), "macos")
        .when(o.contains("chrome os") | o.contains("chromeos"), "chromeos")
        .when(o.contains("linux"), "linux")
        .otherwise(o)
    )


def truthy(c: Column) -> Column:
    """True for ``true``, ``1`` or ``yes`` in any case; false otherwise, NULL included."""
    return F.coalesce(F.lower(c).isin("true", "1", "yes"), F.lit(False))


def geo_scope(country: Column, region: Column, city: Column) -> Column:
    """Most specific known level of a location."""
    def known(c: Column) -> Column:
        return c.isNotNull() & ~c.isin("", "(not set)")

    return (
        F.when(known(city), "city").when(known(region), "region")
        .when(known(country), "country").otherwise("unknown")
    )


def is_eu_member(country: Column) -> Column:
    return F.coalesce(strip_ws(country).isin(*EU_COUNTRIES), F.lit(False))
