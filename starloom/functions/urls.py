"""URL canonicalization as column expressions.

Patterns are applied with Java regular expressions inside the JVM, so a page
URL is split, cleaned and hashed without leaving whole-stage code generation.
``parse_url`` is not used because it rejects messy URLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host: the text after the scheme up to the first '/', port included.
HOST_PATTERN = r"^https?://([^/]+)"
# Path: from the first '/' after the host up to '?' or '#'.
PATH_PATTERN = r"^https?://[^/]+(/[^?#]*)"
# Query: after the first '?', up to '#'.
QUERY_PATTERN = r"\?([^#]*)"
# Parameter names that are dropped from queries (compared lowercased);
# any name starting with the literal prefix utm_ is dropped too.
TRACKING_PARAMS = ("gclid", "fbclid", "msclkid")
TRACKING_PREFIX = "utm_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group_or_null(url: Column, pattern: str) -> Column:
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def url_host(url: Column | str) -> Column:
    """Host as written (case kept, port kept); NULL without a scheme."""
    return _group_or_null(_col(url), HOST_PATTERN)


def url_path(url: Column | str) -> Column:
    """Path without one trailing '/'; '/' when empty or absent."""
    raw = F.regexp_extract(_col(url), PATH_PATTERN, 1)
    trimmed = F.when(raw.endswith("/"), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)
    return F.when(_col(url).isNull(), F.lit("/")).when(trimmed == "", F.lit("/")).otherwise(trimmed)


def url_query(url: Column | str) -> Column:
    """Query after the first '?' without the fragment; NULL if there is no '?'."""
    return _group_or_null(_col(url), QUERY_PATTERN)


def strip_tracking(query: Column | str) -> Column:
    """Drop tracking parameters, keep the rest in order; NULL becomes ''."""
    pieces = F.split(F.coalesce(_col(query), F.lit("")), "&", -1)

    def keep(piece: Column) -> Column:
        name = F.lower(F.substring_index(piece, "=", 1))
        return ~(name.startswith(TRACKING_PREFIX) | name.isin(*TRACKING_PARAMS))

    return F.array_join(F.filter(pieces, keep), "&")


def page_domain(url: Column | str) -> Column:
    return F.lower(F.coalesce(url_host(url), F.lit("")))


def page_key(url: Column | str) -> Column:
    """Canonical page identity: MD5 of lower host, path and clean query.

    Scheme, host case, one trailing slash, the fragment and tracking parameters
    do not change the key. NULL for a NULL URL.
    """
    u = _col(url)
    key = F.md5(F.concat_ws("|", page_domain(u), url_path(u), strip_tracking(url_query(u))))
    return F.when(u.isNotNull(), key)


def landing_host(url: Column | str) -> Column:
    """Host found anywhere in the text (unanchored scheme match); NULL if none."""
    return _group_or_null(_col(url), r"https?://([^/]+)")
