"""Surrogate keys: hex MD5 of natural columns, computed on each side of a join.

Because both facts and dimensions hash the same normalized inputs, facts carry
dimension keys without any lookup join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL input inside a surrogate key, so that NULL and ''
# hash differently and a key is never NULL (a widely used surrogate-key convention).
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sk(*cols: Column | str) -> Column:
    """Lowercase hex MD5 of the inputs as text, joined by ``-``.

    Longs print in decimal and dates as ``yyyy-MM-dd``; NULL becomes the
    sentinel text. Hash only strings, longs and dates, never doubles.
    """
    parts = [F.coalesce(_as_column(c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def lower_blank(c: Column | str) -> Column:
    """``lower(coalesce(x, ''))``: case-blind, NULL equal to ''; padding kept."""
    return F.lower(F.coalesce(_as_column(c), F.lit("")))


def strip_ws(c: Column | str) -> Column:
    """Remove all leading and trailing whitespace (tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(_as_column(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def lower_trim_blank(c: Column | str) -> Column:
    """``lower(trim(coalesce(x, '')))`` with a whitespace-complete trim."""
    return F.lower(strip_ws(F.coalesce(_as_column(c), F.lit(""))))


def device_key(category, os, os_version, browser, browser_version) -> Column:
    return sk(*(lower_blank(c) for c in (category, os, os_version, browser, browser_version)))


def geo_key(country, region, city) -> Column:
    return sk(*(lower_blank(c) for c in (country, region, city)))


def traffic_key(source, medium, campaign, content, term) -> Column:
    return sk(*(lower_trim_blank(c) for c in (source, medium, campaign, content, term)))


def user_key(user_pseudo_id) -> Column:
    return sk(user_pseudo_id)


def session_key(user_pseudo_id, ga_session_id) -> Column:
    return sk(user_pseudo_id, ga_session_id)


def date_key(date_col) -> Column:
    return sk(date_col)


def item_key(item_id, item_name, item_variant) -> Column:
    return sk(item_id, item_name, item_variant)
