"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``.sql`` file beside the jobs module is named after the job it describes and
reads the raw export tables as views of the same names. ``{{staged_events}}``
stands for the staged daily events, ``{{channel_rules}}`` for the channel group of the columns
source, medium, campaign, term and source_host, ``{{session_traffic}}`` for sessions with their channels, ``{{staged_intraday}}`` for the staged
intraday events, ``{{staged_items}}`` for their product lines, and ``{{text:KEY}}`` for the text form of event parameter
``KEY``. Tests compare each Spark job with its SQL.
"""

from __future__ import annotations

import re
from importlib import resources

_TEXT = re.compile(r"\{\{text:(\w+)\}\}")
_URL = re.compile(r"\{\{(page_key|url_domain|url_path|url_query|url_clean_query):(\w+)\}\}")


def _url_parts(u: str) -> dict[str, str]:
    host = f"CASE WHEN regexp_matches({u}, '^https?://([^/]+)') THEN regexp_extract({u}, '^https?://([^/]+)', 1) END"
    raw_path = f"regexp_extract({u}, '^https?://[^/]+(/[^?#]*)', 1)"
    trimmed = f"CASE WHEN ends_with({raw_path}, '/') THEN left({raw_path}, length({raw_path}) - 1) ELSE {raw_path} END"
    path = f"CASE WHEN ({trimmed}) = '' THEN '/' ELSE {trimmed} END"
    query = f"CASE WHEN strpos({u}, '?') > 0 THEN regexp_extract({u}, '\\?([^#]*)', 1) END"
    name = "lower(split_part(kv, '=', 1))"
    clean = (
        f"array_to_string(list_filter(string_split(coalesce({query}, ''), '&'), lambda kv: "
        f"NOT (starts_with({name}, 'utm_') OR {name} IN ('gclid', 'fbclid', 'msclkid'))), '&')"
    )
    domain = f"lower(coalesce({host}, ''))"
    key = f"CASE WHEN {u} IS NULL THEN NULL ELSE md5(concat_ws('|', {domain}, {path}, {clean})) END"
    return {"page_key": key, "url_domain": domain, "url_path": path, "url_query": query,
            "url_clean_query": clean}


def _text_form(match: re.Match) -> str:
    v = f"list_filter(event_params, lambda p: p.key = '{match.group(1)}')[1].value"
    return (
        f"coalesce({v}.string_value, CAST({v}.int_value AS VARCHAR), "
        f"CASE WHEN {v}.double_value = floor({v}.double_value) "
        f"THEN CAST(CAST({v}.double_value AS BIGINT) AS VARCHAR) "
        f"ELSE CAST({v}.double_value AS VARCHAR) END)"
    )


def _url(match: re.Match) -> str:
    return f"({_url_parts(match.group(2))[match.group(1)]})"


_QUERY = re.compile(r"\{\{query:(\w+)(?:@(before|from):(\d{8}))?\}\}")
_SPLIT = re.compile(r"\{\{staged_events_(before|from):(\d{8})\}\}")


def render(sql: str) -> str:
    folder = resources.files(__package__)
    def include(m: re.Match) -> str:
        text = folder.joinpath(f"{m.group(1)}.sql").read_text("utf-8")
        if m.group(2):
            text = text.replace("{{staged_events}}", f"{{{{staged_events_{m.group(2)}:{m.group(3)}}}}}")
        return f"({text})"

    sql = sql.replace("{{session_traffic}}", folder.joinpath("session_traffic.fragment").read_text("utf-8").strip())
    sql = _QUERY.sub(include, sql)
    staged = folder.joinpath("staged_events.fragment").read_text("utf-8")
    daily = staged.replace("__SOURCE__", "web_events").replace(
        "__SHARDS__", "regexp_full_match(table_suffix, '[0-9]{8}') AND table_suffix >= '20250101'")
    intraday = staged.replace("__SOURCE__", "web_events_intraday").replace(
        "__SHARDS__", "regexp_full_match(table_suffix, 'intraday_[0-9]{8}')")
    items = folder.joinpath("staged_items.fragment").read_text("utf-8")
    sql = sql.replace("{{staged_items}}", items)
    sql = sql.replace("{{staged_events}}", daily).replace("{{staged_intraday}}", intraday)

    def split_staging(m: re.Match) -> str:
        op = "<" if m.group(1) == "before" else ">="
        return daily.replace("table_suffix >= '20250101'", f"table_suffix >= '20250101' AND table_suffix {op} '{m.group(2)}'")

    sql = _SPLIT.sub(split_staging, sql)
    sql = sql.replace("{{channel_rules}}", folder.joinpath("channel_rules.fragment").read_text("utf-8").rstrip())
    return _TEXT.sub(_text_form, _URL.sub(_url, sql))


# Jobs whose result is, row for row, the table another job builds in one
# pass: daily loads, rewrites and layouts of the same data.
EQUIVALENT = {
    "fact_event_incremental_load": "fact_event",
    "fact_sessions_incremental_load": "fact_sessions",
    "fact_order_incremental_load": "fact_order",
    "fact_pageview_incremental_load": "fact_pageview",
    "write_clustered_facts": "fact_event",
    "overwrite_dimension_tables": "dim_geo",
}


def reference_queries(include_equivalents: bool = True) -> dict[str, str]:
    folder = resources.files(__package__)
    queries = {
        entry.name[: -len(".sql")]: render(entry.read_text(encoding="utf-8"))
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
    if include_equivalents:
        queries.update({name: queries[same] for name, same in EQUIVALENT.items()})
    return queries
