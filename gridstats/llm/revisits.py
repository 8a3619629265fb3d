"""Resolve "not modified" revisit records in a web archive into full responses.

A revisit refers to the latest earlier full response for its canonical URL. This as-of join is
implemented as a running maximum over range-partitioned record metadata, so even a hot URL with a
third of all captures is spread across many tasks and no candidate pairs are generated. Payloads
are joined afterwards. Validation and header merging follow RFC 9111, sections 4.3.4 and 3.2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.llm.frames import materialise
from gridstats.operators.joins import prepare_salting, salted_join
from gridstats.operators.ordering import add_running_totals
from gridstats.operators.relational import union_all

# Query parameters used only for visitor tracking.
TRACKING_PARAMETERS = "utm_[^=]*|gclid|fbclid|msclkid"
# These headers are hop-by-hop or describe the stored payload, so a revisit never updates them.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
RECORD_COLUMNS = {
    "record_id": "STRING",
    "warc_type": "STRING",
    "url": "STRING",
    "date": "TIMESTAMP",
    "profile": "STRING",
    "truncated": "BOOLEAN",
    "status": "INT",
    "headers": "ARRAY<STRUCT<name: STRING, value: STRING>>",
    "payload": "BINARY",
}

_URL = r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
_IS_FULL_RESPONSE = (
    "lower(warc_type) = 'response' AND status = 200 AND truncated IS NOT TRUE"
)
_IS_NOT_MODIFIED_RECORD = """lower(warc_type) = 'revisit' AND endswith(profile, '/server-not-modified')
    OR lower(warc_type) IN ('revisit', 'response') AND status = 304"""


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host, and strips user info, the default port, the fragment and
    tracking parameters. An empty path becomes `/`, and the remaining parameters are sorted.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL, part) for part in range(1, 5)
    )
    default_port_pattern = r"^(http://.*?)\.?(?::80|:)?$|^(https://.*?)\.?(?::443|:)?$"
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), default_port_pattern, "$1$2"
    )
    drop_pattern = f"(?i)^$|^({TRACKING_PARAMETERS})(=|$)"
    parameters = F.sort_array(
        F.filter(F.split(query, "&"), lambda part: ~part.rlike(drop_pattern))
    )
    path_and_query = F.concat(
        F.substr(path, F.lit(2)), F.lit("?"), F.array_join(parameters, "&")
    )
    canonical = F.concat(
        origin, F.lit("/"), F.regexp_replace(path_and_query, r"^([^?]*)\?$", "$1")
    )
    return F.when(host != "", canonical)


def _get_header(name: str) -> str:
    return f"trim(get(filter(headers, h -> lower(h.name) = '{name}' AND h.value <> ''), 0).value)"


def _extract_captures(records: DataFrame) -> DataFrame:
    """Materialise full responses and revisits with row ids, canonical URLs and cache validators."""
    typed_records = records.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in RECORD_COLUMNS.items())
    )
    captures = (
        typed_records.where(f"({_IS_FULL_RESPONSE}) OR ({_IS_NOT_MODIFIED_RECORD})")
        .withColumn(
            "headers",
            F.expr("filter(coalesce(headers, array()), h -> h.name IS NOT NULL)"),
        )
        .withColumn("site", F.coalesce(canonical_url(F.col("url")), F.lit("")))
        .selectExpr(
            "* EXCEPT (warc_type, profile, truncated)",
            f"({_IS_FULL_RESPONSE}) IS TRUE AS is_full",
            f"regexp_replace({_get_header('etag')}, '^W/', '') AS tag",
            f"{_get_header('last-modified')} AS modified",
            "monotonically_increasing_id() AS row",
        )
    )
    return materialise(captures, "captures")


def _match_revisits(captures: DataFrame) -> DataFrame:
    """Return each revisit with its `original` response metadata, `outcome` and `source` row id."""
    responses = captures.where(
        "is_full AND site <> '' AND date IS NOT NULL"
    ).selectExpr(
        "site",
        "date",
        "is_full",
        "row",
        "struct(date, record_id, row, tag, modified) AS stub",
    )
    timeline = union_all([captures.where("NOT is_full").drop("payload"), responses])
    # Revisits sort first on timestamp ties, so they only match strictly earlier responses.
    with_original = add_running_totals(
        timeline, ["site"], ["date", "is_full", "row"], {"original": ("max", "stub")}
    )
    is_match = "coalesce(tag = original.tag, modified = original.modified)"
    return with_original.where("NOT is_full").selectExpr(
        "* EXCEPT (is_full, stub, tag, modified)",
        f"""CASE WHEN original IS NULL THEN 'no_original' WHEN {is_match} THEN 'validated'
            WHEN NOT {is_match} THEN 'mismatch' ELSE 'unvalidated' END AS outcome""",
        "if(outcome IN ('validated', 'unvalidated'), original.row, NULL) AS source",
    )


def _with_bodies(revisits: DataFrame, captures: DataFrame) -> DataFrame:
    """Join each revisit to the `body` of its `source`. Only payloads of hot keys are replicated."""
    revisits, salt_counts = prepare_salting(revisits, ["source"])
    bodies = captures.where("is_full").selectExpr(
        "row AS source", "struct(headers, payload) body"
    )
    resolved = salted_join(
        revisits.where("source IS NOT NULL"), bodies, "source", salt_counts
    )
    return union_all([resolved, revisits.where("source IS NULL")])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one resolved row per not-modified record (identified by profile or status 304).

    `records` must contain `RECORD_COLUMNS`. The output has `record_id`, `url`, `canonical_url`,
    `date`, `outcome`, the `original_id` and `original_date` of the latest strictly earlier complete
    response with status 200, and the `status`, `headers` and `payload` that a client would have
    seen. `outcome` is one of:

    - `validated`: the ETags match or, if either is missing, the Last-Modified values match;
    - `unvalidated`: the two records have no validator in common, so the server is trusted;
    - `mismatch`: the validators differ, so the referenced version is missing from the archive;
    - `no_original`: there is no such response, or the URL or date is null or invalid.

    The first two get status 200, the original payload, and the stored headers updated with the
    revisit's. The others keep their own status and headers and have no payload. Timestamp ties
    between responses are broken by the highest record id. Duplicate revisits are preserved,
    duplicate responses count once, null header lists are treated as empty, and extra columns are
    ignored.
    """
    captures = _extract_captures(records)
    revisits = _with_bodies(_match_revisits(captures), captures)
    connection_options = r"""flatten(transform(
        filter(headers, h -> lower(h.name) = 'connection' AND h.value IS NOT NULL),
        h -> split(lower(trim(h.value)), r'\s*,\s*')))"""
    updates = "filter(headers, h -> NOT array_contains(fixed, lower(h.name)))"
    unchanged = "filter(body.headers, h -> NOT exists(updates, u -> lower(u.name) = lower(h.name)))"
    return (
        revisits.withColumn(
            "fixed", F.expr(f"concat(array{FIXED_HEADERS}, {connection_options})")
        )
        .withColumn("updates", F.expr(updates))
        .selectExpr(
            "record_id",
            "url",
            "nullif(site, '') AS canonical_url",
            "date",
            "outcome",
            "original.record_id AS original_id",
            "original.date AS original_date",
            "if(body IS NULL, status, 200) AS status",
            f"coalesce(concat({unchanged}, updates), headers) AS headers",
            "body.payload AS payload",
        )
    )
