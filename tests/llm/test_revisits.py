"""Tests for WARC parsing and revisit resolution. All records are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from gridstats.llm.revisits import RECORD_COLUMNS, canonical_url, resolve_revisits
from gridstats.llm.warc_records import parse_records, read_warc
from tests.llm.corpus import with_conflicting_columns

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_COLUMNS.items())
URL = "http://example.org/"


def timestamp_at_hour(hour):
    return (
        None
        if hour is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    )


def make_response(record_id, hour, headers=(), url=URL, status=200, truncated=False):
    payload = record_id.encode()
    return (
        record_id,
        "response",
        url,
        timestamp_at_hour(hour),
        None,
        truncated,
        status,
        list(headers),
        payload,
    )


def make_revisit(record_id, hour, headers=None, url=URL):
    return (
        record_id,
        "revisit",
        url,
        timestamp_at_hour(hour),
        PROFILE,
        None,
        304,
        headers,
        None,
    )


def collect_resolved_revisits(spark, records):
    records_df = with_conflicting_columns(
        spark.createDataFrame(records, SCHEMA).coalesce(3)
    )
    return resolve_revisits(records_df).collect()


def make_warc_record(fields, block):
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_canonical_urls(spark):
    cases = {
        " HTTP://User@Example.ORG:80?b=2&utm_source=x&a=1#top ": "http://example.org/?a=1&b=2",
        "https://example.org.:443/Path/?gclid=1&&": "https://example.org/Path/",
        "https://example.org:80/a?autm_x=1": "https://example.org:80/a?autm_x=1",
        "http://[::1]:8080": "http://[::1]:8080/",
        "/relative": None,
        "http:///x": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url STRING")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_revisit_outcomes_for_edge_case_records(spark):
    old_headers = [("ETag", '"1"'), ("Last-Modified", "Monday")]
    new_headers = [("etag", '"2"')]
    records = [
        *[make_response("a", 1, old_headers)] * 2,
        make_response("b", 5, new_headers),
        make_response("c", 5, new_headers),
        make_response("error", 7, status=500),
        make_response("cut", 7, truncated=True),
        make_response("undated", None),
        make_response("nowhere", 0, url=None),
        (None,) * 9,
        make_revisit("early", 0),
        make_revisit("same instant", 1),
        *[make_revisit("weak tag", 2, [("etag", 'W/"1"')], url="HTTP://EXAMPLE.org#x")]
        * 2,
        make_revisit("by date", 5, [("last-modified", "Monday")]),
        make_revisit(
            "tag beats date", 3, [("etag", '"9"'), ("last-modified", "Monday")]
        ),
        make_revisit(
            "other date", 3, [("last-modified", "Friday"), (None, "x"), ("etag", None)]
        ),
        make_revisit("superseded", 6, old_headers),
        make_revisit("bare", 8),
        make_revisit("no date", None),
        make_revisit("no url", 9, url=None),
        make_revisit("elsewhere", 9, url="https://example.org/"),
    ]
    rows = collect_resolved_revisits(spark, records)
    actual = [
        (row.record_id, row.outcome, row.original_id, row.status, row.payload)
        for row in rows
    ]
    unresolved_ids = ["early", "same instant", "no date", "no url", "elsewhere"]
    assert sorted(actual) == sorted(
        [
            *[
                (record_id, "no_original", None, 304, None)
                for record_id in unresolved_ids
            ],
            *[("weak tag", "validated", "a", 200, b"a")] * 2,
            ("by date", "validated", "a", 200, b"a"),
            ("tag beats date", "mismatch", "a", 304, None),
            ("other date", "mismatch", "a", 304, None),
            ("superseded", "mismatch", "c", 304, None),
            ("bare", "unvalidated", "c", 200, b"c"),
        ]
    )


def test_only_permitted_headers_are_merged(spark):
    stored = [
        ("Content-Length", "1"),
        ("Vary", "a"),
        ("Vary", "b"),
        ("X-Hop", "old"),
        ("Age", "1"),
    ]
    updates = [
        ("content-length", "0"),
        ("vary", "c"),
        ("Connection", "close, X-Hop"),
        ("x-hop", "new"),
    ]
    updates += [("Expires", "never"), ("Transfer-Encoding", "chunked")]
    [row] = collect_resolved_revisits(
        spark, [make_response("a", 1, stored), make_revisit("r", 2, updates)]
    )
    assert list(map(tuple, row.headers)) == [
        stored[0],
        *stored[3:],
        updates[1],
        updates[4],
    ]


def test_resolution_matches_brute_force_with_skewed_urls(spark, as_on_a_cluster):
    rng = random.Random(14)
    captures = [
        (f"r{n:04}", rng.randrange(300), f"{URL}{rng.choice([0, rng.randrange(40)])}")
        for n in range(1500)
    ]
    responses = captures[:100]
    revisits = captures[100:]
    records = [
        make_response(record_id, hour, url=url) for record_id, hour, url in responses
    ]
    records += [
        make_revisit(record_id, hour, url=url) for record_id, hour, url in revisits
    ]

    def get_latest_payload_before(hour, url):
        earlier = [
            (h, record_id) for record_id, h, u in responses if u == url and h < hour
        ]
        return max(earlier)[1].encode() if earlier else None

    assert {
        row.record_id: row.payload for row in collect_resolved_revisits(spark, records)
    } == {
        record_id: get_latest_payload_before(hour, url)
        for record_id, hour, url in revisits
    }


def test_empty_archive_returns_no_revisits(spark):
    assert collect_resolved_revisits(spark, []) == []


def test_reads_warc_files_and_resolves_revisits(spark, tmp_path):
    body = b"\xff\x00binary\r\n\r\nWARC/1.1\r\n" * 100_000
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:1>",
        "WARC-Target-URI": URL + "é",
    }
    response_fields["WARC-Date"] = "2024-01-01T00:00:00Z"
    revisit_fields = {
        **response_fields,
        "WARC-Type": "revisit",
        "WARC-Record-ID": "<urn:2>",
        "WARC-Profile": PROFILE,
    }
    revisit_fields["WARC-Date"] = "2024-01-01T00:00:00.5Z"
    response_record = make_warc_record(
        response_fields,
        b'HTTP/1.1 200 OK\r\nETag: "a:b"\r\nX-Long: one\r\n two\r\n\r\n' + body,
    )
    gzipped_revisit = gzip.compress(
        make_warc_record(
            revisit_fields, b'HTTP/1.1 304 Not Modified\r\nETag: "a:b"\r\n\r\n'
        )
    )
    (tmp_path / "a 1.warc").write_bytes(
        make_warc_record({"WARC-Type": "warcinfo"}, b"k: v")
        + b"junk\n"
        + response_record
    )
    # The second gzip member is deliberately truncated.
    (tmp_path / "b.warc.gz").write_bytes(gzipped_revisit + gzipped_revisit[:15])

    records_df = parse_records(read_warc(spark, str(tmp_path)))
    assert sorted(str(row.warc_type) for row in records_df.collect()) == [
        "None",
        "response",
        "revisit",
        "warcinfo",
    ]
    [row] = resolve_revisits(records_df).collect()
    assert (row.record_id, row.outcome, row.original_id, row.payload) == (
        "urn:2",
        "validated",
        "urn:1",
        body,
    )
    assert list(map(tuple, row.headers)) == [("x-long", "one two"), ("etag", '"a:b"')]
