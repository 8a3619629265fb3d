"""Read WARC files (ISO 28500) into DataFrames with one row per record."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridstats.llm.frames import BLOCK_BYTES, Batches, column, resolve_uri
from gridstats.operators.joins import get_shuffle_partitions
from gridstats.operators.relational import explode_records_expr

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_HEADER_LINE_PATTERN = r"r'\n([!-9;-~]+:[^\r\n]*)'"
_HEADER_FOLD_PATTERN = r"r'\r?\n[ \t]+'"


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the WARC records of an uncompressed stream, skipping any bytes between records."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header_lines = [line]
        while (line := stream.readline()).strip():
            header_lines.append(line)
        record = bytearray(b"".join(header_lines).rstrip() + b"\r\n\r\n")
        remaining = (
            int(length_match[1])
            if (length_match := _CONTENT_LENGTH_PATTERN.search(record))
            else 0
        )
        while remaining and (chunk := stream.read(min(remaining, BLOCK_BYTES))):
            record += chunk
            remaining -= len(chunk)
        yield bytes(record)


def _read_records(uri: str) -> Iterator[bytes | None]:
    filesystem, path = resolve_uri(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None)
    ) as stream:
        is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
        try:
            yield from split_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under `path` into one `file, record` row per record.

    Files are streamed, so a task buffers only a few records at a time. A corrupt gzip file yields
    the records before the corruption, followed by one row with a null record.
    """

    def read_partition(batches: Batches) -> Batches:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            buffer, buffered_bytes = [], 0
            for record in _read_records(uri):
                buffer.append(record)
                buffered_bytes += len(record or b"")
                if buffered_bytes >= BLOCK_BYTES:
                    yield to_record_batch(uri, buffer)
                    buffer, buffered_bytes = [], 0
            yield to_record_batch(uri, buffer)

    def to_record_batch(uri: str, records: list[bytes | None]) -> pa.RecordBatch:
        files = pa.array([uri] * len(records), pa.string())
        return pa.record_batch(
            [files, pa.array(records, pa.binary())], ["file", "record"]
        )

    files = spark.read.format("binaryFile").load(path).select("path")
    repartitioned_df = files.repartition(get_shuffle_partitions(spark))
    return repartitioned_df.mapInArrow(read_partition, "file STRING, record BINARY")


def _select_with_barrier(df: DataFrame, **expressions: str) -> DataFrame:
    """Select named SQL expressions, preventing the optimiser from inlining them into filters."""
    return df.selectExpr(explode_records_expr([expressions]))


def _header_length(message_col: str) -> str:
    """Build SQL for the byte length before the first blank line. Also works on invalid UTF-8."""
    return rf"octet_length(substring_index(string({message_col}), '\r\n\r\n', 1))"


def _extract_header_text(message_col: str) -> str:
    """Build SQL for the message text up to the offset in column `end`, with headers unfolded."""
    return f"regexp_replace(make_valid_utf8(string(substring({message_col}, 1, end))), {_HEADER_FOLD_PATTERN}, ' ')"


def _extract_header_field(name: str) -> str:
    return rf"regexp_extract(head, r'(?i)\n{name}:[ \t]*<?([^\r\n]*[^\s>])')"


def parse_records(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse the complete binary WARC records in `record_col`, ignoring other columns.

    Columns: `record_id`, `warc_type`, `url`, `date`, `profile`, `truncated`, the HTTP `status`,
    `headers` (`name, value` structs in original order, names lowercased) and the binary `payload`.
    Missing or malformed fields are null. If the content block is not an HTTP response, the entire
    block is the payload.
    """
    records = df.select(column(record_col).cast("binary").alias("record"))
    records = records.selectExpr("record", f"{_header_length('record')} AS end")
    parts = records.selectExpr(
        f"{_extract_header_text('record')} AS head",
        "substring(record, end + 5) AS rest",
    )
    length_expr = f"coalesce(try_cast({_extract_header_field('Content-Length')} AS INT), length(rest))"
    blocks = parts.selectExpr(
        "head", f"substring(rest, 1, {length_expr}) AS block"
    ).selectExpr(
        "*",
        f"if(startswith(block, binary('HTTP/')), {_header_length('block')}, NULL) AS end",
    )
    fields = _select_with_barrier(
        blocks,
        record_id=_extract_header_field("WARC-Record-ID"),
        warc_type=f"lower({_extract_header_field('WARC-Type')})",
        url=_extract_header_field("WARC-Target-URI"),
        date=f"try_cast({_extract_header_field('WARC-Date')} AS TIMESTAMP)",
        profile=_extract_header_field("WARC-Profile"),
        truncated=f"{_extract_header_field('WARC-Truncated')} <> ''",
        http=_extract_header_text("block"),
        payload="substring(block, coalesce(end + 5, 1))",
    )
    header_expr = (
        "named_struct('name', lower(substring_index(line, ':', 1)), "
        r"'value', btrim(substring(line, instr(line, ':') + 1), ' \t'))"
    )
    return fields.selectExpr(
        *(
            f"nullif({name}, '') AS {name}"
            for name in ("record_id", "warc_type", "url")
        ),
        "date",
        "nullif(profile, '') AS profile",
        "truncated",
        r"try_cast(regexp_extract(http, r'^HTTP/\S+ +(\d{3})') AS INT) AS status",
        f"transform(regexp_extract_all(http, {_HEADER_LINE_PATTERN}), line -> {header_expr}) AS headers",
        "payload",
    )
