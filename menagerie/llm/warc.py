"""Build WARC records from pages, parse their header fields, and read and write ``.warc`` files.

A records DataFrame has two binary columns. ``head`` is the WARC header followed by the HTTP header, if present.
``body`` is the rest of the content block. A serialized record is exactly its head, its body and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
)

from menagerie.llm.batches import map_partitions
from menagerie.llm.corpus import null_to_empty
from menagerie.operators.sets import join_lookup
from menagerie.sources.workspace import materialize

BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS_PER_BATCH = 256


def pages_to_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row to a WARC record with the UTF-8 encoded page as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a ``response``,
    and the others become ``revisit`` records that refer to it and have no body. Pages have no fetch timestamp, so
    all records use ``captured_at``.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded.
    Rows with a null id are always responses, as are all rows tied for the smallest id. Extra columns are ignored, and
    empty input produces empty output.
    """
    pages = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    eligible_by_digest = pages.filter(
        octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    id_ranges = eligible_by_digest.agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    # Join only against duplicated payloads, which avoids shuffling the pages when there are few duplicates.
    duplicates = materialize(
        id_ranges.filter(col("first_id") < col("last_id")).drop("last_id")
    )

    is_revisit = coalesce(col("page_id") > col("first_id"), lit(False))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("first_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    head = concat(_build_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return join_lookup(pages, duplicates, ["digest"], "left").select(
        head.alias("head"), body.alias("body")
    )


def header_field(name: str, head: str = "head") -> Column:
    """Return a WARC header field's value by case-insensitive name, or null if it is missing or empty."""
    warc_header = substring_index(col(head).cast("string"), BLANK_LINE, 1)
    return nullif(
        regexp_extract(warc_header, rf"\r\n(?i:\Q{name}\E):[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write the records byte for byte as gzipped WARC files in a new directory. Spark generates the file names."""
    unterminated = records.select(concat("head", "body").cast("string"))
    unterminated.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "gzip", lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. A truncated or non-WARC file fails the job.

    Each task holds one raw file in memory at a time and decompresses it record by record.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        for batch in batches:
            for content in batch["content"]:
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                records = _split_records(
                    gzip.open(stream)
                    if stream.peek(2).startswith(b"\x1f\x8b")
                    else stream
                )
                for chunk in batched(records, _RECORDS_PER_BATCH):
                    yield dict(zip(("head", "body"), zip(*chunk)))

    files = spark.read.format("binaryFile").load(path).select("content")
    return map_partitions(files, parse_files, "head binary, body binary")


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header with one line per non-null field."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(BLANK_LINE))


def _record_id(page_id_col: str) -> Column:
    """Derive a deterministic UUID from the page id and payload digest, so task retries write identical bytes."""
    md5_hex = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    blank_line = BLANK_LINE.encode()
    while header := stream.readline():
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]+)", header)
        if not header.startswith(b"WARC/") or not length:
            raise ValueError(f"no WARC header: {header[:80]!r}")
        block = stream.read(int(length[1]))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"a WARC record does not end where its header says: {header[:200]!r}"
            )
        is_http = (
            re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", header)
            and blank_line in block
        )
        body_start = block.index(blank_line) + len(blank_line) if is_http else 0
        yield header + block[:body_start], block[body_start:]
