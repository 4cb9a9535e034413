import gzip
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from menagerie.llm.archive import read_archive, write_archive
from menagerie.llm.queries import archived_pages
from menagerie.llm.warc import (
    header_field,
    read_warc_files,
    pages_to_records,
    write_warc_files,
)
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, read_sample_rows, table

REPORT_COLUMNS = ("payload_bytes", "payload_digest", "record_type", "refers_to")

# Synthetic test data: a page that mimics a WARC record boundary and a URL that attempts header injection.
FAKE_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
HEADER_INJECTION_URL = "http://example.org/\r\nWARC-Type: metadata\r\n\r\n"
PAGES = [
    (page_id, [None, HEADER_INJECTION_URL, "http://example.org/é"][page_id % 3], html)
    for page_id, html in enumerate(
        [*EDGE_CASE_TEXTS, FAKE_RECORD, "é" * 50, "é" * 49 + "e", "y" * 3_000_000] * 3,
        -7,
    )
]


def create_pages_df(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def collect_record_bytes(records_df):
    return Counter(
        (bytes(row["head"]), bytes(row["body"])) for row in records_df.collect()
    )


def expected_report(rows):
    first_id_by_payload, report = {}, {}
    for page_id, html in sorted(rows):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        report[page_id] = (len(payload), plain.sha256(payload), *record_fields)
    return report


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path
):
    create_pages_df(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_by_id(
        archived_pages(spark, str(tmp_path)), *REPORT_COLUMNS
    ) == expected_report((n, html) for n, _, html in PAGES)


def test_warc_and_archive_round_trip_preserves_records_and_deduplicates_payloads(
    spark, tmp_path
):
    records_df = pages_to_records(
        create_pages_df(spark, [*PAGES, *PAGES[:12], (None, None, "é" * 50)])
    )
    write_warc_files(records_df, str(tmp_path / "files"), records_per_file=5)
    write_archive(
        read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "archive")
    )
    restored_df = read_archive(spark, str(tmp_path / "archive"))

    assert collect_record_bytes(restored_df) == collect_record_bytes(records_df)
    stored_payloads = pq.read_table(tmp_path / "archive" / "payloads")[
        "payload"
    ].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for _, _, html in PAGES}
    )
    headers = restored_df.select(
        *map(header_field, ("warc-type", "WARC-Record-ID", "WARC-Refers-To"))
    ).collect()
    assert {refers_to for _, _, refers_to in headers if refers_to} <= {
        record_id for record_type, record_id, _ in headers if record_type == "response"
    }


def test_external_warc_bytes_are_preserved_and_truncated_file_raises(spark, tmp_path):
    body_by_header = {
        b"WARC/1.0\r\nwarc-type:warcinfo\r\ncontent-length:  9\r\n\r\n": b"a\r\n\r\n\xff\x00bc",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ELSEWHERE\r\nContent-Length: 0\r\n\r\n": b"",
    }
    raw_records = [
        header + body + b"\r\n\r\n" for header, body in body_by_header.items()
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records))
    )
    write_archive(
        read_warc_files(spark, str(tmp_path / "members.warc.gz")),
        str(tmp_path / "archive"),
    )
    assert collect_record_bytes(
        read_archive(spark, str(tmp_path / "archive"))
    ) == Counter(body_by_header.items())

    (tmp_path / "cut.warc").write_bytes(raw_records[0][:-7])
    with pytest.raises(Exception, match="does not end where"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


@pytest.mark.parametrize(
    "fault, stored", [("damaged", [b"not the page"]), ("lost", [])]
)
def test_read_raises_on_corrupt_or_missing_payload(spark, tmp_path, fault, stored):
    digest = plain.sha256("the page")
    pq.write_table(
        pa.table({"head": [b"WARC/1.1\r\n\r\n"], "digest": [digest]}),
        tmp_path / "heads",
    )
    payloads = {
        "digest": pa.array([digest] * len(stored), pa.string()),
        "payload": pa.array(stored, pa.binary()),
    }
    pq.write_table(pa.table(payloads), tmp_path / "payloads")
    with pytest.raises(Exception, match=f"{digest} is {fault}"):
        read_archive(spark, str(tmp_path)).collect()


def test_write_allows_empty_archive_and_rejects_overwrite(spark, tmp_path):
    write_archive(
        pages_to_records(create_pages_df(spark, [])), str(tmp_path / "archive")
    )
    with pytest.raises(FileExistsError):
        write_archive(
            table(spark, [(None, None)], "head binary, body binary"),
            str(tmp_path / "archive"),
        )
    assert read_archive(spark, str(tmp_path / "archive")).collect() == []


def test_sample_pages_match_reference(spark, medium_sample):
    expected = expected_report(
        read_sample_rows(spark, medium_sample, "pages", "page_id", "html")
    )
    assert (
        collect_by_id(archived_pages(spark, medium_sample), *REPORT_COLUMNS) == expected
    )
