"""Tests for writing WARC archives and reading them by index. All pages are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import PythonException

from forecourt.llm.warc import WarcArchive, coalesce_ranges
from tests.llm.corpus import collect_row_counts, frame, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
ROWS = [
    (5, "https://a.example/5", "<p>same</p>"),
    (3, "https://a.example/3", "<p>same</p>"),
    (3, "https://a.example/3", "<p>same</p>"),
    (None, "https://a.example/none", "<p>same</p>"),
    (None, "https://a.example/alone", "<p>alone</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "https://a.example/é x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n😀"),
    (10, "https://a.example/long", generate_text(1, 500_000)),
    *((n, f"https://b.example/{n}", generate_text(n, 200)) for n in range(100, 160)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("web archive")


@pytest.fixture(scope="module")
def archive(spark, folder):
    captured_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    pages = frame(spark, ROWS, PAGE_SCHEMA)
    return WarcArchive.write(
        pages, str(folder), captured_at=captured_at, file_bytes=8000
    )


def read_warc_records(path):
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = BytesHeaderParser().parsebytes(
                b"".join(iter(stream.readline, b"\r\n"))
            )
            yield headers, stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


def test_round_trip(archive):
    pages = archive.read_pages()
    expected = Counter(
        (page_id, url, (html or "").encode()) for page_id, url, html in ROWS
    )
    assert collect_row_counts(pages, "page_id", "url", "payload") == expected
    revisits = pages.where("record_type = 'revisit' or refers_to is not null")
    assert collect_row_counts(revisits, "page_id", "refers_to") == Counter(
        [(5, 3), (None, 3), (8, 7)]
    )


def test_files_can_be_read_sequentially_without_index(archive, folder):
    files = [list(read_warc_records(path)) for path in (folder / "records").iterdir()]
    assert len(files) > 3 and all(
        records[0][0]["WARC-Type"] == "warcinfo" for records in files
    )
    records = [record for records in files for record in records[1:]]
    blocks_by_id = {headers["WARC-Record-ID"]: block for headers, block in records}
    assert len(records) == len(ROWS) and len(blocks_by_id) == len(set(ROWS))
    for headers, block in records:
        payload = blocks_by_id.get(headers["WARC-Refers-To"], block).split(
            b"\r\n\r\n", 1
        )[1]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert headers["WARC-Date"] == "2025-01-02T03:04:05Z"


def test_revisit_resolves_payload_from_filtered_out_response(archive):
    pages = archive.read_pages(archive.index().where("page_id in (5, 120)"))
    expected = [(5, b"<p>same</p>"), (120, generate_text(120, 200).encode())]
    assert collect_row_counts(pages, "page_id", "payload") == Counter(expected)


def test_coalesce_ranges_respects_gap_and_size_limits():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = coalesce_ranges(entries, gap_bytes=5, range_bytes=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


def test_small_payloads_skip_deduplication_and_corruption_is_detected(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    small_archive = WarcArchive.write(
        frame(spark, rows, PAGE_SCHEMA), str(tmp_path), revisit_from_bytes=3
    )
    assert collect_row_counts(
        small_archive.index().where("record_type = 'revisit'"), "page_id"
    ) == Counter([(4,)])
    # Deliberately corrupt one record.
    entry = small_archive.index().where("page_id = 2").first()
    with open(tmp_path / "records" / entry.file, "r+b") as file:
        file.seek(entry.offset + 20)
        file.write(b"damage")
    assert (
        len(
            small_archive.read_pages(
                small_archive.index().where("page_id != 2")
            ).collect()
        )
        == 3
    )
    with pytest.raises(PythonException, match="damaged record"):
        small_archive.read_pages().collect()


def test_deduplicates_skewed_payloads(spark, tmp_path, no_shortcuts):
    rows = [(n, f"u{n}", "hot" if n % 3 == 1 else f"page {n}") for n in range(300)]
    pages = WarcArchive.write(
        frame(spark, rows, PAGE_SCHEMA), str(tmp_path)
    ).read_pages()
    assert collect_row_counts(pages, "refers_to") == {(None,): 201, (1,): 99}


def test_empty_table(spark, tmp_path):
    assert (
        WarcArchive.write(frame(spark, [], PAGE_SCHEMA), str(tmp_path))
        .read_pages()
        .collect()
        == []
    )
