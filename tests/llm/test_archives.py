"""Test round-tripping pages through archives and reading third-party archives."""

import base64
import gzip
import hashlib
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import read_stored_rows
from tillroll.llm import jobs
from tillroll.llm.archives import (
    ArchiveError,
    find_archives,
    read_archives,
    write_archives,
    zips,
)
from tillroll.llm.archives.records import Record, decode, encode

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages, some of which contain WARC and ZIP format markers.
EDGE_CASE_PAGES = [
    (1, "https://example.com/a", "<p>same</p>"),
    (9, "https://example.com/b", "<p>same</p>"),
    (9, "https://example.com/b", "<p>same</p>"),
    (-3, None, None),
    (4, "", ""),
    (
        5,
        "https://example.com/ä b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\x00😀PK\x05\x06",
    ),
    (6, "https://example.org/long", "<b>ß</b>" * 700_000),
    (None, "https://example.com/lost", "<p>same</p>"),
]


def expected_records(pages, min_dedup_bytes=0):
    pages = [
        (page_id, (html or "").encode())
        for page_id, _, html in pages
        if page_id is not None
    ]
    latest_ids = {
        payload: page_id
        for page_id, payload in sorted(pages)
        if len(payload) >= min_dedup_bytes
    }
    for page_id, payload in pages:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if latest_ids.get(payload, page_id) == page_id:
            yield page_id, len(payload), digest, "response", None, payload
        else:
            yield page_id, len(payload), digest, "revisit", latest_ids[payload], None


def collect_records(records):
    def parse_page_id(column):
        return F.substring_index(column, ":", -1).cast("long")

    columns = [
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to"),
        "payload",
    ]
    return Counter(records.select(parse_page_id("record_id"), *columns).collect())


def write_third_party_archive(
    path, method=zipfile.ZIP_STORED, index_name="indexes/index.cdx.gz"
):
    """Write plain WARC records and a two-member gzip index that is deflated again in the ZIP."""
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    )
    locations = [
        {"offset": str(n * len(record)), "length": str(len(record))} for n in range(2)
    ]
    lines = [
        f"key 2020 {json.dumps({'filename': 'a.warc'} | location)}\n"
        for location in locations
    ]
    with zipfile.ZipFile(path, "w") as archive:
        index = b"".join(gzip.compress(line.encode()) for line in lines)
        archive.writestr(index_name, index, zipfile.ZIP_DEFLATED)
        archive.writestr("archive/a.warc", record * 2, method)
        archive.comment = (
            b"PK\x05\x06 is not where the directory ends, here in a comment"
        )


@pytest.mark.parametrize("least", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, least):
    pages = spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA).selectExpr(
        "*", "1 AS content", "2 AS original"
    )
    archive_dir = tmp_path / "my archives"
    archives = write_archives(pages, archive_dir, least)
    expected = Counter(expected_records(EDGE_CASE_PAGES, least))
    assert collect_records(read_archives(archives.union(archives))) == expected
    assert collect_records(read_archives(find_archives(spark, archive_dir))) == expected
    filtered = read_archives(archives, F.col("url").contains("example.org")).collect()
    assert [row.record_id for row in filtered] == ["urn:x-page:6"]
    for path in archive_dir.iterdir():
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    with pytest.raises(FileExistsError):
        write_archives(pages, archive_dir)


def test_empty_table(spark, tmp_path):
    assert (
        read_archives(
            write_archives(spark.createDataFrame([], PAGES_SCHEMA), tmp_path)
        ).collect()
        == []
    )


def test_job_on_generated_pages(spark, generated):
    expected = expected_records(
        read_stored_rows(generated, "pages", "page_id", "url", "html")
    )
    actual = jobs.archived_pages(spark, generated).collect()
    assert sorted(actual) == sorted(record[:5] for record in expected)


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 10])
def test_reads_third_party_zip_and_zip64_archives(
    spark, tmp_path, monkeypatch, zip64_limit
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    write_third_party_archive(tmp_path / "a.wacz")
    assert (b"PK\x06\x06" in (tmp_path / "a.wacz").read_bytes()) == (zip64_limit == 10)
    records = read_archives(find_archives(spark, tmp_path)).select(
        "record_type", "payload"
    )
    assert records.collect() == [("resource", b"hello")] * 2


@pytest.mark.parametrize(
    "options, complaint",
    [
        ({"method": zipfile.ZIP_DEFLATED}, "no stored record"),
        ({"index_name": "notes"}, "no index"),
    ],
)
def test_rejects_archives_without_range_read_support(
    spark, tmp_path, options, complaint
):
    write_third_party_archive(tmp_path / "a.wacz", **options)
    with pytest.raises(PythonException, match=f"a.wacz: .*{complaint}"):
        read_archives(find_archives(spark, tmp_path)).collect()


def test_corrupt_data_raises_archive_error(tmp_path):
    # The files and records are corrupted on purpose for this test.
    write_third_party_archive(tmp_path / "a.wacz")
    archive_bytes = (tmp_path / "a.wacz").read_bytes()
    for corrupted in (b"", archive_bytes[:-70], archive_bytes[5:]):
        with pytest.raises(ArchiveError):
            zips.read_members(pa.BufferReader(corrupted))
    bad_digest_record = encode(
        Record("response", "urn:x", "u", "d", None, 1, "A" * 32, b"x")
    )
    for corrupted in (bad_digest_record, bad_digest_record[:-9], b"hello"):
        with pytest.raises(ArchiveError):
            decode(corrupted)
