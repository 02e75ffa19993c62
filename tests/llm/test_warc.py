"""WARC round-trip tests, including reads with plain Zstandard. The pages are synthetic."""

import struct
from datetime import UTC, datetime
from hashlib import sha1

import pytest
import zstandard

from tests.llm.support import LONG_TEXT, prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tiermart.llm.queries import archive_round_trip
from tiermart.llm.warc.archives import read_archives, write_archives
from tiermart.llm.warc.frames import decompress_records
from tiermart.llm.warc.records import Capture, format_record, parse_record
from tiermart.session import create_literal_df

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string, html string")
    )


def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, either_route
):
    large = "é" * 500
    small = "a" * 999
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        (1, "http://example.org/a b\r\nWARC-Type: x", large, 9),
        (None, None, large, 9),
        (9, "http://example.org/é", large, None),
        (9, "http://example.org/é", large, None),
        (2, "", small, None),
        (3, "", small, None),
        (4, None, None, None),
        (5, None, fake_header, None),
        (-1, None, LONG_TEXT, 0),
        (0, None, LONG_TEXT, None),
    ]
    make_pages(spark, [case[:3] for case in cases]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [
        (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            "response" if refers_to is None else "revisit",
            refers_to,
        )
        for page_id, _, html, refers_to in cases
        for payload in [(html or "").encode()]
    ]
    assert_same_rows(archive_round_trip(spark, str(tmp_path)).collect(), expected)


def test_embedded_dictionary_allows_random_access_and_improves_compression(
    spark, tmp_path
):
    boilerplate = f"<html><nav>{prose('menu', 200)}</nav>"
    rows = [(n, f"http://example.org/{n}", boilerplate + prose(n)) for n in range(300)]
    manifest = write_archives(
        make_pages(spark, rows).coalesce(1), str(tmp_path), NOON, file_bytes=50_000
    )
    records = read_archives(spark, str(tmp_path)).collect()

    assert (
        manifest.count() > 1 and sum(row.records for row in manifest.collect()) == 300
    )
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == rows
    )
    data = (tmp_path / records[-1].archive).read_bytes()
    magic, dict_size = struct.unpack_from("<II", data)
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
    )
    record = decompressor.decompress(data[records[-1].offset :])
    assert magic == 0x184D2A5D and record.endswith(records[-1].payload + b"\r\n\r\n")
    assert len(data) - records[-1].offset < len(zstandard.compress(record)) / 2
    with pytest.raises(ValueError, match="cut off"):
        list(decompress_records(data[:-5]))
    with pytest.raises(FileExistsError):
        write_archives(make_pages(spark, rows), str(tmp_path), NOON)


@pytest.mark.parametrize("count", [0, 1, 8])
def test_writes_archive_with_too_few_pages_to_train_dictionary(spark, tmp_path, count):
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))
    write_archives(
        make_pages(spark, [(None, None, None)] * count), tmp_path.as_uri(), NOON
    )
    assert (
        collect_sorted_rows(read_archives(spark, str(tmp_path)), "url", "payload")
        == [(None, b"")] * count
    )


def test_corrupted_payload_fails_digest_check():
    record = format_record(
        Capture(1, None, b"hello", None, None), "2024-01-01T12:00:00Z"
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"hello", b"jello"))
