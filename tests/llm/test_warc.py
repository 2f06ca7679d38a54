"""Tests for writing and reading WARC files, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from parcelscope.llm.warc_format import serialize_record
from parcelscope.llm.warc_reader import (
    list_archive_files,
    build_capture_index,
    read_warc,
)
from parcelscope.llm.warc_writer import write_warc
from tests.llm.support import make_text, table

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2020, 1, 2, tzinfo=timezone.utc)
DECOY_RECORD = serialize_record(
    {"WARC-Type": "response", "WARC-Page-ID": 666}, b"decoy"
)


def resource(block):
    return serialize_record({"WARC-Type": "resource"}, block)


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_with_revisit_records_for_duplicates(
    spark, tmp_path, compress
):
    payloads = [
        None,
        "",
        "é📦\r\n\r\n",
        DECOY_RECORD.decode() * 40,
        make_text(20_000, 0),
        *["same"] * 20,
    ]
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(payloads)
    ]
    rows += [
        (50, None, "no url"),
        (51, "http://a.test/\r\nWARC-Type: x" + "y" * 20_000, "odd url"),
    ]
    rows += [rows[2], rows[6], (None, "http://a.test/", "same")]
    pages = table(spark, rows, PAGES_SCHEMA, clashing=True)
    write_warc(pages, str(tmp_path), CAPTURED_AT, compress=compress, file_bytes=3000)
    (tmp_path / "left-by-a-lost-executor.warc").write_bytes(DECOY_RECORD)
    records = read_warc(list_archive_files(spark, str(tmp_path)), range_bytes=1500)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = next(row[0] for row in rows if (row[2] or "") == (html or ""))
        type_and_ref = (
            ("response", None)
            if page_id in (original_id, None)
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    result = map(tuple, build_capture_index(records).collect())
    assert sorted(result, key=repr) == sorted(expected, key=repr)
    urls = dict(records.select("page_id", "url").collect())
    assert urls[50] == "about:blank" and urls[51].startswith(
        "http://a.test/%0D%0AWARC-Type:%20x"
    )


def test_archive_is_standard_gzip_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages = table(
        spark, [(1, "http://a.test/", "hi"), (2, "http://b.test/", "hi")], PAGES_SCHEMA
    )
    write_warc(pages, str(tmp_path), CAPTURED_AT, min_revisit_bytes=3)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2
    assert b"WARC-Date: 2020-01-02T00:00:00Z\r\n" in content
    assert content.endswith(b"Content-Length: 2\r\n\r\nhi\r\n\r\n")


def test_ignores_records_embedded_in_payloads_at_any_split_offset(spark, tmp_path):
    gzipped_decoy = gzip.compress(DECOY_RECORD, compresslevel=0)
    # With its trailing CRLFs removed, an embedded record ends exactly where the next real record starts.
    blocks = [
        DECOY_RECORD * 9,
        (DECOY_RECORD * 9)[:-4],
        b"WARC/1.0\r\nContent-Length: 99999\r\n\r\n",
        b"",
    ]
    blocks += [gzipped_decoy * 9]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(resource, blocks)))
    members = [gzip.compress(resource(block), compresslevel=0) for block in blocks]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc").touch()
    records = read_warc(list_archive_files(spark, str(tmp_path)), range_bytes=61)
    assert [
        row.payload for row in records.orderBy("path", "offset").collect()
    ] == blocks * 2


def test_truncated_record_is_reported(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        resource(b"whole") + resource(b"cut short")[:-9]
    )
    files = list_archive_files(spark, str(tmp_path))
    with pytest.raises(PythonException, match="no whole record at byte"):
        read_warc(files).collect()
    result = read_warc(files, strict=False).select("offset", "record_type").collect()
    assert result == [(0, "resource"), (len(resource(b"whole")), "unreadable")]


def test_empty_input_returns_no_records(spark, tmp_path):
    files = write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path), CAPTURED_AT)
    assert build_capture_index(read_warc(files)).collect() == []
