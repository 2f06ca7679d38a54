"""WARC writer for web pages that deduplicates payloads using revisit records."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.tasks import Columns, map_batches, chunk_text_batches, utf8
from parcelscope.llm.warc_format import PAGE_ID_FIELD, open_filesystem, serialize_record
from parcelscope.operators.staging import broadcast_if_small, materialize
from parcelscope.sources import filesystem

MANIFEST = "manifest.parquet"
MANIFEST_FIELDS = "path string, size long, records long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The base32hex alphabet that Spark's `conv` emits, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_UNSAFE_IN_FIELD = re.compile(r"[\s\x00-\x1f\x7f]")


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    groups = [
        F.conv(F.substring(F.sha1(payload), start, 10), 16, 32)
        for start in range(1, 40, 10)
    ]
    digits = F.concat(*[F.lpad(group, 8, "0") for group in groups])
    return F.translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) and return the file manifest.

    Among pages with identical payloads of at least `min_revisit_bytes`, the lowest ID is written
    as a response and the rest as revisits. `folder` must be accessible to all executors and must
    not contain an existing archive. Each task attempt writes its own files, and the `MANIFEST`
    lists only those from committed attempts, so files orphaned by lost executors are never read.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`. Whitespace and control
    characters in URLs are percent-encoded. Duplicate rows produce identical records. A row with a
    null ID is always a response and is never referenced by a revisit. Empty input produces no
    WARC files.
    """
    spark = pages.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        utf8("html").alias("text"),
    ).withColumn("digest", payload_digest("text"))
    write_partition = partial(
        _write_files,
        folder=folder,
        date=captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        compress=compress,
        file_bytes=file_bytes,
    )
    records = hashed_pages.join(
        _find_revisits(hashed_pages, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    filesystem.make_folder(spark, folder)
    map_batches(records, write_partition, MANIFEST_FIELDS).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return spark.read.schema(MANIFEST_FIELDS).parquet(f"{folder}/{MANIFEST}")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with a duplicate payload, each with the `original` page's ID and URL."""
    digests = materialize(
        pages.filter(
            F.col("page_id").isNotNull() & (F.length("text") >= min_bytes)
        ).drop("text")
    )
    # Materialize so that AQE can split join partitions skewed by a very common payload.
    duplicate_digests = materialize(
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter(F.col("pages") > 1)
    )
    revisits = digests.join(duplicate_digests, "digest").filter(
        F.col("page_id") > F.col("original.page_id")
    )
    return broadcast_if_small(
        revisits.select("page_id", "digest", "original").distinct()
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    compress: bool,
    file_bytes: int,
) -> Iterator[Columns]:
    records = (
        _build_record(page, date)
        for chunk in chunk_text_batches(batches)
        for page in chunk.to_pylist()
    )
    if compress:
        records = (
            gzip.compress(record, compresslevel=6, mtime=0) for record in records
        )
    for first_record in records:
        uri = f"{folder}/{uuid.uuid4().hex}.warc{'.gz' if compress else ''}"
        arrow_fs, path = open_filesystem(uri)
        with arrow_fs.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            size, count = file.write(first_record), 1
            while size < file_bytes and (record := next(records, None)):
                size, count = size + file.write(record), count + 1
        yield {"path": [uri], "size": [size], "records": [count]}


def _build_record(page: Mapping, date: str) -> bytes:
    original = page["original"]
    http_headers = HTTP_HEAD % len(page["text"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return serialize_record(fields, http_headers + page["text"])
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(original, page["digest"]),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields, http_headers)


def _build_record_id(page: Mapping, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url)
