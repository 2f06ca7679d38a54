"""Parallel WARC reader that splits files into byte ranges and verifies every record boundary.

A task that starts mid-file cannot distinguish a real record from a well-formed one embedded in a
payload. Tasks therefore only emit candidates, each with the offset of its successor. The real
records are those reachable from the start of the file, found by pointer jumping: first within
each range, then across ranges in about log2(ranges) joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.tasks import Columns, map_batches
from parcelscope.llm.warc_format import (
    BLANK_LINE,
    PAGE_ID_FIELD,
    ArchiveRange,
    Record,
    open_filesystem,
)
from parcelscope.llm.warc_writer import MANIFEST, payload_digest
from parcelscope.operators.staging import materialize
from parcelscope.sources import filesystem

LOCATION_KEYS = ["path", "offset"]
TASK_BYTES = 64 * 1024 * 1024
UNREADABLE = "unreadable"

# Maps output column names to WARC header fields.
COLUMN_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "page_id": PAGE_ID_FIELD.lower(),
}


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List archive paths and sizes from the folder's manifest, or scan the folder if it has none."""
    if filesystem.exists(spark, f"{folder}/{MANIFEST}"):
        return spark.read.parquet(f"{folder}/{MANIFEST}").select("path", "size")
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path", F.col("length").alias("size"))


def read_warc(
    files: DataFrame, range_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read `files` (path, size) into one row per record: path, offset, `COLUMN_FIELDS`, payload.

    The payload of an HTTP message is its raw body, which is empty for a revisit. Records may be
    of any size, and missing fields are null. A corrupt or truncated record raises an error if
    `strict`, and otherwise ends that file with a row of type `unreadable`. Empty files and input
    rows with nulls are skipped, and duplicate file entries are read once.
    """
    files = materialize(
        files.select("path", "size").dropna().filter(F.col("size") > 0).distinct()
    )
    total_size, max_size = files.agg(F.sum("size"), F.max("size")).first()
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (total_size or 0) // TASK_BYTES,
    )
    range_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")
    )
    candidates = map_batches(
        files.select("path", F.explode(range_offsets).alias("offset")).repartition(
            num_partitions, *LOCATION_KEYS
        ),
        partial(_scan_candidate_records, range_bytes=range_bytes),
        "path string, offset long, successor long, exit long",
    )
    range_starts = _resolve_range_starts(
        files, materialize(candidates), -(-(max_size or 1) // range_bytes)
    )
    header_schema = ", ".join(f"{name} string" for name in COLUMN_FIELDS)
    return map_batches(
        range_starts.repartition(num_partitions, *LOCATION_KEYS),
        partial(_read_records, range_bytes=range_bytes, strict=strict),
        f"path string, offset long, {header_schema}, payload binary",
    ).withColumn("page_id", F.col("page_id").try_cast("long"))


def build_capture_index(records: DataFrame) -> DataFrame:
    """Compute the full payload's size and digest for each response or revisit from `read_warc`.

    A revisit takes both from the response it references, and `refers_to` becomes that response's
    page ID. All three are null if the response is not in `records`.
    """
    payload_stats = materialize(
        records.select(
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            payload_digest("payload").alias("payload_digest"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response_id"),
        )
    )
    responses = payload_stats.filter(F.col("record_type") == "response")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = (
        payload_stats.filter(F.col("record_type") == "revisit")
        .select("page_id", "record_type", "response_id")
        .join(originals, "response_id", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")


def _resolve_range_starts(
    files: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Find the first real record offset in each range by pointer jumping from the file's start."""
    reachable = files.select("path", F.lit(0).cast("long").alias("offset"))
    entry_offsets = reachable.union(candidates.select("path", "exit").distinct())
    jumps = candidates.select(*LOCATION_KEYS, "exit").join(
        entry_offsets, LOCATION_KEYS, "left_semi"
    )
    for _ in range((max_ranges - 1).bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(reachable.join(jumps, LOCATION_KEYS).select("path", "exit"))
        )
        next_jumps = jumps.toDF("path", "exit", "farther")
        jumps = jumps.join(next_jumps, ["path", "exit"]).select(
            *LOCATION_KEYS, F.col("farther").alias("exit")
        )
    return reachable


def _read_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[tuple[str, int, int, ArchiveRange]]:
    """Read from each (path, offset) to the end of its range, skipping offsets at or past EOF."""
    for location in (row for batch in batches for row in batch.to_pylist()):
        arrow_fs, path = open_filesystem(location["path"])
        with arrow_fs.open_input_file(path) as file:
            start = location["offset"]
            end = min((start // range_bytes + 1) * range_bytes, file.size())
            if start < end:
                yield location["path"], start, end, ArchiveRange(file, start, end)


def _scan_candidate_records(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[Columns]:
    """Yield each candidate's successor and `exit`: its chain's first offset past the range, if any."""
    for path, _, end, archive in _read_ranges(batches, range_bytes):
        if not (candidates := archive.candidates()):
            continue
        offsets, successors = np.array(list(candidates.items()), np.int64).T
        next_indices = np.minimum(
            np.searchsorted(offsets, successors), len(offsets) - 1
        )
        tail_indices = np.where(
            offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            tail_indices = tail_indices[tail_indices]
        yield {
            "path": [path] * len(offsets),
            "offset": offsets,
            "successor": successors,
            "exit": np.ma.masked_less(successors[tail_indices], end),
        }


def _read_records(
    batches: Iterator[pa.RecordBatch], range_bytes: int, strict: bool
) -> Iterator[Columns]:
    for path, offset, end, archive in _read_ranges(batches, range_bytes):
        records = {}
        while offset < end:
            record = archive.record_at(offset)
            if record is None and strict:
                raise ValueError(f"{path} has no whole record at byte {offset}")
            records[offset] = record or Record({"warc-type": UNREADABLE}, b"", end)
            offset = records[offset].successor
        yield {
            "path": [path] * len(records),
            "offset": list(records),
            "payload": [_extract_payload(record) for record in records.values()],
            **{
                name: [record.fields.get(field) for record in records.values()]
                for name, field in COLUMN_FIELDS.items()
            },
        }


def _extract_payload(record: Record) -> bytes:
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return record.block.partition(BLANK_LINE)[2] if is_http else record.block
