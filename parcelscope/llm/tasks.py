"""Run NumPy code inside Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelscope.session import get_checkpoint_dir
from parcelscope.sources.filesystem import write_new_file

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Process text in chunks of this size so that the derived arrays fit in the CPU cache.
CHUNK_BYTES = 512 * 1024

# With Spark's default, each task would hold 64 MB off-heap in both the JVM and the Python worker.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def map_batches(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    fields: str | StructType,
) -> DataFrame:
    """Apply `work` to the Arrow batches of each partition.

    `work` yields mappings from column name to values that match the output schema `fields`. Sets
    `BATCH_SETTING` on the session if it is not already configured.
    """
    spark = frame.sparkSession
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    schema = (
        StructType.fromDDL(fields) if isinstance(fields, str) else fields
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(process_partition, schema)


def map_texts(
    frame: DataFrame,
    work: Callable[[list[bytes]], Columns],
    fields: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `work` to the `text` column in chunks and replace it with the resulting `fields`."""
    passthrough_schema = frame.drop("text").schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_text_batches(batches, portion_bytes):
            passthrough_columns = {
                name: chunk[name] for name in passthrough_schema.names
            }
            yield {**passthrough_columns, **work(chunk["text"].to_pylist())}

    schema = StructType([*passthrough_schema, *StructType.fromDDL(fields)])
    return map_batches(
        frame.withColumn("text", utf8("text")), process_partition, schema
    )


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `chunk_bytes` bytes of `text`. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    fields: str | StructType,
) -> DataFrame:
    """Apply `work` to each group of non-null `keys`. The caller must keep the groups small.

    Groups are sliced from sorted batches, which is much cheaper than one Arrow transfer per group.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in _iter_sorted_groups(batches, keys):
            yield from work(group)

    return map_batches(
        frame.repartition(*keys).sortWithinPartitions(*keys), process_partition, fields
    )


def _iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    slices, current_key = [], None
    for batch in filter(len, batches):
        key_columns = [values(batch, name) for name in keys]
        key_changed = np.logical_or.reduce(
            [column[1:] != column[:-1] for column in key_columns]
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1), batch.num_rows]
        ):
            key = [column[start] for column in key_columns]
            if slices and key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
            current_key = key
    if slices:
        yield pa.concat_batches(slices)


def values(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return batch[name].to_numpy(zero_copy_only=False)


def to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns keyed by name."""
    return dict(zip(batch.schema.names, batch.columns))


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once per application.

    Does nothing if the library was imported from an archive, which the executors already have.
    """
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        archive_path = (
            f"{get_checkpoint_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        write_new_file(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_app_ids.add(sc.applicationId)
