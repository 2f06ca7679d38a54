"""Read and overwrite the Parquet tables in a folder by name."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.session import map_concurrently
from parcelscope.sources import filesystem
from parcelscope.sources.schemas import TABLES, to_ddl

log = logging.getLogger(__name__)

PREVIEW_ROWS = 100

# Subfolder of markers for the tables written by parcelscope, which are safe to overwrite.
WRITE_MARKERS_FOLDER = "_written"


@dataclass(frozen=True)
class TableFolder:
    """The tables under `root`. Each is `NAME.parquet`, a single file or a folder of files."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{name}.parquet"

    def subfolder(self, name: str) -> TableFolder:
        """Return a `TableFolder` for the named subfolder."""
        return TableFolder(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a table, using the declared schema for source tables and inferring it otherwise."""
        reader = self.spark.read
        if name in TABLES:
            reader = reader.schema(to_ddl(TABLES[name]))
        return reader.parquet(self.path(name))

    def read_if_needed(self, name: str) -> DataFrame:
        """Read a source table. If it is missing, defer the error until its rows are evaluated."""
        if filesystem.exists(self.spark, self.path(name)):
            return self.read(name)
        deferred_error = F.raise_error(
            f"the source table {self.path(name)} does not exist"
        )
        rows = deferred_error.cast(f"array<struct<{to_ddl(TABLES[name])}>>")
        return self.spark.range(1).select(F.inline(rows))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads it back.

        Overwrite any previous write of this table, complete or partial, but never other data at
        the same path, such as a source table.
        """
        self._claim(name)
        # Rebalancing avoids writing one file per task per partition, and splits large partitions
        # across as many tasks as needed.
        rebalanced = df.hint("rebalance", *partition_by) if partition_by else df
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_by).parquet(self.path(name))
        log.info("stored %s", self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def build_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.write(name, builders[name]()), builders
        )

    def preview(
        self, name: str, order_by: Sequence[str], limit: int = PREVIEW_ROWS
    ) -> DataFrame:
        """Return a table's first `limit` rows, sorted by `order_by` for a deterministic result."""
        return self.read(name).orderBy(*order_by).limit(limit)

    def _claim(self, name: str) -> None:
        marker_path = f"{self.root}/{WRITE_MARKERS_FOLDER}/{name}"
        if filesystem.exists(self.spark, marker_path):
            return
        if filesystem.exists(self.spark, self.path(name)):
            raise FileExistsError(f"{self.path(name)} was not written by parcelscope")
        filesystem.make_folder(self.spark, marker_path)
