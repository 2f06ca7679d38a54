"""A Parquet table with one row per key, updated by batch upserts and deletes.

Rows are hash-bucketed by their first key column, and a batch reads and writes only the affected
buckets. Each batch is a plain Spark write to a new versioned directory, which becomes visible only
once its commit marker exists. An interrupted write therefore leaves the table unchanged, and
replaying a committed batch is a no-op. Buckets with many deltas are compacted individually.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.frames import create_literal_frame
from parcelscope.operators.keys import Precedence, deduplicate_by_key
from parcelscope.operators.staging import broadcast_if_small
from parcelscope.sources import filesystem
from parcelscope.sources.schemas import to_ddl

log = logging.getLogger(__name__)

BUCKETS_SETTING = "spark.parcelscope.tableBuckets"
DEFAULT_BUCKETS = 16

FOLDER_NAME = re.compile(r"(\d{10})-\w+")
LISTING, COMPLETE = "_buckets.json", "_complete"
CHANGE_COLUMNS = {"_present": "boolean", "_version": "bigint"}
LATEST_VERSION = Precedence(("_version",), greatest_wins=True)


class _Version(NamedTuple):
    """A version manifest. `chains` lists each bucket's relative paths: base first, then deltas."""

    number: int
    columns: dict[str, str]
    buckets: int
    chains: dict[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table at `root` with the given schema. Concurrent writers are not supported.

    A new table is created with `buckets` buckets, defaulting to the `BUCKETS_SETTING` config.
    """

    spark: SparkSession
    root: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    buckets: int | None = None
    changes_per_rewrite: int = 16

    @classmethod
    def open(cls, spark: SparkSession, root: str, keys: Sequence[str]) -> KeyedTable:
        """Open an existing table using its stored schema."""
        table = cls(spark, root, {}, keys)
        if not table.is_started():
            raise FileNotFoundError(f"there is no complete table at {root}")
        return cls(spark, root, table._newest().columns, keys)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the last one preceding version `before`.

        If `matching` is given, return only rows with its keys. It should be materialized, since
        it is evaluated once up front for bucket pruning.
        """
        snapshot = self._newest(before)
        buckets_to_scan = snapshot.chains.keys()
        if matching is not None and buckets_to_scan:
            bucket_rows = (
                matching.select(self._bucket(snapshot.buckets)).distinct().collect()
            )
            buckets_to_scan &= {f"_bucket={bucket_id}" for (bucket_id,) in bucket_rows}
        return self._rows(
            (snapshot.chains[bucket] for bucket in sorted(buckets_to_scan)), matching
        )

    def is_started(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest().number >= 0

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with `df`, unless `version` is already committed."""
        if snapshot := self._predecessor(version):
            self._write(version, snapshot._replace(chains={}), self._present(df))

    def apply(
        self, version: int, df: DataFrame, clearing: DataFrame | None = None
    ) -> None:
        """Upsert `df`, unless `version` is already committed.

        Keys in `clearing` must be unique and are deleted unless they also appear in `df`.
        """
        if snapshot := self._predecessor(version):
            changes = self._present(df)
            if clearing is not None and snapshot.chains:
                changes = clearing.select(*self.keys).join(
                    changes, list(self.keys), "full"
                )
            self._write(version, snapshot, changes)

    def improvements(
        self, version: int, batch: DataFrame, precedence: Precedence
    ) -> DataFrame:
        """Deduplicate `batch` and keep rows that are new or outrank those stored before `version`.

        The `previous` column holds the stored row, or null. Replays return the same result.
        """
        candidates = deduplicate_by_key(batch, self.keys, precedence)
        if not self._newest(version).chains:
            null_struct = F.lit(None).cast(f"struct<{to_ddl(self.columns)}>")
            return candidates.withColumn("previous", null_struct)
        existing = self.read(
            version, broadcast_if_small(candidates.select(*self.keys))
        ).select(
            *self.keys,
            F.struct(*self.columns).alias("previous"),
            precedence.rank().alias("_rank"),
        )
        return (
            candidates.join(existing, list(self.keys), "left")
            .filter(F.col("previous").isNull() | precedence.beats(F.col("_rank")))
            .drop("_rank")
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(0), *self.keys[:1]), F.lit(num_buckets))

    def _present(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).withColumn("_present", F.lit(True))

    def _rows(
        self, chains: Iterable[list[str]], matching: DataFrame | None = None
    ) -> DataFrame:
        def scan(paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(to_ddl({**self.columns, **CHANGE_COLUMNS}))
            df = reader.parquet(*[f"{self.root}/{path}" for path in paths])
            return (
                df
                if matching is None
                else df.join(matching, list(self.keys), "left_semi")
            )

        if not (chains := list(chains)):
            return create_literal_frame(self.spark, [], to_ddl(self.columns))
        df = scan([chain[0] for chain in chains])
        if delta_paths := [path for chain in chains for path in chain[1:]]:
            changes = deduplicate_by_key(scan(delta_paths), self.keys, LATEST_VERSION)
            df = df.join(changes, list(self.keys), "left_anti").unionByName(changes)
        return df.filter("_present").select(*self.columns)

    def _write(self, version: int, snapshot: _Version, changes: DataFrame) -> None:
        # A unique directory per attempt isolates it from zombie tasks of an interrupted write.
        attempt_dir, chains = f"{version:010d}-{uuid.uuid4().hex}", dict(
            snapshot.chains
        )
        metadata_columns = {
            "_version": F.lit(version).cast("long"),
            "_bucket": self._bucket(snapshot.buckets),
        }

        def write_buckets(df: DataFrame, subdir: str) -> dict[str, str]:
            path = f"{self.root}/{attempt_dir}/{subdir}"
            rebalanced_df = df.withColumns(metadata_columns).hint(
                "rebalance", "_bucket"
            )
            sorted_df = rebalanced_df.sortWithinPartitions("_bucket", *self.keys)
            sorted_df.write.partitionBy("_bucket").parquet(path)
            names = filesystem.list_folder(self.spark, path)
            return {
                x: f"{attempt_dir}/{subdir}/{x}"
                for x in names
                if x.startswith("_bucket=")
            }

        for bucket, path in write_buckets(changes, "changes").items():
            chains[bucket] = [*chains.get(bucket, []), path]
        if to_compact := [
            x
            for x, chain in chains.items()
            if len(chain) > 1 + self.changes_per_rewrite
        ]:
            compacted = self._present(self._rows(map(chains.pop, to_compact)))
            chains |= {
                bucket: [path]
                for bucket, path in write_buckets(compacted, "rewritten").items()
            }
        manifest = _Version(
            version, dict(self.columns), snapshot.buckets, chains
        )._asdict()
        path = f"{self.root}/{attempt_dir}"
        filesystem.write_new_file(
            self.spark, f"{path}/{LISTING}", json.dumps(manifest).encode()
        )
        filesystem.make_folder(self.spark, f"{path}/{COMPLETE}")
        log.info("stored %s", path)

    def _predecessor(self, version: int) -> _Version | None:
        """Return the base snapshot for `version`, or None if `version` is already committed."""
        latest = self._newest()
        if version < latest.number:
            raise ValueError(
                f"{self.root} is at version {latest.number} and cannot take version {version}; "
                "was the progress of its feed lost?"
            )
        return latest if version > latest.number else None

    def _newest(self, before: int | None = None) -> _Version:
        """Return the latest committed version, or an empty version numbered -1."""
        for name in reversed(filesystem.list_folder(self.spark, self.root)):
            match = FOLDER_NAME.fullmatch(name)
            path = f"{self.root}/{name}"
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if filesystem.exists(self.spark, f"{path}/{COMPLETE}"):
                manifest = filesystem.read_file(self.spark, f"{path}/{LISTING}")
                return _Version(**json.loads(manifest))
        num_buckets = self.buckets or int(
            self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        return _Version(-1, dict(self.columns), num_buckets, {})
