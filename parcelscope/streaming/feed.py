"""Read a source table as a stream of versioned micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.keys import Precedence
from parcelscope.sources.folder import TableFolder
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.sources.schemas import ARRIVAL, TABLES, TIME, to_ddl

BatchAction = Callable[[DataFrame, int], None]

# Columns that sequence an order's changes, regardless of when they were received.
CHANGE_SEQUENCE_COLUMNS = {"changed_at": TIME, "update_id": "bigint"}
LATEST_CHANGE = Precedence(tuple(CHANGE_SEQUENCE_COLUMNS), greatest_wins=True)
EARLIEST_CHANGE = Precedence(tuple(CHANGE_SEQUENCE_COLUMNS), greatest_wins=False)

# The version of a stored table before the first batch.
INITIAL_VERSION = 0


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Without `poll_interval` (such as '5 minutes'), the job processes all available files and
    returns. The next run picks up any files added since.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


class FeedClock:
    """The change feed's maximum event time across all orders, persisted under `target`."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._table = KeyedTable(
            spark, f"{target}/clock", {"changed_at": TIME}, [], buckets=1
        )

    def advance(self, updates: DataFrame, version: int) -> None:
        """Advance the clock to the batch's maximum event time, if that is later."""
        event_times = self._table.read(before=version).union(
            updates.select("changed_at")
        )
        self._table.replace(
            version, event_times.agg(F.max("changed_at").alias("changed_at"))
        )

    def arrival_or_now(self) -> Column:
        """Return the delivery timestamp, or the feed's current event time if undelivered."""
        return F.coalesce(ARRIVAL, self._table.read().scalar())


def read_feed(
    sources: TableFolder, table_name: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Stream the files added to a source table. Files must be immutable once written."""
    # The braces make the path a glob, so the stream can read a single file as well as a directory.
    return (
        sources.spark.readStream.schema(to_ddl(TABLES[table_name]))
        .option("maxFilesPerTrigger", trigger.files_per_batch)
        # By default, Spark skips files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(sources.path(f"{{{table_name}}}"))
    )


def consume_updates(
    spark: SparkSession,
    source: str,
    target: str,
    apply_batch: BatchAction,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Run `consume_stream` on the order change feed in the `source` directory."""
    consume_stream(
        read_feed(TableFolder(spark, source), "order_updates", trigger),
        target,
        apply_batch,
        trigger,
    )


def consume_stream(
    stream: DataFrame,
    target: str,
    apply_batch: BatchAction,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call `apply_batch` with each micro-batch and the table version it should write.

    The checkpoint is stored under `target`. An incomplete batch is replayed with the same rows
    and the same version.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{target}/progress"
    ).foreachBatch(
        lambda batch, batch_id: apply_batch(batch, INITIAL_VERSION + 1 + batch_id)
    )
    if trigger.poll_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger.poll_interval)
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
