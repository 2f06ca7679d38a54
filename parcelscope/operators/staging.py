"""Materialize intermediate results and broadcast them based on their estimated size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from parcelscope.session import get_checkpoint_dir

BROADCAST_LIMIT_SETTING = "spark.parcelscope.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Bytes per broadcast field, excluding variable-length data, rounded up for padding and hashing.
FIELD_BYTES = 24


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized or stored table's estimated size fits the broadcast limit."""
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return total_bytes <= int(limit)


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    zero = F.lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        data_bytes = F.octet_length(column)
    elif isinstance(data_type, ArrayType):
        data_bytes = F.aggregate(
            column, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_bytes(column[field.name], field.dataType) for field in data_type
        )
    else:
        return F.lit(FIELD_BYTES)
    return F.coalesce(data_bytes, zero) + FIELD_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the size limit.

    Spark cannot tell at planning time that an aggregate of a large input is small, and would
    shuffle the other side of the join before runtime statistics are available. A lookup over the
    limit falls back to a shuffle join. Materializing still helps in that case: Spark applies skew
    join optimization only if neither side ends in an aggregation.
    """
    materialized = materialize(df)
    return F.broadcast(materialized) if fits_broadcast(materialized) else materialized
