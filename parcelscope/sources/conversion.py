"""Cast raw CSV fields to typed columns and report rejected records with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import flag, record
from parcelscope.operators.staging import materialize
from parcelscope.sources.csv_fields import MALFORMED_COLUMN
from parcelscope.sources.schemas import MONEY, ORDER_TIMES, SOURCES, TEXT, TIME

ZIP_LENGTH = 5
ZIP_SUFFIX = "_zip_code_prefix"

# Values treated as null in numeric and timestamp fields, after trimming.
NULL_MARKERS = ("", "NaN")

# The accepted format for each type. Spark's casts alone would also accept 'Infinity' or '2017-3'.
INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"
TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    MONEY: NUMBER_PATTERN,
    TIME: TIMESTAMP_PATTERN,
}


def parse_value(text: Column, dtype: str) -> Column:
    """Parse a number or timestamp, returning null if it is missing, malformed or out of range."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(rf"\A{TYPE_PATTERNS[dtype]}\z"), trimmed.try_cast(dtype)
    )


def split_valid_and_rejected(
    fields: DataFrame, source: str, lenient: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse a source once and split it into valid typed rows and rejected records.

    If `lenient`, reject only records with a wrong field count and set unparseable values to null.
    """
    reason = F.when(F.col(MALFORMED_COLUMN).isNotNull(), "wrong field count")
    if not lenient:
        cast_error = F.concat(F.lit("unreadable "), "unreadable_columns")
        reason = reason.when(F.col("unreadable_values") > 0, cast_error)
    rejection = record(
        source_name=F.lit(source),
        record_id="record_id",
        file="file",
        reason=reason,
        record=F.coalesce(MALFORMED_COLUMN, F.to_json("as_written")),
    )
    parsed = materialize(
        _cast_columns(fields, source).select(
            "record_id",
            *SOURCES[source],
            "unreadable_values",
            F.when(reason.isNotNull(), rejection).alias("rejection"),
        )
    )
    is_valid = F.col("rejection").isNull()
    return parsed.filter(is_valid).drop("rejection"), parsed.filter(~is_valid).select(
        "rejection.*"
    )


def _cast_columns(fields: DataFrame, source: str) -> DataFrame:
    """Cast columns to the source schema, listing and counting the failed casts in each row."""
    dtypes = {name: dtype for name, dtype in SOURCES[source].items() if dtype != TEXT}
    casts = {name: parse_value(F.col(name), dtype) for name, dtype in dtypes.items()}
    padded_zips = {
        name: _pad_zip_code(name)
        for name in SOURCES[source]
        if name.endswith(ZIP_SUFFIX)
    }
    cast_failed = {
        name: F.col(name).isNull() & ~F.trim(f"as_written.{name}").isin(*NULL_MARKERS)
        for name in dtypes
    }
    error_columns = {
        "unreadable_columns": F.concat_ws(
            ", ", *[F.when(cast_failed[name], name) for name in dtypes]
        ),
        "unreadable_values": sum(map(flag, cast_failed.values()), F.lit(0)),
    }
    raw_values = F.struct(*SOURCES[source])
    return fields.withColumns(
        {"as_written": raw_values, **casts, **padded_zips}
    ).withColumns(error_columns)


def _pad_zip_code(name: str) -> Column:
    """Restore leading zeros dropped by spreadsheets. `lpad` alone would truncate longer values."""
    return F.when(F.length(name) < ZIP_LENGTH, F.lpad(name, ZIP_LENGTH, "0")).otherwise(
        F.col(name)
    )


def parse_order_timestamps(order_fields: DataFrame) -> DataFrame:
    """Return the raw `text` and `parsed` timestamp per well-formed order record and milestone."""
    well_formed = order_fields.filter(F.col(MALFORMED_COLUMN).isNull())
    milestones = well_formed.unpivot(
        ["record_id"], list(ORDER_TIMES), "milestone", "text"
    )
    return milestones.withColumn("parsed", parse_value(F.col("text"), TIME))
