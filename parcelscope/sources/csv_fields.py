"""Parse CSV exports into named string columns, from files or from a landing table of raw records.

In both cases, each source's output has its columns as strings, matched by header name, plus:

* `record_id` and `file`: the record's lineage, where available.
* `broken_record`: the raw record if it does not parse into as many fields as the header.

There is no limit on record length or field count.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.frames import create_literal_frame, union_by_name
from parcelscope.operators.staging import broadcast_if_small
from parcelscope.session import map_concurrently, new_temp_path
from parcelscope.sources import filesystem
from parcelscope.sources.csv_files import (
    FIELD_PATTERN,
    QUOTED_PREFIX_PATTERN,
    ends_inside_quotes,
    read_records,
)
from parcelscope.sources.folder import TableFolder
from parcelscope.sources.schemas import SOURCES, TEXT, to_ddl

log = logging.getLogger(__name__)

MALFORMED_COLUMN = "broken_record"


def read_exports(
    spark: SparkSession, folder: str, sources: Sequence[str] = tuple(SOURCES)
) -> dict[str, DataFrame]:
    """Read each source's fields from the folder's `csv_records` table, or else its CSV files."""
    tables = TableFolder(spark, folder)
    if filesystem.exists(spark, tables.path("csv_records")):
        return parse_raw_records(tables.read("csv_records"), sources)
    return parse_csv_files(spark, folder, sources)


def parse_raw_records(
    records: DataFrame, sources: Sequence[str] = tuple(SOURCES)
) -> dict[str, DataFrame]:
    """Parse a table of raw records (`csv_records`) into the fields of each source.

    Multiple sources are first staged in one pass, partitioned by source, so that each read scans
    only its own partition.
    """
    spark, filtered = records.sparkSession, records.filter(
        F.col("source_name").isin(*sources)
    )
    if len(sources) > 1:
        staging_path = new_temp_path(spark, "records")
        filtered.write.partitionBy("source_name").parquet(staging_path)
        filtered = spark.read.schema(filtered.schema).parquet(staging_path)
    headers = filtered.select("source_name", "header_line").distinct()
    headers = broadcast_if_small(
        headers.withColumn("header", _parse_header(F.col("header_line")))
    )
    _warn_missing_columns(headers)

    def parse_source(source: str) -> DataFrame:
        source_records = filtered.filter(F.col("source_name") == source)
        with_header = source_records.join(headers, ["source_name", "header_line"])
        return _extract_source_columns(
            with_header.withColumn("file", F.lit(None).cast(TEXT)), source
        )

    return {source: parse_source(source) for source in sources}


def parse_csv_files(
    spark: SparkSession, folder: str, sources: Sequence[str] = tuple(SOURCES)
) -> dict[str, DataFrame]:
    """Parse a folder of CSV files with header rows into the fields of each source.

    A source's exports are `SOURCE.csv` and any `SOURCE.SUFFIX.csv`. Each is one file, or a folder
    of files that share a header. A `record_id` column is preserved if present.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"there is no CSV folder at {folder}")
    file_names = filesystem.list_folder(spark, folder)

    def read_source(source: str) -> DataFrame:
        schema = {
            "record_id": "bigint",
            **dict.fromkeys(["file", MALFORMED_COLUMN, *SOURCES[source]], TEXT),
        }
        dfs = [create_literal_frame(spark, [], to_ddl(schema))]
        for file_name in filter(
            re.compile(rf"{source}(\..+)?\.csv").fullmatch, file_names
        ):
            header_line, records = read_records(spark, f"{folder}/{file_name}")
            if header_line is not None:
                metadata = {
                    "source_name": F.lit(source),
                    "header": _parse_header(F.lit(header_line)),
                }
                _warn_missing_columns(spark.range(1).withColumns(metadata))
                dfs.append(
                    _extract_source_columns(records.withColumns(metadata), source)
                )
        return union_by_name(dfs)

    return map_concurrently(spark, read_source, sources)


def _extract_source_columns(records: DataFrame, source: str) -> DataFrame:
    line = F.col("record_line")

    def get_field(name: str) -> Column:
        return F.get("fields", F.array_position("header", name).cast("int") - 1).alias(
            name
        )

    is_malformed = (
        (line == "") | ends_inside_quotes(line) | (F.size("fields") != F.size("header"))
    )
    extracted = records.withColumn("fields", _split_raw_fields(line)).select(
        "record_id" if "record_id" in records.columns else get_field("record_id"),
        "file",
        F.when(is_malformed, line).alias(MALFORMED_COLUMN),
        *map(get_field, SOURCES[source]),
    )
    unquoted = {name: _unquote_field(F.col(name)) for name in SOURCES[source]}
    if "record_id" not in records.columns:
        unquoted["record_id"] = _unquote_field(F.col("record_id")).try_cast("bigint")
    return extracted.withColumns(unquoted)


def _split_raw_fields(line: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _unquote_field(field: Column) -> Column:
    """Unquote a field, returning null if empty. A doubled quote is the only escape sequence."""
    is_quoted = field.startswith('"') & field.rlike(rf'\A{QUOTED_PREFIX_PATTERN}"\z')
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
    )


def _parse_header(header_line: Column) -> Column:
    return F.transform(
        _split_raw_fields(F.ltrim(header_line, F.lit("\N{BYTE ORDER MARK}"))),
        _unquote_field,
    )


def _warn_missing_columns(headers: DataFrame) -> None:
    source = F.col("source_name")
    expected = F.coalesce(
        *[F.when(source == name, F.lit([*schema])) for name, schema in SOURCES.items()]
    )
    missing = headers.select(
        source, F.explode(F.array_except(expected, "header"))
    ).distinct()
    for name, column in sorted(missing.collect()):
        log.warning(
            "an export of %s has no column %s, which is loaded as null", name, column
        )
