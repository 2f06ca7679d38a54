"""Tests for CSV ingestion. All records are synthetic, and malformed ones are intentional."""

import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelscope.jobs import ingest
from parcelscope.queries import build_catalog
from parcelscope.session import map_concurrently
from parcelscope.sources.conversion import parse_value
from parcelscope.sources.csv_fields import parse_csv_files, parse_raw_records
from parcelscope.sources.folder import TableFolder
from parcelscope.sources.schemas import MONEY, SOURCES, TABLES, TIME, to_ddl
from tests import support
from tests.shop import (
    MarketplaceBuilder,
    at,
    format_csv_line,
    make_edge_case_marketplace,
)

REVIEW_HEADER = "review_score,note,review_id,review_comment_message"
EDGE_CASE_COMMENTS = ['a, "b"\r\nc\\', "\n", '"', " 📦 é ", "#", '\\"\\', "\r", "end\r"]
EDGE_CASE_COMMENTS += [
    "x,\n" * 10_000,
    '"a' * 10_000,
    f"quoting\n{REVIEW_HEADER}\n\nthe header",
]


def write_export(path, lines, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path.parent)


def make_review_lines(comments):
    return [format_csv_line([5, "", i, comment]) for i, comment in enumerate(comments)]


def collect_comments(fields):
    rows = sorted(fields["order_reviews"].collect(), key=lambda row: int(row.review_id))
    assert all(row.broken_record is None for row in rows)
    return [row.review_comment_message for row in rows]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_free_text_round_trips_through_csv_file(spark, tmp_path, line_end):
    lines = [
        "\N{BYTE ORDER MARK}" + REVIEW_HEADER,
        *make_review_lines(EDGE_CASE_COMMENTS),
    ]
    folder = write_export(tmp_path / "order_reviews.csv", lines, line_end)
    assert (
        collect_comments(parse_csv_files(spark, folder, ["order_reviews"]))
        == EDGE_CASE_COMMENTS
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('a,"\\\r\n \t\0é📦', min_size=1), min_size=40))
def test_free_text_round_trips_through_raw_records(spark, comments):
    comments = comments + EDGE_CASE_COMMENTS
    records = [
        (0, "order_reviews", REVIEW_HEADER, line)
        for line in make_review_lines(comments)
    ]
    raw_df = spark.createDataFrame(records, to_ddl(TABLES["csv_records"]))
    assert collect_comments(parse_raw_records(raw_df, ["order_reviews"])) == comments


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parsing_is_independent_of_file_split_boundaries(spark, tmp_path, line_end):
    rng = random.Random(len(line_end))
    lengths = [rng.choice([1, 2, 3, 5, 8, 13, 300]) for _ in range(150)]
    comments = ["".join(rng.choices('a,""\n\n\r', k=length)) for length in lengths]
    lines = make_review_lines(comments)
    # A quote inside an unquoted field must not be parsed as an opening quote.
    comments[70], lines[70] = '5" screen', '5,,70,5" screen'
    folder = write_export(
        tmp_path / "order_reviews.csv", [REVIEW_HEADER, *lines], line_end
    )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "101"}):
        assert (
            collect_comments(parse_csv_files(spark, folder, ["order_reviews"]))
            == comments
        )


def test_empty_exports_have_no_records(spark, tmp_path):
    write_export(tmp_path / "sellers.csv", [])
    folder = write_export(tmp_path / "products.csv", ["product_id"])
    parsed_dfs = parse_csv_files(spark, folder, ["sellers", "products", "customers"])
    assert [df.count() for df in parsed_dfs.values()] == [0, 0, 0]


def test_each_export_is_parsed_with_its_own_header(spark, tmp_path):
    write_export(
        tmp_path / "sellers.csv" / "part-0", ['"seller_id","seller_state"', "a,WE"]
    )
    folder = write_export(
        tmp_path / "sellers.late.csv", ["seller_state,seller_id", "EA,b"]
    )
    sellers_df = parse_csv_files(spark, folder, ["sellers"])["sellers"]
    rows = sellers_df.select("seller_id", "seller_state", "seller_city").collect()
    assert sorted(rows) == [("a", "WE", None), ("b", "EA", None)]


def test_part_files_with_mismatched_headers_raise(spark, tmp_path):
    write_export(
        tmp_path / "sellers.csv" / "part-0", ["seller_id,seller_state", "a,WE"]
    )
    write_export(
        tmp_path / "sellers.csv" / "part-1", ["seller_state,seller_id", "EA,b"]
    )
    with pytest.raises(ValueError, match="lacks the header"):
        parse_csv_files(spark, str(tmp_path), ["sellers"])


@pytest.mark.parametrize(
    ("dtype", "readable", "unreadable"),
    [
        (
            "int",
            {" 7 ": 7, "-3": -3},
            ["?", "1.0", "1,000", "3000000000", "7\n", "NaN", ""],
        ),
        ("double", {"-2.5": -2.5, "1e2": 100.0}, ["-2,5", "Infinity", "1d", "NaN"]),
        (MONEY, {"12.3": Decimal("12.30")}, ["12,30", "99999999999.00", "."]),
        (
            TIME,
            {
                "2017-10-15 00:30:00": at("2017-10-15 00:30"),
                " 2016-02-29 ": at("2016-02-29"),
            },
            [
                "2017-02-30",
                "01/03/2017",
                "0000-00-00 00:00:00",
                "2017-3-1",
                "2017-03-01 24:00:00",
            ],
        ),
    ],
)
def test_parse_value_accepts_only_standard_formats(spark, dtype, readable, unreadable):
    text_df = spark.createDataFrame(
        [(text,) for text in [*readable, *unreadable]], "text string"
    )
    parsed = dict(text_df.select("text", parse_value(F.col("text"), dtype)).collect())
    assert parsed == readable | dict.fromkeys(unreadable)


def test_rejected_records_are_stored_with_reason_and_source_file(spark, tmp_path):
    lines = [REVIEW_HEADER, "5,,good,", "five,,bad,", "5,,short", "5,,long,,"]
    source = write_export(tmp_path / "exports" / "order_reviews.csv", lines)
    loaded_df = ingest.load_reviews(spark, source, str(tmp_path))
    assert loaded_df.select("review_id", "review_score").collect() == [("good", 5)]
    rejected_rows = TableFolder(spark, str(tmp_path)).read("rejected_records").collect()
    assert all(row.file.endswith("order_reviews.csv") for row in rejected_rows)
    assert sorted((row.reason, row.record) for row in rejected_rows) == [
        ("unreadable review_score", '{"review_id":"bad","review_score":"five"}'),
        ("wrong field count", "5,,long,,"),
        ("wrong field count", "5,,short"),
    ]


def test_csv_files_and_raw_records_produce_same_tables_and_marts(
    spark, odd_folder, tmp_path
):
    exports = {}
    for _, source, header, line in make_edge_case_marketplace().rows["csv_records"]:
        exports.setdefault((source, header), []).append(line)
    for i, ((source, header), lines) in enumerate(exports.items()):
        folder = write_export(
            tmp_path / "exports" / f"{source}.{i}.csv", [header, *lines]
        )

    monthly_df = ingest.csv_to_marts(spark, folder, str(tmp_path / "marts"))
    support.assert_matches_sql(monthly_df, odd_folder, "csv_to_marts")
    tables = TableFolder(spark, str(tmp_path / "marts" / "sources"))
    support.assert_matches_sql(
        ingest.build_load_report(tables), odd_folder, "load_csv_sources"
    )
    reasons = {row.reason for row in tables.read("bad_key_rows").collect()}
    assert reasons == {"null key", "repeated key"}


def test_missing_source_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.load_csv_sources(spark, str(tmp_path / "absent"), str(tmp_path))


def test_records_with_excessive_field_counts_are_rejected(spark, tmp_path):
    shop = MarketplaceBuilder()
    for i, (name, columns) in enumerate(SOURCES.items()):
        shop.add("csv_records", i, name, ",".join(columns), "x" + "," * 100_000)
        shop.add("csv_records", -1 - i, name, ",".join(columns), '"x",' * 100_000)
    source = shop.write(tmp_path)
    queries = [
        "load_orders_csv",
        "load_reviews_csv",
        "csv_to_marts",
        "parse_timestamps",
    ]
    results = map_concurrently(
        spark,
        lambda name: build_catalog()[name](spark, source).collect(),
        ["load_csv_sources", *queries],
    )
    assert {(row.loaded, row.rejected) for row in results.pop("load_csv_sources")} == {
        (0, 2)
    }
    assert results == dict.fromkeys(queries, [])


@pytest.mark.parametrize("block_bytes", ["128m", "499"])
@pytest.mark.parametrize("later_comment", ["plain", 'a, "quoted"\none'])
def test_unclosed_quote_invalidates_only_its_own_line(
    spark, tmp_path, block_bytes, later_comment
):
    comments = ["plain"] * 500 + [later_comment] + ["plain"] * 499
    lines = make_review_lines(comments)
    malformed_line = '5,,stray,"never closed'
    lines.insert(10, malformed_line)
    source = write_export(
        tmp_path / "exports" / "order_reviews.csv", [REVIEW_HEADER, *lines]
    )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        rows = parse_csv_files(spark, source, ["order_reviews"])[
            "order_reviews"
        ].collect()
    assert [row.broken_record for row in rows if row.broken_record] == [malformed_line]
    valid_rows = [
        (int(x.review_id), x.review_comment_message)
        for x in rows
        if not x.broken_record
    ]
    assert sorted(valid_rows) == list(enumerate(comments))


@pytest.mark.parametrize("comment", ["one line", "two\nlines"])
def test_blank_lines_and_repeated_headers_are_rejected_in_both_formats(
    spark, tmp_path, comment
):
    lines = [REVIEW_HEADER, *make_review_lines([comment] * 3), "", REVIEW_HEADER]
    shop = MarketplaceBuilder()
    for i, line in enumerate(lines):
        shop.add("csv_records", i, "order_reviews", REVIEW_HEADER, line)
    csv_folder = write_export(
        tmp_path / "file" / "order_reviews.csv", [REVIEW_HEADER, *lines]
    )
    for source in (csv_folder, shop.write(tmp_path / "landed")):
        assert ingest.load_reviews(spark, source, f"{source}/out").count() == 3
        assert TableFolder(spark, f"{source}/out").read("rejected_records").count() == 3


def test_missing_header_column_logs_warning(spark, caplog):
    record = (0, "order_reviews", "review_id,Review_Score", "a,5")
    parse_raw_records(spark.createDataFrame([record], to_ddl(TABLES["csv_records"])))
    assert "order_reviews has no column review_score" in caplog.text
    assert "review_id" not in caplog.text


def test_full_load_does_not_rescan_raw_table_per_source(spark, odd_folder):
    parsed_dfs = parse_raw_records(TableFolder(spark, odd_folder).read("csv_records"))
    for name, df in parsed_dfs.items():
        assert not [file for file in df.inputFiles() if "csv_records" in file]
        assert (
            name
            in support.get_physical_plan(df)
            .partition("PartitionFilters")[2]
            .partition("]")[0]
        )
