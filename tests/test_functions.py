"""Boundary-value tests for column expressions."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from parcelscope.functions import times
from parcelscope.functions.bins import bin_by_edges, bin_by_width
from parcelscope.functions.geo import great_circle_km
from parcelscope.functions.numbers import rounded_ratio
from parcelscope.rules import (
    DELIVERY_BIN_EDGES,
    OBSERVATION_PERIOD,
    Period,
    distance_tier,
)
from tests.shop import at

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(column).collect()
        ]

    return evaluate_column


def test_elapsed_time_ignores_daylight_saving(evaluate):
    dst_interval = (at("2017-10-14 00:30"), at("2017-10-15 00:30"))
    assert evaluate(
        times.days_between("a", "b"), TIMESTAMP_PAIR_SCHEMA, [dst_interval]
    ) == [1.0]
    assert evaluate(
        times.add_days("a", F.lit(1)), TIMESTAMP_PAIR_SCHEMA, [dst_interval]
    ) == [dst_interval[1]]


def test_hours_are_truncated_toward_zero(evaluate):
    start = at("2017-03-01 12:00")
    ends = ["2017-03-01 12:59:59", "2017-03-01 13:00", "2017-03-01 10:00:01", None]
    hours = evaluate(
        times.whole_hours_between("a", "b"),
        TIMESTAMP_PAIR_SCHEMA,
        [(start, at(e)) for e in ends],
    )
    assert hours == [0, 1, -1, None]


def test_rounded_days_match_decimal_half_up_rounding(spark):
    start = times.start_of_day(date(2017, 3, 1))
    days = times.rounded_days_between(
        start, start + F.col("id").cast("interval second")
    )
    seconds_df = spark.range(-1000, 1000).union(spark.range(2_591_000, 2_593_000))
    for seconds, actual in seconds_df.select("id", days).collect():
        expected = (Decimal(seconds) / 86400).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert actual == float(expected)


@pytest.mark.parametrize("half_even", [False, True])
def test_rounded_ratio_matches_decimal_rounding(evaluate, half_even):
    rng = random.Random(1)
    pairs = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal(10**13) - Decimal("0.01"), 2),
    ]
    pairs += [
        (Decimal(rng.randint(-999, 999)) / 100, rng.randint(1, 8)) for _ in range(300)
    ]
    mode = ROUND_HALF_EVEN if half_even else ROUND_HALF_UP
    expected = [
        float((total / count).quantize(Decimal("0.01"), mode)) for total, count in pairs
    ]
    ratio = rounded_ratio("total", "n", 2, half_even=half_even)
    assert evaluate(ratio, "total decimal(22,2), n bigint", pairs) == expected


def test_ratio_is_null_for_zero_denominator_or_null_input(evaluate):
    pairs = [(0, 0), (None, 3), (3, None)]
    assert (
        evaluate(rounded_ratio("total", "n", 1), "total bigint, n bigint", pairs)
        == [None] * 3
    )


def test_great_circle_distance(evaluate):
    routes = [
        (0.0, 0.0, 0.0, 1.0),
        (-23.5, -46.6, -23.5, -46.6),
        (-8.3, -51.0, 8.3, 129.0),
        (0.0, 179.5, 0.0, -179.5),
        (None, 0.0, 1.0, 1.0),
        (0.0, 0.0, 1.0, None),
    ]
    km = evaluate(
        great_circle_km(*"abcd"), "a double, b double, c double, d double", routes
    )
    one_degree_km = pytest.approx(111.1949, abs=1e-4)
    assert km == [
        one_degree_km,
        0.0,
        pytest.approx(math.pi * 6371),
        one_degree_km,
        None,
        None,
    ]


def test_bins_are_closed_on_the_right(evaluate):
    days = [0.0, 10.0, 10.001, 100.0, 100.5, None]
    bin_numbers = evaluate(bin_by_edges("x", DELIVERY_BIN_EDGES), "x double", days)
    assert bin_numbers == [None, 1, 2, 6, None, None]
    km = [0.0, 250.0, 250.1, 3250.0, 3251.0, None]
    assert evaluate(bin_by_width("x", 250, 3250), "x double", km) == [
        None,
        1,
        2,
        13,
        None,
        None,
    ]


def test_distance_tier_boundaries_are_inclusive(evaluate):
    km = [299.9, 300.0, 900.0, 900.1, 2000.0, None]
    tiers = evaluate(distance_tier("x"), "x double", km)
    assert tiers == ["near", "mid", "mid", "other", "long", "unknown"]


def test_period_covers_whole_days(evaluate):
    boundaries = [
        "2016-12-31 23:59:59",
        "2017-01-01",
        "2018-06-30 23:59:59",
        "2018-07-01",
    ]
    in_period = evaluate(
        OBSERVATION_PERIOD.contains("x"), "x timestamp_ntz", map(at, boundaries)
    )
    assert in_period == [False, True, True, False]


def test_period_cannot_end_before_it_starts():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2018, 1, 2), date(2018, 1, 1))
