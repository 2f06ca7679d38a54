"""Tests against hand-calculated results, mostly for a synthetic seven-order marketplace."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from parcelscope.jobs import reports
from parcelscope.queries import build_catalog
from parcelscope.session import map_concurrently
from tests.shop import MarketplaceBuilder, at
from tests.support import assert_same_rows, collect_rows

KM_PER_DEGREE = math.radians(6371)
MID_KM = 5 * KM_PER_DEGREE
LONG_KM = 20 * KM_PER_DEGREE


def seven_orders():
    """Return a marketplace builder populated with seven sample orders.

    The items that pass cleaning are one each from orders a, c and d, and two from b.

    | Order | State | Preparation | Transit | From purchase | Best score | Value |
    | a     | EA    | 2           | 5       | 8             | 5          | 10    |
    | b     | EA    | 2           | 28      | 31            | 1          | 20    |
    | c     | WE    | 1           | 8.5     | 10            | 5          | 30    |
    | d     | FA    | 2           | 27      | 30            |            | 20    |
    """
    builder = MarketplaceBuilder()
    builder.add("geolocation", "00003", 0.0, 20.0, "farhaven", "FA")
    builder.add("customers", "near", "bo", "00001", "westport", "WE")
    builder.add("customers", "far", "cy", "00003", "farhaven", "FA")
    builder.add("customers", "lost", "di", None, None, None)
    for product, category, english_name in (
        ("vase", "vaso", "vases"),
        ("mat", "capacho", "rugs"),
    ):
        builder.add("products", product, category, None)
        builder.add("category_translation", category, english_name)

    def build_may_timestamps(*times):
        milestones = ("purchase", "approval", "carrier", "arrival", "estimate")
        return {
            name: f"2017-{time}" for name, time in zip(milestones, ("05-01", *times))
        }

    builder.order("a", scores=[3, 5])
    builder.order("b", [10, 10], [1], arrival="2017-04-01")
    builder.order(
        "c",
        [],
        [5],
        customer="near",
        **build_may_timestamps("05-01 12", "05-02 12", "05-11", "05-11"),
    )
    builder.item("c", 25, freight=5, product="vase")
    builder.order(
        "d",
        [],
        customer="far",
        **build_may_timestamps("05-02", "05-04", "05-31", "06-01"),
    )
    builder.item("d", 20, product="mat")
    null_milestones = dict.fromkeys(["approval", "carrier", "arrival"])
    builder.order(
        "e", [30], [1], status="canceled", estimate="2017-03-31", **null_milestones
    )
    out_of_order_milestones = {"approval": "2017-03-05", "arrival": "2017-03-04"}
    builder.order(
        "f", [10], [5], customer="lost", status="canceled", **out_of_order_milestones
    )
    builder.order("g", [], customer="unknown", purchase="2016-12-31")
    for order_id, amount in (
        ("a", Decimal(4)),
        ("a", Decimal(4)),
        ("a", None),
        ("c", None),
    ):
        builder.add("order_payments", order_id, 1, "card", amount)

    builder.update("a", "2017-03-02", carrier=None, arrival=None, estimate="2017-03-31")
    builder.update("a", "2017-03-05", arrival=None, estimate="2017-04-01")
    builder.update("a", "2017-03-05", arrival=None, estimate="2017-04-09")
    builder.update("a", "2017-03-22", status="canceled", arrival=None)
    return builder


EXPECTED = {
    "stage_gap": [
        ("transit", 28.0, 6.75, 21.25, 2125 / 21.75),
        ("preprocessing", 2.0, 1.5, 0.5, 50 / 21.75),
        ("total", 30.0, 8.25, 21.75, 100.0),
    ],
    "approval_time_by_review": [
        (1, 1, 24.0, 31.0, 6.0, 22.0, 25 / 22),
        (5, 2, 18.0, 9.0, 0.0, 0.0, None),
    ],
    "review_extremes_ratio": [(50.0, 100 / 3, 1.5, 30.0, 8.25, 30 / 8.25)],
    # May's 19.25 days round up to 19.3; March precedes the reporting period and is excluded.
    "monthly_recovery": [("2017-05", 19.3, 5.0, 0.0, 0.0)],
    "canceled_value_share": [(1, Decimal("30.00"), 75.0), (5, Decimal("10.00"), 25.0)],
    "payment_summary": [
        ("EA", 3, 1, Decimal("8.00"), 8.0),
        ("WE", 1, 0, None, None),
        ("FA", 1, 0, None, None),
    ],
    "state_late_rate": [
        ("EA", 3, 2, 1, 1, 50.0, 50.0),
        ("WE", 1, 1, 0, 0, 0.0, 0.0),
        ("FA", 1, 1, 0, 0, 0.0, 0.0),
    ],
    "distance_tier_summary": [
        ("near", 1, 9.5, 5.0),
        ("mid", 3, 18.5, 3.0),
        ("long", 1, 29.0, None),
        ("unknown", 1, None, None),
    ],
    "rfm_segment_profile": [
        ("R", 1, 1, 3.0, 18.5),
        ("R", 2, 1, 5.0, 9.5),
        ("R", 3, 1, None, 29.0),
        ("F", 1, 2, 5.0, 19.25),
        ("F", 2, 1, 3.0, 18.5),
        ("M", 1, 1, 3.0, 18.5),
        ("M", 2, 1, None, 29.0),
        ("M", 3, 1, 5.0, 9.5),
    ],
    "repeat_rate_by_basis": [
        ("all", 4, 1, 25.0, 75.0),
        ("delivered", 3, 1, 33.33, 66.67),
    ],
    "check_milestones": [
        ("delivered", 5, 0, 0, 0, 0, 0, 0, 0, 5),
        ("canceled", 2, 1, 1, 1, 0, 1, 0, 1, 0),
    ],
    "check_window_coverage": [
        ("2016-12", False, 1, 1, 0, 30),
        ("2017-01", True, 0, 0, 0, 31),
        ("2017-02", True, 0, 0, 0, 28),
        ("2017-03", True, 4, 3, 4, 30),
        ("2017-04", True, 0, 0, 0, 30),
        ("2017-05", True, 2, 2, 1, 30),
    ],
    "check_order_cardinality": [
        *(("order_items", *row) for row in [(0, 1, "g"), (1, 5, "a"), (2, 1, "b")]),
        *(("order_reviews", *row) for row in [(0, 2, "d"), (1, 4, "b"), (2, 1, "a")]),
        *(("order_payments", *row) for row in [(0, 5, "b"), (1, 1, "c"), (3, 1, "a")]),
    ],
    "city_overlay": [
        ("all", "eastham", 0.0, 5.0, 3, 61 / 3, 0, None),
        ("all", "westport", 0.0, 0.0, 1, 8.5, 5, 19.3),
        ("all", "farhaven", 0.0, 20.0, 1, 27.0, 0, None),
        ("slow", "eastham", 0.0, 5.0, 2, 28.0, 0, None),
        ("slow", "westport", 0.0, 0.0, 0, None, 3, 83 / 3),
        ("slow", "farhaven", 0.0, 20.0, 1, 27.0, 0, None),
    ],
    "fast_slow_states": [
        (category, state, rank, transit_days, degrees * KM_PER_DEGREE, 0.0, degrees)
        for state, speed_rank, transit_days, degrees in [
            ("WE", 1, 8.5, 0.0),
            ("EA", 2, 61 / 3, 5.0),
            ("FA", 3, 27.0, 20.0),
        ]
        for category, rank in [
            ("Fast_States", speed_rank),
            ("Fastest_Ten", speed_rank),
            ("Slow_States", 4 - speed_rank),
            ("Remote_States", 4 - speed_rank),
        ]
    ],
    "worst_review_states": [
        ("EA", 1, 2, 2, 2.5),
        ("WE", 2, 1, 1, 5.0),
        ("FA", 3, 1, 0, None),
    ],
    "distance_histogram_by_state": [
        (
            state,
            bin_start,
            bin_start + 300,
            rank,
            item_count if bin_start == populated_bin else 0,
        )
        for state, rank, populated_bin, item_count in [
            ("FA", 1, 2100, 1),
            ("EA", 2, 300, 3),
            ("WE", 3, 0, 1),
        ]
        for bin_start in range(0, 2400, 300)
    ],
    "distance_band_anomaly": [
        ("mid", 3, 2, 61 / 3, 28.0, 84 / 61),
        ("long", 1, 1, 27.0, 27.0, 1.0),
    ],
    "mid_distance_exceptions": [("b", "EA", 2, 1, MID_KM, 28.0, 61 / 3, 84 / 61)],
    "fast_delivery_segments": [
        ("EA", "rugs", 2, 1, 19.5, 2.5, 1),
        ("WE", "vases", 1, 1, 10.0, 5.0, 1),
        ("FA", "rugs", 1, 0, 30.0, None, 1),
    ],
    "high_risk_orders": [("d", "cy", "FA", 31), ("g", None, None, 79)],
    "category_summary": [
        ("rugs", 5, 6, Decimal("90.00")),
        ("vases", 1, 1, Decimal("30.00")),
    ],
    "state_supply_demand": [
        ("seller", "WE", 1, 5, 100.0, 100.0, 3, 100.0, 0.0),
        ("customer", "EA", 1, 3, 60.0, 60.0, 2, 200 / 3, 20 / 3),
        ("customer", "FA", 2, 1, 20.0, 80.0, 1, 100 / 3, 40 / 3),
        ("customer", "WE", 3, 1, 20.0, 100.0, 0, 0.0, -20.0),
    ],
    "marketing_action_plan": [
        ("ann", "investigate", 1, Decimal("20.00"), 1, "b", "EA", 31, 1, 2, 1),
        ("bo", "fast_delivery", 1, Decimal("30.00"), 5, "c", "WE", 10, 2, 1, 3),
        (
            "cy",
            "manage_expectations",
            1,
            Decimal("20.00"),
            None,
            "d",
            "FA",
            30,
            3,
            1,
            2,
        ),
    ],
    "stream_high_risk_orders": [("a", "ann", at("2017-03-05"), 31)],
    "stream_tracking_alerts": [
        ("a", "approved", 1, at("2017-03-02"), 29),
        ("a", "shipped", 2, at("2017-03-04"), 28),
        ("a", "canceled", 4, at("2017-03-22"), -2),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return seven_orders().write(tmp_path_factory.mktemp("seven"))


@pytest.fixture(scope="module")
def results(spark, source):
    return map_concurrently(
        spark, lambda name: collect_rows(build_catalog()[name](spark, source)), EXPECTED
    )


def assert_rows(actual, expected):
    assert_same_rows(
        actual, [dict(zip(actual[0], row, strict=True)) for row in expected]
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(results, name):
    assert_rows(results[name], EXPECTED[name])


def test_dashboard_extract_counts_distinct_customers_and_labels_nulls(spark, source):
    metrics = {
        row[:3]: row[3:]
        for row in build_catalog()["dashboard_extract"](spark, source).collect()
    }
    assert len(metrics) == 1 + 2 + 4 + 3 + 4 + 4 + 5 + 5
    assert metrics["(all)", "(all)", "(all)"] == (6, 4, 2, 120, 40, 11 / 3, 18.875)
    assert metrics["2017-03", "EA", "1"] == (2, 1, 1, 50, 30, 1.0, 30.0)
    assert metrics["(all)", "(none)", "5"] == (1, 1, 1, 10, 10, None, None)
    assert metrics["2017-05", "(all)", "(none)"] == (1, 1, 0, 20, None, None, 29.0)


def test_transit_distance_model_matches_least_squares_fit(spark, source):
    slope, intercept = np.polyfit(
        [MID_KM] * 3 + [0, LONG_KM], [5, 28, 28, 8.5, 27], 1
    ).tolist()
    groups = [
        ("mid", 0, 1, 5.0),
        ("mid", 1, 2, 28.0),
        ("near", 0, 1, 8.5),
        ("long", 1, 1, 27.0),
    ]
    predicted_days = [intercept + slope * km for km in (MID_KM, MID_KM, 0, LONG_KM)]
    assert_rows(
        collect_rows(build_catalog()["transit_distance_model"](spark, source)),
        [
            (*row, days, abs(days - row[3]), intercept, slope)
            for row, days in zip(groups, predicted_days)
        ],
    )


def test_action_plan_partitions_by_action_and_overwrites_on_rerun(
    spark, source, tmp_path
):
    output_path = str(tmp_path / "plan")
    builder = MarketplaceBuilder()
    reports.action_plan(spark, source, output_path)
    assert (
        spark.read.parquet(
            f"{output_path}/audiences.parquet/action=investigate"
        ).count()
        == 1
    )
    builder.order("promised late", estimate="2017-06-01")
    audiences_df = reports.action_plan(spark, builder.write(tmp_path), output_path)
    assert [row.action for row in audiences_df.collect()] == ["manage_expectations"]


def test_daily_backlog_tracks_orders_by_stage(spark, tmp_path):
    builder = MarketplaceBuilder()
    unshipped = {"carrier": None, "arrival": None, "estimate": "2018-06-29"}
    milestone_days = {
        "purchase": 26,
        "approval": 29,
        "carrier": 27,
        "arrival": 29,
        "estimate": 27,
    }
    builder.order(
        "reversed", **{name: f"2018-06-{day}" for name, day in milestone_days.items()}
    )
    builder.order(
        "stuck",
        status="shipped",
        purchase="2018-06-27",
        approval="2018-06-30",
        **unshipped,
    )
    builder.order(
        "unpaid",
        status="created",
        purchase="2018-06-29 23:00",
        approval=None,
        **unshipped,
    )
    builder.order("untraceable", **unshipped)
    builder.order("withdrawn", status="unavailable", **unshipped)
    expected = [
        (26, "approval", 1, 0, 0.0, 0),
        (27, "approval", 1, 0, 0.0, 0),
        (27, "transit", 1, 0, 1.0, 1),
        (28, "approval", 1, 0, 1.0, 1),
        (28, "transit", 1, 1, 2.0, 2),
        (29, "approval", 2, 0, 1.0, 2),
        (30, "approval", 1, 1, 1.0, 1),
        (30, "preprocessing", 1, 1, 3.0, 3),
    ]
    actual = build_catalog()["daily_stage_backlog"](
        spark, builder.write(tmp_path)
    ).collect()
    assert sorted(actual) == [
        (date(2018, 6, day), "EA", *rest) for day, *rest in expected
    ]


def test_repurchase_cohorts_account_for_right_censoring(spark, tmp_path):
    builder = MarketplaceBuilder()
    purchase_dates = {
        "back on day 30": ["01-01", "01-01", "01-31"],
        "back on day 50": ["01-01", "02-20"],
    }
    purchase_dates |= {"seen for 40 days": ["05-21"], "seen for 60 days": ["05-01"]}
    for customer_id, days in purchase_dates.items():
        builder.add("customers", customer_id, customer_id, None, None, None)
        for index, day in enumerate(days):
            builder.order(
                f"{customer_id} {index}", customer=customer_id, purchase=f"2018-{day}"
            )
    cohorts_df = build_catalog()["repurchase_cohorts"](spark, builder.write(tmp_path))
    assert sorted(cohorts_df.filter("factor = 'review_score'").collect()) == [
        ("review_score", "(none)", 30, 4, 4, 1, 1 - 3 / 4),
        ("review_score", "(none)", 60, 4, 1, 2, 1 - 3 / 4 * 1 / 2),
    ]


def test_supply_gap_is_structural_only_without_closer_seller(spark, tmp_path):
    builder = seven_orders()
    builder.add("sellers", "local", "00003", "farhaven", "FA")
    builder.item("a", 5, seller="local")
    builder.item("d", 5, product="vase")
    gaps_df = build_catalog()["supply_gaps"](spark, builder.write(tmp_path)).filter(
        "customer_state = 'FA'"
    )
    assert_rows(
        collect_rows(gaps_df),
        [
            ("FA", "rugs", 1, LONG_KM, 0.0, 0, 1, 0),
            ("FA", "vases", 1, LONG_KM, LONG_KM, 1, 1, 1),
        ],
    )


def test_geolocation_outlier_shifts_mean_but_not_median(spark, tmp_path):
    builder = MarketplaceBuilder()
    for lng, state in [(0.0, None), (30.0, "EA"), (float("nan"), "WE")]:
        builder.add("geolocation", "00001", 0.0, lng, None, state)
    builder.add("geolocation", "00009", None, 1.0, None, "WE")

    def to_km(degrees):
        return round(degrees * KM_PER_DEGREE, 3)

    assert sorted(
        build_catalog()["check_geolocation"](spark, builder.write(tmp_path)).collect()
    ) == [
        ("00001", 3, "EA", 0.0, 0.0, to_km(10), to_km(30), to_km(17.5), 0, 1),
        ("00002", 1, "EA", 0.0, 5.0, 0.0, 0.0, to_km(12.5), 1, 0),
        ("00009", 0, None, None, None, None, None, None, 0, 0),
    ]
