"""Business rule tests with hand-computed results, to catch errors shared by SQL and Spark."""

from decimal import Decimal

import pytest

from parcelscope.queries import build_catalog
from tests.shop import MarketplaceBuilder


@pytest.fixture
def shop():
    return MarketplaceBuilder()


@pytest.fixture
def ask(spark, shop, tmp_path):
    """Provide a function that queries `shop` and returns the selected columns as sorted tuples."""

    def run_query(query_name, columns):
        df = build_catalog()[query_name](spark, shop.write(tmp_path)).select(
            columns.split()
        )
        return sorted(map(tuple, df.collect()), key=lambda row: row[0])

    return run_query


def test_delivery_time_starts_at_approval_in_marts_and_purchase_in_analysis(shop, ask):
    shop.order("a", carrier="2017-03-04 12:00", arrival="2017-03-31")
    columns = (
        "approving_time_h preprocessing_day transit_day delivery_days is_prolonged"
    )
    assert ask("fact_order", columns) == [(24, 2.5, 26.5, 29.0, 0)]
    assert ask("clean_delivered_items", "deliver is_slow") == [(30.0, 1)]
    assert ask("reconcile_fact_with_order_wide", "slow_differs late_differs") == [
        (1, 0)
    ]


def test_is_prolonged_is_evaluated_before_rounding(shop, ask):
    shop.order("a", arrival="2017-03-31 23:59:59")
    assert ask("fact_order", "delivery_days is_prolonged") == [(30.0, 0)]


def test_is_late_compares_dates_in_fact_order_and_timestamps_in_order_wide(shop, ask):
    shop.order("a", estimate="2017-03-10", arrival="2017-03-10 12:00")
    assert ask("fact_order", "estimate_diff is_late") == [(0, 0)]
    assert ask("order_wide", "delay is_late") == [(0.5, 1)]


def test_missing_arrival_gives_null_durations_and_zero_flags(shop, ask):
    shop.order("a", arrival=None)
    columns = "transit_day delivery_days estimate_diff is_late is_prolonged"
    assert ask("fact_order", columns) == [(None, None, None, 0, 0)]


def test_zero_transit_is_kept_in_clean_items_but_excluded_from_mart_means(shop, ask):
    shop.order("a", carrier="2017-03-09", scores=[4])
    assert ask("agg_review_score", "total_order avg_delivery") == [(1, None)]
    assert ask("check_outliers", "bad_transit") == [(1,)]
    assert ask("clean_delivered_items", "transit") == [(0.0,)]


def test_multiple_reviews_use_max_score_in_marts_and_mean_in_analysis(shop, ask):
    shop.order("a", prices=[10, 20], scores=[2, 5])
    assert ask("fact_order", "review_score order_value") == [(5, 30)]
    assert ask("stage_means_by_review", "review_score item_cnt") == [(3.5, 2)]


def test_seller_state_comes_from_highest_priced_item_with_known_state(shop, ask):
    shop.add("sellers", "east", "00002", "eastham", "EA")
    shop.add("sellers", "nomad", None, None, None)
    shop.order("a", prices=[])
    shop.item("a", 90, freight=50, seller="depot")
    shop.item("a", 100, freight=1, seller="east")
    shop.item("a", 100, seller="depot")
    shop.item("a", 500, seller="nomad")
    shop.item("a", 900, seller="unknown")
    expected_km = pytest.approx(555.9746, abs=1e-4)
    assert ask("fact_order", "order_value seller_state distance_km") == [
        (841, "EA", expected_km)
    ]


def test_order_without_items_appears_only_in_fact_order(shop, ask):
    shop.order("a", prices=[])
    assert ask("fact_order", "order_id order_value") == [("a", None)]
    assert ask("customer_activity", "recency") == []
    assert ask("item_wide", "order_id") == []


def test_monetary_is_first_order_value_not_total(shop, ask):
    shop.order("late", prices=[500], purchase="2018-06-30 23:00")
    shop.order("early", prices=[10], purchase="2018-01-01")
    columns = "monetary recency frequency f_score is_repeat"
    assert ask("dim_customer_rfm", columns) == [(10, 0, 2, 2, 1)]


def test_canceled_value_is_null_for_score_without_cancellations(shop, ask):
    shop.order("kept", prices=[Decimal("10.05")], scores=[5])
    shop.order("lost", status="canceled", scores=[1])
    columns = "review_score canceled_rate canceled_value total_revenue avg_monetary avg_delivery"
    assert ask("agg_review_score", columns) == [
        (1, 100.0, 10, 10, 10.0, None),
        (5, 0.0, None, Decimal("10.05"), 10.1, 7.0),
    ]


def test_period_filter_applies_to_customer_count_but_not_seller_count(shop, ask):
    shop.order("a", purchase="2016-11-01")
    assert ask("agg_state", "state customer_cnt seller_cnt") == [("WE", 0, 1)]


def test_quality_checks_report_multi_state_customers_and_orphan_orders(
    shop, ask, caplog
):
    shop.add("customers", "cabin", "ann", "00001", "westport", "WE")
    shop.order("a")
    shop.order("b", customer="cabin", prices=[1, 2])
    shop.order("c", customer="unknown")
    columns = (
        "rows_cnt multi_item_orders orphan_orders state_sum fact_cust repeat_rate_pct"
    )
    assert ask("mart_quality_checks", columns) == [(2, 1, 1, 2, 1, 100.0)]
    assert "1 orders have no customer" in caplog.text
    assert ask("multi_state_customers", "excess states") == [(1, "EA,WE")]


def test_main_category_ranks_by_item_count_before_value(shop, ask):
    shop.add("products", "vase", "vaso", None)
    shop.add("products", "novelty", "novo", None)
    shop.add("category_translation", "vaso", "vases")
    shop.order("a", prices=[])
    shop.item("a", 7, product="novelty")
    shop.item("a", 100, product="vase")
    shop.item("a", 10)
    shop.item("a", 10)
    assert ask("order_wide", "main_category order_value order_item_id") == [
        ("rugs", 120, 2)
    ]
    assert ask("cleaning_attrition", "reason item_cnt") == [
        ("kept", 3),
        ("no_translation", 1),
    ]


def test_distance_share_denominator_includes_null_distances(shop, ask):
    shop.add("sellers", "nomad", "77777", None, None)
    shop.order("a")
    shop.item("a", 5, seller="nomad")
    columns = "cohort item_cnt measured over_pct"
    assert ask("distance_share", columns) == [("all", 2, 1, 50.0), ("slow", 0, 0, None)]


def test_map_label_rounds_half_to_even(shop, ask):
    shop.order("a", arrival="2017-03-09 06:00")
    assert ask("seller_geo_layer", "label") == [
        ("city :westport | transit: 5.2 | order: 1",),
        ("state :WE | transit: 5.2 | order: 1",),
    ]


def test_suggested_delivery_estimate_is_90th_percentile(shop, ask):
    for day in range(11, 21):
        shop.order(
            f"arrived-{day}", arrival=f"2017-03-{day} 23:00", estimate="2017-03-18"
        )
    columns = "orders late_orders avg_promised_days suggested_days"
    assert ask("route_delivery_estimates", columns) == [(10, 2, 17.0, 18)]
