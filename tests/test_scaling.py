"""Tests for cluster-scale behaviour: scans, shuffles, skew handling and checkpoint locations."""

import re
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from parcelscope.operators.nearest import with_nearest_km
from parcelscope.operators.staging import BROADCAST_LIMIT_SETTING
from parcelscope.plans.items import CATEGORY, item_wide
from parcelscope.plans.quality import items_with_drop_reason
from parcelscope.queries import build_catalog
from parcelscope.session import (
    SKEW_SETTINGS,
    enable_skew_handling,
    new_temp_path,
    get_checkpoint_dir,
)
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import ORDER_TIMES
from tests.shop import MarketplaceBuilder, write_rows
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    settings,
    get_shuffle_columns,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


def get_file_scans(spark, folder, query):
    """Return (table name, scan description) for each file scan in the query's physical plan."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        lines = get_physical_plan(build_catalog()[query](spark, folder)).splitlines()
    return [
        (re.search(r"(\w+)\.parquet", line)[1], line)
        for line in lines
        if "FileScan" in line
    ]


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        ("state_late_rate", "customers market_orders"),
        ("stage_gap", "customers market_orders order_reviews"),
        ("monthly_recovery", "customers market_orders order_reviews"),
        ("route_delivery_estimates", "customers market_orders order_items sellers"),
        ("fact_order", "customers market_orders order_items order_reviews sellers"),
        (
            "duration_means",
            "category_translation customers market_orders order_items products sellers",
        ),
    ],
)
def test_scans_only_required_tables_once_each(spark, odd_folder, query, tables):
    assert (
        sorted(table for table, _ in get_file_scans(spark, odd_folder, query))
        == tables.split()
    )


def test_missing_table_fails_only_dependent_queries(spark, tmp_path):
    builder = MarketplaceBuilder()
    builder.order("a")
    source = builder.write(tmp_path, leave_out="order_reviews")
    assert build_catalog()["duration_means"](spark, source).first().item_cnt == 1
    with pytest.raises(
        SparkRuntimeException, match="order_reviews.parquet does not exist"
    ):
        build_catalog()["item_wide"](spark, source).collect()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_folder):
    scans = dict(get_file_scans(spark, odd_folder, "stage_means_by_review"))
    pushed_filters = scans["market_orders"].partition("PushedFilters")[2]
    assert "EqualTo(order_status,delivered)" in pushed_filters
    assert "LessThan(order_purchase_timestamp,2018-07-01" in pushed_filters
    assert "review_comment_message" not in scans["order_reviews"]
    assert "price" not in scans["order_items"]


@pytest.fixture(scope="module")
def skewed_folder(tmp_path_factory):
    """Write a dataset where one order has nearly all the items, split across several files."""
    folder = tmp_path_factory.mktemp("skewed")
    builder = MarketplaceBuilder()
    for i in range(40):
        builder.order(f"o{i}", scores=[i % 5 + 1])
    order_id, _, *rest = builder.rows["order_items"][0]
    items = builder.rows["order_items"] + [
        (order_id, item_id, *rest) for item_id in range(2, 8000)
    ]
    for part in range(4):
        write_rows(
            folder / f"order_items.parquet/{part}.parquet",
            "order_items",
            items[part::4],
        )
    return builder.write(folder, leave_out="order_items")


@pytest.mark.parametrize(
    ("query", "hot_keys"),
    [
        ("order_items_geo", {"seller_id", "order_id", "customer_zip_code_prefix"}),
        ("fact_order", {"seller_id", "seller_zip_code_prefix"}),
        ("item_wide", {"seller_id", "order_id", "product_id"}),
        ("category_summary", {"seller_id", "order_id", "product_id"}),
    ],
)
def test_hot_join_keys_are_split_when_broadcast_is_disabled(
    spark, skewed_folder, query, hot_keys
):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        df = build_catalog()[query](spark, skewed_folder)
        assert_matches_sql(df, skewed_folder, query)
    assert "Broadcast" not in get_physical_plan(df)
    skew_join_keys = re.findall(r"Join\(skew=true\) \[(\w+)#", get_physical_plan(df))
    salted_keys = re.findall(r"Join\S* \[(\w+)#\d+, _salt#", get_physical_plan(df))
    assert {*skew_join_keys, *salted_keys} >= hot_keys


@pytest.mark.parametrize(
    "query", ["fact_order", "order_wide", "agg_monthly", "late_share"]
)
def test_items_are_aggregated_before_shuffle_by_order(spark, skewed_folder, query):
    with settings(spark, NO_BROADCAST_CONF):
        lines = get_physical_plan(
            build_catalog()[query](spark, skewed_folder)
        ).splitlines()
    exchange_pattern = re.compile(r"Exchange hashpartitioning\(order_id#\d+, \d+\)")
    shuffle_inputs = [
        child for line, child in pairwise(lines) if exchange_pattern.search(line)
    ]
    # Only the orders table, already unique by order_id, is shuffled without pre-aggregation.
    assert len(shuffle_inputs) > 1
    assert len([line for line in shuffle_inputs if "Aggregate" not in line]) == 1


def test_existing_skew_settings_are_not_overridden(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {key: "false"}):
        enable_skew_handling(spark)
        assert spark.conf.get(key) == "false"


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_temp_path(spark, "marts")
    second = new_temp_path(spark, "marts")
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir") in first


@pytest.mark.parametrize(
    ("master", "work_area", "is_shared"),
    [
        ("yarn", "file:/work", False),
        ("local-cluster[2,1,1024]", "file:/work", False),
        ("yarn", "hdfs://store/work", True),
        ("local[2]", "file:/work", True),
    ],
)
def test_cluster_never_defaults_to_local_checkpoint_dir(
    monkeypatch, master, work_area, is_shared
):
    monkeypatch.setattr("parcelscope.session.default_work_folder", lambda _: work_area)
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=sc, conf={})
    if is_shared:
        assert get_checkpoint_dir(session).startswith(work_area)
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(session)


def test_caller_can_opt_out_of_skew_settings(spark, odd_folder):
    session = spark.newSession()
    Marketplace.read(session, odd_folder, split_hot_keys=False)
    assert not [key for key in SKEW_SETTINGS if session.conf.get(key, None)]


def test_reconciliation_reads_items_only_if_no_customer_has_a_state(spark, tmp_path):
    builder = MarketplaceBuilder()
    reconcile = build_catalog()["check_reconciliation"]
    builder.add("customers", "nowhere", "bo", None, None, None)
    builder.order("a", customer="nowhere")
    assert reconcile(spark, builder.write(tmp_path / "stateless")).collect() == [(0, 1)]
    builder.order("b")
    assert reconcile(
        spark, builder.write(tmp_path, leave_out="order_items")
    ).collect() == [(1, 2)]


def test_states_are_broadcast_when_cities_exceed_broadcast_limit(spark, tmp_path):
    builder = MarketplaceBuilder()
    builder.order("a")
    for i in range(100):
        builder.add("geolocation", "00001", 0.0, 0.0, f"town {i}", "WE")
    with settings(spark, NO_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: "2000"}):
        plan = get_physical_plan(
            build_catalog()["attach_area_centroids"](spark, builder.write(tmp_path))
        )
    shuffle_keys = set(re.findall(r"hashpartitioning\((\w+)#", plan))
    assert "customer_city" in shuffle_keys and not shuffle_keys & {
        "customer_state",
        "seller_state",
    }


def test_item_wide_shuffles_each_table_by_order_only_once(spark, odd_folder):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(build_catalog()["item_wide"](spark, odd_folder))
    assert plan.count("hashpartitioning(order_id#") == len(
        ["orders", "items", "reviews"]
    )


def test_items_are_shuffled_without_their_category_names(spark, odd_folder):
    market = Marketplace.read(spark, odd_folder)
    market = market.replacing(
        category_translation=market.translations.hint("broadcast")
    )
    with settings(spark, NO_BROADCAST_CONF):
        shuffles = get_shuffle_columns(item_wide(market))
    shuffled_columns = set().union(
        *[columns for columns in shuffles if "order_item_id" in columns]
    )
    assert "price" in shuffled_columns and not shuffled_columns & {
        "product_category_name",
        CATEGORY,
    }


def test_points_are_shuffled_once_before_grid_cell_join(spark):
    points_df = spark.range(50).selectExpr(
        "id % 2 AS team", "id / 3 AS lat", "id / 7 AS lng"
    )
    assert get_shuffle_columns(with_nearest_km(points_df, points_df, ["team"])) == [
        {"team", "lat", "lng"}
    ]


def test_supply_gaps_search_reuses_location_partitioning(spark, odd_folder):
    gaps_df = build_catalog()["supply_gaps"](spark, odd_folder)
    assert "Window" in get_physical_plan(gaps_df)
    assert len(get_shuffle_columns(gaps_df)) == len(
        ["by place", "by state and category"]
    )


def test_cleaning_rules_are_applied_before_their_columns_are_shuffled(
    spark, odd_folder
):
    market = Marketplace.read(spark, odd_folder)
    market = market.replacing(
        category_translation=market.translations.hint("broadcast")
    )
    with settings(spark, NO_BROADCAST_CONF):
        shuffles = get_shuffle_columns(items_with_drop_reason(market))
    shuffled_columns = set().union(
        *[columns for columns in shuffles if "order_id" in columns]
    )
    rule_columns = {
        "order_status",
        *ORDER_TIMES,
        "product_category_name",
        CATEGORY,
        "freight_value",
    }
    assert "order_item_id" in shuffled_columns and not shuffled_columns & rule_columns


def test_review_box_stats_job_count_is_bounded(spark, sample_folder):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "review boxes")
    build_catalog()["review_by_delivery_bin"](spark, sample_folder).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("review boxes")) <= 15
