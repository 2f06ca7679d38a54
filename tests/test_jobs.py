"""Tests for batch job outputs and overwrite behavior on reruns."""

from datetime import date

import pytest

from parcelscope import cli
from parcelscope.jobs import marts, reports
from parcelscope.rules import Period
from parcelscope.sources.folder import TableFolder
from tests.shop import MarketplaceBuilder
from tests.support import assert_matches_sql, get_physical_plan, fetch_reference_rows


@pytest.fixture
def target(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "target"))


def test_rebuild_after_failed_run_leaves_no_stale_data(
    spark, odd_folder, target, monkeypatch
):
    longer_period = Period(date(2016, 1, 1), date(2019, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts.rfm, "dim_customer_rfm", lambda *_: 1 / 0)
        marts.build_marts(spark, odd_folder, target.root, longer_period)
    marts.build_marts(spark, odd_folder, target.root)

    for name in marts.MART_TABLES:
        assert_matches_sql(target.read(name), odd_folder, name)
    checks = target.subfolder("checks")
    assert_matches_sql(checks.read("figures"), odd_folder, "mart_quality_checks")
    assert [row.item_cnt for row in checks.read("largest_orders").collect()] == [9] * 10
    preview_df = marts.preview_mart(spark, target.root, "agg_monthly", rows=2)
    assert [row.order_ym for row in preview_df.collect()] == ["2017-01", "2017-02"]
    single_month_df = target.read("fact_order").filter("order_ym = '2017-03'")
    assert "PartitionFilters: [isnotnull(order_ym" in get_physical_plan(single_month_df)


def test_write_does_not_overwrite_externally_written_table(spark, target):
    MarketplaceBuilder().write(target.root)
    with pytest.raises(FileExistsError):
        target.write("sellers", spark.range(1))
    assert target.read("sellers").first().seller_id == "depot"


def test_satisfaction_report_writes_expected_tables(spark, odd_folder, target):
    reports.satisfaction_report(spark, odd_folder, target.root)
    reference_queries = {
        "duration_means": "duration_means",
        "duration_density": "duration_density",
        "clean_items": "clean_delivered_items",
        "order_wide": "order_wide",
        "column_summary": "describe_columns",
        "stage_means_by_review": "stage_means_by_review",
        "review_by_delivery_bin": "review_by_delivery_bin",
        "late_vs_on_time": "late_vs_on_time",
        "transit_density": "transit_density_by_lateness",
    }
    for table, query_name in reference_queries.items():
        assert_matches_sql(target.read(table), odd_folder, query_name)


def test_distance_report_writes_expected_tables(spark, odd_folder, target):
    reports.distance_report(spark, odd_folder, target.root)
    reference_queries = {
        "box_stats": "distance_box_stats",
        "histogram": "distance_histogram",
        "histogram_by_state": "distance_histogram_by_state",
        "transit_by_distance": "transit_by_distance",
        "pearson": "pearson_distance_transit",
        "spearman": "spearman_distance_transit",
    }
    for table, query_name in reference_queries.items():
        assert_matches_sql(target.read(table), odd_folder, query_name)
    hubs_df = target.read("hub_candidates")
    assert hubs_df.columns[-2:] == ["lat", "lng"]
    assert_matches_sql(hubs_df.drop("lat", "lng"), odd_folder, "hub_candidates")


def test_map_layers_are_partitioned_and_overwritten_on_rerun(
    spark, odd_folder, target, tmp_path
):
    reports.map_layers(spark, odd_folder, target.root)
    shop = MarketplaceBuilder()
    shop.order("quick")
    layers_df = reports.map_layers(spark, shop.write(tmp_path / "source"), target.root)
    assert {row.cohort for row in layers_df.collect()} == {"all"}
    state_df = spark.read.parquet(
        f"{target.path('layers')}/cohort=all/role=seller/level=state"
    )
    assert state_df.select("place", "item_cnt").collect() == [("WE", 1)]
    city_df = spark.read.parquet(f"{target.path('city_layers')}/cohort=all").select(
        "role", "place"
    )
    assert sorted(city_df.collect()) == [
        ("customer", "eastham"),
        ("seller", "westport"),
    ]


def test_dropped_and_clean_items_reconcile_with_source(spark, odd_folder, target):
    reports.attrition_report(spark, odd_folder, target.root)
    dropped_keys = (
        target.read("dropped_items").select("order_id", "order_item_id").collect()
    )
    clean_keys = [
        (r["order_id"], r["order_item_id"])
        for r in fetch_reference_rows(odd_folder, "clean_delivered")
    ]
    keys_df = (
        TableFolder(spark, odd_folder)
        .read("order_items")
        .select("order_id", "order_item_id")
    )
    assert sorted([*dropped_keys, *clean_keys]) == sorted(keys_df.collect())


def test_cli_passes_period_to_job(spark, odd_folder, target, capsys):
    period_args = ["--first-day", "2016-09-01", "--last-day", "2016-09-30"]
    cli.main(
        [
            "dashboard-extract",
            "--source",
            odd_folder,
            "--target",
            target.root,
            *period_args,
        ]
    )
    assert "total_revenue" in capsys.readouterr().out
    months = {row.order_ym for row in target.read("dashboard_extract").collect()}
    assert months == {"2016-09", "(all)"}


def test_cli_lists_queries_and_writes_results(spark, odd_folder, target, capsys):
    cli.main(["list"])
    assert "geo_zip: One mean coordinate per zip prefix." in capsys.readouterr().out
    cli.main(["query", "geo_zip", "--source", odd_folder, "--target", target.root])
    assert_matches_sql(target.read("geo_zip"), odd_folder, "geo_zip")
