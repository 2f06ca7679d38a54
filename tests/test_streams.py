"""Test streaming jobs with multiple micro-batches, out-of-order data and mid-batch failures."""

import itertools
from collections import defaultdict

import pytest

from parcelscope.session import map_concurrently
from parcelscope.sources.keyed_table import KeyedTable
from parcelscope.streaming import alerts, anomalies, deadlines, live_marts, upserts
from tests.shop import MarketplaceBuilder, make_edge_case_marketplace, write_rows
from tests.support import assert_matches_sql

# (job, source table, name of the reference SQL for its final result)
STREAMING_JOBS = [
    (upserts.upsert_orders, "order_updates", "orders_upsert"),
    (upserts.refresh_fact, "order_updates", "fact_order_refresh"),
    (alerts.flag_high_risk_orders, "order_updates", "stream_high_risk_orders"),
    (alerts.raise_tracking_alerts, "order_updates", "stream_tracking_alerts"),
    (
        deadlines.raise_mid_distance_alerts,
        "order_updates",
        "stream_mid_distance_alerts",
    ),
    (anomalies.detect_delay_anomalies, "order_updates", None),
    (live_marts.maintain_monthly_mart, "market_orders", "stream_monthly_delivery"),
    (
        live_marts.maintain_review_score_mart,
        "order_reviews",
        "stream_review_score_mart",
    ),
]


class IncrementalJobRunner:
    """Reruns a job against the same target, adding one source file before each run."""

    def __init__(self, spark, folder, builder, job, table):
        self._run = lambda: job(
            spark, builder.write(folder / "source", table), str(folder / "target")
        )
        self._feed = folder / "source" / f"{table}.parquet"
        self._table = table
        self._numbers = itertools.count()

    def send(self, *rows):
        write_rows(self._feed / f"{next(self._numbers)}.parquet", self._table, rows)
        return self._run()


@pytest.fixture
def stop_after_each_write_of_batch_two(monkeypatch):
    """Inject a job failure after each successful table write in the second batch."""
    original_write = KeyedTable._write
    failure_counts = defaultdict(int)

    def write_then_fail(table, version, stored, changes):
        original_write(table, version, stored, changes)
        if version == 2:
            failure_counts[table.root.rpartition("/")[0]] += 1
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(KeyedTable, "_write", write_then_fail)
    return failure_counts


def test_upsert_ignores_stale_updates_and_detects_reverted_changes(spark, tmp_path):
    builder = MarketplaceBuilder()
    builder.order("a")
    runner = IncrementalJobRunner(
        spark, tmp_path, builder, upserts.upsert_orders, "order_updates"
    )

    def run_batch(update):
        return (
            runner.send(update).select("order_status", "update_id", "outcome").collect()
        )

    assert run_batch(builder.update("a", "2017-04-02", status="canceled")) == [
        ("canceled", 1, "updated")
    ]
    assert run_batch(builder.update("a", "2017-04-01", status="shipped")) == [
        ("canceled", 1, "updated")
    ]
    assert run_batch(builder.update("a", "2017-04-02")) == [
        ("delivered", 3, "unchanged")
    ]


def test_refresh_updates_and_deletes_orders_without_rewriting_others(spark, tmp_path):
    builder = MarketplaceBuilder()
    builder.order("moved")
    builder.order("untouched")
    runner = IncrementalJobRunner(
        spark, tmp_path, builder, upserts.refresh_fact, "order_updates"
    )

    def run_batch(update):
        return dict(runner.send(update).select("order_id", "order_ym").collect())

    order_months = run_batch(
        builder.update("moved", "2017-04-01", purchase="2017-02-01")
    )
    assert order_months == {"moved": "2017-02", "untouched": "2017-03"}
    first_batch_glob = tmp_path / "target/fact_order/0000000001-*/changes/_bucket=*"
    assert spark.read.parquet(str(first_batch_glob)).count() == 1
    only_untouched = {"untouched": "2017-03"}
    assert (
        run_batch(builder.update("moved", "2017-04-03", purchase="2016-12-31"))
        == only_untouched
    )
    assert run_batch(builder.update("moved", "2017-04-02")) == only_untouched


def test_stalled_order_alert_fires_as_event_time_advances_and_is_retracted_on_correction(
    spark, tmp_path
):
    builder = MarketplaceBuilder()
    builder.order("lost")
    runner = IncrementalJobRunner(
        spark, tmp_path, builder, deadlines.raise_mid_distance_alerts, "order_updates"
    )

    def run_batch(update):
        return (
            runner.send(update).select("order_id", "elapsed_days", "is_open").collect()
        )

    assert (
        run_batch(builder.update("lost", "2017-03-04", status="shipped", arrival=None))
        == []
    )
    assert run_batch(builder.update("another", "2017-03-31")) == [("lost", 30.0, True)]
    assert run_batch(builder.update("lost", "2017-03-09")) == []


def test_higher_review_score_regroups_order_and_drops_empty_group(spark, tmp_path):
    builder = MarketplaceBuilder()
    builder.order("a", status="canceled")
    runner = IncrementalJobRunner(
        spark, tmp_path, builder, live_marts.maintain_review_score_mart, "order_reviews"
    )

    def run_batch(score):
        mart_df = runner.send(("review", "a", score, None, None))
        return mart_df.select("review_score", "total_order", "canceled_value").collect()

    assert run_batch(2) == [(2, 1, 10)]
    assert run_batch(4) == [(4, 1, 10)]


@pytest.mark.parametrize(
    "arrivals",
    [
        ("market_orders", "order_reviews", "order_items"),
        ("order_items", "order_reviews", "market_orders"),
    ],
)
def test_live_marts_converge_regardless_of_table_arrival_order(
    spark, odd_folder, tmp_path, arrivals
):
    builder = make_edge_case_marketplace()

    def check_job(job_spec):
        job, _, sql_name = job_spec
        source = tmp_path / sql_name
        for table, rows in builder.rows.items():
            has_late_rows = table in (*arrivals[1:], "customers")
            write_rows(
                source / f"{table}.parquet/0.parquet", table, rows[:: 1 + has_late_rows]
            )
        job(spark, str(source), str(source / "target"))
        late_customers = builder.rows["customers"][1::2]
        write_rows(source / "customers.parquet/1.parquet", "customers", late_customers)
        for table in arrivals[1:]:
            write_rows(
                source / f"{table}.parquet/1.parquet", table, builder.rows[table][1::2]
            )
            mart_df = job(spark, str(source), str(source / "target"))
        assert_matches_sql(mart_df, odd_folder, sql_name)

    map_concurrently(spark, check_job, STREAMING_JOBS[-2:])


def make_shipment_timestamps(handover, arrival):
    """Return timestamps for an order purchased, approved and shipped at `handover`."""
    return {
        "purchase": handover,
        "approval": handover,
        "carrier": handover,
        "arrival": arrival,
    }


def test_anomaly_baselines_use_only_earlier_deliveries(spark, tmp_path, caplog):
    builder = MarketplaceBuilder()
    runner = IncrementalJobRunner(
        spark, tmp_path, builder, anomalies.detect_delay_anomalies, "order_updates"
    )

    def run_batch(*updates):
        columns = [
            "order_id",
            "norm_level",
            "usual_days",
            "limit_days",
            "reason",
            "lead_days",
        ]
        return sorted(runner.send(*updates).select(columns).collect())

    # All orders exist only in the update stream. These 40 spend five days in transit in March.
    baseline_updates = [builder.update(f"usual-{i}", "2017-03-09") for i in range(40)]
    for order_id in ["stray", "august", *(update[1] for update in baseline_updates)]:
        builder.item(order_id, 10)
    slow_timestamps = make_shipment_timestamps("2017-04-01", "2017-07-01")
    initial_alerts = run_batch(
        *baseline_updates,
        builder.update("first of all", "2017-07-01", arrival="2017-07-01"),
        builder.update("stray", "2017-07-01", **slow_timestamps),
        builder.update(
            "unknown buyer", "2017-07-01", customer="nobody", **slow_timestamps
        ),
    )
    assert initial_alerts == [
        ("first of all", None, None, None, "running_out", 3),
        ("stray", "route", 5, 6, "beyond_norm", 24),
        ("unknown buyer", "overall", 5, 6, "beyond_norm", 24),
    ]
    assert "41 shipments have no earlier deliveries" in caplog.text

    # Later 20-day deliveries set the August baseline without changing earlier alerts.
    june_timestamps = make_shipment_timestamps("2017-06-01", "2017-06-21")
    june_updates = [
        builder.update(f"later-{i}", "2017-06-21", **june_timestamps)
        for i in range(400)
    ]
    for update in june_updates:
        builder.item(update[1], 10)
    august_update = builder.update(
        "august", "2017-08-16", **make_shipment_timestamps("2017-08-01", "2017-08-16")
    )
    assert [
        x for x in run_batch(*june_updates, august_update) if "later" not in x.order_id
    ] == initial_alerts

    # A late-arriving record of a February delivery backfills the missing March baseline.
    late_update = builder.update(
        "belated", "2017-02-09", **make_shipment_timestamps("2017-02-01", "2017-02-09")
    )
    assert run_batch(late_update)[0] == (
        "first of all",
        "distance_tier",
        8,
        9,
        "beyond_norm",
        18,
    )


def test_seasonal_baseline_is_blended_with_route_baseline_by_sample_size(
    spark, tmp_path
):
    builder = MarketplaceBuilder()
    for i in range(40):
        builder.order(f"spring-{i}")
    for i in range(10):
        builder.order(
            f"winter-{i}", **make_shipment_timestamps("2017-11-01", "2017-11-16")
        )
    for order_id in ("usual", "winter", "spring"):
        builder.item(order_id, 10)
    runner = IncrementalJobRunner(
        spark, tmp_path, builder, anomalies.detect_delay_anomalies, "order_updates"
    )
    alerts_df = runner.send(
        builder.update(
            "usual",
            "2017-12-11",
            **make_shipment_timestamps("2017-12-01", "2017-12-11"),
        ),
        builder.update(
            "winter",
            "2017-12-13",
            **make_shipment_timestamps("2017-12-01", "2017-12-13"),
        ),
        builder.update(
            "spring",
            "2018-03-11",
            **make_shipment_timestamps("2018-03-01", "2018-03-11"),
        ),
    )
    actual_df = alerts_df.select(
        "order_id", "norm_orders", "usual_days", "limit_days", "transit_days"
    )
    assert sorted(actual_df.collect()) == [
        ("spring", 40, 5, 6, 10),
        ("winter", 10, 10, 11, 12),
    ]
