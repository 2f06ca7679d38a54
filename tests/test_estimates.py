"""Tests that approximate results match exact results within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from parcelscope.jobs.reports import state_sketches
from parcelscope.plans.reach import estimate_counts
from parcelscope.queries import buyers, regions, satisfaction
from parcelscope.sources.folder import TableFolder
from tests.support import run_reference_sql


def test_state_quantile_rank_error_is_within_half_percent(spark, folder):
    items = (
        run_reference_sql(folder, "located_items")
        .df()
        .rename(columns={"distance_km": "distance"})
    )
    values = items.melt("customer_state", ["transit", "distance"]).dropna()
    exact = values.groupby(["customer_state", "variable"]).value.apply(sorted).to_dict()
    approx_rows = regions.approx_state_quantiles(spark, folder).collect()
    assert {(row.customer_state, row.measure) for row in approx_rows} == set(exact)
    for row in approx_rows:
        sorted_values = exact[row.customer_state, row.measure]
        assert row.n == len(sorted_values)
        for percent in (25, 50, 75, 95):
            min_rank = max(math.floor((percent - 0.5) / 100 * row.n), 1)
            max_rank = min(math.ceil((percent + 0.5) / 100 * row.n) + 1, row.n)
            assert (
                sorted_values[min_rank - 1]
                <= row[f"p{percent}"]
                <= sorted_values[max_rank - 1]
            )


def test_approx_rfm_scores_match_deciles_and_preserve_ties(spark, folder):
    exact = (
        run_reference_sql(folder, "dim_customer_rfm")
        .df()
        .set_index("customer_unique_id")
        .sort_index()
    )
    scores = (
        buyers.approx_rfm_scores(spark, folder).toPandas().astype({"monetary": float})
    )
    scores = scores.set_index("customer_unique_id").sort_index()
    for column in ("recency", "monetary", "f_score"):
        assert scores[column].to_dict() == pytest.approx(exact[column].to_dict())
    for metric, score in (
        (-scores.recency, scores.r_score),
        (scores.monetary, scores.m_score),
    ):
        by_metric = score.groupby(metric)
        assert (
            by_metric.nunique() == 1
        ).all() and by_metric.first().is_monotonic_increasing
        assert (
            (metric.rank(method="min") - 1) / len(metric) <= score / 10 + 0.001
        ).all()
        assert (
            metric.rank(method="max") / len(metric) >= (score - 1) / 10 - 0.001
        ).all()


def test_approx_duration_density_is_within_tolerance(spark, folder):
    exact = (
        run_reference_sql(folder, "duration_density")
        .df()
        .set_index(["series", "i"])
        .sort_index()
    )
    approx = satisfaction.approx_duration_density(spark, folder).toPandas()
    approx = approx.set_index(["series", "i"]).sort_index()
    assert approx.x.tolist() == pytest.approx(exact.x.tolist(), rel=1e-9)
    peak_density = exact.density.groupby("series").transform("max")
    assert ((approx.density - exact.density).abs() <= 0.002 * peak_density).all()


def test_stored_sketches_estimate_distinct_counts_for_any_period(
    spark, folder, tmp_path
):
    order_sellers = run_reference_sql(folder, "order_items_geo").df()[
        ["order_id", "seller_id"]
    ]
    orders = (
        run_reference_sql(folder, "fact_order").df().dropna(subset="customer_state")
    )
    orders = orders.merge(order_sellers, how="left")

    def assert_close(estimate, rows):
        assert estimate.orders == rows.order_id.nunique()
        assert estimate.people == pytest.approx(
            rows.customer_unique_id.nunique(), rel=0.05, abs=2
        )
        assert estimate.seller_cnt == pytest.approx(
            rows.seller_id.nunique(), rel=0.05, abs=2
        )

    groups = dict(list(orders.groupby(["customer_state", "order_ym"])))
    groups |= {
        (state, "(all)"): rows for state, rows in orders.groupby("customer_state")
    }
    estimates = state_sketches(spark, folder, str(tmp_path)).collect()
    assert len(estimates) == len(groups)
    for estimate in estimates:
        assert_close(estimate, groups[estimate.customer_state, estimate.order_ym])

    sketches_df = TableFolder(spark, str(tmp_path)).read("monthly_sketches")
    estimate_2018 = estimate_counts(
        sketches_df.where(F.col("order_ym") >= "2018-01")
    ).first()
    assert_close(estimate_2018, orders[orders.order_ym >= "2018-01"])
