"""Test the models against NumPy reference implementations and on held-out orders."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelscope.jobs import risk
from parcelscope.models.logistic import NotConvergedError, fit_logistic
from parcelscope.models.mixture import fit_distance_mixture
from parcelscope.operators.nearest import with_nearest_km
from parcelscope.queries import models, streams
from parcelscope.rules import Period
from parcelscope.sources.folder import TableFolder
from tests.shop import MarketplaceBuilder, make_edge_case_marketplace
from tests.support import assert_same_rows, collect_rows, run_reference_sql


def great_circle_distances_km(points, site):
    """Return the great-circle distance from each (lat, lng) row to `site`, using chord lengths."""

    def to_unit_vectors(degrees):
        lat, lng = np.radians(np.asarray(degrees, dtype=float)).T
        return np.stack(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
        ).T

    return (
        2
        * 6371
        * np.arcsin(
            np.linalg.norm(to_unit_vectors(points) - to_unit_vectors(site), axis=-1) / 2
        )
    )


def get_state_coordinates(folder):
    centroids = (
        run_reference_sql(folder, "state_points").df().dropna().sort_values("state")
    )
    return {row.state: (row.lat, row.lng) for row in centroids.itertuples()}


def get_slow_items_with_distance(folder):
    slow_items = run_reference_sql(folder, "slow_items").df()[
        ["order_id", "order_item_id"]
    ]
    return (
        run_reference_sql(folder, "item_distance")
        .df()
        .merge(slow_items)
        .dropna(subset="distance_km")
    )


def area_under_roc(scores, labels):
    positive = np.asarray(scores)[labels == 1]
    negative = np.asarray(scores)[labels == 0]
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_hub_selection_matches_greedy_reference(spark, folder):
    items = get_slow_items_with_distance(folder)
    destinations = items[["customer_zip_code_lat", "customer_zip_code_lng"]]
    sites = get_state_coordinates(folder)
    hub_distances = {
        state: great_circle_distances_km(destinations, coords)
        for state, coords in sites.items()
    }
    cost, expected = items.distance_km.to_numpy(), []
    for rank in range(1, 11):
        candidate_costs = {
            state: np.minimum(cost, km) for state, km in hub_distances.items()
        }
        state = min(candidate_costs, key=lambda name: candidate_costs[name].sum())
        km_saved, cost = cost - candidate_costs[state], candidate_costs[state]
        if items_helped := int((km_saved > 0).sum()):
            expected.append(
                (rank, state, *sites[state], km_saved.sum(), items_helped, cost.sum())
            )
    hubs_df = models.hub_site_selection(spark, folder)
    assert_same_rows(
        collect_rows(hubs_df), [dict(zip(hubs_df.columns, row)) for row in expected]
    )


def test_hub_selection_stops_without_savings_and_breaks_ties_alphabetically(
    spark, tmp_path
):
    builder = MarketplaceBuilder()
    builder.add("geolocation", "00003", 0.0, 5.0, "twin", "DA")
    builder.order("slow", prices=[1, 2], arrival="2017-05-01")
    hubs_df = models.hub_site_selection(spark, builder.write(tmp_path))
    assert hubs_df.select("state", "items_helped", "km_left").collect() == [
        ("DA", 2, 0)
    ]


def test_hub_clusters_match_k_means_reference(spark, folder):
    orders = run_reference_sql(folder, "slow_items").df().drop_duplicates("order_id")
    zips = run_reference_sql(folder, "geo_zip").df().dropna()
    points = orders.merge(zips, left_on="customer_zip_code_prefix", right_on="zip")[
        ["lat", "lng"]
    ]
    candidate_states = set(
        run_reference_sql(folder, "hub_candidates").df().customer_state
    )
    hubs = {
        state: coords
        for state, coords in get_state_coordinates(folder).items()
        if state in candidate_states
    }

    def compute_distances():
        return pd.DataFrame(
            {
                state: great_circle_distances_km(points, coords)
                for state, coords in hubs.items()
            }
        )

    for _ in range(20):
        centroids = points.groupby(compute_distances().idxmin(axis=1)).mean()
        hubs |= {state: (lat, lng) for state, lat, lng in centroids.itertuples()}
    nearest_hub = compute_distances().idxmin(axis=1)
    km = compute_distances().min(axis=1)
    clusters = models.hub_site_clusters(spark, folder).collect()
    assert {row.start_state for row in clusters} == set(hubs)
    for row in clusters:
        cluster_km = km[nearest_hub == row.start_state]
        assert (row.lat, row.lng) == pytest.approx(hubs[row.start_state], rel=1e-9)
        assert row.orders == len(cluster_km)
        assert row.avg_km == (round(cluster_km.mean(), 3) if len(cluster_km) else None)


def test_mixture_matches_expectation_maximisation_reference(spark, folder):
    km = get_slow_items_with_distance(folder).distance_km.to_numpy()[:, None]
    weight = np.full(2, 0.5)
    mean = np.array([600.0, 2000.0])
    std = np.full(2, 300.0)
    for _ in range(30):
        log_density = np.log(weight / std) - ((km - mean) / std) ** 2 / 2
        posterior = np.exp(
            log_density - np.logaddexp.reduce(log_density, axis=1, keepdims=True)
        )
        weight = posterior.mean(axis=0)
        mean = (posterior * km).sum(axis=0) / posterior.sum(axis=0)
        std = np.sqrt(
            (posterior * (km - mean) ** 2).sum(axis=0) / posterior.sum(axis=0)
        ).clip(min=1)
    mixture_df = models.slow_distance_mixture(spark, folder)
    expected = zip(["mid", "long"], weight, mean, std)
    assert_same_rows(
        collect_rows(mixture_df),
        [dict(zip(mixture_df.columns, row)) for row in expected],
    )


def test_mixture_handles_constant_extreme_distance(spark):
    mixture_df = fit_distance_mixture(
        spark.range(3).select(F.lit(19000.0).alias("distance_km"))
    )
    long_component = mixture_df.where(F.col("component") == "long").first()
    assert tuple(long_component) == pytest.approx(("long", 1, 19000, 1))


def test_one_star_coefficients_maximise_the_likelihood(spark, folder):
    orders = (
        run_reference_sql(folder, "fact_order")
        .df()
        .query("is_canceled == 0 and transit_day > 0")
    )
    orders = orders.dropna(subset=["review_score", "preprocessing_day"]).assign(
        intercept=1
    )
    terms = ["intercept", "transit_day", "preprocessing_day", "is_late"]
    features = orders[terms].to_numpy(float)
    labels = (orders.review_score == 1).to_numpy(float)
    coefficients = np.zeros(4)
    for _ in range(25):
        probability = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (probability * (1 - probability)) @ features
        coefficients += np.linalg.solve(hessian, features.T @ (labels - probability))
    expected = [
        {
            "term": term,
            "n": len(orders),
            "coefficient": value,
            "odds_ratio": float(np.exp(value)),
        }
        for term, value in zip(terms, coefficients.tolist())
    ]
    assert_same_rows(collect_rows(models.low_review_drivers(spark, folder)), expected)


def test_one_star_coefficients_are_null_without_one_star_reviews(spark, tmp_path):
    builder = MarketplaceBuilder()
    builder.order("a", scores=[5])
    odds_df = models.low_review_drivers(spark, builder.write(tmp_path))
    assert odds_df.select("n", "coefficient").collect() == [(1, None)] * 4


def test_one_star_model_handles_perfect_separation_and_constant_feature(
    spark, tmp_path, caplog
):
    builder = MarketplaceBuilder()
    for day in range(10, 18):
        builder.order(
            f"arrived-{day}", arrival=f"2017-03-{day}", scores=[1 if day > 14 else 5]
        )
    odds_df = models.low_review_drivers(spark, builder.write(tmp_path))
    assert odds_df.where(F.col("term") == "transit_day").first().odds_ratio > 1
    assert "the features separate one_star" in caplog.text


def test_logistic_fit_raises_when_not_converged(spark):
    df = spark.range(100).selectExpr(
        "id", "id % 9 AS other", "int(id % 7 * id > 90) AS label"
    )
    with pytest.raises(NotConvergedError, match="in 2 steps"):
        fit_logistic(df, "label", ["id", "other"], max_steps=2)


def test_nearest_site_matches_brute_force_worldwide(spark):
    rng = np.random.default_rng(0)
    random_points = rng.uniform([-90, -180], [90, 180], (400, 2))
    sites = np.vstack(
        [random_points[:40], rng.normal([5, 179], 0.2, (300, 2)), [[89.9, 10]]]
    )
    query_points = np.vstack(
        [random_points[30:], sites[40:60] + 0.01, [[5, -179.9], [89.9, -170]]]
    )
    dfs = [
        spark.createDataFrame(
            [(1, *point) for point in points.tolist()], ["team", "lat", "lng"]
        )
        for points in (query_points, sites)
    ]
    actual = with_nearest_km(*dfs, ["team"]).collect()
    expected = [
        great_circle_distances_km(sites, (row.lat, row.lng)).min() for row in actual
    ]
    assert len(actual) == len(query_points)
    assert [row.nearest_km for row in actual] == pytest.approx(expected, abs=1e-6)


def test_risk_model_generalises_and_saved_model_reproduces_scores(
    spark, sample_folder, tmp_path
):
    holdout_df = risk.train_risk_model(spark, sample_folder, str(tmp_path))
    orders = run_reference_sql(sample_folder, "observation_window").df()
    scored = holdout_df.toPandas().dropna().merge(orders)
    promised_duration = (
        scored.order_estimated_delivery_date
        - scored.order_purchase_timestamp.dt.normalize()
    )
    baseline_auc = area_under_roc(promised_duration.dt.days, scored.is_prolonged)
    model_auc = area_under_roc(scored.risk, scored.is_prolonged)
    assert model_auc > baseline_auc - 0.02
    training = orders[orders.order_delivered_customer_date.dt.year == 2017]
    durations = (
        training.order_delivered_customer_date - training.order_approved_at
    ).dropna()
    assert 0.5 < scored.risk.mean() / (durations.dt.days >= 30).mean() < 2

    metrics = TableFolder(spark, str(tmp_path)).read("risk_quality").first()
    assert (metrics.risk_auc, metrics.promised_days_auc) == pytest.approx(
        (model_auc, baseline_auc)
    )
    holdout_period = Period(date(2018, 1, 1), date(2018, 6, 30))
    rescored_df = risk.score_orders(spark, sample_folder, str(tmp_path), holdout_period)
    assert_same_rows(collect_rows(rescored_df), collect_rows(holdout_df))


def test_risk_model_has_no_post_purchase_data_leakage(spark, odd_folder, tmp_path):
    builder = make_edge_case_marketplace()
    builder.rows["market_orders"] = [
        (
            (*row[:2], "canceled", row[3], None, None, None, row[7])
            if row[3].year == 2018
            else row
        )
        for row in builder.rows["market_orders"]
    ]
    before_df = models.prolonged_delivery_risk(spark, odd_folder).drop("is_prolonged")
    after_df = models.prolonged_delivery_risk(spark, builder.write(tmp_path)).drop(
        "is_prolonged"
    )
    assert_same_rows(collect_rows(after_df), collect_rows(before_df))


def test_anomaly_detection_flags_slow_shipments_early_with_few_false_positives(
    spark, sample_folder
):
    alerts = streams.delay_anomaly_detection(spark, sample_folder).toPandas()
    orders = (
        run_reference_sql(sample_folder, "latest_updates")
        .df()
        .query("order_status == 'delivered'")
    )
    transit_days = (
        orders.order_delivered_customer_date - orders.order_delivered_carrier_date
    ).dt.days
    alerted_early = orders.order_id.isin(alerts[alerts.lead_days > 0].order_id)
    assert alerted_early[transit_days >= 30].mean() >= 0.75
    assert orders.order_id.isin(alerts.order_id)[transit_days < 20].mean() < 0.05
    assert (alerts.lead_days > 0).all()
