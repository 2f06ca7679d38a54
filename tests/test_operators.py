"""Test distributed operators against brute-force results, with groups spanning many partitions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelscope.operators.correlation import pearson, spearman
from parcelscope.operators.density import binned_kernel_density, kernel_density
from parcelscope.operators.distribution import SLICE_BITS, Distribution
from parcelscope.operators.histogram import histogram, right_closed_counts
from parcelscope.operators.keys import enforce_key, profile_foreign_keys
from parcelscope.operators.ranking import with_tile
from parcelscope.operators.salting import salted_join
from parcelscope.operators.staging import BROADCAST_LIMIT_SETTING, broadcast_if_small
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    return {
        "hot": [7.0] * 700 + [round(rng.lognormvariate(2, 1), 1) for _ in range(1400)],
        "far from zero": [1.5e9 + rng.randrange(100) for _ in range(50)],
        "pair": [-1.0, 4.0],
        "constant": [0.1] * 3,
        "single": [2.5],
    }


def make_groups_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return spark.createDataFrame(
        [*rows, ("unmeasured", None), (None, 1.0)], "g string, x double"
    )


@pytest.mark.parametrize("size", [0, 3, 10, 23, 1007])
def test_tiles_match_ntile(spark, size):
    df = spark.range(size).withColumn("x", F.col("id") * 7 % 5)
    order_by = [F.desc("x"), F.col("id")]
    expected_df = df.withColumn("tile", F.ntile(10).over(Window.orderBy(*order_by)))
    assert sorted(with_tile(df, "tile", order_by, 10).collect()) == sorted(
        expected_df.collect()
    )


def test_summary_matches_numpy(spark, groups):
    probabilities = {"lowest": 0.0, "p37": 0.37, "median": 0.5, "highest": 1.0}
    summary = (
        Distribution(make_groups_df(spark, groups), "x", ["g"])
        .summary(probabilities)
        .collect()
    )
    assert {row.g for row in summary} == set(groups)
    for row in summary:
        values = np.array(groups[row.g])
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean == pytest.approx(values.mean(), rel=1e-12)
        assert row.std == (
            pytest.approx(values.std(ddof=1), rel=1e-9) if row.n > 1 else None
        )
        quantiles = np.quantile(values, list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(
            quantiles, rel=1e-12
        )


@pytest.mark.parametrize(
    "size", [150_001, 2 * 2**SLICE_BITS], ids=["within", "between"]
)
def test_quantiles_are_exact_across_slices_of_one_partition(spark, size):
    df = spark.range(size).withColumn("g", F.lit("a"))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        actual = (
            Distribution(df, "id", ["g"]).quantiles({"p50": 0.5, "p90": 0.9}).first()
        )
    assert (actual.n, actual.p50, actual.p90) == (
        size,
        (size - 1) * 0.5,
        (size - 1) * 0.9,
    )


def test_box_stats_separate_whiskers_from_outliers(spark):
    df = make_groups_df(spark, {"a": [1.0, 2.0, 3.0, 4.0, 100.0]})
    stats_df = Distribution(df, "x", ["g"]).box_stats()
    columns = ["q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]
    assert stats_df.select(columns).collect() == [(2, 3, 4, 1, 4, 1)]


def test_spearman_equals_pearson_of_average_ranks(spark):
    rng = random.Random(5)
    xs = [float(rng.choice([0, 0, rng.randrange(60)])) for _ in range(900)]
    pairs = [(x, x + rng.randrange(40)) for x in xs]
    df = spark.createDataFrame([*pairs, (None, 9.0), (9.0, None)], "x double, y double")
    expected = pd.DataFrame(pairs).rank().corr().iloc[0, 1]
    assert spearman(df, "x", "y").first() == (900, pytest.approx(expected, rel=1e-12))


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(37).select(F.lit(0.1).alias("x"), F.col("id").alias("y"))
    assert pearson(df, "x", "y").first() == (37, None)
    assert spearman(df, "x", "y").first() == (37, None)


def brute_force_density(values, margin):
    values = np.array(values)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(
        values.min() - margin * bandwidth, values.max() + margin * bandwidth, 200
    )
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    return grid, kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)


def test_kernel_density_matches_brute_force(spark, groups):
    groups = {**groups, "gap": [0.0, 0.5] * 4000 + [1000.0]}
    curves = kernel_density(
        make_groups_df(spark, groups), "x", ["g"], margin=3
    ).toPandas()
    assert set(curves.g) == {"hot", "far from zero", "pair", "gap"}
    for name, curve in curves.sort_values("i").groupby("g"):
        grid, density = brute_force_density(groups[name], margin=3)
        # Near 1.5e9, floating-point grid positions are only accurate to about 2e-7.
        tolerance = 1e-6 if name == "far from zero" else 1e-9
        assert curve.x.tolist() == pytest.approx(grid, rel=1e-12, abs=1e-9)
        assert curve.density.tolist() == pytest.approx(
            density, rel=tolerance, abs=1e-40
        )


def test_weighted_density_matches_repeated_rows(spark):
    df = spark.range(1, 6).selectExpr(
        "'only' AS g", "id % 3 * 1.5 AS x", "id AS copies"
    )
    curve = (
        kernel_density(df, "x", ["g"], margin=3, weight="copies")
        .toPandas()
        .sort_values("i")
    )
    _, density = brute_force_density(
        [n % 3 * 1.5 for n in range(1, 6) for _ in range(n)], margin=3
    )
    assert set(curve.n) == {15} and curve.density.tolist() == pytest.approx(
        density, rel=1e-9
    )


@pytest.mark.parametrize("cell_width", [0.01, 50.0], ids=["fine", "too coarse"])
def test_binned_density_stays_within_error_bound(spark, cell_width):
    values = np.random.default_rng(2).lognormal(2, 1, 5000).tolist()
    df = make_groups_df(spark, {"a": values})
    curve = binned_kernel_density(df, "x", ["g"], margin=3, cell_width=cell_width)
    curve = curve.toPandas().sort_values("i")
    grid, density = brute_force_density(values, margin=3)
    assert curve.x.tolist() == pytest.approx(grid, rel=1e-9)
    assert curve.density.tolist() == pytest.approx(density, abs=0.002 * density.max())


def test_left_and_right_closed_bins_differ_at_edges(spark):
    df = make_groups_df(
        spark, {"a": [0.0, 100.0, 150.0, 200.0], "far": [250.0], "zero": [0.0]}
    )
    df = df.dropna(subset=["g"])
    far_bins = [("far", 0, 100, 0), ("far", 100, 200, 0), ("far", 200, 300, 1)]
    right_closed = sorted(right_closed_counts(df, "x", ["g"], 100).collect())
    assert right_closed == [("a", 0, 100, 1), ("a", 100, 200, 2), *far_bins]
    left_closed = sorted(histogram(df, "x", ["g"], F.lit(100)).collect())
    assert left_closed == [("a", 0, 100, 1), ("a", 100, 200, 3), *far_bins]


@pytest.mark.parametrize(("how", "unmatched"), [("inner", {}), ("left", {None: 1})])
def test_salted_join_distributes_hot_key_without_losing_rows(spark, how, unmatched):
    hot_key_df = spark.range(-5000, 95_000).select(F.lit("hot").alias("key"), "id")
    other_rows = [
        ("small", 1),
        ("small", None),
        ("sparse", 1),
        ("sparse", 10**15),
        ("orphan", 9000),
    ]
    child_df = hot_key_df.union(
        spark.createDataFrame(other_rows, "key string, id bigint")
    )
    parent_df = spark.createDataFrame(
        [("hot", 1), ("small", 2), ("sparse", 3)], "key string, v int"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(child_df, parent_df, child_df, "key", "id", how)
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert dict(joined_df.groupBy("v").count().collect()) == {
            1: 100_000,
            2: 2,
            3: 2,
            **unmatched,
        }
        assert partition_counts_df.agg(F.max("count")).first()[0] < 30_000


def test_enforce_key_deduplicates_and_rejects_conflicting_or_null_keys(spark):
    rows = [
        ("a", 1),
        ("a", 1),
        ("b", 1),
        ("b", None),
        ("c", None),
        ("c", None),
        (None, 1),
    ]
    valid_df, rejected_df = enforce_key(
        spark.createDataFrame(rows, "k string, v int"), ["k"]
    )
    assert sorted(valid_df.collect()) == [("a", 1), ("c", None)]
    assert set(rejected_df.collect()) == {("b", 1), ("b", None), (None, 1)}


def test_duplicate_parent_keys_do_not_inflate_foreign_key_counts(spark):
    child_df = spark.createDataFrame(
        [("a",), ("a",), ("x",), ("x",), ("A",), (None,)], "ref string"
    )
    parent_df = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    assert profile_foreign_keys(parent_df, {"child": child_df}).collect() == [
        ("child", 6, 1, 3, 2)
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHash"), (10**4, "SortMerge")]
)
def test_lookup_is_broadcast_only_if_string_data_fits_limit(spark, limit, join):
    lookup_df = spark.range(10).withColumn(
        "text", F.repeat(F.col("id").cast("string"), 5000)
    )
    conf = {
        BROADCAST_LIMIT_SETTING: str(limit),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        joined_df = spark.range(100).join(broadcast_if_small(lookup_df), "id")
        assert len(joined_df.collect()) == 10
        assert join in get_physical_plan(joined_df)
