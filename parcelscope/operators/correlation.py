"""Pearson and Spearman correlation over rows where both columns are non-null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.distribution import Distribution
from parcelscope.operators.staging import materialize


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the pair count `n` and `correlation` (null if either column is constant)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return df.dropna(subset=[x, y]).agg(
        F.count("*").alias("n"), F.when(both_vary, correlation).alias("correlation")
    )


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the rank correlation in the same schema as `pearson`. Ties get their average rank."""
    values_df = df.select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    # Pre-aggregate identical pairs so that a very frequent pair does not skew the rank joins.
    pairs_df = materialize(values_df.groupBy("x", "y").count()).dropna()
    unpivoted_df = pairs_df.unpivot(["count"], ["x", "y"], "side", "value")
    ranks_df = Distribution(
        unpivoted_df, "value", ["side"], weight="count"
    ).centred_ranks()
    for side in ("x", "y"):
        side_ranks_df = ranks_df.filter(F.col("side") == side).select("value", "rank")
        pairs_df = pairs_df.join(side_ranks_df.toDF(side, f"{side}_rank"), side)

    def sum_products(left_col: str, right_col: str) -> Column:
        return F.sum(F.col("count") * F.col(left_col) * F.col(right_col))

    denominator = F.sqrt(
        sum_products("x_rank", "x_rank") * sum_products("y_rank", "y_rank")
    )
    return pairs_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n"),
        F.try_divide(sum_products("x_rank", "y_rank"), denominator).alias(
            "correlation"
        ),
    )
