"""Purchase-time model of the risk that an order takes 30 days or more from approval to delivery."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import flag
from parcelscope.functions.times import days_between
from parcelscope.models.logistic import INTERCEPT, fit_logistic, probability
from parcelscope.operators.frames import create_literal_frame
from parcelscope.plans.fact import placed_orders, promised_days, with_shipment
from parcelscope.plans.geography import build_zip_lookup
from parcelscope.rules import SLOW_DAYS, Period
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import APPROVAL, ARRIVAL, PURCHASE

LABEL = "is_prolonged"
FEATURES = ("log_promised_days", "root_distance", "distance_unknown")

# Precision of the Gaussian prior on each standardized coefficient. Promised days and distance are
# highly correlated, and this prevents large offsetting coefficients on small training sets.
PRIOR_PRECISION = 20.0


def build_order_features(market: Marketplace, period: Period) -> DataFrame:
    """Build features for the period's orders. The label is null if the outcome is not yet known."""
    orders = with_shipment(
        placed_orders(market, period), market, build_zip_lookup(market.geolocation)
    )
    # Log and square-root transforms limit the influence of outlier estimates and mislocated zips.
    return orders.select(
        "order_id",
        PURCHASE,
        ARRIVAL,
        (days_between(APPROVAL, ARRIVAL) >= SLOW_DAYS).cast("int").alias(LABEL),
        promised_days().alias("promised_days"),
        F.log1p(F.greatest(promised_days(), F.lit(0))).alias("log_promised_days"),
        F.sqrt(F.coalesce("distance_km", F.lit(0.0))).alias("root_distance"),
        flag(F.col("distance_km").isNull()).alias("distance_unknown"),
    )


def train(features: DataFrame, period: Period) -> dict[str, float]:
    """Fit on orders both purchased and delivered within the period to avoid data leakage.

    Falls back to a smoothed base rate unless both classes are present.
    """
    train_df = features.filter(period.contains(PURCHASE) & period.contains(ARRIVAL))
    train_df = train_df.dropna(subset=[LABEL])
    num_orders, num_prolonged = _count_labels(train_df)
    if 0 < num_prolonged < num_orders:
        return fit_logistic(
            train_df, LABEL, FEATURES, ridge=PRIOR_PRECISION / num_orders
        )
    return {INTERCEPT: math.log((num_prolonged + 1) / (num_orders - num_prolonged + 1))}


def with_risk(features: DataFrame, coefficients: Mapping[str, float]) -> DataFrame:
    """Add the predicted probability as `risk`."""
    return features.withColumn("risk", probability(coefficients))


def evaluate_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC of the risk score and of a promised-days baseline."""
    labelled = predictions.dropna(subset=[LABEL, "promised_days"])
    num_orders, num_prolonged = _count_labels(labelled)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=LABEL, numBins=0
    )
    metrics = {"labelled_orders": num_orders, "prolonged_orders": num_prolonged}
    if 0 < num_prolonged < num_orders:
        for column in ("risk", "promised_days"):
            scores = labelled.withColumn("score", F.col(column).cast("double"))
            metrics[f"{column}_auc"] = evaluator.evaluate(scores)
    schema = "labelled_orders bigint, prolonged_orders bigint, risk_auc double, promised_days_auc double"
    return create_literal_frame(predictions.sparkSession, [metrics], schema)


def _count_labels(labelled: DataFrame) -> tuple[int, int]:
    return tuple(labelled.agg(F.count("*"), F.count_if(F.col(LABEL) == 1)).first())
