"""Train the prolonged-delivery risk model and score orders with a saved model."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from parcelscope.models import delivery_risk
from parcelscope.operators.frames import create_literal_frame
from parcelscope.operators.staging import materialize
from parcelscope.rules import OBSERVATION_PERIOD, Period
from parcelscope.sources.folder import TableFolder
from parcelscope.sources.marketplace import Marketplace
from parcelscope.sources.schemas import PURCHASE

log = logging.getLogger(__name__)

MODEL_TABLE = "risk_model"
SCORE_COLUMNS = ("order_id", delivery_risk.LABEL, "risk")

# The model is trained on orders before this date and evaluated on the rest of the period.
HOLDOUT_START = date(2018, 1, 1)


def train_risk_model(
    spark: SparkSession,
    source: str,
    target: str,
    period: Period = OBSERVATION_PERIOD,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train, save and evaluate the model, and return risk scores for the holdout orders."""
    training = Period(period.first_day, holdout_start - timedelta(days=1))
    holdout = Period(holdout_start, period.last_day)
    folder = TableFolder(spark, target)
    features = materialize(
        delivery_risk.build_order_features(Marketplace.read(spark, source), period)
    )
    coefficients = delivery_risk.train(features, training)
    terms = [
        {"term": term, "coefficient": value} for term, value in coefficients.items()
    ]
    scored = delivery_risk.with_risk(
        features.filter(holdout.contains(PURCHASE)), coefficients
    )
    tables = folder.build_all(
        {
            MODEL_TABLE: lambda: create_literal_frame(
                spark, terms, "term string, coefficient double"
            ),
            "risk_quality": lambda: delivery_risk.evaluate_auc(scored),
        }
    )
    log.info(
        "risk model on held-out orders: %s", tables["risk_quality"].first().asDict()
    )
    return scored.select(*SCORE_COLUMNS)


def score_orders(
    spark: SparkSession, source: str, target: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Score the period's orders with the model saved in `target` and write the risk scores."""
    folder = TableFolder(spark, target)
    coefficients = dict(folder.read(MODEL_TABLE).collect())
    features = delivery_risk.build_order_features(
        Marketplace.read(spark, source), period
    )
    scored = delivery_risk.with_risk(features, coefficients)
    return folder.write("order_risk", scored.select(*SCORE_COLUMNS))
