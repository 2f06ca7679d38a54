"""Logistic regression fitted with MLlib and scored as a plain column expression."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
NEWTON_STEPS = 25
TOLERANCE = 1e-9

# A mean loss below this threshold indicates that the features perfectly separate the classes.
SEPARATION_LOSS = 1e-6


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


def fit_logistic(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    ridge: float = 0.0,
    max_steps: int = 500,
) -> dict[str, float]:
    """Fit a logistic regression and return the intercept and per-feature log-odds coefficients.

    Both classes must be present. `ridge` is the L2 penalty on the standardized coefficients.
    Unregularized coefficients are interpreted directly, so Newton's method is used to fit them to
    full precision. If it does not converge, the fit falls back to a line search, which raises
    `NotConvergedError` on reaching `max_steps`. Logs a warning if the classes are perfectly
    separable, since no finite optimum exists.
    """
    train_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    loss = None
    newton_steps = min(NEWTON_STEPS, max_steps)
    if not ridge:
        model = GeneralizedLinearRegression(
            labelCol=label_col, family="binomial", maxIter=newton_steps, tol=TOLERANCE
        ).fit(train_df)
        if model.summary.numIterations < newton_steps:
            loss = model.summary.deviance / (2 * model.summary.numInstances)
    if loss is None:
        model = LogisticRegression(
            labelCol=label_col, regParam=ridge, maxIter=max_steps, tol=TOLERANCE
        ).fit(train_df)
        if model.summary.totalIterations >= max_steps:
            raise NotConvergedError(
                f"the model of {label_col} did not converge in {max_steps} steps"
            )
        loss = model.summary.objectiveHistory[-1]
    if loss < SEPARATION_LOSS:
        log.warning(
            "the features separate %s, so only the coefficients' signs have meaning",
            label_col,
        )
    weights = model.coefficients.toArray().tolist()
    return {INTERCEPT: model.intercept, **dict(zip(feature_cols, weights, strict=True))}


def probability(coefficients: Mapping[str, float]) -> Column:
    """Return an expression that computes the predicted probability from the feature columns."""
    terms = (
        F.col(name) * weight
        for name, weight in coefficients.items()
        if name != INTERCEPT
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(coefficients[INTERCEPT]))))
