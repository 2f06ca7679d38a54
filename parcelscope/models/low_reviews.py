"""Effect of transit time, seller handling time and late delivery on the odds of a one-star review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import flag
from parcelscope.models.logistic import INTERCEPT, fit_logistic
from parcelscope.operators.frames import create_literal_frame
from parcelscope.operators.staging import materialize
from parcelscope.plans.marts import has_valid_timing
from parcelscope.rules import WORST_SCORE

FEATURES = ("transit_day", "preprocessing_day", "is_late")


def one_star_odds_ratios(fact: DataFrame) -> DataFrame:
    """Fit an unregularized logistic regression and return each term's coefficient and odds ratio.

    Both are null if all or none of the reviewed orders received one star.
    """
    train_df = materialize(
        fact.filter(has_valid_timing())
        .dropna(subset=["review_score", *FEATURES])
        .select(*FEATURES, flag(F.col("review_score") == WORST_SCORE).alias("one_star"))
    )
    num_orders, num_one_star = train_df.agg(
        F.count("*"), F.count_if(F.col("one_star") == 1)
    ).first()
    coefficients = (
        fit_logistic(train_df, "one_star", FEATURES)
        if 0 < num_one_star < num_orders
        else {}
    )
    term_rows = [
        {"term": term, "n": num_orders, "coefficient": coefficients.get(term)}
        for term in (INTERCEPT, *FEATURES)
    ]
    terms_df = create_literal_frame(
        fact.sparkSession, term_rows, "term string, n bigint, coefficient double"
    )
    return terms_df.withColumn("odds_ratio", F.exp("coefficient"))
