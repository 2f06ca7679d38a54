"""Buyer recency, frequency and monetary (RFM) scores, segments and repeat purchase rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from parcelscope.functions.columns import flag, record
from parcelscope.functions.numbers import rounded_percentage
from parcelscope.functions.times import calendar_days_between, start_of_day
from parcelscope.operators.ranking import tile_of
from parcelscope.operators.staging import materialize
from parcelscope.rules import DELIVERED, OBSERVATION_PERIOD
from parcelscope.session import map_concurrently

CUSTOMER_KEY = "customer_unique_id"
DECILES = 10
TOP_FREQUENCY_SCORE = 3

# The relative rank error of an approximate decile boundary is at most 1 / DECILE_ACCURACY.
DECILE_ACCURACY = 10_000


def is_purchase() -> Column:
    """Return the filter for completed purchases: delivered, with a non-null order value."""
    return (F.col("order_status") == DELIVERED) & F.col("order_value").isNotNull()


def _group_purchases_by_customer(fact: DataFrame) -> GroupedData:
    return fact.filter(is_purchase() & F.col(CUSTOMER_KEY).isNotNull()).groupBy(
        CUSTOMER_KEY
    )


def purchase_counts(fact: DataFrame) -> DataFrame:
    """Count completed purchases per buyer as `frequency`."""
    return _group_purchases_by_customer(fact).agg(F.count("*").alias("frequency"))


def buyer_history(
    fact: DataFrame, as_of: date = OBSERVATION_PERIOD.last_day
) -> DataFrame:
    """Aggregate purchases per buyer. `monetary` is the first order's value, not the total."""
    sort_key = F.struct("order_purchase_ts", "order_id")
    return _group_purchases_by_customer(fact).agg(
        calendar_days_between(F.max("order_purchase_ts"), start_of_day(as_of)).alias(
            "recency"
        ),
        F.count("*").alias("frequency"),
        F.min_by("order_value", sort_key).alias("monetary"),
        F.avg("review_score").alias("avg_review"),
        F.avg(F.when(F.col("transit_day") > 0, F.col("delivery_days"))).alias(
            "avg_delivery"
        ),
    )


def with_decile_scores(buyers: DataFrame) -> DataFrame:
    """Add `r_score` and `m_score` as equal-sized deciles, where 10 is the best."""
    buyers = materialize(buyers)
    sort_keys = {
        "r_score": [-F.col("recency"), CUSTOMER_KEY],
        "m_score": ["monetary", CUSTOMER_KEY],
    }
    scores = map_concurrently(
        buyers.sparkSession,
        lambda name: tile_of(buyers, sort_keys[name], DECILES),
        sort_keys,
    )
    return buyers.withColumns(scores)


def _frequency_score() -> Column:
    return F.least("frequency", F.lit(TOP_FREQUENCY_SCORE)).cast("int").alias("f_score")


def dim_customer_rfm(
    fact: DataFrame, as_of: date = OBSERVATION_PERIOD.last_day
) -> DataFrame:
    """Build the buyer mart with each buyer's purchase history and RFM scores."""
    buyers = buyer_history(fact, as_of)
    is_repeat = flag(F.col("frequency") > 1).alias("is_repeat")
    return with_decile_scores(buyers).select(
        *buyers.columns, "r_score", _frequency_score(), "m_score", is_repeat
    )


def approximate_scores(
    fact: DataFrame, as_of: date = OBSERVATION_PERIOD.last_day
) -> DataFrame:
    """Score buyers by approximate decile boundaries, avoiding a sort. Ties get the same score."""
    buyers = materialize(
        buyer_history(fact, as_of).select(
            CUSTOMER_KEY, "recency", "monetary", _frequency_score()
        )
    )
    metrics = {
        "r_score": -F.col("recency"),
        "m_score": F.col("monetary").cast("double"),
    }
    probabilities = [decile / DECILES for decile in range(1, DECILES)]
    boundaries = buyers.agg(
        *[
            F.percentile_approx(metric, probabilities, DECILE_ACCURACY)
            for metric in metrics.values()
        ]
    ).first()
    return buyers.withColumns(
        {
            name: sum((flag(metric > cutoff) for cutoff in cutoffs or []), F.lit(1))
            for (name, metric), cutoffs in zip(metrics.items(), boundaries, strict=True)
        }
    )


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Aggregate buyer count, mean review and mean delivery time per RFM axis and score.

    Buyers are weighted equally, regardless of their order count.
    """
    scores = [F.col(f"{axis.lower()}_score").alias(axis) for axis in ("R", "F", "M")]
    return (
        rfm.unpivot(["avg_review", "avg_delivery"], scores, "axis", "score")
        .groupBy("axis", "score")
        .agg(
            F.count("*").alias("people"),
            F.avg("avg_review").alias("avg_review"),
            F.avg("avg_delivery").alias("avg_delivery"),
        )
    )


def repeat_rate_by_basis(fact: DataFrame) -> DataFrame:
    """Compute the repeat customer rate over all orders and over completed purchases only."""
    order_counts = fact.groupBy(CUSTOMER_KEY).agg(
        F.count(CUSTOMER_KEY).alias("all"),
        F.count(F.when(is_purchase(), F.col(CUSTOMER_KEY))).alias("delivered"),
    )
    basis_structs = [
        record(
            basis=F.lit(basis),
            people=F.count_if(F.col(basis) > 0),
            repeat_people=F.count_if(F.col(basis) > 1),
        )
        for basis in ("all", "delivered")
    ]
    return (
        order_counts.agg(F.array(*basis_structs).alias("bases"))
        .select(F.inline("bases"))
        .withColumn("repeat_pct", rounded_percentage("repeat_people", "people", 2))
        .withColumn("single_pct", F.round(100 - F.col("repeat_pct"), 2))
    )


def multi_state_customers(customers: DataFrame) -> DataFrame:
    """Return the customers in `fact.active_customers` that the state mart counts more than once."""
    return (
        customers.dropna(subset=[CUSTOMER_KEY, "customer_state"])
        .groupBy(CUSTOMER_KEY)
        # The set only holds state codes, so it stays small regardless of a customer's order count.
        .agg(
            F.sum("orders").alias("orders"),
            F.collect_set("customer_state").alias("states"),
        )
        .withColumn("state_cnt", F.size("states").cast("bigint"))
        .filter(F.col("state_cnt") > 1)
        .select(
            CUSTOMER_KEY,
            "orders",
            "state_cnt",
            (F.col("state_cnt") - 1).alias("excess"),
            F.array_join(F.sort_array("states"), ",").alias("states"),
        )
    )
