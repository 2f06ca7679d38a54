"""Model the two causes of slow deliveries as a two-component Gaussian mixture over distance."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import struct_array_literal
from parcelscope.operators.frames import create_literal_frame
from parcelscope.operators.staging import materialize


class Component(NamedTuple):
    """A Gaussian component and its mixture weight."""

    component: str
    weight: float
    mean_km: float
    std_km: float


COMPONENT_FIELDS = "component string, weight double, mean_km double, std_km double"

# The initial means are the midpoint of the mid band and the lower bound of the long band.
INITIAL_COMPONENTS = (
    Component("mid", 0.5, 600.0, 300.0),
    Component("long", 0.5, 2000.0, 300.0),
)
ITERATIONS = 30

# Prevents a component from collapsing onto a single high-volume route.
MIN_STD_KM = 1.0


def fit_distance_mixture(
    items_df: DataFrame,
    initial: tuple[Component, Component] = INITIAL_COMPONENTS,
    max_iter: int = ITERATIONS,
) -> DataFrame:
    """Fit the mixture by expectation-maximisation. Return no rows if all distances are null.

    Rows are counted by distance once, and each iteration runs one aggregation over those counts.
    """
    counts_df = materialize(items_df.groupBy("distance_km").count().dropna())
    if counts_df.isEmpty():
        return create_literal_frame(items_df.sparkSession, [], COMPONENT_FIELDS)
    weighted_sums = [_responsibility_weighted_sums(i, j) for i, j in ((0, 1), (1, 0))]
    components = initial
    for _ in range(max_iter):
        params = struct_array_literal(
            (c._asdict() for c in components), COMPONENT_FIELDS
        )
        moments = counts_df.withColumn("fit", params).agg(*weighted_sums).first()
        total_mass = sum(mass for mass, _, _ in moments)
        updated = tuple(
            _update_component(c, total_mass, *m)
            for c, m in zip(components, moments, strict=True)
        )
        if updated == components:
            break
        components = updated
    return create_literal_frame(
        items_df.sparkSession, (c._asdict() for c in components), COMPONENT_FIELDS
    )


def _responsibility_weighted_sums(component_index: int, other_index: int) -> Column:
    """Sum the counts, deviations and squared deviations, weighted by a component's responsibility."""
    component = F.col("fit")[component_index]
    other = F.col("fit")[other_index]
    # Use log densities so the components remain comparable when both densities underflow to 0.
    responsibility = (
        F.when(component["weight"] == 0, 0.0)
        .when(other["weight"] == 0, 1.0)
        .otherwise(1 / (1 + F.exp(_log_density(other) - _log_density(component))))
    )
    mass = F.col("count") * responsibility
    deviation = F.col("distance_km") - component["mean_km"]
    return F.array(
        F.sum(mass), F.sum(mass * deviation), F.sum(mass * deviation * deviation)
    )


def _log_density(component: Column) -> Column:
    z = (F.col("distance_km") - component["mean_km"]) / component["std_km"]
    return F.log(component["weight"]) - F.log(component["std_km"]) - z * z / 2


def _update_component(
    old: Component, total_mass: float, mass: float, sum_dev: float, sum_sq_dev: float
) -> Component:
    """Re-estimate a component from responsibility-weighted deviations about its old mean (M-step)."""
    if mass == 0:
        return old._replace(weight=0.0)
    mean_shift = sum_dev / mass
    variance = max(sum_sq_dev / mass - mean_shift**2, MIN_STD_KM**2)
    return Component(
        old.component, mass / total_mass, old.mean_km + mean_shift, math.sqrt(variance)
    )
