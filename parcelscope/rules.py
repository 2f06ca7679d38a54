"""Business rules shared across analyses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnOrName, as_column
from parcelscope.functions.times import start_of_day

# Order statuses used by the analyses.
DELIVERED = "delivered"
CANCELED = "canceled"
UNAVAILABLE = "unavailable"

# Review score bounds.
WORST_SCORE = 1
BEST_SCORE = 5

# A delivery taking at least this many days is slow; a longer promised delivery time is high-risk.
SLOW_DAYS = 30

# Right-closed delivery-time bins in days, and their display labels.
DELIVERY_BIN_EDGES = (0, 10, 20, 30, 40, 50, 100)
DELIVERY_BIN_LABELS = ("~10日", "11~20日", "21~30日", "31~40日", "41~50日", "51~100日")

# Distance tiers in km. Slow deliveries in the mid band suggest mishandling; in the long band,
# geography is the likely cause.
MID_BAND_KM = (300, 900)
LONG_BAND_FROM_KM = 2000


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"period ends on {self.last_day}, before it starts")

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Check whether a timestamp is in the period, using bounds that allow predicate pushdown."""
        timestamp = as_column(timestamp)
        end_exclusive = start_of_day(self.last_day + timedelta(days=1))
        return (timestamp >= start_of_day(self.first_day)) & (timestamp < end_exclusive)


# The months with complete order, delivery and review data.
OBSERVATION_PERIOD = Period(date(2017, 1, 1), date(2018, 6, 30))


def distance_tier(distance_km: ColumnOrName) -> Column:
    """Classify a distance as 'near', 'mid', 'other' or 'long', or 'unknown' if it is null."""
    km = as_column(distance_km)
    return (
        F.when(km.isNull(), "unknown")
        .when(km < MID_BAND_KM[0], "near")
        .when(km <= MID_BAND_KM[1], "mid")
        .when(km < LONG_BAND_FROM_KM, "other")
        .otherwise("long")
    )
