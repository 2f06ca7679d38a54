"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_lat: ColumnOrName,
    from_lng: ColumnOrName,
    to_lat: ColumnOrName,
    to_lng: ColumnOrName,
) -> Column:
    """Return the haversine distance in km for coordinates in degrees, or null if any is null."""
    delta_lat = F.radians(as_column(to_lat) - as_column(from_lat))
    delta_lng = F.radians(as_column(to_lng) - as_column(from_lng))
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    haversine = F.pow(F.sin(delta_lat / 2), 2) + cos_lat_product * F.pow(
        F.sin(delta_lng / 2), 2
    )
    # Floating-point error can push the value outside [0, 1], which would produce NaN. `greatest`
    # and `least` skip nulls, so null coordinates need a separate check.
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), haversine))
    return F.when(
        (delta_lat + delta_lng).isNotNull(),
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped)),
    )
