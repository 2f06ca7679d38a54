"""Binning with right-closed intervals, (lo, hi]. Spark's `width_bucket` is left-closed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnOrName, as_column


def bin_by_edges(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the 1-based bin index for ascending `edges`, or null if out of range."""
    value = as_column(value)
    bin_index = F.when(value <= edges[0], None)
    for index, upper in enumerate(edges[1:], start=1):
        bin_index = bin_index.when(value <= upper, index)
    return bin_index


def bin_by_width(
    value: ColumnOrName, width: float, upper: float | None = None
) -> Column:
    """Return the 1-based equal-width bin index, or null for values <= 0 or above `upper`."""
    value = as_column(value)
    in_range = value > 0 if upper is None else (value > 0) & (value <= upper)
    return F.when(in_range, F.ceil(value / width).cast("int"))
