"""Monetary totals and ratios, rounded with exact arithmetic to avoid floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(22,2)"


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null if `total` is 0."""
    return F.try_divide(
        as_column(part).cast("double") * 100, as_column(total).cast("double")
    )


def rounded_ratio(
    total: ColumnOrName, count: ColumnOrName, decimals: int, *, half_even: bool = False
) -> Column:
    """Divide an integer or monetary total by a count and round to `decimals` places.

    Returns null if the count is 0. Ties round away from zero, or to even if `half_even` is set.
    Rounding uses the remainder of an integer division, because a quotient such as 1.005 is not
    exactly representable as a double and could round either way.
    """
    total, count = as_column(total), as_column(count)
    scale = 10**decimals
    scaled = F.abs(total.cast("decimal(30,2)")) * scale
    divisor = F.when(count != 0, count)
    quotient = F.call_function("div", scaled, divisor)
    midpoint_offset = scaled % divisor * 2 - divisor
    round_up_on_tie = quotient % 2 == 1 if half_even else F.lit(True)
    round_up = (midpoint_offset > 0) | ((midpoint_offset == 0) & round_up_on_tie)
    return (
        F.when(total < 0, -1).otherwise(1) * (quotient + round_up.cast("int")) / scale
    )


def rounded_percentage(
    part: ColumnOrName, total: ColumnOrName, decimals: int, *, half_even: bool = False
) -> Column:
    """Return one count as a percentage of another, rounded with `rounded_ratio`."""
    return rounded_ratio(as_column(part) * 100, total, decimals, half_even=half_even)
