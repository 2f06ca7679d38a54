"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def any_null(*names: str) -> Column:
    """Return true if any of the named columns is null."""
    return reduce(or_, [F.col(name).isNull() for name in names])


def nan_as_null(column: ColumnOrName) -> Column:
    """Replace NaN with null, because aggregates skip nulls but propagate NaN."""
    return F.when(~F.isnan(column), as_column(column))


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[as_column(value).alias(name) for name, value in fields.items()])


def struct_array_literal(
    records: Iterable[Mapping[str, object]], fields: str
) -> Column:
    """Build a literal array of structs, such as model parameters, with `fields` given as DDL.

    The expression is constant-folded into a single literal object, so a loop that changes only
    the values reuses the code that Spark generated for the first iteration.
    """
    return F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{fields}>>")
