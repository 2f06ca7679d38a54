"""Predefined queries. Each takes a SparkSession and the folder containing the source tables.

Queries compose plans, models and jobs using the default period and thresholds. If a query's job
writes tables, they go to a new folder under `spark.checkpoint.dir`; call the job directly to
choose the output path.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelscope.queries import (
    building_blocks,
    buyers,
    dashboard,
    distance,
    ingest,
    marts,
    models,
    operations,
    quality,
    regions,
    satisfaction,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    marts,
    buyers,
    dashboard,
    quality,
    satisfaction,
    distance,
    regions,
    operations,
    models,
    streams,
    building_blocks,
)


def build_catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
