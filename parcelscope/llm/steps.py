"""Materialize intermediate results of long jobs and delete their shuffle files to free disk."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame

from parcelscope.operators.staging import materialize

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setting_lock = threading.Lock()


def stage_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files immediately afterwards."""
    conf = df.sparkSession.conf
    # A DataFrame captures the setting at creation, so only this copy, which runs once, is affected.
    with _setting_lock:
        previous_value = conf.get(CLEANUP_SETTING, "false")
        conf.set(CLEANUP_SETTING, "true")
        single_use_df = df.select("*")
        conf.set(CLEANUP_SETTING, previous_value)
    return materialize(single_use_df)
