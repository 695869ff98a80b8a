"""Profiling jobs over the origin feed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconcile.operators.profile import minimal_keys
from reconcile.plans.feeds import BOUNCE_ORIGIN, JOB_ORIGIN, SENT_ORIGIN
from reconcile.sources.tables import read_extract


def feed_key_discovery(spark: SparkSession, folder: str, max_size: int = 3) -> DataFrame:
    """Minimal column sets (up to three columns) that identify rows in each origin extract."""
    rows = []
    for table in (SENT_ORIGIN, BOUNCE_ORIGIN, JOB_ORIGIN):
        for key in minimal_keys(read_extract(spark, folder, table), max_size):
            rows.append((table, key))
    return spark.createDataFrame(rows, "table_name string, key_columns array<string>")
