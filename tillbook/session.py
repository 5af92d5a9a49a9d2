"""Spark session configuration tuned for wide rows with many validation rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
SQL_DEFAULTS = {
    # Avoid a sort when writing to multiple destinations, month partitions or buckets in one pass.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid shuffling a table that is already bucketed by one of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``SQL_DEFAULTS`` without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark
