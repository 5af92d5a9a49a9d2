"""Scratch storage under the cluster's shared checkpoint directory, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.locations import Location
from tillbook.sources.parquet import (
    BucketSpec,
    create_parquet_writer,
    read_buckets,
    write_buckets,
)


def scratch_root(spark: SparkSession) -> Location:
    """Return this application's scratch folder under the shared checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / f"tillbook-{sc.applicationId}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    return scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str, compact: bool = False) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    The result has no lineage, survives executor loss, and has size statistics for join planning. Use ``compact``
    for wide rows; it halves the size on disk, which also lowers Spark's estimate of the work to process them.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, prefix).uri
    (create_parquet_writer(df) if compact else df.write).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_in_buckets(
    df: DataFrame, prefix: str, bucket_spec: BucketSpec
) -> DataFrame:
    """Like ``materialize``, but bucket the output according to ``bucket_spec``."""
    folder = new_scratch_folder(df.sparkSession, prefix)
    write_buckets(df, folder, bucket_spec)
    return read_buckets(folder, df.schema, bucket_spec)
