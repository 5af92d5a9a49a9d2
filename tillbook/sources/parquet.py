"""Parquet write options and helpers for bucketed reads and writes."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from tillbook.functions.rules import literal
from tillbook.sources.locations import Location

# Transaction lines are mostly hex digests, which Snappy cannot compress but Zstandard's fastest level halves.
# Parquet v2 pages delta-encode row numbers and timestamps. The default dictionary page fills up after 15,000
# digests, at which point a fact table's dimension keys would no longer be dictionary-encoded.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": str(4 << 20),
}


class BucketSpec(NamedTuple):
    """A bucketing column and bucket count, which let joins on ``column`` avoid a shuffle."""

    column: str
    number: int


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").options(**_WRITE_OPTIONS)


def write_buckets(df: DataFrame, folder: Location, bucket_spec: BucketSpec) -> None:
    with _temporary_catalog_table(folder) as table:
        create_parquet_writer(df).bucketBy(
            bucket_spec.number, bucket_spec.column
        ).saveAsTable(table, path=folder.uri)


def read_buckets(
    folder: Location, schema: StructType, bucket_spec: BucketSpec
) -> DataFrame:
    with _temporary_catalog_table(folder) as table:
        folder.spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({bucket_spec.column}) INTO {bucket_spec.number} BUCKETS LOCATION {literal(folder.uri)}"
        )
        return folder.spark.table(table).select(*schema.names)


@contextmanager
def _temporary_catalog_table(folder: Location) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark stores bucketing metadata only in the catalog. The table is external, so its files remain readable.
    """
    spark = folder.spark
    namespace = f"scratch_{hashlib.sha256(spark.sparkContext.applicationId.encode()).hexdigest()[:16]}"
    table = f"{namespace}.rows_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {literal((folder.parent / '_catalog').uri)}"
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
