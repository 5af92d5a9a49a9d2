"""A key-to-month index for pruning a table's monthly partitions without scanning the table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from tillbook.operators.frames import collect_distinct_values
from tillbook.sources.locations import Location


class KeyIndex:
    """A bucketed Spark table that maps each key's hash to the months in which the key occurs.

    Lookups shuffle only the requested keys, not the index. The index is append-only, and an extra entry costs
    at most an unnecessary partition read, so steps that add entries are safe to retry.
    """

    def __init__(self, location: Location) -> None:
        self._spark = spark = location.spark
        bucket_count_file = location / "buckets"
        if not bucket_count_file.exists():
            bucket_count_file.publish_text(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
        namespace = (
            f"key_index_{hashlib.sha256(location.uri.encode()).hexdigest()[:16]}"
        )
        self._table = f"{namespace}.entries"
        self._buckets = int(bucket_count_file.read_text())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location / 'entries'}'"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (key BIGINT, month STRING) USING parquet"
            f" CLUSTERED BY (key) INTO {self._buckets} BUCKETS LOCATION '{location / 'entries'}'"
        )

    def add(self, df: DataFrame, *key_columns: str, month: str) -> None:
        """Index each row's ``month`` under its value in each of ``key_columns``."""
        entries_df = df.selectExpr(_key_hashes_expr(key_columns), f"{month} AS month")
        entries_df.distinct().repartition(self._buckets, "key").write.insertInto(
            self._table
        )

    def entries_of(self, df: DataFrame, *key_columns: str) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table).join(
            df.selectExpr(_key_hashes_expr(key_columns)).distinct(), "key", "left_semi"
        )

    def months_of(self, df: DataFrame, *key_columns: str) -> list[str]:
        """Return the months indexed under any value in the ``key_columns`` of ``df``."""
        return collect_distinct_values(self.entries_of(df, *key_columns), "month")


def _key_hashes_expr(columns: tuple[str, ...]) -> str:
    return f"explode(array({', '.join(f'xxhash64({column})' for column in columns)})) AS key"
