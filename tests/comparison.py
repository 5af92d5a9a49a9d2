"""Helpers for comparing Spark results with the reference SQL definitions run in DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.definitions import get_definition, prerequisites

# Force large-data execution plans on small test inputs: no broadcast joins, and multiple shuffle partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _normalize_value(value: object) -> object:
    match value:
        case float():
            # The relative epsilon keeps a value that ends exactly in 5 from rounding differently in the two engines.
            return float(f"{value * (1 + 1e-12):.9g}")
        case datetime():
            return value.replace(tzinfo=None)
        case list():
            return tuple(value)
    return value


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Return normalized rows as a multiset, ignoring order but counting duplicates."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


class Expected:
    """Expected results, computed by running the SQL definitions in DuckDB over a directory of raw tables."""

    def __init__(self, source_dir: str) -> None:
        self.database = duckdb.connect()
        self._built: set[str] = set()
        for table_path in Path(source_dir).glob("*.parquet"):
            self.database.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
            )

    def build(self, name: str) -> None:
        for table_name in (*prerequisites(name), name):
            if table_name not in self._built:
                self.database.execute(
                    f"CREATE TABLE {table_name} AS {get_definition(table_name)}"
                )
                self._built.add(table_name)

    def rows(self, sql: str, using: str) -> list[tuple]:
        self.build(using)
        return self.database.sql(sql).fetchall()

    def check(self, name: str, result: DataFrame | pa.Table) -> None:
        """Assert that ``result`` matches the SQL definition's output, ignoring row order and extra columns."""
        self.build(name)
        expected = self.database.sql(f"FROM {name}")
        table = result.toArrow() if isinstance(result, DataFrame) else result
        assert [
            column for column in table.column_names if column in expected.columns
        ] == list(expected.columns)
        actual_rows = to_multiset(
            zip(*(table[column].to_pylist() for column in expected.columns))
        )
        expected_rows = to_multiset(expected.fetchall())
        assert (
            list(actual_rows - expected_rows)[:3],
            list(expected_rows - actual_rows)[:3],
        ) == ([], [])
