"""Table-backed streaming state.

Records and their duplicates can arrive arbitrarily late, so a watermark cannot bound a state store. State is
stored in tables partitioned by month instead, and each micro-batch reads and writes only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.calendar import year_month
from tillbook.sources.tables import Table


def months_of(days: Iterable[date]) -> set[str]:
    return {day.isoformat()[:7] for day in days}


def create_if_absent(table: Table, like: DataFrame) -> Table:
    if table.snapshot() is None:
        table.declare(like.schema)
    return table


def append_new_rows(
    table: Table, df: DataFrame, date_column: str, months: Collection[str]
) -> None:
    """Deduplicate ``df`` and append the rows that are not already in the table.

    Rows must contain no nulls and fall within ``months``. The append is idempotent, so replaying a batch is safe.
    """
    joined_df = df.distinct().join(
        table.read(months).selectExpr("*", "true AS seen"), df.columns, "left"
    )
    new_df = joined_df.where("isnull(seen)").drop("seen")
    table.write(
        new_df, partition_by=year_month(date_column), gather=False, replacing=()
    )
