"""Provisional revenue per store and business day, computed before validation against master data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions.amounts import total
from tillbook.functions.calendar import ORDER_MONTH
from tillbook.operators.frames import collect_distinct_values, union_all, summarize
from tillbook.sources.tables import Table
from tillbook.streaming.runner import run_foreach_batch
from tillbook.streaming.state import append_new_rows, create_if_absent, months_of
from tillbook.warehouse import Warehouse

# Deduplication key: rows that match on all of these columns are duplicates, regardless of arrival time.
LINE_COLUMNS = ("record_hash", "store_id", "order_date", "quantity", "net_revenue_eur")


def _aggregate_daily_revenue(lines: DataFrame) -> DataFrame:
    return summarize(
        lines,
        ["store_id", "order_date"],
        line_count="count(*)",
        units_sold="sum(quantity)",
        takings_eur=total("net_revenue_eur"),
    )


def count_delivery(
    counted: Table, takings: Table, lines: DataFrame, delivery: int
) -> None:
    """Append new lines to ``counted``, then recompute revenue for the affected dates from all stored lines.

    Both steps are idempotent.
    """
    days = collect_distinct_values(lines, "order_date")
    if not days:
        return
    months = months_of(days)
    append_new_rows(counted, lines, "order_date", months)
    date_filter = f"""order_date IN ({", ".join(f"DATE '{day}'" for day in days)})"""
    updated_df = union_all(
        [
            takings.read(months).where(f"NOT {date_filter}"),
            _aggregate_daily_revenue(counted.read(months).where(date_filter)),
        ]
    )
    takings.write(
        updated_df,
        partition_by=ORDER_MONTH,
        replacing=months,
        tags={"delivery": delivery},
    )


def store_revenue_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "store_takings")


def maintain_takings(warehouse: Warehouse, lines: DataFrame) -> None:
    """Incrementally update daily store revenue from a stream of accepted sales lines."""
    sales = lines.where("order_status = 'Completed' AND quantity > 0").select(
        *LINE_COLUMNS
    )
    state_table = create_if_absent(
        warehouse.table("silver", "counted_lines"), like=sales
    )
    revenue_table = create_if_absent(
        store_revenue_table(warehouse), like=_aggregate_daily_revenue(sales)
    )
    run_foreach_batch(
        sales,
        warehouse.checkpoint("gold", "store_takings"),
        partial(count_delivery, state_table, revenue_table),
    )
