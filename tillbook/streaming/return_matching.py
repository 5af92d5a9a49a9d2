"""Match streaming returns to their original sales, regardless of arrival order or lateness."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillbook.config import Parameters
from tillbook.operators.frames import with_columns, collect_distinct_values, union_all
from tillbook.operators.joins import all_pairs, split_by_bloom_filter
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table
from tillbook.streaming.runner import run_foreach_batch
from tillbook.streaming.state import append_new_rows, create_if_absent, months_of
from tillbook.warehouse import Warehouse

_PURCHASE_KEYS = ("basket_id", "product_id")
_SALE_COLUMNS = (
    *_PURCHASE_KEYS,
    "record_hash",
    "order_date",
    "sold_quantity",
    "paid_eur",
)
_RETURN_COLUMNS = (
    *_PURCHASE_KEYS,
    "return_id",
    "return_date",
    "return_quantity",
    "refund_amount_eur",
)


def build_events(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Union accepted sales lines and returns into one events DataFrame. Inputs must be both batch or both streaming."""
    sales = with_columns(
        lines.where("order_status = 'Completed'"),
        sold_quantity="quantity",
        paid_eur="net_revenue_eur",
    )
    returns = returns.withColumnRenamed("original_basket_id", "basket_id")
    return union_all(
        [
            sales.select(*_SALE_COLUMNS, "ingestion_date"),
            returns.select(*_RETURN_COLUMNS, "ingestion_date"),
        ]
    )


def _split_sales_and_returns(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    return events.where("isnull(return_id)").select(*_SALE_COLUMNS), events.where(
        "isnotnull(return_id)"
    ).select(*_RETURN_COLUMNS)


def _filter_to_return_window(pairs: DataFrame, parameters: Parameters) -> DataFrame:
    refund_exceeds_payment = (
        f"refund_amount_eur - paid_eur > {parameters.revenue_tolerance_eur}"
    )
    candidate_matches = pairs.selectExpr(
        "return_id",
        "record_hash",
        "product_id",
        "return_date",
        "datediff(return_date, order_date) AS days_to_return",
        "return_quantity",
        "sold_quantity",
        "refund_amount_eur",
        "paid_eur",
        f"return_quantity > sold_quantity OR {refund_exceeds_payment} AS exceeds_sale",
    )
    return candidate_matches.where(
        f"days_to_return BETWEEN 0 AND {parameters.return_window_days}"
    )


def _get_months_at_offsets(days: Iterable[date], offsets: range) -> set[str]:
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return months_of(
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 0 < ordinal <= date.max.toordinal()
    )


def return_matches_table(warehouse: Warehouse) -> Table:
    return warehouse.table("silver", "return_matches")


def _state_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    return warehouse.table("silver", "matchable_sales"), warehouse.table(
        "silver", "matchable_returns"
    )


def _filter_candidate_sales(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Return the distinct sales that may match one of the stored ``returns``.

    Few sales have a matching return, so the Bloom filter drops most rows before the shuffle.
    """
    return split_by_bloom_filter(sales, returns.select(*_PURCHASE_KEYS))[0].distinct()


def match_delivery(warehouse: Warehouse, events: DataFrame, delivery: int) -> None:
    """Append a micro-batch's sales and returns to the state tables, then record any new matches.

    Each side is joined only to the other side's month partitions that overlap the return window.
    """
    events = materialize(
        events.drop("ingestion_date"), "delivered-events", compact=True
    )
    days = collect_distinct_values(
        events, "struct(isnull(return_id), coalesce(order_date, return_date))"
    )
    sale_days = [day for is_sale, day in days if is_sale]
    return_days = [day for is_sale, day in days if not is_sale]
    sales, returns = _split_sales_and_returns(events)
    sales_state, returns_state = _state_tables(warehouse)
    warehouse.together(
        lambda _: append_new_rows(
            sales_state, sales, "order_date", months_of(sale_days)
        ),
        lambda _: append_new_rows(
            returns_state, returns, "return_date", months_of(return_days)
        ),
    )

    parameters = warehouse.parameters
    lookahead_months = _get_months_at_offsets(
        sale_days, range(parameters.return_window_days + 1)
    )
    lookback_months = _get_months_at_offsets(
        return_days, range(-parameters.return_window_days, 1)
    )
    # The first join already matches this batch's sales to this batch's returns, so the second excludes those sales.
    stored_sales = sales_state.read(lookback_months)
    stored_returns = returns_state.read(lookahead_months)
    prior_sales = _filter_candidate_sales(stored_sales, returns).join(
        _filter_candidate_sales(sales, returns), list(_SALE_COLUMNS), "left_anti"
    )
    pairs = [
        all_pairs(
            _filter_candidate_sales(sales, stored_returns),
            stored_returns,
            on=_PURCHASE_KEYS,
            keys_from=(sales, stored_returns),
        ),
        all_pairs(
            prior_sales,
            returns.distinct(),
            on=_PURCHASE_KEYS,
            keys_from=(stored_sales, returns),
        ),
    ]
    matches = _filter_to_return_window(union_all(pairs), parameters)
    append_new_rows(
        return_matches_table(warehouse),
        matches,
        "return_date",
        lookahead_months | months_of(return_days),
    )


def maintain_matches(warehouse: Warehouse, events: DataFrame) -> None:
    """Process a stream from ``build_events`` and append new matches to the return matches table."""
    sales, returns = _split_sales_and_returns(events)
    for table, df in zip(_state_tables(warehouse), (sales, returns)):
        create_if_absent(table, like=df)
    pairs = sales.join(returns, list(_PURCHASE_KEYS))
    create_if_absent(
        return_matches_table(warehouse),
        like=_filter_to_return_window(pairs, warehouse.parameters),
    )
    run_foreach_batch(
        events,
        warehouse.checkpoint("silver", "return_matches"),
        partial(match_delivery, warehouse),
    )
