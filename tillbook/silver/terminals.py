"""The terminal dimension. There is no terminal master table, so it is derived from POS transaction lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.bronze import feeds
from tillbook.functions.calendar import ORDER_MONTH
from tillbook.functions.keys import surrogate_key
from tillbook.functions.rules import failed_rule_codes
from tillbook.operators.frames import with_columns, route_rows, summarize
from tillbook.silver.indexes import get_unprocessed_rows
from tillbook.silver.profiles import dim_store
from tillbook.sources.tables import Tags
from tillbook.warehouse import Dataset, Warehouse, declare_routed_datasets

_REVIEW_RULES = {
    "TERMINAL_TYPE_CONFLICT": "size(observed_terminal_types) > 1",
    "SELF_CHECKOUT_FLAG_CONFLICT": "size(observed_self_checkout_flags) > 1",
    "MISSING_TERMINAL_TYPE": "has_untyped_line",
}


def _append_claims(warehouse: Warehouse, tags: Tags) -> None:
    lines_df, progress_tags = get_unprocessed_rows(
        feeds.TILL_LINES, till_claims, warehouse
    )
    columns = (
        "store_id",
        "pos_terminal_id AS terminal_id",
        "terminal_type",
        "is_self_checkout",
        "source_system",
    )
    observations_df = lines_df.selectExpr(
        *columns, f"{ORDER_MONTH} AS order_month"
    ).distinct()
    till_claims.table(warehouse).append(observations_df, tags={**tags, **progress_tags})


# Terminal attributes observed in each month's transaction lines. Each load appends only those from its new lines.
till_claims = Dataset("silver", "till_claims", _append_claims, "feeds")


def validate_terminals(observations_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return one row per store and terminal ID, with any review reasons.

    Bronze accepts only two terminal types and two flag values, so the collected arrays are bounded.
    """
    terminals_df = summarize(
        observations_df,
        ["store_id", "terminal_id"],
        observed_terminal_types="sort_array(collect_set(terminal_type))",
        observed_self_checkout_flags="sort_array(collect_set(is_self_checkout))",
        has_untyped_line="bool_or(isnull(terminal_type))",
        source_system="min(source_system)",
    )
    return with_columns(
        terminals_df.join(stores_df.select("store_id", "store_sk"), "store_id", "left"),
        terminal_sk=surrogate_key("store_id", "terminal_id"),
        terminal_type="get(observed_terminal_types, 0)",
        is_self_checkout="get(observed_self_checkout_flags, 0)",
        review_reasons=failed_rule_codes(_REVIEW_RULES),
    )


def _route(warehouse: Warehouse) -> DataFrame:
    return route_rows(
        validate_terminals(*warehouse.together(till_claims, dim_store)),
        dim_terminal="review_reasons = '' AND isnotnull(store_sk)",
        terminal_review="review_reasons != ''",
    )


dim_terminal, terminal_review = declare_routed_datasets(
    "silver",
    _route,
    dim_terminal="store_id terminal_id terminal_sk store_sk terminal_type is_self_checkout source_system".split(),
    terminal_review="store_id terminal_id observed_terminal_types observed_self_checkout_flags review_reasons".split(),
)
