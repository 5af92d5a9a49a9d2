"""Row-level validation rules for transaction lines and return events.

An error means the row cannot be parsed, so it is quarantined. A warning means the row parses but has
suspicious values; it is accepted, and Silver decides whether to trust it.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame

from tillbook.config import Parameters
from tillbook.functions.amounts import discounted_total
from tillbook.functions.calendar import is_sunday
from tillbook.functions.keys import positional_key
from tillbook.functions.parsing import matches, utc_timestamp
from tillbook.functions.rules import (
    Rules,
    exceeds_tolerance,
    failed_rule_codes,
    first_match,
    has_entry,
    is_missing,
    unlisted,
)
from tillbook.operators.frames import with_columns
from tillbook.sources.layouts import CODES, RETURNS, TRANSACTIONS, Layout

# Maximum difference between a source amount and the recalculated amount before the row gets a warning.
ROUNDING_TOLERANCE_EUR = Decimal("0.02")

LATE_ARRIVAL = "INFO:LATE_ARRIVAL"
RETRY_FLAG = "INFO:DUPLICATE_TXN"

RECORD_HASH_PATTERN = "[0-9a-f]{32}"
PROMO_WEEK_PATTERN = "PW[0-9]{4}-[0-9]{2}"

_FINGERPRINT_IDS = {
    TRANSACTIONS.name: ("transaction_id", "basket_id", "record_hash"),
    RETURNS.name: ("return_id", "original_basket_id", "product_id"),
}

LINE_TOTAL = discounted_total("unit_price_eur", "quantity", "discount_pct")


def violates_pattern(column: str, pattern: str) -> str:
    return f"{matches(column, pattern)} IS NOT TRUE"


def is_unknown_code(column: str, parameters: Parameters) -> str:
    return unlisted(column, CODES[column], null_too=parameters.strict_nulls)


def transaction_error_rules(parameters: Parameters) -> Rules:
    return {
        "RESCUED_DATA": "isnotnull(rescued_data)",
        "MISSING_TRANSACTION_ID": is_missing("transaction_id"),
        "MISSING_BASKET_ID": is_missing("basket_id"),
        "MISSING_BATCH_ID": is_missing("batch_id"),
        "INVALID_SOURCE_SYSTEM": is_unknown_code("source_system", parameters),
        "INVALID_RECORD_HASH": violates_pattern("record_hash", RECORD_HASH_PATTERN),
        "INVALID_ORDER_DATE": "isnull(order_date)",
        "INVALID_ORDER_TIME": "isnull(order_timestamp)",
        "INVALID_INGESTION_DATE": "isnull(ingestion_date)",
        "INVALID_SALES_CHANNEL": is_unknown_code("sales_channel", parameters),
        "INVALID_ORDER_STATUS": is_unknown_code("order_status", parameters),
        "MISSING_STORE_ID": is_missing("store_id"),
        "INVALID_MEMBERSHIP_FLAG": "isnull(membership_active)",
        "INVALID_COUPON_FLAG": "isnull(coupon_applied)",
        "MISSING_PRODUCT_ID": is_missing("product_id"),
        "INVALID_PRIVATE_LABEL_FLAG": "isnull(is_private_label)",
        "MISSING_BRAND": is_missing("brand"),
        "INVALID_QUANTITY": "isnull(quantity)",
        "INVALID_UNIT_PRICE": "isnull(unit_price_eur)",
        "INVALID_DISCOUNT": "isnull(discount_pct)",
        "INVALID_CURRENCY": is_unknown_code("transaction_currency", parameters),
        "INVALID_NET_REVENUE": "isnull(net_revenue_eur)",
        "INVALID_PAYMENT_TYPE": is_unknown_code("payment_type", parameters),
        "MISSING_TERMINAL_ID": is_missing("pos_terminal_id"),
        "INVALID_TERMINAL_TYPE": is_unknown_code("terminal_type", parameters),
        "INVALID_SELF_CHECKOUT_FLAG": "isnull(is_self_checkout)",
        "INVALID_PROMO_WEEK_ID": violates_pattern("promo_week_id", PROMO_WEEK_PATTERN),
        "INVALID_PROMO_PERIOD_FLAG": "isnull(is_promo_period)",
        "MISSING_SOURCE_DQ_FLAG": f"{is_missing('data_quality_flag')} OR data_quality_flag = 'MISSING'",
        "SOURCE_FLAGGED_ROW": has_entry("data_quality_flag", "ERR:"),
    }


TRANSACTION_WARNING_RULES = {
    "WARN:NEGATIVE_UNIT_PRICE": "unit_price_eur < 0",
    "WARN:ZERO_QUANTITY_COMPLETED": "order_status = 'Completed' AND quantity = 0",
    "WARN:NEGATIVE_QUANTITY": "quantity < 0",
    "WARN:DISCOUNT_OUT_OF_RANGE": "discount_pct NOT BETWEEN 0 AND 100",
    "WARN:NEGATIVE_NET_REVENUE": "net_revenue_eur < 0",
    "WARN:REVENUE_CALCULATION_MISMATCH": (
        "order_status = 'Completed' AND discount_pct BETWEEN 0 AND 100"
        f" AND {exceeds_tolerance('net_revenue_eur', LINE_TOTAL, ROUNDING_TOLERANCE_EUR)}"
    ),
    "WARN:VOID_VALUE_MISMATCH": "order_status = 'Voided' AND (quantity != 0 OR net_revenue_eur != 0)",
    LATE_ARRIVAL: "ingestion_date > order_date",
    "WARN:WALK_IN_MARKED_MEMBER": "membership_active AND isnull(customer_id)",
    "WARN:POINTS_FOR_NON_MEMBER": "NOT membership_active AND loyalty_points_earned != 0",
    "WARN:COUPON_CODE_MISSING": "coupon_applied AND isnull(coupon_code)",
    "WARN:UNEXPECTED_COUPON_CODE": "NOT coupon_applied AND isnotnull(coupon_code)",
    "WARN:TERMINAL_FLAG_MISMATCH": (
        "terminal_type = CASE is_self_checkout WHEN true THEN 'CASHIER' WHEN false THEN 'SELF_CHECKOUT' END"
    ),
    "WARN:CASHIER_ON_SELF_CHECKOUT": "is_self_checkout AND isnotnull(cashier_id)",
    "WARN:MISSING_CASHIER_ID": "NOT is_self_checkout AND isnull(cashier_id)",
    "WARN:SUNDAY_TRANSACTION": is_sunday("order_date"),
}


def return_error_rules(parameters: Parameters) -> Rules:
    return {
        "RESCUED_DATA": "isnotnull(rescued_data)",
        "MISSING_RETURN_ID": is_missing("return_id"),
        "MISSING_ORIGINAL_TRANSACTION_ID": is_missing("original_transaction_id"),
        "MISSING_ORIGINAL_BASKET_ID": is_missing("original_basket_id"),
        "INVALID_RETURN_DATE": "isnull(return_date)",
        "INVALID_RETURN_TIME": "isnull(return_timestamp)",
        "MISSING_STORE_ID": is_missing("store_id"),
        "MISSING_PRODUCT_ID": is_missing("product_id"),
        "INVALID_ORIGINAL_QUANTITY": "isnull(original_quantity)",
        "INVALID_RETURN_QUANTITY": "isnull(return_quantity)",
        "INVALID_ORIGINAL_UNIT_PRICE": "isnull(original_unit_price_eur)",
        "INVALID_ORIGINAL_DISCOUNT": "isnull(original_discount_pct)",
        "INVALID_NET_UNIT_PRICE": "isnull(net_unit_price_eur)",
        "INVALID_REFUND_AMOUNT": "isnull(refund_amount_eur)",
        "INVALID_RETURN_REASON": is_unknown_code("reason_code", parameters),
        "INVALID_INGESTION_DATE": "isnull(ingestion_date)",
    }


RETURN_WARNING_RULES = {
    "WARN:NON_POSITIVE_ORIGINAL_QUANTITY": "original_quantity <= 0",
    "WARN:NON_POSITIVE_RETURN_QUANTITY": "return_quantity <= 0",
    "WARN:RETURN_EXCEEDS_ORIGINAL_LINE": "return_quantity > original_quantity",
    "WARN:NEGATIVE_RETURN_PRICE": "least(original_unit_price_eur, net_unit_price_eur) < 0",
    "WARN:RETURN_DISCOUNT_OUT_OF_RANGE": "original_discount_pct NOT BETWEEN 0 AND 100",
    "WARN:NEGATIVE_REFUND": "refund_amount_eur < 0",
    "WARN:REFUND_CALCULATION_MISMATCH": exceeds_tolerance(
        "refund_amount_eur",
        "net_unit_price_eur * return_quantity",
        ROUNDING_TOLERANCE_EUR,
    ),
    LATE_ARRIVAL: "ingestion_date > return_date",
    "WARN:SUNDAY_RETURN": is_sunday("return_date"),
}

_RECORD_STATUS = first_match(
    {
        "QUARANTINED": "quarantine_reasons != ''",
        "ACCEPTED_WITH_WARNING": "warning_codes != ''",
    },
    "ACCEPTED",
)


def _as_json(layout: Layout) -> str:
    return f"to_json({layout.original}, map('ignoreNullFields', 'true'))"


def _fingerprint(typed_ids: Iterable[str]) -> str:
    return positional_key(*typed_ids, "source_file", "raw_record_json")


def with_lineage(raw: DataFrame, layout: Layout) -> DataFrame:
    """Add the raw record as JSON and a fingerprint of the record and its source file."""
    with_json_df = with_columns(raw, raw_record_json=_as_json(layout))
    return with_columns(
        with_json_df,
        fingerprint=_fingerprint(map(layout.value, _FINGERPRINT_IDS[layout.name])),
    )


def _validate_rows(
    raw: DataFrame,
    layout: Layout,
    event_prefix: str,
    error_rules: Rules,
    warnings_expr: str,
) -> DataFrame:
    """Parse raw rows and add their lineage, warning codes, quarantine reasons and status.

    Each projection copies the wide row, so expressions on raw strings share one projection and
    expressions on typed values share another.
    """
    timestamp_expr = {
        f"{event_prefix}_timestamp": utc_timestamp(
            layout.value(f"{event_prefix}_date"), layout.value(f"{event_prefix}_time")
        )
    }
    validated_df = with_columns(
        layout.typed(raw, raw_record_json=_as_json(layout), **timestamp_expr),
        fingerprint=_fingerprint(_FINGERPRINT_IDS[layout.name]),
        warning_codes=warnings_expr,
        quarantine_reasons=failed_rule_codes(error_rules, "ERR:"),
    )
    return with_columns(validated_df, record_status=_RECORD_STATUS)


def judge_transactions(raw: DataFrame, parameters: Parameters) -> DataFrame:
    """Parse and validate raw transaction lines, adding errors, warnings, status and lineage."""
    source_flag_exprs = [
        f"if({has_entry('data_quality_flag', level)}, data_quality_flag, NULL)"
        for level in ("WARN:", "INFO:")
    ]
    warnings_expr = failed_rule_codes(
        TRANSACTION_WARNING_RULES, before=source_flag_exprs
    )
    return _validate_rows(
        raw, TRANSACTIONS, "order", transaction_error_rules(parameters), warnings_expr
    )


def judge_returns(raw: DataFrame, parameters: Parameters) -> DataFrame:
    """Parse and validate raw return events, adding errors, warnings, status and lineage."""
    return _validate_rows(
        raw,
        RETURNS,
        "return",
        return_error_rules(parameters),
        failed_rule_codes(RETURN_WARNING_RULES),
    )
