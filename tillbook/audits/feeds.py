"""Validate the source feeds against their data contracts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tillbook.bronze.feed_rules import RETRY_FLAG
from tillbook.bronze.feeds import ROW_NUMBER
from tillbook.functions.calendar import (
    WEEKDAYS,
    is_promo_day,
    is_sunday,
    promo_week_id,
    weekday_name,
)
from tillbook.functions.parsing import decimal, matches
from tillbook.functions.rules import first_match, is_missing
from tillbook.operators.frames import unpivot, with_columns, union_all, summarize
from tillbook.operators.joins import sifted_lookup
from tillbook.sources.layouts import RETURNS
from tillbook.sources.scratch import materialize

# Contracted percentage of transaction lines per severity, and the allowed deviation in percentage points.
EXPECTED_FLAG_RATES = {
    "ok": Decimal("97.2"),
    "warn": Decimal("1.5"),
    "err": Decimal("0.9"),
    "info": Decimal("0.4"),
}
RATE_TOLERANCE = Decimal("0.75")

WALK_IN_SHARE_RANGE = (Decimal("0.08"), Decimal("0.12"))
REFUND_TOLERANCE_EUR = Decimal("0.011")


def compute_flag_rates(lines: DataFrame) -> DataFrame:
    """Compute the percentage of lines per severity, using the most severe entry in each source quality flag."""
    highest_severity = first_match(
        {
            severity: f"contains(data_quality_flag, '{severity.upper()}')"
            for severity in ("err", "warn", "info")
        },
        "ok",
    )
    counts = summarize(
        lines.selectExpr(f"{highest_severity} AS row_class"),
        all_lines="greatest(count(*), 1)",
        **{
            severity: f"count_if(row_class = '{severity}')"
            for severity in EXPECTED_FLAG_RATES
        },
    )
    return unpivot(
        counts,
        (
            {
                "row_class": f"'{severity}'",
                "row_count": severity,
                "observed_pct": f"100 * {severity} / all_lines",
                "expected_pct": f"double({expected_pct})",
                "passed": f"abs(100 * {severity} - {expected_pct} * all_lines) <= {RATE_TOLERANCE} * all_lines",
            }
            for severity, expected_pct in EXPECTED_FLAG_RATES.items()
        ),
    )


def _count_violations(
    df: DataFrame, check_name: str, violation_condition: str, weight: str = "1"
) -> DataFrame:
    return summarize(
        df,
        check_name=f"'{check_name}'",
        checked_count=f"coalesce(sum({weight}), 0)",
        observed_count=f"coalesce(sum({weight}) FILTER (WHERE {violation_condition}), 0)",
    )


def run_acceptance_checks(lines: DataFrame, raw_returns: DataFrame) -> DataFrame:
    """Run five checks on typed transaction lines and raw returns. Return unit prices keep all four decimal places."""
    baskets = summarize(
        lines.where("basket_id != ''"),
        ["basket_id"],
        is_walk_in="bool_or(isnull(customer_id))",
    )
    contexts = lines.select(
        "transaction_id", "basket_id", "store_id", "order_date", "customer_id"
    ).distinct()
    transactions = summarize(
        contexts.where("transaction_id != ''"), ["transaction_id"], contexts="count(*)"
    )
    hash_counts = summarize(
        lines,
        ["record_hash"],
        copies="count(*)",
        marked=f"count_if(contains(data_quality_flag, '{RETRY_FLAG}'))",
    )
    returns = RETURNS.typed(
        raw_returns, paid_per_unit=decimal(18, 4).read("trim(net_unit_price_eur)")
    )
    checks = union_all(
        [
            _count_violations(lines, "no_sundays", is_sunday("order_date")),
            _count_violations(baskets, "walk_in_rate", "is_walk_in"),
            _count_violations(transactions, "transaction_context", "contexts > 1"),
            _count_violations(
                hash_counts,
                "orphan_retries",
                f"copies = 1 OR {is_missing('record_hash')}",
                weight="marked",
            ),
            _count_violations(
                returns,
                "over_refunds",
                f"refund_amount_eur - paid_per_unit * return_quantity > {REFUND_TOLERANCE_EUR}",
            ),
        ]
    )
    min_walk_ins, max_walk_ins = (
        f"{share} * checked_count" for share in WALK_IN_SHARE_RANGE
    )
    share_in_range = f"checked_count > 0 AND observed_count BETWEEN {min_walk_ins} AND {max_walk_ins}"
    return with_columns(
        checks,
        passed=f"if(check_name = 'walk_in_rate', {share_in_range}, observed_count = 0)",
    )


# Attributes that must be constant per business key, mapped to that key.
_STABLE_ATTRIBUTES = {
    "brand": "product_id",
    "is_private_label": "product_id",
    "source_system": "store_id",
}


def find_inconsistent_attributes(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Find business keys whose typed lines have multiple values for an attribute or differ from the store master."""
    attribute_values = unpivot(
        lines,
        (
            {
                "attribute_name": f"'{attribute}'",
                "business_key": key,
                "observed": f"string({attribute})",
            }
            for attribute, key in _STABLE_ATTRIBUTES.items()
        ),
    ).where("business_key != '' AND observed != ''")
    values_by_key = summarize(
        summarize(attribute_values, attribute_values.columns, lines="count(*)"),
        ["attribute_name", "business_key"],
        observed_values="sort_array(collect_list(observed))",
        line_count="sum(lines)",
    )
    master_values = stores.selectExpr(
        "'source_system' AS attribute_name",
        "store_id AS business_key",
        "source_system AS master_value",
    )
    joined = values_by_key.join(
        master_values, ["attribute_name", "business_key"], "left"
    )
    return joined.where(
        "size(observed_values) > 1 OR observed_values[0] != master_value"
    )


def find_lines_outside_opening_hours(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Find accepted lines recorded while their store was closed. The hours JSON is parsed per store, not per line.

    The lookup only holds hours in which a store is fully or partly closed, so most lines are never shuffled.
    """
    weekdays = tuple(name.lower() for name in WEEKDAYS)
    opening_windows = unpivot(
        stores,
        (
            {
                "weekday": f"'{day}'",
                "opening_window": f"get_json_object(opening_hours, '$.{day}')",
            }
            for day in weekdays
        ),
        keep=["store_id"],
    )
    full_day_rules = {
        "CLOSED_DAY": "coalesce(opening_window, 'closed') = 'closed'",
        "UNREADABLE_HOURS": f"NOT {matches('opening_window', '[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}')}",
    }
    time_of_day_rules = {
        "BEFORE_OPENING": "left(order_time, 5) < left(opening_window, 5)",
        "AFTER_CLOSING": "left(order_time, 5) >= right(opening_window, 5)",
    }
    store_hours = with_columns(
        opening_windows, violation=first_match(full_day_rules)
    ).selectExpr(
        "*",
        "explode(transform(sequence(0, 23), hour -> lpad(string(hour), 2, '0'))) AS clock_hour",
    )
    is_partly_closed = "clock_hour || ':00' < left(opening_window, 5) OR clock_hour || ':59' >= right(opening_window, 5)"
    lines_with_hours = sifted_lookup(
        with_columns(
            lines,
            weekday=weekday_name("order_date", weekdays),
            clock_hour="left(order_time, 2)",
        ),
        materialize(
            store_hours.where(f"isnotnull(violation) OR {is_partly_closed}"),
            "shut-hours",
        ),
        on=["store_id", "weekday", "clock_hour"],
        spread_by=[ROW_NUMBER],
    ).drop("clock_hour")
    return with_columns(
        lines_with_hours,
        violation=f"coalesce(violation, {first_match(time_of_day_rules)})",
    ).where("isnotnull(violation)")


def count_promo_calendar_violations(lines: DataFrame) -> DataFrame:
    """Count accepted lines per day whose promotion flag or week ID does not match the promotion calendar."""
    promo_counts = with_columns(
        summarize(
            lines, ["order_date", "is_promo_period", "promo_week_id"], lines="count(*)"
        ),
        is_promo_day=is_promo_day("order_date"),
        expected_week_id=promo_week_id("order_date"),
    )
    return summarize(
        promo_counts,
        ["order_date", "is_promo_day", "expected_week_id"],
        line_count="sum(lines)",
        wrong_flag_lines="sum(if(is_promo_period = is_promo_day, 0, lines))",
        wrong_week_lines="sum(if(promo_week_id = expected_week_id, 0, lines))",
    )
