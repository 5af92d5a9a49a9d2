"""Audits of the source price history, with its gaps and overlaps left in place."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillbook.bronze.feeds import ROW_NUMBER
from tillbook.functions.rules import first_match
from tillbook.operators.frames import with_columns, summarize, fill_nulls_with_zero
from tillbook.operators.intervals import summarize_intervals, build_timeline
from tillbook.operators.joins import (
    ConditionalLookup,
    lookup,
    materialize_for_size_estimate,
)

MAX_OFFER_DAYS = 7

_PRICE_INTERVAL_COLUMNS = ("product_id", "effective_from", "effective_to")


def check_price_history(
    prices: DataFrame, products: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Check that each product's typed price rows cover the period with no gaps, overlaps or overlong promotions.

    Each row is compared with the previous one. When several rows have the same dates, the first is compared with
    the previous interval and the rest with the preceding duplicate.
    """
    dated_prices = prices.where(
        "product_id != '' AND isnotnull(effective_from) AND isnotnull(effective_to)"
    )

    def count_by_start_offset(offset_comparison: str) -> str:
        first_row_count = (
            f"count_if(datediff(effective_from, previous_end) {offset_comparison})"
        )
        duplicate_count = f"sum(if(datediff(effective_from, effective_to) {offset_comparison}, span_rows - 1, 0))"
        return f"{first_row_count} + {duplicate_count}"

    violation_counts = {
        "gap_count": count_by_start_offset("> 1"),
        "overlap_count": count_by_start_offset("< 1"),
        "long_promo_count": f"sum(if(datediff(effective_to, effective_from) >= {MAX_OFFER_DAYS}, offers, 0))",
    }
    history_stats = summarize(
        summarize_intervals(
            dated_prices, *_PRICE_INTERVAL_COLUMNS, offers="count_if(is_promo_price)"
        ),
        ["product_id"],
        interval_count="sum(span_rows)",
        first_from="min(effective_from)",
        last_to="max_by(effective_to, struct(effective_from, effective_to))",
        **violation_counts,
    )
    catalogue_counts = summarize(
        products.where("product_id != ''"), ["product_id"], listings="count(*)"
    )
    return with_columns(
        fill_nulls_with_zero(
            history_stats.join(catalogue_counts, "product_id", "full"),
            ["interval_count", *violation_counts],
        ),
        in_catalogue="isnotnull(listings)",
        passed=f"first_from <=> DATE '{start_date}' AND last_to <=> DATE '{end_date}' AND {' + '.join(violation_counts)} = 0",
    )


def join_prices_as_of(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each line to the shelf price in effect on its order date.

    A sweep-line pass splits each product's history into constant periods, at most one per calendar day. They do not
    overlap, so each line matches at most one. The first period also matches lines dated before the history starts.
    """
    window_spec = "OVER (PARTITION BY product_id ORDER BY day)"
    status_rules = {
        "BEFORE_HISTORY": "isnull(latest)",
        "COVERAGE_GAP": "latest.effective_to < day",
    }
    periods = build_timeline(
        prices, *_PRICE_INTERVAL_COLUMNS, "effective_price_eur"
    ).selectExpr(
        "product_id",
        "day AS period_start",
        f"lead(day) {window_spec} AS next_period_start",
        f"isnull(lag(day) {window_spec}) AS is_first_period",
        f"{first_match(status_rules, 'FOUND')} AS period_status",
        "open_count",
        "if(latest.effective_to >= day, latest.effective_price_eur, NULL) AS latest_price",
        "if(open_count = 1, CAST(open_total AS DECIMAL(10, 2)), NULL) AS sole_price",
    )
    period_started = "order_date >= period_start"
    join_condition = f"({period_started} OR is_first_period) AND (order_date < next_period_start OR isnull(next_period_start))"
    missing_price_rules = {
        "NO_HISTORY": "isnull(period_start)",
        "BEFORE_HISTORY": f"NOT {period_started}",
    }
    price_matches = f"({period_started} AND sole_price = unit_price_eur) IS TRUE"
    return with_columns(
        lookup(
            lines,
            ConditionalLookup(materialize_for_size_estimate(periods), join_condition),
            on=["product_id"],
            spread_by=[ROW_NUMBER],
        ),
        matching_intervals=f"if({period_started}, open_count, 0)",
        lookup_status=f"coalesce({first_match(missing_price_rules)}, period_status)",
        as_of_price_eur=f"if({period_started}, latest_price, NULL)",
        price_matches=f"if(contains(data_quality_flag, 'PRICE_'), NULL, {price_matches})",
    ).drop(*periods.drop("product_id").columns)
