"""Audit queries over a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.audits import feeds, prices
from tillbook.bronze import masters
from tillbook.bronze.feeds import transactions
from tillbook.config import DEFAULT_PRICE_PERIOD
from tillbook.operators.frames import with_columns, select_columns, union_all
from tillbook.silver.profiles import dim_store
from tillbook.sources.layouts import (
    CUSTOMERS,
    FEEDS,
    PRICES,
    PRODUCTS,
    RETURNS,
    STORES,
    TRANSACTIONS,
)
from tillbook.warehouse import get_session_warehouse

_BUSINESS_KEYS = (
    (TRANSACTIONS, "record_hash"),
    (RETURNS, "return_id"),
    (STORES, "store_id"),
    (PRODUCTS, "product_id"),
    (CUSTOMERS, "customer_id"),
    (CUSTOMERS, "loyalty_card_id"),
    (PRICES, "product_id,effective_from"),
)
_FOREIGN_KEYS = {"store_id": STORES, "product_id": PRODUCTS, "customer_id": CUSTOMERS}


def audit_flag_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the percentages of OK, WARN, ERR and INFO transaction lines with the expected rates."""
    return feeds.compute_flag_rates(TRANSACTIONS.read(spark, source_dir))


def audit_attribute_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products with an inconsistent brand or private-label flag, and stores with an unexpected source system."""
    lines = TRANSACTIONS.read_typed(
        spark,
        source_dir,
        "product_id",
        "brand",
        "is_private_label",
        "store_id",
        "source_system",
    )
    inconsistencies = feeds.find_inconsistent_attributes(
        lines, dim_store(get_session_warehouse(spark, source_dir))
    )
    return select_columns(
        inconsistencies,
        "attribute_name business_key observed_values master_value line_count",
    )


def audit_store_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find transaction lines recorded outside their store's opening hours."""
    lines = feeds.find_lines_outside_opening_hours(
        *get_session_warehouse(spark, source_dir).together(transactions, dim_store)
    )
    return select_columns(
        lines,
        "record_hash basket_id store_id order_date order_time opening_window violation",
    )


def audit_promo_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the promotion calendar with daily counts of transaction lines that do not match it."""
    return feeds.count_promo_calendar_violations(
        transactions(get_session_warehouse(spark, source_dir))
    )


def audit_price_history(
    spark: SparkSession,
    source_dir: str,
    period: tuple[date, date] = DEFAULT_PRICE_PERIOD,
) -> DataFrame:
    """Check each product's price history for coverage, gaps, overlaps and overlong promotions."""
    price_history = PRICES.read_typed(
        spark,
        source_dir,
        "product_id",
        "effective_from",
        "effective_to",
        "is_promo_price",
    )
    return select_columns(
        prices.check_price_history(
            price_history, PRODUCTS.read_typed(spark, source_dir, "product_id"), *period
        ),
        "product_id in_catalogue interval_count gap_count overlap_count first_from last_to long_promo_count passed",
    )


def audit_price_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each accepted line's price with the shelf price as of its order date in the unrepaired history."""
    lines, price_history = get_session_warehouse(spark, source_dir).together(
        transactions, masters.prices.accepted
    )
    return select_columns(
        prices.join_prices_as_of(lines, price_history),
        """record_hash product_id order_date unit_price_eur matching_intervals lookup_status as_of_price_eur
        price_matches""",
    )
