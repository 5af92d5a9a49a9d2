"""The basket mart and its hourly traffic rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.amounts import rounded_ratio, total
from tillbook.functions.calendar import ORDER_MONTH, utc_hour
from tillbook.functions.keys import surrogate_key
from tillbook.functions.rules import first_match
from tillbook.gold import figures
from tillbook.operators.frames import with_columns, summarize
from tillbook.operators.joins import lookup
from tillbook.silver.profiles import dim_store
from tillbook.silver.sales import fact_sales
from tillbook.warehouse import Warehouse, dataset

# Segment upper bounds: product count (inclusive) and basket value in euros (exclusive).
SIZE_SEGMENTS = {"Single-item": 1, "Small": 5, "Medium": 12}
LARGEST_SIZE = "Large"
VALUE_SEGMENTS = {
    "Under EUR 10": 10,
    "EUR 10-29.99": 30,
    "EUR 30-59.99": 60,
    "EUR 60-99.99": 100,
}
HIGHEST_VALUE_SEGMENT = "EUR 100+"

# Silver validation guarantees that these columns are consistent across a basket's line items.
_BASKET_LEVEL_COLUMNS = """basket_id transaction_id order_date store_id pos_terminal_id is_self_checkout source_system
    customer_id customer_type customer_age_group customer_gender_code customer_master_is_member payment_type
    coupon_applied coupon_code""".split()


def summarize_baskets(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate validated sales to one row per basket. Low category cardinality bounds the ``collect_set``."""
    baskets = summarize(
        sales,
        _BASKET_LEVEL_COLUMNS,
        order_timestamp="min(order_timestamp)",
        **{
            column: f"max({column})"
            for column in ("terminal_type", "sales_channel", "promo_week_id")
        },
        is_promo_period="bool_or(is_promo_period)",
        max_arrival_delay_days="max(arrival_delay_days)",
        line_item_count="count(*)",
        distinct_category_count="bigint(size(collect_set(category)))",
        total_units="sum(quantity)",
        **figures.totals(figures.SALES_AMOUNTS),
        private_label_sales_eur=total("net_sales_eur", "is_private_label"),
        private_label_units="sum(if(is_private_label, quantity, 0))",
    )
    return with_columns(
        lookup(
            baskets,
            figures.select_store_attributes(stores),
            on=["store_id"],
            spread_by=["basket_id"],
            keys_from=sales,
        ),
        terminal_sk=surrogate_key("store_id", "pos_terminal_id"),
        customer_sk=surrogate_key("customer_id"),
        order_hour=utc_hour("order_timestamp"),
        **figures.date_parts("order_date"),
        contains_late_arrival="max_arrival_delay_days > 0",
        distinct_product_count="line_item_count",
        discount_rate_pct=figures.DISCOUNT_RATE,
        private_label_sales_share_pct=figures.PRIVATE_LABEL_SHARE,
        revenue_per_unit_eur=rounded_ratio("net_sales_eur", "total_units"),
        basket_size_segment=first_match(
            {
                segment: f"line_item_count <= {limit}"
                for segment, limit in SIZE_SEGMENTS.items()
            },
            LARGEST_SIZE,
        ),
        basket_value_segment=first_match(
            {
                segment: f"net_sales_eur < {limit}"
                for segment, limit in VALUE_SEGMENTS.items()
            },
            HIGHEST_VALUE_SEGMENT,
        ),
        **figures.REFRESH_TIME,
    )


@dataset("gold", partition_by=ORDER_MONTH)
def basket_analysis(warehouse: Warehouse) -> DataFrame:
    return summarize_baskets(fact_sales(warehouse), dim_store(warehouse))


@dataset("gold")
def hourly_traffic(warehouse: Warehouse) -> DataFrame:
    hourly_metrics = figures.aggregate_basket_metrics(
        basket_analysis(warehouse),
        ["order_hour", "weekday_number", "store_size_class", "weekday_name"],
        **figures.BASKET_MIX,
        units_sold="sum(total_units)",
        **figures.totals(["net_sales_eur", "discount_amount_eur"]),
    )
    return with_columns(hourly_metrics, **figures.BASKET_SHARES, **figures.REFRESH_TIME)
