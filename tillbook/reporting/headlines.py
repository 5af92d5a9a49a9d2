"""The date dimension shared by the sales and returns facts, and the single-row executive KPI summary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.amounts import rounded_ratio, total
from tillbook.functions.calendar import calendar_fields
from tillbook.gold.figures import REFUND_METRICS, CUSTOMER_TYPES
from tillbook.operators.frames import (
    with_columns,
    alias_expressions,
    merge_summaries,
    summarize,
)
from tillbook.silver.returns import fact_returns
from tillbook.silver.sales import fact_sales
from tillbook.warehouse import Warehouse, dataset


@dataset("gold")
def dim_date(warehouse: Warehouse) -> DataFrame:
    """Build one row per date from the first to the last sale or return, including dates with no activity."""
    sales, returns = warehouse.together(fact_sales, fact_returns)
    event_dates = sales.selectExpr("order_date AS day").union(
        returns.select("return_date")
    )
    date_spine = summarize(event_dates, days="sequence(min(day), max(day))").selectExpr(
        "explode(days) AS day"
    )
    return date_spine.select(*alias_expressions(**calendar_fields("day")))


@dataset("gold")
def executive_kpis(warehouse: Warehouse) -> DataFrame:
    """Aggregate trusted sales and returns into a single row of KPIs.

    Only IDs are shuffled to count baskets. A trusted basket has exactly one transaction and at most one customer.
    """
    sales, returns = warehouse.together(fact_sales, fact_returns)
    basket_metrics = summarize(
        summarize(
            sales, ["basket_id", "customer_id", "is_self_checkout"], lines="count(*)"
        ),
        sales_line_count="coalesce(sum(lines), 0)",
        transaction_count="count(*)",
        basket_count="count(*)",
        identified_customer_count="count(DISTINCT customer_id)",
    )
    sales_metrics = summarize(
        sales,
        units_sold="sum(quantity)",
        gross_sales_eur=total("pre_discount_sales_eur"),
        discount_amount_eur=total("discount_amount_eur"),
        net_sales_eur=total("net_sales_eur"),
        **{
            f"{customer_type}_sales_eur": total("net_sales_eur", condition)
            for customer_type, condition in CUSTOMER_TYPES.items()
        },
        registered_customer_sales_eur=total("net_sales_eur", "isnotnull(customer_id)"),
        promotion_sales_eur=total("net_sales_eur", "is_promo_period"),
        self_checkout_sales_eur=total("net_sales_eur", "is_self_checkout"),
        first_sales_date="min(order_date)",
        latest_sales_date="max(order_date)",
    )
    sales_metrics = with_columns(
        merge_summaries(basket_metrics, sales_metrics),
        average_basket_value_eur=rounded_ratio("net_sales_eur", "basket_count"),
    )
    return_metrics = summarize(
        returns,
        return_event_count="count(*)",
        returned_units="coalesce(sum(return_quantity), 0)",
        refund_amount_eur=total("refund_amount_eur"),
    )
    refund_exprs = {
        name: REFUND_METRICS[name]
        for name in ("returned_unit_rate_pct", "retained_sales_after_refunds_eur")
    }
    kpis = with_columns(merge_summaries(sales_metrics, return_metrics), **refund_exprs)
    return kpis.select(sorted(kpis.columns, key=lambda name: name.endswith("_date")))
