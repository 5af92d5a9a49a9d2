"""Product marts: performance scorecard, Pareto classification and return analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.amounts import rounded_ratio, percent, total
from tillbook.functions.rules import first_match
from tillbook.gold import figures
from tillbook.gold.baskets import basket_analysis
from tillbook.operators.frames import (
    unpivot,
    with_columns,
    summarize,
    with_global_aggregates,
)
from tillbook.operators.ranking import running_totals
from tillbook.silver.profiles import dim_product
from tillbook.silver.returns import fact_returns
from tillbook.silver.sales import fact_sales
from tillbook.warehouse import Warehouse, dataset

# Inclusive upper bound on cumulative revenue share, in percent, for each Pareto class.
PARETO_CLASSES = {"A - Core revenue": 80, "B - Supporting revenue": 95}
LONG_TAIL = "C - Long tail"


@dataset("gold")
def product_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales by product in one scan for all product marts. A validated basket has one line per product."""
    return summarize(
        fact_sales(warehouse),
        ["product_id"],
        first_sales_date="min(order_date)",
        last_sales_date="max(order_date)",
        active_sales_days="bigint(size(collect_set(order_date)))",
        sales_line_count="count(*)",
        sales_basket_count="count(*)",
        units_sold="sum(quantity)",
        **figures.totals(figures.SALES_AMOUNTS),
        promo_period_sales_eur=total("net_sales_eur", "is_promo_period"),
        self_checkout_sales_eur=total("net_sales_eur", "is_self_checkout"),
        member_sales_eur=total("net_sales_eur", figures.CUSTOMER_TYPES["member"]),
        walk_in_sales_eur=total("net_sales_eur", figures.CUSTOMER_TYPES["walk_in"]),
    )


def rank_catalogue(products: DataFrame, sales_metrics: DataFrame) -> DataFrame:
    """Rank all products by revenue and units sold, and assign Pareto classes. Both rankings share one sort."""
    unpivoted = unpivot(
        products.select("product_id").join(sales_metrics, "product_id", "left"),
        [
            {
                "by_revenue": "true",
                "amount": "CAST(coalesce(net_sales_eur, 0) AS DECIMAL(18, 2))",
            },
            {
                "by_revenue": "false",
                "amount": "CAST(coalesce(units_sold, 0) AS DECIMAL(18, 2))",
            },
        ],
        keep=["product_id"],
    )
    ranked = summarize(
        running_totals(
            unpivoted,
            within=["by_revenue"],
            order_by=["amount DESC", "product_id"],
            place="1L",
            so_far="amount",
        ),
        ["product_id"],
        net_sales_eur="max(amount) FILTER (WHERE by_revenue)",
        units_sold="bigint(max(amount) FILTER (WHERE NOT by_revenue))",
        revenue_rank="max(place) FILTER (WHERE by_revenue)",
        units_rank="max(place) FILTER (WHERE NOT by_revenue)",
        revenue_so_far="max(so_far) FILTER (WHERE by_revenue)",
    )
    revenue_shares = with_columns(
        with_global_aggregates(ranked, sales_metrics, all_revenue="sum(net_sales_eur)"),
        revenue_share_pct=percent("net_sales_eur", "all_revenue", 4),
        cumulative_revenue_share_pct=percent("revenue_so_far", "all_revenue", 4),
    ).drop("revenue_so_far", "all_revenue")
    pareto_rules = {
        name: f"cumulative_revenue_share_pct <= {max_pct}"
        for name, max_pct in PARETO_CLASSES.items()
    }
    return with_columns(
        revenue_shares, pareto_class=first_match(pareto_rules, LONG_TAIL)
    )


@dataset("gold")
def product_pareto(warehouse: Warehouse) -> DataFrame:
    return rank_catalogue(*warehouse.together(dim_product, product_sales))


def score_products(
    products: DataFrame,
    sales_metrics: DataFrame,
    returns: DataFrame,
    ranking: DataFrame,
    baskets: DataFrame,
) -> DataFrame:
    """Combine sales, return and ranking metrics into one row per validated product."""
    product_attributes = products.drop("seasonal_months", "source_row_count")
    scorecard = figures.join_metrics_to_dimension(
        product_attributes,
        "product_id",
        sales_metrics,
        figures.aggregate_return_metrics(returns, ["product_id"]),
    )
    scorecard = scorecard.join(
        ranking.drop("net_sales_eur", "units_sold"), "product_id"
    )
    return with_columns(
        with_global_aggregates(scorecard, baskets, total_basket_count="count(*)"),
        **figures.REFUND_METRICS,
        weighted_average_selling_price_eur=rounded_ratio("net_sales_eur", "units_sold"),
        weighted_discount_rate_pct=figures.DISCOUNT_RATE,
        basket_penetration_pct=percent("sales_basket_count", "total_basket_count", 4),
        average_units_per_product_basket=rounded_ratio(
            "units_sold", "sales_basket_count"
        ),
        promo_sales_share_pct=percent("promo_period_sales_eur", "net_sales_eur"),
        member_sales_share_pct=percent("member_sales_eur", "net_sales_eur"),
    )


@dataset("gold")
def product_performance(warehouse: Warehouse) -> DataFrame:
    inputs = warehouse.together(
        dim_product, product_sales, fact_returns, product_pareto, basket_analysis
    )
    return score_products(*inputs)


def analyse_returns(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate returns by product and reason. Window partitions stay small: a product has at most six reasons."""
    reason_metrics = figures.aggregate_return_metrics(
        returns,
        ["product_id", "reason_code"],
        returning_customer_count="count(DISTINCT customer_id)",
        first_return_date="min(return_date)",
        last_return_date="max(return_date)",
    )
    product_attributes = products.select(
        "product_id",
        "product_sk",
        "product_name",
        "category",
        "subcategory",
        "default_brand",
        "price_band",
    )
    with_totals = with_global_aggregates(
        reason_metrics.join(product_attributes, "product_id"),
        returns,
        all_events="count(*)",
        all_refunds="sum(refund_amount_eur)",
    )

    def percent_of_product_total(metric: str) -> str:
        return percent(metric, f"sum({metric}) OVER (PARTITION BY product_id)")

    return with_columns(
        with_totals,
        average_refund_per_event_eur=rounded_ratio(
            "refund_amount_eur", "return_event_count"
        ),
        product_return_event_share_pct=percent_of_product_total("return_event_count"),
        product_returned_unit_share_pct=percent_of_product_total("returned_units"),
        product_refund_share_pct=percent_of_product_total("refund_amount_eur"),
        all_return_event_share_pct=percent("return_event_count", "all_events", 4),
        all_refund_share_pct=percent("refund_amount_eur", "all_refunds", 4),
        reason_rank_within_product=(
            "row_number() OVER (PARTITION BY product_id ORDER BY return_event_count DESC, reason_code NULLS FIRST)"
        ),
        **figures.REFRESH_TIME,
    ).drop("all_events", "all_refunds")


@dataset("gold")
def return_analysis(warehouse: Warehouse) -> DataFrame:
    return analyse_returns(fact_returns(warehouse), dim_product(warehouse))
