"""Customer lifetime value (LTV), ranked globally without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.amounts import to_money, rounded_ratio, percent, total
from tillbook.functions.rules import first_match
from tillbook.gold import figures
from tillbook.gold.baskets import basket_analysis
from tillbook.operators.frames import with_columns, summarize, with_global_aggregates
from tillbook.operators.ranking import numbered
from tillbook.silver.customers import dim_customer
from tillbook.silver.returns import fact_returns
from tillbook.warehouse import Warehouse, dataset

TOP_CUSTOMERS = 1000

# Inclusive segment upper bounds: LTV rank percentile and days since the last purchase.
VALUE_SEGMENTS = {"Champion": 1, "High Value": 10, "Loyal": 30, "Developing": 60}
LOWEST_VALUE = "Low Activity"
RECENCY_SEGMENTS = {
    "Active - 30 days": 30,
    "Warm - 31 to 90 days": 90,
    "Cooling - 91 to 180 days": 180,
}
LEAST_RECENT_SEGMENT = "At Risk - 181+ days"

_BASKET_FLAGS = {
    "promo": "is_promo_period",
    "coupon": "coupon_applied",
    "self_checkout": "is_self_checkout",
}


def compute_customer_basket_metrics(baskets: DataFrame) -> DataFrame:
    """Aggregate baskets to one row per purchasing customer in a single pass. The ``collect_set`` is bounded by
    the date range, and the median uses ``percentile_approx``, which is exact up to thousands of baskets.
    """
    customer_metrics = summarize(
        baskets.where("isnotnull(customer_id)"),
        ["customer_id"],
        first_purchase_date="min(order_date)",
        last_purchase_date="max(order_date)",
        active_purchase_days="bigint(size(collect_set(order_date)))",
        lifetime_baskets="count(*)",
        lifetime_units="sum(total_units)",
        lifetime_sales_eur=total("net_sales_eur"),
        **{
            f"lifetime_{amount}": total(amount)
            for amount in (
                "pre_discount_sales_eur",
                "discount_amount_eur",
                "private_label_sales_eur",
            )
        },
        **{
            f"{kind}_baskets": f"count_if({flag})"
            for kind, flag in _BASKET_FLAGS.items()
        },
        **figures.BASKET_AVERAGES,
        median_basket_value_eur="percentile_approx(net_sales_eur, 0.5)",
    )
    return with_columns(
        customer_metrics,
        lifetime_discount_rate_pct=percent(
            "lifetime_discount_amount_eur", "lifetime_pre_discount_sales_eur"
        ),
        private_label_sales_share_pct=percent(
            "lifetime_private_label_sales_eur", "lifetime_sales_eur"
        ),
        **{
            f"{kind}_basket_share_pct": percent(f"{kind}_baskets", "lifetime_baskets")
            for kind in _BASKET_FLAGS
        },
    )


def compute_customer_value(
    customers: DataFrame, baskets: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute LTV per validated customer. Customers with no purchases are included in ranks and percentiles."""
    customer_metrics = figures.join_metrics_to_dimension(
        customers.drop("is_loyalty_card_unique", "source_row_count"),
        "customer_id",
        compute_customer_basket_metrics(baskets),
        figures.aggregate_return_metrics(
            returns.where("isnotnull(customer_id)"), ["customer_id"]
        ),
    )
    ranked = numbered(
        with_columns(
            customer_metrics,
            retained_lifetime_value_eur=to_money(
                "lifetime_sales_eur - refund_amount_eur"
            ),
            observed_customer_lifetime_days="datediff(last_purchase_date, first_purchase_date)",
        ),
        "overall_ltv_rank",
        order_by=[
            "retained_lifetime_value_eur DESC",
            "lifetime_sales_eur DESC",
            "customer_id",
        ],
    )
    ranked = with_global_aggregates(
        ranked, customers, other_customers="greatest(count(*) - 1, 1)"
    )
    ranked = with_global_aggregates(
        ranked, baskets, latest_order_date="max(order_date)"
    )

    recency = "datediff(latest_order_date, last_purchase_date)"
    ltv_rules = {
        name: f"100 * (overall_ltv_rank - 1) <= {max_pct} * other_customers"
        for name, max_pct in VALUE_SEGMENTS.items()
    }
    recency_rules = {
        name: f"{recency} <= {max_days}" for name, max_days in RECENCY_SEGMENTS.items()
    }
    return with_columns(
        ranked,
        recency_days=recency,
        refund_rate_pct=percent("refund_amount_eur", "lifetime_sales_eur"),
        baskets_per_30_days=rounded_ratio(
            "30 * lifetime_baskets", "greatest(observed_customer_lifetime_days, 30)", 3
        ),
        ltv_rank_top_1000=f"if(overall_ltv_rank <= {TOP_CUSTOMERS}, overall_ltv_rank, NULL)",
        ltv_percentile=percent("overall_ltv_rank - 1", "other_customers", 4),
        customer_segment=first_match(
            {"No Purchase": "lifetime_baskets = 0", **ltv_rules}, LOWEST_VALUE
        ),
        recency_segment=first_match(
            {"Never Purchased": "lifetime_baskets = 0", **recency_rules},
            LEAST_RECENT_SEGMENT,
        ),
    ).drop("other_customers", "latest_order_date")


@dataset("gold")
def customer_ltv(warehouse: Warehouse) -> DataFrame:
    return compute_customer_value(
        *warehouse.together(dim_customer, basket_analysis, fact_returns)
    )
