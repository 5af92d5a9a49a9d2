"""Query entry points that build Gold marts from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.gold import baskets, customers, products
from tillbook.operators.frames import select_columns
from tillbook.warehouse import get_session_warehouse


def gold_basket_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per validated basket with its time, store and customer attributes, totals and segments."""
    return select_columns(
        baskets.basket_analysis.refresh(get_session_warehouse(spark, source_dir)),
        """basket_id transaction_id order_date order_timestamp order_hour weekday_number store_id store_size_class
        customer_id customer_type customer_age_group payment_type is_self_checkout coupon_applied is_promo_period
        contains_late_arrival line_item_count distinct_category_count total_units pre_discount_sales_eur
        discount_amount_eur net_sales_eur net_sales_ex_vat_eur vat_amount_eur private_label_sales_eur
        discount_rate_pct private_label_sales_share_pct revenue_per_unit_eur basket_size_segment
        basket_value_segment""",
    )


def gold_hourly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return basket metrics by hour, weekday and store size, including the customer and channel mix."""
    return select_columns(
        baskets.hourly_traffic.refresh(get_session_warehouse(spark, source_dir)),
        """order_hour weekday_number store_size_class weekday_name basket_count units_sold net_sales_eur
        discount_amount_eur average_basket_value_eur average_units_per_basket walk_in_baskets member_baskets
        registered_nonmember_baskets self_checkout_baskets promo_period_baskets coupon_baskets
        walk_in_basket_share_pct member_basket_share_pct self_checkout_basket_share_pct promo_basket_share_pct
        median_basket_value_eur""",
    )


def gold_product_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all products ranked by revenue and units sold, with an ABC class based on cumulative revenue."""
    return products.product_pareto.refresh(get_session_warehouse(spark, source_dir))


def gold_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales, basket penetration, promotion and return metrics for each validated product."""
    return select_columns(
        products.product_performance.refresh(get_session_warehouse(spark, source_dir)),
        """product_id product_name category price_band first_sales_date last_sales_date active_sales_days
        sales_basket_count units_sold discount_amount_eur net_sales_eur promo_period_sales_eur
        self_checkout_sales_eur member_sales_eur walk_in_sales_eur return_event_count returned_units
        refund_amount_eur average_days_to_return retained_sales_after_refunds_eur
        weighted_average_selling_price_eur weighted_discount_rate_pct promo_sales_share_pct refund_rate_pct
        returned_unit_rate_pct basket_penetration_pct""",
    )


def gold_leading_products(
    spark: SparkSession, source_dir: str, top_n: int = 25
) -> DataFrame:
    """Return the ``top_n`` products by revenue with their individual and cumulative revenue shares."""
    ranked = products.product_performance(get_session_warehouse(spark, source_dir))
    return select_columns(
        ranked.where(f"revenue_rank <= {top_n}"),
        """revenue_rank product_id product_name net_sales_eur revenue_share_pct cumulative_revenue_share_pct
        pareto_class""",
    )


def gold_return_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize validated returns by product and reason, with shares of the product and overall totals."""
    return select_columns(
        products.return_analysis.refresh(get_session_warehouse(spark, source_dir)),
        """product_id reason_code product_name category return_event_count returned_basket_count
        returning_customer_count returned_units refund_amount_eur average_refund_per_event_eur
        average_days_to_return first_return_date last_return_date product_return_event_share_pct
        product_returned_unit_share_pct product_refund_share_pct all_return_event_share_pct all_refund_share_pct
        reason_rank_within_product""",
    )


def gold_customer_basket_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return basket metrics for each customer with at least one purchase."""
    return select_columns(
        customers.compute_customer_basket_metrics(
            baskets.basket_analysis(get_session_warehouse(spark, source_dir))
        ),
        """customer_id lifetime_baskets active_purchase_days lifetime_units lifetime_discount_amount_eur
        lifetime_sales_eur lifetime_discount_rate_pct private_label_sales_share_pct promo_basket_share_pct
        coupon_basket_share_pct self_checkout_basket_share_pct average_basket_value_eur average_units_per_basket
        median_basket_value_eur""",
    )


def gold_customer_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all validated customers ranked by LTV net of refunds and segmented by value and recency."""
    return select_columns(
        customers.customer_ltv.refresh(get_session_warehouse(spark, source_dir)),
        """customer_id first_purchase_date last_purchase_date lifetime_baskets lifetime_sales_eur refund_amount_eur
        retained_lifetime_value_eur recency_days baskets_per_30_days overall_ltv_rank ltv_rank_top_1000
        ltv_percentile customer_segment recency_segment""",
    )
