"""Silver-layer queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.bronze.feeds import TILL_LINES
from tillbook.config import Parameters
from tillbook.config import NEXT_EDITION
from tillbook.operators.frames import with_columns, select_columns, union_all, summarize
from tillbook.silver import (
    accounting,
    customers,
    lines,
    prices,
    profiles,
    returns,
    sales,
    terminals,
)
from tillbook.warehouse import get_session_warehouse


def silver_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per store whose snapshot rows are consistent."""
    return select_columns(
        profiles.dim_store.refresh(get_session_warehouse(spark, source_dir)),
        """store_id store_sk city district postal_code street region country_code country_name size_class
        terminal_count source_system opening_hours currency source_row_count""",
    )


def silver_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per product whose catalogue rows are consistent, with its mid price and price band."""
    return select_columns(
        profiles.dim_product.refresh(get_session_warehouse(spark, source_dir)),
        """product_id product_sk product_name category subcategory default_brand is_private_label_eligible
        price_min_eur price_max_eur catalogue_mid_price_eur price_band unit seasonal_months vat_rate
        source_row_count""",
    )


def silver_master_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stores and products excluded from their dimension because of conflicting rows."""
    warehouse = get_session_warehouse(spark, source_dir)
    stores, products = warehouse.together(
        profiles.store_review.refresh, profiles.product_review.refresh
    )
    return summarize(
        union_all(
            [
                with_columns(stores, business_key="store_id"),
                with_columns(products, business_key="product_id"),
            ]
        ),
        ["review_reason", "business_key"],
        source_row_count="sum(copies)",
        distinct_profile_count="count(*)",
        profile_hashes="sort_array(collect_list(profile_hash))",
    )


def silver_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per customer with a single profile, including age group and loyalty-card uniqueness."""
    return customers.dim_customer.refresh(get_session_warehouse(spark, source_dir))


def silver_customer_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with conflicting profiles, an implausible age or a loyalty-card issue."""
    return customers.customer_review.refresh(get_session_warehouse(spark, source_dir))


def silver_dim_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the trusted price intervals: at most one per product and day."""
    return prices.dim_price.refresh(get_session_warehouse(spark, source_dir))


def silver_price_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return price versions that are duplicated, overlap, follow a gap or do not match the catalogue."""
    return prices.price_review.refresh(get_session_warehouse(spark, source_dir))


def silver_dim_terminal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return terminals that belong to trusted stores and have consistent attributes across all lines."""
    return terminals.dim_terminal.refresh(get_session_warehouse(spark, source_dir))


def silver_terminal_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return terminals whose lines have conflicting or missing type information."""
    return terminals.terminal_review.refresh(get_session_warehouse(spark, source_dir))


def silver_dimension_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the input, trusted and review row counts for each dimension."""
    return accounting.dimension_summary.refresh(
        get_session_warehouse(spark, source_dir)
    )


def silver_transactions_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated till lines, excluding record hashes with conflicting payloads."""
    deduplicated = lines.drop_conflicts(
        lines.collapsed_lines.refresh(get_session_warehouse(spark, source_dir))
    )
    return deduplicated.select(
        *TILL_LINES.typed_columns, "source_file", "warning_codes", "source_row_count"
    )


def silver_hash_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every till line whose record hash was reused with a different payload."""
    return select_columns(
        lines.hash_conflict_review.refresh(get_session_warehouse(spark, source_dir)),
        """record_hash transaction_id basket_id product_id quantity net_revenue_eur ingestion_date source_file
        payload_hash source_row_count distinct_payload_count review_reason""",
    )


def silver_retry_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every dropped retry, with the source file and destination of its canonical row."""
    retries = accounting.line_retries.refresh(get_session_warehouse(spark, source_dir))
    return select_columns(
        with_columns(retries, retry_rank="int(retry_rank)"),
        """record_hash retry_rank transaction_id batch_id ingestion_date data_quality_flag source_file
        canonical_source_file canonical_destination duplicate_reason""",
    )


def _sorted_distinct_expr(expression: str) -> str:
    return f"sort_array(collect_set({expression}))"


_VISIT_AGGREGATES = {
    "store_ids": _sorted_distinct_expr("store_id"),
    "order_dates": _sorted_distinct_expr("string(order_date)"),
    "customer_ids": _sorted_distinct_expr("coalesce(customer_id, 'WALK_IN')"),
}


def silver_transaction_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transaction ids whose lines have conflicting visit or payment attributes, with the observed values."""
    return summarize(
        lines.transaction_conflict_review.refresh(
            get_session_warehouse(spark, source_dir)
        ),
        ["transaction_id"],
        basket_ids=_sorted_distinct_expr("basket_id"),
        **_VISIT_AGGREGATES,
        terminal_ids=_sorted_distinct_expr("pos_terminal_id"),
        distinct_context_count="count(*)",
        review_reason="any_value(review_reason)",
    )


def silver_basket_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return basket ids whose lines have conflicting visit attributes, with the observed values."""
    return summarize(
        lines.basket_conflict_review.refresh(get_session_warehouse(spark, source_dir)),
        ["basket_id"],
        transaction_ids=_sorted_distinct_expr("transaction_id"),
        **_VISIT_AGGREGATES,
        distinct_context_count="count(*)",
        review_reason="any_value(review_reason)",
    )


def silver_repeated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products that appear on multiple lines of the same basket after deduplication."""
    return summarize(
        lines.repeated_product_review.refresh(get_session_warehouse(spark, source_dir)),
        ["basket_id", "product_id"],
        line_count="count(*)",
        record_hashes=_sorted_distinct_expr("record_hash"),
        review_reason="any_value(review_reason)",
    )


def silver_fact_sales(
    spark: SparkSession, source_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return the trusted sales lines, with dimension keys, effective price, discounts and VAT."""
    return select_columns(
        sales.fact_sales.refresh(get_session_warehouse(spark, source_dir, parameters)),
        """record_hash transaction_id basket_id order_date order_timestamp arrival_delay_days is_late_arrival
        store_sk store_id terminal_sk pos_terminal_id customer_sk customer_id customer_type product_sk product_id
        price_version_sk quantity effective_list_price_eur unit_price_eur discount_pct pre_discount_sales_eur
        discount_amount_eur net_sales_eur net_sales_ex_vat_eur vat_amount_eur vat_rate effective_list_amount_eur
        unit_price_variance_eur payment_type membership_active coupon_applied is_private_label is_self_checkout
        is_promo_period is_promo_price warning_codes""",
    )


def silver_sales_review(
    spark: SparkSession, source_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return completed lines that failed validation, with all reasons. Written in the same pass as the fact table."""
    invalid_sales = sales.sales_review(
        get_session_warehouse(spark, source_dir, parameters)
    )
    return select_columns(
        with_columns(invalid_sales, effective_price_eur="effective_list_price_eur"),
        """record_hash transaction_id basket_id order_date store_id pos_terminal_id customer_id product_id quantity
        unit_price_eur discount_pct net_revenue_eur effective_price_eur review_reasons""",
    )


def silver_voids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every voided line, trusted or under review. Written in the same pass as the sales."""
    warehouse = get_session_warehouse(spark, source_dir)
    voids = union_all(
        [
            with_columns(sales.fact_voids(warehouse), review_reasons="''"),
            sales.voids_review(warehouse),
        ]
    )
    return select_columns(
        with_columns(voids, is_trusted="review_reasons = ''"),
        """record_hash transaction_id basket_id order_date store_id pos_terminal_id customer_id product_id quantity
        discount_pct net_revenue_eur review_reasons is_trusted warning_codes""",
    )


def silver_transaction_reconciliation(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return one row reconciling the accepted till lines against their six Silver destinations."""
    warehouse = get_session_warehouse(spark, source_dir)
    reconciliation = accounting.transaction_reconciliation.refresh(warehouse)
    accounting.sales_metrics.refresh(warehouse)
    return reconciliation


def silver_return_deduplication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every accepted return with its deduplication outcome: kept, exact retry or id conflict."""
    warehouse = get_session_warehouse(spark, source_dir)
    deduplicated = lines.drop_conflicts(returns.collapsed_returns.refresh(warehouse))
    retries, conflicts = warehouse.together(
        returns.return_retries.refresh, returns.return_conflict_review.refresh
    )
    routes = [
        with_columns(
            deduplicated, route="'KEPT'", retry_rank="1", distinct_payload_count="1L"
        ),
        with_columns(
            retries,
            route="duplicate_reason",
            retry_rank="int(retry_rank)",
            distinct_payload_count="1L",
        ),
        with_columns(conflicts, route="review_reason"),
    ]
    return select_columns(
        union_all(routes),
        """return_id original_basket_id product_id return_timestamp return_quantity refund_amount_eur ingestion_date
        source_file source_row_count distinct_payload_count retry_rank route""",
    )


def silver_return_linkage(
    spark: SparkSession, source_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Join each deduplicated return to its trusted sale and report its row-level validation failures."""
    linked = returns.linked_returns(
        get_session_warehouse(spark, source_dir, parameters)
    )
    return select_columns(
        with_columns(linked, sale_order_date="original_order_date"),
        """return_id original_basket_id product_id return_date return_quantity refund_amount_eur sale_order_date
        sold_quantity original_net_sales_eur sale_net_unit_price_eur base_review_reasons""",
    )


def silver_fact_returns(
    spark: SparkSession, source_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return the trusted returns: linked to a sale and cumulatively within its quantity and amount."""
    return select_columns(
        returns.fact_returns.refresh(
            get_session_warehouse(spark, source_dir, parameters)
        ),
        """return_id original_transaction_id original_basket_id store_sk store_id product_sk product_id customer_sk
        customer_id original_order_date return_date return_timestamp days_to_return arrival_delay_days
        is_late_arrival sold_quantity return_quantity net_unit_price_eur refund_amount_eur
        cumulative_return_quantity cumulative_refund_amount_eur original_net_sales_eur reason_code""",
    )


def silver_returns_review(
    spark: SparkSession, source_dir: str, parameters: Parameters | None = None
) -> DataFrame:
    """Return the returns that failed validation, with all reasons. Written in the same pass as the fact table."""
    return select_columns(
        returns.returns_review(get_session_warehouse(spark, source_dir, parameters)),
        """return_id original_basket_id product_id return_date return_quantity refund_amount_eur sold_quantity
        original_net_sales_eur cumulative_return_quantity cumulative_refund_amount_eur review_reasons""",
    )


def silver_return_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row reconciling the accepted returns against their four Silver destinations."""
    warehouse = get_session_warehouse(spark, source_dir)
    reconciliation = accounting.return_reconciliation.refresh(warehouse)
    accounting.return_metrics.refresh(warehouse)
    return reconciliation


def silver_quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return both reconciliations as metric name/value pairs for monitoring."""
    warehouse = get_session_warehouse(spark, source_dir)
    sales_metrics, return_metrics = warehouse.together(
        accounting.sales_metrics.refresh, accounting.return_metrics.refresh
    )
    metrics = union_all(
        [
            with_columns(sales_metrics, dataset_name="'sales'"),
            with_columns(return_metrics, dataset_name="'returns'"),
        ]
    )
    return select_columns(metrics, "dataset_name metric_name metric_value")
