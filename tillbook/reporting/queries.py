"""Entry points that build reporting views and reports from a directory of raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import select_columns
from tillbook.operators.joins import lookup
from tillbook.reporting import reports
from tillbook.reporting.evaluation import evaluate_measures
from tillbook.reporting.headlines import dim_date, executive_kpis
from tillbook.reporting.measures import MEASURES, Rank
from tillbook.reporting.views import VIEWS, create_namespace, publish_views, read_view
from tillbook.warehouse import Warehouse, get_session_warehouse


def reporting_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date dimension, covering every date from the first to the last trusted sale or return."""
    return dim_date.refresh(get_session_warehouse(spark, source_dir))


def reporting_executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a single row of executive KPIs over all trusted sales and returns."""
    return executive_kpis.refresh(get_session_warehouse(spark, source_dir))


def _get_published_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    warehouse = get_session_warehouse(spark, source_dir)
    warehouse.ensure(*(view.source for view in VIEWS.values()))
    create_namespace(warehouse)
    publish_views(warehouse)
    return warehouse


def reporting_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the reporting views, then return the sales view joined to its dimension views."""
    warehouse = _get_published_warehouse(spark, source_dir)
    enriched_sales = sales = read_view(warehouse, "v_fact_sales").drop("brand")
    for dimension, attribute in (
        ("store", "store_size_class"),
        ("product", "brand"),
        ("customer", "gender"),
    ):
        join_key = f"{dimension}_key"
        dimension_df = read_view(warehouse, f"v_dim_{dimension}").select(
            join_key, attribute
        )
        enriched_sales = lookup(
            enriched_sales,
            dimension_df,
            on=[join_key],
            spread_by=["sales_line_key"],
            keys_from=sales,
        )
    return select_columns(
        enriched_sales,
        """basket_id product_id sales_line_key order_date order_hour store_key product_key customer_key customer_type
        quantity list_price_eur gross_sales_eur net_sales_eur is_loyalty_member is_coupon_applied store_size_class
        brand gender""",
    )


def report_slicer_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return KPI card values for every combination of the month, store and category slicers."""
    return reports.slicer_kpis(get_session_warehouse(spark, source_dir))


def report_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue with month-over-month change and year-to-date totals, per store and chain-wide."""
    return reports.revenue_trend(get_session_warehouse(spark, source_dir))


def report_store_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank stores by revenue, overall and within each category."""
    return reports.store_ranking(get_session_warehouse(spark, source_dir))


def report_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten product names by revenue, including ties, per store and chain-wide."""
    return reports.top_products(get_session_warehouse(spark, source_dir))


def report_category_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare categories on revenue, pricing, promotion mix, customer mix and returns."""
    return reports.category_scorecard(get_session_warehouse(spark, source_dir))


def report_trading_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, baskets and self-checkout share by hour and by weekday, per store and chain-wide."""
    return reports.trading_profile(get_session_warehouse(spark, source_dir))


def report_return_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute refunds and the unit return rate by year, quarter, month and day."""
    return reports.return_trend(get_session_warehouse(spark, source_dir))


def report_product_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare sales and returns per product name, numbering rows by descending return rate."""
    return reports.product_returns(get_session_warehouse(spark, source_dir))


def report_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer value and repeat purchase metrics for every combination of segment, age group and membership."""
    return reports.customer_segments(get_session_warehouse(spark, source_dir))


def report_return_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate returns by original sale period (year, quarter, month and day) and return month."""
    return reports.return_cohorts(get_session_warehouse(spark, source_dir))


def report_customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer value and repeat purchase metrics by first-purchase cohort and by last-purchase cohort."""
    return reports.customer_cohorts(get_session_warehouse(spark, source_dir))


def report_revenue_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the walk-in, promotion and self-checkout measures, sliced by the attributes they override."""
    return reports.revenue_mix(get_session_warehouse(spark, source_dir))


def report_ad_hoc_measures(
    spark: SparkSession,
    source_dir: str,
    measures: Sequence[str] | None = None,
    by: Sequence[str] = ("year_month", "store_id", "age_group"),
    where: Mapping[str, object] | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Evaluate measures with a custom grouping and filters. Defaults to all measures the grouping supports."""
    if measures is None:
        measures = [
            name
            for name, measure in MEASURES.items()
            if not isinstance(measure, Rank) or measure.among in by
        ]
    return evaluate_measures(
        get_session_warehouse(spark, source_dir), measures, by, where, totals
    )


def report_product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each sold product's revenue rank, pricing and return rate, overall and within its category."""
    measures = "product_revenue_rank revenue_eur units_sold average_selling_price discount_rate unit_return_rate"
    return evaluate_measures(
        get_session_warehouse(spark, source_dir),
        measures.split(),
        ["category", "product_id"],
        totals=["category"],
    )
