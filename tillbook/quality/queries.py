"""Data quality queries over a directory of raw tables. Failed checks are flagged in the run log and still returned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.bronze import feeds
from tillbook.config import DEFAULT_END_DATE
from tillbook.gold.customers import customer_ltv
from tillbook.gold.figures import SALES_AMOUNTS
from tillbook.gold.products import return_analysis
from tillbook.operators.frames import select_columns, summarize
from tillbook.silver.accounting import line_retries
from tillbook.silver.prices import price_review
from tillbook.silver.returns import fact_returns, returns_review
from tillbook.silver.sales import fact_sales, sales_review, voids_review
from tillbook.warehouse import Dataset, Warehouse, get_session_warehouse

_CHECK_COLUMNS = "check_name severity expected_value actual_value"


def price_review_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the affected price versions and products for each combination of review reasons."""
    versions = price_review(get_session_warehouse(spark, source_dir))
    return summarize(
        versions,
        ["review_reasons"],
        versions="count(*)",
        products="count(DISTINCT product_id)",
    )
