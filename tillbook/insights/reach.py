"""Approximate distinct basket and customer counts for any slice, computed from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.calendar import ORDER_MONTH
from tillbook.operators.frames import with_columns, summarize, summarize_with_totals
from tillbook.silver.sales import fact_sales
from tillbook.warehouse import Warehouse, dataset

CUBE_DIMENSIONS = ("year_month", "store_id", "category")

# A sketch has 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


@dataset("gold")
def reach_sketches(warehouse: Warehouse) -> DataFrame:
    """Build HyperLogLog sketches of baskets and customers per month, store and category."""
    return summarize(
        with_columns(fact_sales(warehouse), year_month=ORDER_MONTH),
        CUBE_DIMENSIONS,
        sales_line_count="count(*)",
        baskets=f"hll_sketch_agg(basket_id, {_SKETCH_PRECISION})",
        customers=f"hll_sketch_agg(customer_id, {_SKETCH_PRECISION})",
    )


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts for every combination of the cube dimensions, without rescanning sales lines."""
    return summarize_with_totals(
        sketches_df,
        CUBE_DIMENSIONS,
        CUBE_DIMENSIONS,
        sales_line_count="sum(sales_line_count)",
        approx_baskets="hll_sketch_estimate(hll_union_agg(baskets))",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
    )
