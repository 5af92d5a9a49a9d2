"""Analytics queries over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.insights.card_groups import group_by_cards
from tillbook.insights.forecast import backtest_demand
from tillbook.insights.itemsets import mine_frequent_itemsets
from tillbook.insights.reach import estimate_reach, reach_sketches
from tillbook.insights.return_risk import score_return_risk
from tillbook.operators.frames import select_columns
from tillbook.silver.returns import fact_returns
from tillbook.silver.sales import fact_sales
from tillbook.sources.layouts import CUSTOMERS
from tillbook.warehouse import get_session_warehouse


def approx_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct basket and customer counts for every combination of month, store and category."""
    return estimate_reach(
        reach_sketches.refresh(get_session_warehouse(spark, source_dir))
    )


def loyalty_card_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer accounts, including invalid ones, into connected components by shared loyalty cards."""
    return group_by_cards(
        CUSTOMERS.read_typed(spark, source_dir, "customer_id", "loyalty_card_id")
    )


def basket_frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all product itemsets found in at least 0.5% of valid baskets, with support and lift."""
    return mine_frequent_itemsets(fact_sales(get_session_warehouse(spark, source_dir)))


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual and forecast daily units per store and category, using the last four weeks as a holdout."""
    return backtest_demand(fact_sales(get_session_warehouse(spark, source_dir)))


def return_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the return probability of recent sales lines with a model trained on older ones."""
    scored_df = score_return_risk(
        *get_session_warehouse(spark, source_dir).together(fact_sales, fact_returns)
    )
    return select_columns(
        scored_df, "record_hash product_id order_date was_returned return_probability"
    )
