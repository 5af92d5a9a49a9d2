"""Dashboard reports. Each evaluates a set of business measures over a grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.amounts import to_money
from tillbook.functions.calendar import year_month
from tillbook.operators.frames import (
    TOTAL_LABEL,
    unpivot,
    with_columns,
    merge_summaries,
    union_all,
    summarize,
    with_global_aggregates,
)
from tillbook.operators.ranking import numbered
from tillbook.reporting.evaluation import evaluate_measures
from tillbook.reporting.headlines import dim_date
from tillbook.reporting.measures import MEASURES, Sum, resolve_measure_dependencies
from tillbook.silver.profiles import dim_product, dim_store
from tillbook.silver.sales import fact_sales
from tillbook.warehouse import Warehouse

TOP_N = 10

_PERIOD_COLUMNS = ("period_level", "period_label")
_RETURN_MEASURES = ("return_events", "returned_units", "refunds_eur")
_CUSTOMER_VALUE_MEASURES = """customers customers_with_purchases one_time_customers repeat_customers lifetime_revenue_eur
    retained_value_eur repeat_customer_rate average_customer_basket average_retained_ltv""".split()


def slicer_kpis(warehouse: Warehouse) -> DataFrame:
    slicers = ["year_month", "store_id", "category"]
    measures = """revenue_eur units_sold baskets refunds_eur returned_units average_basket_value
        average_selling_price discount_rate unit_return_rate self_checkout_basket_share"""
    return evaluate_measures(warehouse, measures.split(), by=slicers, totals=slicers)


def revenue_trend(warehouse: Warehouse) -> DataFrame:
    """Return revenue for every calendar month and every store with sales, so months without sales appear as gaps."""
    measures = "revenue_eur previous_month_revenue_eur month_over_month year_to_date_revenue_eur mom_label"
    trend = evaluate_measures(
        warehouse, measures.split(), by=["store_id", "year_month"], totals=["store_id"]
    )
    stores = (
        fact_sales(warehouse)
        .selectExpr(f"explode(array(store_id, '{TOTAL_LABEL}')) AS store_id")
        .distinct()
    )
    store_months = with_global_aggregates(
        stores, dim_date(warehouse), months="collect_set(year_month)"
    )
    return store_months.selectExpr("store_id", "explode(months) AS year_month").join(
        trend, ["store_id", "year_month"], "left"
    )


def store_ranking(warehouse: Warehouse) -> DataFrame:
    measures = "revenue_eur units_sold transactions baskets average_basket_value unit_return_rate".split()
    ranked = evaluate_measures(
        warehouse,
        [*measures, "store_revenue_rank"],
        by=["category", "store_id"],
        totals=["category"],
    )
    return ranked.join(
        dim_store(warehouse).select("store_id", "city"), "store_id"
    ).selectExpr(
        "category",
        "store_id",
        "city",
        *measures,
        "store_revenue_rank AS revenue_rank",
        f"rank() OVER (PARTITION BY category ORDER BY revenue_eur DESC) <= {TOP_N} AS is_top_10",
    )


def top_products(warehouse: Warehouse) -> DataFrame:
    """Return the ``TOP_N`` product names by revenue, including ties, per store and chain-wide.

    Spark applies the rank filter before the shuffle, so each task shuffles only its local top rows.
    """
    ratios = ["average_selling_price", "discount_rate", "unit_return_rate"]
    group_columns = ["store_id", "product_name"]
    product_sales = evaluate_measures(
        warehouse,
        ["revenue_eur", "units_sold", *ratios],
        by=group_columns,
        totals=["store_id"],
    )
    window = "OVER (PARTITION BY store_id ORDER BY revenue_eur DESC)"
    top_ranked = with_columns(
        product_sales, place=f"rank() {window}", level=f"dense_rank() {window}"
    ).where(f"place <= {TOP_N}")
    return top_ranked.selectExpr(
        *group_columns,
        "revenue_eur",
        "units_sold",
        "bigint(level) AS revenue_rank",
        *ratios,
    )


def category_scorecard(warehouse: Warehouse) -> DataFrame:
    measures = """revenue_eur gross_revenue_eur discounts_eur units_sold promotion_revenue_eur
        non_promotion_revenue_eur self_checkout_revenue_eur walk_in_revenue_eur registered_revenue_eur return_events
        returned_units refunds_eur average_selling_price discount_rate promotion_revenue_share unit_return_rate"""
    return evaluate_measures(warehouse, measures.split(), by=["category"])


def trading_profile(warehouse: Warehouse) -> DataFrame:
    measures = "revenue_eur baskets self_checkout_baskets average_basket_value self_checkout_basket_share".split()
    return union_all(
        evaluate_measures(
            warehouse, measures, by=["store_id", slot_column], totals=["store_id"]
        ).selectExpr(
            "store_id", f"'{profile}' AS profile", f"{slot_column} AS slot", *measures
        )
        for profile, slot_column in (
            ("hour", "order_hour"),
            ("weekday", "day_of_week_number"),
        )
    )


def _aggregate_by_period(
    warehouse: Warehouse,
    measures: Sequence[str],
    date_column: str,
    totalled: Sequence[str] = (),
) -> DataFrame:
    """Aggregate measures by the year, quarter, month and day of ``date_column``.

    Results are also grouped by the ``totalled`` attributes, with subtotals. Facts are read once at daily grain
    and rolled up to the coarser periods. Rows with a null date are labelled '(none)'.
    """
    required_measures = resolve_measure_dependencies(measures)
    additive_measures = [
        name for name, measure in required_measures.items() if isinstance(measure, Sum)
    ]
    year_expr = f"substr(string({date_column}), 1, 4)"
    label_exprs = {
        "year": year_expr,
        "quarter": f"{year_expr} || '-Q' || quarter({date_column})",
        "month": year_month(date_column),
        "day": date_column,
    }
    period_exprs = (
        {
            "period_level": f"'{level}'",
            "period_label": f"coalesce(string({label_expr}), '(none)')",
        }
        for level, label_expr in label_exprs.items()
    )
    daily_totals = evaluate_measures(
        warehouse, additive_measures, by=[date_column, *totalled], totals=totalled
    )
    period_totals = summarize(
        unpivot(daily_totals, period_exprs, keep=[*totalled, *additive_measures]),
        [*_PERIOD_COLUMNS, *totalled],
        **{
            name: to_money(f"sum({name})") if name.endswith("_eur") else f"sum({name})"
            for name in additive_measures
        },
    )
    ratio_exprs = {
        name: measure.sql
        for name, measure in required_measures.items()
        if name not in additive_measures
    }
    return with_columns(period_totals, **ratio_exprs).select(
        *_PERIOD_COLUMNS, *totalled, *measures
    )


def return_trend(warehouse: Warehouse) -> DataFrame:
    return _aggregate_by_period(
        warehouse,
        [*_RETURN_MEASURES, "units_sold", "unit_return_rate"],
        "calendar_date",
    )


def return_cohorts(warehouse: Warehouse) -> DataFrame:
    """Aggregate returns by original sale period, in total and by return month."""
    cohort_sales = _aggregate_by_period(warehouse, ["units_sold"], "calendar_date")
    cohort_returns = _aggregate_by_period(
        warehouse, _RETURN_MEASURES, "original_order_date", totalled=["year_month"]
    )
    cohorts = merge_summaries(
        with_columns(cohort_sales, year_month=f"'{TOTAL_LABEL}'"),
        cohort_returns,
        by=[*_PERIOD_COLUMNS, "year_month"],
    )
    return with_columns(
        cohorts,
        units_sold=f"max(units_sold) OVER (PARTITION BY {', '.join(_PERIOD_COLUMNS)})",
    ).selectExpr(
        *_PERIOD_COLUMNS,
        "year_month AS return_month",
        *_RETURN_MEASURES,
        "units_sold AS cohort_units_sold",
        f"{MEASURES['unit_return_rate'].sql} AS cohort_return_rate",
    )


def customer_cohorts(warehouse: Warehouse) -> DataFrame:
    """Aggregate customer lifetime metrics by first-purchase period and by last-purchase period."""
    return union_all(
        _aggregate_by_period(
            warehouse, _CUSTOMER_VALUE_MEASURES, f"{role}_date"
        ).selectExpr(f"'{role}' AS date_role", "*")
        for role in ("first_purchase", "last_purchase")
    )


def revenue_mix(warehouse: Warehouse) -> DataFrame:
    slicers = ["customer_type", "is_promo_period", "is_self_checkout"]
    measures = """revenue_eur baskets walk_in_revenue_eur registered_revenue_eur promotion_revenue_eur
        non_promotion_revenue_eur self_checkout_revenue_eur self_checkout_baskets promotion_revenue_share
        self_checkout_basket_share"""
    mix = evaluate_measures(warehouse, measures.split(), by=slicers, totals=slicers)
    return mix.withColumnsRenamed({name: name.removeprefix("is_") for name in slicers})


def product_returns(warehouse: Warehouse) -> DataFrame:
    measures = """revenue_eur discounts_eur units_sold returned_units refunds_eur average_selling_price
        unit_return_rate""".split()
    product_metrics = evaluate_measures(warehouse, measures, by=["product_name"])
    categories = summarize(
        dim_product(warehouse), ["product_name"], category="min(category)"
    )
    enriched_metrics = product_metrics.join(categories, "product_name").select(
        "product_name", "category", *measures
    )
    return numbered(
        enriched_metrics,
        "return_rate_position",
        order_by=["unit_return_rate DESC", "product_name"],
    )


def customer_segments(warehouse: Warehouse) -> DataFrame:
    slicers = ["customer_segment", "age_group", "membership"]
    return evaluate_measures(
        warehouse,
        [*_CUSTOMER_VALUE_MEASURES, "average_baskets_per_30_days"],
        by=slicers,
        totals=slicers,
    )
