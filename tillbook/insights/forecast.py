"""Daily demand forecast per store and category.

The forecast multiplies the store-category base level by a weekday factor and a category promotion factor.
Each is a ratio of totals, so the model is fitted in one aggregation regardless of data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.calendar import is_promo_day
from tillbook.operators.frames import with_columns, summarize, with_global_aggregates
from tillbook.sources.scratch import materialize

TEST_DAYS = 28

# Sales line count at which store-category and category-level weekly seasonality are weighted equally.
_SHRINKAGE_PRIOR_LINES = 1000


def _aggregate_by_weekday(agg_expr: str) -> str:
    """Build a seven-element array of ``agg_expr`` evaluated per weekday, starting with Monday."""
    values = (
        f"coalesce({agg_expr} FILTER (WHERE weekday(order_date) = {day}), 0)"
        for day in range(7)
    )
    return f"array({', '.join(values)})"


def _build_training_calendar(sales: DataFrame, test_days: int) -> DataFrame:
    """Return one row with the training cutoff, total training days, and training and promotion days per weekday."""
    date_range = summarize(
        sales,
        first_day="min(order_date)",
        cutoff=f"date_sub(max(order_date), {test_days})",
    )
    training_dates = date_range.where("first_day <= cutoff").selectExpr(
        "explode(sequence(first_day, cutoff)) AS order_date"
    )
    return summarize(
        with_columns(training_dates, is_promo=is_promo_day("order_date")),
        cutoff="max(order_date)",
        training_days="count(*)",
        weekdays=_aggregate_by_weekday("count(*)"),
        promo_weekdays=_aggregate_by_weekday("count_if(is_promo)"),
    )


def backtest_demand(sales: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast the last ``test_days`` days from earlier data, returning predictions, actuals and a flat baseline."""
    calendar = materialize(
        _build_training_calendar(sales, test_days), "training-calendar"
    )
    calendar_aggs = {name: f"max({name})" for name in calendar.columns}
    daily_sales = summarize(
        sales,
        ["store_id", "category", "order_date"],
        units="sum(quantity)",
        lines="count(*)",
    )
    training_sales = with_global_aggregates(
        daily_sales, calendar, **calendar_aggs
    ).where("order_date <= cutoff")
    store_category_totals = summarize(
        training_sales,
        ["store_id", "category"],
        units="sum(units)",
        lines="sum(lines)",
        promo_units=f"sum(if({is_promo_day('order_date')}, units, 0))",
        weekday_units=_aggregate_by_weekday("sum(units)"),
    )

    # Each category has one row per store here, which bounds the window partition size.
    def share_of_category_units(metric: str) -> str:
        return f"sum({metric}) OVER (PARTITION BY category) / sum(units) OVER (PARTITION BY category)"

    model = with_columns(
        with_global_aggregates(store_category_totals, calendar, **calendar_aggs),
        own_weight=f"lines / (lines + {_SHRINKAGE_PRIOR_LINES})",
        category_shares=f"array({', '.join(share_of_category_units(f'weekday_units[{day}]') for day in range(7))})",
        promo_share=share_of_category_units("promo_units"),
    )
    share_without_uplift = " + ".join(
        f"coalesce(category_shares[{day}] * try_divide(promo_weekdays[{day}], weekdays[{day}]), 0)"
        for day in range(7)
    )
    forecast_grid = model.selectExpr(
        "*",
        f"{share_without_uplift} AS neutral_share",
        f"explode(sequence(date_add(cutoff, 1), date_add(cutoff, {test_days}))) AS order_date",
    )
    weekday = "weekday(order_date)"
    weekday_total = f"own_weight * weekday_units[{weekday}] + (1 - own_weight) * units * category_shares[{weekday}]"
    uplift = (
        f"CASE WHEN promo_weekdays = weekdays THEN 1 WHEN {is_promo_day('order_date')}"
        " THEN try_divide(promo_share, neutral_share) ELSE try_divide(1 - promo_share, 1 - neutral_share) END"
    )
    expected_units = f"coalesce(try_divide({weekday_total}, weekdays[{weekday}]), units / training_days)"
    actuals = daily_sales.selectExpr(
        "store_id", "category", "order_date", "units AS sold"
    )
    return forecast_grid.join(
        actuals, ["store_id", "category", "order_date"], "left"
    ).selectExpr(
        "store_id",
        "category",
        "order_date",
        "coalesce(sold, 0) AS actual_units",
        "units / training_days AS baseline_units",
        f"greatest({expected_units} * coalesce({uplift}, 1), 0) AS predicted_units",
    )
