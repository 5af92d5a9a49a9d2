"""Test itemset mining against brute force, and the forecast and return risk models on held-out synthetic sales."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.comparison import to_multiset
from tillbook.insights.forecast import backtest_demand
from tillbook.insights.itemsets import mine_frequent_itemsets
from tillbook.insights.return_risk import score_return_risk

DAYS = [date(2024, 7, 1) + timedelta(days=offset) for offset in range(300)]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(1)
    baskets = [
        sorted(
            {*rng.sample("abcdefghij", rng.randrange(1, 5)), *rng.choice(["", "abc"])}
        )
        for _ in range(200)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 8)
        for items in combinations(basket, size)
    )
    lines = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    lines += [("enormous", f"rare{i}") for i in range(400)]
    expected = [
        (
            "|".join(items),
            len(items),
            count,
            count / 201,
            count / 201 / math.prod(counts[(item,)] / 201 for item in items),
        )
        for items, count in counts.items()
        if len(items) > 1 and count >= 7
    ]
    sales_df = spark.createDataFrame(lines, "basket_id STRING, product_id STRING")
    assert max(row[1] for row in expected) >= 5
    assert to_multiset(
        mine_frequent_itemsets(sales_df, min_support=Fraction(7, 201))
    ) == to_multiset(expected)
    assert mine_frequent_itemsets(sales_df, min_support=Fraction(1)).isEmpty()


@pytest.fixture(scope="module")
def demand():
    """Generate sales for three stores that peak on Saturdays and close on Sundays, plus one opening on the last day."""
    rng = np.random.default_rng(2)
    weekday_factors = [1, 1, 1, 1, 2, 3, 0]
    rows = [
        (
            f"S{size}",
            category,
            day,
            int(rng.poisson(4 * size * weekday_factors[day.weekday()])),
        )
        for size in (1, 2, 5)
        for category in ("Larder", "Treats")
        for day in DAYS
    ]
    sales_pdf = pd.DataFrame(
        [*rows, ("NEW", "Larder", DAYS[-1], 9)],
        columns=["store_id", "category", "order_date", "quantity"],
    )
    return sales_pdf[sales_pdf.quantity > 0]


def test_forecast_beats_mean_baseline_without_data_leakage(spark, demand):
    def run_backtest(sales_pdf):
        return (
            backtest_demand(spark.createDataFrame(sales_pdf))
            .orderBy("store_id", "category", "order_date")
            .toPandas()
        )

    result_pdf = run_backtest(demand)
    is_test_day = demand.order_date >= DAYS[-28]
    assert (
        len(result_pdf) == 3 * 2 * 28
        and result_pdf.actual_units.sum() == demand.quantity[is_test_day].sum() - 9
    )
    assert result_pdf.baseline_units.sum() == pytest.approx(
        28 * demand.quantity[~is_test_day].sum() / 272
    )
    model_sse, baseline_sse = (
        ((result_pdf[column] - result_pdf.actual_units) ** 2).sum()
        for column in ("predicted_units", "baseline_units")
    )
    assert model_sse < 0.2 * baseline_sse and result_pdf.predicted_units.min() >= 0

    inflated_pdf = run_backtest(
        demand.assign(quantity=demand.quantity * np.where(is_test_day, 10, 1))
    )
    assert list(inflated_pdf.predicted_units) == pytest.approx(
        list(result_pdf.predicted_units)
    )


@pytest.mark.parametrize(("days", "pairs"), [(20, 0), (30, 6)])
def test_forecast_with_little_or_no_history(spark, demand, days, pairs):
    result_pdf = backtest_demand(
        spark.createDataFrame(demand[demand.order_date < DAYS[days]])
    ).toPandas()
    assert (
        len(result_pdf) == pairs * 28 and np.isfinite(result_pdf.predicted_units).all()
    )


def compute_risk_scores(spark, sales_pdf, return_condition):
    returns_df = (
        spark.createDataFrame(sales_pdf)
        .where(return_condition)
        .selectExpr("basket_id AS original_basket_id", "product_id")
    )
    scores_df = score_return_risk(
        spark.createDataFrame(sales_pdf.drop(columns="returned")),
        returns_df.union(returns_df),
    )
    return (
        scores_df.select(
            "basket_id", "order_date", "was_returned", "return_probability"
        )
        .orderBy("basket_id")
        .toPandas()
    )


@pytest.fixture(scope="module")
def risky_sales():
    """Generate sales where home goods have five times the return rate of food and a discount doubles the rate."""
    rng, row_count = np.random.default_rng(3), 12_000
    category = rng.choice(["Home", "Larder", "Treats"], row_count)
    discount = rng.choice([0.0, 0.0, 20.0], row_count)
    return pd.DataFrame(
        {
            "basket_id": np.arange(row_count),
            "product_id": "P",
            "order_date": rng.choice(DAYS, row_count),
            "category": category,
            "subcategory": "Any",
            "discount_pct": discount,
            "unit_price_eur": rng.uniform(0.5, 30, row_count),
            "is_private_label": False,
            "customer_type": "Walk-in",
            "returned": rng.random(row_count)
            < np.where(category == "Home", 0.2, 0.04) * np.where(discount > 0, 2, 1),
        }
    )


def test_risk_model_auc_and_calibration_on_holdout(spark, risky_sales):
    scores_pdf = compute_risk_scores(spark, risky_sales, "returned")
    assert (scores_pdf.order_date.min(), scores_pdf.order_date.max()) == (
        DAYS[-120],
        DAYS[-31],
    ) and scores_pdf.basket_id.is_unique
    positive_count = scores_pdf.was_returned.sum()
    negative_count = (~scores_pdf.was_returned).sum()
    u_statistic = (
        scores_pdf.return_probability.rank()[scores_pdf.was_returned].sum()
        - positive_count * (positive_count + 1) / 2
    )
    assert u_statistic / (positive_count * negative_count) > 0.7
    assert scores_pdf.return_probability.mean() == pytest.approx(
        scores_pdf.was_returned.mean(), rel=0.15
    )


def test_holdout_labels_do_not_leak_into_risk_model(spark, risky_sales):
    scores_pdf = compute_risk_scores(
        spark, risky_sales, f"returned AND order_date >= DATE '{DAYS[-120]}'"
    )
    assert scores_pdf.was_returned.any() and (scores_pdf.return_probability == 0).all()
