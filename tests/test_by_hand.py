"""Tests for measures, reports and classification thresholds against hand-calculated values on small datasets."""

from decimal import Decimal

import pytest

from tests import shop
from tests.comparison import to_multiset
from tillbook.gold.customers import customer_ltv
from tillbook.gold.products import rank_catalogue
from tillbook.reporting import reports
from tillbook.reporting.evaluation import evaluate_measures
from tillbook.reporting.measures import MEASURES
from tillbook.warehouse import get_session_warehouse

WALK_IN = {"customer_id": None, "membership_active": "False"}
SELF_CHECKOUT = {
    "pos_terminal_id": "TILL-2",
    "terminal_type": "SELF_CHECKOUT",
    "is_self_checkout": "True",
}


def units(name, count, visit=None, **changes):
    """Build a transaction line for ``count`` units at a net unit price of 2.25 (2.50 with 10% off)."""
    return shop.line(
        name, visit, quantity=str(count), net_revenue_eur=str(count * 2.25), **changes
    )


@pytest.fixture(scope="module")
def spring(spark, tmp_path_factory):
    """Build a warehouse with revenue of 45.00 in January, none in February, 18.00 in March and 27.00 in April (three baskets)."""
    april = {"order_date": "2025-04-01"}
    lines = [
        units("january", 20, order_date="2025-01-31"),
        units("march", 4),
        units("march, other product", 4, "march", product_id="P2"),
        units("promoted", 4, **april, is_promo_period="True"),
        units("other product", 2, "promoted", **april, product_id="P2"),
        units("walk-in", 5, **april, **WALK_IN, **SELF_CHECKOUT, store_id="S2"),
        units("once", 1, **april, customer_id="C2", membership_active="False"),
    ]
    two_unit_return = {"return_quantity": "2", "refund_amount_eur": "4.50"}
    tables_dir = shop.write_tables(
        tmp_path_factory.mktemp("spring"),
        lines,
        [
            shop.taken_back("soon", "march"),
            shop.taken_back(
                "later", "march", return_date="2025-04-02", **two_unit_return
            ),
        ],
        stores=[shop.store("S1"), shop.store("S2")],
        customers=[
            shop.customer(customer_id) for customer_id in ("C1", "C2", "never buys")
        ],
        products=[shop.product("P1"), shop.product("P2")],
        prices=[shop.price("P1"), shop.price("P2")],
    )
    return get_session_warehouse(spark, tables_dir)


def test_all_38_measures(spring):
    expected = {
        "revenue_eur": 27,
        "gross_revenue_eur": 30,
        "discounts_eur": 3,
        "units_sold": 12,
        "baskets": 3,
        "transactions": 3,
        "average_basket_value": 9,
        "average_selling_price": 2.25,
        "discount_rate": 0.1,
        "walk_in_revenue_eur": 11.25,
        "registered_revenue_eur": 15.75,
        "promotion_revenue_eur": 9,
        "non_promotion_revenue_eur": 18,
        "promotion_revenue_share": 1 / 3,
        "self_checkout_revenue_eur": 11.25,
        "self_checkout_baskets": 1,
        "self_checkout_basket_share": 1 / 3,
        "refunds_eur": 4.5,
        "returned_units": 2,
        "return_events": 1,
        "unit_return_rate": 1 / 6,
        "previous_month_revenue_eur": 18,
        "year_to_date_revenue_eur": 90,
        "month_over_month": 0.5,
        "mom_percentage": 0.5,
        "mom_label": "▲ 50.0% MoM",
        "customers": 3,
        "customers_with_purchases": 2,
        "one_time_customers": 1,
        "repeat_customers": 1,
        "repeat_customer_rate": 0.5,
        "lifetime_revenue_eur": 78.75,
        "retained_value_eur": 72,
        "average_customer_basket": 78.75 / 4,
        "average_retained_ltv": 36,
        "average_baskets_per_30_days": (1.5 + 1) / 2,
    }
    actual = evaluate_measures(
        spring, list(expected), where={"year_month": "2025-04"}
    ).first()
    actual = {
        name: float(value) if isinstance(value, Decimal) else value
        for name, value in actual.asDict().items()
    }
    assert actual == pytest.approx(expected)
    rank_measures = ["store_revenue_rank", "product_revenue_rank"]
    assert sorted(
        evaluate_measures(spring, rank_measures, ["store_id", "product_id"]).collect()
    ) == [
        ("S1", "P1", 1, 1),
        ("S1", "P2", 1, 2),
        ("S2", "P1", 2, 1),
    ]
    assert {*expected, *rank_measures} == set(MEASURES)


def test_measure_overrides_filter_context_only_on_its_own_column(spring):
    by_type_df = evaluate_measures(spring, ["walk_in_revenue_eur"], ["customer_type"])
    assert dict(by_type_df.collect()) == dict.fromkeys(
        ["Walk-in", "Loyalty Member", "Registered Non-member"], 11.25
    )
    measures = ["revenue_eur", "registered_revenue_eur", "promotion_revenue_eur"]
    assert evaluate_measures(
        spring, measures, where={"customer_type": "Walk-in"}
    ).collect() == [(11.25, 78.75, None)]


def test_revenue_trend_has_null_revenue_for_month_without_sales(spring):
    trend_df = (
        reports.revenue_trend(spring).where("store_id = '(all)'").drop("store_id")
    )
    assert sorted(trend_df.collect()) == [
        ("2025-01", 45, None, None, 45, None),
        ("2025-02", None, 45, -1, 45, "▼ 100.0% MoM"),
        ("2025-03", 18, None, None, 63, None),
        ("2025-04", 27, 18, 0.5, 90, "▲ 50.0% MoM"),
    ]


def test_cohorts_group_returns_by_sale_date_and_customers_by_first_or_last_purchase(
    spring,
):
    return_cohorts_df = (
        reports.return_cohorts(spring)
        .where("period_level = 'month'")
        .drop("period_level", "refunds_eur")
    )
    assert sorted(return_cohorts_df.collect()) == [
        ("2025-01", "(all)", None, None, 20, None),
        ("2025-03", "(all)", 2, 3, 8, 0.375),
        ("2025-03", "2025-03", 1, 1, 8, 0.125),
        ("2025-03", "2025-04", 1, 2, 8, 0.25),
        ("2025-04", "(all)", None, None, 12, None),
    ]
    customer_cohorts_df = reports.customer_cohorts(spring).where(
        "period_level = 'quarter'"
    )
    assert sorted(
        customer_cohorts_df.select(
            "date_role", "period_label", "customers", "average_retained_ltv"
        ).collect()
    ) == [
        ("first_purchase", "(none)", 1, None),
        ("first_purchase", "2025-Q1", 1, 69.75),
        ("first_purchase", "2025-Q2", 1, 2.25),
        ("last_purchase", "(none)", 1, None),
        ("last_purchase", "2025-Q2", 2, 36),
    ]


@pytest.fixture(scope="module")
def ladder(spark, tmp_path_factory):
    """Build a warehouse of 101 customers, each with a unique product and store. The 10th and 11th tie on revenue."""
    entity_ids = [f"{position:03d}" for position in range(1, 102)]
    id_columns = ("store_id", "product_id", "customer_id", "pos_terminal_id")
    lines = [
        units(
            entity_id,
            200 - int(entity_id) + (entity_id == "011"),
            **dict.fromkeys(id_columns, entity_id),
        )
        for entity_id in entity_ids
    ]
    master_tables = [
        [build_row(entity_id) for entity_id in entity_ids]
        for build_row in (shop.store, shop.customer, shop.product, shop.price)
    ]
    return get_session_warehouse(
        spark,
        shop.write_tables(tmp_path_factory.mktemp("ladder"), lines, [], *master_tables),
    )


def test_top_ten_includes_ties_at_rank_ten(ladder):
    expected = to_multiset(
        (f"{position:03d}", min(position, 10)) for position in range(1, 12)
    )
    stores_df = reports.store_ranking(ladder).where("category = '(all)' AND is_top_10")
    products_df = reports.top_products(ladder).where("store_id = '(all)'")
    assert to_multiset(stores_df.select("store_id", "revenue_rank")) == expected
    assert (
        to_multiset(products_df.selectExpr("right(product_name, 3)", "revenue_rank"))
        == expected
    )


def test_customer_segment_upper_percentile_is_inclusive(ladder):
    max_rank_by_segment = dict(
        customer_ltv(ladder)
        .groupBy("customer_segment")
        .max("overall_ltv_rank")
        .collect()
    )
    assert max_rank_by_segment == {
        "Champion": 2,
        "High Value": 11,
        "Loyal": 31,
        "Developing": 61,
        "Low Activity": 101,
    }


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [(("80", "15", "5"), "ABCC"), (("80.01", "15", "4.99"), "BCCC")],
)
def test_pareto_class_threshold_is_inclusive(spark, revenues, classes):
    products_df = spark.createDataFrame(
        [(product_id,) for product_id in "wxyz"], "product_id STRING"
    )
    sales_rows = [
        (product_id, Decimal(revenue), 1)
        for product_id, revenue in zip("wxy", revenues)
    ]
    schema = "product_id STRING, net_sales_eur DECIMAL(18, 2), units_sold BIGINT"
    ranked_df = rank_catalogue(
        products_df, spark.createDataFrame(sales_rows, schema)
    ).orderBy("revenue_rank")
    assert "".join(row.pareto_class[0] for row in ranked_df.collect()) == classes
