from datetime import date

import pytest

from tests.comparison import Expected, to_multiset
from tillbook.reporting.evaluation import evaluate_measures
from tillbook.reporting.measures import MEASURES
from tillbook.warehouse import get_session_warehouse


@pytest.fixture(scope="module")
def warehouse(spark, source_dir):
    return get_session_warehouse(spark, source_dir)


@pytest.fixture(scope="module")
def in_sql(source_dir):
    expected = Expected(source_dir)
    expected.build("reporting_dim_date")
    return lambda query: to_multiset(expected.rows(query, using="gold_customer_ltv"))


def test_defines_38_measures():
    assert len(MEASURES) == 38


def test_month_filter_is_pushed_down_to_scan(warehouse, capsys):
    evaluate_measures(
        warehouse, ["revenue_eur"], where={"year_month": "2025-02"}
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(order_date,2025-02-01), LessThanOrEqual(order_date,2025-02-28)"
        in plan
    )
    assert "ReadSchema: struct<order_date:date,net_sales_eur:decimal(18,2)>" in plan
    assert evaluate_measures(
        warehouse, ["revenue_eur"], ["store_id"], {"year": 1999}
    ).isEmpty()


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"measures": ["profit"]}, "Unknown measures"),
        ({"measures": ["revenue_eur"], "by": ["weather"]}, "Unknown attributes"),
        ({"measures": ["revenue_eur"], "totals": ["category"]}, "Totals can only"),
        ({"measures": ["store_revenue_rank"], "by": ["category"]}, "needs store_id"),
        ({"measures": ["refunds_eur"], "by": ["order_hour"]}, "None of these measures"),
    ],
)
def test_evaluate_measures_rejects_invalid_arguments(warehouse, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluate_measures(warehouse, **arguments)
