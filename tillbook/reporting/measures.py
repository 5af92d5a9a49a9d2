"""Business measure definitions. Counts and sums over no rows are null, as are ratios with a null operand."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from tillbook.functions.amounts import to_money, rounded_ratio, ratio
from tillbook.gold.figures import CUSTOMER_TYPES
from tillbook.reporting.star import CUSTOMER_VALUE, RETURNS, SALES, Fact


@dataclass(frozen=True)
class Sum:
    """The sum of ``amount`` over the fact rows that match ``where``.

    The ``where`` predicate replaces any filter or grouping on the attribute named by ``overrides``.
    """

    fact: Fact
    amount: str
    where: str = "true"
    overrides: str | None = None


@dataclass(frozen=True)
class BasketCount:
    """The distinct basket count over sales lines that match ``where``. ``overrides`` works as in ``Sum``."""

    where: str = "true"
    overrides: str | None = None
    fact: Fact = SALES


@dataclass(frozen=True)
class Formula:
    """A derived measure, defined as a SQL expression over other measures."""

    sql: str
    inputs: Sequence[str]


@dataclass(frozen=True)
class OverPeriod:
    """A sales total over a period relative to the group's dates: the previous month or year to date."""

    total: str
    period: str


@dataclass(frozen=True)
class Rank:
    """The dense rank of the ``among`` values by a measure, partitioned by the remaining grouping attributes."""

    measure: str
    among: str


Measure = Sum | BasketCount | Formula | OverPeriod | Rank

PREVIOUS_MONTH = "previous month"
YEAR_TO_DATE = "year to date"


def _ratio(numerator: str, denominator: str) -> Formula:
    return Formula(ratio(numerator, denominator), [numerator, denominator])


_WALK_IN_TYPE = CUSTOMER_TYPES["walk_in"]
_HAS_PURCHASES = "lifetime_baskets > 0"

_MOM_INPUTS = ("revenue_eur", "previous_month_revenue_eur")
_MOM_CHANGE = "coalesce(revenue_eur, 0) - previous_month_revenue_eur"
_MOM_CHANGE_RATIO = ratio(_MOM_CHANGE, "previous_month_revenue_eur")
_MOM_CHANGE_LABEL = (
    f"elt(int(sign({_MOM_CHANGE_RATIO})) + 2, '▼ ', '– ', '▲ ')"
    f" || abs({rounded_ratio(f'100 * ({_MOM_CHANGE})', 'previous_month_revenue_eur', 1)}) || '% MoM'"
)

MEASURES: dict[str, Measure] = {
    "revenue_eur": Sum(SALES, "net_sales_eur"),
    "gross_revenue_eur": Sum(SALES, "pre_discount_sales_eur"),
    "discounts_eur": Sum(SALES, "discount_amount_eur"),
    "units_sold": Sum(SALES, "quantity"),
    "baskets": BasketCount(),
    # Transactions map one-to-one to baskets in trusted sales lines.
    "transactions": BasketCount(),
    "average_basket_value": _ratio("revenue_eur", "baskets"),
    "average_selling_price": _ratio("revenue_eur", "units_sold"),
    "discount_rate": _ratio("discounts_eur", "gross_revenue_eur"),
    "walk_in_revenue_eur": Sum(
        SALES, "net_sales_eur", _WALK_IN_TYPE, overrides="customer_type"
    ),
    "registered_revenue_eur": Sum(
        SALES, "net_sales_eur", f"NOT {_WALK_IN_TYPE}", overrides="customer_type"
    ),
    "promotion_revenue_eur": Sum(
        SALES, "net_sales_eur", "is_promo_period", overrides="is_promo_period"
    ),
    "non_promotion_revenue_eur": Formula(
        to_money(
            "coalesce(revenue_eur - promotion_revenue_eur, revenue_eur, -promotion_revenue_eur)"
        ),
        ["revenue_eur", "promotion_revenue_eur"],
    ),
    "promotion_revenue_share": _ratio("promotion_revenue_eur", "revenue_eur"),
    "self_checkout_revenue_eur": Sum(
        SALES, "net_sales_eur", "is_self_checkout", overrides="is_self_checkout"
    ),
    "self_checkout_baskets": BasketCount(
        "is_self_checkout", overrides="is_self_checkout"
    ),
    "self_checkout_basket_share": _ratio("self_checkout_baskets", "baskets"),
    "refunds_eur": Sum(RETURNS, "refund_amount_eur"),
    "returned_units": Sum(RETURNS, "return_quantity"),
    "return_events": Sum(RETURNS, "1"),
    "unit_return_rate": _ratio("returned_units", "units_sold"),
    "previous_month_revenue_eur": OverPeriod("revenue_eur", PREVIOUS_MONTH),
    "year_to_date_revenue_eur": OverPeriod("revenue_eur", YEAR_TO_DATE),
    "month_over_month": Formula(_MOM_CHANGE_RATIO, _MOM_INPUTS),
    "mom_percentage": Formula(_MOM_CHANGE_RATIO, _MOM_INPUTS),
    "mom_label": Formula(_MOM_CHANGE_LABEL, _MOM_INPUTS),
    "store_revenue_rank": Rank("revenue_eur", among="store_id"),
    "product_revenue_rank": Rank("revenue_eur", among="product_id"),
    "customers": Sum(CUSTOMER_VALUE, "1"),
    "customers_with_purchases": Sum(CUSTOMER_VALUE, "1", _HAS_PURCHASES),
    "one_time_customers": Sum(CUSTOMER_VALUE, "1", "lifetime_baskets = 1"),
    "repeat_customers": Sum(CUSTOMER_VALUE, "1", "lifetime_baskets > 1"),
    "repeat_customer_rate": _ratio("repeat_customers", "customers_with_purchases"),
    "lifetime_revenue_eur": Sum(CUSTOMER_VALUE, "lifetime_sales_eur"),
    "retained_value_eur": Sum(CUSTOMER_VALUE, "retained_lifetime_value_eur"),
    "average_customer_basket": _ratio("lifetime_revenue_eur", "baskets_of_buyers"),
    "average_retained_ltv": _ratio("value_of_buyers", "customers_with_purchases"),
    "average_baskets_per_30_days": _ratio(
        "frequency_of_buyers", "customers_with_purchases"
    ),
}

# Intermediate sums used only as inputs to the averages above.
_HELPER_MEASURES: dict[str, Measure] = {
    "baskets_of_buyers": Sum(CUSTOMER_VALUE, "lifetime_baskets"),
    "value_of_buyers": Sum(
        CUSTOMER_VALUE, "retained_lifetime_value_eur", _HAS_PURCHASES
    ),
    "frequency_of_buyers": Sum(CUSTOMER_VALUE, "baskets_per_30_days", _HAS_PURCHASES),
}


def resolve_measure_dependencies(names: Sequence[str]) -> dict[str, Measure]:
    """Return the requested measures, plus the direct inputs of any formulas and ranks among them."""
    all_measures = MEASURES | _HELPER_MEASURES
    unknown = [name for name in names if name not in all_measures]
    if unknown or not names:
        raise ValueError(
            f"Unknown measures {unknown}; choose one or more of {sorted(MEASURES)}"
        )
    required_names = list(names)
    for name in names:
        match all_measures[name]:
            case Formula(inputs=inputs):
                required_names += inputs
            case Rank(measure=measure):
                required_names.append(measure)
    return {name: all_measures[name] for name in required_names}
