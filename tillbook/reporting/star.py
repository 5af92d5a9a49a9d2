"""The star schema used to evaluate measures: three fact tables and the attributes each can be sliced by."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from tillbook.functions.calendar import calendar_fields
from tillbook.gold.customers import customer_ltv
from tillbook.reporting.views import GENDER_LABEL_EXPR
from tillbook.silver.customers import dim_customer
from tillbook.silver.profiles import dim_product, dim_store
from tillbook.silver.returns import fact_returns
from tillbook.silver.sales import fact_sales
from tillbook.warehouse import Dataset


@dataclass(frozen=True, eq=False)
class Dimension:
    table: Dataset
    key: str
    attributes: Mapping[str, str]


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table. ``attributes`` are SQL expressions over its own columns; dimension attributes require a join."""

    table: Dataset
    attributes: Mapping[str, str]
    dimensions: Sequence[Dimension] = ()
    date_column: str | None = None

    def knows(self, attribute: str) -> bool:
        return attribute in self.attributes or any(
            attribute in dimension.attributes for dimension in self.dimensions
        )


def _identity_mapping(names: str) -> dict[str, str]:
    return {name: name for name in names.split()}


def _role_playing_calendar(role: str) -> dict[str, str]:
    """Return ``<role>_date`` and the calendar attributes derived from it, such as ``<role>_year_month``."""
    fields = calendar_fields(f"{role}_date")
    return {
        f"{role}_{name.removeprefix('calendar_')}": sql for name, sql in fields.items()
    }


STORE = Dimension(
    dim_store,
    "store_id",
    {
        **_identity_mapping(
            "city district postal_code region country_code country_name"
        ),
        "store_size_class": "size_class",
    },
)
PRODUCT = Dimension(
    dim_product,
    "product_id",
    {
        **_identity_mapping(
            "product_name price_band unit vat_rate is_private_label_eligible"
        ),
        "brand": "default_brand",
    },
)
CUSTOMER = Dimension(
    dim_customer,
    "customer_id",
    {
        **_identity_mapping("age age_group"),
        "gender": GENDER_LABEL_EXPR,
        "is_loyalty_member": "is_member",
        "membership": "decode(is_member, true, 'member', false, 'non-member', 'unknown')",
    },
)

_EVENT_ATTRIBUTES = _identity_mapping(
    "store_id product_id customer_id category subcategory"
)
_RECEIPT_ATTRIBUTES = _identity_mapping("customer_type payment_type is_self_checkout")

SALES = Fact(
    fact_sales,
    {
        **_EVENT_ATTRIBUTES,
        **calendar_fields("order_date"),
        **_RECEIPT_ATTRIBUTES,
        **_identity_mapping(
            "order_hour is_promo_period is_promo_price is_private_label"
        ),
        "age_group": "customer_age_group",
    },
    (STORE, PRODUCT, CUSTOMER),
    "order_date",
)
RETURNS = Fact(
    fact_returns,
    {
        **_EVENT_ATTRIBUTES,
        **calendar_fields("return_date"),
        **_role_playing_calendar("original_order"),
        **_identity_mapping("reason_code"),
    },
    (STORE, PRODUCT, CUSTOMER),
    "return_date",
)
CUSTOMER_VALUE = Fact(
    customer_ltv,
    {
        **CUSTOMER.attributes,
        **_identity_mapping("customer_id customer_segment recency_segment"),
        **_role_playing_calendar("first_purchase"),
        **_role_playing_calendar("last_purchase"),
    },
)

FACTS = (SALES, RETURNS, CUSTOMER_VALUE)

CALENDAR_ATTRIBUTES = frozenset(calendar_fields("day"))
MONTH_GRAIN_ATTRIBUTES = frozenset(
    {"year", "quarter", "quarter_number", "month_number", "month_name", "year_month"}
)

# Attributes that are constant within a trusted basket, so basket counts are additive across their values.
BASKET_GRAIN_ATTRIBUTES = frozenset(
    {
        "store_id",
        "customer_id",
        *CALENDAR_ATTRIBUTES,
        *_RECEIPT_ATTRIBUTES,
        *STORE.attributes,
        *CUSTOMER.attributes,
    }
)
