"""Reporting views: catalog views with business names, fixed types and no ingestion metadata.

Each view is pinned to the table version that was current at publish time. A later refresh is not
visible to dashboards until it passes its quality checks and republishes the views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from tillbook.gold.baskets import hourly_traffic
from tillbook.gold.customers import customer_ltv
from tillbook.gold.daily import daily_sales
from tillbook.gold.products import product_performance, return_analysis
from tillbook.gold.stores import store_performance
from tillbook.quality.release import data_quality_summary
from tillbook.reporting import columns
from tillbook.reporting.headlines import dim_date, executive_kpis
from tillbook.silver.customers import dim_customer
from tillbook.silver.profiles import dim_product, dim_store
from tillbook.silver.returns import fact_returns
from tillbook.silver.sales import fact_sales
from tillbook.warehouse import Dataset, Warehouse

GENDER_LABEL_EXPR = (
    "decode(gender_code, 'M', 'Male', 'F', 'Female', 'D', 'Diverse', 'Unknown')"
)

# Maps warehouse column names to the business names used in every view. Key columns end in _key.
_BUSINESS_NAMES = {
    "pre_discount_sales_eur": "gross_sales_eur",
    "lifetime_pre_discount_sales_eur": "lifetime_gross_sales_eur",
    "effective_list_price_eur": "list_price_eur",
    "price_min_eur": "minimum_price_eur",
    "price_max_eur": "maximum_price_eur",
    "promo_period_sales_eur": "promotion_sales_eur",
    "promo_sales_share_pct": "promotion_sales_share_pct",
    "membership_active": "is_loyalty_member",
    "is_member": "is_loyalty_member",
    "coupon_applied": "is_coupon_applied",
    "default_brand": "brand",
    "size_class": "store_size_class",
    "gender_code": "gender",
}


@dataclass(frozen=True)
class View:
    """A view that publishes only the business names in ``shown``, so new source columns do not affect dashboards."""

    source: Dataset
    shown: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    def columns(self, source_columns: Sequence[str]) -> list[str]:
        source_by_alias = {
            self._business_name(column): column for column in source_columns
        }
        return [
            f"{_display_expr(source_by_alias[alias])} AS {alias}"
            for alias in self.shown.split()
        ]

    def _business_name(self, column: str) -> str:
        if column.endswith("_sk"):
            return f"{column.removesuffix('_sk')}_key"
        return self.renamed.get(column) or _BUSINESS_NAMES.get(column, column)


def _display_expr(column: str) -> str:
    if column.endswith("_eur"):
        return f"CAST({column} AS DECIMAL(18, 2))"
    if column.endswith(("discount_pct", "vat_rate")):
        return f"CAST({column} AS DECIMAL(9, 4))"
    return GENDER_LABEL_EXPR if column == "gender_code" else column


QUALITY_VIEW = "v_data_quality_summary"

VIEWS = {
    "v_fact_sales": View(
        fact_sales, columns.FACT_SALES, {"fingerprint": "sales_line_key"}
    ),
    "v_fact_returns": View(
        fact_returns, columns.FACT_RETURNS, {"fingerprint": "return_key"}
    ),
    "v_dim_date": View(dim_date, columns.DIM_DATE),
    "v_dim_store": View(dim_store, columns.DIM_STORE),
    "v_dim_product": View(dim_product, columns.DIM_PRODUCT),
    "v_dim_customer": View(dim_customer, columns.DIM_CUSTOMER),
    "v_executive_kpis": View(executive_kpis, columns.EXECUTIVE_KPIS),
    "v_daily_sales": View(daily_sales, columns.DAILY_SALES),
    "v_store_performance": View(store_performance, columns.STORE_PERFORMANCE),
    "v_product_performance": View(product_performance, columns.PRODUCT_PERFORMANCE),
    "v_customer_ltv": View(
        customer_ltv,
        columns.CUSTOMER_LTV,
        {"promo_basket_share_pct": "promotion_basket_share_pct"},
    ),
    "v_returns_analysis": View(return_analysis, columns.RETURNS_ANALYSIS),
    "v_hourly_traffic": View(hourly_traffic, columns.HOURLY_TRAFFIC),
    QUALITY_VIEW: View(data_quality_summary, columns.DATA_QUALITY_SUMMARY),
}


def create_namespace(warehouse: Warehouse, layer: str = "reporting") -> None:
    name = getattr(warehouse.layers, layer)
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{warehouse.location / '_catalog' / name}'"
    )


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace every view. Nothing is published if a namespace or a source table is missing."""
    for layer in ("silver", "gold"):
        if not warehouse.folder(layer).exists():
            raise LookupError(
                f"There is no {layer} namespace at {warehouse.folder(layer)}"
            )
    if not warehouse.spark.catalog.databaseExists(warehouse.layers.reporting):
        raise LookupError(
            f"The catalog has no reporting namespace {warehouse.layers.reporting}"
        )
    queries = {}
    for name, view in VIEWS.items():
        table = view.source.table(warehouse)
        queries[name] = (
            f"SELECT {', '.join(view.columns(table.schema().names))} FROM {table.as_sql()}"
        )
    _create_views(warehouse, warehouse.layers.reporting, queries)


def publish_tables(warehouse: Warehouse) -> None:
    """Expose every stored Bronze, Silver and Gold table as a SQL view named ``<namespace>.<table>``."""
    for layer in ("bronze", "silver", "gold"):
        create_namespace(warehouse, layer)
        queries = {
            name: f"SELECT * FROM {table.as_sql()}"
            for name, table in warehouse.tables(layer).items()
        }
        _create_views(warehouse, getattr(warehouse.layers, layer), queries)


def _create_views(
    warehouse: Warehouse, namespace: str, queries: Mapping[str, str]
) -> None:
    """Create or update a view for each query.

    Existing views are altered because replacing a view drops it first, causing concurrent reads to fail.
    """

    def create_or_alter_view(name: str, warehouse: Warehouse) -> None:
        view = f"{namespace}.{name}"
        spark = warehouse.spark
        action = (
            "ALTER VIEW"
            if spark.catalog.tableExists(view)
            else "CREATE VIEW IF NOT EXISTS"
        )
        spark.sql(f"{action} {view} AS {queries[name]}")

    warehouse.together(*(partial(create_or_alter_view, name) for name in queries))


def read_view(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.spark.table(f"{warehouse.layers.reporting}.{name}")
