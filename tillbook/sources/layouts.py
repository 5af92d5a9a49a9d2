"""Schemas of the six raw sources: columns in file order, column parsers and allowed code values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.parsing import (
    BOOL,
    DATE,
    INT,
    LOWER_CASE,
    OPTIONAL,
    TEXT,
    UPPER_CASE,
    ColumnParser,
    decimal,
)
from tillbook.operators.frames import with_columns

RESCUED = "rescued_data"

# Allowed values for the categorical source columns.
CODES = {
    "source_system": ("SAP_POS", "LEGACY_POS_CSV"),
    "sales_channel": ("IN_STORE",),
    "order_status": ("Completed", "Voided"),
    "transaction_currency": ("EUR",),
    "payment_type": ("Card", "Cash", "Apple_Pay", "Google_Pay", "Voucher", "Gift_Card"),
    "terminal_type": ("CASHIER", "SELF_CHECKOUT"),
    "reason_code": ("Changed_Mind", "Damaged", "Wrong_Item", "Defective", "Expired"),
    "gender_code": ("M", "F", "D", "U"),
    "vat_rate": (Decimal("0.07"), Decimal("0.19")),
}

PRICE = decimal(10, 2)
PERCENTAGE = decimal(5, 2)
AMOUNT = decimal(14, 2)
RATE = decimal(5, 4)


def batch_id_expr(file_name: str) -> str:
    """Return SQL that extracts the first batch ID from a file name or path, or null if there is none."""
    return f"regexp_substr({file_name}, 'BATCH_[0-9A-F]{{16}}')"


def file_date_expr(file_name: str) -> str:
    """Return SQL that parses the yyyyMMdd date after the first underscore in a feed file name, or null if absent."""
    parts = (
        f"regexp_extract({file_name}, '^[^_]*_([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})', {group})"
        for group in (1, 2, 3)
    )
    return f"try_cast(concat_ws('-', {', '.join(parts)}) AS DATE)"


@dataclass(frozen=True)
class Layout:
    """The schema of a source whose columns all arrive as strings."""

    name: str
    landing_path: str
    kinds: Mapping[str, ColumnParser]

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    def text_schema(self, *extra_columns: str) -> str:
        return ", ".join(f"{column} STRING" for column in (*self.kinds, *extra_columns))

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the raw table from ``source_dir`` without parsing it."""
        extra_columns = (RESCUED, "source_file") if self in FEEDS else ()
        return spark.read.schema(self.text_schema(*extra_columns)).parquet(
            f"{source_dir}/{self.name}.parquet"
        )

    def value(self, column: str) -> str:
        """Return SQL that parses a raw column into its target type."""
        return self.kinds[column].read(f"trim({column})")

    def typed(self, raw_df: DataFrame, /, **raw_exprs: str) -> DataFrame:
        """Parse each source column of ``raw_df`` and add ``raw_exprs``, which are evaluated on the unparsed values."""
        return with_columns(
            raw_df, **{column: self.value(column) for column in self.kinds}, **raw_exprs
        )

    def read_typed(
        self, spark: SparkSession, source_dir: str, *columns: str
    ) -> DataFrame:
        """Read and parse the given columns of the raw table without validating them."""
        select_exprs = (
            f"{self.value(column)} AS {column}" if column in self.kinds else column
            for column in columns
        )
        return self.read(spark, source_dir).selectExpr(*select_exprs)

    @property
    def original(self) -> str:
        """SQL for a raw row's source columns as one struct."""
        return f"struct({', '.join(self.kinds)})"


TRANSACTIONS = Layout(
    "pos_transactions",
    "transactions",
    {
        "transaction_id": TEXT,
        "basket_id": TEXT,
        "batch_id": TEXT,
        "source_system": TEXT,
        "record_hash": LOWER_CASE,
        "order_date": DATE,
        "order_time": TEXT,
        "ingestion_date": DATE,
        "sales_channel": TEXT,
        "order_status": TEXT,
        "store_id": TEXT,
        "customer_id": OPTIONAL,
        "membership_active": BOOL,
        "loyalty_points_earned": INT,
        "coupon_applied": BOOL,
        "coupon_code": OPTIONAL,
        "product_id": TEXT,
        "is_private_label": BOOL,
        "brand": TEXT,
        "quantity": INT,
        "unit_price_eur": PRICE,
        "discount_pct": PERCENTAGE,
        "transaction_currency": TEXT,
        "net_revenue_eur": AMOUNT,
        "payment_type": TEXT,
        "pos_terminal_id": TEXT,
        "terminal_type": TEXT,
        "is_self_checkout": BOOL,
        "cashier_id": OPTIONAL,
        "promo_week_id": TEXT,
        "is_promo_period": BOOL,
        "data_quality_flag": TEXT,
    },
)

RETURNS = Layout(
    "pos_returns",
    "returns",
    {
        "return_id": TEXT,
        "original_transaction_id": TEXT,
        "original_basket_id": TEXT,
        "return_date": DATE,
        "return_time": TEXT,
        "store_id": TEXT,
        "customer_id": OPTIONAL,
        "product_id": TEXT,
        "original_quantity": INT,
        "return_quantity": INT,
        "original_unit_price_eur": PRICE,
        "original_discount_pct": PERCENTAGE,
        "net_unit_price_eur": PRICE,
        "refund_amount_eur": AMOUNT,
        "reason_code": TEXT,
        "cashier_id": OPTIONAL,
        "ingestion_date": DATE,
    },
)

STORES = Layout(
    "store_master",
    "dimensions/dim_stores.csv",
    {
        "store_id": TEXT,
        "city": TEXT,
        "district": TEXT,
        "postal_code": TEXT,
        "street": TEXT,
        "region": TEXT,
        "country_code": UPPER_CASE,
        "country_name": TEXT,
        "size_class": UPPER_CASE,
        "terminal_count": INT,
        "source_system": TEXT,
        "opening_hours": TEXT,
        "currency": UPPER_CASE,
    },
)

CUSTOMERS = Layout(
    "customer_master",
    "dimensions/dim_customers.csv",
    {
        "customer_id": TEXT,
        "age": INT,
        "gender_code": OPTIONAL,
        "is_member": BOOL,
        "loyalty_card_id": OPTIONAL,
    },
)

PRODUCTS = Layout(
    "product_master",
    "dimensions/dim_products.csv",
    {
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "default_brand": TEXT,
        "is_private_label_eligible": BOOL,
        "price_min_eur": PRICE,
        "price_max_eur": PRICE,
        "unit": TEXT,
        "seasonal_months": OPTIONAL,
        "vat_rate": RATE,
    },
)

PRICES = Layout(
    "price_history",
    "dimensions/dim_products_scd2.csv",
    {
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "default_brand": TEXT,
        "effective_price_eur": PRICE,
        "effective_from": DATE,
        "effective_to": DATE,
        "is_promo_price": BOOL,
        "unit": TEXT,
        "vat_rate": RATE,
    },
)

FEEDS = (TRANSACTIONS, RETURNS)
MASTERS = (STORES, CUSTOMERS, PRODUCTS, PRICES)
