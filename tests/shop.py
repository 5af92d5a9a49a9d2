"""Builders for a small synthetic retail dataset. Each row builder returns a valid row by default."""

from __future__ import annotations

import csv
import hashlib
import io
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.layouts import (
    CUSTOMERS,
    FEEDS,
    PRICES,
    PRODUCTS,
    RETURNS,
    STORES,
    TRANSACTIONS,
    Layout,
)

MONDAY, SUNDAY = "2025-03-03", "2025-03-02"


def record_hash(name: str) -> str:
    return hashlib.md5(name.encode()).hexdigest()


def line(name: str, visit: str | None = None, **changes: str | None) -> dict:
    """Build a transaction line for four units of P1 at 2.50 with 10% off, in its own basket unless ``visit`` is set."""
    return {
        "transaction_id": f"T-{visit or name}",
        "basket_id": f"B-{visit or name}",
        "batch_id": "BATCH_00000000000000A1",
        "source_system": "SAP_POS",
        "record_hash": record_hash(name),
        "order_date": MONDAY,
        "order_time": "10:15:00",
        "ingestion_date": changes.get("order_date", MONDAY),
        "sales_channel": "IN_STORE",
        "order_status": "Completed",
        "store_id": "S1",
        "customer_id": "C1",
        "membership_active": "True",
        "coupon_applied": "False",
        "product_id": "P1",
        "is_private_label": "False",
        "brand": "Acme",
        "quantity": "4",
        "unit_price_eur": "2.50",
        "discount_pct": "10",
        "transaction_currency": "EUR",
        "net_revenue_eur": "9.00",
        "payment_type": "Card",
        "pos_terminal_id": "TILL-1",
        "terminal_type": "CASHIER",
        "is_self_checkout": "False",
        "cashier_id": "OP1",
        "promo_week_id": "PW2025-10",
        "is_promo_period": "False",
        "data_quality_flag": "OK",
        "source_file": "transactions_20250303_BATCH_00000000000000A1.csv",
        **changes,
    }


def void(name: str, **changes: str | None) -> dict:
    zeroed_fields = {"quantity": "0", "discount_pct": "0", "net_revenue_eur": "0"}
    return line(name, **{"order_status": "Voided", **zeroed_fields, **changes})


def taken_back(name: str, visit: str, **changes: str | None) -> dict:
    """Build a return event for one unit purchased in ``visit``, dated two days after the sale."""
    return {
        "return_id": name,
        "original_transaction_id": f"T-{visit}",
        "original_basket_id": f"B-{visit}",
        "return_date": "2025-03-05",
        "return_time": "12:00:00",
        "store_id": "S1",
        "customer_id": "C1",
        "product_id": "P1",
        "original_quantity": "4",
        "return_quantity": "1",
        "original_unit_price_eur": "2.50",
        "original_discount_pct": "10.00",
        "net_unit_price_eur": "2.2500",
        "refund_amount_eur": "2.25",
        "reason_code": "Damaged",
        "cashier_id": "OP1",
        "ingestion_date": changes.get("return_date", "2025-03-05"),
        "source_file": "returns_20250301_20250331_BATCH_00000000000000A1.csv",
        **changes,
    }


def store(store_id: str, **changes: str | None) -> dict:
    return {
        "store_id": store_id,
        "city": "Northwick",
        "region": "North",
        "country_code": "XQ",
        "size_class": "M",
        "terminal_count": "2",
        "source_system": "SAP_POS",
        "opening_hours": '{"monday": "08:00-20:00", "tuesday": "on request", "sunday": "closed"}',
        "currency": "EUR",
        **changes,
    }


def customer(customer_id: str, **changes: str | None) -> dict:
    membership = {"is_member": "True", "loyalty_card_id": f"CARD-{customer_id}"}
    return {
        "customer_id": customer_id,
        "age": "40",
        "gender_code": "F",
        **membership,
        **changes,
    }


def product(product_id: str, **changes: str | None) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Tea {product_id}",
        "category": "Larder",
        "subcategory": "Tea",
        "default_brand": "Acme",
        "is_private_label_eligible": "False",
        "price_min_eur": "2.00",
        "price_max_eur": "3.00",
        "unit": "pack",
        "vat_rate": "0.07",
        **changes,
    }


def price(
    product_id: str,
    start: str = "2024-07-01",
    end: str = "2025-12-31",
    **changes: str | None,
) -> dict:
    interval = {"effective_from": start, "effective_to": end}
    return product(
        product_id,
        **{
            "effective_price_eur": "2.50",
            "is_promo_price": "False",
            **interval,
            **changes,
        },
    )


def _to_arrow_table(layout: Layout, rows: Iterable[dict]) -> pa.Table:
    metadata_columns = ["rescued_data", "source_file"] if layout in FEEDS else []
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            [(name, pa.string()) for name in (*layout.columns, *metadata_columns)]
        ),
    )


def create_raw_df(
    spark: SparkSession, layout: Layout, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(layout, rows))


def write_tables(
    output_dir: Path,
    lines: Sequence[dict] = (),
    returns: Sequence[dict] = (),
    stores: Sequence[dict] = (store("S1"),),
    customers: Sequence[dict] = (customer("C1"),),
    products: Sequence[dict] = (product("P1"),),
    prices: Sequence[dict] = (price("P1"),),
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    layouts = (TRANSACTIONS, RETURNS, STORES, CUSTOMERS, PRODUCTS, PRICES)
    for layout, rows in zip(
        layouts, (lines, returns, stores, customers, products, prices)
    ):
        pq.write_table(
            _to_arrow_table(layout, rows), output_dir / f"{layout.name}.parquet"
        )
    return str(output_dir)


def write_landing_file(
    landing_dir: Path,
    layout: Layout,
    rows: Iterable[dict],
    name: str = "",
    more_lines: str = "",
) -> None:
    """Write rows to the landing zone as CSV, either as the feed file ``name`` or as a master table snapshot."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, layout.columns, extrasaction="ignore", lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(rows)
    path = landing_dir / layout.landing_path / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(buffer.getvalue() + more_lines, encoding="utf-8")
