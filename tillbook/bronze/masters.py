"""Parse and validate the four master data snapshots. Each load overwrites the accepted and quarantine tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillbook.bronze.feed_rules import violates_pattern, is_unknown_code
from tillbook.config import Parameters
from tillbook.functions.parsing import is_json
from tillbook.functions.rules import Rules, failed_rule_codes, is_missing, unlisted
from tillbook.operators.frames import with_columns
from tillbook.sources.arrivals import FILE_NAME_EXPR, FILE_METADATA_COLUMNS
from tillbook.sources.csv_files import read_snapshot
from tillbook.sources.layouts import (
    CODES,
    CUSTOMERS,
    PRICES,
    PRODUCTS,
    RESCUED,
    STORES,
    Layout,
)
from tillbook.sources.tables import Tags
from tillbook.warehouse import Dataset, Warehouse, declare_routed_datasets


def _is_unparseable(column: str) -> str:
    return f"isnotnull(original.{column}) AND isnull({column})"


def _store_error_rules(parameters: Parameters) -> Rules:
    raw_count_expr = "trim(original.terminal_count)"
    return {
        "MISSING_STORE_ID": is_missing("store_id"),
        "MISSING_CITY": is_missing("city"),
        "INVALID_COUNTRY_CODE": violates_pattern("country_code", "[A-Z]{2}"),
        "MISSING_TERMINAL_COUNT": is_missing(raw_count_expr),
        "INVALID_TERMINAL_COUNT": f"{raw_count_expr} != '' AND isnull(terminal_count)",
        "NON_POSITIVE_TERMINAL_COUNT": "terminal_count <= 0",
        "MISSING_OPENING_HOURS": is_missing("opening_hours"),
        "INVALID_OPENING_HOURS_JSON": f"opening_hours != '' AND NOT {is_json('opening_hours')}",
        "INVALID_CURRENCY": violates_pattern("currency", "[A-Z]{3}"),
    }


def _customer_error_rules(parameters: Parameters) -> Rules:
    return {
        "MISSING_CUSTOMER_ID": is_missing("customer_id"),
        "INVALID_AGE": "isnull(age)",
        "INVALID_GENDER_CODE": unlisted(
            "trim(original.gender_code)", CODES["gender_code"]
        ),
        "INVALID_MEMBER_FLAG": _is_unparseable("is_member"),
        "MISSING_LOYALTY_CARD": "is_member AND isnull(loyalty_card_id)",
    }


_CUSTOMER_WARNING_RULES = {
    "AGE_OUT_OF_RANGE": "age NOT BETWEEN 0 AND 120",
    "CARD_FOR_NON_MEMBER": "NOT is_member AND isnotnull(loyalty_card_id)",
}

_MISSING_PRODUCT_FIELD_RULES = {
    f"MISSING_{column.upper()}": is_missing(column)
    for column in (
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "default_brand",
    )
}


def _product_error_rules(parameters: Parameters) -> Rules:
    return {
        **_MISSING_PRODUCT_FIELD_RULES,
        "INVALID_PRIVATE_LABEL_ELIGIBILITY": _is_unparseable(
            "is_private_label_eligible"
        ),
        "INVALID_MIN_PRICE": "isnull(price_min_eur)",
        "INVALID_MAX_PRICE": "isnull(price_max_eur)",
        "NEGATIVE_MIN_PRICE": "price_min_eur < 0",
        "PRICE_RANGE_REVERSED": "price_max_eur < price_min_eur",
        "MISSING_UNIT": is_missing("unit"),
        "INVALID_VAT_RATE": is_unknown_code("vat_rate", parameters),
    }


def _price_error_rules(parameters: Parameters) -> Rules:
    return {
        **_MISSING_PRODUCT_FIELD_RULES,
        "INVALID_EFFECTIVE_PRICE": "(effective_price_eur > 0) IS NOT TRUE",
        "INVALID_EFFECTIVE_FROM": "isnull(effective_from)",
        "INVALID_EFFECTIVE_TO": "isnull(effective_to)",
        "INVALID_EFFECTIVE_RANGE": "effective_to < effective_from",
        "INVALID_PROMO_PRICE_FLAG": _is_unparseable("is_promo_price"),
        "MISSING_UNIT": is_missing("unit"),
        "INVALID_VAT_RATE": is_unknown_code("vat_rate", parameters),
    }


@dataclass(eq=False)
class MasterTable:
    """A master data snapshot with its validation rules and its ``raw``, ``accepted`` and ``quarantine`` datasets."""

    name: str
    layout: Layout
    errors: Callable[[Parameters], Rules]
    error_prefix: str = "ERR:"
    warnings: Rules = field(default_factory=dict)

    def __post_init__(self) -> None:
        output_columns = [
            *self.layout.columns,
            "quarantine_reasons",
            "warning_codes",
            "source_file",
            *FILE_METADATA_COLUMNS,
        ]
        self.raw = Dataset(
            "raw", self.layout.name, self._store_landed_snapshot, scope="masters"
        )
        self.accepted, self.quarantine = declare_routed_datasets(
            "bronze",
            self._route,
            scope="masters",
            **{
                self.name: output_columns,
                f"{self.name}_quarantine": [
                    *output_columns,
                    "raw_record_json",
                    RESCUED,
                ],
            },
        )

    def judge(self, raw: DataFrame, parameters: Parameters) -> DataFrame:
        error_rules = {
            "RESCUED_DATA": f"isnotnull({RESCUED})",
            **self.errors(parameters),
        }
        return with_columns(
            self.layout.typed(raw, original=self.layout.original),
            quarantine_reasons=failed_rule_codes(error_rules, self.error_prefix),
            warning_codes=(
                failed_rule_codes(self.warnings, "WARN:") if self.warnings else "''"
            ),
        )

    def _route(self, warehouse: Warehouse) -> DataFrame:
        return with_columns(
            self.judge(self.received(warehouse), warehouse.parameters),
            destination=f"if(quarantine_reasons = '', '{self.accepted.name}', '{self.quarantine.name}')",
            raw_record_json="if(quarantine_reasons = '', NULL, to_json(original))",
        )

    def received(self, warehouse: Warehouse) -> DataFrame:
        """Return the unparsed rows of the current snapshot."""
        if warehouse.landed(self.layout):
            return self.raw(warehouse)
        table_location = warehouse.source_table(self.layout)
        if table_location is None:
            raise FileNotFoundError(
                f"{warehouse.sources} hold no snapshot of {self.layout.name}"
            )
        snapshot_df = warehouse.spark.read.schema(
            self.layout.text_schema(RESCUED)
        ).parquet(table_location.uri)
        return with_columns(
            snapshot_df, source_file=FILE_NAME_EXPR, **FILE_METADATA_COLUMNS
        )

    def _store_landed_snapshot(self, warehouse: Warehouse, tags: Tags) -> None:
        self.raw.table(warehouse).write(
            read_snapshot(warehouse.landed(self.layout), self.layout), tags=tags
        )


stores = MasterTable("stores", STORES, _store_error_rules, error_prefix="")
customers = MasterTable(
    "customers", CUSTOMERS, _customer_error_rules, warnings=_CUSTOMER_WARNING_RULES
)
products = MasterTable("products", PRODUCTS, _product_error_rules)
prices = MasterTable("prices", PRICES, _price_error_rules)

SNAPSHOTS = (stores, customers, products, prices)
