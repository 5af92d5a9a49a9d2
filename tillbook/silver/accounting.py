"""Bronze-to-Silver reconciliation: check that every accepted row is accounted for in a destination table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from tillbook.bronze import feeds, masters
from tillbook.functions.calendar import ORDER_MONTH
from tillbook.operators.copies import filter_exact_duplicates, get_dropped_duplicates
from tillbook.operators.frames import (
    unpivot,
    count_rows_per_dataset,
    with_columns,
    count_rows,
    union_all,
    with_global_aggregates,
)
from tillbook.silver.customers import customer_review, dim_customer
from tillbook.silver.lines import DEDUP_ORDER, collapsed_lines, hash_conflict_review
from tillbook.silver.prices import dim_price, price_review
from tillbook.silver.profiles import (
    dim_product,
    dim_store,
    product_review,
    store_review,
)
from tillbook.silver.returns import (
    fact_returns,
    return_conflict_review,
    return_retries,
    returns_review,
)
from tillbook.silver.sales import fact_sales, fact_voids, sales_review, voids_review
from tillbook.silver.terminals import dim_terminal, terminal_review
from tillbook.warehouse import Dataset, Warehouse, dataset

_LINE_DESTINATIONS = {
    "fact_sales": fact_sales,
    "fact_sales_review": sales_review,
    "fact_voids": fact_voids,
    "fact_voids_review": voids_review,
}


def removed_copies(
    warehouse: Warehouse, months: Collection[str] | None = None
) -> DataFrame:
    """Return the duplicate POS lines dropped in the given order months.

    Each row references its canonical record and that record's destination table.
    """
    warehouse.ensure(*_LINE_DESTINATIONS.values())

    def read_months(table: Dataset) -> DataFrame:
        return table.table(warehouse).read(months)

    destinations = union_all(
        read_months(table)
        .where("source_row_count > 1")
        .selectExpr("record_hash", f"'{name}' AS canonical_destination")
        for name, table in _LINE_DESTINATIONS.items()
    )
    canonical_lines = filter_exact_duplicates(read_months(collapsed_lines)).selectExpr(
        "record_hash",
        "fingerprint AS canonical_fingerprint",
        "source_file AS canonical_source_file",
    )
    audit_columns = (
        "order_date",
        "ingestion_date",
        "data_quality_flag",
        "source_file",
        "fingerprint",
        feeds.ROW_NUMBER,
    )
    bronze_lines = read_months(feeds.transactions).select(
        *feeds.TILL_LINES.ids, *audit_columns
    )
    canonical_lines = canonical_lines.join(destinations, "record_hash", "left")
    duplicates = get_dropped_duplicates(
        bronze_lines, canonical_lines, "record_hash", DEDUP_ORDER, feeds.ROW_NUMBER
    )
    return with_columns(duplicates, duplicate_reason="'EXACT_POS_RETRY'")


line_retries = dataset("silver", name="line_retries", partition_by=ORDER_MONTH)(
    removed_copies
)


def _build_reconciliation(
    warehouse: Warehouse,
    source: Dataset,
    destinations: Mapping[str, Dataset],
    fact: Dataset,
    amount_column: str,
) -> DataFrame:
    datasets = {"bronze_rows": source, **destinations}
    dfs = warehouse.together(*datasets.values())
    counts = with_columns(
        count_rows(**dict(zip(datasets, dfs))),
        reconciliation_difference=" - ".join(datasets),
    )
    return with_global_aggregates(
        counts,
        fact(warehouse),
        **{f"trusted_{amount_column}": f"CAST(sum({amount_column}) AS DECIMAL(20, 2))"},
    )


@dataset("silver")
def transaction_reconciliation(warehouse: Warehouse) -> DataFrame:
    destinations = {
        "hash_conflict_rows": hash_conflict_review,
        "exact_duplicate_rows": line_retries,
        "valid_sales_rows": fact_sales,
        "sales_review_rows": sales_review,
        "valid_void_rows": fact_voids,
        "void_review_rows": voids_review,
    }
    return _build_reconciliation(
        warehouse, feeds.transactions, destinations, fact_sales, "net_sales_eur"
    )


@dataset("silver")
def return_reconciliation(warehouse: Warehouse) -> DataFrame:
    destinations = {
        "id_conflict_rows": return_conflict_review,
        "exact_duplicate_rows": return_retries,
        "trusted_return_rows": fact_returns,
        "return_review_rows": returns_review,
    }
    return _build_reconciliation(
        warehouse, feeds.returns, destinations, fact_returns, "refund_amount_eur"
    )


def _unpivot_metrics(df: DataFrame) -> DataFrame:
    metric_exprs = (
        {"metric_name": f"'{name}'", "metric_value": f"CAST({name} AS DECIMAL(20, 2))"}
        for name in df.columns
    )
    return with_columns(unpivot(df, metric_exprs), measured_at="current_timestamp()")


@dataset("silver")
def sales_metrics(warehouse: Warehouse) -> DataFrame:
    return _unpivot_metrics(transaction_reconciliation(warehouse))


@dataset("silver")
def return_metrics(warehouse: Warehouse) -> DataFrame:
    return _unpivot_metrics(return_reconciliation(warehouse))


@dataset("silver")
def dimension_summary(warehouse: Warehouse) -> DataFrame:
    """Count Bronze, Silver and review rows per dimension. A key can be both trusted and under review."""
    warehouse.ensure(
        dim_customer, dim_price, dim_terminal, store_review, product_review
    )

    def get_distinct_keys(table: Dataset, key: str) -> DataFrame:
        return table(warehouse).select(key).distinct()

    dimensions = {
        dim_store: (
            masters.stores.accepted(warehouse),
            get_distinct_keys(store_review, "store_id"),
        ),
        dim_customer: (
            masters.customers.accepted(warehouse),
            customer_review(warehouse),
        ),
        dim_product: (
            masters.products.accepted(warehouse),
            get_distinct_keys(product_review, "product_id"),
        ),
        dim_price: (masters.prices.accepted(warehouse), price_review(warehouse)),
        dim_terminal: (
            get_distinct_keys(feeds.transactions, "pos_terminal_id"),
            terminal_review(warehouse),
        ),
    }
    return count_rows_per_dataset(
        {
            f"silver_{table.name}": {
                "bronze_rows": bronze_df,
                "silver_rows": table(warehouse),
                "review_keys": review_df,
            }
            for table, (bronze_df, review_df) in dimensions.items()
        }
    )
