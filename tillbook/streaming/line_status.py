"""Maintain a status table with one row per transaction line, upserting as duplicates arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions.calendar import year_month
from tillbook.functions.rules import first_match
from tillbook.operators.copies import split_duplicate_candidates
from tillbook.operators.frames import with_columns, union_all, summarize
from tillbook.silver.lines import PAYLOAD_COLUMNS
from tillbook.sources.key_index import KeyIndex
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table
from tillbook.streaming.runner import run_foreach_batch
from tillbook.streaming.state import create_if_absent
from tillbook.warehouse import Warehouse

_DETAIL_COLUMNS = (
    "basket_id",
    "product_id",
    "order_date",
    "order_status",
    "quantity",
    "net_revenue_eur",
)

# Partition by the month of first ingestion. Retries arrive within days, so old partitions are not rewritten.
_PARTITION_MONTH = year_month("first_ingestion_date")


def _to_line_status(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "record_hash",
        "1L AS copies",
        "ingestion_date AS first_ingestion_date",
        "ingestion_date AS last_ingestion_date",
        *_DETAIL_COLUMNS,
        f"{PAYLOAD_COLUMNS} AS payload_hash",
        "'SINGLE' AS line_status",
    )


def _fold(statuses: DataFrame) -> DataFrame:
    """Aggregate to one row per record hash. Conflicts get a null payload hash, so they persist through later merges."""
    merged_df = summarize(
        statuses,
        ["record_hash"],
        copies="sum(copies)",
        first_ingestion_date="min(first_ingestion_date)",
        last_ingestion_date="max(last_ingestion_date)",
        agree="count(payload_hash) = count(*) AND min(payload_hash) = max(payload_hash)",
        **{
            column: f"any_value({column})"
            for column in (*_DETAIL_COLUMNS, "payload_hash")
        },
    )
    return with_columns(
        merged_df,
        line_status=first_match(
            {"CONFLICT": "NOT agree", "RETRIED": "copies > 1"}, "SINGLE"
        ),
        **{
            column: f"if(agree, {column}, NULL)"
            for column in (*_DETAIL_COLUMNS, "payload_hash")
        },
    ).drop("agree")


def upsert_delivery(
    table: Table, homes: KeyIndex, lines: DataFrame, delivery: int
) -> None:
    """Idempotently upsert a micro-batch of accepted lines into the table.

    The batch ID, ``delivery``, is committed with the data, so a replayed batch is skipped. The ``homes`` index maps
    each stored hash to its month, so only those partitions are read. Only rows with a duplicate hash are shuffled;
    the rest are written without repartitioning.
    """
    if table.tag("delivery", -1) >= delivery:
        return
    batch_df = materialize(_to_line_status(lines), "arrived-lines", compact=True)
    homes.add(batch_df, "record_hash", month=_PARTITION_MONTH)
    months = homes.months_of(batch_df, "record_hash")
    duplicates_df, unique_df = split_duplicate_candidates(
        union_all([table.read(months), batch_df]), "record_hash"
    )
    merged_df = union_all([_fold(duplicates_df), unique_df])
    table.write(
        merged_df,
        partition_by=_PARTITION_MONTH,
        gather=False,
        replacing=months,
        tags={"delivery": delivery},
    )


def line_status_table(warehouse: Warehouse) -> Table:
    return warehouse.table("silver", "line_status")


def maintain_line_status(warehouse: Warehouse, lines: DataFrame) -> None:
    """Update the line status table from a stream of accepted transaction lines."""
    table = create_if_absent(
        line_status_table(warehouse), like=_fold(_to_line_status(lines))
    )
    key_index = KeyIndex(warehouse.folder("silver") / "line_status_key_index")
    run_foreach_batch(
        lines,
        warehouse.checkpoint("silver", "line_status"),
        partial(upsert_delivery, table, key_index),
    )
