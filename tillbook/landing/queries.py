"""Landing and ingestion for a directory of raw tables that also contains a staged batch and the batch ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.bronze import feeds
from tillbook.bronze.masters import SNAPSHOTS
from tillbook.landing.reconciliation import reconcile_manifests
from tillbook.operators.frames import union_all
from tillbook.sources.csv_files import write_snapshot
from tillbook.sources.layouts import (
    PRICES,
    RESCUED,
    RETURNS,
    STORES,
    TRANSACTIONS,
    Layout,
)
from tillbook.sources.scratch import materialize
from tillbook.streaming.ingest import ingest_files, read_raw
from tillbook.warehouse import Warehouse, create_scratch_warehouse


def _land_snapshot(layout: Layout, warehouse: Warehouse) -> None:
    source_df = layout.read(warehouse.spark, warehouse.sources.tables)
    write_snapshot(source_df, warehouse.landing / layout.landing_path, layout)


def ingest_master_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the four master tables as CSV snapshots, load them into raw tables, and return every row's fields."""
    warehouse = create_scratch_warehouse(spark, source_dir)
    layouts = [master.layout for master in SNAPSHOTS]
    warehouse.together(*(partial(_land_snapshot, layout) for layout in layouts))
    return union_all(
        raw_df.selectExpr(
            f"'{layout.name}' AS dataset_name",
            f"{layout.columns[0]} AS business_key",
            f"array({', '.join(layout.columns)}) AS field_values",
            f"isnotnull({RESCUED}) AS is_rescued",
        )
        for layout, raw_df in zip(
            layouts, warehouse.reopen().together(*(master.raw for master in SNAPSHOTS))
        )
    )
