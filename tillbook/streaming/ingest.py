"""Ingest landed CSV files into raw tables as strings, processing each file exactly once."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillbook.sources.csv_files import stream_feed_files
from tillbook.sources.layouts import RESCUED, Layout
from tillbook.sources.locations import Location
from tillbook.streaming.runner import run_available_now
from tillbook.warehouse import Warehouse

log = logging.getLogger(__name__)

_PROVENANCE_SCHEMA = "source_file_path STRING, source_file_size BIGINT, source_file_modified_at TIMESTAMP, ingested_at TIMESTAMP"


@dataclass(frozen=True)
class IngestionResult:
    """Counts of the rows that one run appended to a raw table."""

    rows: int = 0
    rescued_rows: int = 0


def raw_schema(layout: Layout) -> str:
    return f"{layout.text_schema(RESCUED, 'source_file')}, {_PROVENANCE_SCHEMA}"


def raw_folder(warehouse: Warehouse, layout: Layout) -> Location:
    return warehouse.folder("raw") / layout.name


def ingest_files(warehouse: Warehouse, layout: Layout) -> IngestionResult:
    """Append the feed's newly landed files to its raw table. Malformed lines are counted but do not fail the run."""
    landing_folder = warehouse.landed(layout)
    if landing_folder is None:
        return IngestionResult()
    existing_files = set(read_raw(warehouse, layout).inputFiles())
    writer = stream_feed_files(landing_folder, layout).writeStream.format("parquet")
    run_available_now(
        writer.option("path", raw_folder(warehouse, layout).uri),
        warehouse.checkpoint("raw", layout.name),
    )
    new_files = set(read_raw(warehouse, layout).inputFiles()) - existing_files
    ingested_df = warehouse.spark.read.schema(raw_schema(layout)).parquet(
        *map(unquote, new_files)
    )
    result = IngestionResult(
        *ingested_df.selectExpr("count(*)", f"count({RESCUED})").first()
    )
    if result.rescued_rows:
        log.warning(
            "%s: rescued %d of %d new lines",
            layout.name,
            result.rescued_rows,
            result.rows,
        )
    return result


def read_raw(warehouse: Warehouse, layout: Layout) -> DataFrame:
    """Read all rows ingested from the feed's files so far."""
    folder = raw_folder(warehouse, layout)
    return warehouse.spark.read.schema(raw_schema(layout)).parquet(
        *([folder.uri] if folder.exists() else [])
    )
