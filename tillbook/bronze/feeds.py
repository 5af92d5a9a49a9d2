"""Stream the transaction and return feeds into their accepted and quarantine tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillbook.bronze.feed_rules import judge_returns, judge_transactions
from tillbook.config import Parameters
from tillbook.functions.calendar import year_month
from tillbook.functions.keys import content_hash
from tillbook.operators.frames import with_columns, route_rows, union_all
from tillbook.operators.sizing import repartition_small_scan
from tillbook.sources.arrivals import FILE_METADATA_COLUMNS, create_file_stream_reader
from tillbook.sources.csv_files import stream_feed_files
from tillbook.sources.layouts import RESCUED, RETURNS, TRANSACTIONS, Layout
from tillbook.sources.locations import Location
from tillbook.sources.tables import Tags, write_to_tables
from tillbook.streaming.ingest import ingest_files, raw_folder, raw_schema, read_raw
from tillbook.streaming.runner import run_foreach_batch, stream_parquet
from tillbook.warehouse import Dataset, Warehouse

# Row ID within a micro-batch. It distinguishes exact duplicates so they can be distributed across tasks.
ROW_NUMBER = "delivery_row"

LINEAGE_COLUMNS = ("fingerprint", "source_file", *FILE_METADATA_COLUMNS, "processed_at")
_REPAIR_COLUMNS = (
    "quarantine_reasons",
    "warning_codes",
    "raw_record_json",
    RESCUED,
    "repair_status",
)

# Whole-stage codegen fuses a feed's rules into a method too large for the JVM to JIT-compile.
# This limit makes Spark fall back to many small methods.
_SPARK_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _with_processed_at(raw: DataFrame) -> DataFrame:
    """Add ``processed_at``. In a stream this is the micro-batch timestamp, which is stable across replays."""
    return with_columns(raw, processed_at="current_timestamp()")


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed loaded into Bronze from either a raw table and landed files or admitted batches, plus repaired rows.

    ``event`` is the prefix of its date and time columns. Two rows with the same ``key`` are duplicates if they
    match on every source column outside ``delivery_columns``.
    """

    name: str
    layout: Layout
    judge: Callable[[DataFrame, Parameters], DataFrame]
    event: str
    key: str
    ids: Sequence[str]
    delivery_columns: Sequence[str]

    @property
    def accepted(self) -> Dataset:
        return Dataset("bronze", self.name, self.catch_up, "feeds")

    @property
    def quarantine(self) -> Dataset:
        return Dataset("bronze", f"{self.name}_quarantine", self.catch_up, "feeds")

    @property
    def tables(self) -> tuple[Dataset, Dataset]:
        return self.accepted, self.quarantine

    @property
    def month(self) -> str:
        """SQL expression for the event month, which partitions accepted rows regardless of arrival time."""
        return year_month(f"{self.event}_date")

    @property
    def payload(self) -> str:
        """SQL expression for the content hash of a typed row, excluding ``delivery_columns``."""
        return content_hash(
            name for name in self.layout.columns if name not in self.delivery_columns
        )

    @property
    def typed_columns(self) -> list[str]:
        """The source columns, with the event timestamp inserted after the time column."""
        columns = self.layout.columns
        columns.insert(
            columns.index(f"{self.event}_time") + 1, f"{self.event}_timestamp"
        )
        return columns

    @property
    def columns(self) -> dict[str, list[str]]:
        return {
            self.accepted.name: [
                *self.typed_columns,
                "warning_codes",
                "record_status",
                *LINEAGE_COLUMNS,
                ROW_NUMBER,
            ],
            self.quarantine.name: [
                *self.ids,
                *_REPAIR_COLUMNS,
                *LINEAGE_COLUMNS,
                ROW_NUMBER,
            ],
        }

    def catch_up(self, warehouse: Warehouse, tags: Tags) -> None:
        """Append the rows received on every channel since the last run."""
        for channel, stream_df in self._channels(warehouse):
            checkpoint = warehouse.checkpoint("bronze", f"{self.name}-{channel}")
            run_foreach_batch(
                _with_processed_at(stream_df),
                checkpoint,
                partial(self.append, warehouse, channel),
                _SPARK_CONF,
            )
        for name, columns in self.columns.items():
            table = warehouse.table("bronze", name)
            if table.snapshot():
                schema = table.schema()
            else:
                template_df = _with_processed_at(read_raw(warehouse, self.layout))
                schema = (
                    self.route(template_df, warehouse.parameters).select(columns).schema
                )
            table.declare(schema, tags)

    def append(
        self, warehouse: Warehouse, channel: str, raw: DataFrame, micro_batch_id: int
    ) -> None:
        """Write one micro-batch to the accepted and quarantine tables.

        Each table records its last committed micro-batch ID per channel, so replays are idempotent.
        """
        progress_tag = f"delivery:{channel}"
        targets = {
            name: (warehouse.table("bronze", name), columns)
            for name, columns in self.columns.items()
        }
        pending_targets = {
            name: target
            for name, target in targets.items()
            if target[0].tag(progress_tag, -1) < micro_batch_id
        }
        if pending_targets:
            routed_df = self.route(repartition_small_scan(raw), warehouse.parameters)
            partition_expr = (
                f"if(quarantine_reasons = '', {self.month}, 'any')"
                if warehouse.partitioned
                else None
            )
            write_to_tables(
                routed_df,
                pending_targets,
                partition_by=partition_expr,
                gather=False,
                replacing=(),
                tags={progress_tag: micro_batch_id},
            )

    def route(self, raw: DataFrame, parameters: Parameters) -> DataFrame:
        return with_columns(
            self.judge(raw, parameters),
            destination=f"if(quarantine_reasons = '', '{self.accepted.name}', '{self.quarantine.name}')",
            raw_record_json="if(quarantine_reasons = '', NULL, raw_record_json)",
            repair_status="if(quarantine_reasons = '', NULL, 'PENDING')",
            **{ROW_NUMBER: "monotonically_increasing_id()"},
        )

    def follow(self, warehouse: Warehouse) -> DataFrame:
        """Stream valid rows from the landing folder, for jobs that run between refreshes."""
        landed_df = stream_feed_files(
            warehouse.landing / self.layout.landing_path, self.layout
        )
        # A plain filter would be pushed down below the type casts, where the optimiser infers constraints for
        # every subset of the typed columns and never finishes.
        accepted_df = route_rows(
            self.judge(landed_df, warehouse.parameters),
            accepted="quarantine_reasons = ''",
        )
        return accepted_df.select(self.typed_columns)

    def delivered(self, warehouse: Warehouse) -> DataFrame:
        """Return the unparsed rows from the feed's source table and ingested files."""
        return union_all(
            [
                self._read(warehouse, warehouse.source_table(self.layout)),
                read_raw(warehouse, self.layout),
            ]
        )

    def received(self, warehouse: Warehouse) -> DataFrame:
        """Return the unparsed rows that Bronze has received across all channels."""
        has_ledger = warehouse.sources.ledger is not None
        source_df = (
            self._read(warehouse, warehouse.admitted(self.layout))
            if has_ledger
            else self.delivered(warehouse)
        )
        return union_all(
            [source_df, self._read(warehouse, warehouse.repairs(self.layout))]
        )

    def _read(self, warehouse: Warehouse, location: Location | None) -> DataFrame:
        reader = warehouse.spark.read.schema(
            self.layout.text_schema(RESCUED, "source_file")
        )
        return reader.parquet(
            *([location.uri] if location and location.exists() else []),
            recursiveFileLookup=True,
        )

    def _channels(self, warehouse: Warehouse) -> Iterator[tuple[str, DataFrame]]:
        table_location = warehouse.source_table(self.layout)
        repairs_location = warehouse.repairs(self.layout)
        if table_location is None and warehouse.sources.landing is None:
            raise FileNotFoundError(
                f"There is no {self.layout.name}.parquet in {warehouse.sources.tables}"
            )
        has_ledger = warehouse.sources.ledger is not None
        incompatible_channels = ("table", "files") if has_ledger else ("admitted",)
        if any(
            self.accepted.table(warehouse).tag(f"delivery:{channel}") is not None
            for channel in incompatible_channels
        ):
            raise ValueError(
                "A warehouse is loaded either always or never under a ledger, or rows would come twice."
            )
        if has_ledger and warehouse.admitted(self.layout).exists():
            yield "admitted", self._stream_table(warehouse.admitted(self.layout))
        if table_location and not has_ledger:
            yield "table", self._stream_table(table_location)
        if warehouse.landed(self.layout) and not has_ledger:
            ingest_files(warehouse, self.layout)
            ingested_uri = raw_folder(warehouse, self.layout).uri
            yield "files", create_file_stream_reader(
                warehouse.spark, raw_schema(self.layout)
            ).parquet(ingested_uri)
        if repairs_location.exists():
            yield "repairs", self._stream_table(repairs_location)

    def _stream_table(self, location: Location) -> DataFrame:
        return with_columns(
            stream_parquet(location, self.layout.text_schema(RESCUED, "source_file")),
            **FILE_METADATA_COLUMNS,
        )


TILL_LINES = Feed(
    "transactions",
    TRANSACTIONS,
    judge_transactions,
    event="order",
    key="record_hash",
    ids=("transaction_id", "basket_id", "batch_id", "record_hash"),
    delivery_columns=("record_hash", "batch_id", "ingestion_date", "data_quality_flag"),
)
RETURN_EVENTS = Feed(
    "returns",
    RETURNS,
    judge_returns,
    event="return",
    key="return_id",
    ids=("return_id", "original_transaction_id", "original_basket_id", "product_id"),
    delivery_columns=("ingestion_date",),
)

transactions = TILL_LINES.accepted
transactions_quarantine = TILL_LINES.quarantine
returns = RETURN_EVENTS.accepted
returns_quarantine = RETURN_EVENTS.quarantine
