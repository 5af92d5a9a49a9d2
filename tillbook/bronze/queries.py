"""Bronze layer queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.bronze import feeds, masters
from tillbook.bronze.feed_rules import with_lineage
from tillbook.bronze.repair import quarantine_with_status, repair_and_replay
from tillbook.operators.frames import with_columns, select_columns, union_all
from tillbook.sources.layouts import FEEDS
from tillbook.warehouse import create_scratch_warehouse, get_session_warehouse


def bronze_transactions_accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream transaction lines into Bronze and return the typed, accepted rows."""
    accepted_df = feeds.transactions.refresh(get_session_warehouse(spark, source_dir))
    return accepted_df.select(
        *feeds.TILL_LINES.typed_columns, "source_file", "warning_codes", "record_status"
    )


def bronze_transactions_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream transaction lines into Bronze and return the quarantined rows with all failure reasons."""
    quarantined_df = feeds.transactions_quarantine.refresh(
        get_session_warehouse(spark, source_dir)
    )
    return quarantined_df.select(
        *feeds.TILL_LINES.ids, "quarantine_reasons", "source_file", "repair_status"
    )


def bronze_transaction_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return accepted transaction lines that have warning codes."""
    accepted_df = feeds.transactions(get_session_warehouse(spark, source_dir))
    return select_columns(
        accepted_df.where("warning_codes != ''"),
        "record_hash order_date source_file warning_codes",
    )


def bronze_returns_accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream return events into Bronze and return the typed, accepted rows."""
    accepted_df = feeds.returns.refresh(get_session_warehouse(spark, source_dir))
    return accepted_df.select(
        *feeds.RETURN_EVENTS.typed_columns,
        "source_file",
        "warning_codes",
        "record_status",
    )


def bronze_returns_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream return events into Bronze and return the quarantined rows with all failure reasons."""
    quarantined_df = feeds.returns_quarantine.refresh(
        get_session_warehouse(spark, source_dir)
    )
    return quarantined_df.select(
        *feeds.RETURN_EVENTS.ids, "quarantine_reasons", "source_file", "repair_status"
    )


def bronze_record_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every raw feed row as JSON, with the fingerprint that traces it to its source file."""
    return union_all(
        with_lineage(layout.read(spark, source_dir), layout).selectExpr(
            f"'{layout.name}' AS dataset_name",
            "source_file",
            "fingerprint",
            "raw_record_json",
        )
        for layout in FEEDS
    )


def _split_snapshot(
    spark: SparkSession,
    source_dir: str,
    master: masters.MasterTable,
    *extra_columns: str,
) -> DataFrame:
    warehouse = get_session_warehouse(spark, source_dir)
    snapshot_df = union_all(
        [master.accepted.refresh(warehouse), master.quarantine(warehouse)]
    )
    validation_columns = (
        "quarantine_reasons",
        *extra_columns,
        "quarantine_reasons = '' AS is_accepted",
    )
    return snapshot_df.selectExpr(*master.layout.columns, *validation_columns)


def bronze_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the store snapshot and return every cleaned row with its validation result."""
    return _split_snapshot(spark, source_dir, masters.stores)


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer snapshot and return every typed row with its validation result and warnings."""
    return _split_snapshot(spark, source_dir, masters.customers, "warning_codes")


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product snapshot and return every typed row with its validation result."""
    return _split_snapshot(spark, source_dir, masters.products)


def bronze_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the price snapshot and return every typed row with its validation result."""
    return _split_snapshot(spark, source_dir, masters.prices)


def quarantine_repair_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both feeds, repair and replay quarantined rows where possible, and return each row's repair outcome."""
    warehouse = create_scratch_warehouse(spark, source_dir)
    repair_and_replay(warehouse)
    outcomes_df = union_all(
        with_columns(
            quarantine_with_status(warehouse, feed),
            dataset_name=f"'{feed.layout.name}'",
            record_id=feed.key,
        )
        for feed in (feeds.TILL_LINES, feeds.RETURN_EVENTS)
    )
    return select_columns(
        outcomes_df,
        """dataset_name record_id fingerprint source_file quarantine_reasons repair_status repaired_columns
        remaining_reasons replayed_fingerprint""",
    )
