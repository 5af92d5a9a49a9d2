"""Reconcile manifest entries against the landed files and their row counts in Bronze."""

from __future__ import annotations

from tillbook.bronze.feeds import RETURN_EVENTS, TILL_LINES
from tillbook.functions.rules import first_match
from tillbook.landing.files import announced_files, measure_files
from tillbook.operators.frames import (
    with_columns,
    select_columns,
    merge_summaries,
    summarize,
    fill_nulls_with_zero,
)
from tillbook.quality.runs import Outcome, store_and_record
from tillbook.sources.layouts import batch_id_expr
from tillbook.warehouse import Warehouse

_FILE_KEY = ("feed", "source_file")
_COUNT_COLUMNS = ("accepted_rows", "quarantined_rows")

_STATUS_RULES = {
    "UNANNOUNCED": "isnull(announced_rows)",
    "FILE_CHANGED": "has_changed",
    "ROWS_DIFFER": "row_difference != 0",
}


def reconcile_manifests(warehouse: Warehouse) -> Outcome:
    """Run one check per feed and file name. A listed file fails if it is missing, modified or its row count differs."""
    feeds = (TILL_LINES, RETURN_EVENTS)
    warehouse.ensure(*(feed.accepted for feed in feeds))
    bronze_count_dfs = (
        summarize(
            with_columns(table(warehouse), feed=f"'{feed.layout.landing_path}'"),
            _FILE_KEY,
            **{name: "count(*)"},
        )
        for feed in feeds
        for name, table in zip(_COUNT_COLUMNS, feed.tables)
    )
    landed_df = measure_files(warehouse.landing).selectExpr(
        "file_path", "struct(size_bytes, sha256) AS found"
    )
    manifest_df = announced_files(warehouse.landing).where(
        f"feed IN {tuple(feed.layout.landing_path for feed in feeds)}"
    )
    expected_df = summarize(
        with_columns(
            manifest_df.join(landed_df, "file_path", "left"),
            source_file="substring_index(file_path, '/', -1)",
        ),
        _FILE_KEY,
        announced_rows="sum(data_rows)",
        has_changed="bool_or(found IS DISTINCT FROM struct(size_bytes, sha256))",
    )
    file_counts_df = with_columns(
        fill_nulls_with_zero(
            merge_summaries(expected_df, *bronze_count_dfs, by=_FILE_KEY),
            _COUNT_COLUMNS,
        ),
        batch_id=batch_id_expr("source_file"),
        row_difference=f"{' + '.join(_COUNT_COLUMNS)} - announced_rows",
    )
    status_df = select_columns(
        with_columns(file_counts_df, status=first_match(_STATUS_RULES, "MATCHED")),
        "feed source_file batch_id announced_rows accepted_rows quarantined_rows row_difference status",
    )
    checks_df = with_columns(status_df, passed="status IN ('MATCHED', 'UNANNOUNCED')")
    return store_and_record(
        warehouse,
        "bronze",
        "manifest_reconciliation",
        checks_df,
        "feed || '/' || source_file",
    )
