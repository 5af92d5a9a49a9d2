"""Tests for ledger-based batch loading, manifest reconciliation against Bronze and master data updates. All rows are synthetic."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import shop
from tillbook import Sources, Warehouse
from tillbook.bronze import feeds
from tillbook.cli import main
from tillbook.landing.reconciliation import reconcile_manifests
from tillbook.silver.lines import collapsed_lines
from tillbook.silver.returns import fact_returns
from tillbook.silver.sales import fact_sales
from tillbook.sources.layouts import RETURNS, TRANSACTIONS

LATE_ARRIVAL_FIELDS = {
    "data_quality_flag": "INFO:LATE_ARRIVAL",
    "order_date": "2025-03-01",
    "ingestion_date": shop.MONDAY,
}
MISDATED_FIELDS = {"ingestion_date": "2025-03-04"}

# Batches in publication order: (start and end day in March, per-line overrides, expected status, failed checks).
BATCH_CASES = [
    ((3, 4), [LATE_ARRIVAL_FIELDS, {"quantity": "x"}, *[{}] * 8], "LOADED", []),
    ((4, 5), [{}], "OVERLAP", ["overlap"]),
    ((7, 6), [{}], "REVERSED_PERIOD", ["reversed_period"]),
    ((30, 31), [{}], "UNPRICED", ["unpriced"]),
    ((5, 5), [], "EMPTY", []),
    ((5, 5), [LATE_ARRIVAL_FIELDS, *[{}] * 8], "INVALID", ["late_rate"]),
    (
        (5, 5),
        [MISDATED_FIELDS, {"product_id": "P2"}],
        "INVALID",
        ["wrong_file_date_rows", "missing_products"],
    ),
    (
        (5, 5),
        [{**LATE_ARRIVAL_FIELDS, "order_date": shop.MONDAY}, *[{}] * 9],
        "INVALID",
        ["invalid_late_rows"],
    ),
    ((5, 5), [{}], "INVALID", ["sunday_files"]),
    ((5, 6), [{}], "LOADED", []),
    ((8, 30), [{"store_id": "S2"}], "INVALID", ["missing_stores"]),
]


def batch_id(batch_index):
    return f"BATCH_{batch_index:016X}"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def guarded(spark, tmp_path, landing):
    ledger = []
    for batch_index, (days, line_changes, _, _) in enumerate(BATCH_CASES):
        period = {
            "start_date": date(2025, 3, days[0]),
            "end_date": date(2025, 3, days[1]),
        }
        published_at = (
            datetime(2025, 4, 1, batch_index)
            if batch_index < len(BATCH_CASES) - 1
            else None
        )
        ledger.append(
            {
                "batch_id": batch_id(batch_index),
                **period,
                "late_rate": 0.0,
                "published_at_utc": published_at,
            }
        )
        lines = [
            shop.line(f"{batch_index}-{line_index}", **changes)
            for line_index, changes in enumerate(line_changes)
        ]
        shop.write_landing_file(
            landing,
            TRANSACTIONS,
            lines,
            f"transactions_20250303_{batch_id(batch_index)}.csv",
        )
        shop.write_landing_file(
            landing,
            RETURNS,
            [shop.taken_back(f"r{batch_index}", "0-2")],
            f"returns_{batch_id(batch_index)}.csv",
        )
    shop.write_landing_file(
        landing, TRANSACTIONS, [], f"transactions_20250302_{batch_id(8)}.csv"
    )
    shop.write_landing_file(
        landing,
        TRANSACTIONS,
        [shop.line("unlisted")],
        f"transactions_20250303_{batch_id(99)}.csv",
    )
    pq.write_table(pa.Table.from_pylist(ledger[::-1]), tmp_path / "ledger.parquet")
    tables_dir = shop.write_tables(
        tmp_path / "raw", prices=[shop.price("P1", end="2025-03-30")]
    )
    sources = Sources(tables_dir, str(landing), ledger=str(tmp_path / "ledger.parquet"))
    return Warehouse(spark, str(tmp_path / "warehouse"), sources)


def count_bronze_rows(warehouse):
    return [
        table.stored(warehouse).count()
        for table in (*feeds.TILL_LINES.tables, feeds.returns)
    ]


def test_reconciles_each_file_against_its_manifest(spark, tmp_path, landing):
    file_names = ["intact", "header_only", "edited", "gone", "name_reused"]
    for name in file_names:
        shop.write_landing_file(
            landing,
            TRANSACTIONS,
            [shop.line(name), shop.line("bad", quantity="x")] * (name != file_names[1]),
            name,
        )
    assert main(["announce", "--landing", str(landing)]) == 0
    existing_lines = [
        shop.line("old", source_file=name) for name in ("name_reused", "from_before")
    ]
    sources = Sources(shop.write_tables(tmp_path / "raw", existing_lines), str(landing))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), sources)
    feeds.transactions.ensure(warehouse)
    edited_path = landing / "transactions" / "edited"
    edited_path.write_text(edited_path.read_text().replace("Card", "Cash"))
    (landing / "transactions" / "gone").unlink()

    result = reconcile_manifests(warehouse.reopen())
    assert {row.source_file: row[3:8] for row in result.checks.collect()} == {
        "intact": (2, 1, 1, 0, "MATCHED"),
        "header_only": (0, 0, 0, 0, "MATCHED"),
        "edited": (2, 1, 1, 0, "FILE_CHANGED"),
        "gone": (2, 1, 1, 0, "FILE_CHANGED"),
        "name_reused": (2, 2, 1, 1, "ROWS_DIFFER"),
        "from_before": (None, 1, 0, None, "UNANNOUNCED"),
    }
    assert result.failed_checks == (
        "transactions/edited",
        "transactions/gone",
        "transactions/name_reused",
    )
