"""Test the streaming jobs with late, duplicate and out-of-order data, including recovery from a failure."""

from datetime import date

import pytest

from tests import shop
from tests.comparison import to_multiset
from tests.shop import line, record_hash, taken_back
from tillbook import Sources, Warehouse
from tillbook.sources.layouts import RETURNS, TRANSACTIONS
from tillbook.streaming import line_status, return_matching, takings
from tillbook.streaming.live import catch_up

YEAR_LATE_FIELDS = {"ingestion_date": "2026-03-03"}

DELIVERIES = [
    (
        [
            line("retried"),
            line("altered"),
            line("broken", quantity="x"),
            shop.void("void"),
        ],
        [
            taken_back("before-its-sale", "late", return_quantity="5"),
            taken_back("of-void", "void"),
        ],
    ),
    (
        [
            *[line("retried", **YEAR_LATE_FIELDS)] * 3,
            line("altered", quantity="5"),
            line("late", **YEAR_LATE_FIELDS),
        ],
        [
            taken_back("day-30", "retried", return_date="2025-04-02"),
            taken_back("day-31", "retried", return_date="2025-04-03"),
        ],
    ),
    (
        [line("altered"), line("other-month", order_date="2025-05-05")],
        [taken_back("day-30", "retried", return_date="2025-04-02")],
    ),
]


def inject_failure_after(handler):
    def run_then_fail(*args):
        handler(*args)
        raise OSError("power cut")

    return run_then_fail


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Ingest all three batches. The second is applied, fails before its checkpoint commit, and is replayed."""
    landing_dir = tmp_path_factory.mktemp("landing")
    warehouse = Warehouse(
        spark,
        str(tmp_path_factory.mktemp("warehouse")),
        Sources(landing=str(landing_dir)),
    )
    batch_handlers = {
        line_status: "upsert_delivery",
        takings: "count_delivery",
        return_matching: "match_delivery",
    }
    for batch_index, (lines, returns) in enumerate(DELIVERIES):
        shop.write_landing_file(landing_dir, TRANSACTIONS, lines, f"{batch_index}.csv")
        shop.write_landing_file(landing_dir, RETURNS, returns, f"{batch_index}.csv")
        if batch_index == 1:
            with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
                Exception, match="power cut"
            ):
                for job, handler_name in batch_handlers.items():
                    monkeypatch.setattr(
                        job,
                        handler_name,
                        inject_failure_after(getattr(job, handler_name)),
                    )
                catch_up(warehouse)
        catch_up(warehouse)
    return warehouse


def test_line_status_deduplicates_retries_and_preserves_conflicts(warehouse):
    statuses = line_status.line_status_table(warehouse).read()
    actual = statuses.selectExpr(
        "record_hash", "line_status", "copies", "year(last_ingestion_date)", "quantity"
    )
    assert to_multiset(actual) == to_multiset(
        [
            (record_hash("retried"), "RETRIED", 4, 2026, 4),
            (record_hash("altered"), "CONFLICT", 3, 2025, None),
            (record_hash("void"), "SINGLE", 1, 2025, 0),
            (record_hash("late"), "SINGLE", 1, 2026, 4),
            (record_hash("other-month"), "SINGLE", 1, 2025, 4),
        ]
    )


def test_store_revenue_counts_each_line_once_by_order_date(warehouse):
    assert to_multiset(takings.store_revenue_table(warehouse).read()) == to_multiset(
        [("S1", date(2025, 3, 3), 4, 17, 36), ("S1", date(2025, 5, 5), 1, 4, 9)]
    )


def test_returns_match_sales_regardless_of_arrival_order(warehouse):
    matches = return_matching.return_matches_table(warehouse).read()
    assert to_multiset(
        matches.select("return_id", "record_hash", "days_to_return", "exceeds_sale")
    ) == to_multiset(
        [
            ("before-its-sale", record_hash("late"), 2, True),
            ("day-30", record_hash("retried"), 30, False),
        ]
    )
