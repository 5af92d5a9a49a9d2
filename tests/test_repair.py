"""Test repair and replay of quarantined rows. The malformed rows are synthetic test data."""

from tests import shop
from tillbook import Sources, Warehouse
from tillbook.bronze.feeds import RETURN_EVENTS, TILL_LINES
from tillbook.bronze.repair import (
    REPAIR_CONFLICT_CODE,
    quarantine_with_status,
    repair_and_replay,
)
from tillbook.silver.lines import collapsed_lines

REPAIRABLE_VALUES = {
    "order_date": "03.03.2025",
    "unit_price_eur": "2,50",
    "net_revenue_eur": "€9.00",
    "quantity": "4.0",
    "membership_active": "yes",
    "order_status": "completed",
    "sales_channel": "in store",
    "batch_id": None,
    "ingestion_date": "pending",
    "promo_week_id": "PW25-1",
    "is_promo_period": None,
    "is_self_checkout": "?",
}
UNREPAIRABLE_VALUES = {
    "order_time": "10:15",
    "quantity": "1.5",
    "unit_price_eur": "1,234",
    "product_id": None,
    "payment_type": "Barter",
    "data_quality_flag": "ERR:PRICE_NULL",
    "rescued_data": "a,b",
}


def test_repair_restores_original_rows_and_replays_each_copy_once(spark, tmp_path):
    repairable_lines = [
        {**shop.line(column), column: value}
        for column, value in REPAIRABLE_VALUES.items()
    ]
    unrepairable_lines = [
        {**shop.line(f"lost {column}"), column: value}
        for column, value in UNREPAIRABLE_VALUES.items()
    ]
    returns = [
        shop.taken_back("r", "a", refund_amount_eur="2,25", reason_code="changed mind")
    ]
    sources = Sources(
        shop.write_tables(
            tmp_path / "raw",
            lines=[*repairable_lines, repairable_lines[0], *unrepairable_lines],
            returns=returns,
        )
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), sources)

    repair_and_replay(warehouse)
    repair_and_replay(warehouse.reopen())

    expected = TILL_LINES.layout.typed(
        shop.create_raw_df(
            spark, TILL_LINES.layout, map(shop.line, [*REPAIRABLE_VALUES, "order_date"])
        )
    )
    accepted = TILL_LINES.accepted.stored(warehouse)
    columns = TILL_LINES.layout.columns
    assert sorted(accepted.select(columns).collect()) == sorted(
        expected.select(columns).collect()
    )

    outcomes = quarantine_with_status(warehouse, TILL_LINES).collect()
    repaired = [row for row in outcomes if row.repair_status == "REPAIRED"]
    assert sorted(row.repaired_columns for row in repaired) == sorted(
        [*REPAIRABLE_VALUES, "order_date"]
    )
    assert {row.replayed_fingerprint for row in repaired} == {
        row.fingerprint for row in accepted.collect()
    }
    unrepaired = [row for row in outcomes if row.repair_status == "UNREPAIRABLE"]
    assert len(unrepaired) == len(unrepairable_lines) and all(
        row.remaining_reasons == row.quarantine_reasons for row in unrepaired
    )

    assert RETURN_EVENTS.quarantine.stored(warehouse).select(
        "repair_status"
    ).collect() == [("REPAIRED",)]
    replayed = RETURN_EVENTS.accepted.stored(warehouse).selectExpr(
        "reason_code", "string(refund_amount_eur)"
    )
    assert replayed.collect() == [("Changed_Mind", "2.25")]


def test_repair_does_not_invalidate_an_accepted_line(spark, tmp_path):
    valid_line = shop.line("a", order_time="10:15:37")
    malformed_overrides = [
        {"order_time": "10:15"},
        {"unit_price_eur": "2,60"},
        {"unit_price_eur": "2,50"},
    ]
    sources = Sources(
        shop.write_tables(
            tmp_path / "raw",
            lines=[
                valid_line,
                *(valid_line | override for override in malformed_overrides),
            ],
        )
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), sources)

    repair_and_replay(warehouse)

    outcomes = quarantine_with_status(warehouse, TILL_LINES).select(
        "repair_status", "remaining_reasons"
    )
    assert sorted(outcomes.collect()) == [
        ("REPAIRED", ""),
        ("UNREPAIRABLE", "ERR:INVALID_ORDER_TIME"),
        ("UNREPAIRABLE", REPAIR_CONFLICT_CODE),
    ]
    assert collapsed_lines(warehouse.reopen()).select(
        "source_row_count", "has_conflict"
    ).collect() == [(2, False)]
