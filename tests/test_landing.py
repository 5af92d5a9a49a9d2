"""Tests for landing file ingestion. The malformed lines and edge-case values are synthetic."""

import hashlib
import os
import random
from datetime import datetime

import pytest

from tests import shop
from tests.comparison import LARGE_DATA_CONF, to_multiset, settings
from tillbook import Sources, Warehouse
from tillbook.bronze import feeds, masters
from tillbook.sources import arrivals, tables
from tillbook.sources.csv_files import read_snapshot, write_snapshot
from tillbook.sources.layouts import CUSTOMERS, RETURNS, STORES, TRANSACTIONS
from tillbook.sources.locations import Location
from tillbook.streaming.ingest import IngestionResult, ingest_files, read_raw

BATCH_ID = "BATCH_00000000000000A1"

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
}


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def warehouse(spark, tmp_path, landing):
    return Warehouse(spark, str(tmp_path / "warehouse"), Sources(landing=str(landing)))


def create_staged_df(spark, lines_by_path):
    rows = [
        (path, line_number, text)
        for path, lines in lines_by_path.items()
        for line_number, text in enumerate(lines, 1)
    ]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(
        rows, "file_path STRING, line_number BIGINT, line_text STRING"
    )


def test_rescued_row_count_includes_batches_beyond_recent_progress_limit(
    spark, warehouse, landing, monkeypatch
):
    monkeypatch.setattr(arrivals, "BYTES_PER_DELIVERY", 1)
    for i in range(5):
        shop.write_landing_file(landing, RETURNS, [], f"{i}.csv", "short,line\n")
    with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        assert ingest_files(warehouse, RETURNS) == IngestionResult(
            rows=5, rescued_rows=5
        )


def test_ingests_each_file_once_regardless_of_age_and_rescues_malformed_lines(
    warehouse, landing
):
    extra_fields_line = ",".join("x" * 18)
    shop.write_landing_file(
        landing,
        RETURNS,
        [shop.taken_back(' r "1", ', "a")],
        "first one.csv",
        f"\nshort,line\n{extra_fields_line}\n",
    )
    assert ingest_files(warehouse, RETURNS) == IngestionResult(rows=3, rescued_rows=2)
    assert ingest_files(warehouse, RETURNS) == IngestionResult()
    shop.write_landing_file(
        landing, RETURNS, [shop.taken_back("r2", "a")], "second.csv"
    )
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(landing / "returns" / "second.csv", (old_mtime, old_mtime))
    assert ingest_files(warehouse, RETURNS) == IngestionResult(rows=1)
    assert to_multiset(
        read_raw(warehouse, RETURNS).select("return_id", "rescued_data", "source_file")
    ) == to_multiset(
        [
            (' r "1", ', None, "first one.csv"),
            ("short", "short,line", "first one.csv"),
            ("x", extra_fields_line, "first one.csv"),
            ("r2", None, "second.csv"),
        ]
    )


def test_bronze_resumes_after_crash_between_table_commits(
    warehouse, landing, monkeypatch
):
    shop.write_landing_file(
        landing,
        TRANSACTIONS,
        [shop.line("good"), shop.line("bad", quantity="x")],
        "day.csv",
    )
    original_commit = tables.Table._commit

    def crash_on_quarantine(table, *args):
        if table.location.name.endswith("quarantine"):
            raise OSError("power cut")
        original_commit(table, *args)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="power cut"):
        patched.setattr(tables.Table, "_commit", crash_on_quarantine)
        feeds.transactions(warehouse.reopen())
    resumed_warehouse = warehouse.reopen()
    assert (
        feeds.transactions(resumed_warehouse).count(),
        feeds.transactions_quarantine(resumed_warehouse).count(),
    ) == (1, 1)


def test_snapshot_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        " padded ",
        '"',
        '""a"',
        "a,b",
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "back\\",
        '\\"',
        "#1",
        "Žluť 茶 🍵",
    ]
    values += ['{"a": "b, c"}', " ", "\t", "\n", "null", "x" * 5000, ' "a" ', None]
    rows = [dict.fromkeys(CUSTOMERS.columns, value) for value in values] + [
        dict(zip(*[CUSTOMERS.columns] * 2))
    ]
    location = Location(spark, tmp_path / "snapshot")
    write_snapshot(
        shop.create_raw_df(spark, CUSTOMERS, [*rows, {"customer_id": ""}]),
        location,
        CUSTOMERS,
    )
    expected = [(*row.values(), None) for row in rows] + [(None,) * 6]
    assert to_multiset(
        read_snapshot(location, CUSTOMERS).select(*CUSTOMERS.columns, "rescued_data")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "cards",
    [["plain", '"a, b"'], ["plain", 'two\n"lines"', "\n\n", '",\n",', "long\n" * 1500]],
)
def test_single_snapshot_file_is_read_in_multiple_partitions(spark, landing, cards):
    cards = cards * 3 + cards[:4] * 200
    rows = [
        shop.customer(f"C{i}", loyalty_card_id=card) for i, card in enumerate(cards)
    ]
    shop.write_landing_file(
        landing, CUSTOMERS, rows, more_lines='stray,1,F,True,5" card\nlast,1,F,True,x'
    )
    with settings(spark, SMALL_PARTITION_CONF | LARGE_DATA_CONF):
        snapshot_df = read_snapshot(
            Location(spark, landing / CUSTOMERS.landing_path), CUSTOMERS
        )
        actual_rows = snapshot_df.selectExpr(
            "customer_id", "loyalty_card_id", "spark_partition_id()"
        ).collect()
    expected = [(row["customer_id"], row["loyalty_card_id"]) for row in rows] + [
        ("stray", '5" card'),
        ("last", "x"),
    ]
    assert (
        to_multiset(row[:2] for row in actual_rows) == to_multiset(expected)
        and len({row[2] for row in actual_rows}) > 1
    )


def test_read_snapshot_supports_crlf_line_endings(spark, tmp_path):
    (tmp_path / "dos.csv").write_bytes(
        b'a,b,c,d,e\r\nC1,40,F,True,"x\r\ny"\r\nC2,41,M,False,\r\n'
    )
    snapshot_df = read_snapshot(Location(spark, tmp_path / "dos.csv"), CUSTOMERS)
    assert to_multiset(
        snapshot_df.select("customer_id", "loyalty_card_id")
    ) == to_multiset([("C1", "x\r\ny"), ("C2", None)])


def test_malformed_line_raises_for_stores_and_is_quarantined_for_customers(
    warehouse, landing
):
    shop.write_landing_file(
        landing, STORES, [shop.store("S1")], more_lines="S2,short\n"
    )
    shop.write_landing_file(
        landing, CUSTOMERS, [shop.customer("C1")], more_lines="C2,40,F,False,,surplus\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        masters.stores.accepted(warehouse.reopen())
    quarantined_df = masters.customers.quarantine(warehouse.reopen()).select(
        "customer_id", "quarantine_reasons"
    )
    assert quarantined_df.collect() == [("C2", "ERR:RESCUED_DATA")]
