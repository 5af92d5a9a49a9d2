"""Run the streaming jobs against a folder of raw tables.

The feeds are first streamed through Bronze. The accepted rows are then replayed to each job in several batches,
and the job stops and restarts from its checkpoint between batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.bronze import feeds
from tillbook.operators.frames import select_columns
from tillbook.sources.layouts import TRANSACTIONS
from tillbook.sources.scratch import new_scratch_folder
from tillbook.streaming import line_status, return_matching, takings
from tillbook.streaming.replay import replay_in_batches
from tillbook.warehouse import Warehouse, get_session_warehouse

DEFAULT_NUM_BATCHES = 3


def _backfill(
    job: Callable[[Warehouse, DataFrame], None], df: DataFrame, num_batches: int
) -> Warehouse:
    warehouse = Warehouse(
        df.sparkSession, new_scratch_folder(df.sparkSession, "stream").uri
    )
    replay_in_batches(
        df, warehouse.location / "inbox", num_batches, partial(job, warehouse)
    )
    return warehouse


def stream_transaction_upsert(
    spark: SparkSession, source_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return one row per transaction line, deduplicating retries and nulling the details if duplicates conflict."""
    lines_df = feeds.transactions(get_session_warehouse(spark, source_dir)).select(
        *TRANSACTIONS.columns
    )
    return select_columns(
        line_status.line_status_table(
            _backfill(line_status.maintain_line_status, lines_df, num_batches)
        ).read(),
        """record_hash line_status copies first_ingestion_date last_ingestion_date basket_id product_id order_date
        order_status quantity net_revenue_eur""",
    )


def stream_store_revenue(
    spark: SparkSession, source_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return provisional daily revenue per store, counting retries once and late lines on their order date."""
    lines_df = feeds.transactions(get_session_warehouse(spark, source_dir))
    lines_df = lines_df.select(*takings.LINE_COLUMNS, "order_status", "ingestion_date")
    return takings.store_revenue_table(
        _backfill(takings.maintain_takings, lines_df, num_batches)
    ).read()


def stream_return_matching(
    spark: SparkSession, source_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Match each return to its purchase, flagging returns that exceed the quantity purchased or the amount paid."""
    events_df = return_matching.build_events(
        *get_session_warehouse(spark, source_dir).together(
            feeds.transactions, feeds.returns
        )
    )
    return return_matching.return_matches_table(
        _backfill(return_matching.maintain_matches, events_df, num_batches)
    ).read()
