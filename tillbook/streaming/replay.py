"""Backfill a stream from stored rows in several bounded batches rather than a single large one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.operators.frames import with_columns, with_global_aggregates
from tillbook.sources.locations import Location
from tillbook.sources.parquet import create_parquet_writer
from tillbook.streaming.runner import stream_parquet


def replay_in_batches(
    df: DataFrame,
    input_dir: Location,
    num_batches: int,
    process_stream: Callable[[DataFrame], None],
) -> None:
    """Split ``df`` into batches by ingestion date, then move each into ``input_dir`` and process it in order.

    ``process_stream`` receives the stream over ``input_dir`` and must process the available data and then stop.
    """
    quantiles = ", ".join(str(i / num_batches) for i in range(1, num_batches + 1))
    batched_df = with_columns(
        with_global_aggregates(
            df, df, last_days=f"percentile_approx(ingestion_date, array({quantiles}))"
        ),
        delivery=" + ".join(
            f"int(ingestion_date > last_days[{i}])" for i in range(num_batches)
        ),
    )
    staging_dir = input_dir.parent.new_draft()
    create_parquet_writer(batched_df.drop("last_days")).partitionBy("delivery").parquet(
        staging_dir.uri
    )
    stream = stream_parquet(input_dir, df.schema)
    partitions = staging_dir.partitions("delivery")
    for batch_id in sorted(partitions, key=int):
        partitions[batch_id].move_to(input_dir / f"delivery-{batch_id}")
        process_stream(stream)
    if not partitions:
        process_stream(stream)
