"""Helpers for creating file streams and running them until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.sources.arrivals import create_file_stream_reader
from tillbook.sources.locations import Location


def stream_parquet(location: Location, schema: StructType | str) -> DataFrame:
    """Stream a single Parquet file, or all files arriving in a directory and its subdirectories."""
    # The file source requires a directory unless given a glob, so wrap the name in a single-alternative glob.
    glob_path = location.parent / f"{{{location.name}}}"
    return create_file_stream_reader(location.spark, schema).parquet(
        glob_path.uri, recursiveFileLookup=True
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process all currently available data, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def run_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, int], None],
    spark_conf: Mapping[str, str] | None = None,
) -> None:
    """Call ``batch_handler`` with each new micro-batch and its ID. The last batch is replayed after a crash.

    A streaming query runs in a cloned session, so the ``spark_conf`` overrides do not affect other jobs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for key, value in (spark_conf or {}).items():
            batch_df.sparkSession.conf.set(key, value)
        batch_handler(batch_df, batch_id)

    run_available_now(stream.writeStream.foreachBatch(process_batch), checkpoint)
