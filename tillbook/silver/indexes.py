"""Indexes that map each feed's IDs to month partitions, so incremental loads can locate the affected rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillbook.bronze.feeds import RETURN_EVENTS, TILL_LINES, Feed
from tillbook.operators.joins import ROW_ADDRESS_COLUMNS, add_row_addresses
from tillbook.sources.key_index import KeyIndex
from tillbook.sources.tables import Tags
from tillbook.warehouse import Dataset, Warehouse

# Checkpoint tag that records how much of the feed's Bronze table a dataset has processed.
_PROCESSED_FOLDERS_TAG = "bronze_folders"


def get_unprocessed_rows(
    feed: Feed, consumer: Dataset, warehouse: Warehouse
) -> tuple[DataFrame, Tags]:
    """Return the accepted rows ``consumer`` has not yet processed, and the checkpoint tags to store once it has."""
    feed.accepted.ensure(warehouse)
    accepted_table = feed.accepted.table(warehouse)
    return accepted_table.read_since(
        consumer.table(warehouse).tag(_PROCESSED_FOLDERS_TAG, 0)
    ), {_PROCESSED_FOLDERS_TAG: accepted_table.position()}


@dataclass(frozen=True)
class FeedKeys:
    feed: Feed
    columns: Sequence[str]

    def index(self, warehouse: Warehouse) -> KeyIndex:
        return KeyIndex(warehouse.folder("silver") / f"{self.feed.name}_key_index")

    def catch_up(self, consumer: Dataset, warehouse: Warehouse) -> Tags:
        """Index the rows ``consumer`` has not yet processed and return its new checkpoint tags.

        Unpartitioned tables need no index and are skipped.
        """
        if not warehouse.partitioned:
            return {}
        unprocessed_df, checkpoint_tags = get_unprocessed_rows(
            self.feed, consumer, warehouse
        )
        self.index(warehouse).add(unprocessed_df, *self.columns, month=self.feed.month)
        return checkpoint_tags

    def indexed_dataset(
        self, name: str, transform: Callable[[DataFrame], DataFrame], wide: bool = False
    ) -> Dataset:
        """Declare a Silver table built from all the feed's accepted rows, indexing new rows concurrently.

        With ``wide``, rows are not repartitioned on write. In an unpartitioned warehouse they are stored
        in the bucketed layout that ``apply_lookups`` requires.
        """

        def build_table(warehouse: Warehouse, tags: Tags) -> None:
            accepted_df = self.feed.accepted(warehouse)
            output_df, checkpoint_tags = warehouse.together(
                lambda _: transform(accepted_df), partial(self.catch_up, silver_dataset)
            )
            month_partition = self.feed.month if warehouse.partitioned else None
            table = silver_dataset.table(warehouse)
            tags = {**tags, **checkpoint_tags}
            if wide and month_partition is None:
                table.write_in_buckets(
                    *add_row_addresses(output_df, accepted_df.count()),
                    hidden=ROW_ADDRESS_COLUMNS,
                    tags=tags,
                )
            else:
                table.write(
                    output_df, partition_by=month_partition, gather=not wide, tags=tags
                )

        silver_dataset = Dataset("silver", name, build_table, "feeds")
        return silver_dataset


LINE_KEYS = FeedKeys(TILL_LINES, ("record_hash", "transaction_id", "basket_id"))
RETURN_KEYS = FeedKeys(RETURN_EVENTS, ("return_id", "original_basket_id"))
