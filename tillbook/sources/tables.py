"""Versioned tables, stored as numbered Parquet folders that are each committed by writing a snapshot file.

Writes never modify earlier folders. As a result, a failed job leaves the table unchanged, a merge can
read the table it is overwriting, and published views stay pinned to the version they were validated
against.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.sources.locations import Location
from tillbook.sources.parquet import (
    BucketSpec,
    create_parquet_writer,
    read_buckets,
    write_buckets,
)

_SNAPSHOT_FILE = "_snapshot.json"
_PARTITION = "partition"

Tags = Mapping[str, object]


@dataclass(frozen=True)
class TableSnapshot:
    """Metadata for one table version: its schema, its data folders with their partition values, and its tags.

    For a bucketed version, ``layout`` holds the bucket spec and the physical schema of the files.
    """

    schema: dict
    folders: dict[str, str | None]
    tags: dict[str, object]
    layout: dict | None = None


class Table:
    """A single-writer versioned table. Tags are committed with the data and carry over to later versions."""

    def __init__(self, location: Location) -> None:
        self.location = location

    def snapshot(self) -> TableSnapshot | None:
        return next(self._history(), None)

    def tag(self, name: str, default: object = None) -> object:
        snapshot = self.snapshot()
        return snapshot.tags.get(name, default) if snapshot else default

    def schema(self) -> StructType:
        return StructType.fromJson(self._existing_snapshot().schema)

    def read(
        self,
        partitions: Collection[str] | None = None,
        as_of: TableSnapshot | None = None,
    ) -> DataFrame:
        """Read the current or ``as_of`` version, optionally pruned to ``partitions``.

        Unpartitioned data is always included.
        """
        snapshot = as_of or self._existing_snapshot()
        partition_values = {
            None,
            *(snapshot.folders.values() if partitions is None else partitions),
        }
        return self._scan(
            snapshot,
            [
                name
                for name, value in snapshot.folders.items()
                if value in partition_values
            ],
        )

    def read_as_laid_out(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but preserve bucketing and include hidden columns if the current version has them."""
        snapshot = self._existing_snapshot()
        if snapshot.layout is None or not snapshot.folders:
            return self.read(partitions, snapshot)
        (folder,), layout = snapshot.folders, snapshot.layout
        return read_buckets(
            self.location / folder,
            StructType.fromJson(layout["schema"]),
            BucketSpec(*layout["buckets"]),
        )

    def position(self) -> int:
        """Return the current offset for ``read_since``. Only valid for append-only tables."""
        return len(self._existing_snapshot().folders)

    def read_since(self, offset: int) -> DataFrame:
        snapshot = self._existing_snapshot()
        return self._scan(snapshot, list(snapshot.folders)[offset:])

    def as_sql(self) -> str:
        """Return a SQL subquery that is pinned to the current version and unaffected by later writes."""
        snapshot = self._existing_snapshot()
        schema = StructType.fromJson(snapshot.schema)
        if not snapshot.folders:
            nulls = ", ".join(
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            )
            return f"(SELECT {nulls} WHERE false)"
        partitions = defaultdict(list)
        sources = []
        for folder, value in snapshot.folders.items():
            if value is None:
                sources.append(f"parquet.`{self.location / folder}`")
            else:
                partitions[(self.location / folder).parent.uri].append(f"'{value}'")
        for parent, values in partitions.items():
            sources.append(
                f"parquet.`{parent}` WHERE string({_PARTITION}) IN ({', '.join(values)})"
            )
        selects = (
            f"SELECT {', '.join(schema.names)} FROM {source}" for source in sources
        )
        return f"({' UNION ALL '.join(selects)})"

    def write(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        gather: bool = True,
        replacing: Collection[str] | None = None,
        tags: Tags | None = None,
    ) -> None:
        """Write ``df``, overwriting the partitions listed in ``replacing`` or, by default, the whole table.

        ``partition_by`` is a SQL expression whose values are valid folder names, such as a month. Pass
        ``gather=False`` to skip the rebalance shuffle when the data is already mostly clustered by that expression.
        """
        version = self._next_version()
        _write_parquet(df, ["*"], self.location / version, partition_by, gather)
        self._commit(
            version, df.schema, self._folders(version, partition_by), replacing, tags
        )

    def write_in_buckets(
        self,
        df: DataFrame,
        bucket_spec: BucketSpec,
        *,
        hidden: Sequence[str] = (),
        tags: Tags | None = None,
    ) -> None:
        """Overwrite the table with bucketed data. Only ``read_as_laid_out`` returns the ``hidden`` columns."""
        version = self._next_version()
        write_buckets(df, self.location / version, bucket_spec)
        layout = {"buckets": list(bucket_spec), "schema": df.schema.jsonValue()}
        has_files = any(
            name.endswith(".parquet") for name in (self.location / version).children()
        )
        self._commit(
            version,
            df.drop(*hidden).schema,
            {version: None} if has_files else {},
            None,
            tags,
            layout,
        )

    def append(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        tags: Tags | None = None,
    ) -> None:
        self.write(df, partition_by=partition_by, replacing=(), tags=tags)

    def declare(self, schema: StructType, tags: Tags | None = None) -> None:
        """Create an empty table if none exists, and set tags without modifying any data."""
        self._commit(self._next_version(), schema, {}, (), tags)

    def superseded(self, keep: int) -> list[Location]:
        """List the data folders not referenced by the latest ``keep`` versions. Deletion is left to their owner."""
        history = [set(snapshot.folders) for snapshot in self._history()]
        unreferenced = set().union(*history[keep:]).difference(*history[:keep])
        return [
            self.location / folder
            for folder in sorted(unreferenced)
            if (self.location / folder).exists()
        ]

    def _history(self) -> Iterator[TableSnapshot]:
        """Yield the committed snapshots, latest first."""
        for version in reversed(self._versions()):
            file = self.location / version / _SNAPSHOT_FILE
            if file.exists():
                yield TableSnapshot(**json.loads(file.read_text()))

    def _existing_snapshot(self) -> TableSnapshot:
        snapshot = self.snapshot()
        if snapshot is None:
            raise FileNotFoundError(f"No table has been stored at {self.location}")
        return snapshot

    def _scan(self, snapshot: TableSnapshot, folders: Sequence[str]) -> DataFrame:
        reader = self.location.spark.read.schema(StructType.fromJson(snapshot.schema))
        return reader.parquet(*((self.location / folder).uri for folder in folders))

    def _versions(self) -> list[str]:
        return [
            name
            for name in self.location.children()
            if name[0] == "v" and name[1:].isdigit()
        ]

    def _next_version(self) -> str:
        return (
            f"v{max((int(name[1:]) for name in self._versions()), default=0) + 1:08d}"
        )

    def _folders(self, folder: str, partition_by: str | None) -> dict[str, str | None]:
        if partition_by is None:
            return {folder: None}
        partitions = (self.location / folder).partitions(_PARTITION)
        return {
            f"{folder}/{location.name}": value for value, location in partitions.items()
        }

    def _commit(
        self,
        version: str,
        schema: StructType,
        folders: Mapping[str, str | None],
        replacing: Collection[str] | None,
        tags: Tags | None,
        layout: dict | None = None,
    ) -> None:
        previous = self.snapshot() or TableSnapshot({}, {}, {})
        retained = {
            folder: partition
            for folder, partition in previous.folders.items()
            if replacing is not None and partition not in replacing
        }
        snapshot = TableSnapshot(
            schema.jsonValue(),
            {**retained, **folders},
            {**previous.tags, **(tags or {})},
            layout,
        )
        (self.location / version / _SNAPSHOT_FILE).publish_text(
            json.dumps(asdict(snapshot))
        )


def write_to_tables(
    df: DataFrame,
    destinations: Mapping[str, tuple[Table, Sequence[str]]],
    *,
    partition_by: str | None = None,
    gather: bool = True,
    replacing: Collection[str] | None = None,
    tags: Tags | None = None,
) -> None:
    """Like ``Table.write``, but route ``df`` to multiple tables in a single pass using its ``destination`` column.

    ``destinations`` maps each destination name to its table and columns. Rows with other destinations are dropped.
    """
    versions = {
        name: table._next_version() for name, (table, _) in destinations.items()
    }
    first_destination = next(iter(destinations))
    staging = destinations[first_destination][0].location / versions[first_destination]
    schema = df.schema
    output_columns = {"destination"}.union(
        *(columns for _, columns in destinations.values())
    )
    _write_parquet(
        df,
        [name for name in schema.names if name in output_columns],
        staging,
        partition_by,
        gather,
        "destination",
    )
    for name, (table, columns) in destinations.items():
        staged = staging / f"destination={name}"
        folder = f"{versions[name]}/rows"
        folders = {}
        if staged.exists():
            staged.move_to(table.location / folder)
            folders = table._folders(folder, partition_by)
        table._commit(
            versions[name],
            StructType([schema[column] for column in columns]),
            folders,
            replacing,
            tags,
        )


def _write_parquet(
    df: DataFrame,
    columns: Sequence[str],
    target: Location,
    partition_by: str | None,
    gather: bool,
    *partition_cols: str,
) -> None:
    if partition_by is not None:
        columns = (*columns, f"{partition_by} AS {_PARTITION}")
        partition_cols = (*partition_cols, _PARTITION)
    df = df.selectExpr(*columns)
    if partition_by is not None and gather:
        # Rebalance to avoid small files and to split skewed partitions that are too large for one task.
        df = df.hint("rebalance", *partition_cols)
    create_parquet_writer(df).partitionBy(*partition_cols).parquet(target.uri)
