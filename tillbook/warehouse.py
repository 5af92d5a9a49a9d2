"""A warehouse is a folder of stored datasets; a dataset is a function whose result is kept there.

Datasets call one another like plain functions. Each stored version is tagged with the load it was built
from, so asking for a dataset builds it only if new input has arrived since. That is also what lets a
stopped refresh resume where it was.
"""

from __future__ import annotations

import hashlib
import logging
import threading
import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Literal, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.config import Layers, Parameters, Sources
from tillbook.session import apply_defaults
from tillbook.sources.layouts import FEEDS, MASTERS, Layout
from tillbook.sources.locations import Location
from tillbook.sources.scratch import new_scratch_folder, scratch_root
from tillbook.sources.tables import Table, Tags, write_to_tables

log = logging.getLogger(__name__)

T = TypeVar("T")
Scope = Literal["masters", "feeds", "load"]

_BUILD_LOCKS: dict[tuple[str, Callable], threading.RLock] = {}


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


@dataclass
class Warehouse:
    """One run's view of the warehouse at ``root``. Without ``sources`` it only reads what is stored.

    The sources are looked at when it is opened; ``reopen`` starts a run that sees later arrivals. In a
    ``partitioned`` warehouse the large tables are stored by month, which costs each a shuffle and lets later
    loads restate only the months that they touch. A new ``revision``, such as that of changed rules, rebuilds
    everything except the rows that the feeds have already appended to Bronze.
    """

    spark: SparkSession
    root: str
    sources: Sources | None = None
    parameters: Parameters = field(default_factory=Parameters)
    layers: Layers = field(default_factory=Layers)
    partitioned: bool = True
    revision: str = ""

    def __post_init__(self) -> None:
        apply_defaults(self.spark)
        self.location = Location(self.spark, self.root).qualified()
        self.tags = self._identify_input() if self.sources else {}

    def reopen(self, **changed_sources: str | None) -> Warehouse:
        return replace(
            self,
            sources=replace(self.sources, **changed_sources) if self.sources else None,
        )

    def folder(self, layer: str) -> Location:
        return self.location / getattr(self.layers, layer)

    def table(self, layer: str, name: str) -> Table:
        return Table(self.folder(layer) / name)

    def tables(self, layer: str) -> dict[str, Table]:
        """The tables that are stored in a layer, by name."""
        found = {
            name: self.table(layer, name) for name in self.folder(layer).children()
        }
        return {name: table for name, table in found.items() if table.snapshot()}

    def destinations(
        self, layer: str, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, tuple[Table, Sequence[str]]]:
        return {name: (self.table(layer, name), kept) for name, kept in columns.items()}

    def checkpoint(self, layer: str, stream: str) -> str:
        return (self.folder(layer) / "_checkpoints" / stream).uri

    @property
    def landing(self) -> Location:
        if self.sources.landing is None:
            raise ValueError("This needs a landing folder.")
        return Location(self.spark, self.sources.landing)

    def source_table(self, layout: Layout) -> Location | None:
        """Where the source lies as a Parquet table, if it does."""
        edition = (
            f"_{self.sources.edition}"
            if self.sources.edition and layout in MASTERS
            else ""
        )
        return self._if_present(self.sources.tables, f"{layout.name}{edition}.parquet")

    def landed(self, layout: Layout) -> Location | None:
        """Where CSV files of the source have landed, if any have."""
        return self._if_present(self.sources.landing, layout.landing_path)

    def repairs(self, layout: Layout) -> Location:
        """Where repaired rows of a feed are delivered."""
        return self.folder("raw") / f"{layout.name}_repairs"

    def admitted(self, layout: Layout) -> Location:
        """Where the feed's rows of admitted batches are delivered, a folder per batch."""
        return self.folder("raw") / f"{layout.name}_admitted"

    def _if_present(self, folder: str | None, child: str) -> Location | None:
        place = Location(self.spark, folder) / child if folder else None
        return place if place and place.exists() else None

    def _signatures(self, layouts: Sequence[Layout]) -> list[str | None]:
        places = [
            place
            for layout in layouts
            for place in (self.source_table(layout), self.landed(layout))
        ]
        return [place and place.signature() for place in places]

    def _identify_input(self) -> dict[str, str]:
        """What this run works from: its ``masters`` and its ``feeds`` under its settings, and as ``load`` both."""
        settings = (self.parameters, self.partitioned, self.revision)
        guarded = self.sources.ledger is not None
        delivered = (
            [self.admitted(feed).children() for feed in FEEDS]
            if guarded
            else self._signatures(FEEDS)
        )
        masters = _digest(settings, self._signatures(MASTERS))
        feeds = _digest(
            settings, delivered, [self.repairs(feed).children() for feed in FEEDS]
        )
        return {"masters": masters, "feeds": feeds, "load": _digest(masters, feeds)}

    def ensure(self, *datasets: Dataset) -> None:
        self.together(*(wanted.ensure for wanted in datasets))

    def together(self, *steps: Callable[[Warehouse], T]) -> list[T]:
        """Run datasets or other steps as concurrent Spark jobs, so that small ones fill idle cores."""
        with ThreadPoolExecutor(max(len(steps), 1)) as pool:
            running = [
                pool.submit(inheritable_thread_target(self.spark)(partial(step, self)))
                for step in steps
            ]
            return [future.result() for future in running]


@dataclass(frozen=True)
class Dataset:
    """A stored table, the step that writes it, and the input that it depends on. Datasets may share a step."""

    layer: str
    name: str
    step: Callable[[Warehouse, Tags], None]
    scope: Scope = "load"

    def __call__(self, warehouse: Warehouse) -> DataFrame:
        """The rows for the warehouse's current load, built first if they are not stored yet."""
        self.ensure(warehouse)
        return self.stored(warehouse)

    def ensure(self, warehouse: Warehouse) -> None:
        if warehouse.sources is not None:
            with self._lock(warehouse):
                if not self.is_current(warehouse):
                    self._build(warehouse)

    def refresh(self, warehouse: Warehouse) -> DataFrame:
        """Run the dataset's own step whether or not it is current."""
        with self._lock(warehouse):
            self._build(warehouse)
            return self.stored(warehouse)

    def is_current(self, warehouse: Warehouse) -> bool:
        return self.table(warehouse).tag(self.scope) == warehouse.tags[self.scope]

    def stored(self, warehouse: Warehouse) -> DataFrame:
        return self.table(warehouse).read()

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.layer, self.name)

    def _build(self, warehouse: Warehouse) -> None:
        started = time.monotonic()
        self.step(warehouse, warehouse.tags)
        log.info(
            "Built %s.%s in %.1f s", self.layer, self.name, time.monotonic() - started
        )

    def _lock(self, warehouse: Warehouse) -> threading.RLock:
        return _BUILD_LOCKS.setdefault(
            (warehouse.location.uri, self.step), threading.RLock()
        )


DatasetBuilder = Callable[[Warehouse], DataFrame]


def dataset(
    layer: str,
    *,
    name: str | None = None,
    scope: Scope = "load",
    partition_by: str | None = None,
) -> Callable[[DatasetBuilder], Dataset]:
    """Declare a table, by default named after the decorated function, that each build replaces."""

    def declare(build: DatasetBuilder) -> Dataset:
        def step(warehouse: Warehouse, tags: Tags) -> None:
            partitions = partition_by if warehouse.partitioned else None
            declared.table(warehouse).write(
                build(warehouse), partition_by=partitions, tags=tags
            )

        declared = Dataset(layer, name or build.__name__, step, scope)
        return declared

    return declare


def declare_routed_datasets(
    layer: str,
    build: DatasetBuilder,
    *,
    scope: Scope = "load",
    partition_by: str | None = None,
    gather: bool = True,
    **columns: Sequence[str],
) -> list[Dataset]:
    """Declare one table per further keyword, all filled in one pass by the ``destination`` column of ``build``."""

    def step(warehouse: Warehouse, tags: Tags) -> None:
        partitions = partition_by if warehouse.partitioned else None
        destinations = warehouse.destinations(layer, columns)
        write_to_tables(
            build(warehouse),
            destinations,
            partition_by=partitions,
            gather=gather,
            tags=tags,
        )

    return [Dataset(layer, name, step, scope) for name in columns]


def get_session_warehouse(
    spark: SparkSession,
    source_dir: str,
    parameters: Parameters | None = None,
    edition: str | None = None,
) -> Warehouse:
    """The scratch warehouse that this Spark application keeps for the raw tables in ``source_dir``.

    Queries over the same unchanged files share it, and so share the layers below their own result. It is
    never loaded twice: changed files get a new one.
    """
    sources = Sources(source_dir, edition=edition)
    unplaced = Warehouse(
        spark, scratch_root(spark).uri, sources, parameters or Parameters()
    )
    root = scratch_root(spark) / f"warehouse-{unplaced.tags['load']}"
    return replace(
        unplaced, root=root.uri, layers=_build_scratch_layers(root), partitioned=False
    )


def create_scratch_warehouse(
    spark: SparkSession, source_dir: str, parameters: Parameters | None = None
) -> Warehouse:
    """A new scratch warehouse over the raw tables in ``source_dir``, with a landing folder of its own."""
    root = new_scratch_folder(spark, "warehouse")
    sources = Sources(tables=source_dir, landing=(root / "landing").uri)
    return Warehouse(
        spark,
        root.uri,
        sources,
        parameters or Parameters(),
        _build_scratch_layers(root),
    )


def _build_scratch_layers(root: Location) -> Layers:
    """A scratch warehouse's views get a namespace of their own, so they cannot replace a real warehouse's."""
    return Layers(reporting=f"reporting_{_digest(root.uri)}")
