"""The command line. A command whose checks fail exits with status 1, so a scheduler stops the tasks after it."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tillbook.bronze.repair import repair_and_replay
from tillbook.config import Layers, Parameters, Sources
from tillbook.landing.files import measure_files, publish_manifests
from tillbook.landing.reconciliation import reconcile_manifests
from tillbook.plans.refresh import refresh
from tillbook.quality.release import require_open_gates, validate_release
from tillbook.quality.runs import RunFailed
from tillbook.queries import all_queries
from tillbook.reporting.evaluation import evaluate_measures
from tillbook.reporting.measures import MEASURES
from tillbook.reporting.view_checks import validate_views
from tillbook.reporting.views import (
    VIEWS,
    create_namespace,
    publish_tables,
    publish_views,
)
from tillbook.session import build_session
from tillbook.sources.locations import Location
from tillbook.streaming.live import catch_up
from tillbook.warehouse import Warehouse

log = logging.getLogger("tillbook")


def _open(options: argparse.Namespace) -> Warehouse:
    given = vars(options)
    layers = Layers(**{layer.name: given[layer.name] for layer in fields(Layers)})
    parameters = Parameters(
        **{setting.name: given[setting.name] for setting in fields(Parameters)}
    )
    sources = (
        Sources(**{part.name: given.get(part.name) for part in fields(Sources)})
        if "landing" in given
        else None
    )
    spark = build_session(options.master)
    return Warehouse(
        spark, options.warehouse, sources, parameters, layers, revision=options.revision
    )


def _open_validated_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = _open(options)
    require_open_gates(warehouse, (view.source for view in VIEWS.values()))
    return warehouse


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _refresh(options: argparse.Namespace) -> None:
    """Load what has arrived, check it, and publish the views if it passes."""
    refresh(_open(options), options.expected_end_date).raise_if_failed()


def _validate(options: argparse.Namespace) -> None:
    """Decide from the stored tables whether the warehouse may be released."""
    validate_release(_open(options), options.expected_end_date).raise_if_failed()


def _publish(options: argparse.Namespace) -> None:
    """Publish the reporting views over the stored tables, if those passed their gates, and check them."""
    warehouse = _open_validated_warehouse(options)
    if options.create_namespace:
        create_namespace(warehouse)
    publish_views(warehouse)
    if options.with_tables:
        publish_tables(warehouse)
    validate_views(warehouse).raise_if_failed()


def _repair(options: argparse.Namespace) -> None:
    """Repair quarantined feed rows and replay them through Bronze."""
    repair_and_replay(_open(options))


def _announce(options: argparse.Namespace) -> None:
    """Store a manifest, with each file's size, checksum and rows, for every landed batch that has none."""
    landing = Location(build_session(options.master), options.landing)
    publish_manifests(measure_files(landing), landing)


def _reconcile(options: argparse.Namespace) -> None:
    """Check the landed files, and their rows in Bronze, against the manifests."""
    reconcile_manifests(_open(options)).raise_if_failed()


def _stream(options: argparse.Namespace) -> None:
    """Update line status, provisional takings and return matches from newly landed files."""
    catch_up(_open(options))


def _measure(options: argparse.Namespace) -> None:
    """Evaluate business measures over the stored tables, if those passed their gates."""
    where: dict[str, list[str]] = {}
    for condition in options.where:
        attribute, _, value = condition.partition("=")
        where.setdefault(attribute, []).append(value)
    _write_or_show(
        evaluate_measures(
            _open_validated_warehouse(options),
            options.measures,
            options.by,
            where,
            options.totals,
        ),
        options,
    )


def _superseded(options: argparse.Namespace) -> None:
    """List the data folders that only older table versions use."""
    if options.keep < 1:
        raise ValueError("Keep at least the current version.")
    warehouse = _open(options)
    for layer in fields(Layers):
        for table in warehouse.tables(layer.name).values():
            for folder in table.superseded(options.keep):
                print(folder)


def _query(options: argparse.Namespace) -> None:
    """Run one query over a folder of raw tables, in scratch space."""
    _write_or_show(
        all_queries()[options.name](build_session(options.master), options.tables),
        options,
    )


def _build_parser() -> argparse.ArgumentParser:
    stored, sources, dated, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    stored.add_argument(
        "--revision",
        default="",
        help="any text; changing it rebuilds the tables derived from Bronze",
    )
    for layer in fields(Layers):
        stored.add_argument(
            f"--{layer.name}", default=layer.default, metavar="NAMESPACE"
        )
    stored.add_argument(
        "--price-tolerance-eur", type=Decimal, default=Parameters.price_tolerance_eur
    )
    stored.add_argument(
        "--revenue-tolerance-eur",
        type=Decimal,
        default=Parameters.revenue_tolerance_eur,
    )
    stored.add_argument(
        "--return-window-days", type=int, default=Parameters.return_window_days
    )
    stored.add_argument(
        "--strict-nulls",
        action="store_true",
        help="quarantine rows with a null in a coded column",
    )
    sources.add_argument("--tables", help="folder of raw Parquet tables")
    sources.add_argument("--landing", help="folder in which CSV files arrive")
    sources.add_argument(
        "--edition", help="read the master tables from <name>_<edition>.parquet"
    )
    sources.add_argument(
        "--ledger",
        help="Parquet table of batches; only those that pass their checks are loaded",
    )
    dated.add_argument(
        "--expected-end-date",
        type=date.fromisoformat,
        required=True,
        metavar="YYYY-MM-DD",
    )
    shown.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    shown.add_argument("--rows", type=int, default=40, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="tillbook", description="A retail warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_refresh, stored, sources, dated)
    command(_validate, stored, dated)
    command(_repair, stored, sources)
    command(_reconcile, stored, sources)
    for over_files in (command(_stream, stored), command(_announce)):
        over_files.add_argument(
            "--landing", required=True, help="folder in which CSV files arrive"
        )
    publish = command(_publish, stored)
    publish.add_argument(
        "--create-namespace",
        action="store_true",
        help="create the reporting database if absent",
    )
    publish.add_argument(
        "--with-tables",
        action="store_true",
        help="also expose the Bronze, Silver and Gold tables",
    )
    measure = command(_measure, stored, shown)
    measure.add_argument("measures", nargs="+", choices=MEASURES, metavar="MEASURE")
    measure.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    measure.add_argument("--where", nargs="+", default=[], metavar="ATTRIBUTE=VALUE")
    measure.add_argument("--totals", nargs="+", default=[], metavar="ATTRIBUTE")
    command(_superseded, stored).add_argument(
        "--keep", type=int, default=7, help="how many versions stay in use"
    )
    query = command(_query, shown)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--tables", required=True, help="folder of raw Parquet tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except RunFailed as failure:
        print(f"tillbook: {failure}", file=sys.stderr)
        return 1
    except (ValueError, LookupError, FileNotFoundError) as mistake:
        parser.exit(2, f"tillbook: {mistake}\n")
    return 0
