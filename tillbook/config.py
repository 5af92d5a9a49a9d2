"""Run configuration: source locations, layer namespaces and validation settings."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from datetime import date
from decimal import Decimal

# Defaults for the last business date a load is expected to reach and for the date range
# the price history is expected to cover.
DEFAULT_END_DATE = date(2025, 8, 31)
DEFAULT_PRICE_PERIOD = (date(2024, 7, 1), date(2025, 12, 31))

# Suffix of the next version of the master tables, stored alongside the current one in the raw table directory.
NEXT_EDITION = "next"

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


@dataclass(frozen=True)
class Sources:
    """Source directories for a warehouse. At least one of ``tables`` and ``landing`` is required.

    ``tables`` holds the raw feeds and master snapshots as ``<name>.parquet``. ``landing`` receives CSV
    files under ``transactions/``, ``returns/`` and ``dimensions/``. Feeds are read from both; a master
    snapshot in the landing directory overrides the corresponding raw table.

    ``edition`` selects a later export of the master tables, ``<name>_<edition>.parquet``. If ``ledger`` (a
    Parquet table of batches) is set, feed rows are loaded into Bronze only after their batch has been admitted.
    """

    tables: str | None = None
    landing: str | None = None
    edition: str | None = None
    ledger: str | None = None

    def __post_init__(self) -> None:
        if not (self.tables or self.landing):
            raise ValueError("Name a folder of raw tables, a landing folder, or both.")


@dataclass(frozen=True)
class Layers:
    """Namespace of each layer: a directory under the warehouse root and, once published, a catalog database."""

    raw: str = "raw"
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    reporting: str = "reporting"

    def __post_init__(self) -> None:
        for name in astuple(self):
            if not _IDENTIFIER_PATTERN.fullmatch(name):
                raise ValueError(
                    f"Invalid namespace {name!r}: use letters, digits and underscores."
                )
        if len({name.lower() for name in astuple(self)}) < len(astuple(self)):
            raise ValueError("Each layer needs a namespace of its own.")


@dataclass(frozen=True)
class Parameters:
    """Tolerances for business rule validation.

    With ``strict_nulls``, rows with a null in a coded column (order status, payment type, return reason, VAT rate)
    are quarantined. By default they pass Bronze validation, since only an invalid code proves a row is bad.
    """

    price_tolerance_eur: Decimal = Decimal("0.02")
    revenue_tolerance_eur: Decimal = Decimal("0.02")
    return_window_days: int = 30
    strict_nulls: bool = False

    def __post_init__(self) -> None:
        for name in ("price_tolerance_eur", "revenue_tolerance_eur"):
            object.__setattr__(
                self,
                name,
                Decimal(str(getattr(self, name))).quantize(Decimal("0.0001")),
            )
        if (
            min(
                self.price_tolerance_eur,
                self.revenue_tolerance_eur,
                self.return_window_days,
            )
            < 0
        ):
            raise ValueError("Tolerances and the return window cannot be negative.")
