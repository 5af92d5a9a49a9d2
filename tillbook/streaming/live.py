"""Incrementally update the provisional tables from the landing folder between refreshes."""

from __future__ import annotations

from tillbook.bronze.feeds import RETURN_EVENTS, TILL_LINES
from tillbook.streaming.line_status import maintain_line_status
from tillbook.streaming.return_matching import build_events, maintain_matches
from tillbook.streaming.takings import maintain_takings
from tillbook.warehouse import Warehouse


def catch_up(warehouse: Warehouse) -> None:
    """Run the three streaming jobs over the files that have landed since they last ran."""
    lines_df = TILL_LINES.follow(warehouse)
    returns_df = RETURN_EVENTS.follow(warehouse)
    warehouse.together(
        lambda _: maintain_line_status(warehouse, lines_df),
        lambda _: maintain_takings(warehouse, lines_df),
        lambda _: maintain_matches(warehouse, build_events(lines_df, returns_df)),
    )
