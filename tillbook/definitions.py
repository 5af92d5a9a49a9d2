"""Reference SQL definitions for validating query results against a second engine.

Each package keeps its definitions in ``sql/``, in DuckDB's dialect and written for clarity, not for scale.
A definition references raw tables or other definitions by name. The Spark jobs do not use them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")

# ``<name><suffix>`` is the definition of ``<name>`` with each listed raw table replaced by ``<table><suffix>``.
_FEEDS = ("pos_transactions", "pos_returns")
_VARIANTS = {
    "_after_batch": _FEEDS,
    "_by_file_batch": _FEEDS,
    "_admitted": _FEEDS,
    "_next": ("store_master", "customer_master", "product_master", "price_history"),
}


@cache
def _load_sql_files() -> Mapping[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def is_defined(name: str) -> bool:
    return any(
        name.removesuffix(suffix) in _load_sql_files() for suffix in ("", *_VARIANTS)
    )


def get_definition(name: str) -> str:
    """Return the SQL statement that defines ``name``."""
    if name in _load_sql_files():
        return _load_sql_files()[name]
    (suffix,) = filter(name.endswith, _VARIANTS)

    def add_variant_suffix(match: re.Match) -> str:
        return (
            match[0] + suffix if _depends_on(match[1], _VARIANTS[suffix]) else match[0]
        )

    return _RELATION_PATTERN.sub(
        add_variant_suffix, _load_sql_files()[name.removesuffix(suffix)]
    )


@cache
def _depends_on(name: str, tables: tuple[str, ...]) -> bool:
    return name in tables or any(
        _depends_on(dep, tables)
        for dep in _RELATION_PATTERN.findall(_load_sql_files().get(name, ""))
    )


@cache
def prerequisites(name: str) -> tuple[str, ...]:
    """Return the definitions that ``name`` transitively depends on, in topological order."""
    direct_deps = filter(is_defined, _RELATION_PATTERN.findall(get_definition(name)))
    return tuple(
        dict.fromkeys(
            upstream for dep in direct_deps for upstream in (*prerequisites(dep), dep)
        )
    )


def build_standalone_sql(name: str) -> str:
    """Build a single query that computes ``name`` from the raw tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{get_definition(cte)})"
        for cte in (*prerequisites(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
