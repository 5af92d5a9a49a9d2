"""Deterministic hash keys. They depend only on the input values, so executors can compute them without a lookup."""

from __future__ import annotations

from collections.abc import Iterable


def surrogate_key(*columns: str) -> str:
    """Return the hex SHA-256 of the columns concatenated with '||'. With a single column, null yields null;
    with multiple columns, nulls are skipped."""
    if len(columns) == 1:
        return f"sha2({columns[0]}, 256)"
    string_casts = ", ".join(f"string({column})" for column in columns)
    return f"sha2(concat_ws('||', {string_casts}), 256)"


def positional_key(*columns: str) -> str:
    """Like ``surrogate_key``, but replace nulls with empty strings to preserve column positions."""
    return surrogate_key(*(f"coalesce(string({column}), '')" for column in columns))


def content_hash(columns: Iterable[str]) -> str:
    """Return a null-safe row hash that matches exactly when all column values match.

    JSON keeps the encoding unambiguous even when a value contains a separator.
    """
    fields = ", ".join(
        f"'{position}', {column}" for position, column in enumerate(columns)
    )
    return f"sha2(to_json(named_struct({fields})), 256)"
