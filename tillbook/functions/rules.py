"""Validation rules, defined as mappings from reason code to SQL failure condition.

A condition that evaluates to null does not count as a failure, so comparing against a missing value never
adds a second reason code on top of the missing-value one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

Rules = Mapping[str, str]

SEPARATOR = "|"


def literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def failed_rule_codes(
    rules: Rules,
    prefix: str = "",
    *,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> str:
    """Return the '|'-separated codes of a row's failed rules in rule order, or an empty string if none fail.

    ``before`` and ``after`` are expressions for extra entries to prepend and append; nulls are skipped.
    """
    codes = [
        f"if({condition}, {literal(prefix + code)}, NULL)"
        for code, condition in rules.items()
    ]
    return f"concat_ws('{SEPARATOR}', {', '.join([*before, *codes, *after])})"


def inherited_codes(code_list: str) -> str:
    """Return an upstream layer's code list for inclusion in a new one, or null if it is empty."""
    return f"if({code_list} = '', NULL, {code_list})"


def split_codes(code_list: str) -> str:
    """Split a code list into an array of distinct codes."""
    return f"array_distinct(array_remove(split({code_list}, '[{SEPARATOR}]'), ''))"


def has_entry(code_list: str, prefix: str) -> str:
    """Check whether any entry in the code list starts with ``prefix``."""
    return f"(startswith({code_list}, '{prefix}') OR contains({code_list}, '{SEPARATOR}{prefix}'))"


def is_missing(column: str) -> str:
    return f"coalesce({column}, '') = ''"


def unlisted(column: str, allowed: Iterable[object], null_too: bool = False) -> str:
    values = ", ".join(
        literal(value) if isinstance(value, str) else str(value) for value in allowed
    )
    not_allowed = f"{column} NOT IN ({values})"
    return f"coalesce({not_allowed}, true)" if null_too else not_allowed


def exceeds_tolerance(left: str, right: str, tolerance: object) -> str:
    return f"abs({left} - {right}) > {tolerance}"


def first_match(cases: Rules, default: str | None = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true, or ``default``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in cases.items()
    )
    return f"CASE {branches} ELSE {'NULL' if default is None else literal(default)} END"
