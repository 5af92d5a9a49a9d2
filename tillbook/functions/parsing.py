"""Parse CSV strings into typed values. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from dataclasses import dataclass

# Accepted input formats. Spark's casts alone would also accept '1e3', '2025-3' or a trailing tab.
_INTEGER = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_VALUE = "<value>"


def matches(column: str, pattern: str) -> str:
    """Check whether ``column`` fully matches the regex ``pattern``."""
    return rf"({column} RLIKE r'\A(?:{pattern})\z')"


@dataclass(frozen=True)
class ColumnParser:
    """SQL expression template that converts a trimmed string column to a typed value."""

    template: str

    def read(self, column: str) -> str:
        return self.template.replace(_VALUE, column)


def _guarded_cast(pattern: str, sql_type: str) -> ColumnParser:
    return ColumnParser(
        f"if({matches(_VALUE, pattern)}, try_cast({_VALUE} AS {sql_type}), NULL)"
    )


def decimal(precision: int, scale: int) -> ColumnParser:
    return _guarded_cast(_NUMBER, f"DECIMAL({precision}, {scale})")


TEXT = ColumnParser(_VALUE)
LOWER_CASE = ColumnParser(f"lower({_VALUE})")
UPPER_CASE = ColumnParser(f"upper({_VALUE})")
OPTIONAL = ColumnParser(f"if({_VALUE} = '', NULL, {_VALUE})")
INT = _guarded_cast(_INTEGER, "INT")
DATE = _guarded_cast(_DATE_PATTERN, "DATE")
# lower() does a locale lookup for every value, so check the common spellings first.
BOOL = ColumnParser(
    f"CASE WHEN {_VALUE} IN ('False', 'false', '0') THEN false WHEN {_VALUE} IN ('True', 'true', '1') THEN true"
    f" ELSE try_element_at(map('false', false, 'true', true), lower({_VALUE})) END"
)


def utc_timestamp(date_col: str, time_col: str) -> str:
    """Combine a date and an HH:mm:ss string into a UTC timestamp, regardless of the session time zone."""
    hours, minutes, seconds = (
        f"int(substr({time_col}, {start}, 2))" for start in (1, 4, 7)
    )
    epoch_seconds = (
        f"unix_date({date_col}) * 86400L + {hours} * 3600 + {minutes} * 60 + {seconds}"
    )
    return f"if({matches(time_col, _TIME_OF_DAY)}, timestamp_seconds({epoch_seconds}), NULL)"


def is_json(column: str) -> str:
    """Check whether ``column`` holds a single well-formed JSON value.

    The parser stops after the first value, so the input is wrapped once in an array and once in an object to
    detect trailing content.
    """
    in_array = f"concat('[', {column}, ']')"
    in_object = f"""concat('{{"value":', {column}, '}}')"""
    return f"(try_parse_json({in_array}) IS NOT NULL AND try_parse_json({in_object}) IS NOT NULL)"
