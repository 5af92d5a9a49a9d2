"""Read source CSV files as text lines and parse them into string columns, so that no value is lost.

Fields are comma-separated and may be enclosed in double quotes, with embedded quotes escaped by doubling.
Surrounding whitespace is preserved, and empty or missing fields are null. A record with the wrong number of
fields is also stored verbatim in the rescued data column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillbook.functions.parsing import matches
from tillbook.operators.frames import with_columns, summarize
from tillbook.operators.joins import lookup, materialize_for_size_estimate
from tillbook.operators.ranking import running_totals
from tillbook.sources.arrivals import (
    FILE_NAME_EXPR,
    FILE_METADATA_COLUMNS,
    create_file_stream_reader,
)
from tillbook.sources.layouts import RESCUED, STORES, Layout
from tillbook.sources.locations import Location
from tillbook.sources.scratch import materialize

# Only Spark's CSV reader can skip the header of a file that is read in splits. A delimiter that never occurs in
# the data and a Unicode noncharacter as the quote make it return each line unparsed.
_RAW_LINE_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "sep": f"\x1f{uuid.uuid4()}",
    "quote": "\uffff",
    "escape": "\uffff",
}

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'("{_QUOTED_CONTENT_PATTERN}"|[^,]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    f'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}'
)


def is_blank(line: str) -> str:
    """Return a SQL predicate for lines with only spaces and control characters (e.g. tabs), which are not records."""
    return matches(line, r"[\x00-\x20]*+")


def _parse_records(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the ``record`` column into the layout's columns and ``RESCUED``."""
    num_cols = len(layout.columns)
    is_quoted = matches("field", '(?s)".*"')
    unquoted = f"""if({is_quoted}, replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    quote_aware_split = f"transform(regexp_extract_all(record || ',', r'{_FIELD_PATTERN}', 1), field -> {unquoted})"
    split_df = with_columns(
        records_df,
        fields=f"""if(contains(record, '"'), {quote_aware_split}, split(record, ',', {num_cols + 1}))""",
    )
    return split_df.selectExpr(
        *(
            f"nullif(get(fields, {index}), '') AS {column}"
            for index, column in enumerate(layout.columns)
        ),
        f"if(size(fields) = {num_cols}, NULL, record) AS {RESCUED}",
        "source_file",
        *FILE_METADATA_COLUMNS,
    )


def stream_feed_files(folder: Location, layout: Layout) -> DataFrame:
    """Stream the files landing in ``folder`` as one row per line, skipping blank lines and each file's header.

    Only LF terminates a line. A carriage return is kept as part of its field, even in the last field.
    """
    reader = create_file_stream_reader(folder.spark, "record STRING").options(
        **_RAW_LINE_OPTIONS, recursiveFileLookup=True
    )
    return _parse_records(
        with_columns(
            reader.csv(folder.uri), source_file=FILE_NAME_EXPR, **FILE_METADATA_COLUMNS
        ),
        layout,
    )


def read_snapshot(location: Location, layout: Layout) -> DataFrame:
    """Read a master data snapshot from a file or a folder of files. Large files are split across tasks.

    Quoted fields may contain line breaks. CRLF line endings are detected per file from its header. Every sale
    depends on the small store table, so a malformed store record fails the read. Malformed records in the other
    snapshots are kept in the rescued data column.
    """
    lines_df = with_columns(
        location.spark.read.text(location.uri, lineSep="\n"),
        place="struct(_metadata.file_block_start AS part, monotonically_increasing_id() AS line)",
        opens=f"""contains(value, '"') AND {matches("value", _UNCLOSED_QUOTE_PATTERN)}""",
        source_file=FILE_NAME_EXPR,
        **FILE_METADATA_COLUMNS,
    )
    records_df = materialize(
        lines_df.withColumnRenamed("value", "record"), "snapshot-lines"
    )
    if not records_df.where("opens").isEmpty():
        records_df = materialize(
            _merge_multiline_records(records_df), "snapshot-records"
        )
    records_df = records_df.where(f"NOT {is_blank('record')}")

    headers_df = summarize(
        records_df,
        ["source_file_path"],
        header=r"min(struct(place, endswith(record, '\r') AS is_dos))",
    )
    df = lookup(
        records_df,
        materialize_for_size_estimate(headers_df),
        on=["source_file_path"],
        spread_by=["place"],
        how="inner",
    )
    strip_cr_expr = r"if(header.is_dos AND endswith(record, '\r'), left(record, length(record) - 1), record)"
    df = _parse_records(
        with_columns(df.where("place > header.place"), record=strip_cr_expr), layout
    )
    if layout is not STORES:
        return df
    return df.where(
        f"if(isnull({RESCUED}), true, raise_error('MALFORMED store line: ' || {RESCUED}))"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records whose quoted fields span multiple lines, without scanning each file sequentially.

    Each line either resets the quote state (it ends inside or outside quotes regardless of earlier lines),
    preserves it or toggles it. The state after a line is therefore the parity of the toggles since the last reset.
    """
    file_window = {"within": ["source_file_path"], "order_by": ["place"]}
    quote_stays_open = matches("""'"' || record""", _UNCLOSED_QUOTE_PATTERN)
    lines_df = running_totals(
        lines_df, **file_window, stretch=f"int(opens = {quote_stays_open})"
    )
    lines_df = running_totals(
        lines_df,
        within=["source_file_path", "stretch"],
        order_by=["place"],
        flips="int(opens)",
    )
    lines_df = running_totals(lines_df, **file_window, ended="1 - flips % 2")
    return summarize(
        with_columns(lines_df, number="ended + flips % 2"),
        ["source_file", *FILE_METADATA_COLUMNS, "number"],
        place="min(place)",
        record=r"array_join(sort_array(collect_list(struct(place, record))).record, '\n')",
    )


def write_snapshot(df: DataFrame, location: Location, layout: Layout) -> None:
    """Export a master table as a new CSV snapshot that round-trips through ``read_snapshot``."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.select(*layout.columns).write.csv(
        location.uri, header=True, escape='"', lineSep="\n", **whitespace_options
    )
