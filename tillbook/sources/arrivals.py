"""Shared helpers for file ingestion: stream reader configuration, path escaping and file metadata columns."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Cap the micro-batch size so that a failure while processing a backlog loses only the current batch.
BYTES_PER_DELIVERY = 1 << 40

FILE_METADATA_COLUMNS = {
    "source_file_path": "_metadata.file_path",
    "source_file_size": "_metadata.file_size",
    "source_file_modified_at": "_metadata.file_modification_time",
    "ingested_at": "current_timestamp()",
}


def escape_hidden_path(path: str) -> str:
    """Escape a path so that Spark's readers do not treat it as hidden.

    Spark skips names that start with ``_`` or ``.`` or end in ``._COPYING_``. These get a ``~`` prefix or suffix,
    respectively. Names that already look escaped get one too, which keeps the escaping reversible.
    """
    return re.sub(
        r"(\._COPYING_~*)(?=/|$)", r"\1~", re.sub(r"(^|/)(?=~*[_.])", r"\1~", path)
    )


def unescape_path_expr(uri: str) -> str:
    """Return SQL that reverses ``escape_hidden_path`` and Spark's percent-encoding, which does not encode ``+``."""
    decoded = f"url_decode(replace({uri}, '+', '%2B'))"
    return f"regexp_replace(regexp_replace({decoded}, '(^|/)~(?=~*[_.])', '$1'), '([.]_COPYING_~*)~(?=/|$)', '$1')"


FILE_NAME_EXPR = unescape_path_expr("_metadata.file_name")


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a stream reader that processes every file regardless of its age.

    By default Spark skips files more than a week older than the newest one, which could drop late-arriving files.
    """
    return spark.readStream.schema(schema).options(
        maxFileAge="36500d", maxBytesPerTrigger=BYTES_PER_DELIVERY
    )
