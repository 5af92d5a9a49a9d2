"""Utilities for running NumPy code on text batches in Spark's Python workers and materializing the results."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.llm.arrays import lengths_to_offsets, run_offsets
from tillbook.sources.scratch import materialize, scratch_root

# Target amount of text a worker processes at a time. Larger documents are still processed whole.
SLICE_BYTES = 4 << 20
_BYTES_PER_ROW = 64

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UPLOAD_LOCK = threading.Lock()

Columns = Mapping[str, np.ndarray | pa.Array]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))
    package_path = Path(__file__).resolve().parents[1]
    archive = scratch_root(spark).qualified() / f"{package_path.name}-modules.zip"
    with _UPLOAD_LOCK:
        # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
        if package_path.is_dir() and not archive.exists():
            archive.publish_bytes(_zip_package(package_path))
            spark.sparkContext.addPyFile(archive.uri)


def _zip_package(package_path: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_path.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_path.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for the workers by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows, each containing about ``SLICE_BYTES`` of text."""
    sizes = np.asarray(pc.binary_length(texts)).clip(min=_BYTES_PER_ROW)
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
    ):
        yield slice(start, end)


def add_text_features(
    docs: DataFrame,
    feature_fn: Callable[[pa.Array], Columns],
    schema_ddl: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``feature_fn`` to each slice of texts and add the columns declared in ``schema_ddl``, without a shuffle.

    Only the text column is sent to the Python workers. Existing columns with the same names are replaced.
    """
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def to_struct_array(features: Columns) -> pa.StructArray:
        arrays = [pa.array(features[field.name]).cast(field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(schema)
    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(feature_fn(texts[rows]))
                for rows in iter_text_slices(texts)
            ]
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it twice when filtering on its result.
    result = compute_features.asNondeterministic()(sanitize_text(text_col))
    temp_col = unique_column_name(docs, "annotations")
    return (
        docs.withColumn(temp_col, result)
        .withColumns({name: F.col(temp_col)[name] for name in schema.names})
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately, since they are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def collect_top_k(df: DataFrame, weight: str, key: str, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest positive ``weight``, sorted by their unique ``key``.

    The cutoff comes from a histogram of log weights, so no task sorts or merges more rows than the result contains.
    """
    bin_expr = f"floor(16 * log2({weight})) * 64 + pmod(xxhash64({key}), 64)"
    histogram = sorted(df.groupBy(F.expr(bin_expr)).count().collect(), reverse=True)
    exceeds_limit = np.cumsum([count for _, count in histogram]) > limit
    top_df = (
        df.where(f"{bin_expr} > {histogram[int(exceeds_limit.argmax())][0]}")
        if exceeds_limit.any()
        else df
    )
    return top_df.toArrow().sort_by(key)
