"""Tune job execution based on input size. These helpers do not affect results."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Input size per core at which a stage runs long enough to benefit from JIT compilation.
LONG_RUNNING_BYTES_PER_CORE = 32 << 20

_MIN_BYTES_PER_TASK = 256 << 10
_RUN_LENGTH = 512


def size_in_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` from its input files, scaled to the selected columns. Filters do not reduce it."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def make_codegen_barrier(scan: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that breaks whole-stage codegen without a shuffle, or a no-op for a small or streaming ``scan``.

    Dozens of rules over a wide row generate a method larger than 8,000 bytes, which the JVM never
    JIT-compiles. Smaller methods are compiled and cost about 40% less after warm-up.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if (
        scan.isStreaming
        or size_in_bytes(scan) < num_cores * LONG_RUNNING_BYTES_PER_CORE
    ):
        return lambda rows: rows
    return lambda rows: rows.observe(
        f"stage-{uuid.uuid4().hex}", F.expr("count(1) AS rows")
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave most cores idle; large scans are returned unchanged.

    Rows are shuffled in consecutive runs, which keeps a basket's lines adjacent for later aggregation.
    """
    num_partitions = min(
        scan.sparkSession.sparkContext.defaultParallelism,
        size_in_bytes(scan) // _MIN_BYTES_PER_TASK,
    )
    if num_partitions < 2 or num_partitions < 2 * scan.rdd.getNumPartitions():
        return scan
    return scan.repartition(
        num_partitions, F.expr(f"monotonically_increasing_id() div {_RUN_LENGTH}")
    )
