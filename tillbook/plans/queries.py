"""End-to-end jobs that each load a directory of raw tables into a new warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import DEFAULT_END_DATE, NEXT_EDITION, Parameters
from tillbook.operators.frames import with_columns, select_columns
from tillbook.silver.returns import fact_returns
from tillbook.warehouse import create_scratch_warehouse
