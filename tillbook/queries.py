"""Query registry. Each query takes a SparkSession and a directory of raw tables, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = "bronze silver gold quality reporting audits insights landing streaming plans".split()


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module by name, upstream layers first."""
    return {
        name: function
        for module in (
            import_module(f"tillbook.{package}.queries") for package in _PACKAGES
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
