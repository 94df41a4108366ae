"""Built-in queries: functions of ``(spark, data_dir)`` over a directory of the shop's raw tables.

A query that writes topics or tables runs the production job in a new shared scratch directory until
all input is processed, then returns the job's stored output. If a query's result can be expressed
in SQL, its package has a ``.sql`` file of the same name that the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = ("orders", "catalog", "screening", "search", "shoppers", "logs", "monitoring")

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"{__name__}.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
