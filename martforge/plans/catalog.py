"""Lookup of the ``(spark, root)`` report entries by report name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martforge.plans import audit_reports, feeds, incremental, mart_jobs, models, sales, stores

MODULES = [audit_reports, feeds, incremental, mart_jobs, models, sales, stores]


def report(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for module in MODULES:
        fn = getattr(module, f"{name}_from_tables", None)
        if fn is not None:
            return fn
    raise KeyError(name)
