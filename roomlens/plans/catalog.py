"""Look up a job of the ``plans`` and ``streaming`` modules by its name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roomlens.plans import alternatives, keywords, loading, places, reports
from roomlens.streaming import jobs as streams

_MODULES = (reports, keywords, places, alternatives, loading, streams)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The ``(spark, tables_dir)`` job called ``name``."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
