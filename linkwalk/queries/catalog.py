"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkwalk.queries import (
    documents,
    estimates,
    graphs,
    jobs,
    rankings,
    reports,
    sheets,
    stores,
    structure,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        graphs,
        documents,
        sheets,
        rankings,
        reports,
        structure,
        jobs,
        stores,
        estimates,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
