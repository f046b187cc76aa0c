"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barwright.queries import (
    ingestion,
    learned,
    portfolios,
    quality,
    securities,
    streams,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingestion,
        quality,
        warehouse,
        securities,
        portfolios,
        streams,
        learned,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
