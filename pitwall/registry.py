"""Registry of the queries that run against a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics import queries as analytics
from pitwall.audits import queries as audits
from pitwall.dimensions import queries as dimensions
from pitwall.models import queries as models
from pitwall.plans import queries as plans
from pitwall.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, streaming, audits, dimensions, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
