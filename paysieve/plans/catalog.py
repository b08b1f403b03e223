"""Registry of all predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from paysieve.plans import (
    customers,
    estimates,
    ledger,
    screening,
    services,
    streams,
    topics,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (screening, topics, ledger, customers, services, streams, estimates)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
