"""Registry of built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from civiclake.plans import (
    analytics,
    changes,
    ingestion,
    predictions,
    quality,
    streams,
    warehouse,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        ingestion,
        warehouse,
        quality,
        changes,
        analytics,
        streams,
        predictions,
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
