"""Query registry, used by the CLI and by checks that run against every query."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from rollwatch.plans.history import queries as history
from rollwatch.plans.ingest import queries as ingest
from rollwatch.plans.learning import queries as learning
from rollwatch.plans.networks import queries as networks
from rollwatch.plans.quality import queries as quality
from rollwatch.plans.reports import queries as reports
from rollwatch.plans.screening import queries as screening
from rollwatch.plans.sketches import queries as sketches
from rollwatch.streaming import queries as streaming

AREAS = (
    ingest,
    quality,
    history,
    reports,
    screening,
    networks,
    sketches,
    learning,
    streaming,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public query functions by name. Each takes ``(spark, data_dir)``."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
