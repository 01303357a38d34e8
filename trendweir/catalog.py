"""Registry of queries by name. Each takes a session and an archive path and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from trendweir import drills
from trendweir.incremental import queries as incremental
from trendweir.models import queries as models
from trendweir.plans import queries as batch
from trendweir.plans import steps
from trendweir.quality import queries as audits
from trendweir.reports import queries as reports
from trendweir.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    batch, streams, incremental, drills, audits, reports, models, steps
)
