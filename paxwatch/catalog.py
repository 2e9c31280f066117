"""Registry of the named queries that run against a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paxwatch.analytics import queries as analytics
from paxwatch.models import queries as models
from paxwatch.operators import queries as monitoring
from paxwatch.operators import step_queries as steps
from paxwatch.plans import queries as jobs
from paxwatch.quality import queries as quality
from paxwatch.sources import queries as intake

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (monitoring, intake, jobs, quality, analytics, models, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
