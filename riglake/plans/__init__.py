"""Named queries: each takes a Spark session and its input data, and returns a DataFrame.

The input is either a folder of ``<name>.parquet`` tables or an ``inputs.Sources``, which can also reference
a live lake, store or upload area. Queries that persist tables write them to a new path in the session's
checkpoint folder and never modify their input.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riglake.plans import catalog, cycles, feeds, lake, marts, metadata, models, samples


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in (lake, catalog, feeds, marts, cycles, samples, metadata, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
