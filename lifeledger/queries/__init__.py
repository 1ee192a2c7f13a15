"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries never modify the data folder: any output goes to a new folder under `spark.checkpoint.dir`.
Each module has a companion `_sql` module with equivalent DuckDB SQL, which the tests use as an
independent reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lifeledger.queries import (
    acquisition,
    audits,
    estimates,
    mortality,
    reporting,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (acquisition, reporting, mortality, upkeep, audits, estimates, streams)


def get_queries() -> dict[str, Query]:
    """Return the public functions defined in the `TOPICS` modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
