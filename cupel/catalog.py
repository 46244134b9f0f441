"""Catalog of the built-in queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cupel.bronze import queries as bronze
from cupel.cdc import queries as cdc
from cupel.gold import queries as gold
from cupel.learning import queries as learning
from cupel.monitoring import queries as monitoring
from cupel.plans import queries as plans
from cupel.profiling import queries as profiling
from cupel.quality import queries as quality
from cupel.silver import queries as silver
from cupel.streaming import queries as streaming
from cupel.upkeep import queries as upkeep


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (
            bronze,
            silver,
            quality,
            gold,
            plans,
            cdc,
            streaming,
            monitoring,
            upkeep,
            profiling,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
