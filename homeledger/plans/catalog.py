"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from homeledger.plans import cleaning, extraction, loading, models, reports, streams


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in the plan modules with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in (extraction, cleaning, loading, reports, models, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
