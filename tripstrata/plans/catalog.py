"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripstrata.plans import (
    analytics,
    chain,
    inspection,
    landing,
    quality,
    refresh,
    stages,
    streams,
    upkeep,
    user_rules,
)

TOPICS = (
    chain,
    refresh,
    inspection,
    landing,
    user_rules,
    quality,
    upkeep,
    analytics,
    streams,
    stages,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the topic modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
