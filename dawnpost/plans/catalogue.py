"""Registry of predefined queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "digests feeds upkeep events weather tasks activity streams predictions".split()
)


def queries(*topics: str) -> dict[str, Callable[..., DataFrame]]:
    """Discover public `(spark, data_dir, ...)` functions in the given topics (default: all)."""
    modules = (
        importlib.import_module(f"dawnpost.plans.{t}.queries") for t in topics or TOPICS
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
