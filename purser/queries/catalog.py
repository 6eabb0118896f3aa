"""Query discovery and lookup by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "intake",
    "rows",
    "profiling",
    "cleaning",
    "features",
    "survival",
    "charts",
    "inference",
    "studies",
    "streams",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the topic modules, keyed by name, in definition order."""
    modules = (importlib.import_module(f"purser.queries.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
