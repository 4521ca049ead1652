"""Discovery of the built-in queries. Each takes a Spark session and a dataset folder."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "ingest",
    "warehouse",
    "quality",
    "maintenance",
    "streaming",
    "analytics",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, folder)`` functions of each ``queries`` module, keyed by name."""
    return {
        name: function
        for package in _PACKAGES
        for name, function in getmembers(
            import_module(f"tallyhouse.{package}.queries"), isfunction
        )
        if not name.startswith("_")
        and [*signature(function).parameters][:2] == ["spark", "folder"]
    }
