"""Discover the query functions that run against a data directory, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac import jobs, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Query]:
    """Return the read-only report and model queries."""
    return _discover_queries(plans, models)


def discover_dry_runs() -> dict[str, Query]:
    """Return the dry-run variants of batch and streaming jobs, which run on a scratch copy."""
    return _discover_queries(jobs, streaming)


def _discover_queries(*packages) -> dict[str, Query]:
    """Return the packages' public functions whose first parameters are ``spark, data_dir``."""
    modules = (
        importlib.import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
