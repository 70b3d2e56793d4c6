"""Discover the predefined queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fraudlens import plans

Query = Callable[[SparkSession, str], DataFrame]


def ready_made_queries() -> dict[str, Query]:
    """Find every public function in this package that takes ``(spark, data_dir)`` and returns a DataFrame."""
    module_names = (
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    )
    modules = map(importlib.import_module, module_names)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, _is_query)
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
