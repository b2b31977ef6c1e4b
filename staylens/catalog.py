"""Discovery of reports that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from staylens import jobs, models, plans


def find_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the library functions with a ``(spark, data_dir, ...)`` signature, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, jobs, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
