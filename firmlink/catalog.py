"""Registry of the library's jobs, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from firmlink import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return the batch and streaming jobs for company data."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_jobs(import_module(module_info.name))
    return registry


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find the module's public functions that take ``spark, data_dir`` and return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _has_job_signature(function)
    }


def _has_job_signature(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
