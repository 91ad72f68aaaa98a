"""Job registry. A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("streamlens.plans", "streamlens.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function in the catalog by name, making it available from the CLI."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    for package in map(import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_jobs.items()))
