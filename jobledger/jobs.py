"""Job discovery: a job is a public function in a job package whose first parameters are `(spark, data_dir)`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from jobledger import models, plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_local_and_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_local_and_public and list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = function
    return jobs
