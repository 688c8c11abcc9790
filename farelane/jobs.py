"""Discover the library's jobs and look them up by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from farelane import plans, streaming

Job = Callable[..., DataFrame]


def jobs_by_subject() -> dict[str, dict[str, Job]]:
    """Return the jobs exported by each ``plans`` subpackage and ``streaming``, keyed by package."""
    modules = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    packages = [
        *(importlib.import_module(module.name) for module in modules),
        streaming,
    ]
    return {
        package.__name__.rpartition(".")[2]: _get_exported_jobs(package)
        for package in packages
    }


def _get_exported_jobs(package: ModuleType) -> dict[str, Job]:
    return {name: getattr(package, name) for name in package.__all__}


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job for jobs in jobs_by_subject().values() for name, job in jobs.items()
    }


def stated_sql(job: Job) -> str | None:
    """Load a job's reference DuckDB query from the SQL file in its package, if there is one."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
