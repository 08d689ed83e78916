"""Discover the built-in jobs and their reference SQL queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from rowtide import plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: this package's public functions that take ``data_dir`` and return a DataFrame."""
    jobs_by_name = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.name
                and not name.startswith("_")
            ):
                if (
                    "data_dir" in member.__annotations__
                    and member.__annotations__["return"] == "DataFrame"
                ):
                    jobs_by_name[name] = member
    return jobs_by_name


def result_sql() -> dict[str, str]:
    """Return the DuckDB reference query for each job that has one, by job name. Queries assume default settings."""
    job_dirs = [entry for entry in resources.files(plans).iterdir() if entry.is_dir()]
    sql_files = [
        file
        for job_dir in job_dirs
        for file in job_dir.iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
