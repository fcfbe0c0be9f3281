"""Job registry used by the CLI and for validating job results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "warehouse",
    "quality",
    "plans",
    "sales",
    "customers",
    "warranty",
    "telemetry",
    "service",
    "streaming",
)

Job = Callable[..., DataFrame]


def jobs(*areas: str) -> dict[str, Job]:
    """Return the public functions of each area's ``queries`` module, keyed by name.

    Every job takes a SparkSession and a data directory as its first two arguments.
    """
    jobs_by_name = {}
    for area in areas or AREAS:
        module = import_module(f"treadline.{area}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs_by_name[name] = member
    return jobs_by_name


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default options, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
