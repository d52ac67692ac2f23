"""Look up the ready-made jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placeledger.queries import (
    branches,
    deliveries,
    hierarchy,
    learned,
    merges,
    refreshes,
    registrations,
    reports,
    series,
    streams,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    merges,
    branches,
    refreshes,
    deliveries,
    upkeep,
    series,
    reports,
    hierarchy,
    registrations,
    streams,
    learned,
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def statement_of(job: Job) -> str | None:
    """Return the job's reference SQL query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
