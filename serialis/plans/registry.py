"""Registry of all jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from serialis.plans import (
    assignments,
    graph,
    indexes,
    journals,
    lookups,
    matching,
    predictions,
    profiles,
    quality,
    reports,
    searches,
    streams,
    subjects,
    uploads,
)

_MODULES = (
    uploads,
    journals,
    subjects,
    lookups,
    searches,
    indexes,
    graph,
    assignments,
    quality,
    profiles,
    matching,
    reports,
    predictions,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
