"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyframe.plans import (
    associations,
    audits,
    estimates,
    loads,
    lookups,
    models,
    outliers,
    streams,
    summaries,
    trends,
)

_JOB_MODULES = (
    loads,
    audits,
    summaries,
    outliers,
    associations,
    trends,
    lookups,
    streams,
    estimates,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules by name, in definition order."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
