"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wickline.plans import (
    clock,
    feeds,
    lake,
    learning,
    research,
    store,
    streams,
    technical,
    tracking,
)

JOB_MODULES = (
    tracking,
    feeds,
    store,
    clock,
    technical,
    lake,
    research,
    learning,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
