"""Registry for looking up queries by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.queries import (
    auditing,
    effects,
    evaluating,
    loading,
    predicting,
    profiling,
    recommending,
    smoothing,
    splitting,
    streams,
    study,
    tuning,
)

Query = Callable[..., DataFrame]

_MODULES = (
    loading,
    auditing,
    splitting,
    profiling,
    smoothing,
    effects,
    predicting,
    evaluating,
    tuning,
    study,
    recommending,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def writes_output(query: Query) -> bool:
    return "output_dir" in inspect.signature(query).parameters
