"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ebbwatch.plans import (
    churn,
    estimates,
    evaluation,
    features,
    ingest,
    inputs,
    profiling,
    retention,
    risk,
    scoring,
    steps,
    streams,
    training,
)

_PLAN_MODULES = (
    ingest,
    profiling,
    features,
    churn,
    inputs,
    training,
    evaluation,
    scoring,
    retention,
    risk,
    estimates,
    streams,
    steps,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans (the public functions defined in the plan modules), keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_plan_sql(name: str) -> str | None:
    """Return a plan's DuckDB reference query, or None if it has none."""
    return getattr(
        inspect.getmodule(get_all_plans()[name]), f"{name.upper()}_SQL", None
    )
