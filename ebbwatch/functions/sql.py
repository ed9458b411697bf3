"""Helpers for building wide projections and expensive expressions.

Projections of fifty columns use SQL strings, which are much faster to build than `Column` objects.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def identifier(name: str) -> str:
    """Quote a column name for SQL. Feature names contain event types, which can be arbitrary text."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def optimization_barrier(value: Column) -> Column:
    """Wrap an expression so that the optimizer cannot inline it into downstream filters."""
    return explode(array(value))


def without_codegen(column: str) -> str:
    """Wrap a column in a no-op that excludes its projection from whole-stage code generation.

    A fused stage computes all its projections in one Java method, and the JVM never JIT-compiles a
    method above 8,000 bytes, which arithmetic on fifty columns exceeds. A standalone projection
    still uses generated code, but split into small methods, and runs several times faster.
    """
    return f"transform(array({column}), same -> same)[0]"
