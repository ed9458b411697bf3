"""Numeric helpers that are exact for large integers and handle NaN and infinity safely."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nanvl, pmod, when, xxhash64


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return floor_div(value + (divisor - 1), divisor)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark includes NaN in counts and sums, and ranks it above any number."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) < math.inf, value)


def checksum(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum that detects inserts, deletes and updates.

    The checksum is additive: partition checksums sum to the table's checksum, without overflow for
    up to eight trillion rows.
    """
    return F.sum(pmod(xxhash64(*columns), lit(2**20)) + 1)
