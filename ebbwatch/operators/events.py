"""Point-in-time filters for the event log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ebbwatch.functions.numeric import nan_to_null
from ebbwatch.functions.times import days, as_timestamp, in_window
from ebbwatch.operators.cleaning import require_columns
from ebbwatch.schema import AMOUNT_COL, CUSTOMER_COL, EVENT_TIME_COL, EVENT_TYPE_COL
from ebbwatch.settings import ORDER_TYPE, Settings


def is_event_type(event_types: Sequence[str]) -> Column:
    """Check whether the event type is in `event_types` (case-sensitive)."""
    return col(EVENT_TYPE_COL).isin(*event_types)


def order_amount(order_type: str = ORDER_TYPE) -> Column:
    """Return the order amount, or null for NaN amounts and non-order events such as carts."""
    return when(col(EVENT_TYPE_COL) == order_type, nan_to_null(AMOUNT_COL))


def strong_events(log: DataFrame, settings: Settings) -> DataFrame:
    """Filter to strong events, the types that count as customer activity."""
    return require_columns(log, [EVENT_TYPE_COL]).filter(
        is_event_type(settings.strong_types)
    )


def filter_events_as_of(log: DataFrame, snapshot: datetime | None) -> DataFrame:
    """Return events at or before the snapshot."""
    return log.filter(col(EVENT_TIME_COL) <= as_timestamp(snapshot))


def filter_events_in_window(
    log: DataFrame, snapshot: datetime | None, days_before: int = 0, days_after: int = 0
) -> DataFrame:
    """Return events in the interval (snapshot - days_before, snapshot + days_after]."""
    snapshot_time = as_timestamp(snapshot)
    return log.filter(
        in_window(
            EVENT_TIME_COL,
            snapshot_time - days(days_before),
            snapshot_time + days(days_after),
        )
    )


def get_known_customers(log: DataFrame, snapshot: datetime | None) -> DataFrame:
    """Return distinct customers with an event of any type at or before the snapshot."""
    return filter_events_as_of(log, snapshot).select(CUSTOMER_COL).distinct()


def get_snapshot_events(
    log: DataFrame, snapshot: datetime | None, settings: Settings
) -> DataFrame:
    """Return the strong events used by a snapshot's window features and labels, for leakage audits.

    `window_name` is the label window, or else the shortest feature window containing the event.
    """
    snapshot_time = as_timestamp(snapshot)
    window_name = when(
        col(EVENT_TIME_COL) > snapshot_time, f"next_{settings.horizon_days}d"
    )
    for window in settings.windows:
        window_name = window_name.when(
            col(EVENT_TIME_COL) > snapshot_time - days(window), f"last_{window}d"
        )
    window_events = filter_events_in_window(
        log, snapshot, max(settings.windows), settings.horizon_days
    )
    return strong_events(window_events, settings).select(
        CUSTOMER_COL, EVENT_TIME_COL, EVENT_TYPE_COL, window_name.alias("window_name")
    )
