"""Per-customer activity metrics: recency, frequency, event type counts and order value.

Each metric is a single aggregation by customer with a fixed-size buffer, so partial aggregation
reduces even a hot key to one row per task before the shuffle. The metrics count whichever events
are passed in. If omitted, the snapshot defaults to the latest event time in the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    datediff,
    expr,
    lit,
    when,
    zeroifnull,
)

from ebbwatch.errors import SettingsError
from ebbwatch.functions.numeric import finite_or_null
from ebbwatch.functions.sql import identifier
from ebbwatch.functions.times import TimestampLike, date_of, whole_days
from ebbwatch.operators.events import (
    filter_events_in_window,
    is_event_type,
    order_amount,
)
from ebbwatch.operators.snapshots import compute_log_span
from ebbwatch.schema import CUSTOMER_COL, EVENT_TIME_COL, EVENT_TYPE_COL
from ebbwatch.settings import ORDER_TYPE, WINDOWS, Settings

_WORD_BITS = 64


def events_name(window: int) -> str:
    """Return the name of the event count feature for a window."""
    return f"n_events_last_{window}d"


def days_name(window: int) -> str:
    """Return the name of the active day count feature for a window."""
    return f"active_days_last_{window}d"


def type_count_feature_name(event_type: str, window: int) -> str:
    """Return the name of the count feature for an event type and window."""
    return f"cnt_{event_type}_last_{window}d"


def encode_event_type(event_types: Sequence[str]) -> Column:
    """Encode the event type as its 1-based index in `event_types`, or 0 if it is not listed.

    Types must differ by more than case: each gets a count column, and Spark column names are
    case-insensitive.
    """
    if len({name.lower() for name in event_types}) < len(event_types):
        raise SettingsError(
            "Event types that name columns must differ in more than case"
        )
    return array_position(lit(list(event_types)), col(EVENT_TYPE_COL))


def with_age(
    events: DataFrame, snapshot: TimestampLike, time: TimestampLike = EVENT_TIME_COL
) -> DataFrame:
    """Add the event age columns required by the trailing-window aggregates below.

    `age_days` is the number of whole days from `time` to the snapshot. `age_dates` is the
    difference in calendar days.
    """
    return events.withColumns(
        {
            "age_days": whole_days(time, snapshot),
            "age_dates": datediff(date_of(snapshot), date_of(time)),
        }
    )


def count_events(window: int, weight: str = "1") -> Column:
    """Return an aggregate that counts events in a trailing window, weighted by `weight`."""
    return expr(f"sum(IF(age_days < {window}, {weight}, 0)) AS {events_name(window)}")


def date_bitmask_sql(window: int) -> list[str]:
    """Return one SQL expression per word of a bitmask that encodes the event date.

    The bit is set only for events in the trailing window, which can span `window` + 1 dates.
    """
    return [
        f"IF(age_days < {window} AND age_dates DIV {_WORD_BITS} = {word_index}, "
        f"shiftleft(1L, age_dates % {_WORD_BITS}), 0L)"
        for word_index in range(window // _WORD_BITS + 1)
    ]


def count_active_days(window: int) -> Column:
    """Return an aggregate that counts distinct event dates in a trailing window.

    Uses a bitmask to avoid the second shuffle that `count_distinct` requires.
    """
    bit_counts = (
        f"bit_count(bit_or({mask_sql}))" for mask_sql in date_bitmask_sql(window)
    )
    return expr(f"bigint({' + '.join(bit_counts)}) AS {days_name(window)}")


def type_count_aggs(
    event_types: Sequence[str], window: int, weight: str = "1"
) -> list[Column]:
    """Return a trailing-window count aggregate per event type. Requires a `type_code` column."""
    return [
        expr(
            f"sum(IF(type_code = {code} AND age_days < {window}, {weight}, 0)) "
            f"AS {identifier(type_count_feature_name(event_type, window))}"
        )
        for code, event_type in enumerate(event_types, start=1)
    ]


def _filter_trailing_window(
    events: DataFrame, snapshot: datetime | None, window: int
) -> DataFrame:
    snapshot = snapshot or compute_log_span(events).last
    return with_age(
        filter_events_in_window(events, snapshot, days_before=window), snapshot
    )


def compute_recency(events: DataFrame, snapshot: datetime | None = None) -> DataFrame:
    """Return each customer's latest event time and the whole days from it to the snapshot."""
    snapshot = snapshot or compute_log_span(events).last
    last_events = events.groupBy(CUSTOMER_COL).agg(
        F.max(EVENT_TIME_COL).alias("last_event_time")
    )
    return last_events.withColumn(
        "recency_days", whole_days("last_event_time", snapshot)
    )


def compute_frequency(
    events: DataFrame, snapshot: datetime | None = None, window: int = 30
) -> DataFrame:
    """Count events per customer in the trailing window, omitting customers with none."""
    return (
        _filter_trailing_window(events, snapshot, window)
        .groupBy(CUSTOMER_COL)
        .agg(count_events(window))
    )


def active_days(
    events: DataFrame, snapshot: datetime | None = None, window: int = 30
) -> DataFrame:
    """Count active days per customer in the trailing window, omitting customers with none."""
    return (
        _filter_trailing_window(events, snapshot, window)
        .groupBy(CUSTOMER_COL)
        .agg(count_active_days(window))
    )


def compute_window_activity(
    events: DataFrame,
    snapshot: datetime | None = None,
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Count events and active days per customer and window, omitting pairs with no events."""
    counts = (
        _filter_trailing_window(events, snapshot, max(windows))
        .groupBy(CUSTOMER_COL)
        .agg(*map(count_events, windows), *map(count_active_days, windows))
    )
    window_structs_sql = ", ".join(
        f"struct({w} AS window_days, {events_name(w)} AS n_events, {days_name(w)} AS active_days)"
        for w in windows
    )
    return counts.selectExpr(
        CUSTOMER_COL, f"inline(array({window_structs_sql}))"
    ).filter("n_events > 0")


def count_events_by_type(
    events: DataFrame,
    event_types: Sequence[str],
    snapshot: datetime | None = None,
    window: int = 30,
) -> DataFrame:
    """Count events per customer in the trailing window, with one column per event type.

    Customers with no matching events are omitted.
    """
    event_types = sorted(set(event_types))
    return (
        _filter_trailing_window(events, snapshot, window)
        .filter(is_event_type(event_types))
        .withColumn("type_code", encode_event_type(event_types))
        .groupBy(CUSTOMER_COL)
        .agg(*type_count_aggs(event_types, window))
    )


def compute_order_stats(events: DataFrame, order_type: str = ORDER_TYPE) -> DataFrame:
    """Compute the count, sum and mean of order amounts per buyer, ignoring missing amounts."""
    amount = order_amount(order_type)
    return (
        events.filter(col(EVENT_TYPE_COL) == order_type)
        .groupBy(CUSTOMER_COL)
        .agg(
            count(amount).alias("n_orders"),
            zeroifnull(F.sum(amount)).alias("total_revenue"),
            avg(amount).alias("avg_order_value"),
        )
    )


def aggregate_lifetime_activity(
    log: DataFrame, settings: Settings, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate first and last event times, counts and revenue per customer.

    Non-finite order amounts are ignored. For incremental updates, `previous_totals` is this
    function's output for other rows of the log and is merged into the result.
    """
    is_strong = is_event_type(settings.strong_types)
    amount = finite_or_null(order_amount(settings.order_type))
    partial_totals = log.select(
        CUSTOMER_COL,
        col(EVENT_TIME_COL).alias("first_event_time"),
        col(EVENT_TIME_COL).alias("last_event_time"),
        when(is_strong, col(EVENT_TIME_COL)).alias("last_strong_time"),
        lit(1).alias("n_events"),
        is_strong.cast("int").alias("n_strong_events"),
        amount.isNotNull().cast("int").alias("n_orders"),
        zeroifnull(amount).alias("total_revenue"),
    )
    if previous_totals is not None:
        partial_totals = partial_totals.unionByName(previous_totals)
    sum_cols = ("n_events", "n_strong_events", "n_orders", "total_revenue")
    return partial_totals.groupBy(CUSTOMER_COL).agg(
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
        F.max("last_strong_time").alias("last_strong_time"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
