"""Build the feature table: about fifty features per customer from strong events up to a snapshot.

A narrow aggregation over the full history computes the lifetime features and the label. The wide
aggregation reads only strong events in the longest window. Both results are partitioned by
customer, so joining them requires no additional shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from ebbwatch.functions.sql import identifier, without_codegen
from ebbwatch.functions.times import days, as_timestamp, whole_days
from ebbwatch.operators import activity
from ebbwatch.operators.activity import days_name, events_name, type_count_feature_name
from ebbwatch.operators.cleaning import sanitize_numeric
from ebbwatch.operators.events import (
    filter_events_in_window,
    filter_events_as_of,
    is_event_type,
    order_amount,
    strong_events,
)
from ebbwatch.operators.labels import (
    churn_label,
    aggregate_known_customers,
    next_event_time,
)
from ebbwatch.schema import CUSTOMER_COL, LABEL_COL, EVENT_TIME_COL, EVENT_TYPE_COL
from ebbwatch.settings import Settings

# Sentinel recency for customers who have never had a strong event.
NO_HISTORY_RECENCY = 999
# Models and reports cap recency at this many days.
RECENCY_CAP = 365


def get_feature_names(settings: Settings) -> list[str]:
    """Return the ordered feature column names. They depend only on the settings, not the data."""
    windows = settings.windows
    return [
        "recency_days",
        *map(events_name, windows),
        *map(days_name, windows),
        *(
            type_count_feature_name(event_type, window)
            for window in windows
            for event_type in settings.strong_types
        ),
        "n_orders",
        "total_revenue",
        "avg_order_value",
        *(f"freq_trend_{short}_{long}" for short, long in pairwise(windows)),
        f"active_ratio_{windows[0]}d",
        *(f"inactive_{threshold}d" for threshold in settings.inactivity_thresholds),
        "has_any_strong_event_hist",
    ]


def build_features(
    log: DataFrame, snapshot: datetime | None, settings: Settings
) -> DataFrame:
    """Build one feature row per customer with an event of any type at or before the snapshot."""
    return build_features_from_counts(
        to_additive_counts(filter_events_as_of(log, snapshot), settings),
        snapshot,
        settings,
    )


def build_labelled_dataset(
    log: DataFrame, snapshot: datetime | None, settings: Settings
) -> DataFrame:
    """Build the same features as `build_features`, plus the churn label."""
    next_strong_time = next_event_time(settings.strong_types, snapshot)
    label = churn_label(next_strong_time, snapshot, settings.horizon_days).alias(
        LABEL_COL
    )
    totals = _totals(to_additive_counts(log, settings), snapshot, settings, label)
    return finalize_features(totals, settings, keys=[CUSTOMER_COL], extras=[LABEL_COL])


def to_additive_counts(
    log: DataFrame, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    """Convert each event to additive measures: `n_events`, `n_orders` and `total_revenue`.

    Like all other features, the order features use only strong events.
    """
    orders_are_strong = lit(settings.order_type in settings.strong_types)
    amount = when(orders_are_strong, order_amount(settings.order_type))
    return log.select(
        CUSTOMER_COL,
        EVENT_TIME_COL,
        EVENT_TYPE_COL,
        *passthrough_cols,
        lit(1).cast("long").alias("n_events"),
        amount.isNotNull().cast("long").alias("n_orders"),
        amount.alias("total_revenue"),
    )


def compact_tallies(
    tallies: DataFrame, now: datetime | None, settings: Settings
) -> DataFrame:
    """Compact additive counts without changing the features at `now` or any later snapshot.

    Only strong events within the longest window keep their individual timestamps. Older strong
    events are rolled up into one row per customer, and non-strong events into another.
    """
    is_strong = is_event_type(settings.strong_types)
    is_recent_strong = is_strong & (
        col(EVENT_TIME_COL) > as_timestamp(now) - days(max(settings.windows))
    )
    compacted_type = when(is_recent_strong, col(EVENT_TYPE_COL)).when(
        is_strong, settings.strong_types[0]
    )
    sum_aggs = (
        F.sum(name).alias(name) for name in ("n_events", "n_orders", "total_revenue")
    )
    return (
        tallies.groupBy(
            CUSTOMER_COL,
            compacted_type.alias(EVENT_TYPE_COL),
            when(is_recent_strong, col(EVENT_TIME_COL)).alias("_own"),
        )
        .agg(F.max(EVENT_TIME_COL).alias(EVENT_TIME_COL), *sum_aggs)
        .drop("_own")
    )


def build_features_from_counts(
    tallies: DataFrame, snapshot: datetime | None, settings: Settings
) -> DataFrame:
    """Build the same features as `build_features` from additive counts, compacted or not."""
    return finalize_features(
        _totals(tallies, snapshot, settings), settings, keys=[CUSTOMER_COL]
    )


def _totals(
    tallies: DataFrame, snapshot: datetime | None, settings: Settings, *extras: Column
) -> DataFrame:
    in_strong_history = is_event_type(settings.strong_types) & (
        col(EVENT_TIME_COL) <= as_timestamp(snapshot)
    )
    lifetime_totals = aggregate_known_customers(
        tallies.withColumn("counts", in_strong_history),
        snapshot,
        whole_days(expr(f"max(IF(counts, {EVENT_TIME_COL}, NULL))"), snapshot).alias(
            "recency_days"
        ),
        expr("sum(IF(counts, n_orders, 0)) AS n_orders"),
        expr("sum(IF(counts, total_revenue, NULL)) AS total_revenue"),
        *extras,
    )
    window_aggs = []
    for window in settings.windows:
        window_aggs.append(activity.count_events(window, weight="n_events"))
        window_aggs.append(activity.count_active_days(window))
        window_aggs.extend(
            activity.type_count_aggs(settings.strong_types, window, weight="n_events")
        )
    window_totals = (
        strong_events(
            filter_events_in_window(tallies, snapshot, max(settings.windows)), settings
        )
        .withColumn("type_code", activity.encode_event_type(settings.strong_types))
        .transform(activity.with_age, snapshot)
        .groupBy(CUSTOMER_COL)
        .agg(*window_aggs)
    )
    return lifetime_totals.join(window_totals, CUSTOMER_COL, "left")


def finalize_features(
    totals: DataFrame,
    settings: Settings,
    keys: Sequence[str],
    extras: Sequence[str] = (),
) -> DataFrame:
    """Derive ratios and flags from aggregated counts, fill missing values and order the columns."""
    first_feature, *other_features = map(identifier, get_feature_names(settings))
    return (
        totals.withColumn("avg_order_value", try_divide("total_revenue", "n_orders"))
        .transform(with_frequency_trends, settings.windows)
        .transform(with_activity_ratio, settings.windows[0])
        .transform(with_inactivity_flags, settings.inactivity_thresholds)
        .transform(with_defaults)
        .selectExpr(
            *keys,
            f"{without_codegen(first_feature)} AS {first_feature}",
            *other_features,
            *extras,
        )
    )


def with_frequency_trends(features: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Add the ratio of each window's event count to that of the next longer window.

    The denominator is smoothed by adding 1.
    """
    trend_exprs = (
        f"{events_name(short)} / ({events_name(long)} + 1) AS freq_trend_{short}_{long}"
        for short, long in pairwise(windows)
    )
    return features.selectExpr("*", *trend_exprs)


def with_activity_ratio(features: DataFrame, window: int) -> DataFrame:
    """Add the ratio of active days to window length."""
    return features.selectExpr(
        "*", f"{days_name(window)} / {window} AS active_ratio_{window}d"
    )


def with_inactivity_flags(features: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Flag recency above each threshold. Never-active customers (null recency) are not flagged."""
    flag_exprs = (
        f"IF(recency_days > {threshold}, 1, 0) AS inactive_{threshold}d"
        for threshold in thresholds
    )
    return features.selectExpr("*", *flag_exprs)


def with_defaults(features: DataFrame) -> DataFrame:
    """Flag whether each customer has any strong event history, then fill missing values.

    Recency defaults to `NO_HISTORY_RECENCY` and all other numeric columns to 0.
    """
    filled_features = features.withColumns(
        {
            "has_any_strong_event_hist": expr("int(recency_days IS NOT NULL)"),
            "recency_days": expr(f"coalesce(recency_days, {NO_HISTORY_RECENCY})"),
        }
    )
    return sanitize_numeric(filled_features)
