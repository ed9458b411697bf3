"""Churn rate breakdowns and their sensitivity to the churn definition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from ebbwatch.functions.text import strip
from ebbwatch.functions.times import days, as_timestamp, whole_days
from ebbwatch.operators.events import (
    filter_events_in_window,
    is_event_type,
    strong_events,
)
from ebbwatch.operators.features import NO_HISTORY_RECENCY, RECENCY_CAP
from ebbwatch.operators.labels import (
    churn_label,
    churn_aggs,
    aggregate_known_customers,
    build_label_history,
    next_event_time,
)
from ebbwatch.operators.snapshots import SnapshotGrid, compute_log_span
from ebbwatch.runtime import materialize
from ebbwatch.schema import (
    CHANNEL_COL,
    CUSTOMER_COL,
    LABEL_COL,
    SHOP_COL,
    SNAPSHOT_COL,
    EVENT_TIME_COL,
    EVENT_TYPE_COL,
)
from ebbwatch.settings import Settings

HORIZONS = (7, 14, 30, 60, 90)

_CHURN_RATE_SQL = "try_divide(n_churned, n_customers) AS churn_rate"


def compare_event_sets(
    log: DataFrame,
    snapshot: datetime | None,
    event_sets: Mapping[str, Sequence[str]],
    settings: Settings,
) -> DataFrame:
    """Compute customer coverage and churn for each set of event types.

    Also counts the labels that differ from those based on the configured strong types.
    """

    def build_label(event_types: Sequence[str]) -> Column:
        return churn_label(
            next_event_time(event_types, snapshot), snapshot, settings.horizon_days
        )

    in_history = col(EVENT_TIME_COL) <= as_timestamp(snapshot)
    customer_aggs = [build_label(settings.strong_types).alias(LABEL_COL)]
    event_set_aggs = []
    for i, (name, event_types) in enumerate(event_sets.items()):
        customer_aggs.append(
            bool_or(in_history & is_event_type(event_types)).alias(f"history_{i}")
        )
        customer_aggs.append(build_label(event_types).alias(f"label_{i}"))
        event_set_aggs.append(
            struct(
                lit(name).alias("set_name"),
                expr(f"count_if(history_{i}) AS n_with_history"),
                expr(f"count_if(label_{i} = 1) AS n_churned"),
                expr(f"count_if(label_{i} != {LABEL_COL}) AS n_relabelled"),
            )
        )
    return (
        aggregate_known_customers(log, snapshot, *customer_aggs)
        .agg(count("*").alias("n_customers"), array(*event_set_aggs).alias("sets"))
        .select("n_customers", inline("sets"))
        .selectExpr(
            "set_name",
            "n_customers",
            "n_with_history",
            "n_churned",
            _CHURN_RATE_SQL,
            "n_relabelled",
        )
    )


def compute_horizon_sensitivity(
    log: DataFrame, settings: Settings, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute churn for each horizon and count the churned customers who later returned.

    The snapshot precedes the end of the log by the longest horizon, so all are fully observed.
    """
    snapshot = compute_log_span(log).before_end(max(horizons))
    returned_at = next_event_time(settings.strong_types, snapshot).alias("returned_at")
    horizon_aggs = []
    for horizon in horizons:
        is_churned = churn_label("returned_at", snapshot, horizon) == 1
        horizon_aggs.append(
            struct(
                lit(horizon).alias("horizon_days"),
                count_if(is_churned).alias("n_churned"),
                count_if(is_churned & isnotnull("returned_at")).alias("n_returned"),
            )
        )
    return (
        aggregate_known_customers(log, snapshot, returned_at)
        .agg(count("*").alias("n_customers"), array(*horizon_aggs).alias("horizons"))
        .select("n_customers", inline("horizons"))
        .selectExpr(
            "horizon_days", "n_customers", "n_churned", "n_returned", _CHURN_RATE_SQL
        )
    )


def count_churn_transitions(
    log: DataFrame, grid: SnapshotGrid, settings: Settings
) -> DataFrame:
    """Count customers by label transition between consecutive snapshots."""
    previous_label = lag(LABEL_COL).over(
        Window.partitionBy(CUSTOMER_COL).orderBy(SNAPSHOT_COL)
    )
    transition_sql = f"""CASE
        WHEN label_before IS NULL THEN 'new'
        WHEN label_before = 0 THEN IF({LABEL_COL} = 0, 'retained', 'lost')
        ELSE IF({LABEL_COL} = 0, 'won_back', 'still_quiet') END"""
    return (
        build_label_history(log, grid, settings)
        .withColumn("label_before", previous_label)
        .filter(col(SNAPSHOT_COL) > as_timestamp(grid.time(grid.numbers.start)))
        .groupBy(SNAPSHOT_COL, expr(transition_sql).alias("transition"))
        .agg(count("*").alias("n_customers"))
    )


def compute_churn_by_recency(
    log: DataFrame, grid: SnapshotGrid, settings: Settings
) -> DataFrame:
    """Compute churn by days since the last strong event (capped), pooled across snapshots."""
    capped_recency = least(
        whole_days("last_strong_time", SNAPSHOT_COL), lit(RECENCY_CAP)
    )
    recency = when(isnull("last_strong_time"), NO_HISTORY_RECENCY).otherwise(
        capped_recency
    )
    labels = build_label_history(log, grid, settings)
    return labels.groupBy(recency.alias("recency_days")).agg(*churn_aggs("n_rows"))


def compute_churn_by_segment(
    log: DataFrame,
    snapshot: datetime | None,
    settings: Settings,
    dimensions: Sequence[str] = (SHOP_COL, CHANNEL_COL),
) -> DataFrame:
    """Compute churn among customers who used each shop or channel within the longest window.

    A customer is counted in every segment they used. Null is treated as a separate segment.
    """
    segment_structs = (
        struct(lit(name).alias("dimension"), strip(name).alias("segment"))
        for name in dimensions
    )
    customer_segments = (
        filter_events_in_window(log, snapshot, days_before=max(settings.windows))
        .select(CUSTOMER_COL, inline(array(*segment_structs)))
        .distinct()
    )
    horizon_events = filter_events_in_window(
        log, snapshot, days_after=settings.horizon_days
    )
    active_customers = (
        strong_events(horizon_events, settings)
        .select(CUSTOMER_COL, lit(0).alias(LABEL_COL))
        .distinct()
    )
    return (
        customer_segments.join(active_customers, CUSTOMER_COL, "left")
        .fillna({LABEL_COL: 1})
        .groupBy("dimension", "segment")
        .agg(*churn_aggs("n_customers"))
    )


def compute_churn_by_event_type(
    log: DataFrame, grid: SnapshotGrid, settings: Settings
) -> DataFrame:
    """Compare churn with and without each event type in the shortest window before a snapshot.

    Covers all event types, not only strong ones.
    """
    labels = materialize(
        build_label_history(log, grid, settings).select(
            SNAPSHOT_COL, CUSTOMER_COL, LABEL_COL
        )
    )
    totals = labels.agg(*churn_aggs("n_rows")).first()
    expires_at = col(EVENT_TIME_COL) + days(min(settings.windows))
    snapshot_numbers = grid.between(
        grid.number_of(EVENT_TIME_COL), grid.number_of(expires_at) - 1
    )
    recent_event_types = (
        log.select(
            CUSTOMER_COL, EVENT_TYPE_COL, explode(snapshot_numbers).alias("number")
        )
        .distinct()
        .withColumn(SNAPSHOT_COL, grid.time_of(col("number")))
    )
    return (
        recent_event_types.join(labels, [CUSTOMER_COL, SNAPSHOT_COL])
        .groupBy(EVENT_TYPE_COL)
        .agg(*churn_aggs("n_with"))
        .withColumn("n_without", totals.n_rows - col("n_with"))
        .selectExpr(
            EVENT_TYPE_COL,
            "n_with",
            "n_without",
            "churn_rate AS churn_rate_with",
            f"try_divide({totals.n_churned} - n_churned, n_without) AS churn_rate_without",
        )
    )
