"""Churn labels.

A customer is known at a snapshot if they have any event at or before it. A known customer is
labelled as churned if no strong event follows within the horizon (end inclusive).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    sequence,
    when,
    zeroifnull,
)

from ebbwatch.functions.times import TimestampLike, days, as_timestamp
from ebbwatch.operators.cleaning import sanitize_numeric
from ebbwatch.operators.events import (
    filter_events_in_window,
    is_event_type,
    strong_events,
)
from ebbwatch.operators.snapshots import SnapshotGrid, require_snapshots, training_grid
from ebbwatch.operators.timeline import SNAPSHOT_NUMBER_COL, forward_fill_to_snapshots
from ebbwatch.schema import (
    CUSTOMER_COL,
    LABEL_COL,
    LOADED_AT_COL,
    SNAPSHOT_COL,
    EVENT_TIME_COL,
)
from ebbwatch.settings import Settings


def churn_label(
    next_strong_time: TimestampLike, snapshot: TimestampLike, horizon_days: int
) -> Column:
    """Return 0 if the first strong event after the snapshot is within the horizon, otherwise 1."""
    within_horizon = as_timestamp(next_strong_time) <= as_timestamp(snapshot) + days(
        horizon_days
    )
    return when(within_horizon, 0).otherwise(1)


def next_event_time(event_types: Sequence[str], snapshot: datetime | None) -> Column:
    """Return an aggregate for the time of the first event of these types after the snapshot."""
    return F.min(
        when(
            is_event_type(event_types) & (col(EVENT_TIME_COL) > as_timestamp(snapshot)),
            col(EVENT_TIME_COL),
        )
    )


def aggregate_known_customers(
    log: DataFrame, snapshot: datetime | None, *aggregates: Column
) -> DataFrame:
    """Aggregate the full log by customer, keeping only customers known at the snapshot."""
    is_known = (F.min(EVENT_TIME_COL) <= as_timestamp(snapshot)).alias("_known")
    return (
        log.groupBy(CUSTOMER_COL)
        .agg(is_known, *aggregates)
        .filter("_known")
        .drop("_known")
    )


def churn_aggs(count_alias: str) -> list[Column]:
    """Return aggregates for the labelled row count, `n_churned` and `churn_rate`."""
    return [
        count("*").alias(count_alias),
        zeroifnull(F.sum(LABEL_COL)).alias("n_churned"),
        avg(LABEL_COL).alias("churn_rate"),
    ]


def build_labels(
    log: DataFrame, snapshot: datetime | None, settings: Settings
) -> DataFrame:
    """Label each customer known at the snapshot as active or churned."""
    next_strong_time = next_event_time(settings.strong_types, snapshot)
    label = churn_label(next_strong_time, snapshot, settings.horizon_days)
    active_flag = (1 - col(LABEL_COL)).alias(f"active_next_{settings.horizon_days}d")
    return aggregate_known_customers(log, snapshot, label.alias(LABEL_COL)).select(
        CUSTOMER_COL, active_flag, LABEL_COL
    )


def attach_labels(
    features: DataFrame, log: DataFrame, snapshot: datetime | None, settings: Settings
) -> DataFrame:
    """Join churn labels to a snapshot's stored features and fill missing numeric values with 0.

    `features` already lists the customers, so only strong events within the horizon are read.
    """
    horizon_events = filter_events_in_window(
        log, snapshot, days_after=settings.horizon_days
    )
    active_customers = (
        strong_events(horizon_events, settings)
        .select(CUSTOMER_COL, lit(0).alias(LABEL_COL))
        .distinct()
    )
    return sanitize_numeric(
        features.join(active_customers, CUSTOMER_COL, "left").fillna(1, [LABEL_COL])
    )


def build_label_history(
    log: DataFrame, grid: SnapshotGrid, settings: Settings
) -> DataFrame:
    """Return each customer's label and `last_strong_time` at each snapshot where they are known."""
    strong_time = when(is_event_type(settings.strong_types), col(EVENT_TIME_COL))
    periods = log.groupBy(
        CUSTOMER_COL, grid.number_of(EVENT_TIME_COL).alias("period")
    ).agg(
        F.min(strong_time).alias("first_strong_time"),
        F.max(strong_time).alias("last_strong_time"),
    )
    label = churn_label("next_strong_time", SNAPSHOT_COL, settings.horizon_days).alias(
        LABEL_COL
    )
    return forward_fill_to_snapshots(periods, grid).select(
        SNAPSHOT_COL, CUSTOMER_COL, label, "last_strong_time"
    )


def compute_label_balance(dataset: DataFrame) -> DataFrame:
    """Compute the row count and share of each label."""
    counts = dataset.groupBy(LABEL_COL).agg(count("*").alias("n_rows"))
    total_rows = F.sum("n_rows").over(Window.partitionBy())
    return counts.withColumn("row_share", col("n_rows") / total_rows)


def summarize_time_split(
    log: DataFrame, grid: SnapshotGrid, settings: Settings
) -> DataFrame:
    """Report the size and label balance of each training snapshot and the latest (test) one."""
    last_train_snapshot = require_snapshots(training_grid(grid, settings)).times[-1]
    split = when(col(SNAPSHOT_COL) <= as_timestamp(last_train_snapshot), "train").when(
        col(SNAPSHOT_COL) == as_timestamp(grid.times[-1]), "test"
    )
    return (
        build_label_history(log, grid, settings)
        .groupBy(SNAPSHOT_COL)
        .agg(*churn_aggs("n_customers"))
        .withColumns({"split": split, "n_active": expr("n_customers - n_churned")})
        .filter("split IS NOT NULL")
        .select(
            SNAPSHOT_COL, "split", "n_customers", "n_churned", "n_active", "churn_rate"
        )
    )


def build_label_state(
    log: DataFrame,
    grid: SnapshotGrid,
    settings: Settings,
    previous_state: DataFrame | None = None,
) -> DataFrame:
    """Build per-customer label state for every snapshot of the grid, extended in both directions.

    A customer is known from snapshot `known_from` and active at the snapshots in `active_at`.
    Columns prefixed with `first_` use only rows loaded by the end of a snapshot's horizon.
    For incremental updates, `previous_state` is an earlier output of this function and is merged
    into the result. Its source rows may overlap with `log`.
    """
    horizon = days(settings.horizon_days)
    event_time = col(EVENT_TIME_COL)
    loaded_at = col(LOADED_AT_COL)
    first_snapshot = grid.number_of(event_time - horizon)
    last_snapshot = grid.number_of(event_time) - 1
    is_strong_in_horizon = is_event_type(settings.strong_types) & (
        first_snapshot <= last_snapshot
    )
    state_rows = log.select(
        CUSTOMER_COL,
        grid.number_of(event_time).alias("known_from"),
        grid.number_of(loaded_at - horizon).alias("loaded_for"),
        explode_outer(
            when(is_strong_in_horizon, sequence(first_snapshot, last_snapshot))
        ).alias("at"),
    ).selectExpr(
        CUSTOMER_COL,
        "known_from",
        "greatest(known_from, loaded_for) AS first_known_from",
        "at",
        "loaded_for <= at AS in_time",
    )
    if previous_state is not None:
        exploded_state = previous_state.withColumn("at", explode_outer("active_at"))
        loaded_in_time = array_contains("first_active_at", col("at"))
        state_rows = state_rows.unionByName(
            exploded_state.withColumn("in_time", loaded_in_time).select(
                *state_rows.columns
            )
        )
    known_from_aggs = [
        F.min(name).alias(name) for name in ("known_from", "first_known_from")
    ]
    # The collected arrays are bounded: at most one entry per snapshot.
    active_at_exprs = (
        "collect_list(at) active_at",
        "collect_list(IF(in_time, at, NULL)) first_active_at",
    )
    return (
        state_rows.groupBy(CUSTOMER_COL, "at")
        .agg(*known_from_aggs, F.max("in_time").alias("in_time"))
        .groupBy(CUSTOMER_COL)
        .agg(*known_from_aggs, *map(expr, active_at_exprs))
    )


def build_labels_from_state(label_state: DataFrame, grid: SnapshotGrid) -> DataFrame:
    """Expand the label state into one labelled row per known customer and snapshot.

    `first_label` excludes late-arriving events. It is null if the customer is known only
    through such events.
    """
    first_label_sql = (
        f"IF(array_contains(first_active_at, {SNAPSHOT_NUMBER_COL}), 0, 1)"
    )
    return label_state.withColumn(
        SNAPSHOT_NUMBER_COL, explode(grid.between(col("known_from")))
    ).select(
        grid.time_of(col(SNAPSHOT_NUMBER_COL)).alias(SNAPSHOT_COL),
        CUSTOMER_COL,
        expr(
            f"IF(first_known_from <= {SNAPSHOT_NUMBER_COL}, {first_label_sql}, NULL) AS first_label"
        ),
        expr(
            f"IF(array_contains(active_at, {SNAPSHOT_NUMBER_COL}), 0, 1) AS {LABEL_COL}"
        ),
    )
