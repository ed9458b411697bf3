"""Alerts for customers who become inactive and for at-risk customers who reactivate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, struct, when
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.risk import OUTREACH_BUCKETS, risk_bucket
from ebbwatch.functions.times import (
    EPOCH,
    days,
    as_timestamp,
    parse_iso_datetime,
    period_number,
    in_window,
)
from ebbwatch.operators.events import strong_events
from ebbwatch.operators.snapshots import update_log_span
from ebbwatch.schema import (
    RISK_BUCKET_COL,
    CUSTOMER_COL,
    REQUIRED_COLUMNS,
    EVENT_TIME_COL,
)
from ebbwatch.settings import Settings
from ebbwatch.sources.store import TableStore
from ebbwatch.streaming.runner import start_store_query

ALERTS = "alerts"
RETURNS = "returns"


def build_activity_spans(
    log: DataFrame, settings: Settings, previous_spans_df: DataFrame | None = None
) -> DataFrame:
    """Sessionize each customer's strong events, splitting on gaps longer than the horizon.

    `returned_at` is the start of the customer's next span. `previous_spans_df` is this function's
    output for other rows of the log. A late event can extend a span or merge two, but never split
    one.
    """
    horizon = settings.horizon_days
    start_col = "first_strong_time"
    end_col = "last_strong_time"
    # No gap within a horizon-length period can exceed the horizon, so its min and max times suffice.
    bounds_df = (
        strong_events(log, settings)
        .groupBy(CUSTOMER_COL, period_number(EVENT_TIME_COL, EPOCH, horizon))
        .agg(
            F.min(EVENT_TIME_COL).alias(start_col), F.max(EVENT_TIME_COL).alias(end_col)
        )
        .select(CUSTOMER_COL, start_col, end_col)
    )
    if previous_spans_df is not None:
        bounds_df = bounds_df.unionByName(previous_spans_df.drop("returned_at"))
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy(start_col)
    previous_end = F.max(end_col).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = when(col(start_col) <= previous_end + days(horizon), 0).otherwise(1)
    return (
        bounds_df.withColumn("starts_spell", is_new_span)
        .withColumn("spell", F.sum("starts_spell").over(customer_window))
        .groupBy(CUSTOMER_COL, "spell")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col))
        .select(
            CUSTOMER_COL,
            start_col,
            end_col,
            lead(start_col).over(customer_window).alias("returned_at"),
        )
    )


def start_churn_alerts(
    log: DataFrame,
    folder: str,
    settings: Settings = Settings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row in `alerts` per inactivity gap, ongoing or ended, that reached the horizon.

    Alerts are derived from the stored activity spans and the latest event time, so they fire for
    customers with no new events and are retracted when a late event fills the gap. A batch writes
    only the customers who are active in it or whose inactivity reaches the horizon during it.
    """
    horizon = days(settings.horizon_days)
    span_end = col("last_strong_time")

    def apply_batch(store: TableStore, batch_df: DataFrame) -> None:
        previous_time = as_timestamp(
            parse_iso_datetime(store.progress.get("span", [None])[-1])
        )
        latest_time = as_timestamp(update_log_span(store.progress, batch_df).last)
        affected_df = strong_events(batch_df, settings).select(CUSTOMER_COL)
        if store.has("spells"):
            newly_due_df = store.read("spells").filter(
                in_window(span_end, previous_time - horizon, latest_time - horizon)
            )
            affected_df = affected_df.union(newly_due_df.select(CUSTOMER_COL))
        previous_spans_df = store.read_matching("spells", affected_df, [CUSTOMER_COL])
        spans_df = store.patch(
            "spells",
            build_activity_spans(batch_df, settings, previous_spans_df),
            [CUSTOMER_COL],
        )
        # A span not yet due for an alert emits a tombstone, retracting the customer's stale alerts.
        alert = struct(
            span_end, (span_end + horizon).alias("alert_time"), "returned_at"
        )
        alerts_df = spans_df.select(
            CUSTOMER_COL, when(span_end + horizon <= latest_time, alert).alias("alert")
        )
        store.patch(ALERTS, alerts_df.select(CUSTOMER_COL, "alert.*"), [CUSTOMER_COL])

    events_df = log.select(*REQUIRED_COLUMNS)
    return start_store_query(
        events_df, folder, apply_batch, interval, settings=settings
    )


def start_at_risk_returns(
    log: DataFrame,
    scores: DataFrame,
    scored_at: datetime | None,
    folder: str,
    settings: Settings = Settings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row in `returns` per high- or critical-risk customer active since `scored_at`.

    `scores` must hold a single scoring run, with one row per customer. Each run needs its own folder.
    """
    at_risk_df = scores.select(
        CUSTOMER_COL, risk_bucket().alias(RISK_BUCKET_COL)
    ).filter(col(RISK_BUCKET_COL).isin(*OUTREACH_BUCKETS))
    # Aggregate first so the join sees one row per customer, regardless of event volume.
    active_df = (
        strong_events(log, settings)
        .filter(col(EVENT_TIME_COL) > as_timestamp(scored_at))
        .groupBy(CUSTOMER_COL)
        .agg(
            F.min(EVENT_TIME_COL).alias("returned_at"),
            count("*").alias("n_strong_events"),
        )
    )

    def apply_batch(store: TableStore, changes_df: DataFrame) -> None:
        newly_active_df = store.write("newly_active", changes_df)
        store.patch(
            RETURNS, at_risk_df.join(newly_active_df, CUSTOMER_COL), [CUSTOMER_COL]
        )

    return start_store_query(
        active_df, folder, apply_batch, interval, settings=settings, run=scored_at
    )
