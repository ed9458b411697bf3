"""Data quality checks and cross-run customer tracking for the archive of scoring runs.

A run is identified by its `snapshot_time`. Duplicate rows in the archive are counted once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from ebbwatch.functions.numeric import finite_or_null, nan_to_null
from ebbwatch.functions.risk import is_probability, probability_band, risk_bucket
from ebbwatch.functions.times import EPOCH, days, as_timestamp, period_number, in_window
from ebbwatch.operators.events import filter_events_as_of, order_amount, strong_events
from ebbwatch.operators.joins import skew_safe_join
from ebbwatch.operators.labels import churn_label, churn_aggs
from ebbwatch.operators.ordering import OrderedGroups, running_max, running_sum
from ebbwatch.operators.snapshots import compute_log_span
from ebbwatch.runtime import materialize
from ebbwatch.schema import (
    RISK_BUCKET_COL,
    CUSTOMER_COL,
    LABEL_COL,
    PROBABILITY_COL,
    SNAPSHOT_COL,
    EVENT_TIME_COL,
    EVENT_TYPE_COL,
)
from ebbwatch.settings import ORDER_TYPE, Settings


def deduplicate_scores(archive: DataFrame) -> DataFrame:
    """Deduplicate the archive to one row per run and customer."""
    return archive.select(SNAPSHOT_COL, CUSTOMER_COL, PROBABILITY_COL).distinct()


def get_latest_run_time(archive: DataFrame) -> datetime | None:
    """Return the snapshot time of the latest run, or None if the archive is empty."""
    return archive.agg(F.max(SNAPSHOT_COL)).first()[0]


def get_run_scores(archive: DataFrame, run_time: datetime | None) -> DataFrame:
    """Return the scores of the given run, one row per customer."""
    return deduplicate_scores(
        archive.filter(col(SNAPSHOT_COL) == as_timestamp(run_time))
    )


def get_latest_scores(archive: DataFrame) -> DataFrame:
    """Return the customer scores of the latest run."""
    return get_run_scores(archive, get_latest_run_time(archive)).drop(SNAPSHOT_COL)


def audit_score_runs(archive: DataFrame, log: DataFrame) -> DataFrame:
    """Audit each run for duplicates, invalid scores and coverage of customers known at the time.

    `n_unscored` counts known customers without a score. `n_unknown` counts scored customers who
    had not yet appeared in the log.
    """
    scores_df = archive.groupBy(CUSTOMER_COL, SNAPSHOT_COL).agg(
        count("*").alias("copies"),
        F.max(nan_to_null(PROBABILITY_COL)).alias(PROBABILITY_COL),
    )
    first_seen_df = log.groupBy(CUSTOMER_COL).agg(
        F.min(EVENT_TIME_COL).alias("first_seen")
    )
    is_known = F.min("first_seen").over(Window.partitionBy(CUSTOMER_COL)) <= col(
        SNAPSHOT_COL
    )
    # Union runs and first-seen times into one timeline so a running sum can count known customers.
    timeline_df = (
        scores_df.unionByName(first_seen_df, allowMissingColumns=True)
        .withColumn("is_known", is_known)
        .groupBy(coalesce(SNAPSHOT_COL, "first_seen").alias(SNAPSHOT_COL))
        .agg(
            F.sum("copies").alias("n_rows"),
            count("copies").alias("n_customers"),
            count(PROBABILITY_COL).alias("n_with_score"),
            count_if(~is_probability()).alias("n_out_of_range"),
            count_if("is_known").alias("n_known"),
            count("first_seen").alias("arrived"),
        )
    )
    ordered_timeline = OrderedGroups(materialize(timeline_df), [], [SNAPSHOT_COL])
    runs_df = ordered_timeline.running({"arrived": running_sum(col("arrived"))}).filter(
        "n_customers > 0"
    )
    return runs_df.selectExpr(
        SNAPSHOT_COL,
        "n_rows",
        "n_customers",
        "n_customers - n_with_score AS n_missing",
        "n_out_of_range",
        "arrived_before + arrived - n_known AS n_unscored",
        "n_customers - n_known AS n_unknown",
    )


def _get_consecutive_runs(archive: DataFrame) -> DataFrame:
    """Pair each run with its `previous_snapshot`, omitting the first run."""
    ordered_runs = OrderedGroups(
        materialize(archive.select(SNAPSHOT_COL).distinct()), [], [SNAPSHOT_COL]
    )
    run_pairs_df = ordered_runs.running({"run": running_max(col(SNAPSHOT_COL))})
    return materialize(
        run_pairs_df.selectExpr(
            "run_before AS previous_snapshot", SNAPSHOT_COL
        ).dropna()
    )


def compute_bucket_migration(archive: DataFrame) -> DataFrame:
    """Count customers by state transition between consecutive runs.

    A state is a risk bucket, `invalid` or `absent`.
    """
    pair_cols = ["previous_snapshot", SNAPSHOT_COL]
    # Each run is the end of one pair and the start of the next.
    pairs_by_run_df = (
        _get_consecutive_runs(archive)
        .select(
            struct(*pair_cols).alias("step"), explode(array(*pair_cols)).alias("run")
        )
        .groupBy("run")
        .agg(collect_list("step").alias("steps"))
    )
    state = coalesce(risk_bucket(), lit("invalid")).alias("state")
    states_df = archive.select(CUSTOMER_COL, col(SNAPSHOT_COL).alias("run"), state)
    transitions_df = (
        skew_safe_join(states_df, pairs_by_run_df, ["run"], "inner")
        .select(CUSTOMER_COL, "run", "state", inline("steps"))
        .groupBy(CUSTOMER_COL, *pair_cols)
        .agg(
            expr(
                f"coalesce(max(IF(run < {SNAPSHOT_COL}, state, NULL)), 'absent') AS from_state"
            ),
            expr(
                f"coalesce(max(IF(run = {SNAPSHOT_COL}, state, NULL)), 'absent') AS to_state"
            ),
        )
    )
    return transitions_df.groupBy(*pair_cols, "from_state", "to_state").agg(
        count("*").alias("n_customers")
    )


def compute_score_psi(archive: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compute the population stability index (PSI) of each run's scores against the previous run.

    PSI needs no labels, so it can flag a broken run a full horizon before outcomes are known. Null,
    NaN and out-of-range scores form an extra band and are excluded from the mean. Additive
    smoothing of 0.5 per band keeps the index finite when a band is empty.
    """
    counts_sql = ", ".join(f"count_if(band = {band})" for band in range(n_bands + 1))
    shares_sql = (
        f"transform(counts, n -> (n + 0.5D) / (n_customers + {n_bands + 1} / 2))"
    )
    psi_terms_sql = (
        "zip_with(shares, previous_shares, (now, was) -> (now - was) * ln(now / was))"
    )
    # An unpartitioned window is safe here because there is only one row per run.
    window_sql = f"OVER (ORDER BY {SNAPSHOT_COL})"
    return (
        deduplicate_scores(archive)
        .withColumn(
            "band", when(is_probability(), probability_band(n_bands)).otherwise(n_bands)
        )
        .groupBy(SNAPSHOT_COL)
        .agg(
            count("*").alias("n_customers"),
            avg(when(is_probability(), col(PROBABILITY_COL))).alias("mean_probability"),
            expr(f"array({counts_sql}) AS counts"),
        )
        .selectExpr("*", f"{shares_sql} AS shares")
        .selectExpr("*", f"lag(shares) {window_sql} AS previous_shares")
        .selectExpr(
            SNAPSHOT_COL,
            "n_customers",
            f"counts[{n_bands}] AS n_invalid",
            "mean_probability",
            f"aggregate({psi_terms_sql}, 0D, (total, shift) -> total + shift) AS stability_index",
        )
    )


def compute_churn_by_bucket(
    archive: DataFrame, log: DataFrame, settings: Settings
) -> DataFrame:
    """Compute observed churn per risk bucket for each run whose label horizon has elapsed.

    Scored customers missing from the log count as churned, since they have no later strong event.
    """
    horizon_days = settings.horizon_days
    label_cutoff = compute_log_span(log).before_end(horizon_days)
    scores_df = archive.filter(
        is_probability() & (col(SNAPSHOT_COL) <= as_timestamp(label_cutoff))
    )
    first_run_time, last_run_time = scores_df.agg(
        F.min(SNAPSHOT_COL), F.max(SNAPSHOT_COL)
    ).first()
    # Within a horizon-length period, only the first and last event can affect a label.
    boundary_events_df = (
        strong_events(log, settings)
        .filter(
            in_window(
                EVENT_TIME_COL,
                first_run_time,
                as_timestamp(last_run_time) + days(horizon_days),
            )
        )
        .groupBy(CUSTOMER_COL, period_number(EVENT_TIME_COL, EPOCH, horizon_days))
        .agg(array(F.min(EVENT_TIME_COL), F.max(EVENT_TIME_COL)).alias("ends"))
        .select(CUSTOMER_COL, explode(array_distinct("ends")).alias(EVENT_TIME_COL))
    )
    # Sort by descending time, with runs before events on ties, so a run only sees later events.
    order_by = [
        coalesce(SNAPSHOT_COL, EVENT_TIME_COL).desc(),
        isnotnull(EVENT_TIME_COL),
    ]
    next_strong_time = F.min(EVENT_TIME_COL).over(
        Window.partitionBy(CUSTOMER_COL).orderBy(*order_by)
    )
    return (
        deduplicate_scores(scores_df)
        .unionByName(boundary_events_df, allowMissingColumns=True)
        .withColumn(
            LABEL_COL, churn_label(next_strong_time, SNAPSHOT_COL, horizon_days)
        )
        .filter(isnotnull(PROBABILITY_COL))
        .groupBy(SNAPSHOT_COL, risk_bucket().alias(RISK_BUCKET_COL))
        .agg(*churn_aggs("n_customers"), avg(PROBABILITY_COL).alias("mean_probability"))
    )


def compute_revenue_at_risk(
    archive: DataFrame, log: DataFrame, order_type: str = ORDER_TYPE
) -> DataFrame:
    """Compute total and churn-risk-weighted revenue per risk bucket as of the latest run."""
    run_time = get_latest_run_time(archive)
    revenue_df = (
        filter_events_as_of(log, run_time)
        .filter(col(EVENT_TYPE_COL) == order_type)
        .groupBy(CUSTOMER_COL)
        .agg(F.sum(finite_or_null(order_amount(order_type))).alias("revenue"))
    )
    return (
        get_run_scores(archive.filter(is_probability()), run_time)
        .join(revenue_df, CUSTOMER_COL, "left")
        .groupBy(risk_bucket().alias(RISK_BUCKET_COL))
        .agg(
            count("*").alias("n_customers"),
            count("revenue").alias("n_buyers"),
            expr("zeroifnull(sum(revenue)) AS total_revenue"),
            expr(f"zeroifnull(sum({PROBABILITY_COL} * revenue)) AS revenue_at_risk"),
        )
    )


def current_risk(
    run_scores: DataFrame, existing_risk: DataFrame | None = None
) -> DataFrame:
    """Return each customer's current and previous valid score after merging in a run.

    `existing_risk` is this function's output for other runs, which may be older or newer. Customers
    with no valid score in `run_scores` keep their existing row.
    """
    score_sql = f"struct({SNAPSHOT_COL} AS time, {PROBABILITY_COL} AS value)"
    scores_df = run_scores.filter(is_probability()).selectExpr(
        CUSTOMER_COL, f"array({score_sql}) scores", "1L n_runs"
    )
    if existing_risk is not None:
        previous_score_sql = (
            "struct(previous_time AS time, previous_probability AS value)"
        )
        scores_df = scores_df.union(
            existing_risk.selectExpr(
                CUSTOMER_COL, f"array({score_sql}, {previous_score_sql})", "n_runs"
            )
        )
    scores_desc = sort_array(flatten(collect_list("scores")), asc=False).alias("scores")
    merged_df = scores_df.groupBy(CUSTOMER_COL).agg(
        scores_desc, F.sum("n_runs").alias("n_runs")
    )
    return merged_df.selectExpr(
        CUSTOMER_COL,
        f"scores[0].time AS {SNAPSHOT_COL}",
        f"scores[0].value AS {PROBABILITY_COL}",
        "get(scores, 1).time AS previous_time",
        "get(scores, 1).value AS previous_probability",
        "n_runs",
    ).select(
        CUSTOMER_COL,
        SNAPSHOT_COL,
        PROBABILITY_COL,
        risk_bucket().alias(RISK_BUCKET_COL),
        "previous_time",
        "previous_probability",
        risk_bucket("previous_probability").alias("previous_bucket"),
        "n_runs",
    )
