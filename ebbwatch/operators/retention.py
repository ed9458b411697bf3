"""Cohort retention and the probability that a customer returns after inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_if,
    expr,
    posexplode,
    product,
    sequence,
    trunc,
)

from ebbwatch.functions.times import date_of, whole_days
from ebbwatch.operators.events import is_event_type, strong_events
from ebbwatch.operators.snapshots import compute_log_span
from ebbwatch.schema import CUSTOMER_COL, EVENT_TIME_COL
from ebbwatch.settings import Settings


def compute_cohort_retention(log_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute monthly retention for cohorts of customers first seen in the same calendar month.

    Each cohort has a row for every month from its first to the end of the log, even with no activity.
    """
    last_month = trunc(date_of(compute_log_span(log_df).last), "month")
    months = sequence("cohort_month", last_month, expr("INTERVAL 1 MONTH"))
    return (
        log_df.groupBy(
            CUSTOMER_COL, trunc(date_of(EVENT_TIME_COL), "month").alias("month")
        )
        .agg(bool_or(is_event_type(settings.strong_types)).alias("is_active"))
        .selectExpr(
            "*", f"min(month) OVER (PARTITION BY {CUSTOMER_COL}) AS cohort_month"
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("n_seen"), count_if("is_active").alias("n_active"))
        .groupBy("cohort_month")
        .agg(
            # Every customer appears in the cohort's first month, so the maximum is the cohort size.
            F.max("n_seen").alias("cohort_size"),
            expr(
                "map_from_entries(collect_list(struct(month, n_active))) AS active_by_month"
            ),
        )
        .select("*", posexplode(months).alias("months_since", "month"))
        .withColumn("n_active", expr("zeroifnull(active_by_month[month])"))
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "n_active",
            "n_active / cohort_size AS retention_rate",
        )
    )


def compute_return_curve(log_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the Kaplan-Meier probability of returning within a given number of inactive days.

    An inactivity gap runs from the last strong event on one active date to the first on the next,
    in whole days. Gaps still open at the end of the log are right-censored. Simple gap statistics
    exclude them, which makes it appear that every customer returns.
    """
    log_end = compute_log_span(log_df).last
    gaps_df = (
        strong_events(log_df, settings)
        .groupBy(CUSTOMER_COL, date_of(EVENT_TIME_COL).alias("date"))
        .agg(F.min(EVENT_TIME_COL).alias("first"), F.max(EVENT_TIME_COL).alias("last"))
        .selectExpr(
            "last",
            f"lead(first) OVER (PARTITION BY {CUSTOMER_COL} ORDER BY date) AS back",
        )
    )
    gap_days = coalesce(whole_days("last", "back"), whole_days("last", log_end))
    # The unpartitioned windows are safe: their input has at most one row per day of the log's span.
    return (
        gaps_df.groupBy(gap_days.alias("silent_days"))
        .agg(
            count("back").alias("n_returned"),
            expr("count_if(back IS NULL) AS n_still_open"),
        )
        .selectExpr(
            "*",
            "sum(n_returned + n_still_open) OVER (ORDER BY silent_days DESC) AS n_this_long",
        )
        .withColumn("stays_silent", expr("1 - n_returned / n_this_long"))
        .withColumn(
            "returned_share",
            1 - product("stays_silent").over(Window.orderBy("silent_days")),
        )
        .drop("stays_silent")
    )
