"""Exact event log profiling, for selecting strong event types and checking data quality."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    trunc,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from ebbwatch.functions.numeric import ceil_div
from ebbwatch.functions.sql import identifier
from ebbwatch.functions.times import date_of, whole_days
from ebbwatch.operators.events import is_event_type, strong_events
from ebbwatch.operators.ordering import top_k_per_group
from ebbwatch.operators.sequences import compute_median_gap_by_type
from ebbwatch.schema import CUSTOMER_COL, LOADED_AT_COL, EVENT_TIME_COL, EVENT_TYPE_COL
from ebbwatch.settings import Settings


def log_overview(log_df: DataFrame) -> DataFrame:
    """Return one row with the event count, distinct customer and type counts, and time range."""
    return log_df.agg(
        count("*").alias("n_rows"),
        count_distinct(CUSTOMER_COL).alias("n_customers"),
        count_distinct(EVENT_TYPE_COL).alias("n_types"),
        F.min(EVENT_TIME_COL).alias("first_event_time"),
        F.max(EVENT_TIME_COL).alias("last_event_time"),
    )


def _is_missing_sql(field: StructField) -> str:
    name = identifier(field.name)
    can_be_nan = isinstance(field.dataType, DoubleType | FloatType)
    return f"({name} IS NULL OR isnan({name}))" if can_be_nan else f"({name} IS NULL)"


def missing_counts_agg(df: DataFrame) -> Column:
    """Build an aggregate that maps each column name to its count of null and NaN values."""
    counts_sql = ", ".join(f"count_if{_is_missing_sql(field)}" for field in df.schema)
    return map_from_arrays(lit(df.columns), expr(f"array({counts_sql})"))


def profile_missing_values(df: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank columns by descending null and NaN count, optionally keeping only the first `top_n`."""
    missing_counts_df = (
        df.agg(count("*").alias("n_rows"), missing_counts_agg(df).alias("counts"))
        .select("n_rows", explode("counts").alias("name", "n_missing"))
        .selectExpr(
            "name AS column_name",
            "n_missing",
            "try_divide(n_missing, n_rows) AS missing_share",
        )
    )
    order = [desc("n_missing"), asc("column_name")]
    return top_k_per_group(
        missing_counts_df, [], order, top_n or len(df.columns), "missing_rank"
    )


def profile_key_uniqueness(df: DataFrame, key_col: str = CUSTOMER_COL) -> DataFrame:
    """Return one row with the counts of rows, distinct keys and rows with missing values."""
    has_missing_sql = " OR ".join(map(_is_missing_sql, df.schema))
    return df.agg(
        count("*").alias("n_rows"),
        count_distinct(key_col).alias("n_keys"),
        expr(f"count_if({has_missing_sql})").alias("n_incomplete"),
    )


def get_top_event_types(log_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the `top_n` most frequent event types, breaking ties by name."""
    counts_df = log_df.groupBy(EVENT_TYPE_COL).agg(count("*").alias("n_events"))
    return top_k_per_group(
        counts_df, [], [desc("n_events"), asc(EVENT_TYPE_COL)], top_n, "type_rank"
    )


def count_duplicate_interactions(log_df: DataFrame) -> DataFrame:
    """Count duplicate rows per event type, comparing all columns except the load timestamp."""
    dedup_cols = [identifier(name) for name in log_df.columns if name != LOADED_AT_COL]
    return (
        log_df.groupBy(*dedup_cols)
        .agg(count("*").alias("_copies"))
        .groupBy(EVENT_TYPE_COL)
        .agg(
            F.sum("_copies").alias("n_rows"),
            count("*").alias("n_distinct"),
            expr("(sum(_copies) - count(*)) / sum(_copies)").alias("surplus_share"),
            expr(
                f"count(DISTINCT IF(_copies > 1, {CUSTOMER_COL}, NULL)) AS n_customers_affected"
            ),
        )
    )


def profile_load_delays(log_df: DataFrame, settings: Settings) -> DataFrame:
    """Count strong events by load delay in whole days, with the cumulative share loaded.

    A label is final only once all events in its horizon have loaded, so this shows how long to wait.
    """
    counts_df = (
        strong_events(log_df, settings)
        .groupBy(whole_days(EVENT_TIME_COL, LOADED_AT_COL).alias("delay_days"))
        .agg(count("*").alias("n_events"))
    )
    loaded_share_sql = "sum(n_events) OVER (ORDER BY delay_days) / sum(n_events) OVER () AS loaded_share"
    return counts_df.selectExpr("*", loaded_share_sql)


def strong_event_coverage(log_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row with the percentages of customers with and without any strong event."""
    pct_without_sql = "try_divide(100D * n_without_strong, total_customers)"
    return (
        log_df.groupBy(CUSTOMER_COL)
        .agg(bool_or(is_event_type(settings.strong_types)).alias("has_strong"))
        .selectExpr(
            "count(*) AS total_customers",
            "count_if(NOT has_strong) AS n_without_strong",
        )
        .selectExpr(
            "*",
            f"100 - {pct_without_sql} AS pct_with_strong",
            f"{pct_without_sql} AS pct_without_strong",
        )
    )


def profile_event_type_usage(log_df: DataFrame, top_percent: int = 10) -> DataFrame:
    """Profile each event type's volume, customer count, event diversity and concentration.

    `avg_customer_event_diversity` is the customer's distinct event type count, averaged over the
    type's events. `avg_active_months` is averaged over its customers. The last column is the share
    of its events generated by its most active `top_percent` percent of customers.
    """
    customer_usage_df = (
        log_df.groupBy(
            CUSTOMER_COL, EVENT_TYPE_COL, trunc(date_of(EVENT_TIME_COL), "month")
        )
        .agg(count("*").alias("n"))
        .repartition(CUSTOMER_COL)
        .groupBy(CUSTOMER_COL, EVENT_TYPE_COL)
        .agg(F.sum("n").alias("events_each"), count("*").alias("months"))
        .withColumn("diversity", count("*").over(Window.partitionBy(CUSTOMER_COL)))
    )
    # n events yield at most sqrt(2n) distinct per-customer counts, so each histogram stays small.
    histogram_df = customer_usage_df.groupBy(EVENT_TYPE_COL, "events_each").agg(
        count("*").alias("customers"),
        F.sum("events_each").alias("events"),
        F.sum("months").alias("months"),
        F.sum("diversity").alias("diversity"),
    )
    return (
        histogram_df.withColumn(
            "busiest", _top_share_customer_count(Fraction(top_percent, 100))
        )
        .groupBy(EVENT_TYPE_COL)
        .agg(
            F.sum("events").alias("total_events"),
            F.sum("customers").alias("unique_customers"),
            expr("sum(events) / sum(customers) AS avg_events_per_customer"),
            expr(
                "sum(events_each * diversity) / sum(events) AS avg_customer_event_diversity"
            ),
            expr("sum(months) / sum(customers) AS avg_active_months"),
            expr("sum(events_each * busiest) / sum(events)").alias(
                f"top_{top_percent}pct_customer_event_share"
            ),
        )
    )


def _top_share_customer_count(share: Fraction) -> Column:
    """Count a histogram row's customers that rank in their event type's top `share` by volume."""
    volume_window = Window.partitionBy(EVENT_TYPE_COL).orderBy(desc("events_each"))
    unbounded_window = volume_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_top = ceil_div(
        F.sum("customers").over(unbounded_window) * share.numerator, share.denominator
    )
    n_preceding = F.sum("customers").over(volume_window) - col("customers")
    return least("customers", greatest(n_top - n_preceding, lit(0)))


def summarize_event_types(log_df: DataFrame, top_n: int = 30) -> DataFrame:
    """Return `profile_event_type_usage` and the median gap for the `top_n` types by volume."""
    usage_df = profile_event_type_usage(log_df)
    volume_cols = usage_df.columns[:4]
    behaviour_cols = usage_df.columns[4:]
    return (
        usage_df.orderBy(desc("total_events"), EVENT_TYPE_COL)
        .limit(top_n)
        .join(compute_median_gap_by_type(log_df), EVENT_TYPE_COL, "left")
        .select(*volume_cols, "median_gap_days", *behaviour_cols)
    )
