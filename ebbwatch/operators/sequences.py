"""Per-customer event sequence analysis: gaps between events and time to the next order.

Hot keys such as a shared guest checkout can account for much of the log, so these operators use
`OrderedGroups` instead of a window partitioned by customer to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    nullifzero,
    percentile,
    zeroifnull,
)

from ebbwatch.functions.times import days, elapsed_days, whole_days
from ebbwatch.operators.events import strong_events
from ebbwatch.operators.ordering import (
    OrderedGroups,
    describe_by_group,
    compute_exact_quantile,
    expand_duplicates,
    running_max,
    running_min,
    running_sum,
)
from ebbwatch.runtime import kept_on_disk
from ebbwatch.schema import CUSTOMER_COL, EVENT_TIME_COL, EVENT_TYPE_COL
from ebbwatch.settings import ORDER_TYPE, Settings

GAP_COL = "gap_days"
GAP_QUANTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}
FOLLOW_DAYS = 7


def _with_gaps(
    events: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    duration_fn: Callable[[str, str], Column],
) -> DataFrame:
    """Add the time since the previous event in each group, as measured by `duration_fn`."""
    groups = OrderedGroups(events, by, order_by)
    running_aggs = {
        "copies": running_sum(lit(1)),
        "time": running_max(col(EVENT_TIME_COL)),
    }
    gaps_df = groups.running(running_aggs, merge_ties=groups.has_large_ties).select(
        *by,
        *order_by,
        duration_fn("time_before", EVENT_TIME_COL).alias(GAP_COL),
        "copies",
    )
    if groups.has_large_ties:
        gaps_df = gaps_df.unionByName(
            expand_duplicates(gaps_df.withColumn(GAP_COL, lit(0)), "copies")
        )
    return gaps_df.drop("copies")


def compute_strong_event_gaps(log: DataFrame, settings: Settings) -> DataFrame:
    """Compute the whole days between each strong event and the customer's previous one, if any."""
    return _with_gaps(
        strong_events(log, settings),
        [CUSTOMER_COL],
        [EVENT_TIME_COL, EVENT_TYPE_COL],
        whole_days,
    )


def compute_event_type_gaps(log: DataFrame) -> DataFrame:
    """Compute the fractional days since the customer's previous event of the same type."""
    return _with_gaps(
        log, [CUSTOMER_COL, EVENT_TYPE_COL], [EVENT_TIME_COL], elapsed_days
    )


def gap_distribution(log: DataFrame, settings: Settings) -> DataFrame:
    """Compute the count, mean and exact quantiles of whole-day gaps between strong events."""
    # Gaps are whole days, so the histogram has at most one row per day that the log spans.
    histogram_df = (
        compute_strong_event_gaps(log, settings)
        .groupBy(GAP_COL)
        .agg(count(GAP_COL).alias("n"))
    )
    return histogram_df.agg(
        zeroifnull(F.sum("n")).alias("n_gaps"),
        expr(f"try_divide(sum(double({GAP_COL}) * n), sum(n))").alias("mean_gap_days"),
        *(
            percentile(GAP_COL, q, col("n")).alias(name)
            for name, q in GAP_QUANTILES.items()
        ),
    )


def customer_gap_profile(log: DataFrame, settings: Settings) -> DataFrame:
    """Summarize the distribution of per-customer mean gaps between strong events."""
    mean_gaps_df = (
        compute_strong_event_gaps(log, settings)
        .groupBy(CUSTOMER_COL)
        .agg(avg(GAP_COL).alias("mean_gap"))
    )
    return describe_by_group(mean_gaps_df, [], "mean_gap", GAP_QUANTILES).selectExpr(
        "count AS n_customers",
        "mean AS mean_gap",
        "std AS std_gap",
        "min AS min_gap",
        *GAP_QUANTILES,
        "max AS max_gap",
    )


def compute_median_gap_by_type(log: DataFrame) -> DataFrame:
    """Compute the exact median of `compute_event_type_gaps` for each type a customer repeated."""
    # Persist the gaps: the quantile takes two passes, and each would otherwise shuffle and sort
    # the whole log.
    with kept_on_disk(
        compute_event_type_gaps(log).select(EVENT_TYPE_COL, GAP_COL).dropna()
    ) as gaps_df:
        return compute_exact_quantile(gaps_df, [EVENT_TYPE_COL], GAP_COL, 0.5).toDF(
            EVENT_TYPE_COL, "median_gap_days"
        )


def join_next_order(log: DataFrame, order_type: str = ORDER_TYPE) -> DataFrame:
    """Forward as-of join each non-order event to the customer's first order at or after it."""
    events_df = log.withColumn("is_order", col(EVENT_TYPE_COL) == order_type)
    # In the descending sort, orders precede other events with the same timestamp.
    groups = OrderedGroups(
        events_df, [CUSTOMER_COL], [EVENT_TIME_COL, "is_order", EVENT_TYPE_COL]
    )
    running_aggs = {
        "copies": running_sum(lit(1)),
        "order": running_min(expr(f"IF(is_order, {EVENT_TIME_COL}, NULL)")),
    }
    matched_df = (
        groups.running(running_aggs, descending=True, merge_ties=groups.has_large_ties)
        .filter("NOT is_order")
        .selectExpr(
            CUSTOMER_COL,
            EVENT_TYPE_COL,
            EVENT_TIME_COL,
            "order_before AS order_time",
            "copies",
        )
    )
    if groups.has_large_ties:
        matched_df = matched_df.unionByName(expand_duplicates(matched_df, "copies"))
    return matched_df.drop("copies").withColumn(
        "days_to_next_order", elapsed_days(EVENT_TIME_COL, "order_time")
    )


def compute_order_follow_rate(
    log: DataFrame,
    order_type: str = ORDER_TYPE,
    within_days: int = FOLLOW_DAYS,
    top_k: int = 30,
) -> DataFrame:
    """Return the `top_k` event types by the share of events followed by an order in `within_days`.

    The rate is null for types never followed by an order within that window. The result is empty
    if the log has no orders.
    """
    rate_col = f"pct_events_followed_by_order_within_{within_days}d"
    is_followed_by_order = col("order_time") <= col(EVENT_TIME_COL) + days(within_days)
    has_orders = not log.filter(col(EVENT_TYPE_COL) == order_type).isEmpty()
    return (
        join_next_order(log, order_type)
        .groupBy(EVENT_TYPE_COL)
        .agg(
            count("*").alias("n_events"),
            (nullifzero(count_if(is_followed_by_order)) / count("*")).alias(rate_col),
        )
        .orderBy(desc_nulls_last(rate_col), EVENT_TYPE_COL)
        .limit(top_k if has_orders else 0)
    )
