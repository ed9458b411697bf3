"""Plans that profile the event log: volume, inter-event gaps, event types and order conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import profiling, sequences
from ebbwatch.plans.shared_sql import (
    EVENTS_CTE,
    LOG_CTE,
    NEXT_ORDERS_CTE,
    TYPE_GAPS_CTE,
    TYPE_USAGE_CTE,
    days_between,
    nan_to_null,
)
from ebbwatch.schema import LOADED_AT_COL, LOG_COLUMNS
from ebbwatch.sources.warehouse import Warehouse


def log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log's row, customer and event type counts and its time range."""
    return profiling.log_overview(Warehouse(spark, data_dir).log)


LOG_OVERVIEW_SQL = f"""WITH {LOG_CTE}
SELECT count(*) AS n_rows, count(DISTINCT external_customerkey) AS n_customers,
       count(DISTINCT interaction_type) AS n_types,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM log"""


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the unfiltered interactions table."""
    return profiling.profile_missing_values(
        Warehouse(spark, data_dir).table("interactions")
    )


_MISSING_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing,
               n_missing / nullif(count(*), 0) AS missing_share FROM stored"""
    for name in (*LOG_COLUMNS, LOADED_AT_COL)
)

MISSINGNESS_SQL = f"""
WITH stored AS (SELECT * REPLACE ({nan_to_null("amount")} AS amount) FROM interactions)
SELECT *, (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS missing_rank
FROM ({_MISSING_PER_COLUMN})"""


def top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent event types."""
    return profiling.get_top_event_types(Warehouse(spark, data_dir).log)


TOP_EVENT_TYPES_SQL = f"""WITH {LOG_CTE}
SELECT interaction_type, count(*) AS n_events,
       (row_number() OVER (ORDER BY count(*) DESC, interaction_type))::INT AS type_rank
FROM log GROUP BY 1 QUALIFY type_rank <= 15"""


def repeated_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate rate and number of affected customers per event type."""
    return profiling.count_duplicate_interactions(Warehouse(spark, data_dir).log)


REPEATED_INTERACTIONS_SQL = f"""WITH {LOG_CTE}
SELECT interaction_type, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct,
       (n_rows - n_distinct) / n_rows AS surplus_share,
       count(DISTINCT external_customerkey) FILTER (n > 1) AS n_customers_affected
FROM (SELECT * EXCLUDE (loaded_at), count(*) AS n FROM log GROUP BY ALL) GROUP BY 1"""


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile strong event ingestion lag, for deciding when a snapshot's labels are reliable."""
    warehouse = Warehouse(spark, data_dir)
    return profiling.profile_load_delays(warehouse.log, warehouse.settings)


LOAD_DELAYS_SQL = f"""WITH {EVENTS_CTE}
SELECT DISTINCT delay_days, count(*) OVER (PARTITION BY delay_days) AS n_events,
       cume_dist() OVER (ORDER BY delay_days) AS loaded_share
FROM (SELECT floor({days_between("event_time", "loaded_at")})::BIGINT AS delay_days FROM strong)"""


def strong_event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of customers with at least one strong event."""
    warehouse = Warehouse(spark, data_dir)
    return profiling.strong_event_coverage(warehouse.log, warehouse.settings)


STRONG_EVENT_COVERAGE_SQL = f"""WITH {EVENTS_CTE},
counts AS (
    SELECT count(DISTINCT external_customerkey) AS total_customers,
           total_customers - (SELECT count(DISTINCT external_customerkey) FROM strong)
               AS n_without_strong
    FROM log)
SELECT *, 100 - 100 * n_without_strong / nullif(total_customers, 0) AS pct_with_strong,
       100 * n_without_strong / nullif(total_customers, 0) AS pct_without_strong
FROM counts"""

_STRONG_GAPS = f"""{EVENTS_CTE},
gaps AS (
    SELECT external_customerkey, event_time, interaction_type,
           floor({days_between("lag(event_time) OVER customer", "event_time")})::BIGINT AS gap_days
    FROM strong
    WINDOW customer AS (PARTITION BY external_customerkey ORDER BY event_time, interaction_type))"""

_QUANTILES = ", ".join(
    f"quantile_cont(gap_days::DOUBLE, {q}) AS {name}"
    for name, q in sequences.GAP_QUANTILES.items()
)


def strong_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strong event with the whole days since the customer's previous one."""
    warehouse = Warehouse(spark, data_dir)
    return sequences.compute_strong_event_gaps(warehouse.log, warehouse.settings)


STRONG_EVENT_GAPS_SQL = f"WITH {_STRONG_GAPS} SELECT * FROM gaps"


def gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and quantiles of gaps between strong events, for choosing window lengths."""
    warehouse = Warehouse(spark, data_dir)
    return sequences.gap_distribution(warehouse.log, warehouse.settings)


GAP_DISTRIBUTION_SQL = f"""WITH {_STRONG_GAPS}
SELECT count(gap_days) AS n_gaps, avg(gap_days) AS mean_gap_days, {_QUANTILES} FROM gaps"""


def customer_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of per-customer mean gaps between strong events."""
    warehouse = Warehouse(spark, data_dir)
    return sequences.customer_gap_profile(warehouse.log, warehouse.settings)


CUSTOMER_GAP_PROFILE_SQL = f"""WITH {_STRONG_GAPS}
SELECT count(gap_days) AS n_customers, avg(gap_days) AS mean_gap, stddev_samp(gap_days) AS std_gap,
       min(gap_days) AS min_gap, {_QUANTILES}, max(gap_days) AS max_gap
FROM (SELECT avg(gap_days) AS gap_days FROM gaps GROUP BY external_customerkey)"""


def event_type_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the days since the customer's previous event of the same type."""
    return sequences.compute_event_type_gaps(Warehouse(spark, data_dir).log)


EVENT_TYPE_GAPS_SQL = f"WITH {TYPE_GAPS_CTE} SELECT * FROM gaps"


def explore_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile volume, reach, cadence and concentration of the top 30 types to select strong ones."""
    return profiling.summarize_event_types(Warehouse(spark, data_dir).log)


EXPLORE_EVENT_TYPES_SQL = f"""WITH {TYPE_GAPS_CTE}, {TYPE_USAGE_CTE},
medians AS (SELECT interaction_type, median(gap_days) AS median_gap_days FROM gaps GROUP BY 1)
SELECT interaction_type, total_events, unique_customers, avg_events_per_customer, median_gap_days,
       avg_customer_event_diversity, avg_active_months, top_10pct_customer_event_share
FROM type_usage JOIN medians USING (interaction_type)
ORDER BY total_events DESC, interaction_type LIMIT 30"""


def next_order_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's next order time to each non-order event using an as-of join."""
    return sequences.join_next_order(Warehouse(spark, data_dir).log)


NEXT_ORDER_ASOF_SQL = f"WITH {NEXT_ORDERS_CTE} SELECT * FROM matched"


def order_follow_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 event types by share of events followed by an order within 7 days."""
    return sequences.compute_order_follow_rate(Warehouse(spark, data_dir).log)


ORDER_FOLLOW_RATE_SQL = f"""WITH {NEXT_ORDERS_CTE}
SELECT interaction_type, count(*) AS n_events,
       nullif(count(*) FILTER (days_to_next_order <= 7), 0) / count(*)
           AS pct_events_followed_by_order_within_7d
FROM matched WHERE EXISTS (SELECT 1 FROM log WHERE interaction_type = 'order')
GROUP BY 1 ORDER BY 3 DESC NULLS LAST, 1 LIMIT 30"""
