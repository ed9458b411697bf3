"""Plans for churn breakdowns and sensitivity analysis of the churn definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import churn_analysis
from ebbwatch.plans.shared_sql import (
    DATASET_CTE,
    EVENTS_CTE,
    LABELS_CTE,
    snapshot,
    snapshots_cte,
    stripped,
)
from ebbwatch.sources.warehouse import Warehouse


def compare_event_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer coverage and churn labels across candidate sets of strong events."""
    warehouse = Warehouse(spark, data_dir)
    return churn_analysis.compare_event_sets(
        warehouse.log, warehouse.snapshot, warehouse.event_sets, warehouse.settings
    )


COMPARE_EVENT_SETS_SQL = f"""WITH {EVENTS_CTE}, {snapshot(30)}, {LABELS_CTE},
extents AS (
    SELECT set_name, external_customerkey, min(event_time) AS earliest, max(event_time) AS latest
    FROM log JOIN event_sets USING (interaction_type) GROUP BY ALL),
judged AS (
    SELECT *, coalesce(latest <= snapshot_time, true) AS churned
    FROM (SELECT DISTINCT set_name FROM event_sets) LEFT JOIN labels ON true
    LEFT JOIN extents USING (set_name, external_customerkey))
SELECT set_name, count(churn_label) AS n_customers,
       count(*) FILTER (earliest <= snapshot_time) AS n_with_history,
       count(churn_label) FILTER (churned) AS n_churned,
       n_churned / nullif(n_customers, 0) AS churn_rate,
       count(*) FILTER (churned::INT <> churn_label) AS n_relabelled
FROM judged GROUP BY 1"""


def churn_horizon_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and subsequent reactivations for horizons from 7 to 90 days."""
    warehouse = Warehouse(spark, data_dir)
    return churn_analysis.compute_horizon_sensitivity(warehouse.log, warehouse.settings)


CHURN_HORIZON_SENSITIVITY_SQL = f"""WITH {EVENTS_CTE}, {snapshot(90)}, {LABELS_CTE},
customers AS (
    SELECT *, (SELECT min(event_time) FROM strong s WHERE event_time > snapshot_time
               AND s.external_customerkey = k.external_customerkey) AS returned_at
    FROM known k)
SELECT horizon_days, count(snapshot_time) AS n_customers,
       n_customers - count(*) FILTER (returned_at <= snapshot_time + to_days(horizon_days))
           AS n_churned,
       count(*) FILTER (returned_at > snapshot_time + to_days(horizon_days)) AS n_returned,
       n_churned / nullif(n_customers, 0) AS churn_rate
FROM (VALUES (7), (14), (30), (60), (90)) horizons(horizon_days) LEFT JOIN customers ON true
GROUP BY 1"""


def churn_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, lost, won-back and still-inactive customers per month."""
    warehouse = Warehouse(spark, data_dir)
    return churn_analysis.count_churn_transitions(
        warehouse.log, warehouse.grid, warehouse.settings
    )


CHURN_TRANSITIONS_SQL = f"""WITH {EVENTS_CTE}, {snapshots_cte(30)}, {LABELS_CTE}
SELECT later.snapshot_time,
       CASE 2 * earlier.churn_label + later.churn_label
            WHEN 0 THEN 'retained' WHEN 1 THEN 'lost' WHEN 2 THEN 'won_back'
            WHEN 3 THEN 'still_quiet' ELSE 'new' END AS transition,
       count(*) AS n_customers
FROM labels later LEFT JOIN labels earlier
  ON earlier.external_customerkey = later.external_customerkey
 AND earlier.days_back = later.days_back + 30
WHERE later.days_back < (SELECT max(days_back) FROM snapshots) GROUP BY 1, 2"""


def churn_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by days since the last strong event, to validate the inactivity thresholds."""
    warehouse = Warehouse(spark, data_dir)
    return churn_analysis.compute_churn_by_recency(
        warehouse.log, warehouse.grid, warehouse.settings
    )


CHURN_BY_RECENCY_SQL = f"""WITH {EVENTS_CTE}, {snapshots_cte(30)}, {DATASET_CTE}
SELECT CASE WHEN recency IS NULL THEN 999 ELSE least(recency, 365) END AS recency_days,
       count(*) AS n_rows, sum(churn_label)::BIGINT AS n_churned, avg(churn_label) AS churn_rate
FROM totals GROUP BY 1"""


def churn_by_shop_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn among the recently active customers of each shop and channel."""
    warehouse = Warehouse(spark, data_dir)
    return churn_analysis.compute_churn_by_segment(
        warehouse.log, warehouse.snapshot, warehouse.settings
    )


CHURN_BY_SHOP_AND_CHANNEL_SQL = f"""WITH {EVENTS_CTE}, {snapshot(30)}, {LABELS_CTE},
recent AS (
    SELECT * FROM log JOIN labels USING (external_customerkey)
    WHERE event_time > snapshot_time - INTERVAL 90 DAY AND event_time <= snapshot_time),
members(dimension, segment, customer, churn_label) AS (
    SELECT 'shop', {stripped("shop")}, external_customerkey, churn_label FROM recent UNION
    SELECT 'channel', {stripped("channel")}, external_customerkey, churn_label FROM recent)
SELECT dimension, segment, count(*) AS n_customers, sum(churn_label)::BIGINT AS n_churned,
       avg(churn_label) AS churn_rate
FROM members GROUP BY 1, 2"""


def event_type_churn_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn rates with and without each event type in the month before the snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return churn_analysis.compute_churn_by_event_type(
        warehouse.log, warehouse.grid, warehouse.settings
    )


EVENT_TYPE_CHURN_SIGNAL_SQL = f"""WITH {EVENTS_CTE}, {snapshots_cte(30)}, {LABELS_CTE},
shown AS (
    SELECT DISTINCT interaction_type, labels.* FROM labels JOIN log USING (external_customerkey)
    WHERE event_time > snapshot_time - INTERVAL 30 DAY AND event_time <= snapshot_time)
SELECT interaction_type, count(*) AS n_with, (SELECT count(*) FROM labels) - count(*) AS n_without,
       avg(churn_label) AS churn_rate_with,
       ((SELECT sum(churn_label) FROM labels) - sum(churn_label))
           / nullif((SELECT count(*) FROM labels) - count(*), 0) AS churn_rate_without
FROM shown GROUP BY 1"""
