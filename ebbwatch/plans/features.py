"""Plans that build point-in-time customer features and churn labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import datasets, incremental
from ebbwatch.operators import activity, events, labels
from ebbwatch.plans.shared_sql import (
    DATASET_CTE,
    EVENTS_CTE,
    LABELS_CTE,
    LOG_CTE,
    days_between,
    snapshot,
    snapshots_cte,
    nan_to_null,
)
from ebbwatch.runtime import new_scratch_path
from ebbwatch.settings import EVENT_SETS
from ebbwatch.sources.replay import REPLAY_BATCHES
from ebbwatch.sources.warehouse import Warehouse


def customer_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build, validate and write customer features for the latest snapshot with known labels."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_scratch_path(spark, "features")
    return datasets.build_and_write_features(warehouse.log, output, warehouse.settings)


CUSTOMER_FEATURES_SQL = f"""WITH {EVENTS_CTE}, {snapshot(30)}, {DATASET_CTE}
SELECT * EXCLUDE (snapshot_time, days_back, churn_label) FROM dataset"""


def labelled_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the features, then join them to their labels and write the modelling dataset."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "dataset")
    features_path = f"{output_dir}/features.parquet"
    datasets.build_and_write_features(warehouse.log, features_path, warehouse.settings)
    return datasets.build_and_write_dataset(
        warehouse.log,
        features_path,
        f"{output_dir}/dataset.parquet",
        warehouse.settings,
    )


LABELLED_DATASET_SQL = f"""WITH {EVENTS_CTE}, {snapshot(30)}, {DATASET_CTE}
SELECT * EXCLUDE (snapshot_time, days_back) FROM dataset"""


def pooled_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill features and labels for every training snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return datasets.backfill(
        warehouse.log, output or new_scratch_path(spark, "pooled"), warehouse.settings
    )


POOLED_DATASET_SQL = f"""WITH {EVENTS_CTE}, {snapshots_cte(60)}, {DATASET_CTE}
SELECT * EXCLUDE (days_back) FROM dataset"""


def snapshot_event_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strong events in the latest snapshot's feature and label windows."""
    warehouse = Warehouse(spark, data_dir)
    return events.get_snapshot_events(
        warehouse.log, warehouse.snapshot, warehouse.settings
    )


SNAPSHOT_EVENT_SLICE_SQL = f"""WITH {EVENTS_CTE}, {snapshot(30)}
SELECT external_customerkey, event_time, interaction_type,
       CASE WHEN event_time > snapshot_time THEN 'next_30d'
            WHEN event_time > snapshot_time - INTERVAL 30 DAY THEN 'last_30d'
            WHEN event_time > snapshot_time - INTERVAL 60 DAY THEN 'last_60d'
            ELSE 'last_90d' END AS window_name
FROM strong JOIN snapshots ON event_time > snapshot_time - INTERVAL 90 DAY"""


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since each customer's last event of any type, as of the end of the log."""
    return activity.compute_recency(Warehouse(spark, data_dir).log)


CUSTOMER_RECENCY_SQL = f"""WITH {EVENTS_CTE}
SELECT external_customerkey, max(event_time) AS last_event_time,
       floor({days_between("max(event_time)", "(SELECT last_time FROM span)")})::BIGINT
           AS recency_days
FROM log GROUP BY 1"""


def window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events and active days per customer in the log's last 30, 60 and 90 days."""
    return activity.compute_window_activity(Warehouse(spark, data_dir).log)


WINDOW_ACTIVITY_SQL = f"""WITH {EVENTS_CTE}
SELECT external_customerkey, window_days, count(*) AS n_events,
       count(DISTINCT event_time::DATE) AS active_days
FROM log JOIN (VALUES (30), (60), (90)) windows(window_days)
  ON event_time > (SELECT last_time FROM span) - to_days(window_days)
GROUP BY 1, 2"""


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's events in the log's last 30 days, with one column per known type."""
    warehouse = Warehouse(spark, data_dir)
    return activity.count_events_by_type(warehouse.log, warehouse.event_set("all"))


_TYPE_COUNTS = ", ".join(
    f"count(*) FILTER (interaction_type = '{event_type}') AS cnt_{event_type}_last_30d"
    for event_type in EVENT_SETS["all"]
)

EVENT_TYPE_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT external_customerkey, {_TYPE_COUNTS} FROM log
WHERE event_time > (SELECT last_time FROM span) - INTERVAL 30 DAY
  AND interaction_type IN (SELECT interaction_type FROM event_sets WHERE set_name = 'all')
GROUP BY 1"""


def order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's lifetime order count, revenue and average order value."""
    return activity.compute_order_stats(Warehouse(spark, data_dir).log)


ORDER_VALUE_SQL = f"""WITH {LOG_CTE}
SELECT external_customerkey, count(paid) AS n_orders, coalesce(sum(paid), 0) AS total_revenue,
       sum(paid) / count(paid) AS avg_order_value
FROM (SELECT *, {nan_to_null("amount")} AS paid FROM log WHERE interaction_type = 'order')
GROUP BY 1"""


def upsert_customer_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert each customer's lifetime activity without rereading earlier batches."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "activity")
    return incremental.update_activity(
        warehouse.log, output_dir, warehouse.settings, REPLAY_BATCHES
    )


UPSERT_CUSTOMER_ACTIVITY_SQL = f"""WITH {EVENTS_CTE},
overall AS (
    SELECT external_customerkey, min(event_time) AS first_event_time,
           max(event_time) AS last_event_time, count(*) AS n_events,
           count(*) FILTER (interaction_type = 'order' AND isfinite(amount)) AS n_orders,
           sum(amount) FILTER (interaction_type = 'order' AND isfinite(amount)) AS revenue
    FROM log GROUP BY 1),
active AS (
    SELECT external_customerkey, max(event_time) AS last_strong_time, count(*) AS n_strong
    FROM strong GROUP BY 1)
SELECT external_customerkey, first_event_time, last_event_time, last_strong_time, n_events,
       coalesce(n_strong, 0) AS n_strong_events, n_orders, coalesce(revenue, 0) AS total_revenue
FROM overall LEFT JOIN active USING (external_customerkey)"""


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label known customers as churned if they have no strong event in the log's last 30 days."""
    warehouse = Warehouse(spark, data_dir)
    return labels.build_labels(warehouse.log, warehouse.snapshot, warehouse.settings)


CHURN_LABELS_SQL = f"""WITH {EVENTS_CTE}, {snapshot(30)}, {LABELS_CTE}
SELECT external_customerkey, 1 - churn_label AS active_next_30d, churn_label FROM labels"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer counts and churn rates for the training and test snapshots."""
    warehouse = Warehouse(spark, data_dir)
    return labels.summarize_time_split(
        warehouse.log, warehouse.grid, warehouse.settings
    )


TIME_SPLIT_SQL = f"""WITH {EVENTS_CTE}, {snapshots_cte(30)}, {LABELS_CTE}
SELECT snapshot_time, CASE days_back WHEN 30 THEN 'test' ELSE 'train' END AS split,
       count(*) AS n_customers, count(*) FILTER (churn_label = 1) AS n_churned,
       count(*) FILTER (churn_label = 0) AS n_active, avg(churn_label) AS churn_rate
FROM labels GROUP BY 1, 2"""


def restate_late_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the initial labels, restate them for late-arriving events, and return the changes."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "labels")
    return incremental.restate_labels(warehouse.log, output_dir, warehouse.settings)


RESTATE_LATE_LABELS_SQL = f"""WITH {EVENTS_CTE}, {snapshots_cte(30)}, {LABELS_CTE},
first_known AS (
    SELECT snapshot_time, external_customerkey,
           (NOT bool_or(event_time > snapshot_time AND interaction_type IN (
               SELECT interaction_type FROM strong)))::INT AS first_label
    FROM snapshots JOIN log ON greatest(event_time, loaded_at) <= snapshot_time + INTERVAL 30 DAY
    GROUP BY 1, 2 HAVING min(event_time) <= snapshot_time)
SELECT snapshot_time, external_customerkey, first_label, churn_label
FROM labels LEFT JOIN first_known USING (snapshot_time, external_customerkey)
WHERE first_label IS DISTINCT FROM churn_label"""
