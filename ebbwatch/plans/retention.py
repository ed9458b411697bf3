"""Plans that measure customer retention over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import retention
from ebbwatch.plans.shared_sql import EVENTS_CTE, days_between
from ebbwatch.sources.warehouse import Warehouse


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first event month."""
    warehouse = Warehouse(spark, data_dir)
    return retention.compute_cohort_retention(warehouse.log, warehouse.settings)


COHORT_RETENTION_SQL = f"""WITH {EVENTS_CTE},
members AS (
    SELECT external_customerkey, date_trunc('month', min(event_time))::DATE AS cohort_month
    FROM log GROUP BY 1),
months AS (
    SELECT members.*, unnest(range(date_diff('month', cohort_month, last_time) + 1)) AS months_since
    FROM members, span),
active AS (
    SELECT DISTINCT external_customerkey, true AS is_active,
           date_diff('month', cohort_month, event_time) AS months_since
    FROM members JOIN strong USING (external_customerkey))
SELECT cohort_month, months_since::INT AS months_since, count(*) AS cohort_size,
       count(is_active) AS n_active, n_active / cohort_size AS retention_rate
FROM months LEFT JOIN active USING (external_customerkey, months_since) GROUP BY 1, 2"""


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier return curve by days of inactivity, for choosing a churn horizon."""
    warehouse = Warehouse(spark, data_dir)
    return retention.compute_return_curve(warehouse.log, warehouse.settings)


RETURN_CURVE_SQL = f"""WITH {EVENTS_CTE},
silences AS (
    SELECT event_time, last_time,
           lead(event_time) OVER (PARTITION BY external_customerkey ORDER BY event_time) AS back
    FROM strong, span QUALIFY back::DATE IS DISTINCT FROM event_time::DATE),
lengths AS (
    SELECT floor({days_between("event_time", "coalesce(back, last_time)")})::BIGINT AS silent_days,
           count(back) AS n_returned, count(*) - count(back) AS n_still_open
    FROM silences GROUP BY 1),
exposure AS (
    SELECT *, (SELECT sum(n_returned + n_still_open)::BIGINT FROM lengths longer
               WHERE longer.silent_days >= lengths.silent_days) AS n_this_long
    FROM lengths)
SELECT *, 1 - product(1 - n_returned / n_this_long) OVER (ORDER BY silent_days) AS returned_share
FROM exposure"""
