"""Plans over archived scoring runs: risk lists, risk buckets, data quality checks and outcomes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbwatch.functions.times import as_timestamp
from ebbwatch.jobs import incremental, scoring
from ebbwatch.operators import risk, score_runs
from ebbwatch.plans.shared_sql import EVENTS_CTE, IS_LATEST_RUN, LOG_CTE, SCORE_RUNS_CTE
from ebbwatch.runtime import new_scratch_path
from ebbwatch.schema import SNAPSHOT_COL
from ebbwatch.sources.replay import as_csv_export
from ebbwatch.sources.warehouse import Warehouse


def _read_score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("saved_scores")


def export_risk_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest run as four ranked CSV lists and return their union with `list_name`."""
    archive_df = _read_score_archive(spark, data_dir)
    latest_run_df = archive_df.filter(
        col(SNAPSHOT_COL) == as_timestamp(score_runs.get_latest_run_time(archive_df))
    )
    with as_csv_export(latest_run_df) as scores_path:
        risk_lists = scoring.export_risk_lists(
            spark, scores_path, output or new_scratch_path(spark, "lists")
        )
    tagged_dfs = (
        df.select(lit(name).alias("list_name"), "*") for name, df in risk_lists.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


EXPORT_RISK_LISTS_SQL = f"""WITH {SCORE_RUNS_CTE},
listed AS (
    SELECT *, unnest(['with_buckets', 'top5000', risk_bucket]) AS list_name
    FROM runs WHERE {IS_LATEST_RUN})
SELECT list_name, external_customerkey,
       row_number() OVER (PARTITION BY list_name
           ORDER BY churn_probability DESC NULLS LAST, external_customerkey) AS list_rank,
       churn_probability, risk_bucket
FROM listed WHERE list_name NOT IN ('low', 'medium')
QUALIFY list_name <> 'top5000' OR list_rank <= 5000"""


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 highest-risk customers in each run."""
    scores = score_runs.deduplicate_scores(_read_score_archive(spark, data_dir))
    return risk.get_top_risk_customers(scores, by=[SNAPSHOT_COL])


TOP_RISK_CUSTOMERS_SQL = f"""WITH {SCORE_RUNS_CTE}
SELECT snapshot_time, external_customerkey,
       (row_number() OVER (PARTITION BY snapshot_time
            ORDER BY churn_probability DESC, external_customerkey))::INT AS risk_rank,
       churn_probability
FROM valid QUALIFY risk_rank <= 5000"""


def risk_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per risk bucket in each run."""
    return risk.count_customers_by_bucket(
        score_runs.deduplicate_scores(_read_score_archive(spark, data_dir)),
        by=[SNAPSHOT_COL],
    )


RISK_BUCKET_COUNTS_SQL = f"""WITH {SCORE_RUNS_CTE}
SELECT snapshot_time, name AS risk_bucket,
       count(*) FILTER (own IS NOT DISTINCT FROM name) AS n_customers,
       n_customers / count(*) AS customer_share
FROM (SELECT snapshot_time, risk_bucket AS own,
             unnest(['low', 'medium', 'high', 'critical', NULL]) AS name FROM runs)
GROUP BY 1, 2 HAVING name IS NOT NULL OR n_customers > 0"""


def risk_bucket_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between risk buckets across consecutive runs."""
    return score_runs.compute_bucket_migration(_read_score_archive(spark, data_dir))


RISK_BUCKET_MIGRATION_SQL = f"""WITH {SCORE_RUNS_CTE},
steps AS (
    SELECT lag(snapshot_time) OVER (ORDER BY snapshot_time) AS previous_snapshot, snapshot_time
    FROM (SELECT DISTINCT snapshot_time FROM runs) QUALIFY previous_snapshot IS NOT NULL),
earlier AS (
    SELECT steps.*, external_customerkey, coalesce(risk_bucket, 'invalid') AS was
    FROM steps JOIN runs ON runs.snapshot_time = previous_snapshot),
later AS (
    SELECT steps.*, external_customerkey, coalesce(risk_bucket, 'invalid') AS became
    FROM steps JOIN runs USING (snapshot_time))
SELECT previous_snapshot, snapshot_time, coalesce(was, 'absent') AS from_state,
       coalesce(became, 'absent') AS to_state, count(*) AS n_customers
FROM earlier FULL JOIN later USING (previous_snapshot, snapshot_time, external_customerkey)
GROUP BY ALL"""


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score drift between consecutive runs with the population stability index (PSI)."""
    return score_runs.compute_score_psi(_read_score_archive(spark, data_dir))


SCORE_STABILITY_SQL = f"""WITH {SCORE_RUNS_CTE},
bands AS (
    SELECT snapshot_time, band, count(*) AS n, count(*) - count(p) AS invalid, avg(p) AS mean,
           (count(*) FILTER (CASE band WHEN 10 THEN p IS NULL WHEN 9 THEN p >= band / 10
               ELSE p >= band / 10 AND p < (band + 1) / 10 END) + 0.5) / (n + 5.5) AS share
    FROM (SELECT snapshot_time, CASE WHEN risk_bucket IS NOT NULL THEN churn_probability END AS p,
                 unnest(range(11)) AS band FROM runs) GROUP BY 1, 2)
SELECT snapshot_time, max(n) AS n_customers, max(invalid) AS n_invalid,
       max(mean) AS mean_probability,
       sum((share - was) * ln(share / was)) AS stability_index
FROM (SELECT *, lag(share) OVER (PARTITION BY band ORDER BY snapshot_time) AS was FROM bands)
GROUP BY 1"""


def risk_bucket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed churn rate per risk bucket for runs at least 30 days old."""
    warehouse = Warehouse(spark, data_dir)
    return score_runs.compute_churn_by_bucket(
        _read_score_archive(spark, data_dir), warehouse.log, warehouse.settings
    )


RISK_BUCKET_OUTCOMES_SQL = f"""WITH {EVENTS_CTE}, {SCORE_RUNS_CTE},
outcomes AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM strong s WHERE s.external_customerkey = v.external_customerkey
          AND event_time > snapshot_time AND event_time <= snapshot_time + INTERVAL 30 DAY
    ) AS churned
    FROM valid v WHERE snapshot_time + INTERVAL 30 DAY <= (SELECT last_time FROM span))
SELECT snapshot_time, risk_bucket, count(*) AS n_customers, count(*) FILTER (churned) AS n_churned,
       avg(churned::INT) AS churn_rate, avg(churn_probability) AS mean_probability
FROM outcomes GROUP BY 1, 2"""


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum lifetime revenue weighted by churn probability per risk bucket in the latest run."""
    return score_runs.compute_revenue_at_risk(
        _read_score_archive(spark, data_dir), Warehouse(spark, data_dir).log
    )


REVENUE_AT_RISK_SQL = f"""WITH {LOG_CTE}, {SCORE_RUNS_CTE},
valued AS (
    SELECT *, (SELECT sum(amount) FROM log WHERE log.external_customerkey = v.external_customerkey
               AND interaction_type = 'order' AND isfinite(amount)
               AND event_time <= snapshot_time) AS revenue
    FROM valid v WHERE {IS_LATEST_RUN})
SELECT risk_bucket, count(*) AS n_customers, count(revenue) AS n_buyers,
       sum(coalesce(revenue, 0)) AS total_revenue,
       sum(churn_probability * coalesce(revenue, 0)) AS revenue_at_risk
FROM valued GROUP BY 1"""


def score_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run for duplicate rows, invalid scores and unscored customers."""
    return score_runs.audit_score_runs(
        _read_score_archive(spark, data_dir), Warehouse(spark, data_dir).log
    )


SCORE_FILE_CHECKS_SQL = f"""WITH {LOG_CTE}, {SCORE_RUNS_CTE},
known AS (
    SELECT DISTINCT snapshot_time, external_customerkey, true AS is_known
    FROM (SELECT DISTINCT snapshot_time FROM runs) JOIN log ON event_time <= snapshot_time),
scored AS (
    SELECT snapshot_time, external_customerkey, churn_probability AS p, count(*) AS copies
    FROM saved_scores GROUP BY ALL)
SELECT snapshot_time, sum(copies)::BIGINT AS n_rows, count(copies) AS n_customers,
       count(copies) FILTER (p IS NULL OR isnan(p)) AS n_missing,
       count(*) FILTER (NOT isnan(p) AND p NOT BETWEEN 0 AND 1) AS n_out_of_range,
       count(*) FILTER (copies IS NULL) AS n_unscored,
       count(*) FILTER (is_known IS NULL) AS n_unknown
FROM scored FULL JOIN known USING (snapshot_time, external_customerkey) GROUP BY 1"""


def upsert_current_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert runs sequentially into a table of each customer's current and previous risk."""
    output_dir = output or new_scratch_path(spark, "current-risk")
    return incremental.update_current_risk(
        _read_score_archive(spark, data_dir), output_dir
    )


UPSERT_CURRENT_RISK_SQL = f"""WITH {SCORE_RUNS_CTE}
SELECT external_customerkey, snapshot_time, churn_probability, risk_bucket,
       lag(churn_probability) OVER history AS previous_probability,
       lag(risk_bucket) OVER history AS previous_bucket, count(*) OVER history AS n_runs
FROM valid WINDOW history AS (PARTITION BY external_customerkey ORDER BY snapshot_time)
QUALIFY lead(snapshot_time) OVER history IS NULL"""
