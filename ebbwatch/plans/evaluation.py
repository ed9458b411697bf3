"""Plans that evaluate archived test predictions per model and test snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models.calibration import calibrate
from ebbwatch.operators import metrics
from ebbwatch.plans.shared_sql import PREDICTIONS_CTE
from ebbwatch.sources.warehouse import TEST_RUN_KEYS, Warehouse

_RANKING = f"""{PREDICTIONS_CTE},
ranks AS (
    SELECT *, rank() OVER (PARTITION BY model_name, test_snapshot ORDER BY p)
                  + (count(*) OVER (PARTITION BY model_name, test_snapshot, p) - 1) / 2 AS midrank,
           avg(y) OVER (PARTITION BY model_name, test_snapshot ORDER BY p DESC) AS precision_here
    FROM predictions),
ranking AS (
    SELECT model_name, test_snapshot, sum(y)::BIGINT AS n_churned, sum(1 - y)::BIGINT AS n_active,
           (sum(y * midrank) - n_churned * (n_churned + 1) / 2) / nullif(n_churned * n_active, 0)
               AS roc_auc,
           avg(precision_here) FILTER (y = 1) AS pr_auc
    FROM ranks GROUP BY 1, 2)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each test run."""
    predictions = Warehouse(spark, data_dir).predictions
    return metrics.compute_ranking_metrics(predictions, TEST_RUN_KEYS).drop("pr_auc")


ROC_AUC_SQL = f"WITH {_RANKING} SELECT * EXCLUDE (pr_auc) FROM ranking"


def roc_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test run's ROC AUC with its standard error and 95% confidence interval."""
    return metrics.compute_roc_auc_interval(
        Warehouse(spark, data_dir).predictions, TEST_RUN_KEYS
    )


ROC_AUC_INTERVAL_SQL = f"""WITH {PREDICTIONS_CTE},
placements AS (
    SELECT a.model_name, a.test_snapshot, a.y,
           avg((1 + sign(a.p - b.p) * (a.y - b.y)) / 2) AS placement
    FROM predictions a LEFT JOIN predictions b
      ON a.model_name = b.model_name AND a.test_snapshot = b.test_snapshot AND a.y <> b.y
    GROUP BY 1, 2, 3, a.external_customerkey),
estimates AS (
    SELECT model_name, test_snapshot, avg(placement) AS roc_auc,
           sqrt(var_samp(placement) FILTER (y = 1) / sum(y)
                + var_samp(placement) FILTER (y = 0) / sum(1 - y)) AS standard_error
    FROM placements GROUP BY 1, 2)
SELECT * EXCLUDE (margin),
       CASE WHEN roc_auc < margin THEN 0 ELSE roc_auc - margin END AS lower_bound,
       CASE WHEN roc_auc + margin > 1 THEN 1 ELSE roc_auc + margin END AS upper_bound
FROM (SELECT *, 1.959963984540054 * standard_error AS margin FROM estimates)"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision (step-wise PR AUC) for each test run."""
    return metrics.compute_ranking_metrics(
        Warehouse(spark, data_dir).predictions, TEST_RUN_KEYS
    ).selectExpr(
        *TEST_RUN_KEYS,
        "n_churned + n_active AS n_rows",
        "n_churned",
        "pr_auc AS average_precision",
    )


AVERAGE_PRECISION_SQL = f"""WITH {_RANKING}
SELECT model_name, test_snapshot, n_churned + n_active AS n_rows, n_churned,
       pr_auc AS average_precision
FROM ranking"""


def backtest_gate(
    spark: SparkSession,
    data_dir: str,
    min_roc_auc: float = 0.7,
    min_pr_auc: float = 0.75,
) -> DataFrame:
    """Check each model's worst ROC AUC and PR AUC across test snapshots against the thresholds."""
    report = metrics.compute_ranking_metrics(
        Warehouse(spark, data_dir).predictions, TEST_RUN_KEYS
    )
    return metrics.evaluate_quality_gate(
        report, ["model_name"], min_roc_auc, min_pr_auc
    )


BACKTEST_GATE_SQL = f"""WITH {_RANKING}
SELECT model_name, count(*) AS n_snapshots, min(roc_auc) AS worst_roc_auc,
       min(pr_auc) AS worst_pr_auc, count(*) FILTER (roc_auc < 0.7 OR pr_auc < 0.75) = 0 AS passed
FROM ranking GROUP BY 1"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test run's confusion matrix at a threshold of 0.5."""
    return metrics.compute_confusion_matrix(
        Warehouse(spark, data_dir).predictions, TEST_RUN_KEYS
    )


CONFUSION_MATRIX_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT model_name, test_snapshot,
       count(*) FILTER (y = 0 AND p < 0.5) AS tn, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
       count(*) FILTER (y = 1 AND p < 0.5) AS fn, count(*) FILTER (y = 1 AND p >= 0.5) AS tp
FROM predictions GROUP BY 1, 2"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1, plus accuracy and averages, at a 0.5 threshold."""
    return metrics.build_classification_report(
        confusion_matrix(spark, data_dir), TEST_RUN_KEYS
    )


CLASSIFICATION_REPORT_SQL = f"""WITH {PREDICTIONS_CTE},
classes AS (
    SELECT model_name, test_snapshot, class::VARCHAR AS report_row,
           coalesce(avg((y = class)::INT) FILTER (called = class), 0) AS precision_score,
           coalesce(avg((called = class)::INT) FILTER (y = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0),
                    0) AS f1_score,
           count(*) FILTER (y = class) AS support
    FROM (SELECT *, (p >= 0.5)::INT AS called, unnest([0, 1]) AS class FROM predictions)
    GROUP BY 1, 2, 3)
SELECT * FROM classes
UNION ALL
SELECT model_name, test_snapshot, 'macro avg', avg(precision_score), avg(recall_score),
       avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY 1, 2
UNION ALL
SELECT model_name, test_snapshot, 'weighted avg', weighted_avg(precision_score, support),
       weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY 1, 2
UNION ALL
SELECT model_name, test_snapshot, 'accuracy', NULL, NULL, avg((y = (p >= 0.5)::INT)::INT), count(*)
FROM predictions GROUP BY 1, 2"""


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, for choosing a contact threshold."""
    return metrics.compute_threshold_curve(
        Warehouse(spark, data_dir).predictions, TEST_RUN_KEYS
    )


THRESHOLD_CURVE_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT DISTINCT model_name, test_snapshot, p AS threshold,
       (sum(y) OVER above)::BIGINT AS tp, (sum(1 - y) OVER above)::BIGINT AS fp,
       tp / (tp + fp) AS precision_score, tp / nullif(sum(y) OVER whole, 0) AS recall_score,
       fp / nullif(sum(1 - y) OVER whole, 0) AS false_positive_rate
FROM predictions
WINDOW whole AS (PARTITION BY model_name, test_snapshot),
       above AS (PARTITION BY model_name, test_snapshot ORDER BY p DESC)"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates across ten probability bins."""
    return metrics.build_calibration_table(
        Warehouse(spark, data_dir).predictions, TEST_RUN_KEYS
    )


CALIBRATION_TABLE_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT model_name, test_snapshot, len([k FOR k IN range(1, 10) IF p >= k / 10])::INT AS band,
       count(*) AS n_rows, avg(p) AS mean_probability, avg(y) AS churn_rate,
       avg((p - y) * (p - y)) AS brier_score
FROM predictions GROUP BY 1, 2, 3"""


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the cumulative share of churners captured per score decile."""
    return metrics.compute_decile_lift(
        Warehouse(spark, data_dir).predictions, TEST_RUN_KEYS
    )


DECILE_LIFT_SQL = f"""WITH {PREDICTIONS_CTE},
placed AS (
    SELECT *, 1 + 10 * (row_number() OVER ranking - 1) // count(*) OVER whole AS decile,
           avg(y) OVER whole AS base_rate,
           sum(y) OVER ranking / nullif(sum(y) OVER whole, 0) AS captured
    FROM predictions
    WINDOW whole AS (PARTITION BY model_name, test_snapshot),
           ranking AS (PARTITION BY model_name, test_snapshot
                       ORDER BY p DESC, external_customerkey))
SELECT model_name, test_snapshot, decile::INT AS decile, count(*) AS n_rows,
       sum(y)::BIGINT AS n_churned, avg(y) / nullif(max(base_rate), 0) AS lift,
       max(captured) AS captured_share
FROM placed GROUP BY 1, 2, 3"""


def calibrate_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibration that maps each model's held-out margins to probabilities."""
    return calibrate(Warehouse(spark, data_dir).table("holdout_scores"), TEST_RUN_KEYS)
