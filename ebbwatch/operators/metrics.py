"""Exact evaluation metrics for churn predictions, grouped by the `by` columns."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, try_divide, when

from ebbwatch.functions.risk import (
    DECISION_THRESHOLD,
    is_probability,
    predicted_label,
    probability_band,
)
from ebbwatch.operators.ordering import (
    OrderedGroups,
    with_group_row_number,
    running_sum,
)
from ebbwatch.runtime import materialize
from ebbwatch.schema import CUSTOMER_COL, LABEL_COL, PROBABILITY_COL


def get_valid_predictions(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return deduplicated archived predictions that have a valid label and probability."""
    valid_df = predictions_df.filter(col(LABEL_COL).isin(0, 1) & is_probability())
    return valid_df.select(*by, CUSTOMER_COL, PROBABILITY_COL, LABEL_COL).distinct()


def _compute_cumulative_counts(
    scored_df: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Compute cumulative `churned` and `active` counts per distinct score, in descending order."""
    counts_df = scored_df.groupBy(*by, score_col).agg(
        expr(f"count_if({LABEL_COL} = 1) AS churned"),
        expr(f"count_if({LABEL_COL} = 0) AS active"),
    )
    measures = {name: running_sum(col(name)) for name in ("churned", "active")}
    return OrderedGroups(materialize(counts_df), by, [score_col]).running(
        measures, descending=True
    )


def compute_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), score_col: str = PROBABILITY_COL
) -> DataFrame:
    """Compute `n_churned`, `n_active`, `roc_auc` and `pr_auc` for each group.

    ROC AUC gives tied pairs half credit and is null unless both classes are present. `pr_auc` is
    step-wise average precision, not MLlib's trapezoidal area, and is null if there are no churners.
    """
    return compute_auc_from_counts(
        _compute_cumulative_counts(scored_df, by, score_col), by
    )


def compute_auc_from_counts(
    counts_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ranking metrics from `churned` and `active` counts accumulated by descending score."""
    concordant_pairs = "sum(active * (churned_before + churned / 2))"
    precision = "(churned_before + churned) / (churned_before + churned + active_before + active)"
    return counts_df.groupBy(*by).agg(
        expr("zeroifnull(sum(churned)) AS n_churned"),
        expr("zeroifnull(sum(active)) AS n_active"),
        expr(
            f"try_divide({concordant_pairs}, double(sum(churned)) * sum(active)) AS roc_auc"
        ),
        expr(f"try_divide(sum(churned * ({precision})), sum(churned)) AS pr_auc"),
        *extra_aggs,
    )


def compute_roc_auc_interval(
    scored_df: DataFrame, by: Sequence[str] = (), confidence_level: float = 0.95
) -> DataFrame:
    """Compute ROC AUC with its standard error and confidence interval to quantify sampling noise.

    The variance follows DeLong, DeLong and Clarke-Pearson (1988). It is derived from each row's
    placement value: the fraction of the opposite class that the row is correctly ranked against.
    """
    placements = {
        "churned": "try_divide(active_total - active_before - active / 2, active_total)",
        "active": "try_divide(churned_before + churned / 2, churned_total)",
    }
    means = {
        n: f"try_divide(sum({n} * {placement}), sum({n}))"
        for n, placement in placements.items()
    }
    variance = " + ".join(
        f"try_divide(try_divide(sum({n} * pow({placement}, 2)), sum({n})) - pow({means[n]}, 2), "
        f"sum({n}) - 1)"
        for n, placement in placements.items()
    )
    margin = NormalDist().inv_cdf((1 + confidence_level) / 2) * col("standard_error")
    lower = col("roc_auc") - margin
    upper = col("roc_auc") + margin
    return (
        _compute_cumulative_counts(scored_df, by, PROBABILITY_COL)
        .groupBy(*by)
        .agg(
            expr(means["active"]).alias("roc_auc"),
            expr(f"sqrt(abs({variance}))").alias("standard_error"),
        )
        .withColumn("lower_bound", when(lower < 0, 0.0).otherwise(lower))
        .withColumn("upper_bound", when(upper > 1, 1.0).otherwise(upper))
    )


def compute_threshold_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct probability."""
    return (
        _compute_cumulative_counts(scored_df, by, PROBABILITY_COL)
        .selectExpr(
            "*", "churned_before + churned AS tp", "active_before + active AS fp"
        )
        .selectExpr(
            *by,
            f"{PROBABILITY_COL} AS threshold",
            "tp",
            "fp",
            "tp / (tp + fp) AS precision_score",
            "try_divide(tp, churned_total) AS recall_score",
            "try_divide(fp, active_total) AS false_positive_rate",
        )
    )


def with_prediction(
    scored_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add a `prediction` column: 1 if the probability is at or above the threshold, else 0."""
    return scored_df.withColumn("prediction", predicted_label(threshold=threshold))


def compute_confusion_matrix(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count true and false positives and negatives, with churn as the positive class."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    count_exprs = (
        expr(f"count_if({LABEL_COL} = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in cells.items()
    )
    return with_prediction(scored_df, threshold).groupBy(*by).agg(*count_exprs)


def build_classification_report(
    confusion_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Report per-class precision, recall and F1, their macro and weighted averages, and accuracy.

    Expects the output of `compute_confusion_matrix`. Division by zero is reported as 0.
    """

    def safe_divide_sql(numerator: str, denominator: str) -> str:
        return f"zeroifnull(try_divide({numerator}, {denominator}))"

    def class_metrics_sql(tp: str, fp: str, fn: str) -> list[str]:
        return [
            safe_divide_sql(tp, f"{tp} + {fp}"),
            safe_divide_sql(tp, f"{tp} + {fn}"),
            safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    active_metrics = class_metrics_sql("tn", "fn", "fp")
    churned_metrics = class_metrics_sql("tp", "fp", "fn")
    n_active = "(tn + fp)"
    n_churned = "(tp + fn)"
    n_rows = "(tn + fp + tp + fn)"
    metric_pairs = list(zip(active_metrics, churned_metrics, strict=True))
    report_rows = [
        ["'0'", *active_metrics, n_active],
        ["'1'", *churned_metrics, n_churned],
        ["'accuracy'", "NULL", "NULL", safe_divide_sql("tn + tp", n_rows), n_rows],
        ["'macro avg'", *(f"({a} + {c}) / 2" for a, c in metric_pairs), n_rows],
        [
            "'weighted avg'",
            *(
                safe_divide_sql(f"{a} * {n_active} + {c} * {n_churned}", n_rows)
                for a, c in metric_pairs
            ),
            n_rows,
        ],
    ]
    values = ", ".join(value for row in report_rows for value in row)
    output_cols = "report_row, precision_score, recall_score, f1_score, support"
    return confusion_df.selectExpr(
        *by, f"stack({len(report_rows)}, {values}) AS ({output_cols})"
    )


def build_calibration_table(
    scored_df: DataFrame, by: Sequence[str] = (), n_bands: int = 10
) -> DataFrame:
    """Compare predicted and observed churn in equal-width probability bands numbered from 0."""
    return scored_df.groupBy(*by, probability_band(n_bands).alias("band")).agg(
        count("*").alias("n_rows"),
        avg(PROBABILITY_COL).alias("mean_probability"),
        avg(LABEL_COL).alias("churn_rate"),
        expr(f"avg(pow({PROBABILITY_COL} - {LABEL_COL}, 2)) AS brier_score"),
    )


def compute_decile_lift(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute churner count, lift and cumulative gain per score decile. Break ties by customer."""
    ranked_df = with_group_row_number(
        materialize(scored_df),
        by,
        [-col(PROBABILITY_COL), col(CUSTOMER_COL)],
        "position",
    )
    deciles_df = ranked_df.groupBy(
        *by, expr("int(1 + 10 * (position - 1) DIV group_size) AS decile")
    ).agg(count("*").alias("n_rows"), F.sum(LABEL_COL).alias("n_churned"))
    group_window = Window.partitionBy(*by)
    total_churned = F.sum("n_churned").over(group_window)
    total_rows = F.sum("n_rows").over(group_window)
    cumulative_churned = F.sum("n_churned").over(group_window.orderBy("decile"))
    return deciles_df.withColumns(
        {
            "lift": try_divide(expr("n_churned / n_rows"), total_churned / total_rows),
            "captured_share": try_divide(cumulative_churned, total_churned),
        }
    )


def evaluate_quality_gate(
    report_df: DataFrame,
    by: Sequence[str] = (),
    min_roc_auc: float | None = None,
    min_pr_auc: float | None = None,
) -> DataFrame:
    """Check the lowest `roc_auc` and `pr_auc` in a report with one row per test snapshot.

    Only a metric strictly below its threshold fails. Null metrics and unset thresholds never fail.
    """
    below_threshold = (F.min("roc_auc") < lit(min_roc_auc)) | (
        F.min("pr_auc") < lit(min_pr_auc)
    )
    return report_df.groupBy(*by).agg(
        count("*").alias("n_snapshots"),
        F.min("roc_auc").alias("worst_roc_auc"),
        F.min("pr_auc").alias("worst_pr_auc"),
        when(below_threshold, False).otherwise(True).alias("passed"),
    )
