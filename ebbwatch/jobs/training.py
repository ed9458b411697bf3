"""Jobs that train, evaluate and save models."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, col, to_json

from ebbwatch.errors import NotEnoughDataError, QualityGateError
from ebbwatch.functions.times import as_timestamp
from ebbwatch.jobs.datasets import read_snapshot_metadata
from ebbwatch.models import experiments
from ebbwatch.models.baseline import fit_baseline, profile_varying_inputs
from ebbwatch.models.calibration import fit_sigmoids
from ebbwatch.models.logistic import MAIN_RECIPE
from ebbwatch.models.matrix import (
    align_inputs,
    get_input_columns,
    build_model_matrix,
    require_both_classes,
)
from ebbwatch.models.model import ChurnModel
from ebbwatch.models.scoring import predict, score
from ebbwatch.models.splits import stratified_split
from ebbwatch.models.table import TrainingTable
from ebbwatch.models.trials import Trial, cells_of, fit_calibrated, folded_table
from ebbwatch.operators import metrics
from ebbwatch.operators.cleaning import require_columns, sanitize_numeric
from ebbwatch.operators.features import build_labelled_dataset
from ebbwatch.operators.pooling import build_pooled_dataset
from ebbwatch.operators.profiling import missing_counts_agg
from ebbwatch.operators.snapshots import (
    SnapshotGrid,
    build_labelled_grid,
    compute_log_span,
    require_snapshots,
    training_grid,
)
from ebbwatch.runtime import create_local_df, materialize
from ebbwatch.schema import CUSTOMER_COL, LABEL_COL, SNAPSHOT_COL
from ebbwatch.settings import Settings
from ebbwatch.sources.csv import write_csv
from ebbwatch.sources.files import write_json
from ebbwatch.sources.model_store import DEFAULT_MODEL, load_model, save_models
from ebbwatch.sources.parquet import read_table, write_table

logger = logging.getLogger(__name__)

SUMMARY_FILE = "summary.json"


@dataclass(frozen=True)
class TrainingRun:
    """A saved model, its test set predictions, and the contents of its summary file."""

    model: ChurnModel
    predictions: DataFrame
    summary: dict[str, Any]


@dataclass(frozen=True)
class SnapshotHistory:
    """Precomputed features and labels for every customer at each snapshot in `grid`.

    `grid` starts with the `training` snapshots. `end` is the timestamp of the log's last event.
    """

    log: DataFrame
    settings: Settings
    end: datetime
    training: SnapshotGrid
    grid: SnapshotGrid
    rows: DataFrame

    @property
    def test_snapshot(self) -> datetime:
        """The latest snapshot whose labels are known."""
        return self.end - timedelta(days=self.settings.horizon_days)

    def at(self, snapshot: datetime) -> DataFrame:
        """Return one snapshot's rows, computing them from the log if it is not on the grid."""
        if snapshot not in self.grid.times:
            return build_labelled_dataset(self.log, snapshot, self.settings)
        return self.rows.filter(col(SNAPSHOT_COL) == as_timestamp(snapshot)).drop(
            SNAPSHOT_COL
        )


def build_snapshot_history(
    events: DataFrame,
    settings: Settings = Settings(),
    pooled: bool = True,
    max_snapshots: int = 0,
    through_end: bool = False,
) -> SnapshotHistory:
    """Build all snapshots up to the test snapshot, or to the end of the log if `through_end`.

    The log is scanned once for its time span and once for the snapshots. Pooling trains on all
    earlier snapshots, or the latest `max_snapshots`, so that the model sees every season. Without
    pooling, training uses the single snapshot one horizon before the test snapshot.
    """
    span = compute_log_span(events)
    horizon = settings.horizon_days
    if pooled:
        train_snapshots = training_grid(
            build_labelled_grid(span, settings), settings, max_snapshots
        )
    else:
        train_snapshots = SnapshotGrid.ending_at(
            span.before_end(2 * horizon), horizon, count=1
        )
    grid = require_snapshots(train_snapshots).until(
        span.last if through_end else span.before_end(horizon)
    )
    dataset = materialize(build_pooled_dataset(events, grid, settings))
    return SnapshotHistory(events, settings, span.last, train_snapshots, grid, dataset)


def train(
    events: DataFrame,
    folder: str,
    settings: Settings = Settings(),
    pooled: bool = True,
    max_snapshots: int = 0,
) -> TrainingRun:
    """Train the calibrated model on earlier snapshots, evaluate it on the latest, and save it."""
    return train_from_history(
        build_snapshot_history(events, settings, pooled, max_snapshots), folder
    )


def train_from_history(history: SnapshotHistory, folder: str) -> TrainingRun:
    """Train, evaluate and save a model like `train`, from a precomputed `SnapshotHistory`."""
    grid = history.training
    table = folded_table(
        history.rows.filter(col(SNAPSHOT_COL) <= as_timestamp(grid.times[-1])), grid
    )
    train_profile = table.profile(cells_of(grid.numbers))
    require_both_classes(train_profile.n_active, train_profile.n_churned)
    (model,) = fit_calibrated(
        table, [Trial(grid.numbers, test=None, recipe=MAIN_RECIPE)]
    )
    if model is None:
        raise NotEnoughDataError("No fold has enough rows of both classes to be fitted")
    run_metadata = {
        "max_time": history.end,
        "snapshot_train": grid.times[-1],
        "snapshot_test": history.test_snapshot,
        "n_train_snapshots": len(grid),
        "train_rows": train_profile.n_rows,
        "train_churn_rate": train_profile.churn_rate,
        "n_features": train_profile.n_varying,
        "n_folds": len(model.folds),
        "n_calibrated_folds": sum(fold.is_calibrated for fold in model.folds),
    }
    return _save_and_test(
        model, history.settings, history.at(history.test_snapshot), folder, run_metadata
    )


def train_baseline(spark: SparkSession, dataset_path: str, folder: str) -> TrainingRun:
    """Train a plain logistic model on a random 80% of a stored dataset, evaluate it, and save it.

    As the baseline for the main model, it uses raw inputs, no calibration and no temporal split.
    It is saved with the dataset's settings if the dataset was built by ebbwatch.
    """
    dataset = require_columns(
        read_table(spark, dataset_path), [CUSTOMER_COL, LABEL_COL]
    )
    missing_counts = Observation()
    observed = dataset.observe(
        missing_counts, to_json(missing_counts_agg(dataset)).alias("counts")
    )
    matrix = build_model_matrix(sanitize_numeric(observed), raw=True)
    (n_active, n_churned), terms = profile_varying_inputs(matrix)

    varying_features = [term.feature for term in terms]
    inputs = align_inputs(
        build_model_matrix(sanitize_numeric(dataset), raw=True), varying_features
    )
    splits = materialize(stratified_split(inputs, counts=(n_active, n_churned)))
    train_set, test_set = (
        splits.filter(col("split") == s).drop("split") for s in ("train", "test")
    )
    run_metadata = {
        "dataset_path": dataset_path,
        "n_rows": n_active + n_churned,
        "label_balance": {"active": n_active, "churned": n_churned},
        "label_mean": n_churned / (n_active + n_churned),
        "missing_values": json.loads(missing_counts.get["counts"]),
        "train_rows": train_set.count(),
        "n_features": len(varying_features),
        "dropped_zero_std": sorted(
            set(get_input_columns(matrix)) - set(varying_features)
        ),
        "dropped_features": [
            name for name in dataset.columns if name not in matrix.columns
        ],
    }
    settings = read_snapshot_metadata(spark, dataset_path).get("settings")
    return _save_and_test(
        fit_baseline(train_set), settings, test_set, folder, run_metadata
    )


def recalibrate(
    events: DataFrame, model: ChurnModel, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Refit a model's sigmoids one horizon before the test snapshot, and save it in `folder`.

    The weights are unchanged, and a fold keeps its existing sigmoid if a new one cannot be fitted.
    Returns each test customer's label with the `old_probability` and the `new_probability`.
    """
    history = build_snapshot_history(events, settings, pooled=False)
    calibration_set, test_set = (
        build_model_matrix(history.at(time), model.raw_inputs)
        for time in history.grid.times
    )
    fold_cells = [(fold, [0]) for fold in model.folds]
    fitted = fit_sigmoids(
        TrainingTable(calibration_set), fold_cells, tolerance=1e-12, warm_start=False
    )
    folds = tuple(new or old for new, old in zip(fitted, model.folds, strict=True))
    save_models(
        events.sparkSession,
        folder,
        {DEFAULT_MODEL: replace(model, folds=folds)},
        settings,
    )

    models = {
        "old_probability": model,
        "new_probability": load_model(events.sparkSession, folder),
    }
    scored = predict(test_set, models, keep=[CUSTOMER_COL, LABEL_COL])
    predictions = write_table(scored, f"{folder}/test_predictions.parquet")
    means = predictions.agg(
        *(avg(name).alias(f"mean_{name}") for name in (LABEL_COL, *models))
    )
    _write_summary(events.sparkSession, folder, means.first().asDict())
    return predictions


def _save_and_test(
    model: ChurnModel,
    settings: Settings | None,
    test_set: DataFrame,
    folder: str,
    run_metadata: dict[str, Any],
) -> TrainingRun:
    """Save a model, then reload it and evaluate it on raw features, as it is used for inference."""
    spark = test_set.sparkSession
    save_models(spark, folder, {DEFAULT_MODEL: model}, settings)
    saved_model = load_model(spark, folder)
    scored = score(test_set, saved_model, keep=[CUSTOMER_COL, LABEL_COL])
    predictions = write_table(
        metrics.with_prediction(scored), f"{folder}/test_predictions.parquet"
    )

    ranking = metrics.compute_ranking_metrics(predictions).first()
    n_test_rows = ranking.n_active + ranking.n_churned
    confusion_counts = metrics.compute_confusion_matrix(predictions)
    confusion_matrix = create_local_df(
        spark, confusion_counts.collect(), confusion_counts.schema
    )
    summary = {
        **run_metadata,
        "test_rows": n_test_rows,
        "test_churn_rate": ranking.n_churned / n_test_rows,
        "roc_auc_test": ranking.roc_auc,
        "pr_auc_test": ranking.pr_auc if ranking.n_active else None,
        "confusion_matrix": confusion_matrix.first().asDict(),
        "classification_report": _collect_records(
            metrics.build_classification_report(confusion_matrix)
        ),
        "features": saved_model.features,
    }
    _write_summary(spark, folder, summary)
    return TrainingRun(saved_model, predictions, summary)


def _write_summary(spark: SparkSession, folder: str, summary: dict[str, Any]) -> None:
    write_json(spark, f"{folder}/{SUMMARY_FILE}", summary)
    for name, value in summary.items():
        logger.info("%s: %s", name, value)


def _collect_records(report: DataFrame) -> list[dict[str, Any]]:
    """Collect a small, fixed-size report as a list of JSON-serializable dicts."""
    return [row.asDict() for row in report.collect()]


def backtest(
    events: DataFrame,
    output_path: str,
    settings: Settings = Settings(),
    pooled: bool = False,
    max_evaluations: int = 0,
    min_roc_auc: float | None = None,
    min_pr_auc: float | None = None,
) -> DataFrame:
    """Write a backtest report as CSV, oldest first, then raise if a snapshot misses a threshold."""
    report = experiments.backtest(events, settings, pooled, max_evaluations)
    if pooled:
        report = report.withColumnRenamed("train_snapshot", "train_snapshot_label")
    write_csv(report.coalesce(1), output_path)
    gate = metrics.evaluate_quality_gate(
        report, min_roc_auc=min_roc_auc, min_pr_auc=min_pr_auc
    ).first()
    worst_metrics = f"worst ROC AUC {gate.worst_roc_auc}, worst average precision {gate.worst_pr_auc}"
    logger.info("Backtested %d snapshots: %s", gate.n_snapshots, worst_metrics)
    if not gate.passed:
        raise QualityGateError(
            f"Floors of {min_roc_auc} and {min_pr_auc} missed: {worst_metrics}"
        )
    return report
