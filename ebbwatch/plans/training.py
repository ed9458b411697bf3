"""Plans that fit, backtest and compare models. These have no SQL equivalent."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.jobs import datasets, end_to_end, training
from ebbwatch.models import experiments
from ebbwatch.models.logistic import BACKTEST_RECIPE, MAIN_RECIPE, coefficients
from ebbwatch.models.matrix import build_model_matrix
from ebbwatch.operators.features import build_labelled_dataset
from ebbwatch.operators.pooling import build_pooled_dataset
from ebbwatch.operators.snapshots import require_snapshots
from ebbwatch.runtime import create_local_df, new_scratch_path
from ebbwatch.sources.model_store import load_model
from ebbwatch.sources.replay import as_csv_export
from ebbwatch.sources.warehouse import Warehouse

_SUMMARY_SCHEMA = (
    "max_time timestamp_ntz, snapshot_train timestamp_ntz, snapshot_test timestamp_ntz, "
    "train_rows bigint, test_rows bigint, train_churn_rate double, test_churn_rate double, "
    "n_features int, roc_auc_test double, pr_auc_test double"
)


def _summary_to_df(
    spark: SparkSession, summary: dict[str, Any], schema: str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return create_local_df(
        spark, [[summary[name] for name in struct_type.names]], struct_type
    )


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the calibrated model on all past snapshots; return its test predictions."""
    warehouse = Warehouse(spark, data_dir)
    model_dir = output or new_scratch_path(spark, "model")
    return training.train(warehouse.log, model_dir, warehouse.settings).predictions


def training_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the calibrated model on all past snapshots; return its summary."""
    warehouse = Warehouse(spark, data_dir)
    run = training.train(
        warehouse.log, output or new_scratch_path(spark, "model"), warehouse.settings
    )
    return _summary_to_df(
        spark, run.summary, f"{_SUMMARY_SCHEMA}, n_train_snapshots int"
    )


def train_single_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the calibrated model on one snapshot; return its summary."""
    warehouse = Warehouse(spark, data_dir)
    model_dir = output or new_scratch_path(spark, "model")
    run = training.train(warehouse.log, model_dir, warehouse.settings, pooled=False)
    return _summary_to_df(spark, run.summary, _SUMMARY_SCHEMA)


def train_baseline_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled dataset, then train and save the baseline model; return its summary."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "baseline")
    dataset = build_labelled_dataset(
        warehouse.log, warehouse.snapshot, warehouse.settings
    )
    datasets.write_dataset(
        dataset, f"{output_dir}/dataset.parquet", warehouse.snapshot, warehouse.settings
    )
    run = training.train_baseline(
        spark, f"{output_dir}/dataset.parquet", f"{output_dir}/model"
    )
    return _summary_to_df(
        spark,
        run.summary,
        "n_rows bigint, n_features int, dropped_zero_std array<string>, train_rows bigint, "
        "test_rows bigint, label_mean double, roc_auc_test double, pr_auc_test double",
    ).withColumnsRenamed({"roc_auc_test": "roc_auc", "pr_auc_test": "pr_auc"})


def recalibrate_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recalibrate the champion on recent churn and save it; return old and new test scores."""
    warehouse = Warehouse(spark, data_dir)
    model = load_model(spark, data_dir)
    model_dir = output or new_scratch_path(spark, "model")
    return training.recalibrate(warehouse.log, model, model_dir, warehouse.settings)


def raw_export_to_risk_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline from raw export to risk lists; return the ranked customers."""
    warehouse = Warehouse(spark, data_dir)
    with as_csv_export(warehouse.table("raw_export")) as export_path:
        output_dir = output or new_scratch_path(spark, "full-run")
        return end_to_end.run_all(spark, export_path, output_dir, warehouse.settings)


def fit_logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the uncalibrated main model on all training snapshots; return its coefficients."""
    warehouse = Warehouse(spark, data_dir)
    dataset = build_pooled_dataset(
        warehouse.log, require_snapshots(warehouse.training_grid), warehouse.settings
    )
    return coefficients(build_model_matrix(dataset), MAIN_RECIPE)


def fit_logistic_elasticnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the backtest model on the latest training snapshot; return its coefficients."""
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.span.before_end(2 * warehouse.settings.horizon_days)
    dataset = build_labelled_dataset(warehouse.log, snapshot, warehouse.settings)
    return coefficients(build_model_matrix(dataset), BACKTEST_RECIPE).drop("center")


def rolling_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a monthly rolling backtest, training on the previous month."""
    warehouse = Warehouse(spark, data_dir)
    return training.backtest(
        warehouse.log, output or new_scratch_path(spark, "backtest"), warehouse.settings
    )


def pooled_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a monthly expanding-window backtest, training on all previous months."""
    warehouse = Warehouse(spark, data_dir)
    output = output or new_scratch_path(spark, "backtest")
    return training.backtest(warehouse.log, output, warehouse.settings, pooled=True)


def regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five regularization strengths for the main model on the test snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return experiments.regularization_sweep(warehouse.log, warehouse.settings)


def pool_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained on the last 1, 3, 6 and 12 snapshots, and on all snapshots."""
    warehouse = Warehouse(spark, data_dir)
    return experiments.pool_depth_sweep(warehouse.log, warehouse.settings)


def event_set_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main model across all sets of strong event types."""
    warehouse = Warehouse(spark, data_dir)
    return experiments.event_set_comparison(
        warehouse.log, warehouse.settings, warehouse.event_sets
    )
