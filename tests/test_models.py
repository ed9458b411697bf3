"""Test that model fits converge to the same optimum as reference solvers on SQL-built inputs."""

from __future__ import annotations

import json
import math
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, rand, when

from ebbwatch.errors import MissingInputError, NotEnoughDataError, QualityGateError
from ebbwatch.jobs import training as jobs
from ebbwatch.models.baseline import fit_baseline
from ebbwatch.models.matrix import build_model_matrix
from ebbwatch.models.model import ChurnModel, Fold, Term
from ebbwatch.operators.features import build_features
from ebbwatch.operators.pooling import build_pooled_dataset
from ebbwatch.plans import evaluation, shared_sql, training
from ebbwatch.schema import CUSTOMER_COL, LABEL_COL, PROBABILITY_COL, SNAPSHOT_COL
from ebbwatch.settings import Settings
from ebbwatch.sources.model_store import load_model, load_settings, save_models
from ebbwatch.sources.warehouse import Warehouse
from tests.brute_force import average_precision, fit_platt_scaling, roc_auc
from tests.builders import Event, day, make_log
from tests.compare import assert_rows_equal, read_csv_records, query_duckdb
from tests.failures import SimulatedCrash, stop_at_commit

NON_FEATURE_COLUMNS = [
    SNAPSHOT_COL,
    "days_back",
    CUSTOMER_COL,
    LABEL_COL,
    "total_revenue",
    "avg_order_value",
]


def query_sql_table(data_dir: str, table: str = "matrix") -> pd.DataFrame:
    ctes = f"{shared_sql.EVENTS_CTE}, {shared_sql.snapshots_cte(30)}, {shared_sql.FEATURE_MATRIX_CTE}"
    return query_duckdb(data_dir, f"WITH {ctes} SELECT * FROM {table}")


@pytest.fixture(scope="module")
def rows(medium_tables):
    return query_sql_table(medium_tables)


@pytest.fixture(scope="module")
def past(rows):
    return rows[rows.days_back > 30]


@pytest.fixture(scope="module")
def newest(rows):
    return rows[rows.days_back == 30]


def test_baseline_allows_zero_features_but_rejects_empty_dataset(spark):
    labels_df = spark.range(4).selectExpr(f"int(id % 2) AS {LABEL_COL}")
    assert fit_baseline(labels_df).features == []
    with pytest.raises(NotEnoughDataError):
        fit_baseline(labels_df.withColumn("a", rand(1)).where(f"{LABEL_COL} > 1"))


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_sigmoid_calibration_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_score_groups = query_duckdb(
        data_dir,
        "SELECT DISTINCT * FROM holdout_scores WHERE churn_label IN (0, 1) AND isfinite(margin)",
    ).groupby(["model_name", "test_snapshot"])
    result = evaluation.calibrate_sigmoid(spark, data_dir).collect()
    assert len(result) == valid_score_groups.ngroups
    for row in result:
        group = valid_score_groups.get_group((row.model_name, row.test_snapshot))
        assert (row.n_churned, row.n_active) == (
            group[LABEL_COL].sum(),
            (1 - group[LABEL_COL]).sum(),
        )
        if row.n_churned and row.n_active:
            expected = fit_platt_scaling(group[LABEL_COL].values, group.margin.values)
            assert (row.sigmoid_a, row.sigmoid_b) == pytest.approx(expected, abs=1e-7)
        else:
            assert (row.sigmoid_a, row.sigmoid_b) == (None, None)


def test_events_after_test_snapshot_do_not_leak_into_model(
    spark, awkward_tables, tmp_path
):
    log = Warehouse(spark, awkward_tables).log
    is_after_test_snapshot = expr(f"event_time > TIMESTAMP_NTZ '{day(240)}'")
    masked_event_type = when(is_after_test_snapshot, "mail_sent").otherwise(
        col("interaction_type")
    )
    original_run = jobs.train(log, str(tmp_path / "real"))
    masked_log = log.withColumn("interaction_type", masked_event_type).repartition(3)
    future_events_df = spark.range(1_100_000).selectExpr(
        f"'guest' {CUSTOMER_COL}",
        f"TIMESTAMP_NTZ '{day(250)}' event_time",
        "'' interaction_type",
    )
    masked_log = masked_log.unionByName(future_events_df, allowMissingColumns=True)
    masked_run = jobs.train(masked_log, str(tmp_path / "silent"))
    assert_rows_equal(
        *(
            run.predictions.select(CUSTOMER_COL, PROBABILITY_COL)
            for run in (original_run, masked_run)
        )
    )
    assert original_run.summary["roc_auc_test"] > 0.8
    assert (masked_run.summary["roc_auc_test"], masked_run.summary["pr_auc_test"]) == (
        None,
        None,
    )


def test_backtest_writes_report_before_quality_gate_fails(
    spark, awkward_tables, tmp_path
):
    log = Warehouse(spark, awkward_tables).log
    weekly_settings = Settings(("open", "click"), step_days=7)
    with pytest.raises(QualityGateError):
        jobs.backtest(
            log,
            str(tmp_path / "report"),
            weekly_settings,
            max_evaluations=2,
            min_roc_auc=0.9999,
        )
    snapshot_pairs = [
        (pd.Timestamp(row["train_snapshot"]), pd.Timestamp(row["test_snapshot"]))
        for row in read_csv_records(tmp_path / "report")
    ]
    assert snapshot_pairs == [(day(198), day(233)), (day(205), day(240))]


def test_training_requires_both_classes(spark, tmp_path):
    log = make_log(
        spark, [Event("k", day(0), "open"), Event("k", day(200), "mail_sent")]
    )
    with pytest.raises(NotEnoughDataError, match="both classes"):
        jobs.train(log, str(tmp_path))


def make_labelled_customers_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        f"string(id) AS {CUSTOMER_COL}",
        f"int(id % 7 < 2) AS {LABEL_COL}",
        f"TIMESTAMP_NTZ '2024-01-01' AS {SNAPSHOT_COL}",
    )


def test_saved_models_round_trip_exactly(spark, tmp_path):
    fold = Fold(
        0.1, (Term("z", 1 / 3, 0.0, -2e-300), Term("a", 0.0, 7.0, 1.5)), -0.9, 0.25
    )
    models = {
        "one": ChurnModel((fold, Fold(0.5, ()))),
        "two": ChurnModel((fold,), raw_inputs=True),
    }
    with pytest.raises(MissingInputError, match="No saved model"):
        load_model(spark, str(tmp_path))
    save_models(spark, str(tmp_path), models, Settings())
    assert {name: load_model(spark, str(tmp_path), name) for name in models} == models
    with pytest.raises(MissingInputError, match="champion"):
        load_model(spark, str(tmp_path))


def test_interrupted_save_preserves_previous_model_and_settings(spark, tmp_path):
    old_model, new_model = (
        ChurnModel((Fold(0.0, (Term("x", 0.0, 1.0, weight),)),))
        for weight in (1.0, 2.0)
    )
    model_dir = str(tmp_path)
    settings = Settings(["open"], horizon_days=7)
    save_models(spark, model_dir, {"champion": old_model}, settings)
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        save_models(spark, model_dir, {"champion": new_model}, Settings())
    assert (load_model(spark, model_dir), load_settings(spark, model_dir)) == (
        old_model,
        settings,
    )
    save_models(spark, model_dir, {"champion": new_model}, Settings())
    assert (load_model(spark, model_dir), load_settings(spark, model_dir)) == (
        new_model,
        Settings(),
    )
