"""Tests for auditing and recalibrating saved models, and for preparing external datasets."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest
from pyspark.sql.functions import col

from ebbwatch.errors import MissingColumnsError
from ebbwatch.functions.times import as_timestamp
from ebbwatch.jobs.datasets import prepare_dataset
from ebbwatch.jobs.training import train_baseline
from ebbwatch.operators.features import build_features
from ebbwatch.operators.pooling import build_point_in_time_dataset, build_pooled_dataset
from ebbwatch.plans import shared_sql, training
from ebbwatch.runtime import create_local_df, materialize
from ebbwatch.schema import CUSTOMER_COL, LABEL_COL, LOADED_AT_COL, SNAPSHOT_COL
from ebbwatch.sources.model_store import load_model
from ebbwatch.sources.warehouse import Warehouse
from tests.brute_force import logistic, fit_platt_scaling
from tests.builders import day
from tests.compare import assert_rows_equal, query_duckdb


def test_point_in_time_features_use_only_rows_loaded_by_each_snapshot(
    spark, small_tables
):
    warehouse = Warehouse(spark, small_tables)
    dataset = materialize(
        build_point_in_time_dataset(warehouse.log, warehouse.grid, warehouse.settings)
    )
    for snapshot_time in warehouse.grid.times[::5]:
        loaded_df = warehouse.log.where(
            col(LOADED_AT_COL) <= as_timestamp(snapshot_time)
        )
        snapshot_df = dataset.where(
            col(SNAPSHOT_COL) == as_timestamp(snapshot_time)
        ).drop(SNAPSHOT_COL)
        assert_rows_equal(
            snapshot_df, build_features(loaded_df, snapshot_time, warehouse.settings)
        )


def test_recalibration_refits_only_platt_scaling(spark, small_tables, tmp_path):
    ctes = f"{shared_sql.EVENTS_CTE}, {shared_sql.snapshots_cte(30)}, {shared_sql.SCORE_HISTORY_CTE}"
    champion_sql = (
        "FROM margins JOIN model_folds USING (fold_id) WHERE model_name = 'champion'"
    )
    margins = query_duckdb(small_tables, f"WITH {ctes} {champion_sql}").set_index(
        CUSTOMER_COL
    )
    *_, calibration_time, test_time = sorted(margins[SNAPSHOT_COL].unique())
    fold_probabilities = []
    for _, fold in margins.groupby("fold_id"):
        calibration_df, test_df = (
            fold[fold[SNAPSHOT_COL] == time] for time in (calibration_time, test_time)
        )
        a, b = fit_platt_scaling(
            calibration_df[LABEL_COL].values, calibration_df.margin.values
        )
        fold_probabilities.append(logistic(-(a * test_df.margin + b)))

    result = training.recalibrate_saved_model(
        spark, small_tables, str(tmp_path)
    ).toPandas()
    expected = (sum(fold_probabilities) / len(fold_probabilities))[result[CUSTOMER_COL]]
    assert result.new_probability.tolist() == pytest.approx(expected.tolist(), abs=1e-5)
    old, new = (
        load_model(spark, model_dir) for model_dir in (small_tables, str(tmp_path))
    )
    assert [fold.terms for fold in old.folds] == [
        fold.terms for fold in new.folds
    ] and old != new


def test_external_dataset_keeps_only_non_constant_numeric_features(spark, tmp_path):
    schema = (
        f"year string, {CUSTOMER_COL} string, recency_days int, total_revenue double, flag boolean, "
        f"blank double, cnt_own long, {LABEL_COL} int, seen timestamp_ntz"
    )
    rows = [
        ("2024", "a", 999, 1.0, True, math.inf, 3, 1, day(0)),
        ("none", "b", 35, 2.0, False, None, None, 0, day(1)),
    ]
    dataset = create_local_df(spark, rows * 5, schema)
    dataset.write.parquet(f"{tmp_path}/in")
    expected = [
        *((name, "non_numeric", None, None) for name in ("year", "flag", "seen")),
        (CUSTOMER_COL, "key", None, None),
        (LABEL_COL, "label", None, None),
        ("total_revenue", "excluded", None, None),
        ("blank", "constant", None, None),
        ("recency_days", "kept", 1, 200.0),
        ("cnt_own", "kept", 2, math.log(2)),
    ]
    assert_rows_equal(prepare_dataset(spark, f"{tmp_path}/in", str(tmp_path)), expected)
    assert json.loads((tmp_path / "features.json").read_text()) == [
        "recency_days",
        "cnt_own",
    ]
    matrix = spark.read.parquet(f"{tmp_path}/matrix.parquet")
    assert_rows_equal(matrix, [("a", 1, 365.0, math.log(4)), ("b", 0, 35.0, 0.0)] * 5)
    baseline = train_baseline(spark, f"{tmp_path}/in", f"{tmp_path}/model")
    assert baseline.model.features == ["recency_days", "cnt_own"]

    dataset.drop(LABEL_COL).write.parquet(f"{tmp_path}/unlabelled")
    with pytest.raises(MissingColumnsError):
        prepare_dataset(spark, f"{tmp_path}/unlabelled", str(tmp_path))
