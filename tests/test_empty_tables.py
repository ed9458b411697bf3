"""Tests for empty input: reports return no rows or zeros, and jobs that require data raise."""

from __future__ import annotations

import pytest

from ebbwatch.errors import NotEnoughDataError
from ebbwatch.plans.catalog import get_all_plans, get_plan_sql
from tests.builders import awkward_tables, write_warehouse
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    fact_tables = (
        "interactions",
        "raw_export",
        "uploads",
        "saved_scores",
        "holdout_scores",
    )
    tables = awkward_tables() | dict.fromkeys(fact_tables, [])
    return write_warehouse(tmp_path_factory.mktemp("empty"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "log_overview",
        "missingness",
        "strong_event_coverage",
        "gap_distribution",
        "customer_gap_profile",
        "compare_event_sets",
        "churn_horizon_sensitivity",
    ],
)
def test_summary_plans_still_return_rows(spark, empty_tables, name):
    result = get_all_plans()[name](spark, empty_tables)
    assert not result.isEmpty()
    assert_matches_sql(result, empty_tables, get_plan_sql(name))


@pytest.mark.parametrize(
    "name",
    [
        "calibrate_sigmoid",
        "export_risk_lists",
        "approx_active_customers",
        "approx_heavy_customers",
        "merge_resent_uploads",
        "upsert_current_risk",
        "upsert_customer_activity",
        "restate_late_labels",
    ],
)
def test_non_summary_plans_return_no_rows(spark, empty_tables, name):
    assert get_all_plans()[name](spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "train_and_evaluate",
        "fit_logistic_elasticnet",
        "rolling_backtest",
        "pool_depth_sweep",
    ],
)
def test_training_raises_not_enough_data_error(spark, empty_tables, name):
    with pytest.raises(NotEnoughDataError):
        get_all_plans()[name](spark, empty_tables)


def test_regularization_sweep_reports_no_fitted_models(spark, empty_tables):
    report = get_all_plans()["regularization_sweep"](spark, empty_tables)
    assert_rows_equal(
        report, [(exponent, 0, 0, None, None, None) for exponent in range(-5, 0)]
    )


def test_monthly_reach_still_returns_grand_total_row(spark, empty_tables):
    assert_rows_equal(
        get_all_plans()["approx_monthly_reach"](spark, empty_tables),
        [(None, None, 0, 0)],
    )
