"""Test physical plan properties that matter at scale but go unnoticed on small tables."""

from __future__ import annotations

import re

import pytest

from ebbwatch import runtime
from ebbwatch.operators import (
    activity,
    cleaning,
    features,
    labels,
    pooling,
    sequences,
    uploads,
)
from ebbwatch.plans.catalog import get_all_plans
from ebbwatch.schema import CUSTOMER_COL
from ebbwatch.settings import EVENT_SETS, Settings
from ebbwatch.sources.warehouse import Warehouse
from tests.executed import executed_plans, find_table_scans

JIT_LIMIT_BYTES = 8000
ALL_EVENTS_SETTINGS = Settings(strong_types=EVENT_SETS["all"])


@pytest.fixture
def data(spark, small_tables):
    """Yield the warehouse with AQE disabled so the full physical plan is known before execution."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield Warehouse(spark, small_tables)
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def explain(capsys):
    def get_plan_text(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


def test_scan_and_shuffle_counts(data, explain):
    cases = [
        (labels.build_labels(data.log, data.snapshot, data.settings), 1, 1),
        (features.build_labelled_dataset(data.log, data.snapshot, data.settings), 2, 2),
        (pooling.build_pooled_dataset(data.log, data.grid, data.settings), 1, 2),
        (sequences.join_next_order(data.log), 1, 1),
        (cleaning.clean_raw_events(data.table("raw_export")), 1, 0),
        (uploads.parse_records(data.table("uploads")), 1, 0),
    ]
    for df, n_scans, n_shuffles in cases:
        plan = explain(df)
        assert (plan.count("FileScan"), plan.count("Exchange")) == (
            n_scans,
            n_shuffles,
        ), plan


def test_scan_uses_predicate_pushdown_and_column_pruning(data, explain):
    plan = explain(
        activity.count_events_by_type(data.log, ["open", "click"]), "formatted"
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", plan).group(1)
    assert (
        "GreaterThan(event_time" in pushed_filters
        and "In(interaction_type" in pushed_filters
    )
    scanned_cols = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan).group(1))
    assert scanned_cols == ["external_customerkey", "event_time", "interaction_type"]


@pytest.mark.parametrize("name", ["train_and_evaluate", "raw_export_to_risk_lists"])
def test_main_jobs_scan_event_log_twice(spark, small_tables, name):
    with executed_plans(spark) as plans:
        get_all_plans()[name](spark, small_tables).collect()
    assert len(find_table_scans(plans, "interactions.parquet")) == 2


def test_label_scan_pushes_down_horizon_and_event_type_filters(spark, small_tables):
    with executed_plans(spark) as plans:
        get_all_plans()["labelled_dataset"](spark, small_tables)
    scan = find_table_scans(plans, "interactions.parquet")[-1]
    for pushed_filter in (
        "GreaterThan(event_time",
        "LessThanOrEqual(event_time",
        "In(interaction_type",
    ):
        assert pushed_filter in scan


def test_event_sets_are_aggregated_once_with_bounded_partition_size(
    spark, small_tables, monkeypatch
):
    warehouse = Warehouse(spark, small_tables)
    monkeypatch.setattr(
        runtime, "TASK_ROWS", warehouse.log.count() // 2 + 1, raising=False
    )
    original_partitions = runtime.get_shuffle_partitions(spark)
    with executed_plans(spark) as plans:
        get_all_plans()["event_set_model_comparison"](spark, small_tables)
    shuffles = set(
        re.findall(
            rf"hashpartitioning\({CUSTOMER_COL}#\d+(.*?), (\d+)\)", "".join(plans)
        )
    )
    assert [int(n_partitions) for _, n_partitions in shuffles] == [
        2 * len(warehouse.event_sets)
    ] * 2
    assert runtime.get_shuffle_partitions(spark) == original_partitions
