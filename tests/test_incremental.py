"""Test that incremental jobs match a full recompute regardless of batching or interruptions."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, month

from ebbwatch.errors import DataValidationError, SettingsError
from ebbwatch.functions.times import as_timestamp
from ebbwatch.jobs import incremental
from ebbwatch.operators.activity import aggregate_lifetime_activity
from ebbwatch.operators.events import filter_events_as_of
from ebbwatch.operators.labels import build_label_history
from ebbwatch.plans.catalog import get_plan_sql
from ebbwatch.runtime import (
    collect_at_most,
    create_local_df,
    new_scratch_path,
    session_option,
)
from ebbwatch.schema import CUSTOMER_COL, LABEL_COL, SNAPSHOT_COL
from ebbwatch.settings import Settings
from ebbwatch.sources import store as store_module
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.warehouse import Warehouse
from tests.builders import UPLOADS, Event, day, make_df, make_log
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.executed import executed_plans
from tests.failures import SimulatedCrash, stop_at_commit


@pytest.fixture
def data(spark, awkward_tables):
    return Warehouse(spark, awkward_tables)


def make_entries_df(spark, *rows):
    return create_local_df(spark, rows, "month int, name string, value int")


def test_writes_are_invisible_until_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("table", make_entries_df(spark, (1, "a", 1)))
    assert TableStore(spark, str(tmp_path)).read("table") is None
    store.commit(batch=7)
    reopened_store = TableStore(spark, str(tmp_path))
    assert reopened_store.progress == {"batch": 7}
    assert_rows_equal(reopened_store.read("table"), [(1, "a", 1)])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    key_cols = ["month", "name"]
    partition_col = col("month")
    store.upsert(
        "table",
        make_entries_df(spark, (-1, "a", 1), (2, "b", 1), (2, "c", 1)),
        key_cols,
        partition_col,
    )
    store.commit()
    unaffected_files = store.read("table", [-1]).inputFiles()
    store.upsert(
        "table",
        make_entries_df(spark, (2, "b", 9), (3, "d", 9)),
        key_cols,
        partition_col,
    )
    store.commit()
    assert_rows_equal(
        store.read("table"), [(-1, "a", 1), (2, "b", 9), (2, "c", 1), (3, "d", 9)]
    )
    assert store.read("table", [-1]).inputFiles() == unaffected_files

    store.write_partitions(
        "table", make_entries_df(spark), partition_col, replaced=[-1]
    )
    store.commit()
    assert store.read("table", [-1]).isEmpty()
    superseded_dirs = store.superseded_folders()
    assert any(old_dir in unaffected_files[0] for old_dir in superseded_dirs)
    assert not [
        f
        for f in store.read("table").inputFiles()
        for old_dir in superseded_dirs
        if old_dir in f
    ]


def test_upsert_writes_changes_once_without_scanning_new_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    key_cols = ["month", "name"]
    partition_col = col("month")
    with executed_plans(spark) as plans:
        store.upsert(
            "table",
            make_entries_df(spark, (1, "a", 1), (1, "b", 1)),
            key_cols,
            partition_col,
        )
        store.upsert(
            "table", make_entries_df(spark, (2, "c", 1)), key_cols, partition_col
        )
    assert plans and "Scan parquet" not in "".join(plans)
    store.upsert(
        "table",
        make_entries_df(spark, (1, "a", 9), (2, "c", 9)),
        key_cols,
        partition_col,
    )
    assert set(store.read("table_changes").inputFiles()) < set(
        store.read("table").inputFiles()
    )
    assert_rows_equal(store.read("table"), [(1, "a", 9), (1, "b", 1), (2, "c", 9)])


def test_upsert_preserves_null_keys_and_works_after_retention_cleanup(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    key_cols = ["name", "month"]
    partition_col = col("month")
    first_batch = [(1, None, 1), (1, "a", 1), (2, "b", None)]
    second_batch = [(1, None, 2), *[(1, "a", 2)] * 2]
    with session_option(spark, store_module.RETENTION_SETTING, "0"):
        for changes in ([], first_batch, second_batch, []):
            store.upsert(
                "table", make_entries_df(spark, *changes), key_cols, partition_col
            )
            store.commit()
            assert_rows_equal(store.read("table_changes"), changes)
    table_df = TableStore(spark, str(tmp_path)).read("table")
    assert_rows_equal(
        table_df, make_entries_df(spark, (1, None, 1), (2, "b", None), *second_batch)
    )
    assert not [
        f
        for f in table_df.inputFiles()
        for old_dir in store.superseded_folders()
        if old_dir in f
    ]
    with pytest.raises(AnalysisException):
        store.upsert(
            "table",
            make_entries_df(spark, *first_batch).select(*key_cols),
            key_cols,
            partition_col,
        )


def test_appended_partitions_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store = TableStore(spark, str(tmp_path))
    rows = [(1, "a", 1), (2, "b", 2), (1, "a", 1), (1, "c", 3)]
    for row in rows:
        assert_rows_equal(
            store.append_partitions("table", make_entries_df(spark, row), col("month")),
            [row],
        )
    assert_rows_equal(store.read("table"), rows)
    assert len(store.read("table", [1]).inputFiles()) == 1


def test_patches_replace_and_delete_keys_with_bounded_storage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    previous_store = TableStore(spark, str(tmp_path))
    (previous_run_file,) = previous_store.write(
        "table", make_entries_df(spark, (0, "a", 0)).coalesce(1)
    ).inputFiles()
    previous_store.commit()
    spark.conf.set(store_module.RETENTION_SETTING, "1")
    try:
        store = TableStore(spark, str(tmp_path))
        for n in range(1, 10):
            changes_df = make_entries_df(
                spark, (n, "a", n), (n, "b", None), (n - 2, None, None)
            )
            store.patch("table", changes_df, ["month"])
            store.commit()
            assert len(list((tmp_path / "table").iterdir())) <= 6
    finally:
        spark.conf.unset(store_module.RETENTION_SETTING)
    expected = [(8, "a", 8), (8, "b", None), (9, "a", 9), (9, "b", None)]
    assert_rows_equal(TableStore(spark, str(tmp_path)).read("table"), expected)
    assert_rows_equal(spark.read.parquet(previous_run_file), [(0, "a", 0)])


def test_legacy_state_format_is_rejected(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "1.json").write_text(
        '{"version": 1, "tables": {}, "progress": {}}'
    )
    with pytest.raises(SettingsError, match="another format"):
        TableStore(spark, str(tmp_path))


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(DataValidationError, match="at most 2 things"):
        collect_at_most(spark.range(3), 2, "things")


def test_update_activity_is_resumable_and_idempotent(data, tmp_path):
    def run_job():
        return incremental.update_activity(
            data.log, str(tmp_path), data.settings, n_batches=3
        )

    with stop_at_commit(2), pytest.raises(SimulatedCrash):
        run_job()
    expected = aggregate_lifetime_activity(data.log, data.settings)
    assert_rows_equal(run_job(), expected)
    assert_rows_equal(run_job(), expected)
    with pytest.raises(SettingsError):
        incremental.update_activity(
            data.log, str(tmp_path), Settings(strong_types=["open"])
        )


def test_update_activity_accepts_late_load_and_rejects_split_load(
    spark, data, tmp_path
):
    def run_job(log):
        return incremental.update_activity(log, str(tmp_path), data.settings)

    is_late_load = month("loaded_at") == 4
    initial_files = set(run_job(data.log.filter(~is_late_load)).inputFiles())
    merged_df = run_job(data.log.filter(is_late_load))
    assert_rows_equal(merged_df, aggregate_lifetime_activity(data.log, data.settings))
    assert initial_files < set(merged_df.inputFiles())
    with pytest.raises(DataValidationError, match="same rows every time"):
        run_job(make_log(spark, [Event("second part", day(0), "open")]))


def test_update_current_risk_handles_out_of_order_runs(data, tmp_path):
    scores_df = data.table("saved_scores")
    snapshots = sorted(
        row[0] for row in scores_df.select(SNAPSHOT_COL).distinct().collect()
    )
    on_time_df = scores_df.filter(col(SNAPSHOT_COL) != as_timestamp(snapshots[-2]))
    incremental.update_current_risk(on_time_df, str(tmp_path))
    merged_df = incremental.update_current_risk(scores_df, str(tmp_path))
    assert_matches_sql(merged_df, data.folder, get_plan_sql("upsert_current_risk"))


def test_resent_upload_rewrites_only_one_data_file(spark, tmp_path):
    def run_job(uploads):
        return incremental.merge_uploads(
            make_df(spark, "uploads", uploads), str(tmp_path)
        )

    body = UPLOADS[0][3]
    initial_files = set(
        run_job([(n, f"{n}.csv", day(0), body) for n in range(50)]).inputFiles()
    )
    merged_df = run_job([(99, "7.csv", day(1), body)])
    assert (
        merged_df.count() == 50
        and len(initial_files - set(merged_df.inputFiles()))
        == 1
        < len(initial_files) / 10
    )


def test_labels_are_restated_using_only_new_loads(spark, tmp_path):
    def run_job(*events):
        return incremental.restate_labels(make_log(spark, events), str(tmp_path))

    assert run_job(
        Event("quiet", day(0), "open"), Event("new", day(120), "open")
    ).isEmpty()
    restated_df = run_job(
        Event("quiet", day(100), "open", loaded_at=day(130)),
        Event("new", day(5), "mail_sent", loaded_at=day(130)),
    )
    assert_rows_equal(
        restated_df, [(day(90), "quiet", 1, 0), (day(90), "new", None, 0)]
    )


def test_update_current_risk_is_resumable_and_idempotent(data, tmp_path):
    def run_job():
        return incremental.update_current_risk(
            data.table("saved_scores"), str(tmp_path)
        )

    with stop_at_commit(3), pytest.raises(SimulatedCrash):
        run_job()
    for _ in range(2):
        assert_matches_sql(run_job(), data.folder, get_plan_sql("upsert_current_risk"))


def test_merge_uploads_is_order_independent_and_resumable(spark, data, tmp_path):
    def run_job(uploads):
        return incremental.merge_uploads(
            make_df(spark, "uploads", uploads), str(tmp_path)
        )

    run_job([row for row in UPLOADS if row[0] in (2, 4, 6)])
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        run_job(UPLOADS)
    merged_df = run_job(UPLOADS)
    assert_matches_sql(merged_df, data.folder, get_plan_sql("merge_resent_uploads"))
    assert sorted(run_job(UPLOADS).inputFiles()) == sorted(merged_df.inputFiles())


def test_restate_labels_is_idempotent(spark, data, tmp_path):
    for _ in range(2):
        restated_df = incremental.restate_labels(data.log, str(tmp_path), data.settings)
        assert_matches_sql(
            restated_df, data.folder, get_plan_sql("restate_late_labels")
        )
    store = TableStore(spark, str(tmp_path))
    assert store.read("labels_changes").isEmpty()
    assert {(row.first_label, row[LABEL_COL]) for row in restated_df.collect()} == {
        (1, 0),
        (None, 0),
        (None, 1),
    }
    expected = build_label_history(data.log, data.grid, data.settings)
    assert_rows_equal(
        *(
            df.select(SNAPSHOT_COL, CUSTOMER_COL, LABEL_COL)
            for df in (store.read("labels"), expected)
        )
    )


def test_restate_labels_preserves_snapshot_grid_as_log_grows(spark, data, tmp_path):
    end_marker_df = data.log.filter(f"{CUSTOMER_COL} = 'last'").withColumn(
        "event_time", as_timestamp(day(180))
    )
    incremental.restate_labels(
        filter_events_as_of(data.log, day(180)).union(end_marker_df), str(tmp_path)
    )
    incremental.restate_labels(filter_events_as_of(data.log, day(222.2)), str(tmp_path))
    restated_df = incremental.restate_labels(data.log, str(tmp_path))
    assert_matches_sql(restated_df, data.folder, get_plan_sql("restate_late_labels"))
