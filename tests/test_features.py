"""Test snapshots, features and labels against hand-computed cases and a brute-force reference."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from ebbwatch.errors import (
    DataValidationError,
    MissingInputError,
    NotEnoughDataError,
    SettingsError,
)
from ebbwatch.jobs import datasets
from ebbwatch.models.matrix import (
    align_inputs,
    drop_constant_inputs,
    build_model_matrix,
)
from ebbwatch.operators import activity, features, labels
from ebbwatch.operators.pooling import (
    build_dataset_from_periods,
    build_pooled_dataset,
    summarize_periods,
)
from ebbwatch.operators.snapshots import (
    LogSpan,
    SnapshotGrid,
    build_labelled_grid,
    training_grid,
)
from ebbwatch.schema import CUSTOMER_COL, LABEL_COL, SNAPSHOT_COL
from ebbwatch.settings import EVENT_SETS, Settings, event_set
from ebbwatch.sources.parquet import list_snapshots, overwrite_snapshots
from ebbwatch.sources.warehouse import Warehouse
from tests import brute_force
from tests.builders import Event, at, make_edge_case_events, day, make_log
from tests.compare import assert_rows_equal

EVENTS = make_edge_case_events()
SIMPLE_SETTINGS = Settings(strong_types=("click", "view", "order"))
NOON = at("2024-04-01 12:00")
BOUNDARY_EVENTS = [
    Event("edges", at("2024-03-02 12:00"), "click"),
    Event("edges", at("2024-03-02 13:00"), "view"),
    Event("edges", at("2024-04-01 08:00"), "view"),
    Event("edges", NOON, "click"),
    Event("edges", at("2024-05-01 12:00"), "click"),
    Event("buyer", at("2024-01-02 12:00"), "order", amount=100.0),
    Event("buyer", at("2024-01-20 12:00"), "order", amount=50.0),
    Event("buyer", at("2024-03-17 13:00"), "order"),
    Event("buyer", at("2024-04-10"), "error"),
    Event("weak", at("2024-03-30"), "error"),
    Event("future", at("2024-04-02"), "click"),
    Event("lapsed", at("2024-02-01 12:00"), "view"),
    Event("lapsed", at("2024-02-08 12:00"), "click"),
    Event("lapsed", at("2024-02-08 12:00"), "order", amount=20.0),
]


@pytest.fixture(scope="module")
def log(spark, awkward_tables):
    return Warehouse(spark, awkward_tables).log


@pytest.mark.parametrize("pooled", [False, True])
def test_boundary_cases_match_hand_computed_values(spark, pooled):
    log = make_log(spark, BOUNDARY_EVENTS)
    if pooled:
        dataset = build_pooled_dataset(
            log, SnapshotGrid.ending_at(NOON, 30, 1), SIMPLE_SETTINGS
        ).drop(SNAPSHOT_COL)
    else:
        dataset = features.build_labelled_dataset(log, NOON, SIMPLE_SETTINGS)
    assert_rows_equal(
        dataset.select(
            [name for name in dataset.columns if not name.startswith("cnt_")]
        ),
        [
            (
                "edges",
                0,
                3,
                4,
                4,
                2,
                2,
                2,
                0,
                0.0,
                0.0,
                3 / 5,
                4 / 5,
                2 / 30,
                0,
                0,
                1,
                0,
            ),
            (
                "buyer",
                14,
                1,
                1,
                2,
                1,
                1,
                2,
                2,
                150.0,
                75.0,
                1 / 2,
                1 / 3,
                1 / 30,
                0,
                0,
                1,
                1,
            ),
            ("weak", 999, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 1),
            (
                "lapsed",
                53,
                0,
                2,
                3,
                0,
                1,
                2,
                1,
                20.0,
                20.0,
                0.0,
                1 / 2,
                0.0,
                1,
                1,
                1,
                1,
            ),
        ],
    )


@pytest.mark.parametrize(
    "settings",
    [
        Settings(),
        Settings(strong_types=("open", "click"), step_days=7, horizon_days=10),
        Settings(strong_types=("open", "order"), step_days=45, windows=(10, 64, 135)),
        Settings(strong_types=("", "order"), step_days=100, horizon_days=45),
    ],
    ids=["default", "weekly-without-orders", "uneven-windows", "step-beyond-windows"],
)
def test_pooled_and_single_snapshot_datasets_match_brute_force(log, settings):
    grid = build_labelled_grid(LogSpan(day(0), day(270)), settings)
    expected = [
        (s, *row)
        for s in grid.times
        for row in brute_force.dataset(EVENTS, s, settings)
    ]
    assert len(grid) > 1
    assert_rows_equal(build_pooled_dataset(log, grid, settings), expected)
    assert_rows_equal(
        labels.build_label_history(log, grid, settings).select(
            SNAPSHOT_COL, CUSTOMER_COL, LABEL_COL
        ),
        [(*row[:2], row[-1]) for row in expected],
    )
    snapshot = grid.times[0]
    snapshot_df = features.build_labelled_dataset(log, snapshot, settings)
    assert_rows_equal(snapshot_df, brute_force.dataset(EVENTS, snapshot, settings))


def test_n_day_window_can_span_n_plus_one_dates(spark):
    log = make_log(spark, [Event("k", day(n / 8), "click") for n in range(800)])
    assert_rows_equal(
        activity.compute_window_activity(log),
        [("k", w, 8 * w, w + 1) for w in (30, 60, 90)],
    )


def test_standalone_recency_is_negative_for_future_events(spark):
    recency_df = activity.compute_recency(
        make_log(spark, [Event("k", day(0.5), "click")]), day(0)
    )
    assert recency_df.first().recency_days == -1


def test_future_events_do_not_leak_into_features(spark, log):
    history_df = make_log(
        spark, [e for e in EVENTS if e.event_time and e.event_time <= day(150)]
    )
    assert_rows_equal(
        *(features.build_features(df, day(150), Settings()) for df in (log, history_df))
    )


def test_compaction_preserves_features_for_later_snapshots(log):
    settings = Settings()
    counts_df = features.to_additive_counts(
        log.filter(f"event_time <= TIMESTAMP_NTZ '{day(200)}'"), settings
    )
    compacted_df = features.compact_tallies(counts_df, day(200), settings)
    assert compacted_df.count() < counts_df.count() / 2
    for snapshot in (day(200), day(233.3)):
        assert_rows_equal(
            *(
                features.build_features_from_counts(df, snapshot, settings)
                for df in (compacted_df, counts_df)
            )
        )


def test_merged_period_summaries_match_full_build(spark, log):
    settings = Settings()
    grid = SnapshotGrid.ending_at(day(240), 30, 4)
    partial_df = summarize_periods(
        make_log(spark, EVENTS[::2]), grid.origin, 30, settings
    )
    merged_df = summarize_periods(
        make_log(spark, EVENTS[1::2]), grid.origin, 30, settings, partial_df
    )
    assert_rows_equal(
        build_dataset_from_periods(merged_df, grid, settings),
        build_pooled_dataset(log, grid, settings),
    )


def test_event_types_support_special_characters(spark):
    settings = Settings(strong_types=("a.b", "it's `odd`"), windows=(30,))
    log = make_log(
        spark, [Event("k", day(0), "it's `odd`"), Event("other", day(0), "a.b")]
    )
    pooled_df = build_pooled_dataset(
        log, SnapshotGrid.ending_at(day(1), 30, 1), settings
    )
    for dataset in (features.build_labelled_dataset(log, day(1), settings), pooled_df):
        non_constant_df = drop_constant_inputs(build_model_matrix(dataset)).drop(
            SNAPSHOT_COL
        )
        assert non_constant_df.columns == [
            CUSTOMER_COL,
            LABEL_COL,
            "cnt_a.b_last_30d",
            "cnt_it's `odd`_last_30d",
        ]


def test_align_inputs_orders_features_and_zero_fills_missing_ones(spark):
    matrix_df = build_model_matrix(
        features.build_features(make_log(spark, BOUNDARY_EVENTS), NOON, SIMPLE_SETTINGS)
    )
    assert_rows_equal(
        align_inputs(matrix_df, ["retired", "recency_days"]),
        [
            ("edges", 0.0, 0.0),
            ("buyer", 0.0, 14.0),
            ("weak", 0.0, 365.0),
            ("lapsed", 0.0, 53.0),
        ],
    )


def test_grid_includes_snapshot_at_lookback_boundary():
    assert build_labelled_grid(LogSpan(day(0), day(150)), Settings()).times == [
        day(90),
        day(120),
    ]
    shorter_span = LogSpan(day(0) + timedelta(microseconds=1), day(150))
    assert build_labelled_grid(shorter_span, Settings()).times == [day(120)]
    assert not build_labelled_grid(LogSpan(None, None), Settings())


def test_training_labels_end_before_the_test_snapshot():
    weekly_settings = Settings(step_days=7)
    grid = build_labelled_grid(LogSpan(day(0), day(300)), weekly_settings)
    assert grid.times[-1] == day(270)
    assert training_grid(grid, weekly_settings, max_snapshots=2).times == [
        day(228),
        day(235),
    ]


def test_short_log_raises_not_enough_data(spark, tmp_path):
    log = make_log(spark, BOUNDARY_EVENTS)
    with pytest.raises(NotEnoughDataError, match="No training snapshot"):
        datasets.backfill(log, str(tmp_path / "pooled"), SIMPLE_SETTINGS)
    with pytest.raises(NotEnoughDataError):
        labels.summarize_time_split(
            log, SnapshotGrid.ending_at(NOON, 30, 1), SIMPLE_SETTINGS
        )


def test_dataset_uses_snapshot_from_stored_features(log, tmp_path):
    features_path = str(tmp_path / "features")
    output_path = str(tmp_path / "dataset")
    with pytest.raises(MissingInputError):
        datasets.build_and_write_dataset(log, features_path, output_path)
    datasets.build_and_write_features(log, features_path, snapshot=day(100.5))
    expected = brute_force.dataset(EVENTS, day(100.5), Settings())
    assert_rows_equal(
        datasets.build_and_write_dataset(log, features_path, output_path), expected
    )


def test_backfill_fills_missing_snapshots_and_rebuilds_only_affected_partitions(
    spark, log, tmp_path
):
    def list_partition_files() -> dict[str, set[str]]:
        partition_dirs = sorted(tmp_path.glob(f"{SNAPSHOT_COL}=*"))
        return {
            path.name: {file.name for file in path.iterdir()} for path in partition_dirs
        }

    grid = SnapshotGrid.ending_at(day(210), 30, 5)
    full_df = build_pooled_dataset(log, grid, Settings())
    partial_df = full_df.filter(grid.number_of(col(SNAPSHOT_COL)).isin(0, 2)).limit(5)
    overwrite_snapshots(partial_df, str(tmp_path))

    assert_rows_equal(datasets.backfill(log, str(tmp_path)), full_df)
    files_before = list_partition_files()
    assert sorted(list_snapshots(spark, str(tmp_path))) == grid.times

    assert_rows_equal(
        datasets.backfill(log, str(tmp_path), rebuild=[day(120)]), full_df
    )
    changed = [
        files != files_before[name] for name, files in list_partition_files().items()
    ]
    assert changed == [False, True, False, False, False]

    files_before, updated_log = list_partition_files(), log.union(
        make_log(spark, [Event("late", day(200), "open")])
    )
    assert_rows_equal(
        datasets.backfill(updated_log, str(tmp_path)),
        build_pooled_dataset(updated_log, grid, Settings()),
    )
    changed = [
        files != files_before[name] for name, files in list_partition_files().items()
    ]
    assert changed == [False, False, False, True, True]


def test_backfill_enforces_stored_settings_and_snapshot_grid(spark, log, tmp_path):
    datasets.backfill(log, str(tmp_path))
    with pytest.raises(SettingsError, match="other settings"):
        datasets.backfill(log, str(tmp_path), Settings(EVENT_SETS["messaging"]))
    extended_log = log.union(make_log(spark, [Event("k", day(301), "open")]))
    with pytest.raises(DataValidationError, match="calendar"):
        datasets.backfill(extended_log, str(tmp_path))
    expected = build_pooled_dataset(
        extended_log, SnapshotGrid.ending_at(day(240), 30, 6), Settings()
    )
    assert_rows_equal(
        datasets.backfill(extended_log, str(tmp_path), keep_calendar=True), expected
    )
    assert spark.read.parquet(str(tmp_path)).count() == expected.count()


def test_dataset_rejects_incomplete_label_horizon_and_mismatched_settings(
    log, tmp_path
):
    features_path = str(tmp_path / "features")
    output_path = str(tmp_path / "dataset")
    datasets.build_and_write_features(log, features_path, snapshot=day(241))
    with pytest.raises(NotEnoughDataError, match="need a log that reaches"):
        datasets.build_and_write_dataset(log, features_path, output_path)
    with pytest.raises(SettingsError, match="other settings"):
        datasets.build_and_write_dataset(
            log, features_path, output_path, Settings(["open"], horizon_days=7)
        )


def test_builtin_event_sets_match_warehouse(spark, small_tables):
    stored_event_sets = Warehouse(spark, small_tables).event_sets
    assert {
        name: tuple(types) for name, types in stored_event_sets.items()
    } == EVENT_SETS


def test_event_set_prefix_is_not_applied_to_orders():
    assert {"order", "mail_open"} <= set(event_set("default", prefix="mail_"))


def test_event_types_differing_only_in_case_are_valid_for_labels_but_not_features(
    spark,
):
    settings = Settings(strong_types=("open", "OPEN"))
    log = make_log(spark, [Event("k", day(0), "open"), Event("k", day(1), "OPEN")])
    assert_rows_equal(labels.build_labels(log, day(0), settings), [("k", 1, 0)])
    with pytest.raises(ValueError, match="more than case"):
        features.build_features(log, day(0), settings)


@pytest.mark.parametrize(
    "invalid", [{"strong_types": ()}, {"windows": (0,)}, {"step_days": 0}]
)
def test_invalid_settings_are_rejected(invalid):
    with pytest.raises(ValueError):
        Settings(**invalid)
