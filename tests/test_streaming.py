"""Tests that streaming jobs handle late-arriving rows and apply each batch exactly once."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ebbwatch.errors import SettingsError
from ebbwatch.models.model import ChurnModel, Fold, Term
from ebbwatch.operators import joins
from ebbwatch.operators.features import build_labelled_dataset
from ebbwatch.operators.metrics import compute_ranking_metrics
from ebbwatch.runtime import session_option
from ebbwatch.schema import CUSTOMER_COL, LOG_COLUMNS
from ebbwatch.settings import Settings
from ebbwatch.sources.store import TableStore
from ebbwatch.streaming import activity, alerts, ingest, orders, scores
from ebbwatch.streaming.runner import read_log_stream
from tests.brute_force import logistic
from tests.builders import Event, day, make_df, write_landing_file
from tests.compare import assert_rows_equal
from tests.executed import executed_plans
from tests.failures import stop_at_commit

RECENCY_MODEL = ChurnModel((Fold(0.0, (Term("recency_days", 0.0, 100.0, 1.0),)),))
FREQUENCY_MODEL = ChurnModel((Fold(0.0, (Term("n_events_last_90d", 0.0, 1.0, 1.0),)),))
INCOMPLETE_EVENTS = (
    Event(None, day(0), "open"),
    Event("k", None, "open"),
    Event("k", day(0), None),
)


@pytest.fixture
def feed(spark, tmp_path):
    """Write events to the landing directory, run a job on all available input, and return one of its tables."""

    def run(start_job, table, *events):
        if events:
            write_landing_file(tmp_path / "landing", events)
        job_dir = str(tmp_path / "job")
        start_job(
            read_log_stream(spark, str(tmp_path / "landing")), folder=job_dir
        ).awaitTermination()
        return TableStore(spark, job_dir).read(table)

    return run


@pytest.mark.parametrize("after", [False, True], ids=["before-commit", "after-commit"])
@pytest.mark.parametrize(
    ("start", "table", "second_count"),
    [
        (activity.start_daily_activity, activity.DAILY_ACTIVITY, 2),
        (orders.start_order_follow, orders.ORDER_FOLLOW, 0),
    ],
    ids=["state-in-spark", "state-in-tables"],
)
def test_interrupted_batch_is_applied_exactly_once(
    feed, start, table, second_count, after
):
    click = Event("a", day(0), "click")
    feed(start, table, click)
    with stop_at_commit(1, after), pytest.raises(StreamingQueryException):
        feed(start, table, click, Event("b", day(0), "click"))
    assert_rows_equal(
        feed(start, table, click), [(day(0).date(), "click", 4, second_count)]
    )


@pytest.mark.parametrize("table", ["trailing_windows", "alerts", "returns", "scores"])
def test_crash_recovery_does_not_change_results(spark, feed, table):
    saved_scores = make_df(spark, "saved_scores", [("k", 0.9, day(-1))])
    # The calendar snapshots nearest to these events are at midnight, 17 and 47 days after day 0.
    start_job, expected = {
        "trailing_windows": (
            partial(activity.start_trailing_windows, settings=Settings(windows=[30])),
            [(day(16.75), "k", 2, 1), (day(46.75), "k", 1, 1)],
        ),
        "alerts": (alerts.start_churn_alerts, [("k", day(0), day(30), day(40))]),
        "returns": (
            partial(
                alerts.start_at_risk_returns, scores=saved_scores, scored_at=day(-1)
            ),
            [("k", "critical", day(0), 3)],
        ),
        "scores": (
            partial(scores.start_customer_scores, model=FREQUENCY_MODEL),
            [("k", day(40), 0.8, "high")],
        ),
    }[table]
    feed(start_job, table, Event("k", day(0), "open"))
    with stop_at_commit(1), pytest.raises(StreamingQueryException):
        feed(start_job, table, Event("k", day(0), "open"), Event("k", day(40), "open"))
    with stop_at_commit(1, after=True), pytest.raises(StreamingQueryException):
        feed(start_job, table)
    assert_rows_equal(feed(start_job, table), expected)


def test_daily_activity_does_one_state_lookup_per_event_unless_tracking_state_size(
    spark, tmp_path
):
    def run_and_get_dedup_metrics(customers):
        write_landing_file(
            tmp_path / "landing", [Event(key, day(0), "open") for key in customers]
        )
        log = read_log_stream(spark, str(tmp_path / "landing"))
        query = activity.start_daily_activity(log, str(tmp_path / "job"))
        query.awaitTermination()
        return next(
            op
            for op in query.lastProgress.stateOperators
            if op.operatorName == "dedupe"
        )

    assert run_and_get_dedup_metrics("aab").customMetrics["rocksdbGetCount"] == 3
    assert spark.conf.get(activity.STATE_SIZE_SETTING, None) is None
    with session_option(spark, activity.STATE_SIZE_SETTING, "true"):
        assert run_and_get_dedup_metrics("bc").numRowsTotal == 3
    assert run_and_get_dedup_metrics("cd").numRowsUpdated == 1


def test_daily_activity_counts_duplicate_and_late_rows_but_drops_incomplete_rows(feed):
    run = partial(feed, activity.start_daily_activity, activity.DAILY_ACTIVITY)
    assert run(*INCOMPLETE_EVENTS).isEmpty()
    open_event = Event("k", day(0), "open")
    run(open_event, open_event, Event("k", day(9), "Open"))
    assert_rows_equal(
        run(open_event, Event("", day(0), "open"), *INCOMPLETE_EVENTS),
        [(day(0).date(), "open", 4, 2), (day(9).date(), "Open", 1, 1)],
    )


def test_trailing_windows_count_duplicate_and_late_rows_but_drop_incomplete_rows(feed):
    start_job = partial(
        activity.start_trailing_windows, settings=Settings(windows=[30])
    )
    run = partial(feed, start_job, activity.TRAILING_WINDOWS)
    assert run(*INCOMPLETE_EVENTS).isEmpty()
    open_event = Event("k", day(1), "open")
    run(open_event, open_event, Event("", day(1), "open"))
    assert_rows_equal(
        run(
            Event("k", day(40), "open"), Event("k", day(0), "open"), *INCOMPLETE_EVENTS
        ),
        [(day(16.75), "k", 3, 2), (day(16.75), "", 1, 1), (day(46.75), "k", 1, 1)],
    )


def test_trailing_windows_write_one_file_per_small_snapshot(feed):
    events = (Event(str(n), day(0), "open") for n in range(50))
    windows_df = feed(
        activity.start_trailing_windows, activity.TRAILING_WINDOWS, *events
    )
    assert windows_df.count() == 150 and len(windows_df.inputFiles()) == 3


def test_small_batch_does_not_rewrite_existing_alert_files(spark, feed):
    run = partial(feed, alerts.start_churn_alerts, alerts.ALERTS)
    initial_files = set(
        run(*(Event(str(n), day(n), "open") for n in range(100))).inputFiles()
    )
    alerts_df = run(Event("0", day(100), "open"))
    assert alerts_df.count() == 71 and initial_files < set(alerts_df.inputFiles())
    appended_df = spark.read.parquet(*set(alerts_df.inputFiles()) - initial_files)
    assert_rows_equal(appended_df.select(CUSTOMER_COL).distinct(), [("0",), ("70",)])


def test_redundant_order_does_not_rewrite_files(feed):
    run = partial(
        feed, orders.start_order_follow, "orders", Event("k", day(1), "order")
    )
    assert sorted(run().inputFiles()) == sorted(run().inputFiles())


def test_alerts_are_raised_closed_and_retracted(feed):
    run = partial(feed, alerts.start_churn_alerts, alerts.ALERTS)
    assert run(
        Event("k", day(0), "open"), Event("clock", day(29), "mail_sent")
    ).isEmpty()
    assert_rows_equal(
        run(Event("clock", day(30), "mail_sent")), [("k", day(0), day(30), None)]
    )
    assert_rows_equal(
        run(Event("k", day(60), "open")), [("k", day(0), day(30), day(60))]
    )
    assert_rows_equal(
        run(Event("k", day(5), "click")), [("k", day(5), day(35), day(60))]
    )
    assert run(Event("k", day(30), "click")).isEmpty()


def test_event_followed_by_order_counts_once_regardless_of_arrival_order(feed):
    def run(*events):
        counts = feed(orders.start_order_follow, orders.ORDER_FOLLOW, *events).collect()
        return {row.interaction_type: (row.n_events, row.n_followed) for row in counts}

    assert run(Event("k", day(0), "early"), Event("k", day(300), "order")) == {
        "early": (1, 0)
    }
    expected = {"early": (1, 1), "late": (1, 1)}
    assert run(Event("k", day(7), "order"), Event("k", day(293), "late")) == expected
    assert run(Event("k", day(1), "order"), Event("k", day(294), "order")) == expected


def test_events_are_stored_and_matched_to_later_orders_without_shuffle(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    run = partial(feed, orders.start_order_follow, orders.ORDER_FOLLOW)
    with executed_plans(spark) as plans:
        run(Event("k", day(0), "click"), Event("k", day(0), "click"))
        newer_orders = (Event(str(n), day(30), "order") for n in range(50))
        counts = run(Event("k", day(7), "order"), *newer_orders)
    assert_rows_equal(counts, [(day(0).date(), "click", 2, 2)])
    event_write_plans = [
        plan for plan in plans if re.search(r"Arguments: file:\S+/job/events/", plan)
    ]
    assert len(event_write_plans) == 2 and "Exchange" not in "".join(event_write_plans)
    customer_shuffle_plans = [
        plan for plan in plans if f"hashpartitioning({CUSTOMER_COL}" in plan
    ]
    assert customer_shuffle_plans and "/job/events/" not in "".join(
        customer_shuffle_plans
    )


def test_late_event_moves_customer_return_time_earlier(spark, feed):
    saved_scores = make_df(
        spark, "saved_scores", [("k", 0.9, day(0)), ("calm", 0.7, day(0))]
    )
    start_job = partial(
        alerts.start_at_risk_returns, scores=saved_scores, scored_at=day(0)
    )
    run = partial(feed, start_job, alerts.RETURNS)
    assert run(Event("k", day(0), "open"), Event("calm", day(1), "open")).isEmpty()
    assert_rows_equal(run(Event("k", day(9), "open")), [("k", "critical", day(9), 1)])
    assert_rows_equal(run(Event("k", day(2), "click")), [("k", "critical", day(2), 2)])
    with pytest.raises(SettingsError):
        feed(partial(start_job, scored_at=day(5)), alerts.RETURNS)


def test_inactive_customers_are_rescored_as_event_time_advances(feed):
    run = partial(
        feed, partial(scores.start_customer_scores, model=RECENCY_MODEL), scores.SCORES
    )
    assert_rows_equal(run(Event("k", day(0), "open")), [("k", day(0), 0.5, "low")])
    assert_rows_equal(
        run(Event("other", day(200), "open")),
        [
            ("k", day(200), float(logistic(2.0)), "critical"),
            ("other", day(200), 0.5, "low"),
        ],
    )


def test_cleaning_processes_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    landing_dir.mkdir()
    for key in ("a", "b"):
        lines = [
            ",".join(LOG_COLUMNS),
            f" {key},2024-01-01,open,,,,",
            f"{key},never,open,,,,",
        ]
        (landing_dir / f"{key}.csv").write_text("\n".join(lines))
        ingest.start_cleaning(spark, str(landing_dir), str(job_dir)).awaitTermination()
    cleaned_df = spark.read.parquet(str(job_dir / ingest.PROCESSED_TABLE))
    assert_rows_equal(cleaned_df.select(CUSTOMER_COL), [("a",), ("b",)])


def test_cleaning_resumes_after_invalid_header_is_fixed(spark, tmp_path):
    def run(header: str) -> None:
        (tmp_path / "landing" / "b.csv").write_text(f"{header}\nb,2024-01-01,open,,,,")
        ingest.start_cleaning(
            spark, f"{tmp_path}/landing", f"{tmp_path}/job"
        ).awaitTermination()

    header = ",".join(LOG_COLUMNS)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(f"{header}\na,2024-01-01,open,,,,")
    with pytest.raises(StreamingQueryException):
        run(header.replace("shop", "ship"))
    run(header)
    cleaned_df = spark.read.parquet(f"{tmp_path}/job/{ingest.PROCESSED_TABLE}")
    assert_rows_equal(cleaned_df.select(CUSTOMER_COL), [("a",), ("b",)])
