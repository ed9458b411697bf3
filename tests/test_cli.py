"""End-to-end CLI tests, from raw input files to risk lists."""

from __future__ import annotations

import pytest

from ebbwatch.cli import main
from ebbwatch.schema import CUSTOMER_COL
from ebbwatch.sources.store import TableStore
from tests.builders import UPLOADS, Event, day, write_landing_file
from tests.compare import read_csv_records


def run_cli(*args: object) -> int:
    return main([str(arg) for arg in args])


def test_individual_steps_match_run_all(spark, awkward_tables, tmp_path):
    names = (
        "export",
        "log",
        "features",
        "dataset",
        "model",
        "scores",
        "lists",
        "new",
        "all",
    )
    (
        export,
        log,
        features,
        dataset,
        model,
        scores,
        lists,
        score_export_dir,
        run_all_dir,
    ) = (tmp_path / n for n in names)
    commands = [
        (
            "extract",
            f"{awkward_tables}/interactions.parquet",
            export,
            "--run-date",
            "2025-01-01",
        ),
        ("clean", export, log, "--quarantine", tmp_path / "quarantine"),
        ("features", log, features),
        ("dataset", log, features, dataset),
        ("train", log, model, "--event-set", "messaging"),
        ("score", log, model, scores),
        ("risk-lists", scores, lists),
        (
            "score-export",
            export,
            model,
            score_export_dir,
            "--scores",
            tmp_path / "chosen",
        ),
        ("clean", export, run_all_dir / "interactions.parquet", "--multiline"),
        ("run-all", export, run_all_dir, "--multiline", "--event-set", "messaging"),
    ]
    assert [run_cli(*command) for command in commands] == [0] * len(commands)

    assert read_csv_records(tmp_path / "chosen") == read_csv_records(scores)
    ranking = [row[CUSTOMER_COL] for row in read_csv_records(scores)]
    assert len(ranking) == len(set(ranking)) > 50
    for lists_dir in (lists, run_all_dir / "lists"):
        assert [
            row[CUSTOMER_COL] for row in read_csv_records(lists_dir / "with_buckets")
        ] == ranking
    log_dfs = (
        spark.read.parquet(str(path))
        for path in (log, run_all_dir / "interactions.parquet")
    )
    assert len({df.count() for df in log_dfs}) == 1


def test_invalid_input_returns_exit_code_1_and_logs_error(spark, tmp_path, caplog):
    assert run_cli("run-all", tmp_path / "absent.csv", tmp_path / "out") == 1
    assert "absent.csv" in caplog.text and not (tmp_path / "out").exists()
    assert (
        run_cli("run-all", tmp_path / "absent.csv", tmp_path / "out", "--step-days", 0)
        == 1
    )
    assert "must be positive" in caplog.text


def test_plan_command_saves_result(spark, awkward_tables, tmp_path):
    assert (
        run_cli("plan", "log_overview", awkward_tables, "--save", tmp_path / "overview")
        == 0
    )
    assert spark.read.parquet(
        str(tmp_path / "overview")
    ).first().last_event_time == day(270)


def test_merge_uploads_writes_events_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "shop.csv").write_text(UPLOADS[0][3])
    assert run_cli("merge-uploads", tmp_path / "in", tmp_path / "job") == 0
    assert TableStore(spark, str(tmp_path / "job")).read("events").count() == 1


@pytest.mark.parametrize(
    ("command", "extra", "table", "n_rows"),
    [
        ("stream-daily-activity", None, "daily_activity", 2),
        ("stream-windows", None, "trailing_windows", 6),
        ("stream-alerts", None, "alerts", 1),
        ("stream-order-follow", None, "order_follow", 2),
        ("stream-returns", "saved_scores.parquet", "returns", 0),
        ("stream-scores", ".", "scores", 1),
        ("stream-refresh", ".", "model_versions", 0),
    ],
)
def test_stream_commands(
    spark, awkward_tables, tmp_path, command, extra, table, n_rows
):
    write_landing_file(
        tmp_path / "landing", [Event("k", day(0), "open"), Event("k", day(120), "open")]
    )
    extra_args = [f"{awkward_tables}/{extra}"] if extra else []
    assert run_cli(command, tmp_path / "landing", tmp_path / "job", *extra_args) == 0
    assert TableStore(spark, str(tmp_path / "job")).read(table).count() == n_rows
