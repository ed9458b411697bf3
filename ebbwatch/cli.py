"""Command-line interface: one subcommand per job, each taking its input and output paths."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.errors import EbbwatchError
from ebbwatch.jobs import datasets, end_to_end, incremental, ingest, scoring, training
from ebbwatch.models.model import ChurnModel
from ebbwatch.operators import score_runs
from ebbwatch.plans.catalog import get_all_plans
from ebbwatch.runtime import create_session
from ebbwatch.settings import EVENT_SETS, Settings, event_set
from ebbwatch.sources.csv import read_csv, read_uploads
from ebbwatch.sources.model_store import (
    DEFAULT_MODEL,
    load_model,
    load_models,
    load_settings,
)
from ebbwatch.sources.parquet import read_log, read_table, write_table
from ebbwatch.streaming import activity, alerts, orders, refresh, scores
from ebbwatch.streaming.ingest import start_cleaning
from ebbwatch.streaming.runner import read_log_stream

logger = logging.getLogger("ebbwatch")

Argument = tuple[str, dict[str, Any]]
Handler = Callable[[SparkSession, Namespace], object]

_COMMANDS: dict[str, tuple[Handler, Sequence[Argument]]] = {}


def _argument(name: str, description: str, **options: Any) -> Argument:
    return name, {"help": description, **options}


def _register_command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    """Register a subcommand. The handler's docstring is its help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


_LOG_ARG = _argument("log", "Parquet table of interactions")
_OUTPUT_ARG = _argument("output", "path of the result, which is replaced")
_FOLDER_ARG = _argument("folder", "folder for the job's outputs")
_MULTILINE_ARG = _argument(
    "--multiline", "quoted CSV fields do hold line breaks", action="store_true"
)
_EXPORT_ARGS = (_argument("export", "raw CSV file, folder or pattern"), _MULTILINE_ARG)
_UPLOADS_ARG = _argument(
    "uploads", "folder of delivered CSV files, each with its own header"
)
_ARCHIVE_ARG = _argument("archive", "Parquet table of scoring runs")
_MODEL_ARGS = (
    _argument(
        "model", "folder of saved models; settings recorded there override the options"
    ),
    _argument("--model-name", "the saved model to use", default=DEFAULT_MODEL),
)
_SETTINGS_ARGS = (
    _argument(
        "--event-set",
        "the strong events",
        choices=sorted(EVENT_SETS),
        default="default",
    ),
    _argument(
        "--event-prefix",
        "text that the log puts before the set's type names",
        default="",
    ),
    _argument(
        "--strong-types", "strong event types, instead of a ready-made set", nargs="+"
    ),
    _argument(
        "--horizon-days",
        "silence that means churn",
        type=int,
        default=Settings.horizon_days,
    ),
    _argument(
        "--step-days",
        "distance between snapshots",
        type=int,
        default=Settings.step_days,
    ),
    _argument(
        "--lookback-days",
        "log before a snapshot",
        type=int,
        default=Settings.lookback_days,
    ),
)
_STREAM_ARGS = (
    _argument("landing", "folder in which new files arrive"),
    _FOLDER_ARG,
    _argument("--files-per-batch", "the most files in one batch", type=int),
    _argument(
        "--interval",
        "keep running at an interval such as '5 minutes'; else catch up and stop",
    ),
)


def _settings_from_args(args: Namespace) -> Settings:
    return Settings(
        strong_types=args.strong_types or event_set(args.event_set, args.event_prefix),
        horizon_days=args.horizon_days,
        step_days=args.step_days,
        lookback_days=args.lookback_days,
    )


def _load_model_and_settings(
    spark: SparkSession, args: Namespace
) -> tuple[ChurnModel, Settings]:
    """Load a model and its training settings, falling back to the CLI options if none were saved."""
    model = load_model(spark, args.model, args.model_name)
    return model, load_settings(spark, args.model) or _settings_from_args(args)


def _read_log_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_log_stream(spark, args.landing, args.files_per_batch)


@_register_command(
    "extract",
    _argument("interactions", "Parquet table of all interactions"),
    _OUTPUT_ARG,
    _argument("--run-date", "YYYY-MM-DD; today if left out", type=date.fromisoformat),
)
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Export the last 36 months of incoming interactions as CSV."""
    ingest.extract(
        read_table(spark, args.interactions), args.run_date or date.today(), args.output
    )


@_register_command(
    "clean",
    *_EXPORT_ARGS,
    _OUTPUT_ARG,
    _argument("--quarantine", "also keep the dropped records here"),
)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a raw CSV export into the typed Parquet log."""
    ingest.clean_export(spark, args.export, args.output, args.multiline)
    if args.quarantine:
        ingest.audit_export(
            read_csv(spark, args.export, args.multiline), args.quarantine
        ).show()


@_register_command(
    "ingest-uploads",
    _UPLOADS_ARG,
    _OUTPUT_ARG,
    _argument("refusals", "where to list refused files"),
)
def _ingest_uploads(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files with differing headers into one Parquet log."""
    ingest.ingest_uploads(read_uploads(spark, args.uploads), args.output, args.refusals)


@_register_command(
    "features",
    _LOG_ARG,
    _OUTPUT_ARG,
    _argument(
        "--snapshot",
        "a time; else one horizon before the log ends",
        type=datetime.fromisoformat,
    ),
    *_SETTINGS_ARGS,
)
def _build_features(spark: SparkSession, args: Namespace) -> None:
    """Build and write every customer's features as of one snapshot."""
    datasets.build_and_write_features(
        read_log(spark, args.log), args.output, _settings_from_args(args), args.snapshot
    )


@_register_command(
    "dataset",
    _LOG_ARG,
    _argument("features", "a stored feature table"),
    _OUTPUT_ARG,
    *_SETTINGS_ARGS,
)
def _build_dataset(spark: SparkSession, args: Namespace) -> None:
    """Add churn labels to a stored feature table."""
    datasets.build_and_write_dataset(
        read_log(spark, args.log), args.features, args.output, _settings_from_args(args)
    )


@_register_command(
    "backfill",
    _LOG_ARG,
    _FOLDER_ARG,
    _argument(
        "--rebuild",
        "snapshots to replace",
        type=datetime.fromisoformat,
        nargs="+",
        default=(),
    ),
    _argument(
        "--keep-calendar", "count on from the stored snapshots", action="store_true"
    ),
    *_SETTINGS_ARGS,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing and stale snapshots of the pooled training table."""
    log = read_log(spark, args.log)
    datasets.backfill(
        log, args.folder, _settings_from_args(args), args.rebuild, args.keep_calendar
    )


@_register_command(
    "prepare", _argument("dataset", "any stored labelled dataset"), _FOLDER_ARG
)
def _prepare_dataset(spark: SparkSession, args: Namespace) -> None:
    """Convert a dataset to a numeric model matrix and report why columns were dropped."""
    column_report = datasets.prepare_dataset(spark, args.dataset, args.folder)
    column_report.show(column_report.count(), truncate=False)


@_register_command(
    "train",
    _LOG_ARG,
    _FOLDER_ARG,
    _argument("--single-snapshot", "switch pooling off", action="store_true"),
    _argument(
        "--max-snapshots", "pool only this many recent snapshots", type=int, default=0
    ),
    *_SETTINGS_ARGS,
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the calibrated model."""
    log = read_log(spark, args.log)
    training.train(
        log,
        args.folder,
        _settings_from_args(args),
        not args.single_snapshot,
        args.max_snapshots,
    )


@_register_command(
    "train-baseline", _argument("dataset", "a stored labelled dataset"), _FOLDER_ARG
)
def _train_baseline(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the baseline model using a random split."""
    training.train_baseline(spark, args.dataset, args.folder)


@_register_command(
    "backtest",
    _LOG_ARG,
    _OUTPUT_ARG,
    _argument(
        "--pooled", "train on all earlier snapshots, not just one", action="store_true"
    ),
    _argument(
        "--max-evaluations", "test only this many recent snapshots", type=int, default=0
    ),
    _argument("--min-roc-auc", "fail if any snapshot's ROC AUC is lower", type=float),
    _argument(
        "--min-pr-auc", "fail if any snapshot's average precision is lower", type=float
    ),
    *_SETTINGS_ARGS,
)
def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Run a walk-forward backtest over the snapshots, and write the report as CSV."""
    training.backtest(
        read_log(spark, args.log),
        args.output,
        _settings_from_args(args),
        args.pooled,
        args.max_evaluations,
        args.min_roc_auc,
        args.min_pr_auc,
    )


@_register_command(
    "backtest-saved",
    _LOG_ARG,
    _MODEL_ARGS[0],
    _argument("scores", "Parquet table for all the scores, which is replaced"),
    _OUTPUT_ARG,
    *_SETTINGS_ARGS,
)
def _backtest_saved(spark: SparkSession, args: Namespace) -> None:
    """Score every past snapshot with every saved model, and write the report as CSV."""
    settings = load_settings(spark, args.model) or _settings_from_args(args)
    log = read_log(spark, args.log)
    models = load_models(spark, args.model)
    scoring.backtest_models(log, models, args.scores, args.output, settings)


@_register_command("recalibrate", _LOG_ARG, *_MODEL_ARGS, _FOLDER_ARG, *_SETTINGS_ARGS)
def _recalibrate(spark: SparkSession, args: Namespace) -> None:
    """Recalibrate a model's probabilities on recent churn and save it as a copy."""
    model, settings = _load_model_and_settings(spark, args)
    training.recalibrate(read_log(spark, args.log), model, args.folder, settings)


@_register_command("score", _LOG_ARG, *_MODEL_ARGS, _OUTPUT_ARG, *_SETTINGS_ARGS)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score every customer in a log with a saved model."""
    model, settings = _load_model_and_settings(spark, args)
    scoring.score_log(read_log(spark, args.log), model, args.output, settings)


@_register_command(
    "score-export",
    *_EXPORT_ARGS,
    *_MODEL_ARGS,
    _FOLDER_ARG,
    _argument("--scores", "path for the scores, instead of one in the folder"),
    *_SETTINGS_ARGS,
)
def _score_export(spark: SparkSession, args: Namespace) -> None:
    """Clean a raw CSV export and score its customers with a saved model."""
    model, settings = _load_model_and_settings(spark, args)
    scoring.score_export(
        spark, args.export, model, args.folder, settings, args.multiline, args.scores
    )


@_register_command("risk-lists", _argument("scores", "a score file"), _FOLDER_ARG)
def _export_risk_lists(spark: SparkSession, args: Namespace) -> None:
    """Export the four ranked risk lists from a score file."""
    scoring.export_risk_lists(spark, args.scores, args.folder)


@_register_command("run-all", *_EXPORT_ARGS, _FOLDER_ARG, *_SETTINGS_ARGS)
def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Clean, build features and labels, train, score and export the risk lists."""
    end_to_end.run_all(
        spark, args.export, args.folder, _settings_from_args(args), args.multiline
    )


@_register_command("merge-uploads", _UPLOADS_ARG, _FOLDER_ARG)
def _merge_uploads(spark: SparkSession, args: Namespace) -> None:
    """Merge new files into a stored log; a re-uploaded file replaces its previous version."""
    incremental.merge_uploads(read_uploads(spark, args.uploads), args.folder)


@_register_command("update-activity", _LOG_ARG, _FOLDER_ARG, *_SETTINGS_ARGS)
def _update_activity(spark: SparkSession, args: Namespace) -> None:
    """Merge new loads into each customer's lifetime activity."""
    incremental.update_activity(
        read_log(spark, args.log), args.folder, _settings_from_args(args)
    )


@_register_command("update-risk", _ARCHIVE_ARG, _FOLDER_ARG)
def _update_risk(spark: SparkSession, args: Namespace) -> None:
    """Merge new scoring runs into each customer's current and previous risk."""
    incremental.update_current_risk(read_table(spark, args.archive), args.folder)


@_register_command("restate-labels", _LOG_ARG, _FOLDER_ARG, *_SETTINGS_ARGS)
def _restate_labels(spark: SparkSession, args: Namespace) -> None:
    """Restate stored churn labels to account for late-arriving events."""
    incremental.restate_labels(
        read_log(spark, args.log), args.folder, _settings_from_args(args)
    )


@_register_command("stream-clean", *_STREAM_ARGS, _MULTILINE_ARG)
def _stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw CSV files as they land."""
    start_cleaning(
        spark,
        args.landing,
        args.folder,
        args.files_per_batch,
        args.multiline,
        args.interval,
    ).awaitTermination()


@_register_command("stream-daily-activity", *_STREAM_ARGS)
def _stream_daily_activity(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily event and customer counts per event type."""
    log = _read_log_stream(spark, args)
    activity.start_daily_activity(log, args.folder, args.interval).awaitTermination()


@_register_command("stream-windows", *_STREAM_ARGS, *_SETTINGS_ARGS)
def _stream_windows(spark: SparkSession, args: Namespace) -> None:
    """Maintain each customer's trailing-window counts."""
    activity.start_trailing_windows(
        _read_log_stream(spark, args),
        args.folder,
        _settings_from_args(args),
        args.interval,
    ).awaitTermination()


@_register_command("stream-alerts", *_STREAM_ARGS, *_SETTINGS_ARGS)
def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain an alert for each inactivity period that reaches the churn horizon."""
    log = _read_log_stream(spark, args)
    alerts.start_churn_alerts(
        log, args.folder, _settings_from_args(args), args.interval
    ).awaitTermination()


@_register_command("stream-returns", *_STREAM_ARGS, _ARCHIVE_ARG, *_SETTINGS_ARGS)
def _stream_returns(spark: SparkSession, args: Namespace) -> None:
    """Detect when high-risk customers from the latest scoring run become active again."""
    archive = read_table(spark, args.archive)
    run_time = score_runs.get_latest_run_time(archive)
    run_scores = score_runs.get_run_scores(archive, run_time)
    alerts.start_at_risk_returns(
        _read_log_stream(spark, args),
        run_scores,
        run_time,
        args.folder,
        _settings_from_args(args),
        args.interval,
    ).awaitTermination()


@_register_command("stream-order-follow", *_STREAM_ARGS)
def _stream_order_follow(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily counts of events that are followed by an order."""
    log = _read_log_stream(spark, args)
    orders.start_order_follow(
        log, args.folder, interval=args.interval
    ).awaitTermination()


@_register_command("stream-scores", *_STREAM_ARGS, *_MODEL_ARGS, *_SETTINGS_ARGS)
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Maintain each customer's score and risk bucket."""
    model, settings = _load_model_and_settings(spark, args)
    scores.start_customer_scores(
        _read_log_stream(spark, args), model, args.folder, settings, args.interval
    ).awaitTermination()


@_register_command(
    "stream-refresh",
    *_STREAM_ARGS,
    *_MODEL_ARGS,
    _argument(
        "--min-roc-auc", "floor", type=float, default=refresh.RefreshPolicy.min_roc_auc
    ),
    _argument(
        "--min-pr-auc", "floor", type=float, default=refresh.RefreshPolicy.min_pr_auc
    ),
    _argument(
        "--max-snapshots",
        "train each version on this many recent snapshots; 0 is all",
        type=int,
        default=refresh.RefreshPolicy.max_snapshots,
    ),
    *_SETTINGS_ARGS,
)
def _stream_refresh(spark: SparkSession, args: Namespace) -> None:
    """Retrain as labels mature, and publish the versions that meet the metric thresholds."""
    model, settings = _load_model_and_settings(spark, args)
    policy = refresh.RefreshPolicy(
        args.min_roc_auc, args.min_pr_auc, args.max_snapshots
    )
    refresh.start_model_refresh(
        _read_log_stream(spark, args),
        model,
        args.folder,
        settings,
        policy,
        args.interval,
    ).awaitTermination()


@_register_command(
    "plan",
    _argument(
        "name", "one of: %(choices)s", choices=sorted(get_all_plans()), metavar="name"
    ),
    _argument("warehouse", "folder that holds the tables as <name>.parquet"),
    _argument(
        "--save", "store the result as Parquet here, instead of showing its first rows"
    ),
)
def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a warehouse directory."""
    result = get_all_plans()[args.name](spark, args.warehouse)
    if args.save:
        write_table(result, args.save)
    else:
        result.show(truncate=40)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = ArgumentParser(
        "ebbwatch", description="Customer-retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 for invalid input or a failed check, else 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.handler(create_session(), args)
    except EbbwatchError as error:
        logger.error("%s", error)
        return 1
    return 0
