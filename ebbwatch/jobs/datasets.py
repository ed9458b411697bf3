"""Jobs that write features, labelled datasets and the pooled training table.

Each table, and each snapshot partition of the pooled table, has a metadata file describing how it
was built. The file is written last, so it also serves as a completion marker.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from ebbwatch.errors import (
    DataValidationError,
    MissingInputError,
    NotEnoughDataError,
    SettingsError,
)
from ebbwatch.functions.numeric import checksum
from ebbwatch.functions.times import days, as_timestamp, parse_iso_datetime
from ebbwatch.models.matrix import align_inputs, build_column_report, build_model_matrix
from ebbwatch.operators.cleaning import require_columns, sanitize_numeric
from ebbwatch.operators.features import build_features
from ebbwatch.operators.labels import attach_labels, churn_aggs
from ebbwatch.operators.pooling import build_pooled_dataset
from ebbwatch.operators.profiling import profile_key_uniqueness
from ebbwatch.operators.snapshots import (
    SnapshotGrid,
    build_calendar_grid,
    build_labelled_grid,
    compute_log_span,
    require_snapshots,
    training_grid,
)
from ebbwatch.schema import (
    AMOUNT_COL,
    CUSTOMER_COL,
    LABEL_COL,
    REQUIRED_COLUMNS,
    SNAPSHOT_COL,
    EVENT_TIME_COL,
)
from ebbwatch.settings import Settings
from ebbwatch.sources import parquet
from ebbwatch.sources.files import exists, read_json, write_json

logger = logging.getLogger(__name__)

# Parquet readers skip files whose names start with an underscore.
_METADATA_FILE = "_snapshot.json"


def write_snapshot_metadata(
    spark: SparkSession,
    table_path: str,
    snapshot: datetime | None,
    settings: Settings,
    **extra_fields: Any,
) -> None:
    """Record a table's snapshot and settings, marking the table as complete."""
    metadata = {SNAPSHOT_COL: snapshot, "settings": asdict(settings), **extra_fields}
    write_json(spark, f"{table_path}/{_METADATA_FILE}", metadata)


def read_snapshot_metadata(spark: SparkSession, table_path: str) -> dict[str, Any]:
    """Read a table's metadata, or return an empty dict if it is incomplete or externally written."""
    if not exists(spark, f"{table_path}/{_METADATA_FILE}"):
        return {}
    metadata = read_json(spark, f"{table_path}/{_METADATA_FILE}")
    snapshot = parse_iso_datetime(metadata[SNAPSHOT_COL])
    settings = Settings(**metadata["settings"])
    return metadata | {SNAPSHOT_COL: snapshot, "settings": settings}


def build_and_write_features(
    log: DataFrame,
    output_path: str,
    settings: Settings = Settings(),
    snapshot: datetime | None = None,
) -> DataFrame:
    """Build and overwrite the feature table, then validate the written data.

    The snapshot defaults to one horizon before the end of the log, the latest that can be labelled.
    """
    snapshot = snapshot or compute_log_span(log).before_end(settings.horizon_days)
    return write_features(
        build_features(log, snapshot, settings), output_path, snapshot, settings
    )


def write_features(
    features: DataFrame, output_path: str, snapshot: datetime | None, settings: Settings
) -> DataFrame:
    """Write precomputed features and validate that each customer has exactly one complete row."""
    written_df = parquet.write_table(features, output_path)
    key_stats = profile_key_uniqueness(written_df).first()
    if key_stats.n_rows != key_stats.n_keys or key_stats.n_incomplete:
        raise DataValidationError(
            f"{output_path} lacks exactly one complete row per customer: {key_stats}"
        )
    write_snapshot_metadata(written_df.sparkSession, output_path, snapshot, settings)
    logger.info(
        "Stored features of %d customers as of %s at %s",
        key_stats.n_rows,
        snapshot,
        output_path,
    )
    return written_df


def build_and_write_dataset(
    log: DataFrame,
    features_path: str,
    output_path: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Label a stored feature table as of its snapshot and overwrite the modelling dataset.

    Fails if the features were built with different settings, or if the log ends within the horizon,
    since customers who have not yet returned would be mislabelled as churned.
    """
    spark = log.sparkSession
    if not (metadata := read_snapshot_metadata(spark, features_path)):
        raise MissingInputError(f"No finished feature table at {features_path}")
    _require_matching_settings(features_path, metadata, settings)
    snapshot = metadata[SNAPSHOT_COL]
    horizon_end = snapshot and snapshot + timedelta(days=settings.horizon_days)
    if (
        horizon_end
        and log.filter(col(EVENT_TIME_COL) >= as_timestamp(horizon_end)).isEmpty()
    ):
        raise NotEnoughDataError(
            f"The labels of {snapshot} need a log that reaches {horizon_end}"
        )
    dataset = attach_labels(
        parquet.read_table(spark, features_path), log, snapshot, settings
    )
    return write_dataset(dataset, output_path, snapshot, settings)


def write_dataset(
    dataset: DataFrame, output_path: str, snapshot: datetime | None, settings: Settings
) -> DataFrame:
    """Write an already labelled dataset and its snapshot metadata."""
    written_df = parquet.write_table(dataset, output_path)
    write_snapshot_metadata(written_df.sparkSession, output_path, snapshot, settings)
    totals = written_df.agg(*churn_aggs("n_rows")).first()
    logger.info(
        "Snapshot %s: %d rows, churn rate %s",
        snapshot,
        totals.n_rows,
        totals.churn_rate,
    )
    return written_df


def _require_matching_settings(
    table_path: str, metadata: dict[str, Any], settings: Settings
) -> None:
    if metadata["settings"] != settings:
        raise SettingsError(
            f"{table_path} was built with other settings: {metadata['settings']}"
        )


def backfill(
    log: DataFrame,
    output_path: str,
    settings: Settings = Settings(),
    rebuild: Collection[datetime] = (),
    keep_calendar: bool = False,
) -> DataFrame:
    """Backfill the pooled training table and return its rows for the log's training snapshots.

    A snapshot is built if it is missing or incomplete, if its source events have changed, or if
    it is listed in `rebuild`, so an interrupted backfill can safely be rerun.

    All snapshots in a table share the same settings and calendar. The calendar is anchored at the
    end of the log. If that has shifted by a fraction of a step, the job fails, unless
    `keep_calendar` is set to extend the existing calendar instead.
    """
    spark = log.sparkSession
    span = compute_log_span(log)
    existing = parquet.list_snapshots(spark, output_path)
    calendar = build_labelled_grid(span, settings)
    if existing and keep_calendar:
        calendar = build_calendar_grid(min(existing), span, settings)
    grid = require_snapshots(training_grid(calendar, settings))
    metadata_by_ts = {
        ts: metadata
        for ts, path in existing.items()
        if (metadata := read_snapshot_metadata(spark, path))
    }
    for metadata in metadata_by_ts.values():
        _require_matching_settings(output_path, metadata, settings)
    if off_calendar := existing.keys() - set(grid.times):
        raise DataValidationError(
            f"{output_path} holds {min(off_calendar)}, which is not on this log's calendar; "
            "keep the stored calendar, or use another folder"
        )

    checksums = _event_checksums(log, grid, settings)
    up_to_date = {
        ts
        for ts, metadata in metadata_by_ts.items()
        if metadata["events"] == checksums[ts]
    }
    pending = [
        number
        for number in grid.numbers
        if grid.time(number) not in up_to_date - set(rebuild)
    ]
    backfill_grid = (
        replace(grid, numbers=range(pending[0], pending[-1] + 1)) if pending else grid
    )
    dataset = build_pooled_dataset(log, backfill_grid, settings)
    if pending:
        parquet.overwrite_snapshots(
            dataset.filter(grid.number_of(SNAPSHOT_COL).isin(pending)), output_path
        )
        partition_paths = parquet.list_snapshots(spark, output_path)
        for ts in map(grid.time, pending):
            write_snapshot_metadata(
                spark, partition_paths[ts], ts, settings, events=checksums[ts]
            )
    logger.info("Built %d of %d snapshots at %s", len(pending), len(grid), output_path)
    return parquet.read_snapshots(spark, output_path, dataset.schema, grid.times)


def _event_checksums(
    log: DataFrame, grid: SnapshotGrid, settings: Settings
) -> dict[datetime, int]:
    """Compute each snapshot's cumulative checksum of the events up to the end of its horizon."""
    first_affected = grid.number_of(col(EVENT_TIME_COL) - days(settings.horizon_days))
    snapshot_number = least(
        greatest(first_affected, lit(grid.numbers.start)), lit(grid.numbers.stop)
    )
    partial_sums = dict(
        log.groupBy(snapshot_number)
        .agg(checksum(*REQUIRED_COLUMNS, AMOUNT_COL))
        .collect()
    )
    return dict(
        zip(
            grid.times,
            accumulate(partial_sums.get(n, 0) for n in grid.numbers),
            strict=True,
        )
    )


def prepare_dataset(
    spark: SparkSession, dataset_path: str, output_dir: str
) -> DataFrame:
    """Turn any stored, labelled dataset into `matrix.parquet` and the list `features.json`.

    Returns what became of each of its columns.
    """
    dataset = require_columns(
        parquet.read_table(spark, dataset_path), [CUSTOMER_COL, LABEL_COL]
    )
    matrix = build_model_matrix(sanitize_numeric(dataset))
    column_report = build_column_report(dataset.columns, matrix)
    feature_cols = [
        row.column_name for row in column_report.collect() if row.feature_pos
    ]
    prepared_df = align_inputs(matrix.drop(SNAPSHOT_COL), feature_cols)
    parquet.write_table(prepared_df, f"{output_dir}/matrix.parquet")
    write_json(spark, f"{output_dir}/features.json", feature_cols)
    return column_report
