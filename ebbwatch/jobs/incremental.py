"""Jobs that update stored tables incrementally, without reprocessing earlier input.

Each job keeps its tables and progress in a `TableStore`, so it can be interrupted at any point and
rerun on the same input: data already applied is skipped, and the rest is applied exactly once,
regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_date

from ebbwatch.errors import DataValidationError
from ebbwatch.functions.numeric import checksum
from ebbwatch.functions.times import date_of, parse_iso_datetime
from ebbwatch.operators import score_runs, uploads
from ebbwatch.operators.activity import aggregate_lifetime_activity
from ebbwatch.operators.cleaning import require_columns
from ebbwatch.operators.labels import build_label_state, build_labels_from_state
from ebbwatch.operators.snapshots import (
    SnapshotGrid,
    update_log_span,
    build_calendar_grid,
    build_labelled_grid,
)
from ebbwatch.runtime import create_local_df
from ebbwatch.schema import (
    AMOUNT_COL,
    CUSTOMER_COL,
    LABEL_COL,
    LOADED_AT_COL,
    PROBABILITY_COL,
    REQUIRED_COLUMNS,
    SNAPSHOT_COL,
)
from ebbwatch.settings import Settings
from ebbwatch.sources.replay import time_batches, time_ranges
from ebbwatch.sources.store import TableStore, get_partition_values

# Number of hash buckets, keyed by file name, for each load of uploads.
FILE_BUCKETS = 16

_UPLOAD_COLUMNS = ("file_name", "upload_id")
_EVENT_COLUMNS = (*REQUIRED_COLUMNS, AMOUNT_COL)
_APPLIED_TABLE = "applied"


def _find_pending_batches(
    store: TableStore, df: DataFrame, batch_col: str, checksum_cols: Sequence[str]
) -> DataFrame:
    """Return the batches (loads or runs), keyed by `batch_col`, that are new or have changed.

    Each has a `checksum`. `was_applied` is true if its key was already applied with different rows.
    """
    require_columns(df, [batch_col])
    incoming = df.groupBy(batch_col).agg(checksum(*checksum_cols).alias("checksum"))
    applied = (
        store.read(_APPLIED_TABLE) if store.has(_APPLIED_TABLE) else incoming.limit(0)
    )
    return store.write(
        "pending",
        incoming.join(applied.toDF(batch_col, "known"), batch_col, "left")
        .filter("checksum IS DISTINCT FROM known")
        .selectExpr(batch_col, "checksum", "known IS NOT NULL AS was_applied"),
    )


def _require_new_batches(pending: DataFrame, batch_col: str) -> DataFrame:
    """Return `pending`, or raise if a batch has a null key or was applied with different rows.

    Rows have no id, so a second part of a load is indistinguishable from a corrected copy of it.
    """
    if invalid_batch := pending.filter(f"was_applied OR {batch_col} IS NULL").first():
        raise DataValidationError(
            f"The rows with {batch_col} {invalid_batch[batch_col]} cannot be applied: each value must be set, "
            "and must come with the same rows every time"
        )
    return pending


def _mark_applied(store: TableStore, batches: DataFrame, batch_col: str) -> None:
    """Upsert loads or runs into the small table that tracks applied batches."""
    applied = batches.drop("was_applied")
    if store.has(_APPLIED_TABLE):
        applied = applied.unionByName(
            store.read(_APPLIED_TABLE).join(batches, batch_col, "left_anti")
        )
    store.write(_APPLIED_TABLE, applied.coalesce(1))


def update_activity(
    events: DataFrame, folder: str, settings: Settings = Settings(), n_batches: int = 1
) -> DataFrame:
    """Merge pending loads into each customer's lifetime activity, and return the updated table.

    `events` only needs to contain the new loads, and only their customers are written. A late load
    is applied when it arrives. Redelivering a load with different rows is an error.
    """
    store = TableStore(events.sparkSession, folder)
    store.pin(settings=settings)
    loads = _require_new_batches(
        _find_pending_batches(store, events, LOADED_AT_COL, _EVENT_COLUMNS),
        LOADED_AT_COL,
    )
    for in_batch in time_ranges(loads, LOADED_AT_COL, n_batches):
        batch = events.filter(in_batch).join(loads, LOADED_AT_COL, "left_semi")
        previous_state = store.read_matching("activity", batch, [CUSTOMER_COL])
        store.patch(
            "activity",
            aggregate_lifetime_activity(batch, settings, previous_state),
            [CUSTOMER_COL],
        )
        _mark_applied(store, loads.filter(in_batch), LOADED_AT_COL)
        store.commit()
    stored = store.read("activity")
    return aggregate_lifetime_activity(events, settings) if stored is None else stored


def update_current_risk(score_history: DataFrame, folder: str) -> DataFrame:
    """Merge pending scoring runs, oldest first, into each customer's current risk.

    A run that arrives out of order is merged according to its snapshot time. Redelivering a run
    with different rows is an error.
    """
    store = TableStore(score_history.sparkSession, folder)
    runs = _require_new_batches(
        _find_pending_batches(
            store, score_history, SNAPSHOT_COL, (CUSTOMER_COL, PROBABILITY_COL)
        ),
        SNAPSHOT_COL,
    )
    for run in runs.orderBy(SNAPSHOT_COL).toLocalIterator():
        scores = score_runs.get_run_scores(score_history, run[SNAPSHOT_COL])
        store.write(
            "current_risk", score_runs.current_risk(scores, store.read("current_risk"))
        )
        _mark_applied(
            store, create_local_df(store.spark, [run], runs.schema), SNAPSHOT_COL
        )
        store.commit()
    stored = store.read("current_risk")
    return (score_runs.current_risk(score_history) if stored is None else stored).drop(
        "previous_time"
    )


def merge_uploads(raw_uploads: DataFrame, folder: str, n_batches: int = 1) -> DataFrame:
    """Store the events from each file's latest valid upload, and return all stored events.

    Uploads may be duplicated or arrive out of order. An upload that is not newer than the stored
    version of its file is skipped without being parsed.
    """
    store = TableStore(raw_uploads.sparkSession, folder)
    for batch in time_batches(raw_uploads, "received_at", n_batches):
        _merge_upload_batch(store, batch)
    return store.read("events").drop("load")


def _file_partition(load_col: str) -> Column:
    return col(load_col) * FILE_BUCKETS + pmod(F.hash("file_name"), lit(FILE_BUCKETS))


def _merge_upload_batch(store: TableStore, batch: DataFrame) -> None:
    """Merge one batch into the events table, partitioned by batch (`load`) and file name bucket.

    Only the partitions that contain a superseded file are rewritten.
    """
    load_id = store.progress.get("load", 0) + 1
    incoming = uploads.get_latest_versions(
        uploads.check_headers(batch).filter("accepted")
    )
    incoming = incoming.withColumn("load", lit(load_id))
    stored_files = store.read("files") if store.has("files") else incoming.limit(0)
    is_newer = "(new.received_at, new.upload_id) > (old.received_at, old.upload_id)"
    new_files = store.write(
        "new_files",
        incoming.alias("new")
        .join(stored_files.alias("old"), "file_name", "left")
        .filter(f"old.load IS NULL OR {is_newer}")
        .selectExpr("new.*", "old.load AS old_load"),
    )
    affected_partitions = get_partition_values(new_files, _file_partition("old_load"))
    if not affected_partitions and store.has("events"):
        return
    affected_partitions.discard(None)

    events = uploads.parse_records(
        batch.join(new_files, "upload_id", "left_semi"), _UPLOAD_COLUMNS
    )
    events = events.withColumn("load", lit(load_id))
    if affected_partitions:
        unchanged_events = store.read("events", affected_partitions).join(
            new_files, "file_name", "left_anti"
        )
        events = events.unionByName(unchanged_events)
    store.write_partitions(
        "events", events, _file_partition("load"), replaced=affected_partitions
    )
    store.patch("files", new_files.drop("old_load"), ["file_name"])
    store.commit(load=load_id)


def restate_labels(
    events: DataFrame, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Correct the stored labels for late-arriving events, and return all labels restated so far.

    A snapshot's labels are first stored as of the end of its horizon. A late event can then reverse
    a churn label, or add a customer who was unknown at the time and so has a null `first_label`.
    The first run that stores labels sets the snapshot calendar for all later runs. After that,
    `events` only needs to contain the new loads, and only their customers' labels are recomputed.
    """
    store = TableStore(events.sparkSession, folder)
    store.pin(settings=settings)
    loads = _find_pending_batches(store, events, LOADED_AT_COL, _EVENT_COLUMNS)
    batch = events.join(loads, LOADED_AT_COL, "left_semi")
    if origin := parse_iso_datetime(store.progress.get("origin")):
        span = update_log_span(store.progress, batch)
        n_matured = build_calendar_grid(origin, span, settings).numbers.stop
        grid = SnapshotGrid(origin, settings.step_days, range(n_matured))
    elif not (
        grid := build_labelled_grid(update_log_span(store.progress, batch), settings)
    ):
        return build_labels_from_state(
            build_label_state(events, grid, settings), grid
        ).limit(0)
    new_snapshots = grid[store.progress.get("n_snapshots", 0) :]
    key_cols = [SNAPSHOT_COL, CUSTOMER_COL]
    partition = unix_date(date_of(SNAPSHOT_COL))

    previous_state = store.read_matching("evidence", batch, [CUSTOMER_COL])
    updated_state = store.patch(
        "evidence",
        build_label_state(batch, grid, settings, previous_state),
        [CUSTOMER_COL],
    )
    matured_labels = build_labels_from_state(
        store.read("evidence") if new_snapshots else updated_state.limit(0),
        new_snapshots,
    )
    initial_labels = matured_labels.filter("first_label IS NOT NULL").withColumn(
        LABEL_COL, col("first_label")
    )
    store.write_partitions("labels", initial_labels, partition)

    revised_labels = build_labels_from_state(
        updated_state, grid[: len(grid) - len(new_snapshots)]
    ).drop("first_label")
    stored_labels = store.read_matching(
        "labels", updated_state, [CUSTOMER_COL]
    ).withColumnRenamed(LABEL_COL, "stored")
    corrections = (
        revised_labels.join(stored_labels, key_cols, "left")
        .unionByName(matured_labels.withColumn("stored", col("first_label")))
        .filter(f"{LABEL_COL} IS DISTINCT FROM stored")
        .select(*key_cols, "first_label", LABEL_COL)
    )
    store.upsert("labels", corrections, key_cols, partition)
    _mark_applied(store, loads, LOADED_AT_COL)
    store.commit(origin=grid.origin, n_snapshots=len(grid))
    return store.read("labels").filter(f"{LABEL_COL} IS DISTINCT FROM first_label")
