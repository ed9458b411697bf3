"""Access to the retailer's tables, each stored as `<name>.parquet` in one folder."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.errors import MissingInputError
from ebbwatch.operators.metrics import get_valid_predictions
from ebbwatch.operators.snapshots import (
    LogSpan,
    SnapshotGrid,
    build_labelled_grid,
    compute_log_span,
    training_grid,
)
from ebbwatch.runtime import collect_at_most
from ebbwatch.schema import EVENT_TYPE_COL
from ebbwatch.settings import Settings
from ebbwatch.sources.files import require_path
from ebbwatch.sources.parquet import read_log, read_table

# Columns that identify a model's test run in `holdout_scores`.
TEST_RUN_KEYS = ("model_name", "test_snapshot")

_MAX_EVENT_SET_ROWS = 10_000


class Warehouse:
    """The tables in a folder and the default snapshots derived from its event log.

    Properties load their data on first access and cache it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.path(name))

    @cached_property
    def log(self) -> DataFrame:
        """The `interactions` table with incomplete rows dropped."""
        return read_log(self.spark, self.path("interactions"))

    @cached_property
    def predictions(self) -> DataFrame:
        """The deduplicated rows of `holdout_scores` that have a label and a probability."""
        return get_valid_predictions(self.table("holdout_scores"), TEST_RUN_KEYS)

    @cached_property
    def event_sets(self) -> dict[str, list[str]]:
        """A mapping from each set name in `event_sets` to its event types."""
        df = self.spark.read.schema(
            f"set_name string, {EVENT_TYPE_COL} string"
        ).parquet(require_path(self.spark, self.path("event_sets"), "event sets"))
        types_by_set = defaultdict(list)
        for name, event_type in sorted(
            set(collect_at_most(df, _MAX_EVENT_SET_ROWS, "set members"))
        ):
            types_by_set[name].append(event_type)
        return dict(types_by_set)

    def event_set(self, name: str) -> list[str]:
        """Return the event types in the named set."""
        if name not in self.event_sets:
            raise MissingInputError(f"No event set named {name!r} in {self.folder}")
        return self.event_sets[name]

    @cached_property
    def settings(self) -> Settings:
        """The default settings, using the `default` event set as the strong event types."""
        return Settings(strong_types=self.event_set("default"))

    @cached_property
    def span(self) -> LogSpan:
        """The time range of the log."""
        return compute_log_span(self.log)

    @property
    def snapshot(self) -> datetime | None:
        """The latest snapshot whose labels are known."""
        return self.span.before_end(self.settings.horizon_days)

    @property
    def grid(self) -> SnapshotGrid:
        """All snapshots whose labels are known."""
        return build_labelled_grid(self.span, self.settings)

    @property
    def training_grid(self) -> SnapshotGrid:
        """The snapshots available for training when the latest is held out for testing."""
        return training_grid(self.grid, self.settings)
