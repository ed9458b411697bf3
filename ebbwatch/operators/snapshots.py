"""Snapshots: the points in time at which customer features and labels are computed."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, sequence, when

from ebbwatch.errors import NotEnoughDataError
from ebbwatch.functions.times import (
    EPOCH,
    TimestampLike,
    parse_iso_datetime,
    period_end,
    period_number,
)
from ebbwatch.schema import EVENT_TIME_COL
from ebbwatch.settings import Settings


@dataclass(frozen=True)
class LogSpan:
    """The first and last event time of a log. Both are None if the log is empty."""

    first: datetime | None
    last: datetime | None

    def before_end(self, days: int) -> datetime | None:
        """Return the timestamp `days` days before the last event."""
        return self.last and self.last - timedelta(days=days)


def compute_log_span(log: DataFrame) -> LogSpan:
    """Collect the first and last event time of the log.

    Snapshot times can then be literals in query plans, which enables predicate pushdown.
    """
    return LogSpan(*log.agg(F.min(EVENT_TIME_COL), F.max(EVENT_TIME_COL)).first())


def update_log_span(progress: dict[str, Any], batch: DataFrame) -> LogSpan:
    """Extend the span stored in a job's `progress` to cover `batch`.

    The span's `last` timestamp is the reference time for customer recency.
    """
    batch_span = compute_log_span(batch)
    stored_times = [parse_iso_datetime(time) for time in progress.get("span", [])]
    times = [
        time for time in (*stored_times, batch_span.first, batch_span.last) if time
    ]
    span = LogSpan(min(times, default=None), max(times, default=None))
    progress["span"] = [time and time.isoformat() for time in (span.first, span.last)]
    return span


@dataclass(frozen=True)
class SnapshotGrid:
    """Evenly spaced snapshots, oldest first. Snapshot n is n steps after `origin`."""

    origin: datetime
    step_days: int
    numbers: range

    @classmethod
    def ending_at(
        cls, end_time: datetime | None, step_days: int, count: int
    ) -> SnapshotGrid:
        """Create a grid of `count` snapshots, numbered from 0 and ending at `end_time`."""
        if end_time is None or count < 1:
            return cls(EPOCH, step_days, range(0))
        return cls(
            end_time - timedelta(days=step_days * (count - 1)), step_days, range(count)
        )

    def __len__(self) -> int:
        return len(self.numbers)

    def __getitem__(self, key: slice) -> SnapshotGrid:
        """Return a slice of this grid, preserving snapshot numbers."""
        return replace(self, numbers=self.numbers[key])

    def until(self, end_time: datetime) -> SnapshotGrid:
        """Return this grid truncated or extended up to `end_time`."""
        last_number = (end_time - self.origin) // timedelta(days=self.step_days)
        return replace(self, numbers=range(self.numbers.start, last_number + 1))

    def time(self, number: int) -> datetime:
        """Return the timestamp of the given snapshot number."""
        return self.origin + timedelta(days=self.step_days * number)

    @property
    def times(self) -> list[datetime]:
        """The timestamps of all snapshots."""
        return [self.time(number) for number in self.numbers]

    def time_of(self, number: Column) -> Column:
        """Convert a snapshot number column to a timestamp column."""
        return period_end(number, self.origin, self.step_days)

    def number_of(self, time: TimestampLike) -> Column:
        """Return the number of the first snapshot at or after `time`, ignoring the grid bounds."""
        return period_number(time, self.origin, self.step_days)

    def between(self, first: Column, last: Column | None = None) -> Column:
        """Return an array of the grid's numbers from `first` to `last`, or null if there are none.

        If `last` is null or omitted, it defaults to the latest snapshot.
        """
        first = greatest(first, lit(self.numbers.start)).cast("int")
        max_number = lit(self.numbers.stop - 1)
        last = max_number if last is None else least(last, max_number).cast("int")
        return when(first <= last, sequence(first, last))


def build_calendar_grid(
    origin: datetime, span: LogSpan, settings: Settings, grace_days: int = 0
) -> SnapshotGrid:
    """Build the grid of snapshots aligned to `origin` with enough data for features and labels.

    The log must cover the full lookback before each snapshot and the horizon plus `grace_days`
    after it.
    """
    if span.last is None:
        return SnapshotGrid(origin, settings.step_days, range(0))
    step = timedelta(days=settings.step_days)
    earliest = span.first + timedelta(days=settings.lookback_days)
    latest = span.before_end(settings.horizon_days + grace_days)
    numbers = range(-((origin - earliest) // step), (latest - origin) // step + 1)
    return SnapshotGrid(origin, settings.step_days, numbers)


def build_labelled_grid(span: LogSpan, settings: Settings) -> SnapshotGrid:
    """Build the calendar grid ending exactly one horizon before the last event, numbered from 0."""
    label_cutoff = span.before_end(settings.horizon_days)
    count = len(build_calendar_grid(label_cutoff or EPOCH, span, settings))
    return SnapshotGrid.ending_at(label_cutoff, settings.step_days, count)


def training_grid(
    grid: SnapshotGrid, settings: Settings, max_snapshots: int = 0
) -> SnapshotGrid:
    """Return the snapshots whose labels are complete as of the latest one, the test holdout.

    `max_snapshots` limits the result to the most recent snapshots; 0 means no limit.
    """
    return grid[: -settings.steps_per_horizon][-max_snapshots:]


def require_snapshots(grid: SnapshotGrid) -> SnapshotGrid:
    """Return the training grid, or raise `NotEnoughDataError` if it is empty."""
    if not grid:
        raise NotEnoughDataError(
            "No training snapshot fits: the log must span the lookback and two label horizons"
        )
    return grid
