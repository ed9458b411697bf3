"""Fault injection for simulating a job crash at commit time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from ebbwatch.sources.store import TableStore


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(commit_number: int, after: bool = False) -> Iterator[None]:
    """Raise `SimulatedCrash` before the given commit (1-based), or after it if `after` is set."""
    original_commit = TableStore.commit
    call_counter = count(1)

    def failing_commit(store: TableStore, **progress: object) -> None:
        should_crash = next(call_counter) == commit_number
        if after or not should_crash:
            original_commit(store, **progress)
        if should_crash:
            raise SimulatedCrash

    with patch.object(TableStore, "commit", failing_commit):
        yield
