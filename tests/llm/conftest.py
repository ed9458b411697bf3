"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from ebbwatch.operators import joins


@pytest.fixture
def no_broadcast(monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate a large corpus by treating every table as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "heavy_key_count", lambda spark: 2)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
