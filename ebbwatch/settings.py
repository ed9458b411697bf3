"""Settings for activity event types, feature windows, snapshots and the churn horizon."""

from __future__ import annotations

import math
from dataclasses import dataclass

from ebbwatch.errors import SettingsError

# Predefined sets of "strong" event types: those that count as customer activity.
EVENT_SETS: dict[str, tuple[str, ...]] = {
    "default": (
        "block_bounce",
        "cancel",
        "click",
        "open",
        "order",
        "sessions_content_category",
        "sessions_content_tag",
        "sessions_content_url",
        "sessions_purchase",
        "sessions_view",
        "webchannel_click",
    ),
    "browsing": (
        "open",
        "sessions_cart_update",
        "sessions_content_category",
        "sessions_content_tag",
        "sessions_content_url",
        "sessions_purchase",
        "sessions_view",
        "webchannel_click",
    ),
    "messaging": (
        "block_bounce",
        "cancel",
        "click",
        "hard_bounce",
        "open",
        "order",
        "sessions_view",
        "unsub",
    ),
    "all": (
        "block_bounce",
        "cancel",
        "click",
        "hard_bounce",
        "open",
        "order",
        "sessions_cart_update",
        "sessions_category_view",
        "sessions_content_category",
        "sessions_content_tag",
        "sessions_content_title",
        "sessions_content_url",
        "sessions_purchase",
        "sessions_view",
        "soft_bounce",
        "unsub",
        "webchannel_click",
        "webchannel_show",
    ),
}

ORDER_TYPE = "order"
WINDOWS = (30, 60, 90)


def event_set(name: str, prefix: str = "") -> tuple[str, ...]:
    """Return a predefined event set with the tracking tool's `prefix` added to each event type.

    Orders come from the shop system rather than the tracking tool, so they are not prefixed.
    """
    return tuple(
        event_type if event_type == ORDER_TYPE else prefix + event_type
        for event_type in EVENT_SETS[name]
    )


@dataclass(frozen=True)
class Settings:
    """Configuration for churn labels and features. A day is a fixed 24-hour interval.

    Attributes:
        strong_types: Event types that count as activity, for both features and labels.
        order_type: The event type whose amounts count as revenue.
        windows: Lengths of the trailing feature windows, in days.
        inactivity_thresholds: Days without activity beyond which an inactivity flag is set.
        horizon_days: A customer churns if no strong event occurs within this many days after a
            snapshot.
        step_days: Interval between consecutive training snapshots.
        lookback_days: Minimum event history required before a snapshot.
    """

    strong_types: tuple[str, ...] = EVENT_SETS["default"]
    order_type: str = ORDER_TYPE
    windows: tuple[int, ...] = WINDOWS
    inactivity_thresholds: tuple[int, ...] = (14, 30)
    horizon_days: int = 30
    step_days: int = 30
    lookback_days: int = 90

    def __post_init__(self) -> None:
        for name in ("strong_types", "windows", "inactivity_thresholds"):
            object.__setattr__(self, name, tuple(sorted(set(getattr(self, name)))))
        if not self.strong_types or not self.windows:
            raise SettingsError(
                "At least one strong event type and one window are needed"
            )
        if (
            min(*self.windows, self.horizon_days, self.step_days) < 1
            or self.lookback_days < 0
        ):
            raise SettingsError(
                "Windows, horizon and step must be positive, lookback at least 0"
            )

    @property
    def steps_per_horizon(self) -> int:
        """Number of snapshot steps until a snapshot's labels are fully observed."""
        return math.ceil(self.horizon_days / self.step_days)
