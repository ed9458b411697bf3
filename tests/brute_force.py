"""Brute-force reference implementations of the library's computations in plain Python and NumPy."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from ebbwatch.settings import Settings
from tests.builders import Event


def dataset(
    events: Iterable[Event], snapshot: datetime, settings: Settings
) -> list[tuple]:
    """Return the key, features and label of each customer known as of the snapshot."""
    valid_events = [event for event in events if None not in event[:3]]
    customer_keys = {
        event.external_customerkey
        for event in valid_events
        if event.event_time <= snapshot
    }
    strong_events = [
        event
        for event in valid_events
        if event.interaction_type in settings.strong_types
    ]
    return [
        (
            key,
            *_compute_feature_row(
                [e for e in strong_events if e.external_customerkey == key],
                snapshot,
                settings,
            ),
        )
        for key in customer_keys
    ]


def _compute_feature_row(
    strong_events: list[Event], snapshot: datetime, settings: Settings
) -> list:
    past_events = [e for e in strong_events if e.event_time <= snapshot]
    windows = [
        [e for e in past_events if (snapshot - e.event_time).days < w]
        for w in settings.windows
    ]
    active_days = [len({e.event_time.date() for e in window}) for window in windows]
    recency = min(((snapshot - e.event_time).days for e in past_events), default=None)
    amounts = [
        e.amount for e in past_events if e.interaction_type == settings.order_type
    ]
    amounts = [
        amount for amount in amounts if amount is not None and not math.isnan(amount)
    ]
    revenue = sum(amounts, 0.0) if math.isfinite(sum(amounts)) else 0.0
    horizon_end = snapshot + timedelta(settings.horizon_days)
    return [
        999 if recency is None else recency,
        *map(len, windows),
        *active_days,
        *(
            sum(e.interaction_type == t for e in w)
            for w in windows
            for t in settings.strong_types
        ),
        len(amounts),
        revenue,
        revenue / max(len(amounts), 1),
        *(len(short) / (len(long) + 1) for short, long in pairwise(windows)),
        active_days[0] / settings.windows[0],
        *(
            int((recency or 0) > threshold)
            for threshold in settings.inactivity_thresholds
        ),
        int(recency is not None),
        int(not any(snapshot < e.event_time <= horizon_end for e in strong_events)),
    ]


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    pairwise_signs = np.sign(
        scores[labels == 1][:, None] - scores[labels == 0][None, :]
    )
    return float((pairwise_signs.mean() + 1) / 2)


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


class LogLossObjective(NamedTuple):
    """Mean log loss with an elastic net penalty over standardized, non-constant features."""

    inputs: pd.DataFrame
    labels: np.ndarray
    strength: float
    l1_ratio: float = 0.0
    balanced: bool = False

    @property
    def names(self) -> list[str]:
        return [name for name in self.inputs if self.inputs[name].nunique() > 1]

    def design(self, df: pd.DataFrame) -> np.ndarray:
        train_df = self.inputs[self.names]
        scaled_df = (df[train_df.columns] - train_df.mean()) / train_df.std(ddof=0)
        return np.column_stack([scaled_df.to_numpy(float), np.ones(len(df))])

    @property
    def row_weights(self) -> np.ndarray:
        class_freq = np.where(
            self.labels == 1, self.labels.mean(), 1 - self.labels.mean()
        )
        return (0.5 / class_freq if self.balanced else np.ones(len(class_freq))) / len(
            class_freq
        )

    def value(self, margins: np.ndarray, weights: np.ndarray) -> float:
        loss = self.row_weights @ np.logaddexp(
            0, np.where(self.labels == 1, -margins, margins)
        )
        penalty = self.l1_ratio * np.abs(weights) + (1 - self.l1_ratio) / 2 * weights**2
        return float(loss + self.strength * penalty.sum())

    def solve(self) -> np.ndarray:
        """Fit coefficients by IRLS with half steps, using a quadratic upper bound on |w|."""
        x = self.design(self.inputs)
        row_weights = self.row_weights
        w = np.full(x.shape[1], 1e-2)
        for _ in range(80):
            p = logistic(x @ w)
            ridge = self.strength * (
                1 - self.l1_ratio + self.l1_ratio / (np.abs(w) + 1e-9)
            )
            ridge[-1] = 0
            hessian = (x.T * (row_weights * p * (1 - p))) @ x + np.diag(ridge)
            w -= (
                np.linalg.solve(
                    hessian, x.T @ (row_weights * (p - self.labels)) + ridge * w
                )
                / 2
            )
        return w

    def minimum(self) -> float:
        w = self.solve()
        return self.value(self.design(self.inputs) @ w, w[:-1])

    def margins(self, df: pd.DataFrame) -> np.ndarray:
        """Return the fitted model's margins, rounded so that identical rows tie."""
        return (self.design(df) @ self.solve()).round(9)


def fit_platt_scaling(labels: np.ndarray, margins: np.ndarray) -> tuple[float, float]:
    """Fit and return (a, b) for the calibrated probability 1 / (1 + exp(a * margin + b))."""
    n_churned = labels.sum()
    n_active = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_churned + 1) / (n_churned + 2), 1 / (n_active + 2)
    )
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(2)
    for _ in range(200):
        p = logistic(x @ w)
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (p - targets)) / 2
    return float(-w[0]), float(-w[1])
