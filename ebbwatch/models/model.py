"""Churn model parameters, compact enough to save as a table and to score with in SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Term(NamedTuple):
    """One feature's contribution to the margin: weight * (input - center) / spread."""

    feature: str
    center: float
    spread: float
    weight: float

    @property
    def slope(self) -> float:
        """The coefficient on the unscaled input. A `spread` of 0 is treated as 1."""
        return self.weight / (self.spread or 1.0)


@dataclass(frozen=True)
class Fold:
    """A linear model with probability 1 / (1 + exp(sigmoid_a * margin + sigmoid_b)).

    The default sigmoid is the standard logistic function of an uncalibrated model.
    """

    intercept: float
    terms: tuple[Term, ...]
    sigmoid_a: float = -1.0
    sigmoid_b: float = 0.0

    @property
    def is_calibrated(self) -> bool:
        """Whether the sigmoid was fitted."""
        return (self.sigmoid_a, self.sigmoid_b) != (Fold.sigmoid_a, Fold.sigmoid_b)

    def linear_form(self, input_cols: Sequence[str]) -> tuple[float, list[float]]:
        """Return the margin as a constant and one slope for each of `input_cols`.

        Model features missing from `input_cols` are treated as 0, and unknown inputs are ignored.
        """
        slopes = {term.feature: term.slope for term in self.terms}
        constant = self.intercept - sum(term.slope * term.center for term in self.terms)
        return constant, [slopes.get(name, 0.0) for name in input_cols]


@dataclass(frozen=True)
class ChurnModel:
    """An ensemble that averages its folds' predicted probabilities.

    `raw_inputs` marks a model trained on features that were neither capped nor log-transformed,
    so that scoring always applies the same preprocessing as training.
    """

    folds: tuple[Fold, ...]
    raw_inputs: bool = False

    @property
    def features(self) -> list[str]:
        """The distinct features across all folds, in order of first appearance."""
        return list(
            dict.fromkeys(term.feature for fold in self.folds for term in fold.terms)
        )
