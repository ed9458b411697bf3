"""Column expressions that map churn probabilities to risk buckets and predicted labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from ebbwatch.schema import PROBABILITY_COL

# Inclusive upper probability bound of each risk bucket.
RISK_BUCKETS = {"low": 0.5, "medium": 0.7, "high": 0.85, "critical": 1.0}
OUTREACH_BUCKETS = ("critical", "high")
DECISION_THRESHOLD = 0.5


def is_probability(column: str = PROBABILITY_COL) -> Column:
    """Check whether a score is in [0, 1]. Returns false for NaN and null for null."""
    return col(column).between(0.0, 1.0)


def risk_bucket(column: str = PROBABILITY_COL) -> Column:
    """Map a score to its risk bucket (upper bound inclusive), or null if it is not in [0, 1]."""
    score = col(column)
    bucket = when(score < 0.0, None)
    for name, upper_bound in RISK_BUCKETS.items():
        bucket = bucket.when(score <= upper_bound, name)
    return bucket


def probability_band(n_bands: int, column: str = PROBABILITY_COL) -> Column:
    """Bin a probability into equal-width bands indexed from 0. The last band includes 1."""
    # Comparing with each edge avoids the rounding error of floor(probability * n_bands).
    return expr(
        " + ".join(
            ["0", *(f"int({column} >= {k} / {n_bands})" for k in range(1, n_bands))]
        )
    )


def predicted_label(
    column: str = PROBABILITY_COL, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the score is at or above the threshold, else 0."""
    return (col(column) >= threshold).cast("int")
