"""Test evaluation metrics and risk buckets against hand-computed values."""

from __future__ import annotations

import math

import pytest
from ebbwatch.operators import metrics, risk
from ebbwatch.runtime import create_local_df
from ebbwatch.schema import RISK_BUCKET_COL, LABEL_COL, PROBABILITY_COL
from tests.compare import assert_rows_equal


@pytest.fixture
def scored(spark):
    """Return labelled scores with a tie across classes and one score exactly at the threshold."""
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.3, 1), (0.1, 0)]
    return create_local_df(spark, rows, f"{PROBABILITY_COL} double, {LABEL_COL} int")


def test_ranking_metrics(scored):
    assert_rows_equal(
        metrics.compute_ranking_metrics(scored), [(3, 3, 13 / 18, 34 / 45)]
    )


def test_ranking_metrics_with_one_class(scored):
    assert_rows_equal(
        metrics.compute_ranking_metrics(scored.filter(f"{LABEL_COL} = 1")),
        [(3, 0, None, 1.0)],
    )
    assert_rows_equal(
        metrics.compute_ranking_metrics(scored.filter(f"{LABEL_COL} = 0")),
        [(0, 3, None, None)],
    )


def test_confusion_matrix_and_classification_report(scored):
    confusion_df = metrics.compute_confusion_matrix(scored)
    assert_rows_equal(confusion_df, [(1, 2, 1, 2)])
    assert_rows_equal(
        metrics.build_classification_report(confusion_df),
        [
            ("0", 0.5, 1 / 3, 0.4, 3),
            ("1", 0.5, 2 / 3, 4 / 7, 3),
            ("accuracy", None, None, 0.5, 6),
            ("macro avg", 0.5, 0.5, 17 / 35, 6),
            ("weighted avg", 0.5, 0.5, 17 / 35, 6),
        ],
    )


@pytest.mark.parametrize(
    ("floors", "passed"),
    [
        ((None, None), True),
        ((0.7, 0.8), True),
        ((0.71, None), False),
        ((None, 0.81), False),
    ],
)
def test_quality_gate_fails_only_strictly_below_threshold(spark, floors, passed):
    report_df = create_local_df(
        spark, [(0.7, 0.9), (None, 0.8)], "roc_auc double, pr_auc double"
    )
    assert_rows_equal(
        metrics.evaluate_quality_gate(report_df, [], *floors), [(2, 0.7, 0.8, passed)]
    )


def test_risk_buckets_include_upper_bound(spark):
    expected = {
        "low": [0.0, 0.5],
        "medium": [0.500001, 0.7],
        "high": [0.700001, 0.85],
        "critical": [0.850001, 1.0],
        None: [-0.1, 1.1, math.nan, math.inf, None],
    }
    rows = [(score, bucket) for bucket, scores in expected.items() for score in scores]
    bucketed_df = risk.with_risk_bucket(
        create_local_df(spark, rows, f"{PROBABILITY_COL} double, due string")
    )
    assert all(row[RISK_BUCKET_COL] == row.due for row in bucketed_df.collect())


def test_bucket_counts_include_empty_buckets(spark):
    counts_df = risk.count_customers_by_bucket(
        create_local_df(spark, [(0.9,)], f"{PROBABILITY_COL} double")
    )
    empty_buckets = [(bucket, 0, 0.0) for bucket in ("low", "medium", "high")]
    assert_rows_equal(counts_df, [*empty_buckets, ("critical", 1, 1.0)])
