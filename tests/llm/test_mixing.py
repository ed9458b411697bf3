"""Tests for raking (iterative proportional fitting) a corpus to target proportions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ebbwatch.llm.mixing import (
    MixtureAxis,
    Mixture,
    keyword_topic,
    mark_sample,
    rake,
    sample,
    word_count,
)
from ebbwatch.runtime import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_retained_docs,
    make_documents_df,
    make_edge_case_rows,
)


def make_token_counts_df(spark, rows):
    return create_local_df(spark, rows, "level0 string, level1 string, tokens long")


def test_sampling_rates_match_reference_proportional_fitting(spark, either_join):
    token_counts = np.array([[700, 300], [400, 600]])
    mixture = Mixture(
        [MixtureAxis("a", {"0": 3, "1": 1}), MixtureAxis("b", exponent=0)],
        0.2,
        tolerance=1e-2,
    )
    counts_df = make_token_counts_df(
        spark, [(str(a), str(b), int(n)) for (a, b), n in np.ndenumerate(token_counts)]
    )
    expected = token_counts.astype(float)
    for _ in range(50):
        expected *= np.array([[300], [100]]) / expected.sum(axis=1, keepdims=True)
        expected *= 200 / expected.sum(axis=0)
    actual_rates = [
        row.probability for row in sorted(rake(counts_df, mixture).collect())
    ]
    assert actual_rates == pytest.approx((expected / token_counts).ravel(), abs=1e-3)


def test_fully_samples_undersized_level_and_excludes_unlisted_level(spark):
    rows = [
        ("small", "x", 10),
        ("large", "x", 600),
        (None, "x", 300),
        ("unlisted", "x", 90),
    ]
    mixture = Mixture(
        [MixtureAxis("a", {"small": 2, "large": 2, None: 1}), MixtureAxis("b")],
        budget=0.31,
    )
    rates_df = rake(make_token_counts_df(spark, rows), mixture).select(
        "level0", "probability"
    )
    assert_rows_equal(
        rates_df, [("small", 1.0), ("large", 1 / 3), (None, 1 / 3), ("unlisted", 0.0)]
    )


def test_conflicting_targets_log_warning(spark, caplog):
    axes = [MixtureAxis("a", {"p": 9, "q": 1}), MixtureAxis("b", {"p": 1, "q": 1})]
    rates_df = rake(
        make_token_counts_df(spark, [("p", "p", 50), ("q", "q", 50)]),
        Mixture(axes, 0.1, max_sweeps=2),
    )
    assert [row.probability for row in rates_df.collect()] == [0.1, 0.1]
    assert "not all met" in caplog.text


def test_sample_matches_target_marginals_on_three_correlated_axes(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', string(id % 4)) AS source",
        "IF(id % 6 = 0 OR id % 5 = 0, 'de', 'en') AS lang",
        "IF(id % 7 < 2, 'news', NULL) AS topic",
        "10 + id % 11 AS n",
    )
    axes = [
        MixtureAxis("source", exponent=0),
        MixtureAxis("lang", {"de": 2, "en": 3}),
        MixtureAxis("topic", exponent=0),
    ]
    sampled_pdf = (
        mark_sample(docs_df, Mixture(axes, budget=0.3), "n")
        .where("selected")
        .toPandas()
    )
    assert sampled_pdf.n.sum() == pytest.approx(0.3 * 15 * 60_000, rel=0.03)
    for axis, targets in {
        "source": [0.2] * 5,
        "lang": [0.4, 0.6],
        "topic": [0.5, 0.5],
    }.items():
        shares = sampled_pdf.groupby(axis, dropna=False).n.sum() / sampled_pdf.n.sum()
        assert shares.tolist() == pytest.approx(targets, abs=0.015)


def test_full_budget_retains_all_edge_case_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows(0)).withColumn(
        "probability", lit("own")
    )
    mixture = Mixture(
        [MixtureAxis(keyword_topic()), MixtureAxis(col("doc_id") % 2)], budget=1
    )
    assert_retained_docs(
        sample(docs_df, mixture, word_count()), docs_df, make_edge_case_rows(0)
    )


def test_topics_and_word_counts(spark):
    docs_df = make_documents_df(
        spark, [(0, 'COPYRIGHT x = "1"'), (1, "write  to\na@b.test"), (2, None)]
    )
    result_df = docs_df.select(keyword_topic(), word_count())
    assert_rows_equal(result_df, [("legal", 4), ("contact", 3), ("general", 0)])


def test_empty_table(spark):
    assert sample(
        make_documents_df(spark, []), Mixture([MixtureAxis("text")]), word_count()
    ).isEmpty()
