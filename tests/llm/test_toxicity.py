"""Tests for toxicity scoring. The toxic terms are made-up words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm import plans
from ebbwatch.llm.toxicity import Training, drop_toxic, score_toxicity, train_toxicity
from ebbwatch.runtime import create_local_df
from tests.compare import query_duckdb
from tests.llm.corpus import (
    WORDS,
    assert_retained_docs,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    add_clashing_columns,
)

# A toxic bigram whose individual words are non-toxic.
PHRASE = f"{WORDS[4]} {WORDS[5]}"


def make_toxic_text(seed: int, toxic_terms: list[str], n_words: int = 150) -> str:
    words = make_non_toxic_text(seed, n_words).split()
    for term in toxic_terms:
        words.insert(random.Random(seed + len(words)).randrange(len(words)), term)
    return " ".join(words)


def make_non_toxic_text(seed: int, n_words: int = 150) -> str:
    return make_random_text(seed, n_words).replace(PHRASE, WORDS[0])


def labels(spark, rows):
    return add_clashing_columns(create_local_df(spark, rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def model(spark):
    term_factories = [
        lambda n: "grobnak",
        lambda n: PHRASE,
        lambda n: f"snurg{WORDS[n % 100]}",
    ]
    toxic_texts = [
        make_toxic_text(n, [term_factories[n % 3](n + 25 * k) for k in range(4)])
        for n in range(90)
    ]
    # A passage duplicated across toxic documents should have no more weight than one occurrence.
    toxic_texts = [f"this is a quotation here {text}" for text in toxic_texts]
    texts = [*toxic_texts, *(make_non_toxic_text(100 + n) for n in range(300))]
    label_rows = [(n, int(n < 90)) for n in range(390)]
    docs = make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows(1000)])
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (1000, 0),
        (1001, 0),
        (1005, 0),
        (9999, 1),
    ]
    return train_toxicity(
        docs, labels(spark, label_rows + edge_case_labels), Training(max_examples=250)
    )


def test_detects_toxic_words_phrases_and_unseen_inflections(spark, model):
    cases = {
        make_toxic_text(500, ["GROBNAK!"] * 4): True,
        make_toxic_text(501, [PHRASE] * 5): True,
        make_toxic_text(
            502, ["snurgling", "snurged", "snurgs", "snurgy", "snurgo"]
        ): True,
        make_non_toxic_text(503, 10_000) + " grobnak," * 300: True,
        make_non_toxic_text(504) + " quotation" * 5: False,
        make_toxic_text(505, [f"unseen{n}" for n in range(50)]): False,
        make_toxic_text(506, ["grobnak"], 3000): False,
    }
    scored_rows = (
        score_toxicity(make_documents_df(spark, enumerate(cases)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored_rows] == list(cases.values())
    assert scored_rows[0].toxic_log_likelihood > scored_rows[0].ordinary_log_likelihood


@pytest.mark.parametrize("context", [WORDS[4], WORDS[20], "unseen"])
def test_conditional_probabilities_sum_to_one_for_both_classes(model, context):
    extra_words = "grobnak this is a quotation here twice over".split()
    vocabulary = [*WORDS, *(f"snurg{word}" for word in WORDS), *extra_words]
    joint_log_probs = (
        model.compare(pa.array([f"{context} {word}" for word in vocabulary]))[:2] * 2
    )
    context_log_probs = model.compare(pa.array([context]))[:2]
    assert np.exp(joint_log_probs - context_log_probs).sum(axis=1) == pytest.approx(
        [1, 1], abs=0.01
    )


def test_neutral_text_margin_is_independent_of_length(model):
    margins = model.compare(pa.array([f"{WORDS[20]} " * n for n in (0, 1, 50, 5000)]))[
        2
    ]
    assert margins == pytest.approx([margins[0]] * 4)


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = make_documents_df(
        spark, [*make_edge_case_rows(0), (50, make_toxic_text(1, ["grobnak"] * 5))]
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())
    assert_retained_docs(drop_toxic(docs, model), docs, make_edge_case_rows(0))
    assert drop_toxic(make_documents_df(spark, []), model).isEmpty()


def test_single_class_training_yields_zero_scores(spark):
    docs = make_documents_df(spark, [(0, "grobnak"), (1, None)])
    model = train_toxicity(docs, labels(spark, [(0, 1)]))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0, 0]


def test_held_out_accuracy_without_label_leakage(spark, medium_tables, tmp_path):
    plans.read_corpus_table(spark, medium_tables).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = plans.read_corpus_table(spark, medium_tables, "labels")
    split_labels_df = labels_df.withColumn("held_out", plans.is_held_out())
    flipped_labels_df = split_labels_df.selectExpr(
        "doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    scores = plans.toxicity_scores(spark, str(tmp_path)).toPandas()
    held_out = scores[scores.held_out].merge(
        query_duckdb(medium_tables, "FROM labels"), on="doc_id"
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.8 and positive_rate[0] <= 0.02
