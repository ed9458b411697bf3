"""Tests for the sharded Kneser-Ney model (against a reference model) and perplexity thresholds."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from ebbwatch.llm import ngram_model, plans
from ebbwatch.llm.ngram_model import modified_discounts, train_trigram_model
from ebbwatch.llm.quality import drop_low_quality, score_quality, trusted_documents
from ebbwatch.runtime import create_local_df
from tests.compare import query_duckdb
from tests.executed import executed_plans
from tests.llm.corpus import (
    assert_retained_docs,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)

TRUSTED_TEXTS = [
    *(f"{make_random_text(n, 120)}, Rare{n}." for n in range(60)),
    None,
    "",
]


def tokens(text: str | None) -> list[str]:
    return re.findall(r"\w+|[^\w\s]+", (text or "").lower())


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None]) -> None:
        word_counts = Counter(word for text in texts for word in tokens(text))
        self.known = {word for word, n in word_counts.items() if n > 1}
        self.n_unknown = len(word_counts) - len(self.known)
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for context_length in (2, 1, 0):
            self.discounts[context_length] = modified_discounts(
                Counter(counts.values())
            )
            for ngram, n in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = n
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str | None) -> list[tuple]:
        words = [
            "<s>",
            "<s>",
            *(word if word in self.known else "<unk>" for word in tokens(text)),
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, context: tuple, word: str) -> float:
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.known) + 1)
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        discounts = {
            token: self.discounts[len(context)][min(n, 3)]
            for token, n in counts.items()
        }
        discounted_count = counts.get(word, 0) - discounts.get(word, 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def perplexity(self, text: str | None) -> float | None:
        counts = Counter(self.trigrams(text))
        losses = [
            -math.log(
                self.probability((u, v), w) / (self.n_unknown if w == "<unk>" else 1)
            )
            for u, v, w in counts
        ]
        return (
            math.exp(np.average(losses, weights=list(counts.values())))
            if counts
            else None
        )


def test_discounts_match_hand_computed_values():
    assert modified_discounts([0, 60, 20, 10, 5]) == pytest.approx([0, 0.6, 1.1, 1.8])
    assert modified_discounts([0, 60, 0, 10, 5]).tolist() == [0, 0.5, 1, 1.5]


def test_perplexity_matches_reference_with_many_shards_and_replicas(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 300)
    monkeypatch.setattr(ngram_model, "TASK_TOKENS", 200)
    model = train_trigram_model(make_documents_df(spark, enumerate(TRUSTED_TEXTS)))
    assert model.shards.count() > 20

    rows = [
        *enumerate(
            TRUSTED_TEXTS[:5] + [make_random_text(100 + n, 40) for n in range(400)]
        ),
        *make_edge_case_rows(1000),
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "lang", expr("IF(doc_id % 3 = 0, 'de', NULL)")
    )
    scored_rows = score_quality(docs, model, quantile=0.7).collect()
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS)
    texts = dict(rows)
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row.perplexity == pytest.approx(reference.perplexity(texts[row.doc_id]))
    for lang in ("de", None):
        lang_rows = [row for row in scored_rows if row.lang == lang]
        threshold = np.quantile(
            [row.perplexity for row in lang_rows if row.perplexity], 0.7
        )
        assert all(row.max_perplexity == pytest.approx(threshold) for row in lang_rows)
        assert all(
            row.kept == ((row.perplexity or math.inf) <= threshold) for row in lang_rows
        )


def test_words_outside_broadcast_vocabulary_keep_their_counts(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 300)
    monkeypatch.setattr(ngram_model, "_WORDS_PER_BUCKET", 30, raising=False)
    model = train_trigram_model(make_documents_df(spark, enumerate(TRUSTED_TEXTS)), 5)
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS)
    assert len(reference.known) > 100

    texts = [
        *TRUSTED_TEXTS[:5],
        *(make_random_text(100 + n, 40) for n in range(50)),
        "never seen, Rare3",
        " ",
    ]
    texts_df = create_local_df(spark, enumerate(texts), "key long, text string")
    actual = dict(ngram_model.compute_perplexities(texts_df, model, waves=1).collect())
    assert actual == pytest.approx(
        {n: reference.perplexity(text) for n, text in enumerate(texts[:-1])}
    )


def test_rare_word_lookup_does_not_shuffle_texts(spark):
    texts = dict(zip((0, -(2**63), 2**63 - 1, 7), TRUSTED_TEXTS))
    texts_df = create_local_df(
        spark, [*texts.items(), (1, "")] * 2, "key long, text string"
    )
    with executed_plans(spark) as query_plans:
        model = train_trigram_model(
            make_documents_df(spark, enumerate(TRUSTED_TEXTS)), 5
        )
        actual = ngram_model.compute_perplexities(texts_df, model, waves=1).collect()
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS)
    assert len(actual) == len(texts) and not spark.catalog.listTables(
        pattern="buckets_*"
    )
    assert dict(actual) == pytest.approx(
        {key: reference.perplexity(t) for key, t in texts.items()}
    )
    exchanges = re.findall(r"\(\d+\) Exchange\nInput.*", "".join(query_plans))
    assert exchanges and not [
        exchange for exchange in exchanges if "words#" in exchange
    ]


def test_packed_counts_preserve_large_ids():
    large_id = 2**40
    trigrams = np.array(
        [
            (large_id, 7, 2**21, 1),
            (3, large_id + 1, large_id, 2),
            (large_id, 7, 2**21, 4),
        ]
    ).T
    packed = ngram_model._pack_counts(ngram_model._sum_by_ngram(trigrams))
    expected = [[3, large_id + 1, large_id, 2], [large_id, 7, 2**21, 5]]
    assert ngram_model._unpack_counts(packed).T.tolist() == expected


def test_empty_model_retains_all_documents_with_tokens(spark):
    model = train_trigram_model(make_documents_df(spark, []))
    docs = make_documents_df(spark, make_edge_case_rows(0)).withColumn(
        "lang", lit("en")
    )
    assert_retained_docs(
        drop_low_quality(docs, model), docs, make_edge_case_rows(0)[3:]
    )
    assert score_quality(docs.limit(0), model).isEmpty()


def test_trusted_documents_require_positive_label_and_no_negative_label(spark):
    docs = make_documents_df(spark, [(n, "text") for n in (0, 1, 2, 3, None)])
    rows = [(0, 1), (0, 1), (0, None), (1, 1), (1, 0), (2, None), (None, 1)]
    labels = create_local_df(spark, rows, "doc_id long, quality int")
    assert_retained_docs(trusted_documents(docs, labels), docs, [(0, "text")])


def test_held_out_accuracy(spark, medium_tables):
    scores = plans.quality_scores(spark, medium_tables).toPandas()
    held_out = scores[scores.held_out].merge(
        query_duckdb(medium_tables, "FROM labels"), on="doc_id"
    )
    retention_rate = held_out.groupby("quality").kept.mean()
    assert retention_rate[1] >= 0.97 and retention_rate[0] <= 0.5
