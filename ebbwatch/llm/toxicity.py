"""Toxicity scoring with two class-conditional Kneser-Ney language models.

Each class has an interpolated model that backs off from bigram to unigram, then to the word stem,
and finally to counts pooled across both classes. An n-gram keeps class-specific counts only if it
is significantly more frequent in toxic text. All other n-grams, including every rare one, pass
their counts to the lower order, as in Kneser pruning (Siivola et al., 2007). They therefore get the
same estimate in both models, so sampling noise in a long text cannot outweigh a few toxic terms.

A document's margin is its toxic minus its ordinary log-likelihood per token. A logistic regression
fitted on the training examples calibrates the margin into a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from ebbwatch.llm.frames import configure_python_workers, text_or_empty
from ebbwatch.llm.tokens import (
    Tokens,
    extend_hash,
    find_sorted_indices,
    hash_strings,
    split_words_and_punctuation,
    text_chunks,
)
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.runtime import materialize_as_parquet
from ebbwatch.sources.files import scratch_folder

_CLASSES = ("ordinary", "toxic")
_DISCOUNT = 0.75
_STEM_LETTERS = 5
_ASSUMED_VOCAB_SIZE = 10**7
_RIDGE = 0.01


@dataclass(frozen=True)
class Training:
    """Training hyperparameters for the toxicity model.

    Attributes:
        max_examples: Maximum labelled documents per class, sampled whole by a hash of their id.
        max_entries: Maximum entries per lookup table, which bounds the model size.
        min_evidence: Minimum likelihood-ratio statistic for an n-gram to keep per-class counts.
        min_ratio: Minimum toxic-to-ordinary frequency ratio that the n-gram must also reach.
        length_prior: Number of neutral pseudo-tokens added when computing the margin, so that a
            single ambiguous word does not flag a short text as toxic.
    """

    max_examples: int = 3000
    max_entries: int = 200_000
    min_evidence: float = 20.0
    min_ratio: float = 5.0
    length_prior: int = 100


@dataclass(frozen=True)
class _LookupTable:
    """Maps sorted hashes to per-class values. The last row is the default for unknown hashes."""

    keys: np.ndarray
    values: np.ndarray

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[find_sorted_indices(self.keys, hashes)]


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models and the logistic calibration that maps their margin to a score.

    P(w | v) = pairs[v, w] + pair_backoff[v] * (words[w] + stem_weights[stem of w] * shared[w])
    """

    pairs: _LookupTable
    pair_backoff: _LookupTable
    words: _LookupTable
    stem_weights: _LookupTable
    shared: _LookupTable
    length_prior: int
    slope: float = 0.0
    intercept: float = -np.inf

    def compare(self, texts: pa.Array) -> np.ndarray:
        """Return a (3, n_texts) array: ordinary and toxic log-likelihood per token, and margin."""
        tokens = split_words_and_punctuation(texts)
        words, stems = _type_hashes(tokens)
        unigram_probs = (
            self.words[words] + self.stem_weights[stems] * self.shared[words]
        )
        backoff = self.pair_backoff[np.append(0, words)][
            tokens.previous(tokens.ids + 1)
        ]
        token_hashes = words[tokens.ids]
        bigram_probs = self.pairs[
            extend_hash(tokens.previous(token_hashes), token_hashes)
        ]
        log_probs = np.log(bigram_probs + backoff * unigram_probs[tokens.ids])
        log_likelihoods = np.array(
            [tokens.sum_by_text(column) for column in log_probs.T]
        )
        neutral_log_weights = np.log(self.stem_weights.values[-1])
        ordinary, toxic = (
            log_likelihoods + self.length_prior * neutral_log_weights[:, None]
        )
        margin = (toxic - ordinary) / np.maximum(tokens.lengths + self.length_prior, 1)
        return np.vstack((log_likelihoods / np.maximum(tokens.lengths, 1), margin))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    Rows with a null label or id are ignored, duplicate rows count once, and a document with both
    labels is treated as toxic. If either class has no examples, the model scores every text 0.
    """
    configure_python_workers(docs.sparkSession)
    with scratch_folder(docs.sparkSession, "toxicity") as scratch_dir:
        doc_labels = (
            labels.filter("toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("label"))
        )
        doc_labels = materialize_as_parquet(
            doc_labels.join(docs.select("doc_id"), "doc_id", "semi"), scratch_dir
        )
        hash_ordered = (
            doc_labels.filter(f"label = {n}").orderBy(xxhash64("doc_id"))
            for n in (0, 1)
        )
        ordinary, toxic = (
            class_df.limit(config.max_examples) for class_df in hash_ordered
        )
        sampled = broadcast_if_small(
            materialize_as_parquet(ordinary.union(toxic), scratch_dir)
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        examples = materialize_as_parquet(
            texts.join(sampled, "doc_id").distinct(), scratch_dir
        )
        model = _fit_language_models(examples, config, scratch_dir)

        margin = avg("fit.margin").alias("margin")
        scored = examples.withColumn("fit", _likelihood_column(model, examples))
        margins = (
            scored.groupBy("doc_id", "label").agg(margin).toArrow().sort_by("doc_id")
        )
        class_sizes = dict(doc_labels.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return model
    label = margins["label"].to_numpy().astype(int)
    sampling_weights = np.array([class_sizes[0], class_sizes[1]]) / np.bincount(label)
    slope, intercept = _fit_logistic_regression(
        margins["margin"].to_numpy(), label, sampling_weights[label]
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the columns `score` (0 to 1), `toxic_log_likelihood` and `ordinary_log_likelihood`.

    Scoring uses the full text and no other column. Null or empty text has log-likelihoods of 0.
    Rows are scored independently without a shuffle, so duplicate rows and empty input need no
    special handling. Existing columns with the same names are overwritten.
    """
    likelihoods = _likelihood_column(model, docs)
    likelihood_cols = {
        f"{name}_log_likelihood": likelihoods[name] for name in reversed(_CLASSES)
    }
    return docs.withColumns({"score": _score(likelihoods, model), **likelihood_cols})


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input schema."""
    return docs.filter(_score(_likelihood_column(model, docs), model) < threshold)


def _score(likelihoods: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + exp(-(model.slope * likelihoods["margin"] + model.intercept)))


def _likelihood_column(model: ToxicityModel, docs: DataFrame) -> Column:
    configure_python_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    fields = (*_CLASSES, "margin")

    def compute_likelihoods(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        results = [broadcast_model.value.compare(chunk["text"]) for chunk in chunks]
        return pa.StructArray.from_arrays(
            list(np.hstack([np.empty((3, 0)), *results])), fields
        )

    return arrow_udf(
        compute_likelihoods, ", ".join(f"{name} double" for name in fields)
    )(text_or_empty())


def _type_hashes(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    stems = pc.utf8_slice_codeunits(tokens.types, 0, _STEM_LETTERS)
    return hash_strings(tokens.types), hash_strings(stems)


def _extract_token_contexts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per token, with the previous word and a hash of the two words before that."""
    for chunk in text_chunks(batches):
        tokens = split_words_and_punctuation(chunk["text"])
        word, stem = (hashes[tokens.ids] for hashes in _type_hashes(tokens))
        previous = tokens.previous(word)
        bigram = extend_hash(previous, word)
        columns = {"previous": previous, "word": word, "stem": stem}
        columns["history"] = tokens.previous(tokens.previous(bigram)).astype(np.int32)
        for name in ("label", "doc"):
            columns[name] = np.repeat(chunk[name].to_numpy(), tokens.lengths)
        yield pa.record_batch(columns)


def _fit_language_models(
    examples: DataFrame, config: Training, scratch_dir: str
) -> ToxicityModel:
    """Count bigrams, words and stems in Spark, and collect a bounded lookup table for each."""
    bigrams = materialize_as_parquet(_count_pairs(examples), scratch_dir)
    is_discriminative = _is_discriminative(_totals(bigrams, col), config)
    bigrams = bigrams.withColumn("is_kept", is_discriminative)
    words = materialize_as_parquet(
        _count_words(bigrams, is_discriminative), scratch_dir
    )
    stems = (
        words.groupBy("stem")
        .agg(*_class_sums(_backoff_count), *_doc_id_range())
        .withColumn("is_kept", is_discriminative)
    )
    collect_top = partial(_collect_most_frequent, limit=config.max_entries)

    # Keep a bigram's counts only if its second word is not discriminative on its own.
    kept_bigrams = materialize_as_parquet(
        bigrams.filter("is_kept").join(words.filter("is_kept"), "word", "anti"),
        scratch_dir,
    )
    contexts = bigrams.join(
        broadcast_if_small(kept_bigrams), "previous", "semi"
    ).groupBy("previous")
    kept_bigrams = kept_bigrams.join(
        contexts.agg(*_class_sums(col, "_all")), "previous"
    )
    prob_cols = [
        _discounted_count(name) / greatest(f"{name}_all", lit(1)) for name in _CLASSES
    ]
    first_words, second_words, bigram_probs = collect_top(
        kept_bigrams, ["previous", "word"], prob_cols
    )
    context_keys, context_indices = np.unique(first_words, return_inverse=True)
    bigram_backoff = np.ones((len(context_keys), 2))
    np.subtract.at(bigram_backoff, context_indices, bigram_probs)

    discounted = [_discounted_count(name) for name in _CLASSES]
    pooled = expr("ordinary + toxic")
    word_keys, word_counts = collect_top(words.filter("is_kept"), ["word"], discounted)
    word_probs = word_counts / _totals(words, col)
    word_backoff = 1 - word_probs.sum(axis=0)

    backoff_totals = _totals(words, _backoff_count)
    stem_keys, stem_counts = collect_top(
        stems.filter("is_kept"), ["stem"], [*discounted, pooled]
    )
    stem_probs = stem_counts[:, :2] / backoff_totals
    stem_backoff = 1 - stem_probs.sum(axis=0)
    stem_lifts = stem_probs * backoff_totals.sum() / stem_counts[:, 2:] + stem_backoff

    vocabulary, counts = collect_top(
        words, ["word"], [sum(map(_backoff_count, _CLASSES))]
    )
    shared_probs = (counts - _DISCOUNT) / backoff_totals.sum()
    oov_prob = (1 - shared_probs.sum()) / _ASSUMED_VOCAB_SIZE
    return ToxicityModel(
        pairs=_build_lookup_table(
            extend_hash(first_words, second_words), bigram_probs, 0.0
        ),
        pair_backoff=_build_lookup_table(context_keys, bigram_backoff, 1.0),
        words=_build_lookup_table(word_keys, word_probs, 0.0),
        stem_weights=_build_lookup_table(
            stem_keys, word_backoff * stem_lifts, word_backoff * stem_backoff
        ),
        shared=_build_lookup_table(vocabulary, shared_probs + oov_prob, oov_prob),
        length_prior=config.length_prior,
    )


def _count_pairs(examples: DataFrame) -> DataFrame:
    """Count each bigram per class and track the range of its source document hashes.

    A bigram counts once per distinct history, so duplicated passages do not inflate its count.
    """
    texts = examples.selectExpr("text", "int(label) AS label", "hash(doc_id) AS doc")
    schema = "previous long, word long, stem long, history int, label int, doc int"
    counts = (
        count_if(col("label") == n).alias(name) for n, name in enumerate(_CLASSES)
    )
    return (
        texts.mapInArrow(_extract_token_contexts, schema)
        .groupBy("previous", "word", "stem", "history", "label")
        .agg(F.min("doc").alias("first_doc"), F.min("doc").alias("last_doc"))
        .groupBy("previous", "word", "stem")
        .agg(*counts, *_doc_id_range())
    )


def _count_words(bigrams: DataFrame, is_discriminative: Column) -> DataFrame:
    """Count each word per class: full counts if `is_kept`, else its bigrams' backoff counts."""
    agg_exprs = [
        *_class_sums(col),
        *_class_sums(_backoff_count, "_rest"),
        *_doc_id_range(),
    ]
    words = (
        bigrams.groupBy("word", "stem")
        .agg(*agg_exprs)
        .withColumn("is_kept", is_discriminative)
    )
    return words.withColumns({n: expr(f"IF(is_kept, {n}, {n}_rest)") for n in _CLASSES})


def _discounted_count(name: str) -> Column:
    """Return an n-gram's discounted count for one class, or 0 if it is pruned."""
    return expr(f"IF(is_kept, greatest({name} - {_DISCOUNT}D, 0), 0)")


def _backoff_count(name: str) -> Column:
    """Return the count for the lower order: at most one continuation if kept, else the full count."""
    return expr(f"IF(is_kept, least({name}, 1), {name})")


def _class_sums(count_fn: Callable[[str], Column], suffix: str = "") -> list[Column]:
    return [F.sum(count_fn(name)).alias(name + suffix) for name in _CLASSES]


def _doc_id_range() -> list[Column]:
    return [F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc")]


def _collect_most_frequent(
    rows: DataFrame, keys: list[str], values: list[Column], limit: int
) -> list[np.ndarray]:
    """Collect the top `limit` n-grams, kept ones first, as one array per key and a value matrix."""
    top = rows.orderBy(desc("is_kept"), expr("ordinary + toxic").desc(), *keys).limit(
        limit
    )
    value_cols = [
        value.cast("double").alias(f"value{i}") for i, value in enumerate(values)
    ]
    columns = [
        column.to_numpy() for column in top.select(*keys, *value_cols).toArrow().columns
    ]
    return [*columns[: len(keys)], np.column_stack(columns[len(keys) :])]


def _totals(counts: DataFrame, count_fn: Callable[[str], Column]) -> np.ndarray:
    """Return the total count per class, floored at 1."""
    return np.array(
        counts.agg(*(greatest(F.sum(count_fn(n)), lit(1)) for n in _CLASSES)).first()
    )


def _is_discriminative(totals: np.ndarray, config: Training) -> Column:
    """Flag n-grams that are significantly more frequent in toxic text and span several documents."""
    priors = dict(zip(_CLASSES, (totals / totals.sum()).tolist(), strict=True))
    pooled = col("ordinary") + col("toxic")
    terms = [zeroifnull(col(n) * log(col(n) / (pooled * priors[n]))) for n in _CLASSES]
    ordinary_rate, toxic_rate = (col(name) / priors[name] for name in _CLASSES)
    return (
        (2 * (terms[0] + terms[1]) >= config.min_evidence)
        & (toxic_rate >= config.min_ratio * ordinary_rate)
        & (col("first_doc") != col("last_doc"))
    )


def _build_lookup_table(
    keys: np.ndarray, values: np.ndarray, default: np.ndarray | float
) -> _LookupTable:
    order = np.argsort(keys)
    return _LookupTable(
        keys[order], np.vstack((values[order], np.full(values.shape[1], default)))
    )


def _fit_logistic_regression(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression with damped Newton steps and return (slope, intercept)."""
    scale = margins.std() or 1.0
    inputs = np.column_stack((margins / scale, np.ones(len(margins))))
    weights = weights / weights.mean()
    coefs = np.zeros(2)
    for _ in range(500):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        gradient = inputs.T @ (weights * (probs - labels)) + _RIDGE * coefs
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + _RIDGE * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.abs(step).max(), 1.0)
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0] / scale), float(coefs[1])
