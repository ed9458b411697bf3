"""An interpolated modified Kneser-Ney trigram model whose counts stay sharded on the cluster.

    P(w | u v) = (c(u v w) - D) / c(u v .) + gamma(u v) * P(w | v)

The recursion ends in a uniform distribution. Each order has three discounts, and the lower orders
use continuation counts (Chen and Goodman, 1998). No n-gram is pruned.

The bigram and trigram counts needed to score a token all involve v, the preceding word. Trigrams
are therefore sharded by v, so a single join of tokens with shards covers all orders. Shards are
equal ranges of the vocabulary's cumulative token count. A frequent v spans many shards: its
trigrams are distributed by a hash of u, and its bigram counts are replicated to each of them.

Every word that occurs at least twice has an id, with no cap on vocabulary size. Only the ids of the
most frequent words are broadcast. The remaining (rare) words are looked up with a join.

Tokens and per-shard results are shuffled as compressed integer columns. This takes a few bytes per
token instead of one row per token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from ebbwatch.errors import SettingsError
from ebbwatch.llm.frames import configure_python_workers, text_or_empty
from ebbwatch.llm.tokens import (
    find_sorted_indices,
    hash_strings,
    lengths_to_offsets,
    run_starts,
    split_words_and_punctuation,
    text_chunks,
)
from ebbwatch.operators.joins import materialize_bucketed, broadcast_if_small
from ebbwatch.runtime import (
    create_local_df,
    materialize_as_parquet,
    get_shuffle_partitions,
)
from ebbwatch.sources.files import scratch_folder

# Maximum training tokens per shard, and target number of tokens per scoring task.
SHARD_TOKENS = 1_000_000
TASK_TOKENS = 8_000_000

# Id 0 is reserved for the start-of-text marker.
_UNKNOWN = 1
_WORDS_PER_BUCKET = 100_000
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_LOAD_SAMPLE_RATE = 0.01
# Losses are summed as fixed-point integers so that perplexity does not depend on summation order.
_UNITS_PER_NAT = 2**24


@dataclass(frozen=True)
class Vocabulary:
    """Frequent-word ids, assigned by descending frequency, and the trigram sharding scheme.

    Attributes:
        hashes, ids: Sorted hashes of the frequent words and their ids, followed by the unknown id.
        mass: Cumulative training token count below each id up to `first_rare`, then the total.
        n_rare: Number of words in the rare-word table.
        n_unknown: Number of training words that occur only once.
        id_bound: Exclusive upper bound on ids. Rare-word ids may have gaps.
    """

    hashes: np.ndarray
    ids: np.ndarray
    mass: np.ndarray
    shard_tokens: int
    n_rare: int
    n_unknown: int
    id_bound: int

    @property
    def first_rare(self) -> int:
        """The lowest id that a rare word can have."""
        return len(self.mass) - 2

    @property
    def n_shards(self) -> int:
        """The number of shards."""
        return math.ceil(self.mass[-1] / self.shard_tokens)

    def shard(self, v: np.ndarray, u: np.ndarray) -> np.ndarray:
        """Return the shard of each context. Rare words share one shard range, hashed by v."""
        range_idx = np.minimum(v, self.first_rare)
        hash_frac = (
            np.where(v < self.first_rare, u, v) * 0x9E3779B1 & 0xFFFFFFFF
        ) / 2**32
        start = self.mass[range_idx]
        end = self.mass[range_idx + 1]
        return (
            start + (hash_frac * (end - start)).astype(np.int64)
        ) // self.shard_tokens

    def shard_span(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shard that can hold trigrams with middle word v."""
        range_idx = np.minimum(v, self.first_rare)
        is_rare = v >= self.first_rare
        first = self.mass[range_idx] // self.shard_tokens
        last = (self.mass[range_idx + 1] - 1) // self.shard_tokens
        first[is_rare] = last[is_rare] = self.shard(v[is_rare], v[is_rare])
        return first, last


@dataclass(frozen=True)
class Smoothing:
    """Parameters shared by all shards: unigram statistics and discounts for counts 0, 1, 2 and 3+.

    Attributes:
        continuations: Number of distinct preceding words for each id below the rare-word range.
        n_bigrams: Sum of the continuation counts of all words, including rare ones.
        floor: The uniform component of P(w).
    """

    continuations: np.ndarray
    n_bigrams: int
    floor: float
    unigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray

    def unigrams(self, continuations: np.ndarray) -> np.ndarray:
        """Return P(w) for words with the given continuation counts."""
        discounted = continuations - self.unigram_discounts[continuations.clip(0, 3)]
        return discounted / max(self.n_bigrams, 1) + self.floor


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model.

    Attributes:
        shards: Each shard's `trigrams` and its replicated cross-shard bigram counts (`borrowed`).
        rare_words: The `id` and `continuations` of each `word` hash that is not broadcast.
    """

    vocabulary: Broadcast[Vocabulary]
    smoothing: Broadcast[Smoothing]
    shards: DataFrame
    rare_words: DataFrame


@dataclass(frozen=True)
class _EncodedChunk:
    """A batch of texts encoded as word ids.

    Attributes:
        keys, lengths: The key and token count of each text.
        words, continuations: The id of each token, and its continuation count if it is rare.
        tickets: Correlation ids used to combine each text's results across shards. Materialized
            chunks use consecutive numbers, which compress far better than keys. Other chunks use
            the keys, since a retried task may produce different chunk boundaries.
    """

    keys: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    continuations: np.ndarray
    tickets: np.ndarray

    def trigrams(self, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's shard, and its trigram in an array with rows v, w and u."""
        starts = lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]
        v = np.roll(self.words, 1)
        v[starts] = 0
        u = np.roll(v, 1)
        u[starts] = 0
        return vocabulary.shard(v, u), np.stack((v, self.words, u))


def train_trigram_model(
    train_docs: DataFrame, broadcast_words: int = 200_000
) -> TrigramModel:
    """Train a trigram model on all tokens in the `text` column.

    Every word that occurs at least twice gets an id. Words seen once map to the unknown token and
    share its probability evenly. `broadcast_words` sets how many ids are broadcast instead of
    looked up with a join, and does not affect results.
    """
    if broadcast_words < 1:
        raise SettingsError("At least one word must be broadcast")
    spark = train_docs.sparkSession
    sc = train_docs.sparkSession.sparkContext
    configure_python_workers(spark)
    texts = train_docs.select(
        lit(0).cast("long").alias("key"), text_or_empty().alias("text")
    )
    with scratch_folder(spark, "trigrams") as folder:
        local_vocabulary, rare_ids = _build_vocabulary(texts, broadcast_words, folder)
        vocabulary = sc.broadcast(local_vocabulary)
        shards = _count_trigrams(texts, vocabulary, rare_ids, folder)
        spanning = materialize_as_parquet(
            _count_cross_shard_bigrams(shards, vocabulary), folder
        )
        stats = materialize_as_parquet(
            _aggregate_count_stats(shards, spanning, vocabulary), folder
        )
        smoothing = sc.broadcast(_estimate_smoothing(stats, local_vocabulary))
        continuations = stats.filter("order = 1").selectExpr(
            "value AS id", "n AS continuations"
        )
        rare_words = materialize_as_parquet(
            rare_ids.join(continuations.hint("merge"), "id")
        )
        replicated_bigrams = (
            spanning.withColumn("shard", explode(sequence("first", "last")))
            .groupBy("shard")
            .agg(collect_list(struct("v", "w", "n")).alias("borrowed"))
        )
        model_shards = shards.join(replicated_bigrams, "shard", "full")
        return TrigramModel(
            vocabulary, smoothing, materialize_as_parquet(model_shards), rare_words
        )


def compute_perplexities(
    texts: DataFrame, model: TrigramModel, waves: int = 4
) -> DataFrame:
    """Compute `perplexity` per `key` from (key, text) rows. Texts without tokens are omitted.

    `key` must be a uniformly distributed 64-bit hash, and rows with the same key must have the same
    text. Texts are scored in `waves` sequential, equal-sized batches to reduce peak shuffle space.
    """
    spark = texts.sparkSession
    vocabulary = model.vocabulary
    smoothing = model.smoothing
    n_buckets = get_shuffle_partitions(spark)
    replicas = spark.sparkContext.broadcast(_estimate_shard_replicas(texts, model))
    replicas_df = create_local_df(
        spark, enumerate(replicas.value.tolist()), "shard long, n long"
    )
    shards = model.shards.join(broadcast_if_small(replicas_df), "shard")
    shards = shards.withColumn("replica", expr("explode(sequence(0L, n - 1))"))

    def build_requests(chunk: _EncodedChunk) -> pa.RecordBatch:
        return _build_lookup_requests(chunk, vocabulary.value, replicas.value)

    def score_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        losses = _compute_shard_losses(
            requests, shard, vocabulary.value, smoothing.value
        )
        buckets, bucket_indices = _group_indices((losses[0] >> 32) % n_buckets)
        packed = [_pack(losses[:, idx]) for idx in bucket_indices]
        return pa.table({"bucket": buckets, "losses": pa.array(packed, pa.binary())})

    def score_wave(wave: int, folder: str) -> DataFrame:
        wave_df = texts.filter(pmod(xxhash64("key"), lit(waves)) == wave)
        schema = "shard long, replica long, documents binary, trigrams binary, continuations binary"
        with scratch_folder(spark, "chunks") as scratch:
            return materialize_as_parquet(
                _map_chunks(
                    wave_df,
                    vocabulary,
                    model.rare_words,
                    build_requests,
                    schema,
                    scratch,
                )
                .groupBy("shard", "replica")
                .cogroup(shards.groupBy("shard", "replica"))
                .applyInArrow(score_requests, "bucket long, losses binary")
                .groupBy("bucket")
                .applyInArrow(_aggregate_losses, "key long, perplexity double"),
                folder,
            )

    with scratch_folder(spark, "perplexity") as folder:
        scores = reduce(
            DataFrame.union, [score_wave(wave, folder) for wave in range(waves)]
        )
        return materialize_as_parquet(
            scores.groupBy("key").agg(F.min("perplexity").alias("perplexity"))
        )


def _build_vocabulary(
    texts: DataFrame, n_frequent: int, folder: str
) -> tuple[Vocabulary, DataFrame]:
    """Build the frequent-word vocabulary and a (word, id) table of all other repeated words."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            tokens = split_words_and_punctuation(chunk["text"])
            counts = np.bincount(tokens.ids, minlength=len(tokens.types))
            yield pa.record_batch({"word": hash_strings(tokens.types), "n": counts})

    partial_counts = texts.mapInArrow(count_words, "word long, n long")
    words = materialize_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), folder
    )
    repeated = words.filter("n > 1")
    by_frequency = (desc("n"), "word")
    totals = words.agg(F.count("*"), count_if(col("n") == 1), zeroifnull(F.sum("n")))
    n_words, n_unknown, n_tokens = totals.first()
    top_words = repeated.orderBy(*by_frequency).limit(n_frequent).toArrow()
    hashes = top_words["word"].to_numpy()
    counts = top_words["n"].to_numpy()
    first_rare = _UNKNOWN + 1 + len(hashes)
    n_rare = n_words - n_unknown - len(hashes)

    rare_ids = create_local_df(texts.sparkSession, [], "word long, id long")
    id_bound = first_rare
    if n_rare:
        rare_words = repeated.filter(
            f"n < {counts[-1]} OR n = {counts[-1]} AND word > {hashes[-1]}"
        )
        # Interleave ids across buckets to keep them small without a global sort.
        n_buckets = math.ceil(n_rare / _WORDS_PER_BUCKET)
        bucket = pmod("word", lit(n_buckets))
        rank = (
            row_number()
            .over(Window.partitionBy(bucket).orderBy(*by_frequency))
            .cast("long")
        )
        word_id = (first_rare + (rank - 1) * n_buckets + bucket).alias("id")
        rare_ids = materialize_as_parquet(rare_words.select("word", word_id), folder)
        id_bound = rare_ids.agg(F.max("id")).first()[0] + 1

    order = np.argsort(hashes)
    n_rare_tokens = n_tokens - n_unknown - counts.sum()
    mass = lengths_to_offsets(
        np.concatenate(([1, max(n_unknown, 1)], counts, [n_rare_tokens]))
    )
    shard_tokens = min(
        SHARD_TOKENS, math.ceil(mass[-1] / get_shuffle_partitions(texts.sparkSession))
    )
    ids = np.append(order + _UNKNOWN + 1, _UNKNOWN)
    return (
        Vocabulary(hashes[order], ids, mass, shard_tokens, n_rare, n_unknown, id_bound),
        rare_ids,
    )


def _map_chunks(
    texts: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    rare_words: DataFrame,
    map_fn: Callable[[_EncodedChunk], pa.RecordBatch],
    schema: str,
    folder: str,
) -> DataFrame:
    """Encode (key, text) rows as word ids and apply `map_fn` to each chunk.

    If there are rare words, chunks are staged in `folder` and a single join looks up each chunk's
    distinct words that are missing from the broadcast vocabulary. Until then, a missing word's
    placeholder id is the bitwise complement of its index in that list. The staged chunks are
    bucketed, so joining the ids back does not shuffle them.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for chunk in text_chunks(batches):
            tokens = split_words_and_punctuation(chunk["text"])
            hashes = hash_strings(tokens.types)
            ids = vocabulary.value.ids[
                find_sorted_indices(vocabulary.value.hashes, hashes)
            ]
            is_missing = (ids == _UNKNOWN) & (vocabulary.value.n_rare > 0)
            ids[is_missing] = ~np.arange(is_missing.sum())
            yield chunk["key"].to_numpy(), tokens.lengths, ids[tokens.ids], hashes[
                is_missing
            ]

    def encode_and_map(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, lengths, words, _ in encode(batches):
            yield map_fn(
                _EncodedChunk(keys, lengths, words, np.zeros_like(words), keys)
            )

    def encode_and_pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, lengths, words, missing in encode(batches):
            row = {
                "documents": _pack([keys, lengths]),
                "words": _pack([words]),
                "missed": missing,
            }
            yield pa.record_batch({name: [value] for name, value in row.items()})

    def resolve_and_map(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (words,) = _unpack(batch["words"][i].as_py(), 1)
                positions, *entries = _flatten_struct_lists(batch["found"].slice(i, 1))
                is_missing = words < 0
                continuations = np.zeros_like(words)
                lookup = np.repeat([[_UNKNOWN], [0]], -words.min(initial=0), axis=1)
                lookup[:, positions] = entries
                words[is_missing], continuations[is_missing] = lookup[
                    :, ~words[is_missing]
                ]
                keys, lengths = _unpack(batch["documents"][i].as_py(), 2)
                correlation_ids = batch["chunk"][i].as_py() + np.arange(len(keys))
                yield map_fn(
                    _EncodedChunk(keys, lengths, words, continuations, correlation_ids)
                )

    if not vocabulary.value.n_rare:
        return texts.mapInArrow(encode_and_map, schema)
    chunks = texts.mapInArrow(
        encode_and_pack, "documents binary, words binary, missed array<long>"
    )
    # Hash chunk ids over 64 bits to leave room for each chunk's consecutive correlation ids.
    chunks_with_ids = chunks.withColumn(
        "chunk", xxhash64(monotonically_increasing_id())
    )
    chunks = materialize_bucketed(chunks_with_ids, "chunk", folder)
    matches = (
        chunks.select("chunk", posexplode("missed").alias("place", "word"))
        .join(broadcast_if_small(rare_words), "word")
        .groupBy("chunk")
        .agg(collect_list(struct("place", "id", "continuations")).alias("found"))
    )
    staged = chunks.drop("missed")
    return staged.join(matches.hint("merge"), "chunk", "left").mapInArrow(
        resolve_and_map, schema
    )


def _count_trigrams(
    texts: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    rare_ids: DataFrame,
    folder: str,
) -> DataFrame:
    """Return one row per shard, with its sorted trigrams and counts packed into `trigrams`."""

    def count_chunk(chunk: _EncodedChunk) -> pa.RecordBatch:
        shard, trigrams = chunk.trigrams(vocabulary.value)
        shards, shard_indices = _group_indices(shard)
        occurrences = np.vstack((trigrams, np.ones_like(shard)))
        packed = [
            _pack_counts(_sum_by_ngram(occurrences[:, idx])) for idx in shard_indices
        ]
        return pa.record_batch(
            {"shard": shards, "trigrams": pa.array(packed, pa.binary())}
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = _unpack_counts(None)
        for batch in batches:
            partials = [merged, *map(_unpack_counts, batch["trigrams"].to_pylist())]
            merged = _sum_by_ngram(np.hstack(partials))
        yield pa.record_batch(
            {"shard": batch["shard"][:1], "trigrams": [_pack_counts(merged)]}
        )

    schema = "shard long, trigrams binary"
    rare_words = rare_ids.withColumn("continuations", lit(0))
    with scratch_folder(texts.sparkSession, "chunks") as scratch:
        partials = _map_chunks(
            texts, vocabulary, rare_words, count_chunk, schema, scratch
        )
        return materialize_as_parquet(
            partials.groupBy("shard").applyInArrow(merge, schema), folder
        )


def _count_bigrams(
    trigrams: np.ndarray, vocabulary: Vocabulary, spanning: bool
) -> np.ndarray:
    """Count distinct u per bigram (v, w). `spanning` selects multi-shard or single-shard v."""
    starts = _ngram_starts(trigrams[:2])
    bigrams = np.vstack(
        (trigrams[:2, starts], np.diff(starts, append=trigrams.shape[1]))
    )
    return bigrams[:, np.not_equal(*vocabulary.shard_span(bigrams[0])) == spanning]


def _iter_trigram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for packed in batch["trigrams"]:
            yield _unpack_counts(packed.as_py())


def _count_cross_shard_bigrams(
    shards: DataFrame, vocabulary: Broadcast[Vocabulary]
) -> DataFrame:
    """Return the total continuation count and shard range of each bigram whose v spans shards."""

    def count_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trigrams in _iter_trigram_counts(batches):
            v, w, counts = _count_bigrams(trigrams, vocabulary.value, spanning=True)
            first, last = vocabulary.value.shard_span(v)
            yield pa.record_batch(
                {"v": v, "w": w, "first": first, "last": last, "n": counts}
            )

    partials = shards.mapInArrow(
        count_shards, "v long, w long, first long, last long, n long"
    )
    return partials.groupBy("v", "w", "first", "last").agg(F.sum("n").alias("n"))


def _aggregate_count_stats(
    shards: DataFrame, spanning: DataFrame, vocabulary: Broadcast[Vocabulary]
) -> DataFrame:
    """Aggregate unigram continuation counts and higher-order counts of counts across shards."""

    def compute_shard_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for trigrams in _iter_trigram_counts(batches):
            _, w, bigram_counts = _count_bigrams(
                trigrams, vocabulary.value, spanning=False
            )
            by_order = (w, bigram_counts.clip(0, 5), trigrams[-1].clip(0, 5))
            for order, values in enumerate(by_order, start=1):
                value, n = np.unique(values, return_counts=True)
                yield pa.record_batch(
                    {"order": np.full(len(n), order), "value": value, "n": n}
                )

    return (
        shards.mapInArrow(compute_shard_stats, "order long, value long, n long")
        .union(spanning.selectExpr("1", "w", "1"))
        .union(spanning.selectExpr("2", "least(n, 5)", "1"))
        .groupBy("order", "value")
        .agg(F.sum("n").alias("n"))
    )


def _estimate_smoothing(stats: DataFrame, vocabulary: Vocabulary) -> Smoothing:
    """Estimate smoothing from all words, without collecting rare-word counts to the driver."""
    driver_stats = stats.filter(f"order > 1 OR value < {vocabulary.first_rare}")
    order, value, n = (column.to_numpy() for column in driver_stats.toArrow().columns)
    counts_by_order = np.zeros((4, vocabulary.first_rare + 5), np.int64)
    counts_by_order[order, value] = n

    by_count = stats.filter("order = 1").groupBy(least("n", lit(5)))
    histogram = by_count.agg(F.count("*"), F.sum("n")).toArrow()
    count, n_words, n_bigrams = (column.to_numpy() for column in histogram.columns)
    discounts = modified_discounts(np.bincount(count, n_words, minlength=5))
    total = int(n_bigrams.sum())
    backoff_weight = (
        math.fsum(n_words * discounts[count.clip(0, 3)]) / total if total else 1.0
    )
    return Smoothing(
        counts_by_order[1, : vocabulary.first_rare],
        total,
        backoff_weight / (vocabulary.first_rare + vocabulary.n_rare - 1),
        discounts,
        modified_discounts(counts_by_order[2]),
        modified_discounts(counts_by_order[3]),
    )


def modified_discounts(n: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+, where `n[k]` n-grams have count k.

    Falls back to fixed discounts when there is too little data for a usable estimate.
    """
    if all(n[k] for k in (1, 2, 3, 4)):
        y = n[1] / (n[1] + 2 * n[2])
        discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        if min(discounts) > 0:
            return np.array([0.0, *discounts])
    return np.array(_FALLBACK_DISCOUNTS)


def _estimate_shard_replicas(texts: DataFrame, model: TrigramModel) -> np.ndarray:
    """Estimate the number of scoring tasks per shard from a sample. Does not affect scores."""
    vocabulary = model.vocabulary

    def count_tokens(chunk: _EncodedChunk) -> pa.RecordBatch:
        shard, _ = chunk.trigrams(vocabulary.value)
        return pa.record_batch(
            list(np.unique(shard, return_counts=True)), ["shard", "n"]
        )

    sample = texts.sample(_LOAD_SAMPLE_RATE, seed=0)
    schema = "shard long, n long"
    with scratch_folder(texts.sparkSession, "chunks") as scratch:
        partials = _map_chunks(
            sample, vocabulary, model.rare_words, count_tokens, schema, scratch
        )
        totals = partials.groupBy("shard").sum("n").toArrow()
    shard, n = (column.to_numpy() for column in totals.columns)
    replicas = np.ones(vocabulary.value.n_shards, np.int64)
    replicas[shard] = np.ceil(n / _LOAD_SAMPLE_RATE / TASK_TOKENS)
    return replicas


def _build_lookup_requests(
    chunk: _EncodedChunk, vocabulary: Vocabulary, replicas: np.ndarray
) -> pa.RecordBatch:
    """Pack a chunk's trigrams into one request row per (shard, replica) task.

    Requests include the continuation count of each rare w, which v's shard does not store. A text's
    key is sent only to the task that scores its first token; the other tasks receive 0.
    """
    token_docs = np.repeat(np.arange(len(chunk.keys)), chunk.lengths)
    keys = chunk.keys[token_docs]
    doc_offsets = lengths_to_offsets(chunk.lengths)
    shard, trigrams = chunk.trigrams(vocabulary)
    token_tasks = keys % replicas[shard] * len(replicas) + shard
    tasks, task_indices = _group_indices(token_tasks)
    packed = {"documents": [], "trigrams": [], "continuations": []}
    for task, idx in zip(tasks, task_indices, strict=True):
        task_docs = token_docs[idx]
        task_trigrams = trigrams[:, idx]
        starts = run_starts(task_docs)
        rare_idx = idx[task_trigrams[1] >= vocabulary.first_rare]
        doc_idx = task_docs[starts]
        lengths = np.diff(starts, append=len(task_docs))
        request_keys = chunk.keys[doc_idx] * (token_tasks[doc_offsets[doc_idx]] == task)
        packed["documents"].append(
            _pack([chunk.tickets[doc_idx], request_keys, lengths])
        )
        packed["trigrams"].append(_pack(task_trigrams))
        packed["continuations"].append(_pack([chunk.continuations[rare_idx]]))
    replica, shard = np.divmod(tasks, len(replicas))
    columns = {name: pa.array(values, pa.binary()) for name, values in packed.items()}
    return pa.record_batch({"shard": shard, "replica": replica, **columns})


class _NgramTable:
    """Lookup table for a shard's n-grams of one order, interpolated with the next lower order.

    An n-gram is keyed by its word and the rank of its context in the shard, so a key has to hold
    only one id.
    """

    def __init__(
        self, ngrams: Sequence[np.ndarray], id_bound: int, discounts: np.ndarray
    ) -> None:
        contexts, words, counts = ngrams
        ngram_discounts = discounts[counts.clip(0, 3)]
        self._id_bound = id_bound
        self._contexts, ranks = np.unique(contexts, return_inverse=True)
        self._ngrams, discounted = _sum_by_key(
            ranks * id_bound + words, counts - ngram_discounts
        )
        # Append sentinel entries for unseen n-grams and contexts.
        self._kept = np.append(discounted, 0)
        self._totals = np.append(np.bincount(ranks, counts), 1)
        # Count before multiplying so that the sum does not depend on word id assignment.
        backoff = sum(
            discounts[k] * np.bincount(ranks, counts.clip(0, 3) == k) for k in (1, 2, 3)
        )
        self._freed = np.append(backoff, 1)

    def extend(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Extend each context by one word for the next order. Unseen contexts get negative keys."""
        return find_sorted_indices(self._contexts, contexts) * self._id_bound + words

    def probability(
        self, contexts: np.ndarray, words: np.ndarray, p_lower: np.ndarray
    ) -> np.ndarray:
        """Return P(word | context), interpolated with the lower-order probability `p_lower`."""
        ranks = find_sorted_indices(self._contexts, contexts)
        discounted = self._kept[
            find_sorted_indices(self._ngrams, ranks * self._id_bound + words)
        ]
        return (discounted + self._freed[ranks] * p_lower) / self._totals[ranks]


def _compute_shard_losses(
    requests: pa.Table, shard: pa.Table, vocabulary: Vocabulary, smoothing: Smoothing
) -> np.ndarray:
    """Return a shard's per-text results as four rows: correlation id, key, loss and token count."""
    trigrams = _unpack_counts(shard["trigrams"][0].as_py() if len(shard) else None)
    replicated_bigrams = _flatten_struct_lists(shard["borrowed"].combine_chunks())
    bigrams = np.hstack(
        (_count_bigrams(trigrams, vocabulary, spanning=False), replicated_bigrams)
    )
    v, w, u, n = trigrams
    bigram_table = _NgramTable(bigrams, vocabulary.id_bound, smoothing.bigram_discounts)
    trigram_table = _NgramTable(
        (bigram_table.extend(v, u), w, n),
        vocabulary.id_bound,
        smoothing.trigram_discounts,
    )
    unknown_loss = math.log(max(vocabulary.n_unknown, 1))

    results = [np.empty((4, 0), np.int64)]
    columns = requests.select(["documents", "trigrams", "continuations"]).columns
    for packed_docs, packed_trigrams, packed_continuations in zip(
        *columns, strict=True
    ):
        correlation_ids, keys, lengths = _unpack(packed_docs.as_py(), 3)
        v, w, u = request_trigrams = _unpack(packed_trigrams.as_py(), 3)
        continuations = smoothing.continuations.take(w, mode="clip")
        continuations[w >= vocabulary.first_rare] = _unpack(
            packed_continuations.as_py(), 1
        )[0]
        # Sort the lookups for CPU cache locality.
        order = np.argsort(v * vocabulary.id_bound + u)
        v, w, u = request_trigrams[:, order]
        p_bigram = bigram_table.probability(
            v, w, smoothing.unigrams(continuations[order])
        )
        p_trigram = trigram_table.probability(bigram_table.extend(v, u), w, p_bigram)
        loss = unknown_loss * (w == _UNKNOWN) - np.log(p_trigram)
        fixed_point_loss = np.empty(len(loss), np.int64)
        fixed_point_loss[order] = np.rint(loss * _UNITS_PER_NAT)
        doc_losses = np.add.reduceat(fixed_point_loss, lengths_to_offsets(lengths)[:-1])
        results.append(np.stack((correlation_ids, keys, doc_losses, lengths)))
    return np.hstack(results)


def _aggregate_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate per-shard losses into perplexities for one bucket of documents."""
    totals = np.empty((4, 0), np.int64)
    for batch in batches:
        parts = np.hstack(
            [totals, *(_unpack(packed, 4) for packed in batch["losses"].to_pylist())]
        )
        parts = parts.take(np.argsort(parts[0]), axis=1)
        starts = run_starts(parts[0])
        keys = np.bitwise_or.reduceat(parts[1], starts)
        totals = np.vstack(
            (parts[0, starts], keys, np.add.reduceat(parts[2:], starts, axis=1))
        )
    _, keys, loss, n_tokens = totals
    yield pa.record_batch(
        {"key": keys, "perplexity": np.exp(loss / n_tokens / _UNITS_PER_NAT)}
    )


def _group_indices(labels: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct labels and the indices of each, in ascending order."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    starts = run_starts(labels[order])
    return labels[order[starts]], [
        order[a:b] for a, b in pairwise([*starts, len(order)])
    ]


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys and the per-key sums of each value array."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return [
        keys[order[starts]],
        *(np.add.reduceat(column[order], starts) for column in values),
    ]


def _ngram_starts(words: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal n-grams, given one row per word position."""
    is_start = np.ones(words.shape[1], bool)
    is_start[1:] = (words[:, 1:] != words[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def _sum_by_ngram(ngram_counts: np.ndarray) -> np.ndarray:
    """Return sorted distinct n-grams and summed counts, given word rows and a final count row."""
    ngram_counts = ngram_counts.take(np.lexsort(ngram_counts[-2::-1]), axis=1)
    starts = _ngram_starts(ngram_counts[:-1])
    return np.vstack(
        (ngram_counts[:-1, starts], np.add.reduceat(ngram_counts[-1], starts))
    )


def _flatten_struct_lists(lists: pa.Array) -> np.ndarray:
    """Flatten lists of integer structs into an array with one row per field."""
    return np.array([field.to_numpy() for field in lists.flatten().flatten()], np.int64)


def _pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize equal-length integer columns using byte shuffling and zstd compression."""
    values = np.ascontiguousarray(columns, np.int64)
    if np.array_equal(downcast := values.astype(np.int32), values):
        values = downcast
    planes = (
        values.view(np.uint8)
        .reshape(*values.shape, values.itemsize)
        .transpose(0, 2, 1)
        .tobytes()
    )
    header = values.itemsize.to_bytes(1) + len(planes).to_bytes(7)
    return header + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, n_columns: int) -> np.ndarray:
    width = packed[0]
    planes = pa.decompress(packed[8:], int.from_bytes(packed[1:8]), "zstd")
    raw = np.frombuffer(planes, np.uint8).reshape(n_columns, width, -1)
    return (
        raw.transpose(0, 2, 1)
        .copy()
        .view(f"i{width}")[:, :, 0]
        .astype(np.int64, copy=False)
    )


def _pack_counts(trigrams: np.ndarray) -> bytes:
    """Pack sorted rows v, w, u and count. Delta-encodes v, and w within each run of v."""
    v, w, u, counts = trigrams
    w_deltas = np.diff(w, prepend=0)
    starts = run_starts(v)
    w_deltas[starts] = w[starts]
    return _pack([np.diff(v, prepend=0), w_deltas, u, counts])


def _unpack_counts(packed: bytes | None) -> np.ndarray:
    v_deltas, w_deltas, u, counts = (
        _unpack(packed, 4) if packed else np.empty((4, 0), np.int64)
    )
    v = np.cumsum(v_deltas)
    w_cumsum = lengths_to_offsets(w_deltas)
    starts = run_starts(v)
    w = w_cumsum[1:] - np.repeat(w_cumsum[starts], np.diff(starts, append=len(v)))
    return np.stack((v, w, u, counts))
