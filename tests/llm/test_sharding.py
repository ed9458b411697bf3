"""Tests for sharding with a hypergeometrically sampled communication matrix."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ebbwatch.llm import plans, sharding
from ebbwatch.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shard_rows,
    write_shards,
)
from tests.compare import assert_rows_equal, query_duckdb
from tests.llm.corpus import (
    assert_retained_docs,
    make_documents_df,
    make_edge_case_rows,
)


def assert_exact_shards(rows: list, n_shards: int) -> None:
    expected_assignments = [(n % n_shards, n // n_shards) for n in range(len(rows))]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_assignments)


@pytest.mark.parametrize("n_shards", [3, 50, 300])
def test_all_edge_case_rows_are_assigned_to_shards(spark, n_shards):
    rows = [*make_edge_case_rows(0), *[(7, "same")] * 20]
    docs = make_documents_df(spark, rows)
    sharded_df = shard_rows(docs.withColumn("shard", lit("replaced")), n_shards)
    assert_exact_shards(sharded_df.collect(), n_shards)
    assert_retained_docs(sharded_df.drop("shard", "slot"), docs, rows)


def test_shuffle_is_uniform_and_independent_of_partitioning(spark):
    ids_df = spark.range(6001).toDF("doc_id")
    rows = sorted(shard_rows(ids_df, 6).collect())
    assert_exact_shards(rows, 6)
    assert rows == sorted(shard_rows(ids_df.repartition(7), 6).collect())

    reseeded_rows = sorted(shard_rows(ids_df, 6, seed=1).collect())
    shard_pair_counts = Counter(
        (a.shard, b.shard) for a, b in zip(rows, reseeded_rows, strict=True)
    )
    id_slot_bucket_counts = Counter(
        (row.doc_id * 6 // 6001, row.slot * 6 // 1001) for row in rows
    )
    for counts in (shard_pair_counts, id_slot_bucket_counts):
        assert sum((n - 6001 / 36) ** 2 / (6001 / 36) for n in counts.values()) < 60


@pytest.mark.parametrize(
    ("population", "marked", "sample"), [(20, 7, 16), (3000, 900, 40)]
)
def test_draws_follow_hypergeometric_distribution(spark, population, marked, sample):
    params = [lit(n).cast("long") for n in (population, marked, sample)]
    counts_df = (
        spark.range(20_000)
        .groupBy(hypergeometric(*params, col("id")).alias("k"))
        .count()
    )
    counts = dict(counts_df.collect())
    for k in range(sample + 1):
        n_combinations = math.comb(marked, k) * math.comb(
            population - marked, sample - k
        )
        expected = 20_000 * n_combinations / math.comb(population, sample)
        assert abs(counts.get(k, 0) - expected) <= 5 * math.sqrt(expected) + (
            n_combinations > 0
        )


def test_matrix_has_exact_marginals_beyond_32_bits(spark):
    sizes = [3 * 10**9, 0, 5, 10**9, 17]
    quotas = [2 * 10**9, 22, 0, 2 * 10**9]
    sizes_df = spark.range(1).select(lit(sizes).alias("sizes"))
    rows = sorted(
        communication_matrix(sizes_df, lit(quotas), len(sizes), seed=3).collect()
    )
    matrix = np.array([row.counts for row in rows])
    assert matrix.min() == 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (sizes, quotas)


def test_blockwise_draws_match_multivariate_hypergeometric_moments(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BLOCK_LENGTH", 2)
    counts = np.array([10, 30, 0, 20, 40])
    sample_size = 40
    params = lit(counts.tolist()).cast("array<long>"), lit(sample_size).cast("long")
    draws_df = spark.range(5000).select(
        sharding._multivariate_hypergeometric(*params, col("id"))
    )
    draws = np.array([row[0] for row in draws_df.collect()])
    proportions = counts / counts.sum()
    scale = sample_size * (counts.sum() - sample_size) / (counts.sum() - 1)
    covariance = scale * (np.diag(proportions) - np.outer(proportions, proportions))
    assert set(draws.sum(axis=1)) == {sample_size}
    assert draws.mean(axis=0) == pytest.approx(sample_size * proportions, abs=0.15)
    assert np.cov(draws.T) == pytest.approx(covariance, abs=0.4)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(shard_rows(spark.range(100).toDF("doc_id"), 2), f"{tmp_path}/out")
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))


def test_empty_table(spark):
    assert shard_rows(make_documents_df(spark, []), 4).isEmpty()


def test_manifest_lists_every_record(spark, small_tables):
    manifest = plans.shard_manifest(spark, small_tables)
    assert_exact_shards(manifest.collect(), plans.N_SHARDS)
    texts = query_duckdb(small_tables, "SELECT doc_id, text FROM documents").itertuples(
        index=False
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert_rows_equal(manifest.select("doc_id", "size", "text_crc32"), expected)


def test_manifest_matches_document_shard_assignments(spark, small_tables):
    sharded_rows = shard_rows(
        plans.read_corpus_table(spark, small_tables), plans.N_SHARDS
    ).collect()
    expected = [(row.doc_id, row.shard, row.slot) for row in sharded_rows]
    assert_rows_equal(
        plans.shard_manifest(spark, small_tables).select("doc_id", "shard", "slot"),
        expected,
    )
