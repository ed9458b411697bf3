"""Uniform random shuffling into shards of exact sizes, using a communication matrix.

Under a uniform permutation, the row counts sent from each partition to each shard follow a
multivariate hypergeometric distribution. Sampling that matrix first, permuting each partition,
routing its rows according to the matrix and permuting again at the destination gives a uniform
permutation without a global sort (Gustedt, 2008).

Two design choices adapt this to a cluster. Partitions are hash buckets of a key rather than file
splits, so routing is deterministic across task retries and clusters. Each shard is also split into
pieces with known slot ranges, so no task has to hold an entire shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from ebbwatch.errors import SettingsError
from ebbwatch.functions.sql import identifier
from ebbwatch.llm.frames import row_struct
from ebbwatch.operators.ordering import search_sorted
from ebbwatch.runtime import materialize_as_parquet, get_shuffle_partitions

_MIN_PARTITIONS = 256
_LEVELS_PER_STAGE = 3

# F.aggregate copies its accumulator at every step, so long arrays are split into blocks this long.
_BLOCK_LENGTH = 128


def shard_rows(
    df: DataFrame,
    n_shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Add a zero-based `shard` ID and `slot`, a contiguous zero-based row index within the shard.

    Shard sizes differ by at most one row, with the larger shards first. The result depends only on
    the input rows and the arguments. Every row is assigned, including rows with nulls, duplicate
    keys and exact duplicates; empty input returns no rows. Existing `shard` and `slot` columns are
    overwritten. `key` should be mostly unique, since equal keys start in the same partition. Keys
    are counted before rows are routed, so `df` must return the same rows on every evaluation.
    """
    if n_shards < 1:
        raise SettingsError("There must be at least one shard")
    total = df.count()
    n_partitions = max(
        math.ceil(total / rows_per_task), min(math.isqrt(total), _MIN_PARTITIONS), 1
    )
    pieces_per_shard = math.ceil(n_partitions / n_shards)
    n_pieces = n_shards * pieces_per_shard

    def get_shard_id(piece: Column) -> Column:
        return floor(piece / pieces_per_shard).cast("int")

    def get_start_slot(piece: Column, piece_offset: int = 0) -> Column:
        extra_row = (get_shard_id(piece) < total % n_shards).cast("long")
        numerator = (extra_row + total // n_shards) * (
            piece % pieces_per_shard + piece_offset
        )
        return call_function("div", numerator, lit(pieces_per_shard))

    hashable_cols = [
        identifier(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    keyed = df.select(
        pmod(xxhash64(*map(identifier, key)), lit(n_partitions)).alias("partition"),
        xxhash64(lit(seed), *hashable_cols).alias("draw"),
        row_struct(),
    )
    piece_sizes = transform(
        sequence(lit(0), lit(n_pieces - 1)),
        lambda p: get_start_slot(p, 1) - get_start_slot(p),
    )
    matrix = communication_matrix(
        _partition_sizes(keyed, n_partitions), piece_sizes, n_partitions, seed
    )
    end_offsets = materialize_as_parquet(
        matrix.select("partition", _running_sums(col("counts")).alias("ends"))
    )

    permuted = keyed.withColumn("place", _row_index("partition", "draw"))
    routed = search_sorted(
        permuted.join(end_offsets.hint("merge"), "partition"),
        "ends",
        "place",
        "piece",
        n_pieces,
    )
    sort_key = xxhash64(lit(seed), lit("arrival"), "partition", "place")
    slot = get_start_slot(col("piece")) + _row_index(
        "piece", sort_key, "partition", "place"
    )
    output_row = (
        col("row")
        .withField("shard", get_shard_id(col("piece")))
        .withField("slot", slot)
    )
    return routed.select(output_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one directory per shard. Reading its files in name order yields rows in slot order.

    `sharded` is evaluated twice, so it should be materialized. Fails if `path` already exists.
    """
    partitioned = sharded.repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _row_index(partition_col: str, *order: Column | str) -> Column:
    return (
        row_number()
        .over(Window.partitionBy(partition_col).orderBy(*order))
        .cast("long")
        - 1
    )


def _partition_sizes(keyed: DataFrame, n_partitions: int) -> DataFrame:
    """Return one row whose `sizes` array holds the row count of every partition, even if empty."""
    zeros = keyed.sparkSession.range(0, n_partitions, 1, 1).selectExpr(
        "id AS partition", "0 AS n"
    )
    ones = keyed.selectExpr("partition", "1 AS n")
    counts = ones.unionByName(zeros).groupBy("partition").agg(F.sum("n").alias("n"))
    return counts.agg(
        sort_array(collect_list(struct("partition", "n")))["n"].alias("sizes")
    )


def communication_matrix(
    source_sizes: DataFrame, target_sizes: Column, n_partitions: int, seed: int
) -> DataFrame:
    """Sample the `counts` array for each `partition`: the number of rows it sends to each target.

    `source_sizes` is a single row with the partition `sizes`; `target_sizes` is the array of row
    counts per target. Each level bisects a range of partitions and samples the first half's share
    of every target count. The halves are then independent, so they can be processed in parallel.
    """
    split_expr = f"""inline(array(
        struct(partition, slice(sizes, 1, half) AS sizes, taken AS counts),
        struct(partition + half AS partition, slice(sizes, half + 1, {n_partitions}) AS sizes,
               zip_with(counts, taken, (due, gone) -> due - gone) AS counts)))"""
    nodes = source_sizes.select(
        expr("0L AS partition"), "sizes", target_sizes.alias("counts")
    )
    for level in range((n_partitions - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, get_shuffle_partitions(nodes.sparkSession))
            )
        n_draws = _total(F.slice("sizes", 1, col("half")))
        node_seed = xxhash64(lit(seed), lit(level), "partition")
        nodes = (
            nodes.withColumn("half", expr("int(size(sizes) div 2)"))
            .withColumn(
                "taken", _multivariate_hypergeometric(col("counts"), n_draws, node_seed)
            )
            .selectExpr(split_expr)
            .filter("size(sizes) > 0")
        )
    return nodes.select("partition", "counts")


def _multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts without replacement, first across blocks and then within each."""

    def sample_block(block_draws: Column, block_index: Column) -> Column:
        return _draw_sequentially(
            _slice_block(counts, block_index),
            block_draws,
            xxhash64(seed, lit("block"), block_index),
        )

    return flatten(
        transform(
            _draw_sequentially(_block_totals(counts), n_draws, seed), sample_block
        )
    )


def _draw_sequentially(counts: Column, n_draws: Column, seed: Column) -> Column:
    """Sample each category's count in turn, conditional on the counts already drawn."""

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(drawn: Column) -> Column:
            return struct(
                array_append(acc.taken, drawn).alias("taken"),
                (acc.sample - drawn).alias("sample"),
                (acc.population - count).alias("population"),
            )

        category_seed = xxhash64(seed, size(acc.taken))
        drawn = hypergeometric(acc.population, count, acc.sample, category_seed)
        return transform(array(drawn), update_state)[0]

    initial = struct(
        array().cast("array<long>").alias("taken"),
        n_draws.alias("sample"),
        _total(counts).alias("population"),
    )
    return aggregate(counts, initial, sample_category)["taken"]


def hypergeometric(
    population: Column, successes: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `n_draws` draws without replacement, seeded by `seed`.

    Uses the Gumbel-max trick: select the outcome that maximizes log-probability plus Gumbel noise.
    Outcomes too far from the mean to be reachable with 53 random bits are skipped.
    """
    mean = n_draws * (successes / greatest(population, lit(1)))
    radius = 10 * sqrt(mean) + 30
    lower_bound = greatest(
        lit(0), n_draws + successes - population, floor(mean - radius)
    )
    upper_bound = least(n_draws, successes, ceil(mean + radius))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("score"), outcome.alias("outcome"))
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2.0**52
        score = acc.log_weight - log(-log(uniform))
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (n_draws - k)
            / (population - successes - n_draws + k + 1)
        )
        candidate = make_state(acc.log_weight + log(pmf_ratio), score, k)
        return candidate.withField("best", greatest(acc.best, candidate.best))

    initial = make_state(lit(0.0), lit(-math.inf), lower_bound)
    return aggregate(sequence(lower_bound, upper_bound), initial, update_state)["best"][
        "outcome"
    ]


def _total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def _slice_block(counts: Column, block_index: Column) -> Column:
    return F.slice(counts, block_index * _BLOCK_LENGTH + 1, _BLOCK_LENGTH)


def _block_totals(counts: Column) -> Column:
    last_block = floor((size(counts) - 1) / _BLOCK_LENGTH).cast("int")
    return transform(
        sequence(lit(0), last_block), lambda i: _total(_slice_block(counts, i))
    )


def _running_sums(counts: Column) -> Column:
    def accumulate_block(end: Column, block_index: Column) -> Column:
        return _running_sums_from(
            end - _total(_slice_block(counts, block_index)),
            _slice_block(counts, block_index),
        )

    return flatten(
        transform(_running_sums_from(lit(0), _block_totals(counts)), accumulate_block)
    )


def _running_sums_from(start: Column, counts: Column) -> Column:
    def append_sum(sums: Column, count: Column) -> Column:
        return array_append(
            sums, coalesce(try_element_at(sums, lit(-1)), start) + count
        )

    return aggregate(counts, array().cast("array<long>"), append_sum)
