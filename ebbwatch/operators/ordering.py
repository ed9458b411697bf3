"""Ordered computations that stay parallel when group sizes are skewed.

A standard window sorts each group in a single task. This module samples the input to find groups
that exceed the target partition size and range-partitions them into slices by sort key. The window
runs within each slice, and a table with one row per slice supplies the offsets from preceding
slices. Sampling only affects load balancing; results are exact for any slice boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from ebbwatch.functions.sql import optimization_barrier, identifier
from ebbwatch.operators.joins import skew_safe_join
from ebbwatch.runtime import (
    create_local_df,
    materialize,
    materialize_as_parquet,
    get_shuffle_partitions,
)

# Groups up to this size sort quickly in a single task, regardless of skew.
SMALL_GROUP_ROWS = 50_000

_SAMPLE_RATE = 1 / 256
_PICKS_PER_PARTITION = 128
_MAX_PICKS = 2**16
_CUTS_PER_FAIR_SHARE = 8
_MAX_TOP_LANES = 1024
_COPIES_PER_CHUNK = 1000


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression, its aggregate function, and a function to merge partial aggregates."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum that is 0 before the first row."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that is null before the first value."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that is null before the first value."""
    return RunningAggregate(value, F.min, least)


class OrderedGroups:
    """Rows grouped on `by` and sorted on `order`, with skewed groups split across tasks.

    The constructor samples `df`, and computing a result reads it up to two more times, so it should
    be a plain scan or a materialized DataFrame.

    Attributes:
        has_large_ties: Whether too many rows share the same `by` and `order` values for range
            partitioning to balance them. If so, callers should use `merge_ties` where possible.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> None:
        self._rows = df
        self._by = list(by)
        self._order = list(order)
        n_partitions = get_shuffle_partitions(df.sparkSession)
        samples, n_rows = _sample_and_estimate_count(df, [*by, *order], n_partitions)
        target_fraction = max(1 / n_partitions, SMALL_GROUP_ROWS / max(n_rows, 1))
        samples_per_task = max(target_fraction * len(samples), 2)
        group_sizes = Counter(sample[: len(by)] for sample in samples)
        skewed_samples = [
            sample
            for sample in samples
            if group_sizes[sample[: len(by)]] > samples_per_task
        ]
        self._cuts = skewed_samples[
            :: max(int(samples_per_task / _CUTS_PER_FAIR_SHARE), 1)
        ]
        self.has_large_ties = any(
            n > samples_per_task / 2 for n in Counter(skewed_samples).values()
        )

    def running(
        self,
        measures: Mapping[str, RunningAggregate],
        descending: bool = False,
        merge_ties: bool = False,
    ) -> DataFrame:
        """Compute the running aggregates in `measures` within each group.

        Each measure `m` adds three columns: `m` for the current row, `m_before` over preceding
        rows, and `m_total` over the group. With `merge_ties`, rows with the same `by` and `order`
        values are pre-aggregated before the shuffle, and their other columns are dropped.
        """
        df = self._sliced() if self._cuts else self._rows
        partition_keys = [*self._by, "_slice"] if self._cuts else self._by
        agg_exprs = [
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
        if merge_ties:
            running_df = df.groupBy(*partition_keys, *self._order).agg(*agg_exprs)
        else:
            running_df = df.withColumns(
                {name: measure.value for name, measure in measures.items()}
            )
        running_df = running_df.withColumns(
            _build_window_exprs(measures, partition_keys, self._order, descending)
        )
        if not self._cuts:
            return running_df

        offset_exprs = _build_window_exprs(measures, self._by, ["_slice"], descending)
        offsets_df = (
            df.filter("_is_cut")
            .groupBy(*partition_keys)
            .agg(*agg_exprs)
            .select(
                *partition_keys,
                struct(*(c.alias(name) for name, c in offset_exprs.items())).alias(
                    "_carry"
                ),
            )
        )
        combined_exprs = {}
        for name, measure in measures.items():
            before_col = f"{name}_before"
            total_col = f"{name}_total"
            combined_exprs[before_col] = measure.combine(
                col(f"_carry.{before_col}"), col(before_col)
            )
            combined_exprs[total_col] = coalesce(f"_carry.{total_col}", total_col)
        # Safe to broadcast: `offsets_df` covers only split groups, at most two rows per boundary.
        joined_df = running_df.join(broadcast(offsets_df), partition_keys, "left")
        return joined_df.withColumns(combined_exprs).drop("_slice", "_is_cut", "_carry")

    def _sliced(self) -> DataFrame:
        """Add `_slice`, non-decreasing within a group, and `_is_cut`, which flags split groups."""
        df, sort_key = self._rows, struct(*self._order)
        schema = df.select(*self._by, *self._order).schema
        boundaries_df = (
            create_local_df(df.sparkSession, self._cuts, schema)
            .coalesce(1)
            .groupBy(*self._by)
            .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
        )
        if self._by:
            df = df.join(broadcast(boundaries_df), self._by, "left")
        else:
            df = df.withColumn("_cuts", boundaries_df.scalar())
        df = df.withColumns({"_position": sort_key, "_is_cut": isnotnull("_cuts")})
        sliced_df = search_sorted(df, "_cuts", "_position", "_slice", len(self._cuts))
        return sliced_df.drop("_cuts", "_position")


def _sample_and_estimate_count(
    df: DataFrame, columns: Sequence[str], n_partitions: int
) -> tuple[list[tuple], float]:
    """Sample up to `_MAX_PICKS` rows and estimate the total row count in a single pass."""
    n_samples = min(_PICKS_PER_PARTITION * n_partitions, _MAX_PICKS)
    buckets = (
        df.select(*columns)
        .sample(_SAMPLE_RATE, seed=1)
        .selectExpr(f"rand(1000003) * {n_samples} AS draw", "struct(*) AS row")
        .groupBy(expr("int(draw)"))
        .agg(expr("min_by(row, draw) AS pick"), expr("count(*) AS n"))
        .collect()
    )
    return [tuple(bucket.pick) for bucket in buckets], sum(
        bucket.n for bucket in buckets
    ) / _SAMPLE_RATE


def _build_window_exprs(
    measures: Mapping[str, RunningAggregate],
    by: Sequence[str],
    order: Sequence[str],
    descending: bool,
) -> dict[str, Column]:
    """Build window expressions that aggregate each measure over preceding rows and all rows."""
    window = Window.partitionBy(*by).orderBy(*map(desc if descending else asc, order))
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    # Combine with null so that an empty frame yields the measure's initial value.
    return {
        f"{name}_{suffix}": measure.combine(
            lit(None), measure.aggregate(name).over(frame)
        )
        for name, measure in measures.items()
        for suffix, frame in frames.items()
    }


def search_sorted(
    df: DataFrame, boundaries_col: str, value: str, name: str, max_boundaries: int
) -> DataFrame:
    """Add column `name`, counting entries of the sorted array `boundaries_col` that are <= `value`.

    The binary search is unrolled into one projection per iteration so that it supports codegen.
    """
    index = lit(0)
    for power in reversed(range(max_boundaries.bit_length())):
        df = df.withColumn(name, index)
        step = 2**power
        index = expr(
            f"{name} + IF(get({boundaries_col}, {name} + {step - 1}) <= {value}, {step}, 0)"
        )
    # Prevent the steps from being inlined into a filter, where the expression grows exponentially.
    return df.withColumn(name, optimization_barrier(index))


def with_group_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number per group as `name`, and the group's row count as `group_size`.

    `order` is ascending, and tied rows get consecutive numbers. `df` should be a plain scan or a
    materialized DataFrame.
    """
    sort_keys = {f"_key{i}": key for i, key in enumerate(order)}
    counts_df = OrderedGroups(df.withColumns(sort_keys), by, sort_keys).running(
        {"_n": running_sum(lit(1))}
    )
    return counts_df.selectExpr(
        *map(identifier, df.columns),
        f"_n_before + 1 AS {name}",
        "_n_total AS group_size",
    )


def sort_with_row_number(
    df: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Sort globally and add a 1-based row number as `name`. Rows are sorted once and stay sorted.

    The row number is the row's position in its partition plus the row count of earlier partitions.
    """
    partition_id = spark_partition_id()
    local_index = monotonically_increasing_id() - shiftleft(
        partition_id.cast("long"), 33
    )
    sorted_df = materialize(
        df.orderBy(*order).withColumns({"_partition": partition_id, name: local_index})
    )
    partition_sizes = dict(sorted_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = from_json(lit(str(list(offsets))), "array<long>")[col("_partition")]
    return sorted_df.withColumn(name, offset + col(name)).drop("_partition")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1 in `name`. Input rows should be distinct.

    Each group is salted into hash buckets that keep their own top `k`, which bounds the number of
    rows in the group's final ranking.
    """
    if by:
        n_buckets = min(get_shuffle_partitions(df.sparkSession), _MAX_TOP_LANES)
        salted_window = Window.partitionBy(
            *by, pmod(xxhash64("*"), lit(n_buckets))
        ).orderBy(*order)
        candidates_df = df.withColumn(name, row_number().over(salted_window)).filter(
            col(name) <= k
        )
    else:
        candidates_df = df.orderBy(*order).limit(k)
    group_window = Window.partitionBy(*by).orderBy(*order)
    return candidates_df.withColumn(name, row_number().over(group_window)).filter(
        col(name) <= k
    )


def describe_by_group(
    df: DataFrame, by: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-group `count`, `mean`, sample `std`, `min`, `max` and exact quantiles.

    Spark's `percentile` returns the same interpolated quantiles, but holds all of a group's
    distinct values in a single task's memory.
    """
    histogram_df = materialize(
        df.filter(isnotnull(value))
        .groupBy(*by, col(value).cast("double").alias("_value"))
        .agg(F.count("*").alias("_weight"))
    )
    measures = {
        "_n": running_sum(col("_weight")),
        "_sum": running_sum(expr("_weight * _value")),
    }
    cumulative_df = OrderedGroups(histogram_df, by, ["_value"]).running(measures)

    sum_of_squares = "sum(_n * pow(_value - _sum_total / _n_total, 2))"
    return cumulative_df.groupBy(*by).agg(
        expr("zeroifnull(sum(_n))").alias("count"),
        expr("sum(_sum) / sum(_n)").alias("mean"),
        expr(f"sqrt(try_divide({sum_of_squares}, sum(_n) - 1))").alias("std"),
        F.min("_value").alias("min"),
        F.max("_value").alias("max"),
        *(_quantile(q).alias(name) for name, q in quantiles.items()),
    )


def compute_exact_quantile(
    df: DataFrame, by: Sequence[str], value: str, q: float
) -> DataFrame:
    """Compute an interpolated `quantile` for each group with non-null keys, without a full sort.

    Values are counted in log-scale buckets about 2% wide. Only the one or two buckets containing
    the target ranks are then sorted. `df` is read twice.
    """
    log_bucket = "floor(64 * log1p(1e9 * abs(_value)))"
    values_df = (
        df.select(*by, col(value).cast("double").alias("_value"))
        .dropna()
        .withColumn("_bucket", expr(f"IF(_value < 0, -{log_bucket}, {log_bucket})"))
    )
    buckets_df = values_df.groupBy(*by, "_bucket").agg(F.count("*").alias("_all"))
    target_rank = f"{q!r}D * (_all_total - 1)"
    target_buckets_df = buckets_df.withColumns(
        _build_window_exprs(
            {"_all": running_sum(col("_all"))}, by, ["_bucket"], descending=False
        )
    ).filter(
        f"_all_before <= ceil({target_rank}) AND _all_before + _all > floor({target_rank})"
    )
    histogram_df = materialize(
        skew_safe_join(
            values_df,
            materialize_as_parquet(target_buckets_df),
            [*by, "_bucket"],
            "inner",
        )
        .groupBy(*by, "_value", "_all_before", "_all_total")
        .agg(F.count("*").alias("_weight"))
    )
    cumulative_df = OrderedGroups(
        histogram_df, [*by, "_all_before"], ["_value"]
    ).running({"_n": running_sum(col("_weight"))})
    group_rank_exprs = {
        "_n_before": expr("_all_before + _n_before"),
        "_n_total": col("_all_total"),
    }
    return (
        cumulative_df.withColumns(group_rank_exprs)
        .groupBy(*by)
        .agg(_quantile(q).alias("quantile"))
    )


def _quantile(q: float) -> Column:
    """Build an aggregate that interpolates quantile `q` from ranks `_n_before` out of `_n_total`."""
    target_rank = f"{q!r}D * (_n_total - 1)"
    lower = f"max(IF(_n_before <= floor({target_rank}), _value, NULL))"
    upper = f"max(IF(_n_before <= ceil({target_rank}), _value, NULL))"
    return expr(f"{lower} + max({target_rank} % 1) * ({upper} - {lower})")


def expand_duplicates(df: DataFrame, count: str) -> DataFrame:
    """Return `count` - 1 copies of each row to restore the duplicates merged by `OrderedGroups`.

    A row can represent billions of duplicates, so copies are generated in chunks across the cluster.
    """

    def explode_chunks(chunk_size: int) -> Column:
        chunk_starts = f"sequence(0L, _due - 1, {chunk_size}L)"
        return expr(
            f"explode(transform({chunk_starts}, start -> least(_due - start, {chunk_size})))"
        )

    return (
        df.withColumn("_due", col(count) - 1)
        .filter("_due > 0")
        .withColumn("_due", explode_chunks(_COPIES_PER_CHUNK**2))
        .withColumn("_due", explode_chunks(_COPIES_PER_CHUNK))
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn("_due", expr("explode(array_repeat(true, int(_due)))"))
        .drop("_due")
    )
