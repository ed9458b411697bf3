"""Fast approximate metrics from mergeable sketches, for logs too large to shuffle by customer."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from ebbwatch.functions.times import date_of
from ebbwatch.operators import metrics
from ebbwatch.operators.events import is_event_type
from ebbwatch.operators.joins import null_safe_join, broadcast_if_small
from ebbwatch.operators.sequences import GAP_COL, compute_event_type_gaps
from ebbwatch.runtime import (
    create_local_df,
    materialize,
    materialize_as_parquet,
    get_shuffle_partitions,
)
from ebbwatch.schema import (
    CUSTOMER_COL,
    LABEL_COL,
    PROBABILITY_COL,
    EVENT_TIME_COL,
    EVENT_TYPE_COL,
)
from ebbwatch.settings import Settings

# 2^14 registers give distinct counts a standard error below 1%.
HLL_LG_CONFIG_K = 14

_QUANTILE_ACCURACY = 10_000
_SCORE_BINS = 2**14
# Each refinement pass splits up to _BINS_TO_SPLIT bins per group into _SPLIT_FACTOR sub-bins each.
_BINS_TO_SPLIT = 32
_SPLIT_FACTOR = 256


def _customer_sketch(condition: Column | None = None) -> Column:
    # Hash the key because sketches ignore the empty string, which is a valid customer key.
    key_hash = xxhash64(CUSTOMER_COL)
    return hll_sketch_agg(
        key_hash if condition is None else when(condition, key_hash), HLL_LG_CONFIG_K
    )


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a `lane` salt for two-stage aggregation, so no single task merges every large sketch."""
    n_salts = math.isqrt(get_shuffle_partitions(df.sparkSession))
    return df.withColumn("lane", spark_partition_id() % n_salts)


def estimate_monthly_reach(log: DataFrame) -> DataFrame:
    """Count events and estimate distinct customers per event type and month.

    A null in either grouping column marks a total.
    """
    reach_df = (
        log.groupBy(
            EVENT_TYPE_COL, trunc(date_of(EVENT_TIME_COL), "month").alias("event_month")
        )
        .agg(count("*").alias("n"), _customer_sketch().alias("sketch"))
        .cube(EVENT_TYPE_COL, "event_month")
        .agg(
            F.sum("n").alias("n_events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
    )
    # A cube over an empty log returns no rows, so supply a default grand total.
    zero_total_df = create_local_df(
        log.sparkSession, [(None, None, 0, 0)], reach_df.schema
    )
    count_aggs = (F.max(name).alias(name) for name in ("n_events", "approx_customers"))
    return (
        reach_df.union(zero_total_df)
        .groupBy(EVENT_TYPE_COL, "event_month")
        .agg(*count_aggs)
    )


def estimate_active_customers(log: DataFrame, settings: Settings) -> DataFrame:
    """Estimate distinct customers with a strong event for each log date and trailing window."""
    daily_df = materialize(
        log.groupBy(date_of(EVENT_TIME_COL).alias("event_date")).agg(
            _customer_sketch(is_event_type(settings.strong_types)).alias("sketch")
        )
    )
    # Merge daily sketches into trailing blocks, then blocks into windows. This takes far fewer
    # merges than building each window from daily sketches.
    block_days = math.gcd(*settings.windows)
    blocks_df = (
        daily_df.repartition(
            get_shuffle_partitions(log.sparkSession), trunc("event_date", "month")
        )
        .selectExpr(
            f"explode(sequence(event_date, event_date + {block_days - 1})) AS end",
            "sketch",
        )
        .groupBy("end")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    target_windows_sql = ", ".join(
        f"struct(end + {offset} AS event_date, {window_days} AS window_days)"
        for window_days in settings.windows
        for offset in range(0, window_days, block_days)
    )
    estimates_df = (
        blocks_df.selectExpr(f"inline(array({target_windows_sql}))", "sketch")
        .groupBy("event_date", "window_days")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"))
    )
    date_spine_df = daily_df.selectExpr(
        "explode(sequence(min(event_date), max(event_date))) AS event_date"
    ).withColumn("window_days", explode(lit(list(settings.windows))))
    return date_spine_df.join(
        estimates_df, ["event_date", "window_days"], "left"
    ).fillna(0)


def estimate_gap_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate per-type quantiles of gaps between a customer's events, within 0.01% rank error."""
    estimates = percentile_approx(
        GAP_COL, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        compute_event_type_gaps(log)
        .filter(isnotnull(GAP_COL))
        .groupBy(EVENT_TYPE_COL)
        .agg(count("*").alias("n_gaps"), estimates.alias("estimates"))
        .select("*", explode(map_from_arrays(lit(list(percentiles)), "estimates")))
        .selectExpr(EVENT_TYPE_COL, "key AS pct", "n_gaps", "value AS approx_gap_days")
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find customer keys with more than `min_share` of all events, e.g. guest checkouts and bots.

    Every such key is returned, and no key below `min_share / 2` is. The error in each count is
    less than `min_share / 4` of the total event count.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        _with_salt(log)
        .groupBy("lane")
        .agg(
            count("*").alias("n"),
            expr(
                f"approx_top_k_accumulate({CUSTOMER_COL}, {max_items_tracked}) AS sketch"
            ),
        )
        # Group by a constant so that an empty log yields no rows instead of an untyped sketch.
        .groupBy(lit(True))
        .agg(
            F.sum("n").alias("total_events"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_events")
        .filter(col("count") > col("total_events") * (0.75 * min_share))
        .selectExpr(f"item AS {CUSTOMER_COL}", "count AS approx_events", "total_events")
    )


def estimate_type_overlap(log: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Estimate customer union and intersection sizes for each pair of `event_types` in the log.

    The log is aggregated to one sketch per listed type before the pairwise comparison.
    """
    sketches_df = (
        _with_salt(log.filter(is_event_type(event_types)))
        .groupBy(EVENT_TYPE_COL, "lane")
        .agg(theta_sketch_agg(xxhash64(CUSTOMER_COL), HLL_LG_CONFIG_K).alias("sketch"))
        .groupBy(col(EVENT_TYPE_COL).alias("name"))
        .agg(theta_union_agg("sketch", HLL_LG_CONFIG_K).alias("sketch"))
        .selectExpr("sort_array(collect_list(struct(name, sketch))) AS types")
    )
    union_sql = (
        f"theta_sketch_estimate(theta_union(a.sketch, b.sketch, {HLL_LG_CONFIG_K}))"
    )
    intersection_sql = "theta_sketch_estimate(theta_intersection(a.sketch, b.sketch))"
    return (
        sketches_df.selectExpr("types", "posexplode(types) AS (place, a)")
        .selectExpr("a", "explode(slice(types, place + 2, size(types))) AS b")
        .selectExpr(
            "a.name AS type_a",
            "b.name AS type_b",
            f"{union_sql} AS approx_either",
            f"least({intersection_sql}, {union_sql}) AS approx_both",
        )
    )


def estimate_ranking_metrics(
    predictions: DataFrame,
    by: Sequence[str],
    roc_tolerance: float = 0.004,
    pr_tolerance: float = 0.008,
) -> DataFrame:
    """Estimate per-group ROC AUC and average precision of archived predictions, within tolerance.

    Scores in the same histogram bin are treated as ties, and the bin counts bound the resulting
    error. If a group's scores are too tightly clustered to meet a tolerance, only its highest-error
    bins are split and recounted.
    """
    valid_df = metrics.get_valid_predictions(predictions, by)
    bins_df = _build_histogram(valid_df, by, floor(col(PROBABILITY_COL) * _SCORE_BINS))
    while True:
        bins_df = materialize_as_parquet(
            _flag_coarse_bins(bins_df, by, roc_tolerance, pr_tolerance)
        )
        coarse_bins_df = bins_df.filter("is_too_coarse").select(*by, "low", "high")
        if coarse_bins_df.isEmpty():
            break
        matched_df = null_safe_join(
            predictions, broadcast_if_small(coarse_bins_df), by, "inner"
        ).filter(
            col(PROBABILITY_COL).between(col("low"), col("high"))
            & col(LABEL_COL).isin(0, 1)
        )
        deduplicated_df = matched_df.select(
            *by, CUSTOMER_COL, PROBABILITY_COL, LABEL_COL, "low", "high"
        ).distinct()
        sub_bin = expr(
            f"floor(({PROBABILITY_COL} - low) / (high - low) * {_SPLIT_FACTOR})"
        )
        refined_bins_df = _build_histogram(deduplicated_df, by, struct("low", sub_bin))
        bins_df = (
            bins_df.filter("NOT is_too_coarse")
            .select(*refined_bins_df.columns)
            .union(refined_bins_df)
        )
    return metrics.compute_auc_from_counts(bins_df, by).selectExpr(
        *by,
        "n_churned + n_active AS n_rows",
        "roc_auc AS approx_roc_auc",
        "IF(n_active > 0, pr_auc, NULL) AS approx_pr_auc",
    )


def _build_histogram(
    predictions: DataFrame, by: Sequence[str], bin_key: Column
) -> DataFrame:
    bins_df = predictions.groupBy(*by, bin_key.alias("bin")).agg(
        expr(f"count_if({LABEL_COL} = 1) AS churned"),
        expr(f"count_if({LABEL_COL} = 0) AS active"),
        F.min(PROBABILITY_COL).alias("low"),
        F.max(PROBABILITY_COL).alias("high"),
    )
    return bins_df.drop("bin")


def _flag_coarse_bins(
    bins: DataFrame, by: Sequence[str], roc_tolerance: float, pr_tolerance: float
) -> DataFrame:
    """Add cumulative counts and an `is_too_coarse` flag.

    The flag marks the highest-error bins of groups that exceed either tolerance.
    """
    group_window = Window.partitionBy(*by)
    score_desc_window = group_window.orderBy(desc("low"))
    cumulative_df = bins.withColumns(
        {
            f"{name}_before": F.sum(name).over(score_desc_window) - col(name)
            for name in ("churned", "active")
        }
        | {
            f"{name}_total": F.sum(name).over(group_window)
            for name in ("churned", "active")
        }
    )
    # Within a bin, active rows may all rank below churned rows (best case) or above (worst case).
    max_precision_sql = (
        "try_divide(churned_before + churned, churned_before + churned + active_before)"
    )
    min_precision_sql = (
        "(churned_before + 1) / (churned_before + 1 + active_before + active)"
    )
    error_ratios = {
        "roc_doubt": f"active / active_total / 2 / {roc_tolerance}D",
        "pr_doubt": f"({max_precision_sql} - {min_precision_sql}) / {pr_tolerance}D",
    }
    contributes_error_sql = "low < high AND churned > 0 AND active_total > 0"
    errors_df = cumulative_df.selectExpr(
        "*",
        *(
            f"IF({contributes_error_sql}, churned / churned_total * {ratio}, 0) {name}"
            for name, ratio in error_ratios.items()
        ),
    )
    max_error_ratio = greatest(*error_ratios)
    exceeds_tolerance = (
        greatest(*(F.sum(name).over(group_window) for name in error_ratios)) > 1
    )
    is_split_candidate = (
        row_number().over(group_window.orderBy(max_error_ratio.desc(), "low"))
        <= _BINS_TO_SPLIT
    )
    return errors_df.withColumn(
        "is_too_coarse", exceeds_tolerance & is_split_candidate & (max_error_ratio > 0)
    )
