"""Test that splitting skewed groups preserves ordered results and balances partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    median,
    percentile,
    spark_partition_id,
    when,
    zeroifnull,
)

from ebbwatch.functions.times import elapsed_days
from ebbwatch.operators import joins, ordering, profiling, sequences
from ebbwatch.operators.ordering import OrderedGroups, running_max, running_sum
from ebbwatch.runtime import create_local_df
from ebbwatch.operators.risk import rank_scores
from ebbwatch.schema import CUSTOMER_COL, EVENT_TIME_COL, EVENT_TYPE_COL
from ebbwatch.settings import Settings
from tests.builders import Event, at, day, make_log
from tests.compare import assert_rows_equal
from tests.executed import executed_plans

N_ROWS = 30_000


@pytest.fixture(autouse=True)
def cut_small_groups_too(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 0)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def skewed_df(spark):
    """Build a DataFrame with 50% of rows on one key, 10% on a null key, and some null values."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 > 1 THEN string(id % 500) END AS key",
        "nullif(pmod(hash(id), 1000), 7) AS value",
    )


def make_hot_key_events(spark, with_duplicates: bool):
    """Build a log where one customer has half the events, mostly identical if `with_duplicates`."""
    is_duplicate = f"id % 2 = 0 AND id % 10 > 0 AND {with_duplicates}"
    minutes = f"IF({is_duplicate}, 200000, pmod(hash(id), 400000))"
    return spark.range(N_ROWS).selectExpr(
        f"IF(id % 2 = 0, 'guest', string(id % 999)) AS {CUSTOMER_COL}",
        f"TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MINUTE * {minutes} AS {EVENT_TIME_COL}",
        f"IF(id % 7 = 0 AND NOT ({is_duplicate}), 'order', 'click') AS {EVENT_TYPE_COL}",
    )


def get_max_partition_size(df) -> int:
    partition_ids = (
        df.withColumn("partition", spark_partition_id()).toPandas().partition
    )
    return partition_ids.value_counts().max()


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_window_functions(spark, by, descending):
    df = skewed_df(spark)
    window = Window.partitionBy(*by).orderBy(desc("id") if descending else "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "id",
        zeroifnull(F.sum("value").over(preceding_window)),
        F.sum("value").over(Window.partitionBy(*by)),
        F.max("value").over(preceding_window),
    )
    aggregates = {"sum": running_sum(col("value")), "max": running_max(col("value"))}
    actual = OrderedGroups(df, by, ["id"]).running(aggregates, descending)
    assert_rows_equal(
        actual.select("id", "sum_before", "sum_total", "max_before"), expected.collect()
    )


@pytest.mark.parametrize("copies", [False, True])
def test_event_gaps_are_exact_and_avoid_skew_for_hot_key(spark, uncoalesced, copies):
    log = make_hot_key_events(spark, copies)
    prev_time = lag(EVENT_TIME_COL).over(
        Window.partitionBy(CUSTOMER_COL, EVENT_TYPE_COL).orderBy(EVENT_TIME_COL)
    )
    expected = log.select(
        CUSTOMER_COL,
        EVENT_TYPE_COL,
        EVENT_TIME_COL,
        elapsed_days(prev_time, EVENT_TIME_COL).alias("gap_days"),
    )
    gaps_df = sequences.compute_event_type_gaps(log)
    assert_rows_equal(gaps_df, expected)
    assert (
        get_max_partition_size(gaps_df)
        < N_ROWS / 5
        < get_max_partition_size(expected) / 2
    )


@pytest.mark.parametrize("copies", [False, True])
def test_median_caches_gaps_for_both_passes_then_unpersists(spark, copies):
    log = make_hot_key_events(spark, copies)
    spark.catalog.clearCache()
    with executed_plans(spark) as plans:
        medians = sequences.compute_median_gap_by_type(log).collect()
    gap_plans = [
        plan for plan in plans if f"windowspecdefinition({CUSTOMER_COL}" in plan
    ]
    assert gap_plans and all("InMemoryTableScan" in plan for plan in gap_plans)
    assert all("StorageLevel(disk, 1 replicas)" in plan for plan in gap_plans)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert_rows_equal(
        sequences.compute_event_type_gaps(log)
        .groupBy(EVENT_TYPE_COL)
        .agg(median("gap_days")),
        medians,
    )


def test_event_type_summary_counts_duplicates_and_excludes_incomplete_events(spark):
    incomplete_events = [
        Event(None, day(0), "open"),
        Event("k", None, "open"),
        Event("k", day(0), None),
    ]
    assert profiling.summarize_event_types(make_log(spark, incomplete_events)).isEmpty()
    events = [*(Event("k", day(n), "open") for n in (0, 0, 3)), Event("k", day(1), "")]
    assert_rows_equal(
        profiling.summarize_event_types(make_log(spark, events + incomplete_events)),
        [("open", 3, 1, 3.0, 1.5, 2.0, 1.0, 1.0), ("", 1, 1, 1.0, None, 2.0, 1.0, 1.0)],
    )


@pytest.mark.parametrize("copies", [False, True])
def test_join_next_order_is_exact_and_avoids_skew_for_hot_key(
    spark, uncoalesced, copies
):
    log = make_hot_key_events(spark, copies)
    next_order_time = F.min(
        when(col(EVENT_TYPE_COL) == "order", col(EVENT_TIME_COL))
    ).over(Window.partitionBy(CUSTOMER_COL).orderBy(desc(EVENT_TIME_COL)))
    expected = log.select(
        CUSTOMER_COL,
        EVENT_TYPE_COL,
        EVENT_TIME_COL,
        next_order_time.alias("order_time"),
    )
    joined_df = sequences.join_next_order(log).drop("days_to_next_order")
    assert_rows_equal(joined_df, expected.where(col(EVENT_TYPE_COL) != "order"))
    assert get_max_partition_size(joined_df) < N_ROWS / 5


def test_quantiles_match_numpy(spark):
    df = skewed_df(spark).selectExpr(
        "key = 'hot' AS hot", "value + id % 9 / 9 AS value"
    )
    quantiles = {"low": 0.0, "median": 0.5, "p99": 0.99, "high": 1.0}
    expected = [
        (
            is_hot,
            len(v),
            v.mean(),
            v.std(),
            v.min(),
            v.max(),
            *np.quantile(v, [*quantiles.values()]),
        )
        for is_hot in (True, False, None)
        for v in [df.where(col("hot").eqNullSafe(is_hot)).toPandas().value.dropna()]
    ]
    assert_rows_equal(
        ordering.describe_by_group(df, ["hot"], "value", quantiles), expected
    )


def test_top_k_per_group_matches_row_number_filter(spark):
    df = skewed_df(spark)
    order_cols = [col("value"), col("id")]
    ranked_df = ordering.with_group_row_number(df, ["key"], order_cols, "place").drop(
        "group_size"
    )
    top_k_df = ordering.top_k_per_group(df, ["key"], order_cols, 40, "place")
    assert_rows_equal(top_k_df, ranked_df.where("place <= 40").collect())


def test_search_sorted_handles_long_arrays(spark):
    df = create_local_df(
        spark, zip([None, -1, 0, 1, 2, 131068, 131069, 10**9]), "value int"
    )
    df = df.withColumn("edges", expr("sequence(0, 131068, 2)"))
    indices_df = (
        ordering.search_sorted(df, "edges", "value", "n", 65535)
        .where("n >= 0")
        .select("n")
    )
    assert [n for (n,) in indices_df.collect()] == [0, 0, 1, 1, 2, 65535, 65535, 65535]


def test_gaps_use_elapsed_days_not_calendar_days(spark):
    times = [
        "2024-03-09 23:00",
        "2024-03-10 01:00",
        "2024-03-11 01:00",
        "2024-03-12 00:59",
    ]
    log = make_log(spark, [Event("k", at(time), "open") for time in times])
    gaps_df = sequences.compute_strong_event_gaps(log, Settings()).orderBy(
        EVENT_TIME_COL
    )
    assert [row.gap_days for row in gaps_df.collect()] == [None, 0, 1, 0]


def test_order_follow_rate_window_bounds_are_inclusive(spark):
    events = [
        Event("k", day(0), "week_before"),
        Event("k", day(7), "same_instant"),
        Event("k", day(-0.001), "too_early"),
        Event("other", day(7), "same_instant"),
    ]
    assert sequences.compute_order_follow_rate(make_log(spark, events)).isEmpty()
    rates_df = sequences.compute_order_follow_rate(
        make_log(spark, [*events, Event("k", day(7), "order")])
    )
    expected = [
        ("week_before", 1, 1.0),
        ("same_instant", 2, 0.5),
        ("too_early", 1, None),
    ]
    assert [tuple(row) for row in rates_df.collect()] == expected


@pytest.mark.parametrize("copies", [1000, 200_000])
def test_duplicate_rows_get_distinct_ranks_at_any_size(spark, copies):
    scores_df = spark.range(copies).selectExpr(
        f"'k' {CUSTOMER_COL}", "0.5D churn_probability", "7 extra"
    )
    ranked_by_key_df = ordering.with_group_row_number(
        scores_df, [], [col(CUSTOMER_COL)], "risk_rank"
    )
    for ranked_df in (rank_scores(scores_df), ranked_by_key_df):
        actual = ranked_df.selectExpr(
            "count(DISTINCT risk_rank)", "max(risk_rank)", "sum(extra)"
        )
        assert_rows_equal(actual, [(copies, copies, 7 * copies)])


@pytest.mark.parametrize("q", [0.0, 0.5, 0.93])
def test_bucketed_quantile_matches_exact_percentile(spark, q):
    df = (
        skewed_df(spark)
        .dropna(subset="key")
        .selectExpr("key", "pow(value - 300, 3) / 7 AS value")
    )
    expected = df.groupBy("key").agg(percentile("value", q))
    assert_rows_equal(
        ordering.compute_exact_quantile(df, ["key"], "value", q), expected.collect()
    )


def test_skew_safe_join_distributes_hot_key_when_table_is_too_large_to_broadcast(
    spark, uncoalesced, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "heavy_key_count", lambda spark: 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = skewed_df(spark)
        joined_df = joins.skew_safe_join(df, df.groupBy("key").count(), ["key"])
        expected = df.withColumn("count", count("*").over(Window.partitionBy("key")))
        assert_rows_equal(joined_df, expected)
        assert (
            get_max_partition_size(joined_df)
            < N_ROWS / 5
            < get_max_partition_size(expected) / 2
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
