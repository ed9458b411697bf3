"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from ebbwatch.operators import metrics, sketches
from ebbwatch.plans import estimates, evaluation, shared_sql
from ebbwatch.schema import (
    CUSTOMER_COL,
    LABEL_COL,
    PROBABILITY_COL,
    EVENT_TIME_COL,
    EVENT_TYPE_COL,
)
from ebbwatch.settings import EVENT_SETS, Settings
from tests.builders import Event, day, make_log
from tests.compare import assert_rows_equal, connect_duckdb, query_duckdb


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def log(data_dir):
    return query_duckdb(data_dir, f"WITH {shared_sql.LOG_CTE} SELECT * FROM log")


def approx_count(true_count: int, scale: int | None = None):
    return pytest.approx(true_count, abs=max(2, 0.05 * (scale or true_count)))


def test_monthly_reach(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""WITH {shared_sql.LOG_CTE}
        SELECT interaction_type, date_trunc('month', event_time)::DATE AS event_month, count(*),
               count(DISTINCT external_customerkey)
        FROM log GROUP BY CUBE (interaction_type, event_month)""")
    expected = {row[:2]: (row[2], approx_count(row[3])) for row in exact.fetchall()}
    estimated = estimates.approx_monthly_reach(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimated} == expected


def test_active_customers(spark, data_dir, log):
    dates = log[EVENT_TIME_COL].dt.normalize()
    in_default_set = log[EVENT_TYPE_COL].isin(EVENT_SETS["default"]).values
    keys = pd.factorize(log[CUSTOMER_COL])[0]
    expected = {}
    for date in pd.date_range(dates.min(), dates.max()):
        age_days = (date.to_datetime64() - dates.values) // np.timedelta64(1, "D")
        for window_days in (30, 60, 90):
            active_keys = keys[
                in_default_set & (age_days >= 0) & (age_days < window_days)
            ]
            expected[date.date(), window_days] = approx_count(
                len(np.unique(active_keys))
            )
    estimated = estimates.approx_active_customers(spark, data_dir).collect()
    assert {row[:2]: row[2] for row in estimated} == expected


def test_active_customers_is_zero_for_inactive_windows(spark):
    log = make_log(spark, [Event("", day(0), "open"), Event("k", day(99), "mail_sent")])
    estimated = sketches.estimate_active_customers(
        log, Settings(windows=(2, 4))
    ).orderBy("event_date")
    counts = [
        row.approx_customers for row in estimated.where("window_days = 4").collect()
    ]
    assert counts == [1] * 4 + [0] * 96


def test_gap_quantiles(spark, data_dir):
    gaps = query_duckdb(
        data_dir, f"WITH {shared_sql.TYPE_GAPS_CTE} SELECT * FROM gaps"
    ).dropna()
    gaps_by_type = {
        event_type: np.sort(group.gap_days)
        for event_type, group in gaps.groupby(EVENT_TYPE_COL)
    }
    estimated = estimates.approx_gap_quantiles(spark, data_dir).collect()
    assert len(estimated) == 5 * len(gaps_by_type)
    for event_type, pct, n_gaps, estimate in estimated:
        sorted_gaps = gaps_by_type[event_type]
        min_rank = max(math.floor(n_gaps * (pct - 0.2) / 100), 1)
        assert n_gaps == len(sorted_gaps)
        assert (
            sorted_gaps[min_rank - 1]
            <= estimate
            <= sorted_gaps[math.ceil(n_gaps * (pct + 0.2) / 100) - 1]
        )


def assert_heavy_hitters(estimated, exact_counts: pd.Series) -> None:
    total = exact_counts.sum()
    assert set(exact_counts[exact_counts > total / 1000].index) <= {
        row[CUSTOMER_COL] for row in estimated
    }
    for key, estimate, total_events in estimated:
        assert total_events == total and exact_counts[key] >= total / 2000
        assert abs(estimate - exact_counts[key]) <= total / 4000


def test_heavy_hitter_customers(spark, data_dir, log):
    estimated = estimates.approx_heavy_customers(spark, data_dir).collect()
    assert_heavy_hitters(estimated, log[CUSTOMER_COL].value_counts())


def test_type_overlap(spark, data_dir, log):
    customers = (
        log[log[EVENT_TYPE_COL].isin(EVENT_SETS["all"])]
        .groupby(EVENT_TYPE_COL)[CUSTOMER_COL]
        .agg(set)
    )
    expected = {}
    for a, b in combinations(sorted(customers.index), 2):
        union_size = len(customers[a] | customers[b])
        expected[a, b] = (
            approx_count(union_size),
            approx_count(len(customers[a] & customers[b]), scale=union_size),
        )
    estimated = estimates.approx_type_overlap(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimated} == expected


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    log = spark.range(300_000).selectExpr(
        f"CASE WHEN id % 900 = 0 THEN '' WHEN id % 3 = 0 THEN 'guest' ELSE string(id DIV 2) END "
        f"AS {CUSTOMER_COL}",
        f"TIMESTAMP_NTZ '2024-01-01' AS {EVENT_TIME_COL}",
        f"IF(id % 2 = 0, 'click', 'open') AS {EVENT_TYPE_COL}",
    )
    log_pdf = log.toPandas()
    assert_heavy_hitters(
        sketches.find_heavy_hitters(log).collect(), log_pdf[CUSTOMER_COL].value_counts()
    )
    type_counts = log_pdf.groupby(CUSTOMER_COL)[EVENT_TYPE_COL].nunique()
    n_customers = len(type_counts)
    overlap = sketches.estimate_type_overlap(log, ["click", "open"]).first()
    assert overlap[2:] == (
        approx_count(n_customers),
        approx_count((type_counts == 2).sum(), scale=n_customers),
    )
    assert max(
        row[3] for row in sketches.estimate_monthly_reach(log).collect()
    ) == approx_count(n_customers)


def test_ranking_metrics(spark, data_dir):
    roc = {row[:2]: row for row in evaluation.roc_auc(spark, data_dir).collect()}
    precision = {
        row[:2]: row for row in evaluation.average_precision(spark, data_dir).collect()
    }
    estimated = estimates.approx_ranking_metrics(spark, data_dir).collect()
    assert len(estimated) == len(roc)
    for row in estimated:
        exact = (roc[row[:2]].roc_auc, precision[row[:2]].average_precision)
        assert row.n_rows == precision[row[:2]].n_rows
        assert row[3:] == (
            (None, None) if exact[0] is None else pytest.approx(exact, abs=0.002)
        )


@pytest.mark.parametrize("churn_cut", [0.5, 1.9], ids=["common-churn", "rare-churn"])
@pytest.mark.parametrize("width", [0.5, 1e-6], ids=["spread-out", "tightly-packed"])
def test_ranking_metrics_across_score_distributions(spark, churn_cut, width):
    scored_df = spark.range(100_000).selectExpr(
        "id", "rand(1) AS risk", "rand(99) AS luck"
    )
    scored_df = scored_df.selectExpr(
        f"string(id) AS {CUSTOMER_COL}",
        "'only' AS model",
        f"0.5 + least(risk, 0.97) * {width} AS {PROBABILITY_COL}",
        f"int(risk + luck > {churn_cut}) AS {LABEL_COL}",
    )
    exact = metrics.compute_ranking_metrics(scored_df, ["model"]).first()
    estimated = sketches.estimate_ranking_metrics(scored_df, ["model"]).first()
    assert estimated[2:] == pytest.approx((exact.roc_auc, exact.pr_auc), abs=0.002)


def test_group_with_narrow_score_range_does_not_affect_other_estimates(spark):
    scored_df = spark.range(60_000).selectExpr(
        "id", "rand(1) AS risk", "rand(99) AS luck"
    )
    scored_df = scored_df.selectExpr(
        f"string(id) AS {CUSTOMER_COL}",
        "IF(id % 2 = 0, 'packed', 'wide') AS model",
        f"IF(id % 2 = 0, 0.5 + risk * 1e-9, risk) AS {PROBABILITY_COL}",
        f"int(risk + luck > 1) AS {LABEL_COL}",
    )
    wide_range_df = scored_df.where("model = 'wide'")
    estimated = sketches.estimate_ranking_metrics(scored_df, ["model"]).where(
        "model = 'wide'"
    )
    assert_rows_equal(
        estimated, sketches.estimate_ranking_metrics(wide_range_df, ["model"])
    )
    assert (
        abs(
            estimated.first().approx_pr_auc
            - metrics.compute_ranking_metrics(wide_range_df).first().pr_auc
        )
        > 1e-8
    )
