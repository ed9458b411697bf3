"""Build the pooled dataset of features and labels for many snapshots in one event log scan.

Events are aggregated by customer and period, the interval between consecutive snapshots. A trailing
window covers a number of full periods plus, if it is not a multiple of the step, the last days of
one more. The scan and shuffle cost is therefore independent of the number of snapshots.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    datediff,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ebbwatch.functions.numeric import ceil_div
from ebbwatch.functions.sql import identifier, without_codegen
from ebbwatch.functions.times import date_of, period_number, whole_days
from ebbwatch.operators import activity
from ebbwatch.operators.events import is_event_type
from ebbwatch.operators.features import finalize_features, to_additive_counts
from ebbwatch.operators.labels import churn_label
from ebbwatch.operators.snapshots import SnapshotGrid
from ebbwatch.operators.timeline import SNAPSHOT_NUMBER_COL, forward_fill_to_snapshots
from ebbwatch.schema import (
    CUSTOMER_COL,
    LABEL_COL,
    LOADED_AT_COL,
    SNAPSHOT_COL,
    EVENT_TIME_COL,
    EVENT_TYPE_COL,
)
from ebbwatch.settings import Settings


def build_pooled_dataset(
    log_df: DataFrame, grid: SnapshotGrid, settings: Settings
) -> DataFrame:
    """Build one labeled feature row per snapshot and customer known as of that snapshot."""
    periods_df = summarize_periods(log_df, grid.origin, grid.step_days, settings)
    return build_dataset_from_periods(periods_df, grid, settings)


def build_point_in_time_dataset(
    log_df: DataFrame, grid: SnapshotGrid, settings: Settings
) -> DataFrame:
    """Build pooled features from only the rows loaded by each snapshot, matching live scoring.

    Events are also grouped by the first snapshot at which they are visible. Late-arriving rows
    create a new version of a customer's history. Each version is processed as a separate customer,
    and its rows are valid until the next version.
    """
    step_days = grid.step_days
    agg_exprs = _period_aggs(grid.step_days, settings)
    arrival_snapshot = grid.number_of(LOADED_AT_COL)
    late_until = when(
        arrival_snapshot > greatest("period", lit(grid.numbers.start)), arrival_snapshot
    )
    versions = sort_array(
        collect_set("late_until").over(Window.partitionBy(CUSTOMER_COL))
    )
    periods_df = (
        _to_period_rows(log_df, grid.origin, step_days, settings, LOADED_AT_COL)
        .groupBy(CUSTOMER_COL, "period", late_until.alias("late_until"))
        .agg(*agg_exprs)
        .withColumn("versions", array_prepend(versions, grid.numbers.start))
        .select("*", posexplode("versions").alias("place", "since"))
        .withColumn(
            "until", F.expr(f"least(get(versions, place + 1), {grid.numbers.stop})")
        )
        .filter(
            "since < until AND period < until AND coalesce(late_until <= since, true)"
        )
        .groupBy(struct(CUSTOMER_COL, "since", "until").alias(CUSTOMER_COL), "period")
        .agg(*agg_exprs)
    )
    snapshot_number = grid.number_of(SNAPSHOT_COL)
    version_key = col(CUSTOMER_COL)
    features_df = build_dataset_from_periods(periods_df, grid, settings).drop(LABEL_COL)
    as_of_df = features_df.filter(
        (snapshot_number >= version_key["since"])
        & (snapshot_number < version_key["until"])
    )
    return as_of_df.withColumn(CUSTOMER_COL, version_key[CUSTOMER_COL])


def _get_tail_lengths(step_days: int, settings: Settings) -> list[int]:
    """Return the day counts that windows need from the end of a period, including full periods."""
    lengths = {n for w in settings.windows for n in (min(w, step_days), w % step_days)}
    return sorted(lengths - {0})


def _type_codes(settings: Settings) -> range:
    return range(1, len(settings.strong_types) + 1)


def _period_column_specs(
    step_days: int, settings: Settings
) -> dict[str, tuple[str, str]]:
    """Map each period column to its per-event SQL expression and aggregate function."""
    column_specs = {
        "first_strong_time": (f"IF(type_code > 0, {EVENT_TIME_COL}, NULL)", "min"),
        "last_strong_time": (f"IF(type_code > 0, {EVENT_TIME_COL}, NULL)", "max"),
        "n_orders": ("n_orders", "sum"),
        "total_revenue": ("total_revenue", "sum"),
    }
    for tail_days in _get_tail_lengths(step_days, settings):
        for word_index, mask_sql in enumerate(activity.date_bitmask_sql(tail_days)):
            column_specs[f"mask_{word_index}_last_{tail_days}"] = (
                f"IF(type_code > 0, {mask_sql}, 0L)",
                "bit_or",
            )
        for code in _type_codes(settings):
            indicator_sql = f"IF(type_code = {code} AND age_days < {tail_days}, 1L, 0L)"
            column_specs[f"type_{code}_last_{tail_days}"] = (indicator_sql, "sum")
    return column_specs


def _period_aggs(step_days: int, settings: Settings) -> list[Column]:
    column_specs = _period_column_specs(step_days, settings)
    return [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (_, agg_func) in column_specs.items()
    ]


def _to_period_rows(
    log_df: DataFrame,
    origin: datetime,
    step_days: int,
    settings: Settings,
    *passthrough_cols: str,
) -> DataFrame:
    """Project each event to the period summary schema, keeping its type and `passthrough_cols`."""
    value_exprs = (
        f"{expr} AS {name}"
        for name, (expr, _) in _period_column_specs(step_days, settings).items()
    )
    events_df = to_additive_counts(log_df, settings, *passthrough_cols).withColumns(
        {
            "day": period_number(EVENT_TIME_COL, origin, 1),
            "date": datediff(date_of(EVENT_TIME_COL), date_of(origin)),
            "type_code": activity.encode_event_type(settings.strong_types),
        }
    )
    period_end = f"period * {step_days}"
    return (
        events_df.withColumn("period", ceil_div(col("day"), step_days).cast("int"))
        .selectExpr(
            "*", f"{period_end} - day AS age_days", f"{period_end} - date AS age_dates"
        )
        .selectExpr(
            CUSTOMER_COL, "period", EVENT_TYPE_COL, *passthrough_cols, *value_exprs
        )
    )


def summarize_periods(
    log_df: DataFrame,
    origin: datetime,
    step_days: int,
    settings: Settings,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate events by customer and period, for snapshots every `step_days` from `origin`.

    `existing_df` is this function's output for other log rows, and is merged into the result.
    """
    partials_df = _to_period_rows(log_df, origin, step_days, settings).drop(
        EVENT_TYPE_COL
    )
    if existing_df is not None:
        partials_df = partials_df.unionByName(existing_df)
    return partials_df.groupBy(CUSTOMER_COL, "period").agg(
        *_period_aggs(step_days, settings)
    )


def summarize_periods_by_event_set(
    log_df: DataFrame,
    grid: SnapshotGrid,
    settings: Settings,
    event_sets: Iterable[Sequence[str]],
) -> DataFrame:
    """Compute the `summarize_periods` output for each given subset of the strong event types.

    The log is aggregated once, to one row per customer and period. Per-type counts are shared
    across sets, while timestamps, dates and orders are computed per set. Each row is then exploded
    into one row per set, with the customer ID prefixed by the set's index and a colon.
    """
    step_days = grid.step_days
    column_specs = _period_column_specs(grid.step_days, settings)
    event_type_by_col = {
        f"type_{code}_last_{tail_days}": event_type
        for tail_days in _get_tail_lengths(step_days, settings)
        for code, event_type in zip(
            _type_codes(settings), settings.strong_types, strict=True
        )
    }
    agg_exprs = [F.sum(name).alias(name) for name in event_type_by_col]
    set_structs = []
    events_df = _to_period_rows(log_df, grid.origin, step_days, settings)
    for set_index, event_set in enumerate(event_sets):
        events_df = events_df.withColumn(
            f"in_set_{set_index}", is_event_type(event_set)
        )
        fields = [f"concat('{set_index}:', {CUSTOMER_COL}) AS {CUSTOMER_COL}", "period"]
        for name, (_, agg_func) in column_specs.items():
            if name in event_type_by_col:
                value = name if event_type_by_col[name] in event_set else "0L"
            else:
                value = f"{name}_of_{set_index}"
                default = "NULL" if agg_func in ("min", "max") else 0
                agg_exprs.append(
                    F.expr(
                        f"{agg_func}(IF(in_set_{set_index}, {name}, {default})) AS {value}"
                    )
                )
            fields.append(f"{value} AS {name}")
        set_structs.append(f"struct({', '.join(fields)})")
    return (
        events_df.groupBy(CUSTOMER_COL, "period")
        .agg(*agg_exprs)
        .select(inline(F.expr(without_codegen(f"array({', '.join(set_structs)})"))))
    )


def _with_recent_periods(
    periods_df: DataFrame, grid: SnapshotGrid, settings: Settings
) -> DataFrame:
    """Return lifetime totals and the lagged periods that windows need, per snapshot and customer.

    `back_0` is the customer's latest period with events, `back_1` the one before it, and so on.
    """
    step_days = grid.step_days
    summary_fields = [
        "period",
        "date(first_strong_time) AS first_date",
        "date(last_strong_time) AS last_date",
    ]
    for tail_days in _get_tail_lengths(step_days, settings):
        word_indices = range(len(activity.date_bitmask_sql(tail_days)))
        n_dates = " + ".join(
            f"bit_count(mask_{word_index}_last_{tail_days})"
            for word_index in word_indices
        )
        summary_fields.append(f"{n_dates} AS dates_last_{tail_days}")
        summary_fields.extend(
            f"type_{code}_last_{tail_days}" for code in _type_codes(settings)
        )

    lookback_periods = math.ceil(max(settings.windows) / step_days)
    return forward_fill_to_snapshots(
        periods_df.selectExpr("*", f"struct({', '.join(summary_fields)}) AS back_0"),
        grid,
        n_orders="sum(n_orders)",
        total_revenue="sum(total_revenue)",
        **{f"back_{lag}": f"lag(back_0, {lag})" for lag in range(1, lookback_periods)},
    )


def build_labels_from_periods(
    periods_df: DataFrame, grid: SnapshotGrid, settings: Settings
) -> DataFrame:
    """Return the keys and labels of `build_dataset_from_periods`, plus the snapshot number."""
    label = churn_label("next_strong_time", SNAPSHOT_COL, settings.horizon_days)
    return forward_fill_to_snapshots(periods_df, grid).select(
        SNAPSHOT_NUMBER_COL, SNAPSHOT_COL, CUSTOMER_COL, label.alias(LABEL_COL)
    )


def build_dataset_from_periods(
    periods_df: DataFrame, grid: SnapshotGrid, settings: Settings, **extra_exprs: str
) -> DataFrame:
    """Build the pooled dataset from `summarize_periods` output with the grid's origin and step.

    `extra_exprs` adds columns, given as SQL over the snapshot number and the customer's latest period.
    """
    snapshots_df = _with_recent_periods(periods_df, grid, settings)
    step_days = grid.step_days
    count_exprs = []
    derived_exprs = {
        "recency_days": whole_days("last_strong_time", SNAPSHOT_COL),
        LABEL_COL: churn_label("next_strong_time", SNAPSHOT_COL, settings.horizon_days),
    }
    for window_days in settings.windows:
        count_cols = [
            identifier(activity.type_count_feature_name(t, window_days))
            for t in settings.strong_types
        ]
        count_exprs.append(
            f"{_window_sum_sql(window_days, step_days, _distinct_dates_sql)} AS {activity.days_name(window_days)}"
        )
        for code, name in zip(_type_codes(settings), count_cols, strict=True):
            count_exprs.append(
                f"{_window_sum_sql(window_days, step_days, partial(_type_count_sql, code))} AS {name}"
            )
        derived_exprs[activity.events_name(window_days)] = F.expr(
            " + ".join(count_cols)
        )
    totals_df = snapshots_df.selectExpr(
        SNAPSHOT_COL,
        CUSTOMER_COL,
        "last_strong_time",
        "next_strong_time",
        f"{without_codegen('n_orders')} AS n_orders",
        "total_revenue",
        *count_exprs,
        *(f"{expr} AS {name}" for name, expr in extra_exprs.items()),
    ).withColumns(derived_exprs)
    return finalize_features(
        totals_df,
        settings,
        keys=[SNAPSHOT_COL, CUSTOMER_COL],
        extras=[LABEL_COL, *extra_exprs],
    )


def _window_sum_sql(
    window_days: int, step_days: int, period_sql: Callable[[int, int], str]
) -> str:
    """Build SQL that sums `period_sql(lag, tail_days)` over the customer's periods in a window."""
    n_full_periods, remainder_days = divmod(window_days, step_days)
    terms = []
    for lag in range(math.ceil(window_days / step_days)):
        steps_ago = f"{SNAPSHOT_NUMBER_COL} - back_{lag}.period"
        if lag < n_full_periods:
            terms.append(
                f"IF({steps_ago} < {n_full_periods}, {period_sql(lag, step_days)}, 0L)"
            )
        if remainder_days:
            terms.append(
                f"IF({steps_ago} = {n_full_periods}, {period_sql(lag, remainder_days)}, 0L)"
            )
    return " + ".join(terms)


def _type_count_sql(code: int, back: int, tail_days: int) -> str:
    return f"back_{back}.type_{code}_last_{tail_days}"


def _distinct_dates_sql(back: int, tail_days: int) -> str:
    """Build SQL that counts a period's active dates.

    Periods can end mid-day, so a date shared with the next one is excluded to avoid double counting.
    """
    n_dates = f"back_{back}.dates_last_{tail_days}"
    if back == 0:
        return n_dates
    return f"greatest({n_dates} - IF(back_{back}.last_date = back_{back - 1}.first_date, 1, 0), 0)"
