"""Streaming counts of events followed by an order, allowing for out-of-order arrival.

Time is bucketed into periods the length of the conversion window. Only two orders then determine
whether an event converted: the customer's last order in the same period and their first in the
next. This turns a range join into an equi-join with at most one match per event.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.numeric import floor_div
from ebbwatch.functions.times import EPOCH, date_of, days, period_number
from ebbwatch.operators.joins import skew_safe_join
from ebbwatch.operators.sequences import FOLLOW_DAYS
from ebbwatch.schema import (
    CUSTOMER_COL,
    REQUIRED_COLUMNS,
    EVENT_TIME_COL,
    EVENT_TYPE_COL,
)
from ebbwatch.settings import ORDER_TYPE
from ebbwatch.sources.store import TableStore, get_partition_values
from ebbwatch.streaming.runner import start_store_query

ORDER_FOLLOW = "order_follow"

_KEY_COLUMNS = [CUSTOMER_COL, "period"]
_PERIODS_PER_PARTITION = 8


def start_order_follow(
    log: DataFrame,
    folder: str,
    order_type: str = ORDER_TYPE,
    within_days: int = FOLLOW_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain total and converted event counts per date and type in `order_follow`.

    `orders` stores the two candidate orders per customer and period. `events` is append-only, and
    a batch rereads only the partitions in which a candidate order has changed.
    """
    params = {"order_type": order_type, "within_days": within_days}
    events_df = log.select(*REQUIRED_COLUMNS)
    return start_store_query(
        events_df, folder, partial(_apply_batch, **params), interval, **params
    )


def _partition_expr() -> Column:
    return floor_div(col("period"), _PERIODS_PER_PARTITION)


def _apply_batch(
    store: TableStore, batch: DataFrame, order_type: str, within_days: int
) -> None:
    def is_converted(orders_col: str) -> Column:
        event_time = col(EVENT_TIME_COL)
        in_same_period = col(f"{orders_col}.last_order") >= event_time
        in_next_period = col(f"{orders_col}.next_order") <= event_time + days(
            within_days
        )
        return when(in_same_period | in_next_period, 1).otherwise(0)

    def build_count_deltas(
        events_df: DataFrame, is_new: int, conversion_flag: Column
    ) -> DataFrame:
        return events_df.select(
            date_of(EVENT_TIME_COL).alias("event_date"),
            EVENT_TYPE_COL,
            (col("copies") * is_new).alias("n_events"),
            (col("copies") * conversion_flag).alias("n_followed"),
        )

    bucketed_df = batch.withColumn(
        "period", period_number(EVENT_TIME_COL, EPOCH, within_days)
    )
    changes_df, changed_partitions = _merge_orders(
        store, bucketed_df.filter(col(EVENT_TYPE_COL) == order_type)
    )
    previous_events_df = store.read("events", changed_partitions)
    # Duplicates are rare, so keep them as separate rows: aggregating would shuffle every event.
    events_df = bucketed_df.filter(col(EVENT_TYPE_COL) != order_type).selectExpr(
        *_KEY_COLUMNS, EVENT_TIME_COL, EVENT_TYPE_COL, "1L AS copies"
    )
    new_events_df = store.append_partitions(
        "events", events_df, _partition_expr(), gather=False
    )

    # `skew_safe_join` broadcasts the orders of hot keys, so their events are never shuffled by key.
    orders_df = store.read(
        "orders", get_partition_values(new_events_df, _partition_expr())
    )
    counts_df = build_count_deltas(
        skew_safe_join(new_events_df, orders_df, _KEY_COLUMNS),
        1,
        is_converted("orders"),
    )
    if previous_events_df is not None:
        conversion_delta = is_converted("orders") - is_converted("orders_before")
        # Most orders are newer than all previous events. Filter them out so the rest can be broadcast.
        has_events = col("period").isin(
            get_partition_values(previous_events_df, col("period"))
        )
        late_orders_df = changes_df.filter(has_events)
        late_conversions_df = build_count_deltas(
            skew_safe_join(previous_events_df, late_orders_df, _KEY_COLUMNS, "inner"),
            0,
            conversion_delta,
        )
        counts_df = counts_df.unionByName(late_conversions_df).unionByName(
            store.read(ORDER_FOLLOW)
        )
    totals_df = counts_df.groupBy("event_date", EVENT_TYPE_COL).agg(
        F.sum("n_events").alias("n_events"), F.sum("n_followed").alias("n_followed")
    )
    store.write(ORDER_FOLLOW, totals_df)


def _merge_orders(
    store: TableStore, orders_df: DataFrame
) -> tuple[DataFrame, set[int]]:
    """Upsert into `orders` and return the changed rows (with `orders_before`) and their partitions."""
    same_period_sql = (
        f"struct(period, {EVENT_TIME_COL} AS last_order, NULL AS next_order)"
    )
    previous_period_sql = f"struct(period - 1 AS period, NULL AS last_order, {EVENT_TIME_COL} AS next_order)"
    incoming_df = (
        orders_df.selectExpr(
            CUSTOMER_COL, f"inline(array({same_period_sql}, {previous_period_sql}))"
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            expr(
                "struct(max(last_order) last_order, min(next_order) next_order) AS orders"
            )
        )
    )
    affected_partitions = get_partition_values(incoming_df, _partition_expr())
    existing_df = (
        store.read("orders", affected_partitions)
        if store.has("orders")
        else incoming_df.limit(0)
    )
    merge_sql = """struct(
        greatest(orders.last_order, orders_before.last_order) AS last_order,
        least(orders.next_order, orders_before.next_order) AS next_order)"""
    changes_df = store.write(
        "orders_changes",
        incoming_df.join(
            existing_df.withColumnRenamed("orders", "orders_before"),
            _KEY_COLUMNS,
            "left",
        )
        .withColumn("orders", expr(merge_sql))
        .filter("orders IS DISTINCT FROM orders_before"),
    )
    changed_partitions = get_partition_values(changes_df, _partition_expr())
    merged_df = changes_df.drop("orders_before")
    if store.has("orders"):
        merged_df = merged_df.unionByName(
            store.read("orders", changed_partitions).join(
                changes_df, _KEY_COLUMNS, "anti"
            )
        )
    store.write_partitions("orders", merged_df, _partition_expr())
    return changes_df, changed_partitions
