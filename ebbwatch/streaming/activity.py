"""Streaming aggregations that maintain activity counts by upserting changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.times import EPOCH, date_of, days, period_end, period_number
from ebbwatch.operators.activity import count_active_days, count_events, with_age
from ebbwatch.operators.events import strong_events
from ebbwatch.runtime import session_option
from ebbwatch.schema import CUSTOMER_COL, SNAPSHOT_COL, EVENT_TIME_COL, EVENT_TYPE_COL
from ebbwatch.settings import Settings
from ebbwatch.sources.store import TableStore
from ebbwatch.streaming.runner import start_store_query

DAILY_ACTIVITY = "daily_activity"
TRAILING_WINDOWS = "trailing_windows"

# Whether Spark reports the state store's row count, which costs a lookup before every write.
STATE_SIZE_SETTING = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def start_daily_activity(
    log: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain event and exact distinct customer counts per date and type in `daily_activity`.

    Deduplication writes every new key to the state store, so `STATE_SIZE_SETTING` is disabled
    unless the session enables it.
    """
    key = ["event_date", EVENT_TYPE_COL]
    events_df = log.select(
        date_of(EVENT_TIME_COL).alias("event_date"), EVENT_TYPE_COL, CUSTOMER_COL
    )
    # Streaming aggregations do not support distinct counts, so count deduplicated rows instead.
    deduplicated_df = events_df.dropDuplicates().withColumn("is_sighting", lit(True))
    counts_df = (
        deduplicated_df.unionByName(events_df.withColumn("is_sighting", lit(False)))
        .groupBy(*key)
        .agg(
            expr("count_if(NOT is_sighting) AS n_events"),
            expr("count_if(is_sighting) AS n_customers"),
        )
    )

    def apply_batch(store: TableStore, changes_df: DataFrame) -> None:
        store.patch(DAILY_ACTIVITY, changes_df, key)

    spark = log.sparkSession
    with session_option(
        spark, STATE_SIZE_SETTING, spark.conf.get(STATE_SIZE_SETTING, "false")
    ):
        return start_store_query(counts_df, folder, apply_batch, interval)


def start_trailing_windows(
    log: DataFrame,
    folder: str,
    settings: Settings = Settings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-customer window counts in `trailing_windows` on a fixed snapshot schedule.

    Snapshots are aligned to multiples of `step_days` from 1970-01-01, so each event can be assigned
    to all its snapshots on arrival, including future ones. A batch rewrites only the snapshots it
    changes.
    """
    step_days = settings.step_days
    windows = settings.windows
    first_period = period_number(EVENT_TIME_COL, EPOCH, step_days)
    last_period = (
        period_number(col(EVENT_TIME_COL) + days(max(windows)), EPOCH, step_days) - 1
    )
    counts_df = (
        strong_events(log, settings)
        .withColumn(
            "number",
            explode(
                when(first_period <= last_period, sequence(first_period, last_period))
            ),
        )
        .withColumn(SNAPSHOT_COL, period_end(col("number"), EPOCH, step_days))
        .transform(with_age, SNAPSHOT_COL)
        .groupBy(SNAPSHOT_COL, CUSTOMER_COL)
        .agg(*map(count_events, windows), *map(count_active_days, windows))
    )

    def apply_batch(store: TableStore, changes_df: DataFrame) -> None:
        partition_expr = period_number(SNAPSHOT_COL, EPOCH, step_days)
        store.upsert(
            TRAILING_WINDOWS, changes_df, [SNAPSHOT_COL, CUSTOMER_COL], partition_expr
        )

    return start_store_query(
        counts_df, folder, apply_batch, interval, settings=settings
    )
