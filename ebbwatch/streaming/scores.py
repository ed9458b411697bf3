"""Streaming churn scores, updated as events arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.functions.risk import risk_bucket
from ebbwatch.functions.times import as_timestamp
from ebbwatch.models.model import ChurnModel
from ebbwatch.models.scoring import score
from ebbwatch.operators.features import (
    compact_tallies,
    build_features_from_counts,
    to_additive_counts,
)
from ebbwatch.operators.snapshots import update_log_span
from ebbwatch.schema import (
    AMOUNT_COL,
    RISK_BUCKET_COL,
    CUSTOMER_COL,
    PROBABILITY_COL,
    REQUIRED_COLUMNS,
    SNAPSHOT_COL,
)
from ebbwatch.settings import Settings
from ebbwatch.sources.store import TableStore
from ebbwatch.streaming.runner import start_store_query

SCORES = "scores"


def start_customer_scores(
    log: DataFrame,
    model: ChurnModel,
    folder: str,
    settings: Settings = Settings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's score as of the latest event in `scores`, matching a batch run.

    All customers are rescored after each batch because inactivity also changes scores. Earlier
    input is not reread: the state holds strong events within the longest window and totals for the
    rest. Each batch appends only its own counts; older ones are periodically compacted into totals.
    """

    def apply_batch(store: TableStore, batch_df: DataFrame) -> None:
        latest_time = update_log_span(store.progress, batch_df).last
        compact = partial(compact_tallies, now=latest_time, settings=settings)
        store.append_partitions(
            "tallies", compact(to_additive_counts(batch_df, settings)), lit(0), compact
        )
        scores_df = score(
            build_features_from_counts(store.read("tallies"), latest_time, settings),
            model,
        )
        columns = [
            CUSTOMER_COL,
            as_timestamp(latest_time).alias(SNAPSHOT_COL),
            PROBABILITY_COL,
            risk_bucket().alias(RISK_BUCKET_COL),
        ]
        store.write(SCORES, scores_df.select(*columns))

    events_df = log.select(*REQUIRED_COLUMNS, AMOUNT_COL)
    return start_store_query(
        events_df, folder, apply_batch, interval, settings=settings
    )
