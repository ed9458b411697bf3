"""Plans that run a single job step in isolation, to inspect its output on real tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models import matrix
from ebbwatch.models.scoring import score
from ebbwatch.operators import (
    activity,
    cleaning,
    events,
    features,
    labels,
    metrics,
    profiling,
    risk,
    score_runs,
    sequences,
)
from ebbwatch.plans.shared_sql import (
    DATASET_CTE,
    EVENTS_CTE,
    IS_LATEST_RUN,
    LABELS_CTE,
    LOG_CTE,
    MODEL_SCORES_CTE,
    PREDICTIONS_CTE,
    SCORE_RUNS_CTE,
    TYPE_GAPS_CTE,
    TYPE_USAGE_CTE,
    as_amount,
    as_time,
    snapshot,
    snapshots_cte,
    stripped,
)
from ebbwatch.runtime import create_local_df, materialize, new_scratch_path
from ebbwatch.schema import CUSTOMER_COL, SNAPSHOT_COL
from ebbwatch.sources.csv import read_csv, read_scores, write_csv, write_scores
from ebbwatch.sources.model_store import DEFAULT_MODEL, load_model, save_models
from ebbwatch.sources.warehouse import Warehouse

_AT_TEST_SNAPSHOT = f"{EVENTS_CTE}, {snapshot(30)}"


def _read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_runs.get_latest_scores(
        Warehouse(spark, data_dir).table("saved_scores")
    )


def read_interactions_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw export to CSV and read it back."""
    output = output or new_scratch_path(spark, "export")
    write_csv(Warehouse(spark, data_dir).table("raw_export"), output)
    return read_csv(spark, output)


READ_INTERACTIONS_CSV_SQL = "SELECT nullif(COLUMNS(*), '') FROM raw_export"


def read_scores_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest scoring run to CSV and read it back."""
    output = output or new_scratch_path(spark, "scores")
    write_scores(_read_latest_scores(spark, data_dir), output)
    return read_scores(spark, output)


READ_SCORES_CSV_SQL = f"""
SELECT DISTINCT external_customerkey, churn_probability FROM saved_scores WHERE {IS_LATEST_RUN}"""


def model_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a copy of the champion model, reload it and score every customer."""
    warehouse = Warehouse(spark, data_dir)
    model_dir = output or new_scratch_path(spark, "model")
    save_models(
        spark,
        model_dir,
        {DEFAULT_MODEL: load_model(spark, data_dir)},
        warehouse.settings,
    )
    features_df = features.build_features(
        warehouse.log, warehouse.span.last, warehouse.settings
    )
    return score(features_df, load_model(spark, model_dir))


MODEL_ROUNDTRIP_SQL = f"""WITH {LOG_CTE}, {MODEL_SCORES_CTE}
SELECT * EXCLUDE (model_name) FROM scores WHERE model_name = 'champion'"""


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps and amounts in the raw export without dropping any rows."""
    return cleaning.coerce_types(Warehouse(spark, data_dir).table("raw_export"))


COERCE_TYPES_SQL = f"""
SELECT * REPLACE ({as_time("event_time")} AS event_time, {as_amount("amount")} AS amount)
FROM raw_export"""


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from customer keys and event types in the raw export."""
    return cleaning.trim_strings(Warehouse(spark, data_dir).table("raw_export"))


TRIM_STRINGS_SQL = f"""
SELECT * REPLACE ({stripped("nullif(external_customerkey, '')")} AS external_customerkey,
                  {stripped("nullif(interaction_type, '')")} AS interaction_type)
FROM raw_export"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop interactions with a null customer key, event time or event type."""
    return cleaning.drop_incomplete(Warehouse(spark, data_dir).table("interactions"))


DROP_INCOMPLETE_SQL = f"WITH {LOG_CTE} SELECT * FROM log"


def sanitize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order statistics per buyer, replacing missing and infinite values with 0."""
    return cleaning.sanitize_numeric(
        activity.compute_order_stats(Warehouse(spark, data_dir).log)
    )


SANITIZE_NUMERIC_SQL = f"""WITH {LOG_CTE}
SELECT external_customerkey, n_orders,
       CASE WHEN isfinite(revenue) THEN revenue ELSE 0 END AS total_revenue,
       total_revenue / greatest(n_orders, 1) AS avg_order_value
FROM (SELECT external_customerkey, count(*) FILTER (NOT isnan(amount)) AS n_orders,
             sum(amount) FILTER (NOT isnan(amount)) AS revenue
      FROM log WHERE interaction_type = 'order' GROUP BY 1)"""


def filter_strong_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to events that count as customer activity."""
    warehouse = Warehouse(spark, data_dir)
    return events.strong_events(warehouse.log, warehouse.settings)


FILTER_STRONG_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM strong"


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log as of the test snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return events.filter_events_as_of(warehouse.log, warehouse.snapshot)


HISTORY_AS_OF_SQL = f"""WITH {_AT_TEST_SNAPSHOT}
SELECT log.* FROM log JOIN snapshots ON event_time <= snapshot_time"""


def events_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events in the 30-day window ending at the test snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return events.filter_events_in_window(
        warehouse.log, warehouse.snapshot, days_before=30
    )


EVENTS_IN_WINDOW_SQL = (
    f"{HISTORY_AS_OF_SQL} AND event_time > snapshot_time - INTERVAL 30 DAY"
)


def snapshot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the scoring, test and latest training snapshot times."""
    warehouse = Warehouse(spark, data_dir)
    timestamps = [
        warehouse.span.before_end(n * warehouse.settings.horizon_days) for n in range(3)
    ]
    schema = "max_time timestamp_ntz, snapshot_test timestamp_ntz, snapshot_train timestamp_ntz"
    return create_local_df(spark, [timestamps], schema)


SNAPSHOT_TIMES_SQL = f"""WITH {EVENTS_CTE}
SELECT last_time AS max_time, last_time - INTERVAL 30 DAY AS snapshot_test,
       last_time - INTERVAL 60 DAY AS snapshot_train
FROM span"""


def snapshot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot times that pooled training would use for this log."""
    timestamps = Warehouse(spark, data_dir).training_grid.times
    return create_local_df(spark, zip(timestamps), f"{SNAPSHOT_COL} timestamp_ntz")


SNAPSHOT_GRID_SQL = (
    f"WITH {EVENTS_CTE}, {snapshots_cte(60)} SELECT snapshot_time FROM snapshots"
)


def customer_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least one event at or before the test snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return events.get_known_customers(warehouse.log, warehouse.snapshot)


CUSTOMER_UNIVERSE_SQL = (
    f"WITH {_AT_TEST_SNAPSHOT}, {LABELS_CTE} SELECT external_customerkey FROM known"
)


def frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strong events per active customer in the 30 days up to the test snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return activity.compute_frequency(
        events.strong_events(warehouse.log, warehouse.settings), warehouse.snapshot
    )


FREQUENCY_SQL = f"""WITH {_AT_TEST_SNAPSHOT}, {DATASET_CTE}
SELECT external_customerkey, n_events_last_30d FROM dataset WHERE n_events_last_30d > 0"""


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active days and the activity ratio for the 30 days up to the test snapshot."""
    warehouse = Warehouse(spark, data_dir)
    active_days_df = activity.active_days(
        events.strong_events(warehouse.log, warehouse.settings), warehouse.snapshot
    )
    return features.with_activity_ratio(active_days_df, window=30)


ACTIVE_DAYS_SQL = f"""WITH {_AT_TEST_SNAPSHOT}, {DATASET_CTE}
SELECT external_customerkey, active_days_last_30d, active_ratio_30d
FROM dataset WHERE active_days_last_30d > 0"""


def frequency_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's event frequency trends at the test snapshot."""
    warehouse = Warehouse(spark, data_dir)
    features_df = features.build_features(
        warehouse.log, warehouse.snapshot, warehouse.settings
    )
    return features_df.select(CUSTOMER_COL, "freq_trend_30_60", "freq_trend_60_90")


FREQUENCY_TRENDS_SQL = f"""WITH {_AT_TEST_SNAPSHOT}, {DATASET_CTE}
SELECT external_customerkey, freq_trend_30_60, freq_trend_60_90 FROM dataset"""


def inactivity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency and inactivity flags, with defaults for customers who were never active."""
    warehouse = Warehouse(spark, data_dir)
    return features.build_features(
        warehouse.log, warehouse.snapshot, warehouse.settings
    ).select(
        CUSTOMER_COL,
        "recency_days",
        "inactive_14d",
        "inactive_30d",
        "has_any_strong_event_hist",
    )


INACTIVITY_FLAGS_SQL = f"""WITH {_AT_TEST_SNAPSHOT}, {DATASET_CTE}
SELECT external_customerkey, recency_days, inactive_14d, inactive_30d, has_any_strong_event_hist
FROM dataset"""


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting the feature table's rows, distinct customers and incomplete rows."""
    warehouse = Warehouse(spark, data_dir)
    return profiling.profile_key_uniqueness(
        features.build_features(warehouse.log, warehouse.snapshot, warehouse.settings)
    )


KEY_UNIQUENESS_SQL = f"""WITH {_AT_TEST_SNAPSHOT}, {DATASET_CTE}
SELECT count(*) AS n_rows, count(DISTINCT external_customerkey) AS n_keys,
       n_rows - (SELECT count(*) FROM dataset WHERE COLUMNS(*) IS NOT NULL) AS n_incomplete
FROM dataset"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of churned and active customers at the test snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return labels.compute_label_balance(
        labels.build_labels(warehouse.log, warehouse.snapshot, warehouse.settings)
    )


LABEL_BALANCE_SQL = f"""WITH {_AT_TEST_SNAPSHOT}, {LABELS_CTE}
SELECT churn_label, count(*) AS n_rows, n_rows / (SELECT count(*) FROM labels) AS row_share
FROM labels GROUP BY 1"""


def event_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile volume, reach, diversity, active months and concentration per event type.

    Rare event types are not filtered out.
    """
    return profiling.profile_event_type_usage(Warehouse(spark, data_dir).log)


EVENT_TYPE_USAGE_SQL = f"WITH {LOG_CTE}, {TYPE_USAGE_CTE} SELECT * FROM type_usage"


def event_type_median_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median inter-event gap for each event type that a customer has repeated."""
    return sequences.compute_median_gap_by_type(Warehouse(spark, data_dir).log)


EVENT_TYPE_MEDIAN_GAP_SQL = f"""WITH {TYPE_GAPS_CTE}
SELECT interaction_type, median(gap_days) AS median_gap_days
FROM gaps WHERE gap_days IS NOT NULL GROUP BY 1"""


def drop_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix at the test snapshot and drop zero-variance features."""
    warehouse = Warehouse(spark, data_dir)
    matrix_df = matrix.build_model_matrix(
        features.build_features(warehouse.log, warehouse.snapshot, warehouse.settings)
    )
    return matrix.drop_constant_inputs(materialize(matrix_df))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the latest features to match the champion model, filling missing features with 0."""
    warehouse = Warehouse(spark, data_dir)
    matrix_df = matrix.build_model_matrix(
        features.build_features(warehouse.log, warehouse.span.last, warehouse.settings)
    )
    return matrix.align_inputs(matrix_df, load_model(spark, data_dir).features)


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add predicted churn labels to the archived test predictions, using a threshold of 0.5."""
    return metrics.with_prediction(Warehouse(spark, data_dir).predictions)


PREDICT_LABELS_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT * RENAME (p AS churn_probability, y AS churn_label), (p >= 0.5)::INT AS prediction
FROM predictions"""


def risk_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archived scores and assign each a risk bucket."""
    scores_df = Warehouse(spark, data_dir).table("saved_scores")
    return risk.with_risk_bucket(score_runs.deduplicate_scores(scores_df))


RISK_BUCKETS_SQL = f"WITH {SCORE_RUNS_CTE} SELECT * FROM runs"


def rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers in the latest scoring run by descending churn probability."""
    return risk.rank_scores(risk.with_risk_bucket(_read_latest_scores(spark, data_dir)))


RANK_SCORES_SQL = f"""WITH {SCORE_RUNS_CTE}
SELECT * EXCLUDE (snapshot_time),
       row_number() OVER (ORDER BY churn_probability DESC NULLS LAST, external_customerkey)
           AS risk_rank
FROM runs WHERE {IS_LATEST_RUN}"""
