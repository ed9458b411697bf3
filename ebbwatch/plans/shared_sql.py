"""Shared CTEs and SQL expressions used to build the plans' SQL statements."""

from __future__ import annotations

from ebbwatch.settings import EVENT_SETS, WINDOWS

LOG_CTE = """log AS (
    SELECT * FROM interactions
    WHERE external_customerkey IS NOT NULL AND event_time IS NOT NULL
      AND interaction_type IS NOT NULL)"""

STRONG_EVENTS_CTE = """strong AS (
    SELECT * FROM log WHERE interaction_type IN (
        SELECT interaction_type FROM event_sets WHERE set_name = 'default'))"""

SPAN_CTE = "span AS (SELECT min(event_time) AS first_time, max(event_time) AS last_time FROM log)"

EVENTS_CTE = f"{LOG_CTE}, {STRONG_EVENTS_CTE}, {SPAN_CTE}"

PREDICTIONS_CTE = """predictions AS (
    SELECT DISTINCT model_name, test_snapshot, external_customerkey,
           churn_probability AS p, churn_label AS y
    FROM holdout_scores
    WHERE churn_label IN (0, 1) AND churn_probability BETWEEN 0 AND 1
      AND NOT isnan(churn_probability))"""


def snapshot(days_back: int) -> str:
    """Build a `snapshots` CTE with a single snapshot, `days_back` days before the last event."""
    return f"""snapshots AS (
    SELECT last_time - INTERVAL {days_back} DAY AS snapshot_time, {days_back} AS days_back
    FROM span)"""


def snapshots_cte(days_back: int) -> str:
    """Build a `snapshots` CTE stepping back 30 days at a time from the `days_back` offset.

    Only snapshots with at least 90 days of prior history are included.
    """
    return f"""snapshots AS (
    SELECT last_time - to_days(days_back::INT) AS snapshot_time, days_back
    FROM (SELECT *, unnest(range({days_back}, date_diff('day', first_time, last_time) + 1, 30))
                    AS days_back FROM span)
    WHERE last_time - to_days(days_back::INT) >= first_time + INTERVAL 90 DAY)"""


def days_between(start: str, end: str) -> str:
    """Return SQL for the fractional number of days between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def risk_bucket_sql(probability: str = "churn_probability") -> str:
    """Return SQL that maps a churn probability to its risk bucket."""
    return f"""CASE WHEN isnan({probability}) OR {probability} < 0 THEN NULL
        WHEN {probability} <= 0.5 THEN 'low' WHEN {probability} <= 0.7 THEN 'medium'
        WHEN {probability} <= 0.85 THEN 'high' WHEN {probability} <= 1 THEN 'critical' END"""


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def as_time(text: str) -> str:
    """Return SQL that parses a string as a timestamp, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    trimmed = stripped(text)
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} >= '0001'
        THEN try_cast({trimmed} AS TIMESTAMP) END"""


def as_amount(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    parsed = f"try_cast({stripped(text)} AS DOUBLE)"
    return f"""CASE WHEN regexp_full_match({stripped(text)}, '{pattern}') AND isfinite({parsed})
        THEN {parsed} END"""


CLEANED_LOG_CTE = f"""log AS (
    SELECT * FROM (
        SELECT {stripped("nullif(external_customerkey, '')")} AS external_customerkey,
               {as_time("event_time")} AS event_time,
               {stripped("nullif(interaction_type, '')")} AS interaction_type,
               nullif(incoming_outgoing, '') AS incoming_outgoing, nullif(channel, '') AS channel,
               {as_amount("amount")} AS amount, nullif(shop, '') AS shop
        FROM raw_export)
    WHERE external_customerkey IS NOT NULL AND event_time IS NOT NULL
      AND interaction_type IS NOT NULL)"""

LABELS_CTE = """known AS (
    SELECT DISTINCT snapshot_time, days_back, external_customerkey
    FROM snapshots JOIN log ON event_time <= snapshot_time),
labels AS (
    SELECT *, (NOT EXISTS (
        SELECT 1 FROM strong s WHERE s.external_customerkey = k.external_customerkey
          AND event_time > snapshot_time AND event_time <= snapshot_time + INTERVAL 30 DAY
    ))::INT AS churn_label FROM known k)"""


def _in_window(window_days: int) -> str:
    return f"event_time > snapshot_time - INTERVAL {window_days} DAY"


_COUNT_EXPRS = {
    **{f"n_events_last_{w}d": f"count(*) FILTER ({_in_window(w)})" for w in WINDOWS},
    **{
        f"active_days_last_{w}d": f"count(DISTINCT event_time::DATE) FILTER ({_in_window(w)})"
        for w in WINDOWS
    },
    **{
        f"cnt_{event_type}_last_{w}d": (
            f"count(*) FILTER (interaction_type = '{event_type}' AND {_in_window(w)})"
        )
        for w in WINDOWS
        for event_type in EVENT_SETS["default"]
    },
    "n_orders": "count(paid)",
}

DATASET_CTE = f"""{LABELS_CTE},
totals AS (
    SELECT snapshot_time, days_back, l.external_customerkey, churn_label,
           floor({days_between("max(event_time)", "snapshot_time")})::BIGINT AS recency,
           {", ".join(f"{expr} AS {name}" for name, expr in _COUNT_EXPRS.items())},
           sum(paid) AS revenue
    FROM labels l LEFT JOIN (
        SELECT *, CASE WHEN interaction_type = 'order' AND NOT isnan(amount) THEN amount END AS paid
        FROM strong
    ) s ON s.external_customerkey = l.external_customerkey AND event_time <= snapshot_time
    GROUP BY 1, 2, 3, 4),
dataset AS (
    SELECT snapshot_time, days_back, external_customerkey,
           coalesce(recency, 999) AS recency_days, {", ".join(_COUNT_EXPRS)},
           CASE WHEN isfinite(revenue) THEN revenue ELSE 0 END AS total_revenue,
           CASE WHEN isfinite(revenue) THEN revenue / n_orders ELSE 0 END AS avg_order_value,
           n_events_last_30d / (n_events_last_60d + 1) AS freq_trend_30_60,
           n_events_last_60d / (n_events_last_90d + 1) AS freq_trend_60_90,
           active_days_last_30d / 30 AS active_ratio_30d,
           coalesce(recency > 14, false)::INT AS inactive_14d,
           coalesce(recency > 30, false)::INT AS inactive_30d,
           (recency IS NOT NULL)::INT AS has_any_strong_event_hist, churn_label
    FROM totals)"""

FEATURE_MATRIX_CTE = f"""{DATASET_CTE},
matrix AS (
    SELECT snapshot_time, days_back, churn_label, external_customerkey,
           least(recency_days, 365)::DOUBLE AS recency_days,
           {", ".join(f"ln(1 + {name}) AS {name}" for name in _COUNT_EXPRS)},
           freq_trend_30_60, freq_trend_60_90, active_ratio_30d,
           inactive_14d::DOUBLE AS inactive_14d, inactive_30d::DOUBLE AS inactive_30d,
           has_any_strong_event_hist::DOUBLE AS has_any_strong_event_hist
    FROM dataset)"""

MODEL_INPUTS_CTE = f"""{FEATURE_MATRIX_CTE},
inputs AS (
    UNPIVOT matrix
    ON COLUMNS(* EXCLUDE (snapshot_time, days_back, churn_label, external_customerkey))
    INTO NAME feature VALUE x)"""

# Feature contributions and churn scores per customer, saved model and row of `snapshots`.
SCORE_HISTORY_CTE = f"""{MODEL_INPUTS_CTE},
terms AS (
    SELECT m.snapshot_time, m.external_customerkey, m.churn_label, fold_id, t.feature,
           weight * (coalesce(x, 0) - center) / coalesce(nullif(spread, 0), 1) AS term
    FROM matrix m JOIN model_terms t ON true
    LEFT JOIN inputs i
      ON i.snapshot_time = m.snapshot_time AND i.external_customerkey = m.external_customerkey
     AND i.feature = t.feature),
margins AS (
    SELECT * EXCLUDE (feature, term), list_sum(list(term ORDER BY feature)) AS margin
    FROM terms GROUP BY ALL),
history AS (
    SELECT model_name, snapshot_time, external_customerkey, churn_label,
           list_avg(list(1 / (1 + exp(sigmoid_a * (intercept + margin) + sigmoid_b))
                         ORDER BY fold_id)) AS churn_probability
    FROM margins JOIN model_folds USING (fold_id) GROUP BY ALL)"""

# Churn scores per customer and saved model as of the last event in `log`.
MODEL_SCORES_CTE = f"""{STRONG_EVENTS_CTE}, {SPAN_CTE}, {snapshot(0)}, {SCORE_HISTORY_CTE},
scores AS (SELECT model_name, external_customerkey, churn_probability FROM history)"""

TYPE_GAPS_CTE = f"""{LOG_CTE},
gaps AS (
    SELECT external_customerkey, interaction_type, event_time,
           {days_between("lag(event_time) OVER alike", "event_time")} AS gap_days
    FROM log
    WINDOW alike AS (PARTITION BY external_customerkey, interaction_type ORDER BY event_time))"""

TYPE_USAGE_CTE = """users AS (
    SELECT interaction_type, count(*) AS n,
           count(DISTINCT date_trunc('month', event_time)) AS months,
           count(*) OVER (PARTITION BY external_customerkey) AS diversity,
           row_number() OVER (PARTITION BY interaction_type ORDER BY count(*) DESC)
               <= ceil(count(*) OVER (PARTITION BY interaction_type) / 10) AS is_busy
    FROM log GROUP BY interaction_type, external_customerkey),
type_usage AS (
    SELECT interaction_type, sum(n)::BIGINT AS total_events, count(*) AS unique_customers,
           avg(n) AS avg_events_per_customer,
           sum(n * diversity) / sum(n) AS avg_customer_event_diversity,
           avg(months) AS avg_active_months,
           sum(n) FILTER (is_busy) / sum(n) AS top_10pct_customer_event_share
    FROM users GROUP BY 1)"""

NEXT_ORDERS_CTE = f"""{LOG_CTE},
matched AS (
    SELECT e.external_customerkey, e.interaction_type, e.event_time, o.event_time AS order_time,
           {days_between("e.event_time", "o.event_time")} AS days_to_next_order
    FROM (SELECT * FROM log WHERE interaction_type <> 'order') e
    ASOF LEFT JOIN (SELECT * FROM log WHERE interaction_type = 'order') o
      ON e.external_customerkey = o.external_customerkey AND e.event_time <= o.event_time)"""

SCORE_RUNS_CTE = f"""runs AS (
    SELECT DISTINCT snapshot_time, external_customerkey,
           {nan_to_null("churn_probability")} AS churn_probability, {risk_bucket_sql()} AS risk_bucket
    FROM saved_scores),
valid AS (SELECT * FROM runs WHERE risk_bucket IS NOT NULL)"""

IS_LATEST_RUN = "snapshot_time = (SELECT max(snapshot_time) FROM saved_scores)"
