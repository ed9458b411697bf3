"""Column names and table schemas shared across jobs."""

CUSTOMER_COL = "external_customerkey"
EVENT_TIME_COL = "event_time"
EVENT_TYPE_COL = "interaction_type"
DIRECTION_COL = "incoming_outgoing"
CHANNEL_COL = "channel"
AMOUNT_COL = "amount"
SHOP_COL = "shop"
LOADED_AT_COL = "loaded_at"

SNAPSHOT_COL = "snapshot_time"
LABEL_COL = "churn_label"
PROBABILITY_COL = "churn_probability"
RISK_BUCKET_COL = "risk_bucket"

REQUIRED_COLUMNS = (CUSTOMER_COL, EVENT_TIME_COL, EVENT_TYPE_COL)
LOG_COLUMNS = (
    CUSTOMER_COL,
    EVENT_TIME_COL,
    EVENT_TYPE_COL,
    DIRECTION_COL,
    CHANNEL_COL,
    AMOUNT_COL,
    SHOP_COL,
)

# Use timestamp_ntz (wall-clock time) so that results do not depend on the session time zone.
LOG_SCHEMA = (
    f"{CUSTOMER_COL} string, {EVENT_TIME_COL} timestamp_ntz, {EVENT_TYPE_COL} string, {DIRECTION_COL} string, "
    f"{CHANNEL_COL} string, {AMOUNT_COL} double, {SHOP_COL} string"
)
RAW_SCHEMA = ", ".join(f"{name} string" for name in LOG_COLUMNS)
