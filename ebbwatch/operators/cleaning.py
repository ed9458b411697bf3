"""Clean raw text exports and convert them to the typed event log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, isnull, lit, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from ebbwatch.errors import MissingColumnsError
from ebbwatch.functions.sql import optimization_barrier, identifier
from ebbwatch.functions.text import empty_to_null, parse_number, parse_time, strip
from ebbwatch.schema import (
    AMOUNT_COL,
    CUSTOMER_COL,
    DIRECTION_COL,
    LOG_COLUMNS,
    REQUIRED_COLUMNS,
    EVENT_TIME_COL,
    EVENT_TYPE_COL,
)

EXTRACT_MONTHS = 36
OUTCOME_COL = "outcome"
KEPT_OUTCOMES = ("kept", "kept_bad_amount")


def require_columns(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing the missing columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")
    return df


def filter_incoming_interactions(
    interactions: DataFrame, run_date: date, months: int = EXTRACT_MONTHS
) -> DataFrame:
    """Keep customer-initiated events since midnight, `months` calendar months before `run_date`."""
    start_time = add_months(lit(run_date.isoformat()).cast("date"), -months).cast(
        "timestamp_ntz"
    )
    return (
        require_columns(interactions, LOG_COLUMNS)
        .filter(
            (col(DIRECTION_COL) == "incoming") & (col(EVENT_TIME_COL) >= start_time)
        )
        .select(*LOG_COLUMNS)
    )


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast event time to timestamp and amount, if present, to double. Invalid text becomes null."""
    column_types = {field.name: field.dataType for field in df.schema}
    conversions = {
        EVENT_TIME_COL: (parse_time, "timestamp_ntz"),
        AMOUNT_COL: (parse_number, "double"),
    }
    return df.withColumns(
        {
            name: (
                parse(name)
                if isinstance(column_types[name], StringType)
                else col(name).cast(target_type)
            )
            for name, (parse, target_type) in conversions.items()
            if name in column_types
        }
    )


def trim_strings(
    df: DataFrame, columns: Sequence[str] = (CUSTOMER_COL, EVENT_TYPE_COL)
) -> DataFrame:
    """Trim the given columns. Empty strings become null; whitespace-only strings become empty."""
    return df.withColumns(
        {name: strip(empty_to_null(col(name).cast("string"))) for name in columns}
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer, event time or event type."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def clean_raw_events(
    raw_events: DataFrame, trimmed: Sequence[str] = (CUSTOMER_COL, EVENT_TYPE_COL)
) -> DataFrame:
    """Cast types, trim strings and drop incomplete records in a raw batch or streaming export.

    Extra columns are preserved. Rows are not deduplicated: without an event ID, identical rows
    may be separate events.
    """
    typed_events = coerce_types(require_columns(raw_events)).withColumn(
        EVENT_TIME_COL, optimization_barrier(col(EVENT_TIME_COL))
    )
    non_empty_events = typed_events.filter(
        f"string({CUSTOMER_COL}) != '' AND string({EVENT_TYPE_COL}) != ''"
    )
    return trim_strings(drop_incomplete(non_empty_events), trimmed)


def to_event_log(interactions: DataFrame) -> DataFrame:
    """Convert a stored interaction table to the event log that all operators take as `log`.

    Incomplete rows are dropped and strings are not trimmed. A missing amount column is added
    as all nulls.
    """
    log = drop_incomplete(coerce_types(require_columns(interactions)))
    return (
        log
        if AMOUNT_COL in log.columns
        else log.withColumn(AMOUNT_COL, lit(None).cast("double"))
    )


def with_cleaning_outcome(raw_events: DataFrame) -> DataFrame:
    """Add a column describing how `clean_raw_events` handles each raw text record.

    The outcome is the first matching drop reason, or else `kept` or `kept_bad_amount`.
    """

    def is_missing(name: str) -> Column:
        return isnull(empty_to_null(name))

    outcome = (
        when(is_missing(CUSTOMER_COL), "no_customer")
        .when(is_missing(EVENT_TYPE_COL), "no_type")
        .when(is_missing(EVENT_TIME_COL), "no_time")
        .when(parse_time(EVENT_TIME_COL).isNull(), "bad_time")
    )
    if AMOUNT_COL in raw_events.columns:
        outcome = outcome.when(
            ~is_missing(AMOUNT_COL) & parse_number(AMOUNT_COL).isNull(),
            "kept_bad_amount",
        )
    return require_columns(raw_events).withColumn(
        OUTCOME_COL, outcome.otherwise("kept")
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Compute the row count and share of each outcome from `with_cleaning_outcome`."""
    counts = outcomes.groupBy(OUTCOME_COL).agg(count("*").alias("n_rows"))
    total_rows = F.sum("n_rows").over(Window.partitionBy())
    return counts.withColumn("row_share", col("n_rows") / total_rows)


def sanitize_numeric(df: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite values in every numeric column with 0."""
    select_exprs = []
    for field in df.schema:
        name = identifier(field.name)
        zero = f"CAST(0 AS {field.dataType.simpleString()})"
        if isinstance(field.dataType, DoubleType | FloatType):
            select_exprs.append(
                f"IF(abs({name}) < double('Infinity'), {name}, {zero}) AS {name}"
            )
        elif isinstance(field.dataType, NumericType):
            select_exprs.append(f"coalesce({name}, {zero}) AS {name}")
        else:
            select_exprs.append(name)
    return df.selectExpr(*select_exprs)
