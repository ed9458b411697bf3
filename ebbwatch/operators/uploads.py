"""Validate and parse CSV uploads from shops, each stored as one `body` string with its own header.

Spark's CSV reader applies one header to all files. This module resolves each file's header to field
positions once and attaches them to every line, so no shuffle is needed. Each file is a single value
and must fit in one task's memory; use `sources.csv.read_csv` for larger exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from ebbwatch.functions.sql import optimization_barrier
from ebbwatch.functions.text import split_csv_line, unquote
from ebbwatch.operators.cleaning import clean_raw_events
from ebbwatch.schema import (
    CHANNEL_COL,
    CUSTOMER_COL,
    DIRECTION_COL,
    LOG_COLUMNS,
    REQUIRED_COLUMNS,
    SHOP_COL,
    EVENT_TYPE_COL,
)

_LINE_END = "\r?\n"


def check_headers(uploads: DataFrame) -> DataFrame:
    """Add each file's parsed `header`, its missing required columns and an `accepted` flag."""
    first_line = split(substring_index("body", "\n", 2), _LINE_END)[0]
    header = when(col("body") != "", transform(split_csv_line(first_line), unquote))
    return (
        uploads.withColumn("header", header.otherwise(array()))
        .withColumn(
            "missing_columns", array_except(lit(list(REQUIRED_COLUMNS)), "header")
        )
        .withColumn("accepted", size("missing_columns") == 0)
    )


def _record_lines() -> Column:
    """Return the non-empty lines after the header."""
    records_text = coalesce(get(split("body", _LINE_END, 2), 1), lit(""))
    return array_remove(split(records_text, _LINE_END), "")


def validate_files(uploads: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns, and count lines with too few or many fields."""
    field_counts = transform(_record_lines(), lambda line: size(split_csv_line(line)))
    expected_count = size("header")
    return (
        check_headers(uploads)
        .withColumn("widths", field_counts)
        .select(
            "upload_id",
            "accepted",
            "missing_columns",
            F.filter("header", lambda name: ~name.isin(*LOG_COLUMNS)).alias(
                "extra_columns"
            ),
            size("widths").cast("long").alias("n_records"),
            size(F.filter("widths", lambda n: n < expected_count))
            .cast("long")
            .alias("n_short"),
            size(F.filter("widths", lambda n: n > expected_count))
            .cast("long")
            .alias("n_long"),
        )
    )


def get_rejected_files(uploads: DataFrame) -> DataFrame:
    """Return the files that fail header validation, with their missing required columns."""
    rejected_df = check_headers(uploads).filter(~col("accepted"))
    return rejected_df.select("upload_id", "file_name", "missing_columns")


def parse_records(
    uploads: DataFrame, passthrough_cols: Sequence[str] = ("upload_id",)
) -> DataFrame:
    """Parse accepted files into cleaned events, retaining each file's `passthrough_cols`.

    Lines with too few fields are padded with nulls. Lines with too many are dropped as malformed.
    """
    positions = array(*(array_position("header", name) - 1 for name in LOG_COLUMNS))
    accepted_df = (
        check_headers(uploads)
        .filter("accepted")
        .withColumns(
            {"width": size("header"), "positions": positions.cast("array<int>")}
        )
    )
    lines_df = accepted_df.withColumn("line", explode(_record_lines())).withColumn(
        "fields", optimization_barrier(split_csv_line(col("line")))
    )
    values = transform("positions", lambda position: unquote(get("fields", position)))
    raw_df = (
        lines_df.filter("size(fields) <= width")
        .withColumn("record", optimization_barrier(values))
        .selectExpr(
            *passthrough_cols,
            *(f"record[{i}] AS {name}" for i, name in enumerate(LOG_COLUMNS)),
        )
    )
    return clean_raw_events(
        raw_df,
        trimmed=(CUSTOMER_COL, EVENT_TYPE_COL, DIRECTION_COL, CHANNEL_COL, SHOP_COL),
    )


def get_latest_versions(uploads: DataFrame) -> DataFrame:
    """Return the last upload received for each file name, breaking ties by highest `upload_id`."""
    latest = F.max(struct("received_at", "upload_id")).alias("latest")
    return uploads.groupBy("file_name").agg(latest).select("file_name", "latest.*")
