"""Plans that extract, clean and load interactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import incremental, ingest
from ebbwatch.operators import uploads
from ebbwatch.plans.shared_sql import CLEANED_LOG_CTE, as_amount, as_time, stripped
from ebbwatch.runtime import new_scratch_path
from ebbwatch.schema import LOG_COLUMNS, REQUIRED_COLUMNS
from ebbwatch.sources.replay import REPLAY_BATCHES, as_csv_export
from ebbwatch.sources.warehouse import Warehouse

RUN_DATE = date(2027, 1, 1)


def extract_interactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export three years of incoming interactions as CSV without modifying their values."""
    interactions = Warehouse(spark, data_dir).table("interactions")
    return ingest.extract(
        interactions, run_date, output or new_scratch_path(spark, "extract")
    )


EXTRACT_INTERACTIONS_SQL = f"""
SELECT * EXCLUDE (loaded_at) FROM interactions
WHERE incoming_outgoing = 'incoming' AND event_time >= DATE '{RUN_DATE}' - INTERVAL 36 MONTH"""


def clean_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw export and write it as a typed event table."""
    with as_csv_export(Warehouse(spark, data_dir).table("raw_export")) as export_path:
        output = output or new_scratch_path(spark, "interactions")
        return ingest.clean_export(spark, export_path, output)


CLEAN_INTERACTIONS_SQL = f"WITH {CLEANED_LOG_CTE} SELECT * FROM log"


def cleaning_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count raw records by cleaning outcome and quarantine the rejected ones."""
    raw_df = Warehouse(spark, data_dir).table("raw_export")
    return ingest.audit_export(raw_df, output or new_scratch_path(spark, "quarantine"))


CLEANING_AUDIT_SQL = f"""
SELECT CASE WHEN coalesce(external_customerkey, '') = '' THEN 'no_customer'
            WHEN coalesce(interaction_type, '') = '' THEN 'no_type'
            WHEN coalesce(event_time, '') = '' THEN 'no_time'
            WHEN {as_time("event_time")} IS NULL THEN 'bad_time'
            WHEN amount <> '' AND {as_amount("amount")} IS NULL THEN 'kept_bad_amount'
            ELSE 'kept' END AS outcome,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM raw_export) AS row_share
FROM raw_export GROUP BY 1"""

_FILES = rf"""split AS (
    SELECT *, [[CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*")*)', 1)]
               FOR line, place IN string_split_regex(nullif(body, ''), '\r?\n')
               IF place = 1 OR line <> ''] AS lines
    FROM uploads),
files AS (
    SELECT upload_id, file_name, received_at, coalesce(lines[1], []) AS header,
           coalesce(lines[2:], []) AS records,
           [name FOR name IN {list(REQUIRED_COLUMNS)} IF NOT list_contains(header, name)] AS missing
    FROM split)"""


def _parse_field_sql(name: str) -> str:
    field_expr = f"nullif(fields[list_position(header, '{name}')], '')"
    return f"{dict(event_time=as_time, amount=as_amount).get(name, stripped)(field_expr)} AS {name}"


_RECORDS = f"""{_FILES},
parsed AS (
    SELECT * FROM (
        SELECT file_name, upload_id, {", ".join(map(_parse_field_sql, LOG_COLUMNS))}
        FROM (SELECT *, unnest(records) AS fields FROM files WHERE missing = [])
        WHERE len(fields) <= len(header))
    WHERE external_customerkey IS NOT NULL AND event_time IS NOT NULL
      AND interaction_type IS NOT NULL)"""


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and per-record field counts of each uploaded file."""
    return uploads.validate_files(Warehouse(spark, data_dir).table("uploads"))


VALIDATE_UPLOADS_SQL = f"""WITH {_FILES}
SELECT upload_id, missing = [] AS accepted, missing AS missing_columns,
       [name FOR name IN header IF name NOT IN {LOG_COLUMNS}] AS extra_columns,
       len(records) AS n_records,
       len([1 FOR fields IN records IF len(fields) < len(header)]) AS n_short,
       len([1 FOR fields IN records IF len(fields) > len(header)]) AS n_long
FROM files"""


def ingest_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all uploaded files that have the required columns into one event table."""
    output_dir = output or new_scratch_path(spark, "uploads")
    uploads_df = Warehouse(spark, data_dir).table("uploads")
    return ingest.ingest_uploads(
        uploads_df,
        f"{output_dir}/interactions.parquet",
        f"{output_dir}/refused.parquet",
    )


INGEST_UPLOADS_SQL = f"WITH {_RECORDS} SELECT * EXCLUDE (file_name) FROM parsed"


def merge_resent_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge uploads incrementally, keeping the latest accepted version of each file."""
    uploads_df = Warehouse(spark, data_dir).table("uploads")
    output_dir = output or new_scratch_path(spark, "merged-uploads")
    return incremental.merge_uploads(uploads_df, output_dir, REPLAY_BATCHES)


MERGE_RESENT_UPLOADS_SQL = f"""WITH {_RECORDS}
SELECT * FROM parsed WHERE upload_id IN (
    SELECT upload_id FROM files WHERE missing = []
    QUALIFY row_number() OVER (
        PARTITION BY file_name ORDER BY received_at DESC, upload_id DESC) = 1)"""
