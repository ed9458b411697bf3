"""Jobs that extract interactions from the warehouse and load the processed event table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from ebbwatch.errors import DataValidationError
from ebbwatch.operators import cleaning, uploads
from ebbwatch.sources.csv import read_csv, write_csv
from ebbwatch.sources.parquet import write_table

logger = logging.getLogger(__name__)


def extract(interactions: DataFrame, run_date: date, output_path: str) -> DataFrame:
    """Export incoming interactions from 36 months before `run_date` onwards as CSV."""
    incoming = cleaning.filter_incoming_interactions(interactions, run_date)
    write_csv(incoming, output_path)
    return incoming


def clean_export(
    spark: SparkSession, export_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Clean a CSV export and overwrite the processed Parquet table with the result."""
    return write_table(
        cleaning.clean_raw_events(read_csv(spark, export_path, multiline)), output_path
    )


def audit_export(raw_events: DataFrame, quarantine_path: str) -> DataFrame:
    """Count a raw export's records by cleaning outcome, and quarantine the dropped records."""
    audited = cleaning.with_cleaning_outcome(raw_events)
    write_table(
        audited.filter(~col(cleaning.OUTCOME_COL).isin(*cleaning.KEPT_OUTCOMES)),
        quarantine_path,
    )
    return cleaning.count_outcomes(audited)


def ingest_uploads(
    raw_uploads: DataFrame, output_path: str, rejected_path: str
) -> DataFrame:
    """Load valid files into the processed table, and list rejected files at `rejected_path`."""
    if n_rejected := write_table(
        uploads.get_rejected_files(raw_uploads), rejected_path
    ).count():
        logger.warning(
            "Refused %d files; %s has the columns that they lack",
            n_rejected,
            rejected_path,
        )
    parse_metrics = Observation()
    records = uploads.parse_records(raw_uploads).observe(
        parse_metrics, count("*").alias("n")
    )
    events = write_table(records, output_path)
    n_stored = events.count()
    if n_stored != parse_metrics.get["n"]:
        raise DataValidationError(
            f"Parsed {parse_metrics.get['n']} events, but {output_path} holds {n_stored}"
        )
    logger.info("Stored %d events at %s", n_stored, output_path)
    return events
