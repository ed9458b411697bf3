"""Streaming ingestion and cleaning of raw CSV files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.operators.cleaning import clean_raw_events
from ebbwatch.schema import RAW_SCHEMA
from ebbwatch.sources.csv import reader_options
from ebbwatch.streaming.runner import create_file_reader, with_trigger

PROCESSED_TABLE = "interactions.parquet"


def start_cleaning(
    spark: SparkSession,
    landing_path: str,
    folder: str,
    files_per_batch: int | None = None,
    multiline: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the cleaned rows of each new CSV file to the processed table in `folder`.

    Files must have the export's seven columns in the expected order; any other header fails the
    query. Spark's file sink logs each batch's files, so a restart does not duplicate rows.
    """
    reader = create_file_reader(spark, RAW_SCHEMA, files_per_batch).options(
        **reader_options(multiline)
    )
    cleaned_df = clean_raw_events(reader.csv(landing_path))
    writer = cleaned_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return with_trigger(writer, interval).start(
        f"{folder}/{PROCESSED_TABLE}", format="parquet"
    )
