"""Shared DataFrame helpers for building document keys and preserving input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, to_json, xxhash64

from ebbwatch.operators.joins import null_safe_join, broadcast_if_small
from ebbwatch.sources.files import ship_package

# Ids may be null or duplicated, so the document key also includes a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_python_workers(spark: SparkSession) -> None:
    """Ship this package to executors and set a small Arrow batch size if none is configured.

    Arrow batches use off-heap memory, with one copy in the JVM and another in Python.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "6m")


def row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid collisions with intermediate columns."""
    return struct("*").alias("row")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> list[Column]:
    """Build the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Join a materialized table of document keys to `docs`, adding each document as `row`.

    Keys flagged by `doc_keys.is_repeated` match multiple rows and are deduplicated to one.
    """
    keyed_docs = docs.select(*document_key(), row_struct())
    unique_docs = null_safe_join(
        keyed_docs,
        broadcast_if_small(doc_keys.filter("NOT is_repeated")),
        DOCUMENT_KEY,
        "inner",
    )
    duplicate_keys = doc_keys.filter("is_repeated")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = null_safe_join(
        keyed_docs, broadcast_if_small(duplicate_keys), DOCUMENT_KEY, "inner"
    )
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unique_docs.unionByName(
        duplicate_docs.groupBy(*doc_keys.columns).agg(canonical_row)
    )
