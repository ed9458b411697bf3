"""Read and write the Parquet tables that jobs use to exchange data."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ebbwatch.functions.sql import identifier
from ebbwatch.functions.times import as_timestamp
from ebbwatch.operators.cleaning import to_event_log
from ebbwatch.schema import SNAPSHOT_COL
from ebbwatch.sources.files import list_folder, require_path, require_safe_overwrite


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.parquet(require_path(spark, path, "table"))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log, validating required columns and dropping incomplete rows."""
    return to_event_log(read_table(spark, path))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and read it back. Fail if `path` holds non-Parquet content."""
    rows.write.mode("overwrite").parquet(
        require_safe_overwrite(rows.sparkSession, path, ".parquet")
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_snapshots(rows: DataFrame, path: str) -> None:
    """Overwrite only the snapshot partitions present in `rows`."""
    (
        rows.hint("rebalance", SNAPSHOT_COL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COL)
        .parquet(path)
    )


def list_snapshots(spark: SparkSession, path: str) -> dict[datetime, str]:
    """Map each snapshot written by `overwrite_snapshots` to its partition path."""
    prefix = f"{SNAPSHOT_COL}="
    return {
        datetime.fromisoformat(unquote(name.removeprefix(prefix))): f"{path}/{name}"
        for name in list_folder(spark, path)
        if name.startswith(prefix)
    }


def read_snapshots(
    spark: SparkSession, path: str, schema: StructType, snapshots: Collection[datetime]
) -> DataFrame:
    """Read the given snapshots from a table written by `overwrite_snapshots`.

    Without an explicit schema, Spark would infer the partition column as a timezone-aware
    timestamp or a string.
    """
    snapshot_filter = col(SNAPSHOT_COL).isin(
        [as_timestamp(snapshot) for snapshot in snapshots]
    )
    df = spark.read.schema(schema).parquet(path)
    return df.filter(snapshot_filter).selectExpr(*map(identifier, schema.names))
