"""Join helpers that broadcast based on measured table size and handle skewed keys."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, NumericType

from ebbwatch.runtime import materialize_as_parquet, get_shuffle_partitions

BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 40


def can_broadcast(df: DataFrame) -> bool:
    """Scan a materialized table to check that its in-memory size is at most `BROADCAST_BYTES`."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | BooleanType):
            row_bytes += zeroifnull(octet_length(df[field.name].cast("string")))
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits. Otherwise, joins shuffle it."""
    return broadcast(df) if can_broadcast(df) else df


def materialize_bucketed(df: DataFrame, key: str, folder: str) -> DataFrame:
    """Write `df` to a scratch `folder`, bucketed by `key`, and read it back.

    Neither the write nor a later join on `key` shuffles the data.
    """
    spark = df.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(get_shuffle_partitions(spark), key)
    writer.saveAsTable(table_name, "parquet", path=f"{folder}/{table_name}")
    try:
        return spark.table(table_name)
    finally:
        # Drops only the catalog entry. The files remain and the DataFrame keeps its bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def heavy_key_count(spark: SparkSession) -> int:
    """Return how many hot keys to isolate so no other key exceeds 1/8 of an average partition."""
    return min(max(8 * get_shuffle_partitions(spark), 1024), 2**18)


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed, to a materialized lookup table with one narrow row per key.

    A small lookup table is broadcast in full. For a large one, only the entries for a fixed
    number of hot keys are broadcast, and the remaining rows use a shuffle join.
    """
    if can_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)
    key_counts = df.groupBy(*keys).agg(count("*").alias("_n"))
    top_key_counts = key_counts.orderBy(desc("_n"), *keys).limit(
        heavy_key_count(df.sparkSession)
    )
    hot_keys = broadcast(materialize_as_parquet(top_key_counts.select(*keys)))
    hot_lookup = broadcast(null_safe_join(lookup, hot_keys, keys, "semi"))
    hot_joined = null_safe_join(
        null_safe_join(df, hot_keys, keys, "semi"), hot_lookup, keys, how
    )
    return hot_joined.unionByName(
        null_safe_join(null_safe_join(df, hot_keys, keys, "anti"), lookup, keys, how)
    )
