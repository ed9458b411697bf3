"""Exact deduplication with skew handling for heavily duplicated texts.

Texts are duplicates if they match after removing all ASCII whitespace; null is treated as empty.
Each group keeps the row with the most code points, breaking ties by smallest id (nulls last). If
rows tie on both, exactly one is kept.

Shuffling by digest would send all duplicates of a text to one task. To avoid this skew, a
Misra-Gries summary finds candidate heavy hitters, and an exact count verifies them and selects the
row to keep for each. The result is broadcast, so their duplicates are resolved map-side. Only the
remaining rows are shuffled, and with k counters no shuffled group exceeds 1 / (k + 1) of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    xxhash64,
)

from ebbwatch.llm.frames import configure_python_workers, text_or_empty, row_struct
from ebbwatch.operators.joins import heavy_key_count
from ebbwatch.runtime import materialize_as_parquet

DIGEST = "text_sha256"

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Other columns are ignored, and empty input returns no rows. `counters` limits the size of the
    summary and the broadcast. Its default is derived from the number of shuffle partitions, and it
    never affects the result.
    """
    rows = materialize_as_parquet(
        docs.select(*_digest_and_rank(monotonically_increasing_id()))
    )
    heavy_hitters = broadcast(find_heavy_hitters(rows, counters))
    digest_window = Window.partitionBy(DIGEST)
    infrequent_rows = rows.join(heavy_hitters, DIGEST, "anti").withColumns(
        {
            "group_size": count("*").over(digest_window),
            "best": F.min("rank").over(digest_window),
        }
    )
    with_group_stats = rows.join(heavy_hitters, DIGEST).unionByName(infrequent_rows)
    return with_group_stats.select(
        "rank.doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("rank") == col("best")).alias("kept"),
        DIGEST,
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate rows, keeping all columns. Heavy hitters are filtered before the shuffle."""
    rows = docs.select(*_digest_and_rank(xxhash64("text")), row_struct())
    heavy_hitters = broadcast(
        find_heavy_hitters(materialize_as_parquet(rows.drop("row")), counters)
    )
    row_number = F.row_number().over(Window.partitionBy(DIGEST).orderBy("rank"))
    candidates = rows.join(heavy_hitters, DIGEST, "left").filter(
        "best IS NULL OR rank = best"
    )
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def _digest_and_rank(tiebreak: Column) -> list[Column]:
    """Build the digest and `rank` columns. The row with the minimum rank per digest is kept."""
    normalized_text = text_or_empty()
    for character in _WHITE_SPACE:
        normalized_text = replace(normalized_text, lit(character), lit(""))
    rank = struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        tiebreak.alias("tiebreak"),
    )
    return [sha2(normalized_text, 256).alias(DIGEST), rank.alias("rank")]


def find_heavy_hitters(rows: DataFrame, counters: int | None = None) -> DataFrame:
    """Return digests shared by over 1 / (counters + 1) of rows, with `group_size` and `best` rank.

    Misra-Gries summaries are merged by summing their counters and keeping the largest (Agarwal et
    al., 2012), so there are at most `counters` candidates and no false negatives.
    """
    configure_python_workers(rows.sparkSession)
    counters = counters or heavy_key_count(rows.sparkSession)
    candidates = (
        rows.select(DIGEST, lit(1).cast("long").alias("n"))
        .mapInArrow(partial(misra_gries, counters=counters), f"{DIGEST} string, n long")
        .groupBy(DIGEST)
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), DIGEST)
        .limit(counters)
    )
    exact_counts = (
        rows.join(broadcast(materialize_as_parquet(candidates)), DIGEST, "semi")
        .groupBy(DIGEST)
        .agg(count("*").alias("group_size"), F.min("rank").alias("best"))
    )
    return materialize_as_parquet(
        exact_counts.filter(col("group_size") > max(rows.count() // (counters + 1), 1))
    )


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Reduce batches of (value, count) to at most `counters` values.

    Counts are never overestimated, and are underestimated by at most total / (counters + 1).
    """
    summary: list[pa.RecordBatch] = []
    for batch in batches:
        value_col, count_col = batch.schema.names
        grouped = pa.Table.from_batches([*summary, batch]).group_by(
            value_col, use_threads=False
        )
        merged = grouped.aggregate([(count_col, "sum")])
        counts = merged[f"{count_col}_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        reduced = pa.table([merged[value_col], counts], schema=batch.schema)
        summary = reduced.filter(counts > 0).to_batches()
    yield from summary
