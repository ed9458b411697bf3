"""Conversion of documents into globally ordered shingle (n-gram) sets for the Jaccard join.

Three reductions limit the number and size of the sets without introducing false negatives.

1. Documents with identical sets form an equivalence class with a single representative.
2. A set cannot reach similarity t if more than 1 - t of its shingles are unique to it. Counting the
   shingles in one hash range across the corpus is enough to prune most sets this way.
3. In the remaining sets, shingles with identical posting lists are merged into one weighted
   element, so a passage shared by two documents becomes a single element.

Shingles are 64-bit hashes, and sets are identified by a 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from ebbwatch.errors import SettingsError
from ebbwatch.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    configure_python_workers,
    text_or_empty,
)
from ebbwatch.llm.tokens import (
    extend_hash,
    hash_strings,
    lengths_to_offsets,
    run_starts,
    split_words,
    text_chunks,
)
from ebbwatch.operators.joins import skew_safe_join
from ebbwatch.runtime import materialize_as_parquet

# The sampled fraction of the hash range, as a multiple of the maximum unique fraction (1 - t).
_SCREENING_MARGIN = Fraction(3, 2)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in `words` and the Jaccard `threshold` at which two texts match.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size becomes a single shingle. A text with no words never matches.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise SettingsError(
                "Shingles need a word, and the threshold lies above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def reachable(self, n_shared: Column, size: Column) -> Column:
        """Check whether a set of `size` that shares `n_shared` shingles can meet the threshold."""
        return self.ratio.denominator * n_shared >= self.ratio.numerator * size


def sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, set `digest`, set `size` and `shingles` in the sampled hash range."""
    sample_fraction = min(_SCREENING_MARGIN * (1 - similarity.ratio), 1)
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    return _shingle_texts(texts, similarity.words, sample_fraction)


def group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a `node` ID, `n_docs` and `first` document.

    The IDs are stable only after the result has been materialized.
    """
    doc_sort_key = struct(
        isnull("doc_id").alias("lacks_id"),
        *DOCUMENT_KEY,
        expr("count > 1 AS is_repeated"),
    )
    return (
        sketches.filter("size > 0")
        .groupBy("digest", "size", *DOCUMENT_KEY)
        .count()
        .groupBy("digest", "size")
        .agg(F.min(doc_sort_key).alias("first"), F.sum("count").alias("n_docs"))
        .withColumn("node", monotonically_increasing_id())
    )


def find_candidate_classes(
    sketches: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `node` and representative document of each class that cannot be pruned."""
    set_hash = xxhash64("digest").alias("owner")
    unique_counts = (
        sketches.select(set_hash, "shingles")
        .select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("n_private"))
    )
    max_shared = col("size") - zeroifnull("n_private")
    # If two digests hash to the same `owner`, their counts are combined and are unsafe to prune on.
    has_collision = F.count("*").over(Window.partitionBy("owner")) > 1
    return (
        classes.select("*", set_hash)
        .join(unique_counts.hint("merge"), "owner", "left")
        .withColumn(
            "is_linkable", has_collision | similarity.reachable(max_shared, col("size"))
        )
        .filter("is_linkable")
        .select("node", "first.doc_id", "first.text_hash", "first.is_repeated")
    )


def build_ordered_sets(
    docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    staging_dir: str,
) -> DataFrame:
    """Return `node`, `size`, shared `elements` (rarest first) and `cells` for each candidate class.

    By the prefix filter principle, two matching sets must share an element within their prefixes.
    An element's cell is the smallest `node` containing it, and `cells` lists those of the prefix,
    so matching sets always share a cell. The elements of near-duplicates have almost identical
    posting lists and therefore map to few cells.
    """
    texts = join_documents(docs, candidates).select(
        "node", col("row.text").cast("string")
    )
    sets = materialize_as_parquet(
        _shingle_texts(texts.toDF("node", "text"), similarity.words, 1), staging_dir
    )
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    elements = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            F.min("node").alias("cell"),
            bit_xor(xxhash64("node")).alias("owners"),
        )
        .filter("frequency > 1")
        .groupBy("frequency", "cell", "owners")
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
        .drop("owners")
    )
    element_list = collect_list(struct("frequency", "shingle", "weight", "cell"))
    ordered_sets = (
        skew_safe_join(
            postings,
            materialize_as_parquet(elements, staging_dir),
            ["shingle"],
            "inner",
        )
        .groupBy("node", "size")
        .agg(
            sort_array(element_list).alias("elements"), F.sum("weight").alias("shared")
        )
    )

    def extend_prefix(acc: Column, weight: Column) -> Column:
        in_prefix = similarity.reachable(acc.rest, col("size")).cast("int")
        return struct((acc.rest - weight).alias("rest"), (acc.n + in_prefix).alias("n"))

    initial = struct(col("shared").alias("rest"), lit(0).alias("n"))
    prefix_length = aggregate("elements.weight", initial, extend_prefix)["n"]
    return ordered_sets.select(
        "node",
        "size",
        "shared",
        array_distinct(F.slice("elements.cell", 1, prefix_length)).alias("cells"),
        transform("elements", lambda element: element.dropFields("cell")).alias(
            "elements"
        ),
    )


def _shingle_texts(
    texts: DataFrame, words: int, sample_fraction: Fraction | int
) -> DataFrame:
    """Replace `text` with its set's `digest`, `size` and `shingles` in the sampled hash range."""
    configure_python_workers(texts.sparkSession)
    passthrough_ddl = texts.drop("text").schema.toDDL()
    shingle_fn = partial(
        _shingle_batches,
        words=words,
        last=max(int(sample_fraction * 2**64) - 1, 0) - 2**63,
    )
    return texts.mapInArrow(
        shingle_fn, f"{passthrough_ddl}, digest binary, size long, shingles array<long>"
    )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], words: int, last: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        sets = list(shingle_sets(chunk["text"], words))
        sampled = [
            shingles[: shingles.searchsorted(last, side="right")] for shingles in sets
        ]
        offsets = lengths_to_offsets(np.array([len(shingles) for shingles in sampled]))
        yield (
            chunk.drop_columns(["text"])
            .append_column(
                "digest", pa.array([xxhash.xxh3_128_digest(s) for s in sets])
            )
            .append_column("size", pa.array([len(shingles) for shingles in sets]))
            .append_column(
                "shingles", pa.ListArray.from_arrays(offsets, np.concatenate(sampled))
            )
        )


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated shingle hashes of each text."""

    def hash_shingles(hashes: np.ndarray) -> np.ndarray:
        width = max(min(words, len(hashes)), 1)
        count = len(hashes) - width + 1
        return reduce(
            extend_hash, (hashes[offset : offset + count] for offset in range(width))
        )

    tokens = split_words(texts)
    hashes = hash_strings(tokens.types)[tokens.ids]
    batch_shingles = hash_shingles(hashes)
    for start, end in pairwise(tokens.offsets.tolist()):
        if end - start < words:
            yield hash_shingles(hashes[start:end])
        else:
            sorted_shingles = np.sort(batch_shingles[start : end - words + 1])
            yield sorted_shingles[run_starts(sorted_shingles)]
