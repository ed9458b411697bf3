"""Document quality filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, xxhash64

from ebbwatch.errors import SettingsError
from ebbwatch.llm.frames import text_or_empty, row_struct
from ebbwatch.llm.ngram_model import TrigramModel, compute_perplexities
from ebbwatch.operators.joins import skew_safe_join, broadcast_if_small
from ebbwatch.operators.ordering import compute_exact_quantile
from ebbwatch.runtime import materialize_as_parquet


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labeled documents whose non-null `labels` (doc_id, quality) are all 1."""
    trusted = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("least"))
        .filter("least = 1")
    )
    return docs.join(
        broadcast_if_small(materialize_as_parquet(trusted.select("doc_id"))),
        "doc_id",
        "semi",
    )


def score_quality(
    docs: DataFrame, model: TrigramModel, quantile: float = 0.9
) -> DataFrame:
    """Return `doc_id`, `lang`, `perplexity`, `max_perplexity` and `kept` for each input row.

    The model fits some languages better than others, so `max_perplexity` is the exact `quantile`
    per language, with null treated as its own language. Documents at or below this threshold are
    kept, so ties and duplicate rows get the same result. A null, empty or blank text has no
    perplexity and is not kept. Texts are scored in full, other columns are ignored, and empty input
    returns no rows. A model trained on no text treats everything as equally likely.
    """
    return _score_documents(docs, model, quantile).drop("key")


def drop_low_quality(
    docs: DataFrame, model: TrigramModel, quantile: float = 0.9
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with all their original columns."""
    rejected_keys = materialize_as_parquet(
        _score_documents(docs, model, quantile)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return (
        docs.select(_document_hash(), row_struct())
        .join(broadcast_if_small(rejected_keys), "key", "anti")
        .select("row.*")
    )


def _document_hash() -> Column:
    return xxhash64("doc_id", text_or_empty()).alias("key")


def _score_documents(
    docs: DataFrame, model: TrigramModel, quantile: float
) -> DataFrame:
    if not 0 <= quantile <= 1:
        raise SettingsError("A quantile lies from 0 to 1")
    scores = compute_perplexities(
        docs.select(_document_hash(), text_or_empty().alias("text")), model
    )
    scored = materialize_as_parquet(
        docs.select(_document_hash(), "doc_id", "lang").join(
            broadcast_if_small(scores), "key", "left"
        )
    )
    # Hash the language to get a null-safe grouping and join key.
    scored = scored.withColumn("language", xxhash64(isnull("lang"), "lang"))
    thresholds = compute_exact_quantile(scored, ["language"], "perplexity", quantile)
    with_thresholds = skew_safe_join(
        scored,
        materialize_as_parquet(thresholds.toDF("language", "max_perplexity")),
        ["language"],
    )
    within_threshold = coalesce(col("perplexity") <= col("max_perplexity"), lit(False))
    return with_thresholds.withColumn("kept", within_threshold).drop("language")
