"""Predefined queries over a corpus directory. Each is a function of `(spark, data_dir)`.

The directory contains `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from ebbwatch.llm.decontamination import mark_contaminated
from ebbwatch.llm.exact_dedup import mark_exact_duplicates
from ebbwatch.llm.frames import text_or_empty
from ebbwatch.llm.jaccard_join import mark_near_duplicates
from ebbwatch.llm.mixing import (
    MixtureAxis,
    Mixture,
    keyword_topic,
    mark_sample,
    word_count,
)
from ebbwatch.llm.ngram_model import train_trigram_model
from ebbwatch.llm.quality import score_quality, trusted_documents
from ebbwatch.llm.secret_scan import KINDS, PATTERN_KINDS, scan_secrets
from ebbwatch.llm.sharding import shard_rows
from ebbwatch.llm.shingles import SimilarityConfig
from ebbwatch.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from ebbwatch.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from ebbwatch.runtime import materialize_as_parquet
from ebbwatch.sources.parquet import read_table

N_SHARDS = 24

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the corpus directory."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out of training for testing."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus's training labels."""
    return train_toxicity(
        read_corpus_table(spark, data_dir), training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    return score_toxicity(
        read_corpus_table(spark, data_dir), train_corpus_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, from a model trained on trusted ones."""
    docs = read_corpus_table(spark, data_dir)
    model = train_trigram_model(
        trusted_documents(docs, training_labels(spark, data_dir))
    )
    return score_quality(docs, model).withColumn("held_out", is_held_out())


EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept, text_sha256
FROM digests
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id NULLS LAST)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the copy to keep."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir))


NEAR_COPIES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 2)), lambda i: array_to_string(w[i:i + 3], ' '))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b, 2 * shared.n = x.n + y.n AS is_same
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reach(a, b) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT doc_id, coalesce(n, 0) AS n_shingles,
       (SELECT min(b) FROM reach WHERE a = doc_id) AS component_id,
       (SELECT count(*) FROM reach WHERE a = doc_id) AS component_size,
       coalesce((SELECT min(b) FROM links WHERE a = doc_id AND is_same), doc_id) AS class_id
FROM documents LEFT JOIN sizes USING (doc_id)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return mark_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(words=4, threshold=0.85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by URL rule or host reputation."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its record size and checksum.

    A record is the text plus 8 bytes of framing. Shards are balanced by row count. Adding a shard
    would require a reshuffle, so `grown_shard` is always null.
    """
    return shard_rows(read_corpus_table(spark, data_dir), N_SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def balanced_mixture(topic: Column | str) -> Mixture:
    """Build a mixture with a 50% token budget.

    Large topics, languages and especially sources are downweighted.
    """
    axes = [
        MixtureAxis(topic, exponent=0.9),
        MixtureAxis("lang", exponent=0.7),
        MixtureAxis("source", exponent=0.5),
    ]
    return Mixture(axes, budget=0.5)


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag under the balanced mixture."""
    features = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        keyword_topic().alias("topic"),
        word_count().alias("n_tokens"),
    )
    return mark_sample(
        materialize_as_parquet(features), balanced_mixture("topic"), "n_tokens"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with pattern match counts and a digest.

    Spans cover the full match, so an `assign` span includes the keyword before the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def to_match_span(secret: Column) -> Column:
        return struct(
            secret.match_start.alias("start"),
            array_position(lit(list(KINDS)), secret.kind).alias("rank"),
            secret.end.alias("end"),
            secret.kind.alias("kind"),
        )

    def format_spans(secrets: Column | str) -> Column:
        sorted_spans = sort_array(transform(secrets, to_match_span))
        span_strings = transform(
            sorted_spans, lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(span_strings, ",")

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    return mark_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
