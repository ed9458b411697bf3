"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory with `documents`,
`labels` and `benchmark`, and `docs` is the output of the previous stage.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.llm.decontamination import drop_contaminated
from ebbwatch.llm.jaccard_join import drop_near_duplicates
from ebbwatch.llm.mixing import keyword_topic, sample, word_count
from ebbwatch.llm.plans import (
    N_SHARDS,
    balanced_mixture,
    read_corpus_table,
    train_corpus_toxicity_model,
)
from ebbwatch.llm.sharding import shard_rows, write_shards
from ebbwatch.llm.shingles import SimilarityConfig
from ebbwatch.llm.toxicity import drop_toxic
from ebbwatch.runtime import create_session, materialize_as_parquet
from ebbwatch.sources.files import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. No-op without labels."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts without words are always kept."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the balanced mixture. A null source or language is its own group."""
    return sample(docs, balanced_mixture(keyword_topic()), word_count())


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a `shard` and a `slot` within that shard. No rows are dropped."""
    return shard_rows(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Extra columns pass through unchanged, and an empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize_as_parquet(stage(spark, docs, sf_dir), scratch_dir)
        return materialize_as_parquet(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder, which gets one subfolder per shard")
    args = parser.parse_args()
    write_shards(run(create_session(), args.corpus), args.output)
