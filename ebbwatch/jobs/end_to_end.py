"""End-to-end pipeline from a raw CSV export to the risk lists, in one Spark application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.functions.times import as_timestamp
from ebbwatch.jobs.datasets import write_dataset, write_features
from ebbwatch.jobs.ingest import clean_export
from ebbwatch.jobs.scoring import export_risk_lists, score_features
from ebbwatch.jobs.training import build_snapshot_history, train_from_history
from ebbwatch.operators.cleaning import to_event_log
from ebbwatch.operators.risk import FULL_LIST, RANK_COL
from ebbwatch.schema import (
    RISK_BUCKET_COL,
    CUSTOMER_COL,
    LABEL_COL,
    PROBABILITY_COL,
    SNAPSHOT_COL,
)
from ebbwatch.settings import Settings


def run_all(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    settings: Settings = Settings(),
    multiline: bool = False,
) -> DataFrame:
    """Clean, build features and labels, train, score and export; return the ranked customers.

    The training, test and scoring rows all come from one pass over the cleaned log. The first
    failure stops the run. Every step fully overwrites its output in `output_dir`, so rerunning
    after an interruption produces complete outputs without duplicate rows.
    """
    log = to_event_log(
        clean_export(
            spark, export_path, f"{output_dir}/interactions.parquet", multiline
        )
    )
    history = build_snapshot_history(log, settings, through_end=True)
    test_df = history.at(history.test_snapshot)
    snapshot = history.test_snapshot
    write_features(
        test_df.drop(LABEL_COL), f"{output_dir}/features.parquet", snapshot, settings
    )
    write_dataset(test_df, f"{output_dir}/dataset.parquet", snapshot, settings)
    training_run = train_from_history(history, f"{output_dir}/model")
    score_features(
        history.at(history.end).drop(LABEL_COL),
        training_run.model,
        f"{output_dir}/scores",
    )
    risk_lists = export_risk_lists(spark, f"{output_dir}/scores", f"{output_dir}/lists")
    scoring_snapshot = as_timestamp(history.end).alias(SNAPSHOT_COL)
    rank = col("list_rank").alias(RANK_COL)
    return risk_lists[FULL_LIST].select(
        CUSTOMER_COL, scoring_snapshot, PROBABILITY_COL, RISK_BUCKET_COL, rank
    )
