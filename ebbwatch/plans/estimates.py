"""Approximate aggregation plans that trade a small, bounded error for much less shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import sketches
from ebbwatch.sources.warehouse import TEST_RUN_KEYS, Warehouse


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per event type and month, with totals."""
    return sketches.estimate_monthly_reach(Warehouse(spark, data_dir).log)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-, 60- and 90-day active customer counts for each day."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.estimate_active_customers(warehouse.log, warehouse.settings)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the gaps between events of each type."""
    return sketches.estimate_gap_quantiles(Warehouse(spark, data_dir).log)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared or bot customer keys with more than 0.1% of all events."""
    return sketches.find_heavy_hitters(Warehouse(spark, data_dir).log)


def approx_type_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap for each pair of known event types."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.estimate_type_overlap(warehouse.log, warehouse.event_set("all"))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision for the archived test predictions."""
    return sketches.estimate_ranking_metrics(
        Warehouse(spark, data_dir).table("holdout_scores"), TEST_RUN_KEYS
    )
