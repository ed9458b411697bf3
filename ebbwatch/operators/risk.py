"""Risk buckets, rankings and retention outreach lists derived from a set of scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    lit,
    struct,
    try_divide,
)

from ebbwatch.functions.numeric import nan_to_null
from ebbwatch.functions.risk import (
    OUTREACH_BUCKETS,
    RISK_BUCKETS,
    is_probability,
    risk_bucket,
)
from ebbwatch.operators.ordering import sort_with_row_number, top_k_per_group
from ebbwatch.schema import RISK_BUCKET_COL, CUSTOMER_COL, PROBABILITY_COL

RANK_COL = "risk_rank"
FULL_LIST = "with_buckets"
TOP_LIST_SIZE = 5000


def with_risk_bucket(scores: DataFrame) -> DataFrame:
    """Add the risk bucket column. NaN scores are converted to null so that they sort last."""
    return scores.withColumns(
        {PROBABILITY_COL: nan_to_null(PROBABILITY_COL), RISK_BUCKET_COL: risk_bucket()}
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Rank all customers by descending score, with nulls last and ties broken by customer key."""
    return sort_with_row_number(
        scores, [desc_nulls_last(PROBABILITY_COL), asc(CUSTOMER_COL)], RANK_COL
    )


def build_risk_lists(
    scores: DataFrame, top_k: int = TOP_LIST_SIZE
) -> dict[str, DataFrame]:
    """Build the full, top-k, critical and high risk lists, each ordered by `list_rank`.

    Every list is a contiguous slice of one global ranking, which is computed and sorted only once.
    """
    ranked_df = rank_scores(with_risk_bucket(scores))
    min_rank_by_bucket = dict(
        ranked_df.groupBy(RISK_BUCKET_COL).agg(F.min(RANK_COL)).collect()
    )
    slices = {
        FULL_LIST: (ranked_df, 1),
        f"top{top_k}": (ranked_df.filter(col(RANK_COL) <= top_k), 1),
        **{
            bucket: (
                ranked_df.filter(col(RISK_BUCKET_COL) == bucket),
                min_rank_by_bucket.get(bucket, 1),
            )
            for bucket in OUTREACH_BUCKETS
        },
    }
    return {
        name: df.selectExpr(
            CUSTOMER_COL,
            f"{RANK_COL} - {min_rank - 1} AS list_rank",
            PROBABILITY_COL,
            RISK_BUCKET_COL,
        )
        for name, (df, min_rank) in slices.items()
    }


def get_top_risk_customers(
    scores: DataFrame, by: Sequence[str] = (), top_k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the `top_k` customers per group by valid score. Ties never add extra rows."""
    order_by = [desc(PROBABILITY_COL), asc(CUSTOMER_COL)]
    top_df = top_k_per_group(
        scores.filter(is_probability()), by, order_by, top_k, RANK_COL
    )
    return top_df.select(*by, CUSTOMER_COL, RANK_COL, PROBABILITY_COL)


def count_customers_by_bucket(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count customers per risk bucket. Empty buckets are included, except for the null bucket."""
    bucket = risk_bucket()
    bucket_counts = (
        struct(
            lit(name).cast("string").alias(RISK_BUCKET_COL),
            count_if(bucket.eqNullSafe(name)).alias("n_customers"),
        )
        for name in (*RISK_BUCKETS, None)
    )
    return (
        scores.groupBy(*by)
        .agg(array(*bucket_counts).alias("buckets"), count("*").alias("n_scored"))
        .select(*by, inline("buckets"), "n_scored")
        .filter(f"{RISK_BUCKET_COL} IS NOT NULL OR n_customers > 0")
        .withColumn("customer_share", try_divide("n_customers", "n_scored"))
        .drop("n_scored")
    )


def compare_buckets(scores: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Cross-tabulate risk buckets across models. Each score column is named after its model."""
    return scores.groupBy(
        *(risk_bucket(name).alias(f"{name}_bucket") for name in model_names)
    ).agg(
        count("*").alias("n_customers"),
        *(avg(name).alias(f"mean_{name}") for name in model_names),
    )
