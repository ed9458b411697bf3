"""Baseline for evaluating the main model: MLlib logistic regression on raw features."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from ebbwatch.functions.sql import identifier, double_literal, without_codegen
from ebbwatch.models.matrix import get_input_columns, require_both_classes, row_weight
from ebbwatch.models.model import ChurnModel, Fold, Term
from ebbwatch.schema import LABEL_COL


def profile_varying_inputs(
    labelled_df: DataFrame,
) -> tuple[tuple[int, int], list[Term]]:
    """Compute class counts and each non-constant input's mean and standard deviation in one pass.

    Raises `NotEnoughDataError` unless both classes are present. Inputs must be finite.
    """
    input_cols = get_input_columns(labelled_df)
    count_exprs = (count_if(col(LABEL_COL) == label) for label in (0, 1))
    # MLlib cannot summarize an empty vector or an empty table, hence the padding and the groupBy.
    metrics = Summarizer.metrics("count", "mean", "std", "min", "max")
    summary = metrics.summary(_assemble_vector([*map(identifier, input_cols), "0D"]))
    summary_rows = labelled_df.groupBy(lit(True)).agg(*count_exprs, summary).collect()
    counts = summary_rows[0][1:3] if summary_rows else (0, 0)
    require_both_classes(*counts)
    n_rows, *vectors = summary_rows[0][-1]
    means, stddevs, min_values, max_values = (
        vector.toArray().tolist() for vector in vectors
    )
    population_factor = (1 - 1 / n_rows) ** 0.5
    return counts, [
        Term(name, means[i], stddevs[i] * population_factor, weight=0.0)
        for i, name in enumerate(input_cols)
        if min_values[i] < max_values[i]
    ]


def fit_baseline(train_df: DataFrame) -> ChurnModel:
    """Fit a class-balanced, L2-regularized logistic regression.

    Minimizes the class-weighted sum of log losses plus half the sum of squared coefficients.
    `train_df` is a labelled matrix of raw inputs and is scanned several times.
    """
    counts, varying_terms = profile_varying_inputs(train_df)
    if not varying_terms:
        return ChurnModel((Fold(0.0, ()),), raw_inputs=True)

    # MLlib's standardization uses the sample standard deviation, which would change the penalty.
    scaled_features = _assemble_vector(
        f"({identifier(term.feature)} - {double_literal(term.center)}) / {double_literal(term.spread)}"
        for term in varying_terms
    )
    scaled_df = train_df.select(
        LABEL_COL,
        row_weight(*counts).alias("weight"),
        scaled_features.alias("features"),
    )
    lr_model = LogisticRegression(
        labelCol=LABEL_COL,
        weightCol="weight",
        regParam=1 / sum(counts),
        standardization=False,
        maxIter=2000,
    ).fit(scaled_df)
    weights = lr_model.coefficients.toArray().tolist()
    terms = (
        term._replace(weight=weight)
        for term, weight in zip(varying_terms, weights, strict=True)
    )
    return ChurnModel((Fold(lr_model.intercept, tuple(terms)),), raw_inputs=True)


def _assemble_vector(exprs: Iterable[str]) -> Column:
    return array_to_vector(expr(without_codegen(f"array({', '.join(exprs)})")))
