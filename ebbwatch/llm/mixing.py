"""Stratified corpus sampling that matches target token proportions on multiple axes.

Token counts are aggregated into cells, one per combination of levels on axes such as source,
language and topic. Iterative proportional fitting (raking) then rescales the cells' sampling rates
one axis at a time until each level's expected token count meets its target (Deming and Stephan,
1940). Sampling probabilities are capped at 1, so no document is sampled more than once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    shiftrightunsigned,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ebbwatch.errors import SettingsError
from ebbwatch.llm.frames import text_or_empty, row_struct
from ebbwatch.operators.joins import can_broadcast, skew_safe_join
from ebbwatch.runtime import materialize_as_parquet
from ebbwatch.sources.files import scratch_folder

# Lowercase keywords for each topic. A text is assigned the first topic with a matching keyword.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "all rights reserved"),
    "software": (' = "', "();", "#include"),
    "contact": ("@", "phone"),
}

_log = logging.getLogger(__name__)

_LevelSumsFn = Callable[[DataFrame, str, Column], DataFrame]


@dataclass(frozen=True)
class MixtureAxis:
    """A stratification dimension and the target token proportion for each of its levels.

    Attributes:
        level: Column or expression that defines a document's level. Null is a separate level.
        weights: Relative target weights by level. Unlisted levels are excluded.
        exponent: If `weights` is not set, each level is weighted by its token count raised to this
            power. 1 preserves the corpus distribution, and 0 weights all levels equally.
    """

    level: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.weights is not None and not all(w >= 0 for w in self.weights.values()):
            raise SettingsError("Target weights cannot be negative")

    def weight(self, level: Column, tokens: Column) -> Column:
        """Return the relative target weight of a level with the given token count."""
        weight = when(tokens <= 0, 0.0)
        if self.weights is None:
            return weight.otherwise(F.pow(tokens, self.exponent))
        for name, value in self.weights.items():
            weight = weight.when(level.eqNullSafe(name), float(value))
        return weight.otherwise(0.0)


@dataclass(frozen=True)
class Mixture:
    """Target distribution, token budget and convergence settings for a sample.

    Attributes:
        axes: Target marginals. A level with too few tokens is sampled in full, and the shortfall
            is redistributed proportionally across the other levels of its axis.
        budget: Fraction of all tokens to sample.
        tolerance: Fitting converges when every level is within this fraction of the sample's token
            budget from its target. If the targets conflict, fitting stops after `max_sweeps`
            iterations with a warning, and the last axis takes precedence.
    """

    axes: Sequence[MixtureAxis]
    budget: float = 0.5
    tolerance: float = 1e-3
    max_sweeps: int = 50

    def __post_init__(self) -> None:
        if not self.axes or not 0 < self.budget <= 1:
            raise SettingsError(
                "A mixture needs an axis, and a budget above 0 and at most 1"
            )


def word_count() -> Column:
    """Count whitespace-delimited words in `text` to approximate tokens. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long")


def keyword_topic(keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """Return the first topic with a keyword in `text`, or "general", for unlabelled corpora."""

    def match_topic(text: Column) -> Column:
        matches = [
            when(text.contains(keyword), topic)
            for topic in keywords
            for keyword in keywords[topic]
        ]
        return coalesce(*matches, lit("general"))

    return transform(array(lower(text_or_empty())), match_topic)[0]


def mark_sample(
    docs: DataFrame, mixture: Mixture, tokens: Column | str, seed: int = 0
) -> DataFrame:
    """Add a sampling `probability` and a `selected` flag to every row.

    Selection uses a seeded hash of `doc_id` and the token count, so it is deterministic and
    duplicate rows get the same result. Null or negative token counts are treated as 0; those
    documents are sampled at their cell's rate. Empty input returns no rows. Existing `probability`
    and `selected` columns are overwritten.
    """
    row = col("row").withField("probability", col("probability"))
    marked = row.withField("selected", col("selected")).alias("row")
    return _draw_sample(docs, mixture, tokens, seed).select(marked).select("row.*")


def sample(
    docs: DataFrame, mixture: Mixture, tokens: Column | str, seed: int = 0
) -> DataFrame:
    """Return the rows that `mark_sample` selects, preserving the input schema."""
    return _draw_sample(docs, mixture, tokens, seed).filter("selected").select("row.*")


def _draw_sample(
    docs: DataFrame, mixture: Mixture, tokens: Column | str, seed: int
) -> DataFrame:
    level_cols = _level_names(mixture)
    rows = docs.select(*(axis.level for axis in mixture.axes), tokens, row_struct())
    rows = rows.toDF(*level_cols, "tokens", "row").withColumn(
        "tokens", greatest("tokens", lit(0))
    )
    cells = rake(
        rows.groupBy(*level_cols).agg(F.sum("tokens").alias("tokens")), mixture
    )
    row_hash = xxhash64(lit(seed), lit("mixture"), "row.doc_id", "tokens")
    is_selected = shiftrightunsigned(row_hash, 11) / 2.0**53 < col("probability")
    return skew_safe_join(rows, cells.drop("tokens"), level_cols).withColumn(
        "selected", is_selected
    )


def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Fit a sampling `probability` for each cell, given the columns `level0`, ... and `tokens`."""
    level_cols = _level_names(mixture)
    with scratch_folder(cells.sparkSession, "raking") as folder:
        cells = materialize_as_parquet(
            cells.withColumn("rate", lit(float(mixture.budget))), folder
        )
        token_budget = (
            mixture.budget * cells.agg(zeroifnull(F.sum("tokens"))).first()[0]
        )
        add_level_sums = (
            _sums_by_window if can_broadcast(cells) else partial(_sums_by_join, folder)
        )
        for level, axis in zip(level_cols, mixture.axes, strict=True):
            cells = _with_target_tokens(
                cells, level, axis, token_budget, add_level_sums
            )

        probability = least("rate", lit(1.0))
        for _ in range(mixture.max_sweeps):
            cells = cells.withColumn("miss", lit(0.0))
            for level in level_cols:
                target = col(f"{level}_target")
                factor = coalesce(try_divide(target, "sum"), lit(1.0))
                max_error = greatest("miss", F.abs(target - col("sum")))
                updates = {"rate": col("rate") * factor, "miss": max_error}
                cells_with_sums = add_level_sums(
                    cells, level, probability * col("tokens")
                )
                cells = cells_with_sums.withColumns(updates).drop("sum")
            cells = materialize_as_parquet(cells, folder)
            if (
                cells.agg(zeroifnull(F.max("miss"))).first()[0]
                <= mixture.tolerance * token_budget
            ):
                break
        else:
            _log.warning(
                "The mixture's targets were not all met in %d sweeps",
                mixture.max_sweeps,
            )
        # Round to remove floating-point differences caused by summation order.
        rounded = F.round(probability, 12).alias("probability")
        return materialize_as_parquet(cells.select(*level_cols, "tokens", rounded))


def _with_target_tokens(
    cells: DataFrame,
    level: str,
    axis: MixtureAxis,
    token_budget: float,
    add_level_sums: _LevelSumsFn,
) -> DataFrame:
    """Add each level's target token count: its scaled weight, capped at its available tokens.

    The scale increases until the targets sum to `token_budget` or every weighted level is capped.
    """
    cells = add_level_sums(cells, level, col("tokens"))
    cells = cells.withColumn("weight", axis.weight(col(level), col("sum")))
    marginals = cells.select(level, "sum", "weight").distinct()
    scale = 0.0
    while True:
        is_capped = col("sum") <= scale * col("weight")
        capped_tokens, uncapped_weight, next_cap_scale = marginals.agg(
            zeroifnull(F.sum(when(is_capped, col("sum")))),
            F.sum(when(~is_capped, col("weight"))),
            F.min(when(~is_capped, try_divide("sum", "weight"))),
        ).first()
        if (
            not uncapped_weight
            or (token_budget - capped_tokens) / uncapped_weight <= scale
        ):
            break
        scale = (token_budget - capped_tokens) / uncapped_weight
        if scale <= next_cap_scale:
            break
    target = least("sum", scale * col("weight"))
    is_excluded = axis.weight(col(level), lit(1)) == 0
    rate = when(is_excluded, 0.0).otherwise(col("rate"))
    return cells.withColumns({f"{level}_target": target, "rate": rate}).drop(
        "sum", "weight"
    )


def _sums_by_window(cells: DataFrame, level: str, value: Column) -> DataFrame:
    """Add a per-level `sum` using a window. `cells` must fit in a single partition."""
    return cells.coalesce(1).withColumn(
        "sum", F.sum(value).over(Window.partitionBy(level))
    )


def _sums_by_join(
    folder: str, cells: DataFrame, level: str, value: Column
) -> DataFrame:
    """Add a per-level `sum` using an aggregation and a join. Scales to any number of cells."""
    cells = materialize_as_parquet(cells, folder)
    level_sums = materialize_as_parquet(
        cells.groupBy(level).agg(F.sum(value).alias("sum")), folder
    )
    return skew_safe_join(cells, level_sums, [level])


def _level_names(mixture: Mixture) -> list[str]:
    return [f"level{index}" for index in range(len(mixture.axes))]
