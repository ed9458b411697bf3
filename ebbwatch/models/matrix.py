"""Conversion of features to numeric model inputs, and the statistics used to scale them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit, map_from_arrays
from pyspark.sql.types import NumericType

from ebbwatch.errors import NotEnoughDataError
from ebbwatch.functions.sql import identifier, without_codegen
from ebbwatch.operators.features import RECENCY_CAP
from ebbwatch.runtime import create_local_df, materialize
from ebbwatch.schema import CUSTOMER_COL, LABEL_COL, SNAPSHOT_COL

# Monetary features measure customer value, not churn risk.
EXCLUDED_FEATURES = ("total_revenue", "avg_order_value")

# Count features are long-tailed, so they are transformed to ln(1 + count).
_COUNT_PREFIXES = ("n_events_last_", "active_days_last_", "cnt_", "n_orders")
_NON_INPUT_COLUMNS = (SNAPSHOT_COL, CUSTOMER_COL, LABEL_COL)


def get_input_columns(matrix: DataFrame) -> list[str]:
    """Return the input column names of a model matrix."""
    return [name for name in matrix.columns if name not in _NON_INPUT_COLUMNS]


def build_model_matrix(features: DataFrame, raw: bool = False) -> DataFrame:
    """Cast features to double inputs, capping recency and log-transforming counts unless `raw`.

    The snapshot, customer and label columns pass through if present. Other non-numeric columns
    are dropped.
    """

    def build_select_expr(name: str) -> str:
        column = identifier(name)
        if name in _NON_INPUT_COLUMNS:
            return column
        if not raw and name == "recency_days":
            return (
                f"double(least({without_codegen(column)}, {RECENCY_CAP})) AS {column}"
            )
        if not raw and name.startswith(_COUNT_PREFIXES):
            return f"log1p({column}) AS {column}"
        return f"double({column}) AS {column}"

    candidate_cols = [
        field.name
        for field in features.schema
        if field.name in _NON_INPUT_COLUMNS or isinstance(field.dataType, NumericType)
    ]
    return features.selectExpr(
        *(build_select_expr(n) for n in candidate_cols if n not in EXCLUDED_FEATURES)
    )


def _summarize_inputs(matrix: DataFrame) -> Column:
    """Build an aggregate that maps each input name to its mean (`center`) and a `varies` flag."""
    input_cols = get_input_columns(matrix)
    template = "struct(avg({0}) center, min({0}) < max({0}) varies)"
    summaries = ", ".join(template.format(identifier(name)) for name in input_cols)
    return map_from_arrays(
        lit(input_cols).cast("array<string>"), expr(f"array({summaries})")
    )


def build_column_report(columns: Sequence[str], matrix: DataFrame) -> DataFrame:
    """Report, in order, each column's feature position and mean, or why it is not a model input."""
    summaries = matrix.agg(_summarize_inputs(matrix)).first()[0]
    roles = {
        CUSTOMER_COL: "key",
        LABEL_COL: "label",
        **dict.fromkeys(EXCLUDED_FEATURES, "excluded"),
    }
    varying_cols = [
        name for name in get_input_columns(matrix) if summaries[name].varies
    ]
    rows = [
        (
            (name, "kept", varying_cols.index(name) + 1, summaries[name].center)
            if name in varying_cols
            else (
                name,
                roles.get(name, "constant" if name in summaries else "non_numeric"),
                None,
                None,
            )
        )
        for name in columns
    ]
    schema = "column_name string, outcome string, feature_pos int, mean_value double"
    return create_local_df(matrix.sparkSession, rows, schema)


def align_inputs(matrix: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Align the matrix's inputs to exactly `input_cols`, in order, filling missing ones with 0."""
    existing_cols = matrix.columns
    return matrix.selectExpr(
        *(name for name in existing_cols if name in _NON_INPUT_COLUMNS),
        *(
            identifier(name) if name in existing_cols else f"0D AS {identifier(name)}"
            for name in input_cols
        ),
    )


def unpivot_inputs(matrix: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per matrix row and input, with `id_cols`, `feature` and `value`."""
    input_cols = get_input_columns(matrix)
    explode_expr = (
        f"posexplode(array({', '.join(map(identifier, input_cols))})) AS (place, value)"
    )
    feature = lit(input_cols)[col("place")].alias("feature")
    return matrix.selectExpr(*id_cols, explode_expr).select(*id_cols, feature, "value")


def compute_scaling_stats(
    matrix: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each input's `n_rows`, min, max, mean (`center`) and population stddev (`spread`).

    `kept` is true for non-constant inputs. Constant inputs have a `spread` of exactly 0.
    """
    varies = "min(value) < max(value)"
    return (
        unpivot_inputs(matrix, group_cols)
        .groupBy(*group_cols, "feature")
        .agg(
            count("*").alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("center"),
            expr(f"IF({varies}, stddev_pop(value), 0) AS spread"),
            expr(f"{varies} AS kept"),
        )
    )


def drop_constant_inputs(matrix: DataFrame) -> DataFrame:
    """Drop input columns with zero variance."""
    varying_cols = {
        row.feature for row in compute_scaling_stats(matrix).filter("kept").collect()
    }
    return align_inputs(
        matrix, [name for name in get_input_columns(matrix) if name in varying_cols]
    )


def standardize(
    matrix: DataFrame, scaling_stats: DataFrame, with_mean: bool = True
) -> DataFrame:
    """Standardize each customer's non-constant inputs and return them in long format.

    `scaling_stats` is the output of `compute_scaling_stats` on the training rows.
    """
    value_expr = "(value - center)" if with_mean else "value"
    # `scaling_stats` has one row per input, so it is small enough to broadcast.
    return (
        unpivot_inputs(matrix, [CUSTOMER_COL])
        .join(broadcast(scaling_stats.filter("kept")), "feature")
        .selectExpr(CUSTOMER_COL, "feature", f"{value_expr} / spread AS scaled_value")
    )


def class_counts(labelled_df: DataFrame) -> tuple[int, int]:
    """Return the (active, churned) row counts."""
    return tuple(
        labelled_df.selectExpr(
            f"count_if({LABEL_COL} = 0)", f"count_if({LABEL_COL} = 1)"
        ).first()
    )


def require_both_classes(n_active: int, n_churned: int) -> None:
    """Raise `NotEnoughDataError` if either class is empty, since no classifier can be fitted."""
    if not (n_active and n_churned):
        raise NotEnoughDataError(
            f"Training needs both classes, but has {n_churned} churned and {n_active} active rows"
        )


def class_weights(n_active: int, n_churned: int) -> tuple[float, float]:
    """Return balanced weights for labels 0 and 1, giving each class half of the total weight."""
    half = (n_active + n_churned) / 2
    return half / max(n_active, 1), half / max(n_churned, 1)


def row_weight(n_active: int, n_churned: int) -> Column:
    """Return the class weight for each row's label."""
    return lit(list(class_weights(n_active, n_churned)))[col(LABEL_COL)]


def with_balanced_weights(labelled_df: DataFrame) -> DataFrame:
    """Add a `row_weight` column that gives the churned and active classes equal total weight."""
    labelled_df = materialize(labelled_df)
    return labelled_df.withColumn("row_weight", row_weight(*class_counts(labelled_df)))
