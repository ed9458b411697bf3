"""Model persistence as two small, portable Parquet tables plus the training settings.

`model_folds` has one row per fold, with the model name, intercept and sigmoid calibration.
`model_terms` has one row per fold and feature, in feature list order.

Each save creates a new version in a `TableStore`. Models can also be loaded from a warehouse
directory that stores the two tables as plain `<name>.parquet`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbwatch.errors import MissingInputError
from ebbwatch.models.model import ChurnModel, Fold, Term
from ebbwatch.runtime import collect_at_most, create_local_df
from ebbwatch.settings import Settings
from ebbwatch.sources.files import require_path
from ebbwatch.sources.store import TableStore

DEFAULT_MODEL = "champion"

_FOLDS, _TERMS = "model_folds", "model_terms"
_SCHEMAS = {
    _FOLDS: (
        "fold_id bigint, model_name string, intercept double, sigmoid_a double, sigmoid_b double, "
        "raw_inputs boolean"
    ),
    _TERMS: (
        "fold_id bigint, feature_pos int, feature string, center double, spread double, "
        "weight double"
    ),
}
_MAX_FOLDS = 1_000
_MAX_TERMS = 100_000


def save_models(
    spark: SparkSession,
    model_dir: str,
    models: Mapping[str, ChurnModel],
    settings: Settings | None,
) -> None:
    """Atomically replace the models and training settings in `model_dir`.

    Readers see the previous version until the commit succeeds, even if the save is interrupted.
    """
    fold_rows, term_rows = [], []
    for name, model in models.items():
        for fold in model.folds:
            fold_id = len(fold_rows)
            fold_params = (fold.intercept, fold.sigmoid_a, fold.sigmoid_b)
            fold_rows.append((fold_id, name, *fold_params, model.raw_inputs))
            term_rows.extend(
                (fold_id, pos, *term) for pos, term in enumerate(fold.terms, start=1)
            )
    store = TableStore(spark, model_dir)
    for table, rows in ((_TERMS, term_rows), (_FOLDS, fold_rows)):
        store.write(table, create_local_df(spark, rows, _SCHEMAS[table]).coalesce(1))
    store.commit(settings=settings and asdict(settings))


def load_model(
    spark: SparkSession, model_dir: str, name: str = DEFAULT_MODEL
) -> ChurnModel:
    """Load a model by name, raising `MissingInputError` if it does not exist."""
    models = load_models(spark, model_dir, name)
    if not models:
        raise MissingInputError(f"No model named {name!r} in {model_dir}")
    return models[name]


def load_models(
    spark: SparkSession, model_dir: str, *names: str
) -> dict[str, ChurnModel]:
    """Load the models matching `names`, or all models if no names are given."""
    store = TableStore(spark, model_dir)
    name_filter = col("model_name").isin(*names) if names else lit(True)
    fold_rows = collect_at_most(
        _table(store, _FOLDS, "saved model").filter(name_filter), _MAX_FOLDS, "folds"
    )
    fold_ids = [fold.fold_id for fold in fold_rows]
    terms_df = _table(store, _TERMS, "feature list").filter(
        col("fold_id").isin(fold_ids)
    )
    terms_by_fold = defaultdict(dict)
    for row in sorted(collect_at_most(terms_df, _MAX_TERMS, "model terms")):
        terms_by_fold[row.fold_id][row.feature] = Term(
            row.feature, row.center, row.spread, row.weight
        )
    models: dict[str, ChurnModel] = {}
    for row in sorted(fold_rows):
        fold = Fold(
            row.intercept,
            tuple(terms_by_fold[row.fold_id].values()),
            row.sigmoid_a,
            row.sigmoid_b,
        )
        existing_folds = models.get(row.model_name, ChurnModel(())).folds
        models[row.model_name] = ChurnModel(
            (*existing_folds, fold), bool(row.raw_inputs)
        )
    return models


def load_settings(spark: SparkSession, model_dir: str) -> Settings | None:
    """Load the training settings that scoring must reuse, or return None if none were saved."""
    saved_settings = TableStore(spark, model_dir).progress.get("settings")
    return saved_settings and Settings(**saved_settings)


def _table(store: TableStore, name: str, description: str) -> DataFrame:
    if store.has(name):
        return store.read(name)
    path = require_path(store.spark, f"{store.folder}/{name}.parquet", description)
    return store.spark.read.schema(_SCHEMAS[name]).parquet(path)
