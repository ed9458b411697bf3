"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbwatch.runtime import create_local_df

WORDS = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in ("au", "ei", "io")
    for c in ("x", "z", "vy")
]

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row rank key node size text_hash place fit tokens level0 part draw a.b".split()
)


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random text in which earlier entries of `WORDS` are more frequent."""
    weights = [1 / (rank + 2) for rank in range(len(WORDS))]
    return " ".join(random.Random(seed).choices(WORDS, weights, k=n_words))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return add_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(f"own {name}").alias(name) for name in CLASHING_NAMES))


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, very long and non-ASCII texts, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        make_random_text(-1, 30_000),
        "Äpfel 🍎 größer\u00a0als",
        "twice over",
    ]
    rows = list(enumerate(texts, start=first_id))
    return [*rows, rows[-1], (None, "a text without an id")]


def assert_retained_docs(
    result_df: DataFrame, docs_df: DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert that a filter returned the expected (doc_id, text) rows with other columns unchanged."""
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        map(tuple, expected)
    )
    assert all(row[name] == f"own {name}" for row in rows for name in CLASHING_NAMES)
