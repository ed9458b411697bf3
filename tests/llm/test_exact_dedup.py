"""Tests for exact deduplication."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ebbwatch.llm import plans
from ebbwatch.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from ebbwatch.runtime import create_local_df
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    assert_retained_docs,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)

ROWS = [
    *((n, "the hot text" + " " * (n % 3)) for n in range(60)),
    *((100 + n, make_random_text(n % 25, 6)) for n in range(40)),
    (2, "the hot text  "),
    (None, "the hot text \x0b"),
    (200, "the\u00a0hot text"),
    (201, "The hot text"),
    *make_edge_case_rows(300),
]


def get_duplicate_groups() -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        normalized_text = re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")
        groups[hashlib.sha256(normalized_text.encode()).hexdigest()].append(row)
    return groups


@pytest.mark.parametrize("counters", [1, 4, None])
def test_result_is_independent_of_heavy_hitter_selection(spark, counters):
    expected = [
        (doc_id, rows[0][0], len(rows), rank == 0, digest)
        for digest, rows in get_duplicate_groups().items()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert_rows_equal(
        mark_exact_duplicates(make_documents_df(spark, ROWS), counters), expected
    )


def test_retains_one_row_per_duplicate_group(spark):
    docs_df = make_documents_df(spark, ROWS)
    assert_retained_docs(
        drop_exact_duplicates(docs_df, 4),
        docs_df,
        [rows[0] for rows in get_duplicate_groups().values()],
    )


def test_heavy_hitters_include_only_verified_digests(spark):
    rows = [("hot" if n % 3 == 0 else f"cold {n % 50}", n + 5) for n in range(300)]
    digests_df = create_local_df(spark, rows, "text_sha256 string, rank long")
    assert_rows_equal(find_heavy_hitters(digests_df, counters=5), [("hot", 100, 5)])


def test_misra_gries_respects_size_and_error_bounds():
    values = random.Random(1).choices(
        range(200), [1 / (n + 1) for n in range(200)], k=5000
    )
    batches = pa.table({"value": values, "n": [1] * 5000}).to_batches(max_chunksize=70)
    summary = pa.Table.from_batches(list(misra_gries(batches, 19))).to_pydict()
    estimates = dict(zip(summary["value"], summary["n"], strict=True))
    assert len(estimates) <= 19
    assert all(
        0 <= n - estimates.get(value, 0) <= 250 for value, n in Counter(values).items()
    )


def test_empty_table(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_plan_matches_reference_sql(spark, medium_tables):
    result_df = plans.exact_duplicates(spark, medium_tables)
    assert_matches_sql(result_df, medium_tables, plans.EXACT_COPIES_SQL)
