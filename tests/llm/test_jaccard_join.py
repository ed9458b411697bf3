"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm import jaccard_join, plans
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.jaccard_join import (
    drop_near_duplicates,
    mark_near_duplicates,
    find_similar_pairs,
)
from ebbwatch.llm.prefix_tree import OrderedSets, PrefixTree
from ebbwatch.llm.shingles import SimilarityConfig
from ebbwatch.runtime import create_local_df
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    assert_retained_docs,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)

SIMILARITY = SimilarityConfig(words=3, threshold=0.8)


def apply_word_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def corpus() -> list[tuple]:
    numbered_words = [f"w{n}" for n in range(200)]
    texts = [
        *(apply_word_edits(make_random_text(1, 100), n, n % 6) for n in range(40)),
        *(
            apply_word_edits(
                apply_word_edits(make_random_text(1, 100), 99, 4), 100 + n, n % 2
            )
            for n in range(12)
        ),
        *(" ".join(numbered_words[start : start + 47]) for start in range(0, 60, 5)),
        *(
            f"{make_random_text(2, 60)} {make_random_text(10 + n, 2 * n)}"
            for n in range(12)
        ),
        *[
            "One two",
            "one  TWO\n",
            "one",
            "Äpfel",
            "äpfel",
            "a b c a b c a b",
            "a b c a b",
        ],
    ]
    return [*enumerate(texts), *make_edge_case_rows(500), (501, "")]


def get_shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words
    )


def brute_force_similarity_join(rows: list[tuple]) -> tuple[list[tuple], set[tuple]]:
    """Compute the expected results of `mark_near_duplicates` and `find_similar_pairs`."""
    sets = [get_shingles(text) for _, text in rows]
    pairs = combinations(enumerate(sets), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y) > 0]
    components = [{n} for n in range(len(rows))]
    for a, b in edges:
        for member in (merged := components[a] | components[b]):
            components[member] = merged

    def get_min_doc_id(members) -> int | None:
        return min(
            (rows[n][0] for n in members if rows[n][0] is not None), default=None
        )

    class_ids = [
        get_min_doc_id(m for m in component if sets[m] == sets[n])
        for n, component in enumerate(components)
    ]
    marked_rows = [
        (rows[n][0], len(sets[n]), get_min_doc_id(c), len(c), class_ids[n])
        for n, c in enumerate(components)
    ]
    return marked_rows, {
        tuple(sorted((class_ids[a], class_ids[b])))
        for a, b in edges
        if sets[a] != sets[b]
    }


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 3)


def test_components_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, tiny_blocks, no_broadcast
):
    marked_df = mark_near_duplicates(make_documents_df(spark, corpus()), SIMILARITY)
    assert_rows_equal(marked_df, brute_force_similarity_join(corpus())[0])


def test_similar_pairs_match_brute_force(spark, tiny_blocks):
    assert_rows_equal(
        find_similar_pairs(make_documents_df(spark, corpus()), SIMILARITY),
        brute_force_similarity_join(corpus())[1],
    )


def test_retains_one_row_per_component(spark):
    rows = corpus()
    docs_df = make_documents_df(spark, corpus())
    expected = Counter(
        row
        for row, marked_row in zip(rows, brute_force_similarity_join(rows)[0])
        if marked_row[2] == row[0]
    )
    expected[505, "twice over"] = 1
    assert_retained_docs(
        drop_near_duplicates(docs_df, SIMILARITY), docs_df, expected.elements()
    )


def test_empty_table(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_plan_matches_reference_sql(spark, medium_tables):
    result_df = plans.near_duplicates(spark, medium_tables)
    assert_matches_sql(result_df, medium_tables, plans.NEAR_COPIES_SQL)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 3)), min_size=1
    ),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_matches_brute_force(samples, threshold):
    def sum_weights(elements) -> int:
        return sum(element % 3 + 1 for element in elements)

    sizes = np.array(
        [sum_weights(elements) + n_unshared for elements, n_unshared in samples]
    )
    ranks = np.array([rank for elements, _ in samples for rank in sorted(elements)])
    lengths = np.array([len(elements) for elements, _ in samples])
    set_ids = np.arange(len(samples))
    tree = PrefixTree(OrderedSets(sizes, lengths, ranks, ranks % 3 + 1), set_ids)
    actual_pairs = {
        (a, b)
        for a, neighbors in tree.similar(set_ids, threshold, set_ids)
        for b in neighbors
    }
    for a, b in combinations(set_ids, 2):
        overlap = sum_weights(samples[a][0] & samples[b][0])
        is_similar = overlap >= threshold * int(sizes[a] + sizes[b] - overlap)
        assert ((a, b) in actual_pairs) == ((b, a) in actual_pairs) == is_similar


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [*pairwise(range(12)), *((99, leaf) for leaf in range(50, 60))]
    component_by_node = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert sorted(Counter(component_by_node.values()).values()) == [11, 12]
    assert all(component_by_node[a] == component_by_node[b] for a, b in edges)
