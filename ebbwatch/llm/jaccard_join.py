"""Exact n-gram Jaccard similarity self-join using prefix trees.

Spark orders the sets and assigns candidate matches to the same cell (`shingles.py`). Each task
builds a trie from one block of a cell's sets and probes it with another block (`prefix_tree.py`).

Most cells fit in one block. For large cells, such as a big cluster of near-duplicates, connected
components do not require an all-pairs comparison. The first pass joins every block with a single
block, which connects most of the cell. The second pass joins only the sets outside the cell's
largest component with all the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    size,
    when,
    xxhash64,
)

from ebbwatch.llm.components import connected_components, rename
from ebbwatch.llm.frames import DOCUMENT_KEY, join_documents
from ebbwatch.llm.prefix_tree import OrderedSets, PrefixTree
from ebbwatch.llm.shingles import (
    SimilarityConfig,
    find_candidate_classes,
    build_ordered_sets,
    group_identical_sets,
    sketch_documents,
)
from ebbwatch.operators.joins import skew_safe_join
from ebbwatch.runtime import materialize_as_parquet, get_shuffle_partitions
from ebbwatch.sources.files import scratch_folder

# Target block capacity, in number of sets and number of elements.
BLOCK_SETS = 512
BLOCK_ELEMENTS = 500_000

# The first pass joins every block with a single block, so smaller blocks make it cheaper.
_FIRST_PASS_SPLIT = 5


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `component_size` and `class_id` per input row.

    `component_id` is the smallest id in the connected component, and `class_id` is the smallest id
    with an identical shingle set. Null, empty or blank texts have no shingles and form singleton
    components. Duplicate rows are matched like any other duplicates. Null ids sort last. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    with _prepare_join(docs, similarity) as tables:
        labelled_docs = skew_safe_join(
            tables.sketches.drop("shingles"), tables.class_components(), ["digest"]
        )
        return materialize_as_parquet(
            labelled_docs.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "IF(size = 0, doc_id, component_id) AS component_id",
                "IF(size = 0, 1, component_size) AS component_size",
                "IF(size = 0, doc_id, class_id) AS class_id",
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct sets once, as `class_a` and `class_b`, smaller id first.

    `mark_near_duplicates` maps documents to classes. The number of pairs is quadratic in the size
    of a near-duplicate cluster, so prefer that function when only components are needed.
    """
    with _prepare_join(docs, similarity) as tables:
        pairs = tables.all_links()
        for side in "ab":
            class_ids = tables.classes.selectExpr(
                f"node AS {side}", f"first.doc_id AS id_{side}"
            )
            pairs = skew_safe_join(pairs, class_ids, [side])
        ordered_pairs = pairs.select(array_sort(array("id_a", "id_b")).alias("ids"))
        return materialize_as_parquet(
            ordered_pairs.selectExpr("ids[0] AS class_a", "ids[1] AS class_b")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    with _prepare_join(docs, similarity) as tables:
        representatives = (
            tables.labelled_classes()
            .groupBy("component")
            .agg(F.min("first").alias("first"))
        )
        empty_doc_keys = (
            tables.sketches.filter("size = 0").select(*DOCUMENT_KEY).distinct()
        )
        keys_to_keep = representatives.select("first.*").drop("lacks_id")
        keys_to_keep = materialize_as_parquet(
            keys_to_keep.unionByName(
                empty_doc_keys.withColumn("is_repeated", lit(False))
            )
        )
    return join_documents(docs, keys_to_keep).select("row.*")


@contextmanager
def _prepare_join(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator[_JoinTables]:
    with scratch_folder(docs.sparkSession, "jaccard") as folder:
        sketches = materialize_as_parquet(sketch_documents(docs, similarity), folder)
        classes = materialize_as_parquet(group_identical_sets(sketches), folder)
        candidates = materialize_as_parquet(
            find_candidate_classes(sketches, classes, similarity), folder
        )
        sets = materialize_as_parquet(
            build_ordered_sets(docs, candidates, similarity, folder), folder
        )
        members = sets.select(
            "*",
            col("node").alias("group"),
            (1 / BLOCK_SETS + size("elements") / BLOCK_ELEMENTS).alias("load"),
            explode("cells").alias("cell"),
        )
        yield _JoinTables(similarity.ratio, folder, sketches, classes, members)


@dataclass(frozen=True)
class _JoinTables:
    """Intermediate tables for one similarity join. `members` has one row per (set, cell) pair."""

    threshold: Fraction
    folder: str
    sketches: DataFrame
    classes: DataFrame
    members: DataFrame

    def class_components(self) -> DataFrame:
        """Return `class_id`, `component_id` and `component_size` for each `digest`."""
        classes = self.labelled_classes()
        component_stats = classes.groupBy("component").agg(
            F.min("first.doc_id").alias("component_id"),
            F.sum("n_docs").alias("component_size"),
        )
        joined = skew_safe_join(
            classes, materialize_as_parquet(component_stats, self.folder), ["component"]
        )
        columns = (
            "digest",
            "first.doc_id AS class_id",
            "component_id",
            "component_size",
        )
        return materialize_as_parquet(joined.selectExpr(*columns), self.folder)

    def labelled_classes(self) -> DataFrame:
        """Label each class with its connected `component`."""
        large_cells = self._large_cells(_FIRST_PASS_SPLIT)
        members = skew_safe_join(self.members, large_cells, ["cell"]).fillna(
            1, ["n_blocks"]
        )
        # Near-duplicates may connect only through their original, so put the set with the lowest
        # fraction of unique shingles in block 0.
        block = when(col("node") == col("centre"), 0).otherwise(
            _node_bucket(col("n_blocks"))
        )
        blocks = members.withColumns({"block": block, "n_open": lit(1)})
        components = connected_components(
            self._links(blocks, spanning=True), self.folder
        )
        classes = rename(
            self.classes.selectExpr("*", "node AS component"), "component", components
        )
        if large_cells.isEmpty():
            return classes

        members = rename(
            members.filter("n_blocks > 1").drop("n_blocks"), "group", components
        )
        edges = self._links(self._outsiders_first(members), spanning=True)
        if edges.isEmpty():
            return classes
        return rename(classes, "component", connected_components(edges, self.folder))

    def all_links(self) -> DataFrame:
        """Return every pair of similar classes as an edge between nodes `a` and `b`."""
        members = skew_safe_join(self.members, self._large_cells(), ["cell"]).fillna(
            1, ["n_blocks"]
        )
        n_blocks = col("n_blocks")
        blocks = members.withColumns(
            {"block": _node_bucket(n_blocks), "n_open": n_blocks}
        )
        return self._links(blocks, spanning=False)

    def _large_cells(self, split: int = 1) -> DataFrame:
        cells = self.members.groupBy("cell").agg(
            ceil(split * F.sum("load")).alias("n_blocks"),
            max_by("node", col("shared") / col("size")).alias("centre"),
        )
        return materialize_as_parquet(cells.filter("n_blocks > 1"), self.folder)

    def _outsiders_first(self, members: DataFrame) -> DataFrame:
        """Assign each cell's largest group to its last blocks, and the rest to the first `n_open`."""
        group_loads = members.groupBy("cell", "group").agg(F.sum("load").alias("load"))
        cells = (
            group_loads.groupBy("cell")
            .agg(
                max_by("group", "load").alias("largest"),
                ceil(F.max("load")).alias("n_closed"),
                ceil(F.sum("load") - F.max("load")).alias("n_open"),
            )
            .filter("n_open > 0")
        )
        n_open = col("n_open")
        n_closed = col("n_closed")
        in_largest_group = col("group") == col("largest")
        block = when(in_largest_group, n_open + _node_bucket(n_closed)).otherwise(
            _node_bucket(n_open)
        )
        joined = skew_safe_join(
            members, materialize_as_parquet(cells, self.folder), ["cell"], "inner"
        )
        return joined.withColumns({"block": block, "n_blocks": n_open + n_closed})

    def _links(self, blocks: DataFrame, spanning: bool) -> DataFrame:
        """Join each of a cell's first `n_open` blocks with itself and with every later block."""
        paired_blocks_expr = "sequence(0L, IF(block < n_open, n_blocks, n_open) - 1)"
        tile_keys = ("cell", "stored_block", "probe_block")
        tiles = blocks.withColumn(
            "partner", explode(expr(paired_blocks_expr))
        ).selectExpr(
            "cell",
            "least(block, partner) AS stored_block",
            "greatest(block, partner) AS probe_block",
            "block",
            "group",
            "size",
            "elements",
        )
        threshold = self.threshold
        # Tiles are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
        edges = (
            tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                lambda tile: _join_tile(tile, threshold, spanning), "a long, b long"
            )
        )
        return materialize_as_parquet(edges.distinct(), self.folder)


def _node_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("node"), n_buckets)


def _join_tile(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Return all edges between a tile's groups or, if `spanning`, enough to keep connectivity."""
    elements = tile["elements"].combine_chunks()
    frequency, shingle, weight = (
        field.to_numpy() for field in elements.flatten().flatten()
    )
    _, first_indices, inverse_indices = np.unique(
        shingle, return_index=True, return_inverse=True
    )
    ranks = np.argsort(np.argsort(frequency[first_indices], kind="stable"))[
        inverse_indices
    ]
    sets = OrderedSets(
        tile["size"].to_numpy(), elements.value_lengths().to_numpy(), ranks, weight
    )

    block = tile["block"].to_numpy()
    tree = PrefixTree(sets, np.flatnonzero(block == tile["stored_block"].to_numpy()))
    probes = np.flatnonzero(block == tile["probe_block"].to_numpy())
    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()
    edges = [np.empty((0, 2), np.int64)]
    for probe, matches in tree.similar(probes, threshold, groups):
        if spanning:
            groups_to_merge = np.append(groups[matches], groups[probe])
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
        else:
            edges.append(
                np.column_stack(
                    np.broadcast_arrays(initial_groups[probe], initial_groups[matches])
                )
            )
    edges.append(np.column_stack((groups, initial_groups))[groups != initial_groups])
    pairs = np.concatenate(edges)
    return pa.table({"a": pairs.min(axis=1), "b": pairs.max(axis=1)})
