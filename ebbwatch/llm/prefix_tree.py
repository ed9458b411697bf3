"""Task-local part of the Jaccard similarity join: probing a prefix tree of ordered sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from ebbwatch.llm.tokens import lengths_to_offsets, concat_ranges, run_starts


class OrderedSets:
    """Sets of weighted elements, each sorted by global rank and stored in flat arrays.

    A set's size may exceed the sum of its stored weights, since elements unique to it are omitted.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        lengths: np.ndarray,
        ranks: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self.sizes = sizes
        self.ranks = ranks
        self.weights = weights
        self.offsets = lengths_to_offsets(lengths)
        self.n_ranks = int(ranks.max(initial=0)) + 1
        self._weight_before = lengths_to_offsets(weights)
        self._keys = np.repeat(np.arange(len(sizes)) * self.n_ranks, lengths) + ranks

    def remaining(self, set_ids: np.ndarray, cursors: np.ndarray) -> np.ndarray:
        """Return the total weight of each set from its cursor to its end."""
        return (
            self._weight_before[self.offsets[set_ids + 1]]
            - self._weight_before[cursors]
        )

    def cursors_after(self, set_ids: np.ndarray, rank: int) -> np.ndarray:
        """Return the position of each set's first element with a rank greater than `rank`."""
        return np.searchsorted(self._keys, set_ids * self.n_ranks + rank, side="right")


@dataclass
class _Node:
    """A trie node: the next elements shared by all sets `below`, and bounds on further overlap."""

    label: np.ndarray
    below: np.ndarray
    ending: np.ndarray
    min_size: int
    max_remaining: int
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie that indexes the selected sets, which must all be non-empty."""

    def __init__(self, sets: OrderedSets, indexed_ids: np.ndarray) -> None:
        self._sets = sets
        self._roots: list[_Node] = []
        stack = [(self._roots, indexed_ids, 0)]
        while stack:
            siblings, members, depth = stack.pop()
            next_ranks = sets.ranks[sets.offsets[members] + depth]
            order = np.argsort(next_ranks, kind="stable")
            for set_ids in np.split(members[order], run_starts(next_ranks[order]))[1:]:
                label = self._common_run(set_ids, depth)
                remaining = sets.remaining(
                    set_ids, sets.offsets[set_ids] + depth + len(label)
                )
                is_terminal = remaining == 0
                node = _Node(
                    label,
                    set_ids,
                    set_ids[is_terminal],
                    sets.sizes[set_ids].min(),
                    remaining.max(),
                )
                siblings.append(node)
                if not is_terminal.all():
                    stack.append(
                        (node.children, set_ids[~is_terminal], depth + len(label))
                    )

    def _common_run(self, set_ids: np.ndarray, depth: int) -> np.ndarray:
        """Find the sets' longest common prefix starting at `depth`, using exponential search."""
        ranks = self._sets.ranks
        starts = self._sets.offsets[set_ids] + depth
        max_length = (self._sets.offsets[set_ids + 1] - starts).min()
        length = max_length if len(set_ids) == 1 else 1
        while length < max_length:
            lookahead = ranks[
                starts[:, None] + np.arange(length, min(2 * length, max_length))
            ]
            mismatches = (lookahead != lookahead[0]).any(axis=0)
            if mismatches.any():
                length += mismatches.argmax()
                break
            length += len(mismatches)
        return ranks[starts[0] : starts[0] + length]

    def similar(
        self, probes: np.ndarray, threshold: Fraction, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets with the probes from other groups that meet the Jaccard `threshold`.

        All probes traverse the tree together, so the overlap along a path is computed once for the
        whole subtree. A probe is pruned from a subtree when the smaller of the two remaining
        weights cannot supply the required overlap. The caller may merge `groups` during iteration
        to prune further.
        """
        sets = self._sets
        in_label = np.zeros(sets.n_ranks, bool)

        def meets_threshold(overlaps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return threshold.denominator * overlaps >= threshold.numerator * (
                sizes - overlaps
            )

        initial_state = (probes, sets.offsets[probes], np.zeros(len(probes), np.int64))
        stack = [(root, *initial_state) for root in self._roots]
        while stack:
            node, active, cursors, overlaps = stack.pop()
            group = groups[node.below[0]]
            if (groups[node.below] == group).all():
                in_other_group = groups[active] != group
                active, cursors, overlaps = (
                    active[in_other_group],
                    cursors[in_other_group],
                    overlaps[in_other_group],
                )
            if not len(active):
                continue

            n_consumed = sets.cursors_after(active, node.label[-1]) - cursors
            positions = concat_ranges(cursors, n_consumed)
            in_label[node.label] = True
            matched_weights = sets.weights[positions] * in_label[sets.ranks[positions]]
            in_label[node.label] = False
            overlaps = overlaps + np.diff(
                lengths_to_offsets(matched_weights)[lengths_to_offsets(n_consumed)]
            )
            cursors = cursors + n_consumed

            upper_bound = overlaps + np.minimum(
                sets.remaining(active, cursors), node.max_remaining
            )
            can_match = meets_threshold(upper_bound, sets.sizes[active] + node.min_size)
            active, cursors, overlaps = (
                active[can_match],
                cursors[can_match],
                overlaps[can_match],
            )
            if not len(active):
                continue
            for set_id in node.ending:
                is_similar = meets_threshold(
                    overlaps, sets.sizes[active] + sets.sizes[set_id]
                )
                matches = active[is_similar & (groups[active] != groups[set_id])]
                if len(matches):
                    yield set_id, matches
            stack += [(child, active, cursors, overlaps) for child in node.children]
