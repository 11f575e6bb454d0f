"""Signature trees over token sets, with a dual-tree traversal for finding similar pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollcall.llm.arrays import (
    bounded_slices,
    find,
    counts_to_offsets,
    owners,
    concat_ranges,
    row_sums,
)
from rollcall.llm.batches import to_list_array, flatten_list_array

NODE_SCHEMA = "bitmap array<long>, least array<long>, greatest array<long>"

# Column indices of ``Nodes.least`` and ``Nodes.greatest``. A set's excess counts its bitmap
# collisions: tokens that map to a bit already set by another of its tokens.
SIZE, EXCESS, CLUSTER, LABEL = range(4)

_BITMAP_WORDS = 128
_FAN_OUT = 4
_PAIR_BATCH_SIZE = 256
_TOKEN_BATCH_SIZE = 1 << 20


class Nodes(NamedTuple):
    """One tree level. Each node stores the OR of its sets' token bitmaps and their min/max stats.

    Sets in different clusters are known not to match. Sets with the same label are already
    connected and need no further links.
    """

    bitmap: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of_sets(cls, token_sets: pa.Table) -> "Nodes":
        """Build one leaf per row from ``tokens``, ``size``, ``cluster`` and ``label``.

        ``tokens`` may omit tokens that are unique to the set, but ``size`` still includes them.
        """
        tokens, counts = flatten_list_array(token_sets["tokens"])
        word, bit = np.divmod(tokens % (64 * _BITMAP_WORDS), 64)
        bitmap = np.zeros((len(token_sets), _BITMAP_WORDS), np.uint64)
        np.bitwise_or.at(bitmap, (owners(counts), word), 1 << bit.astype(np.uint64))
        excess = counts - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
        stats = np.column_stack(
            [token_sets["size"], excess, token_sets["cluster"], token_sets["label"]]
        )
        return cls(bitmap, stats, stats)

    @classmethod
    def from_arrow(cls, nodes: pa.StructArray) -> "Nodes":
        fields = (
            flatten_list_array(nodes.field(name))[0].reshape(len(nodes), -1)
            for name in cls._fields
        )
        bitmap, least, greatest = fields
        return cls(bitmap.view(np.uint64), least, greatest)

    def to_arrow(self) -> pa.StructArray:
        """Convert the nodes to structs matching ``NODE_SCHEMA``."""
        list_arrays = [
            to_list_array(field.view(np.int64).ravel(), [len(field.T)] * len(field))
            for field in self
        ]
        return pa.StructArray.from_arrays(list_arrays, self._fields)

    def take(self, indices: np.ndarray) -> "Nodes":
        return Nodes(*(field[indices] for field in self))

    def parents(self, fan_out: int) -> "Nodes":
        """Merge every ``fan_out`` consecutive nodes into one parent node."""
        group_starts = np.arange(0, len(self.bitmap), fan_out)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return Nodes(
            *(
                reducer.reduceat(field, group_starts)
                for reducer, field in zip(reducers, self)
            )
        )


def may_link(left: Nodes, right: Nodes, min_jaccard_percent: int) -> np.ndarray:
    """Return a mask of the node pairs that may contain similar sets that are not yet connected.

    Common tokens map to common bits, so the overlap is bounded both by the common bits plus the
    smaller excess and by the smaller size. Given that overlap, the minimum sizes provide a lower
    bound on the union.
    """
    lower = np.maximum(left.least, right.least)
    upper = np.minimum(left.greatest, right.greatest)
    common_bits = np.bitwise_count(left.bitmap & right.bitmap).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(common_bits + upper[:, EXCESS], upper[:, SIZE])
    min_union = (
        sum(np.maximum(side.least[:, SIZE], max_overlap) for side in (left, right))
        - max_overlap
    )
    labels = np.array([bound[:, LABEL] for side in (left, right) for bound in side[1:]])
    already_connected = (labels == labels[0]).all(axis=0)
    return (
        (100 * max_overlap >= min_jaccard_percent * min_union)
        & (lower[:, CLUSTER] <= upper[:, CLUSTER])
        & ~already_connected
    )


class SignatureTree:
    """A tree built bottom-up from its leaves. Similar leaves should be close together."""

    def __init__(self, leaves: Nodes):
        self.levels = [leaves]
        while len(self.levels[-1].bitmap) > 1:
            self.levels.append(self.levels[-1].parents(_FAN_OUT))

    def level(self, height: int) -> Nodes:
        """Return the nodes at ``height``, or the root if that exceeds the tree's height."""
        return self.levels[min(height, len(self.levels) - 1)]

    def relabel(self, labels: np.ndarray) -> None:
        """Update the leaf labels in place. Any traversal in progress sees the new labels."""
        for height, nodes in enumerate(self.levels):
            group_starts = np.arange(0, len(labels), _FAN_OUT**height)
            nodes.least[:, LABEL] = np.minimum.reduceat(labels, group_starts)
            nodes.greatest[:, LABEL] = np.maximum.reduceat(labels, group_starts)


def find_candidate_leaf_pairs(
    left: SignatureTree, right: SignatureTree, min_jaccard_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse both trees together, depth first, and yield batches of candidate leaf pairs.

    A self-join yields each pair of distinct leaves once.
    """
    root = np.zeros(1, np.int64)
    stack = [(max(len(left.levels), len(right.levels)) - 1, root, root)]
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    while stack:
        height, left_indices, right_indices = stack.pop()
        is_candidate = may_link(
            left.level(height).take(left_indices),
            right.level(height).take(right_indices),
            min_jaccard_percent,
        )
        if height == 0:
            is_candidate &= (left_indices != right_indices) | (left is not right)
            if is_candidate.any():
                yield left_indices[is_candidate], right_indices[is_candidate]
            continue
        left_indices = (
            left_indices[is_candidate, None] * _FAN_OUT + left_offsets
        ).ravel()
        right_indices = (
            right_indices[is_candidate, None] * _FAN_OUT + right_offsets
        ).ravel()
        child_height = height - 1
        in_bounds = (left_indices < len(left.level(child_height).bitmap)) & (
            right_indices < len(right.level(child_height).bitmap)
        )
        children = np.flatnonzero(
            in_bounds & ((left_indices <= right_indices) | (left is not right))
        )
        for start in range(0, len(children), _PAIR_BATCH_SIZE):
            batch = children[start : start + _PAIR_BATCH_SIZE]
            stack.append((child_height, left_indices[batch], right_indices[batch]))


class ExactOverlapCounter:
    """Computes exact intersection sizes for pairs of rows in a table of token sets."""

    def __init__(self, token_sets: pa.Table):
        tokens, self._counts = flatten_list_array(token_sets["tokens"])
        self._starts = counts_to_offsets(self._counts)
        self._codes = np.unique(tokens, return_inverse=True)[1]
        self._held = np.sort(owners(self._counts) << 32 | self._codes)

    def between(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> np.ndarray:
        overlaps = np.zeros(len(left_indices), np.int64)
        for batch in bounded_slices(self._counts[left_indices], _TOKEN_BATCH_SIZE):
            counts = self._counts[left_indices[batch]]
            codes = self._codes[
                concat_ranges(self._starts[left_indices[batch]], counts)
            ]
            is_shared = (
                find(self._held, np.repeat(right_indices[batch], counts) << 32 | codes)
                >= 0
            )
            overlaps[batch] = row_sums(is_shared, counts_to_offsets(counts))
        return overlaps
