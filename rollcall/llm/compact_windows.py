"""Compute MinHash signatures for all passages of a text without enumerating the passages.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale" (2023). For a given hash
function, a node of the Cartesian tree over a text's token hashes is the minimum of every passage
that contains it and lies within its subtree. Each such compact window therefore represents an
interval of passage start positions.
"""

from typing import NamedTuple

import numpy as np

from rollcall.llm.arrays import GOLDEN_RATIO_64, mix64, counts_to_offsets

# Fibonacci hashing distributes indices evenly, so ties split a subtree near its midpoint.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


class Runs(NamedTuple):
    """Runs of passages that start from ``first`` to ``last`` and share a MinHash ``signature``.
    ``centre`` locates one of its min-hash tokens. Positions are offsets into the whole chunk.
    """

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    signature: np.ndarray

    def take(self, indices: np.ndarray) -> "Runs":
        return Runs(*(column[indices] for column in self))


def token_hashes(tokens: np.ndarray, seed: int) -> np.ndarray:
    """Hash already well-mixed tokens to 32 bits with the hash function selected by ``seed``."""
    return tokens.astype(np.uint32) * (
        mix64(np.array([seed + 1], np.uint64)).astype(np.uint32) | 1
    )


def _find_candidate_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions (about 1 in 12) that could be the minimum of a ``width``-token passage.

    For any of its tokens, a passage fully covers either that token's half-width block or an
    adjacent one. Its minimum is therefore at most the largest of those three block minima.
    """
    block_size = max(width // 2, 1)
    minima = np.pad(
        np.minimum.reduceat(hashes, np.arange(0, len(hashes), block_size)), 1
    )
    upper_bounds = np.maximum(np.maximum(minima[:-2], minima[2:]), minima[1:-1])
    return np.flatnonzero(hashes <= np.repeat(upper_bounds, block_size)[: len(hashes)])


def compact_windows(
    tokens: np.ndarray, token_counts: np.ndarray, width: int, seed: int
) -> Runs:
    """Return the runs of ``width``-token passages for one hash function, in position order.

    The Cartesian trees of all texts are built together, breadth-first, pruning subtrees that are
    too narrow for a passage. Ties between equal hashes are broken by hashed index, which keeps
    the tree shallow for repetitive text.
    """
    hashes = token_hashes(tokens, seed)
    positions = _find_candidate_minima(hashes, width)
    ranks = np.append(hashes[positions], np.uint32(0)).astype(np.uint64) << 32
    ranks |= np.arange(len(ranks), dtype=np.uint32) * _HASH_MULTIPLIER

    # Each subtree spans ``tokens[left:right]`` and ``ranks[low:high]``.
    offsets = counts_to_offsets(token_counts)
    left, right = offsets[:-1], offsets[1:]
    low = np.searchsorted(positions, left)
    high = np.searchsorted(positions, right)
    left_bounds, right_bounds = np.zeros((2, len(positions)), np.int64)
    while len(active := np.flatnonzero(right - left >= width)):
        left = left[active]
        right = right[active]
        low = low[active]
        high = high[active]
        min_ranks = np.minimum.reduceat(ranks[: high[-1] + 1], _interleave(low, high))[
            ::2
        ]
        root = (min_ranks.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(np.int64)
        left_bounds[root], right_bounds[root], centre = left, right, positions[root]
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
        low = _interleave(low, root + 1)
        high = _interleave(root, high)

    nodes = np.flatnonzero(right_bounds > 0)
    centre = positions[nodes]
    first = np.maximum(left_bounds[nodes], centre - width + 1)
    return Runs(
        first, np.minimum(centre, right_bounds[nodes] - width), centre, tokens[centre]
    )


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(even), np.int64)
    interleaved[0::2], interleaved[1::2] = even, odd
    return interleaved


def intersect_runs(left: Runs, right: Runs) -> Runs:
    """Intersect two sets of runs over the same texts and combine their signatures."""
    starts = np.append(left.first, right.first)
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    # Sweep over the starts of both sides. On a tie, keep the second event, which reflects both.
    events = np.flatnonzero(np.diff(starts, append=-1) != 0)
    left_idx = np.cumsum(order < len(left.first))[events] - 1
    right_idx = events - left_idx - 1
    last = np.minimum(left.last[left_idx], right.last[right_idx])
    signature = left.signature[left_idx] * GOLDEN_RATIO_64 + right.signature[right_idx]
    return Runs(starts[events], last, left.centre[left_idx], signature)


def signature_runs(
    tokens: np.ndarray,
    token_counts: np.ndarray,
    width: int,
    bands: int,
    hashes_per_band: int,
) -> Runs:
    """Return the runs of all LSH bands, sorted by first start position.

    Two passages with Jaccard similarity ``s`` collide in a band with probability
    ``s ** hashes_per_band``.
    """
    band_runs = []
    for band in range(bands):
        first_seed, *seeds = range(band * hashes_per_band, (band + 1) * hashes_per_band)
        runs = compact_windows(tokens, token_counts, width, first_seed)
        for seed in seeds:
            runs = intersect_runs(
                runs, compact_windows(tokens, token_counts, width, seed)
            )
        band_runs.append(
            runs._replace(signature=mix64(runs.signature + np.uint64(band)))
        )
    runs = Runs(*map(np.concatenate, zip(*band_runs)))
    return runs.take(np.argsort(runs.first, kind="stable"))
