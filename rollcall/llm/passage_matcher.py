"""Duplicate passage criteria and exact verification of candidates against their sources."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rollcall.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    count_in_intervals,
    coverage,
    distinct,
    find,
    merge_intervals,
    counts_to_offsets,
    positions_to_rows,
    concat_ranges,
    rolling_hashes,
    run_starts,
)
from rollcall.llm.compact_windows import Runs, signature_runs
from rollcall.llm.words import NON_SPACE, Words

_WINDOWS_PER_BATCH = 1 << 12
_PAIRS_PER_BATCH = 1 << 18


class _ShingledTexts(NamedTuple):
    """Shingles for a batch of texts. Adding a token's ``salt`` to a key scopes it to one source."""

    tokens: np.ndarray
    sizes: np.ndarray
    salt: np.ndarray


def _expand_runs_to_windows(
    runs: Runs, texts: _ShingledTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every window in each run, with the run's signature salted by source."""
    lengths = runs.last - runs.first + 1
    return concat_ranges(runs.first, lengths), np.repeat(
        runs.signature + texts.salt[runs.first], lengths
    )


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)


def _count_distinct_per_window(
    gaps: np.ndarray, mask: np.ndarray | bool = True
) -> np.ndarray:
    """Count the distinct shingles selected by ``mask`` in the window starting at each position."""
    positions = np.flatnonzero(np.broadcast_to(mask, len(gaps)))
    return coverage(
        np.maximum(positions - gaps[positions] + 1, 0), positions + 1, len(gaps)
    )


@dataclass(frozen=True)
class PassageMatcher:
    """Detect near-duplicate passages using MinHash LSH.

    Two windows of ``min_words`` words are duplicates if the Jaccard similarity of their shingles
    is at least ``min_percent``. Windows are compared when all MinHash values in a band match. With
    the defaults, this covers all identical windows and 94% of pairs exactly at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 5
    hashes_per_band: int = 3

    def __post_init__(self) -> None:
        if self.min_words <= self.shingle_words:
            raise ValueError("a passage must be longer than a shingle")

    @property
    def _width(self) -> int:
        """The number of shingles in a window."""
        return self.min_words - self.shingle_words + 1

    def runs(self, tokens: np.ndarray, sizes: np.ndarray) -> Runs:
        """Return the LSH band signatures of all windows, grouped into runs."""
        return signature_runs(
            tokens, sizes, self._width, self.bands, self.hashes_per_band
        )

    def fingerprints(self, tokens: np.ndarray, sizes: np.ndarray) -> Runs:
        """Return one run per window, using a hash of its exact content as the signature."""
        starts = concat_ranges(
            counts_to_offsets(sizes)[:-1], np.maximum(sizes - self._width + 1, 0)
        )
        return Runs(starts, starts, starts, rolling_hashes(tokens, self._width)[starts])

    def leads(self, tokens: np.ndarray) -> np.ndarray:
        """Return the gap from each token to its previous occurrence, capped at the window width.

        This is the number of windows in which the token is the first occurrence of its value.
        """
        # Pack positions into the low bits so that a plain sort orders equal tokens by position.
        position_mask = np.uint64((1 << len(tokens).bit_length()) - 1)
        order = (
            np.sort(tokens & ~position_mask | np.arange(len(tokens), dtype="u8"))
            & position_mask
        ).view(np.int64)
        repeat_idx = np.flatnonzero(np.diff(tokens[order]) == 0)
        gaps = np.full(len(tokens), self._width)
        gaps[order[repeat_idx + 1]] = np.minimum(
            order[repeat_idx + 1] - order[repeat_idx], self._width
        )
        return gaps

    def repetitive(self, gaps: np.ndarray) -> np.ndarray:
        """Return whether the window starting at each position contains a repeated shingle."""
        return _count_distinct_per_window(gaps) < self._width

    def least_common(
        self, gaps: np.ndarray, is_source_repetitive: np.ndarray
    ) -> np.ndarray:
        """Return the minimum shingle overlap each window needs to match a source window."""
        distinct_counts = _count_distinct_per_window(gaps)
        return self._least_common(
            distinct_counts, np.where(is_source_repetitive, 1, self._width)
        )

    def reach(
        self,
        gaps: np.ndarray,
        in_source: np.ndarray,
        min_overlap: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an upper bound on the passages that ``verify`` can find.

        Assumes the source has only the shingles flagged by ``in_source`` and each window must
        share ``min_overlap`` of them. A ``min_overlap`` of 0 marks a window with no candidate.
        """
        can_match = (min_overlap > 0) & (
            _count_distinct_per_window(gaps, in_source) >= min_overlap
        )
        return self._passages(can_match, in_source, sizes)

    def verify(
        self, excerpts: pa.Array, source_texts: pa.Array, source_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the excerpt index, first word and end word of passages duplicating their source.

        Overlapping duplicate windows are merged into a passage. Its ends are trimmed to shingles
        present in the source, and at least ``min_words`` words must remain.
        """
        query = self._side(excerpts, source_rows)
        source = self._side(source_texts, np.arange(len(source_texts)))
        in_source = (
            find(np.sort(source.tokens + source.salt), query.tokens + query.salt) >= 0
        )
        return self._passages(
            self._repeating(query, source, in_source), in_source, query.sizes
        )

    def _least_common(
        self, query_counts: np.ndarray, source_counts: np.ndarray | int
    ) -> np.ndarray:
        """Return the minimum overlap for a window of ``query_counts`` distinct shingles to match
        one with at least ``source_counts``."""
        threshold = self.min_percent
        min_overlap = np.maximum(
            threshold * (query_counts + source_counts) / (100 + threshold),
            threshold * query_counts / 100,
        )
        return np.ceil(min_overlap).astype(np.int64).clip(min=1)

    def _passages(
        self, is_duplicate: np.ndarray, in_source: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(is_duplicate)
        offsets = counts_to_offsets(sizes)
        rows = positions_to_rows(offsets, starts)
        rows, first, end = merge_intervals(rows, starts, starts + self._width)
        shared_positions = np.flatnonzero(in_source)
        first = (
            shared_positions[np.searchsorted(shared_positions, first)] - offsets[rows]
        )
        end = (
            shared_positions[np.searchsorted(shared_positions, end) - 1]
            + self.shingle_words
            - offsets[rows]
        )
        meets_min_length = end - first >= self.min_words
        return rows[meets_min_length], first[meets_min_length], end[meets_min_length]

    def _side(self, texts: pa.Array, source_rows: np.ndarray) -> _ShingledTexts:
        tokens, sizes = Words.of(texts, NON_SPACE).shingles(self.shingle_words)
        return _ShingledTexts(
            tokens,
            sizes,
            np.repeat(source_rows.astype(np.uint64) * GOLDEN_RATIO_64, sizes),
        )

    def _repeating(
        self, query: _ShingledTexts, source: _ShingledTexts, in_source: np.ndarray
    ) -> np.ndarray:
        """Return whether each query token starts a window that duplicates a source window."""
        is_duplicate = np.zeros(len(query.tokens), bool)
        query_windows, source_windows = (
            self.fingerprints(*texts[:2]) for texts in (query, source)
        )
        source_fingerprints = np.sort(
            source_windows.signature + source.salt[source_windows.first]
        )
        is_exact_match = (
            find(
                source_fingerprints,
                query_windows.signature + query.salt[query_windows.first],
            )
            >= 0
        )
        is_duplicate[query_windows.first] = is_exact_match

        runs = self.runs(*query[:2]), self.runs(*source[:2])
        self._compare(
            query, source, *self._aligned_windows(query, source, *runs), is_duplicate
        )

        # Check each unmatched window against all distinct source windows that share a signature.
        gaps = self.leads(query.tokens)
        query_counts = _count_distinct_per_window(gaps)
        shared_counts = _count_distinct_per_window(gaps, in_source)
        query_starts, query_keys = _expand_runs_to_windows(runs[0], query)
        is_candidate = (
            ~is_duplicate & (shared_counts >= self._least_common(query_counts, 1))
        )[query_starts]
        if not is_candidate.any():
            return is_duplicate
        query_starts = query_starts[is_candidate]
        query_keys = query_keys[is_candidate]
        source_counts = _count_distinct_per_window(self.leads(source.tokens))
        repetitive_starts = np.flatnonzero(source_counts < self._width)
        repetitive_runs = runs[1].take(
            count_in_intervals(repetitive_starts, runs[1].first, runs[1].last + 1) > 0
        )
        is_candidate = shared_counts[query_starts] >= self._least_common(
            query_counts[query_starts], self._width
        )
        is_candidate |= (
            find(
                np.sort(repetitive_runs.signature + source.salt[repetitive_runs.first]),
                query_keys,
            )
            >= 0
        )
        query_starts = query_starts[is_candidate]
        query_keys = query_keys[is_candidate]
        source_starts, source_keys = self._wordings(
            source, runs[1], source_windows, query_keys
        )
        bucket_starts = np.searchsorted(source_keys, query_keys)
        bucket_sizes = (
            np.searchsorted(source_keys, query_keys, side="right") - bucket_starts
        )
        for batch in bounded_slices(bucket_sizes, _PAIRS_PER_BATCH):
            pair_counts = bucket_sizes[batch] * ~is_duplicate[query_starts[batch]]
            query_idx = np.repeat(query_starts[batch], pair_counts)
            source_idx = source_starts[concat_ranges(bucket_starts[batch], pair_counts)]
            can_match = shared_counts[query_idx] >= self._least_common(
                query_counts[query_idx], source_counts[source_idx]
            )
            self._compare(
                query, source, query_idx[can_match], source_idx[can_match], is_duplicate
            )
        return is_duplicate

    def _wordings(
        self, texts: _ShingledTexts, runs: Runs, windows: Runs, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and key of the windows matching ``keys``, deduplicated by key and
        fingerprint and sorted by key."""
        is_requested = (
            find(distinct(keys), runs.signature + texts.salt[runs.first]) >= 0
        )
        starts, keys = _expand_runs_to_windows(runs.take(is_requested), texts)
        fingerprints = windows.signature[np.searchsorted(windows.first, starts)]
        order = np.lexsort((fingerprints, keys))
        order = order[run_starts(keys[order], fingerprints[order])]
        return starts[order], keys[order]

    def _compare(
        self,
        query: _ShingledTexts,
        source: _ShingledTexts,
        query_starts: np.ndarray,
        source_starts: np.ndarray,
        is_duplicate: np.ndarray,
    ) -> None:
        """Set ``is_duplicate`` in place for query windows in pairs meeting the Jaccard threshold."""
        pairs = distinct(
            (query_starts << 32 | source_starts)[~is_duplicate[query_starts]]
        )
        for offset in range(0, len(pairs), _WINDOWS_PER_BATCH):
            query_starts, source_starts = np.divmod(
                pairs[offset : offset + _WINDOWS_PER_BATCH], 1 << 32
            )
            query_windows = sliding_window_view(query.tokens, self._width)[query_starts]
            source_windows = sliding_window_view(source.tokens, self._width)[
                source_starts
            ]
            union = _count_distinct_per_row(np.hstack([query_windows, source_windows]))
            intersection = (
                _count_distinct_per_row(query_windows)
                + _count_distinct_per_row(source_windows)
                - union
            )
            is_duplicate[
                query_starts[100 * intersection >= self.min_percent * union]
            ] = True

    def _aligned_windows(
        self,
        query: _ShingledTexts,
        source: _ShingledTexts,
        query_runs: Runs,
        source_runs: Runs,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely candidate pairs: windows from runs with the same signature,
        aligned on their MinHash positions."""
        source_keys = source_runs.signature + source.salt[source_runs.first]
        order = np.argsort(source_keys, kind="stable")
        match_idx = find(
            source_keys[order], query_runs.signature + query.salt[query_runs.first]
        )
        query_runs = query_runs.take(match_idx >= 0)
        source_runs = source_runs.take(order[match_idx[match_idx >= 0]])
        lengths = query_runs.last - query_runs.first + 1
        source_starts = concat_ranges(
            query_runs.first + source_runs.centre - query_runs.centre, lengths
        )
        offsets = counts_to_offsets(source.sizes)
        source_rows = np.repeat(positions_to_rows(offsets, source_runs.first), lengths)
        source_starts = np.clip(
            source_starts, offsets[source_rows], offsets[source_rows + 1] - self._width
        )
        return concat_ranges(query_runs.first, lengths), source_starts
