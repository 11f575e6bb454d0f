"""Wu-Manber multi-pattern search for word sequences of equal length.

Wu and Manber, "A fast algorithm for multi-pattern searching" (1994), applied to words instead of
characters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from rollcall.llm.arrays import GOLDEN_RATIO_64, bounded_slices, concat_ranges
from rollcall.llm.words import Words

_BLOCK_WORDS = 3
# The text is split into lanes of this many words. All lane cursors advance in one vectorized step.
_LANE_WORDS = 96
_COMPARISON_BATCH_SIZE = 1 << 14


def _block_hashes(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of the ``width`` words beginning at each start position."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        combined = (combined + words.hashes[starts + offset]) * GOLDEN_RATIO_64
    return combined >> 32


def _bucket_keys(
    words: Words, starts: np.ndarray, length: int, block: int
) -> np.ndarray:
    """Pack the hashes of each sequence's last block and remaining prefix into a 64-bit key."""
    suffix_hashes = _block_hashes(words, starts + length - block, block)
    return suffix_hashes << 32 | _block_hashes(words, starts, length - block)


@dataclass(frozen=True)
class PatternSet:
    """Patterns of ``length`` words, each identified by its start position in ``source``.

    ``shifts`` maps the hash of the search window's last block to the distance the cursor can
    advance without skipping a match. ``keys`` holds the patterns' sorted bucket keys.
    """

    source: Words
    length: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, source: Words, starts: np.ndarray, length: int) -> "PatternSet":
        block = min(_BLOCK_WORDS, (length + 1) // 2)
        max_shift = length - block + 1
        shifts = np.full(
            8 * len(source.starts) + 1, max_shift, np.min_scalar_type(max_shift)
        )
        # Later blocks overwrite earlier ones, so each slot keeps its minimum shift.
        for offset in range(max_shift):
            slots = _block_hashes(source, starts + offset, block) % len(shifts)
            shifts[slots] = max_shift - 1 - offset
        keys = _bucket_keys(source, starts, length, block)
        order = np.argsort(keys)
        return cls(source, length, block, shifts, keys[order], starts[order])

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start in ``words`` and in ``source``. Matches never span texts."""
        candidate_starts = self._stops(words)
        text_ends = words.offsets[
            np.searchsorted(words.offsets, candidate_starts, side="right")
        ]
        candidate_starts = candidate_starts[candidate_starts + self.length <= text_ends]
        keys = _bucket_keys(words, candidate_starts, self.length, self.block)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, side="right") - bucket_starts
        candidate_starts = np.repeat(candidate_starts, bucket_sizes)
        pattern_starts = self.starts[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = np.zeros(len(candidate_starts), bool)
        for batch in bounded_slices(
            np.ones_like(candidate_starts), _COMPARISON_BATCH_SIZE
        ):
            is_match[batch] = self._equal(
                words, candidate_starts[batch], pattern_starts[batch]
            )
        return candidate_starts[is_match], pattern_starts[is_match]

    def _stops(self, words: Words) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        last_start = len(words.starts) - self.length
        cursors = np.arange(0, last_start + 1, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, last_start + 1)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            suffix_hashes = _block_hashes(
                words, cursors + self.length - self.block, self.block
            )
            shifts = self.shifts[suffix_hashes % len(self.shifts)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_starts)

    def _equal(
        self, words: Words, candidate_starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        """Verify candidates by exact word comparison to rule out hash collisions."""
        offsets = np.arange(self.length)
        candidate_words = words.strings((candidate_starts[:, None] + offsets).ravel())
        pattern_words = self.source.strings((pattern_starts[:, None] + offsets).ravel())
        is_equal = pc.equal(candidate_words, pattern_words).to_numpy(
            zero_copy_only=False
        )
        return is_equal.reshape(-1, self.length).all(axis=1)
