"""Tokenize chunks of text into words and shingles, represented as offsets and 64-bit hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from rollcall.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from rollcall.llm.batches import text_bytes

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Words are delimited by ASCII whitespace.
NON_SPACE = _build_translation_table(b" \t\n\v\f\r")
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts backed by a single byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` begins at word ``offsets[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts using ``NON_SPACE`` or ``ALPHANUMERIC``. A null text has no words."""
        encoded = text_bytes(texts)
        # Trailing padding lets ``hashes`` safely read eight bytes from any word.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = counts_to_offsets([len(text) + 1 for text in encoded])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        block_indices = concat_ranges(np.ones_like(long_words), extra_block_counts)
        word_indices = np.repeat(long_words, extra_block_counts)
        block_lengths = np.minimum(lengths[word_indices] - 8 * block_indices, 8)
        block_hashes = mix64(
            blocks[self.starts[word_indices] + 8 * block_indices]
            & _LOW_BYTE_MASKS[block_lengths]
        )
        block_hashes = mix64(
            block_hashes + block_indices.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, counts_to_offsets(extra_block_counts)[:-1]
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def strings(self, positions: np.ndarray) -> pa.Array:
        """Return the words at ``positions`` as a binary array."""
        lengths = self.ends[positions] - self.starts[positions]
        content = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[positions], lengths)
        ]
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(lengths)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(positions), buffers)

    def excerpts(
        self, text_indices: np.ndarray, start_word: np.ndarray, end_word: np.ndarray
    ) -> pa.Array:
        """Return the bytes spanning words ``[start_word, end_word)`` of each given text."""
        text_offsets = self.offsets[text_indices]
        bounds = zip(
            self.starts[text_offsets + start_word],
            self.ends[text_offsets + end_word - 1],
        )
        return pa.array([self.data[start:end] for start, end in bounds], pa.binary())

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and the count per text.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        word_counts = self.counts
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        padded_offsets = counts_to_offsets(word_counts + width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = self.hashes
        return (
            rolling_hashes(padded, width)[
                concat_ranges(padded_offsets[:-1], shingle_counts)
            ],
            shingle_counts,
        )
