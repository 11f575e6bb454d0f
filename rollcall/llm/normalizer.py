"""SentencePiece text normalisation with byte-level alignment to the source text."""

from dataclasses import dataclass

import numpy as np

from rollcall.llm.arrays import concat_ranges

# SentencePiece encodes a space as U+2581 and treats the two as equivalent.
SPACE_MARK = "▁"

_MARK_BYTES = SPACE_MARK.encode()
_SPACE = ord(" ")


@dataclass(frozen=True)
class CharacterMap:
    """A model's compiled replacement rules: a double-array trie over UTF-8 bytes, whose leaves
    point into a pool of null-terminated replacements."""

    units: np.ndarray
    pool: np.ndarray
    terminators: np.ndarray

    @classmethod
    def parse(cls, compiled: bytes) -> "CharacterMap":
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        pool = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        return cls(units, pool, np.flatnonzero(pool == 0))

    def apply(
        self, data: np.ndarray, alignment: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the rules with leftmost-longest matching; return the new bytes and alignment."""
        starts, lengths, pool_offsets = self._longest_rules(data)
        is_selected = np.ones(len(starts), bool)
        prev_end = 0
        for index, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
            if start < prev_end:
                is_selected[index] = False
            else:
                prev_end = start + length
        starts = starts[is_selected]
        lengths = lengths[is_selected]
        pool_offsets = pool_offsets[is_selected]
        replacement_sizes = (
            self.terminators[np.searchsorted(self.terminators, pool_offsets)]
            - pool_offsets
        )
        repeat_counts = np.ones(len(data), np.int64)
        repeat_counts[concat_ranges(starts, lengths)] = 0
        repeat_counts[starts] = replacement_sizes
        output = np.repeat(data, repeat_counts)
        output_idx = concat_ranges(
            np.cumsum(repeat_counts)[starts] - replacement_sizes, replacement_sizes
        )
        output[output_idx] = self.pool[concat_ranges(pool_offsets, replacement_sizes)]
        return output, np.repeat(alignment, repeat_counts)

    def _longest_rules(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the trie from all positions at once and return the start, length and
        replacement pool offset of each longest match."""
        lengths, pool_offsets = np.zeros((2, len(data)), np.int64)
        starts, depth = np.flatnonzero(data), 0
        nodes = self._children(np.zeros_like(starts))
        while len(starts):
            labels = data[starts + depth]
            nodes = nodes ^ labels
            has_transition = (self.units[nodes] & 0x800000FF) == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            has_leaf = (self.units[nodes] >> 8) & 1 == 1
            nodes = self._children(nodes)
            lengths[starts[has_leaf]] = depth
            pool_offsets[starts[has_leaf]] = self.units[nodes[has_leaf]] & 0x7FFFFFFF
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        starts = np.flatnonzero(lengths)
        return starts, lengths[starts], pool_offsets[starts]

    def _children(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's base offset, which is XORed with a byte value to locate a child."""
        units = self.units[nodes]
        return nodes ^ ((units >> 10) << ((units & 0x200) >> 6))


@dataclass(frozen=True)
class Normalizer:
    """A model's normalisation settings. Character mapping is skipped if ``rules`` is None."""

    rules: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text, with plain spaces, and its alignment to ``text``.

        The alignment maps each normalised byte to the offset of its source character. One extra
        trailing entry holds the source end offset of the last byte.
        """
        data = np.frombuffer(text, np.uint8)
        text_length = len(text)
        is_char_start = (data & 0xC0) != 0x80
        alignment = np.maximum.accumulate(
            np.arange(text_length, dtype=np.int32) * is_char_start
        )
        if self.rules:
            data, alignment = self.rules.apply(data, alignment)
        if self.remove_extra_whitespaces:
            keep_mask = data != _SPACE
            keep_mask[1:] |= data[:-1] != _SPACE
            start_offset = self._leading_spaces_end(text, data, alignment)
            data = data[keep_mask]
            alignment = alignment[keep_mask]
        else:
            start_offset = 0
        normalized, alignment = _replace_space_marks(data, alignment)
        if self.add_dummy_prefix and text:
            normalized = b" " + normalized
            alignment = np.concatenate([[start_offset], alignment])
        if self.remove_extra_whitespaces:
            normalized = normalized.rstrip(b" ")
        return (
            normalized,
            np.concatenate([alignment, [text_length]])[: len(normalized) + 1],
        )

    @staticmethod
    def _leading_spaces_end(
        text: bytes, data: np.ndarray, alignment: np.ndarray
    ) -> int:
        """Return the offset of the first source character not normalised to exactly one space."""
        offset = 0
        for index, byte in enumerate(data):
            is_single_byte = index + 1 == len(data) or alignment[index + 1] != offset
            if byte != _SPACE or alignment[index] != offset or not is_single_byte:
                break
            offset += 1
            while offset < len(text) and text[offset] & 0xC0 == 0x80:
                offset += 1
        return offset


def _replace_space_marks(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Replace each literal three-byte space mark with one space and update the alignment."""
    text = data.tobytes()
    if _MARK_BYTES not in text:
        return text, alignment
    windows = np.lib.stride_tricks.sliding_window_view(data, 3)
    mark_starts = np.flatnonzero((windows == list(_MARK_BYTES)).all(axis=1))
    return text.replace(_MARK_BYTES, b" "), np.delete(
        alignment, np.append(mark_starts + 1, mark_starts + 2)
    )
