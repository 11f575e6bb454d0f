"""SentencePiece tokenization that tracks each token's byte offsets in the source text."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rollcall.llm.arrays import distinct, counts_to_offsets, owners, concat_ranges
from rollcall.llm.batches import (
    to_list_array,
    flatten_list_array,
    map_texts,
    text_bytes,
)
from rollcall.llm.normalizer import SPACE_MARK, CharacterMap, Normalizer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is tokenized once per chunk, so larger chunks than usual are more efficient.
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, split into a normalizer and a segmenter with normalization disabled.

    ``widths`` maps each token ID to its length in normalized bytes. ``by_word`` is true when no
    token crosses a word boundary, so words can be tokenized independently.
    """

    original: bytes
    segmenter: bytes
    normalizer: Normalizer
    widths: np.ndarray
    by_word: bool

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.segmenter)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.original)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return each text's token IDs and their start and end byte offsets in the source."""
        normalized, alignments = zip(*map(self.normalizer.normalize, text_bytes(texts)))
        text_offsets = counts_to_offsets([len(text) for text in normalized])
        ids = self._segment(b"".join(normalized), text_offsets)
        token_offsets = counts_to_offsets(self.widths[ids])
        counts = np.diff(np.searchsorted(token_offsets, text_offsets))
        # Each alignment is one entry longer than its text, so shift offsets by the text index.
        alignment = np.concatenate(alignments, dtype=np.int32)
        shift = owners(counts)
        starts = alignment[token_offsets[:-1] + shift]
        ends = alignment[token_offsets[1:] + shift]
        return (
            to_list_array(ids, counts),
            to_list_array(starts, counts),
            to_list_array(ends, counts),
        )

    def _segment(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Tokenize concatenated normalized texts into a flat array of token IDs."""
        offsets = text_offsets
        if self.by_word:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            offsets = np.append(
                offsets, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
            )
        offsets = distinct(offsets)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._segmenter.encode(words.dictionary.to_pylist(), num_threads=1)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, counts.sum())
        word_indices = words.indices.to_numpy()
        return ids[
            concat_ranges(counts_to_offsets(counts)[word_indices], counts[word_indices])
        ]

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token IDs to text. A null list decodes to an empty string."""
        ids, counts = flatten_list_array(id_lists)
        rows = np.split(ids, np.cumsum(counts))[:-1]
        return [self._decoder.decode(row.tolist()) if len(row) else "" for row in rows]


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The model is serialized with the tasks, so executors do not need access to the file.
    """
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return parse_model(model_path.read_bytes())


def parse_model(serialized: bytes) -> PieceModel:
    """Accepts models with byte fallback that mark spaces in front of words."""
    model = ModelProto.FromString(serialized)
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    if not trainer.byte_fallback:
        raise ValueError(
            "the model needs byte fallback, so that every piece has a known width"
        )
    if trainer.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise ValueError("the model must mark spaces in front of words")
    charsmap = spec.precompiled_charsmap
    if charsmap and any(
        piece.type == piece_types.USER_DEFINED for piece in model.pieces
    ):
        raise ValueError("user-defined pieces cannot be combined with a character map")
    rules = CharacterMap.parse(charsmap) if charsmap else None
    normalizer = Normalizer(rules, spec.add_dummy_prefix, spec.remove_extra_whitespaces)
    spec.precompiled_charsmap = b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = False

    vocab = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
    widths = np.array([len(piece.encode()) for piece in vocab])
    widths[[piece.type == piece_types.BYTE for piece in model.pieces]] = 1
    has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in vocab)
    by_word = trainer.model_type == TrainerSpec.BPE and not has_multiword_pieces
    return PieceModel(
        serialized, model.SerializeToString(), normalizer, widths, by_word
    )


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    keep_cols: Sequence[str] = ("doc_id",),
    decoded: bool = False,
) -> DataFrame:
    """Tokenize the ``text`` column, matching the sentencepiece library without BOS or EOS tokens.

    Returns one row per input row with ``keep_cols``, ``ids``, ``starts`` and ``ends``. The last two
    give each token's half-open UTF-8 byte span in the original text. When one character produces
    several tokens, the last covers it and the others have empty spans. Null or empty text has no
    tokens. If ``decoded`` is true, a ``decoded`` column holds the text decoded from the IDs.
    Texts are not truncated, duplicate rows are each encoded, and other columns are not read.
    """
    schema = "ids array<int>, starts array<int>, ends array<int>"
    if not decoded:
        return map_texts(
            docs, model.encode, schema, keep_cols, chunk_bytes=_CHUNK_BYTES
        )

    def round_trip(texts: pa.Array) -> tuple:
        ids, starts, ends = model.encode(texts)
        return ids, starts, ends, model.decode(ids)

    return map_texts(
        docs,
        round_trip,
        f"{schema}, decoded string",
        keep_cols,
        chunk_bytes=_CHUNK_BYTES,
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode token ID arrays to text, skipping null IDs. A null array gives an empty string."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield pa.array(model.decode(id_lists), pa.string())

    return decode(array_compact(ids))
