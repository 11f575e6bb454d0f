"""Detect licence notices using a positional index of the rarest words in each template."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from rollcall.llm.arrays import distinct, find, positions_to_rows
from rollcall.llm.batches import (
    to_list_array,
    as_text,
    map_batches,
    map_texts,
    text_chunks,
)
from rollcall.llm.license_templates import TEMPLATES, Template
from rollcall.llm.words import ALPHANUMERIC, Words

_ANCHORS_PER_PHRASE = 2
_PREFILTER_BITS = 16
_NOTICES_SCHEMA = (
    "n_words long, notices array<struct<"
    "first_word: long, end_word: long, template: int, label: string, coverage: double>>"
)


def scan_licenses(
    docs_df: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
    slack: int = 3,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words`` and the ``notices`` found in each row's ``text``.

    Words are runs of letters and digits, with A-Z lower-cased. The first pass computes the
    document frequency of each template word. The highest-IDF words in each key phrase become the
    template's anchors. The second pass intersects the anchors' postings using their relative
    positions in the template, with a tolerance of ``slack`` words. A notice is reported where all
    key phrases match exactly and at least ``min_coverage`` of the template's IDF weight is
    matched. Every match contains all anchors, so the index introduces no false negatives.

    Each notice holds the zero-based, half-open word span of its key phrases, the index of its
    template in ``templates``, its label and its coverage. Notices are sorted by position and may
    overlap. Null or empty text has no words and no notices. Duplicate rows are counted and scanned
    separately, and other columns are not read. Texts are read in full and never shuffled.
    """
    parsed_templates = [_parse_template(template) for template in templates]
    vocabulary = _Vocabulary.of(
        np.concatenate([hashes for hashes, _ in parsed_templates])
    )
    idf = _compute_idf(docs_df, vocabulary)
    entries = [
        _Entry.of(template.label, find(vocabulary.hashes, hashes), phrases, idf)
        for template, (hashes, phrases) in zip(templates, parsed_templates)
    ]

    def scan_texts(texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        words = Words.of(texts, ALPHANUMERIC)
        index = vocabulary.places(words)
        notices: list[list[tuple]] = [[] for _ in range(len(texts))]
        for template_idx, entry in enumerate(entries):
            for row, first_word, end_word, coverage in entry.matches(index, slack):
                if coverage >= min_coverage:
                    notices[row].append(
                        (first_word, end_word, template_idx, entry.label, coverage)
                    )
        return words.counts, [sorted(row_notices) for row_notices in notices]

    return map_texts(docs_df, scan_texts, _NOTICES_SCHEMA, keep)


def _parse_template(template: Template) -> tuple[np.ndarray, list[range]]:
    """Return the template's word hashes and the word range of each key phrase."""
    words = Words.of(pa.array(re.split("[{}]", template.text)), ALPHANUMERIC)
    bounds = words.offsets.tolist()
    phrases = [range(start, end) for start, end in zip(bounds[1::2], bounds[2::2])]
    if not phrases or not all(phrases):
        raise ValueError(
            f"the template for {template.label} needs key phrases with words in them"
        )
    return words.hashes, phrases


@dataclass(frozen=True)
class _PositionalIndex:
    """A positional inverted index of the template words in a chunk of texts.

    ``codes`` holds each word's vocabulary id, or -1 if it is out of vocabulary. ``positions``
    holds the postings, with those of vocabulary word ``w`` starting at ``bounds[w]``. ``offsets``
    holds the start position of each text.
    """

    codes: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def of(self, code: int) -> np.ndarray:
        return self.positions[self.bounds[code] : self.bounds[code + 1]]

    def near(
        self,
        codes: np.ndarray,
        expected_starts: np.ndarray,
        rows: np.ndarray,
        slack: int,
    ) -> np.ndarray:
        """Return the start of the ``codes`` sequence nearest to each expected start, or -1 if the
        row has no occurrence within ``slack`` words."""
        nearest_starts = np.full(len(expected_starts), -1)
        for shift in sorted(range(-slack, slack + 1), key=abs, reverse=True):
            starts = expected_starts + shift
            is_match = (starts >= self.offsets[rows]) & (
                starts + len(codes) <= self.offsets[rows + 1]
            )
            for offset, code in enumerate(codes):
                is_match &= self.codes.take(starts + offset, mode="clip") == code
            nearest_starts[is_match] = starts[is_match]
        return nearest_starts


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted template word hashes, with a bitmap prefilter that rejects most other words."""

    hashes: np.ndarray
    screen: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "_Vocabulary":
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> (64 - _PREFILTER_BITS)] = True
        return cls(distinct(hashes), prefilter)

    def places(self, words: Words) -> _PositionalIndex:
        codes = np.full(len(words.hashes), -1, np.int32)
        candidates = np.flatnonzero(self.screen[words.hashes >> (64 - _PREFILTER_BITS)])
        codes[candidates] = find(self.hashes, words.hashes[candidates])
        positions = candidates[np.argsort(codes[candidates], kind="stable")]
        bounds = np.searchsorted(codes[positions], np.arange(len(self.hashes) + 1))
        return _PositionalIndex(
            codes, positions[bounds[0] :], bounds - bounds[0], words.offsets
        )


def _compute_idf(docs_df: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Compute the smoothed IDF of each template word over all documents."""
    vocab_size = len(vocabulary.hashes)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        n_docs = 0
        for batch in batches:
            n_docs += len(batch)
            for chunk in text_chunks(batch["text"]):
                index = vocabulary.places(Words.of(batch["text"][chunk], ALPHANUMERIC))
                rows = positions_to_rows(index.offsets, index.positions)
                doc_word_pairs = distinct(
                    rows * vocab_size + index.codes[index.positions]
                )
                doc_freqs += np.bincount(
                    doc_word_pairs % vocab_size, minlength=vocab_size
                )
        yield pa.record_batch(
            {"counts": to_list_array(np.append(doc_freqs, n_docs), [vocab_size + 1])}
        )

    partial_counts_df = map_batches(
        docs_df.select(as_text("text")), count_doc_freqs, "counts array<long>"
    )
    totals = np.zeros(vocab_size + 1)
    for code, total in (
        partial_counts_df.select(posexplode("counts"))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        totals[code] = total
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


@dataclass(frozen=True)
class _Entry:
    """An indexed template. ``anchors`` are positions in ``codes``, sorted by descending IDF."""

    label: str
    codes: np.ndarray
    weights: np.ndarray
    phrases: list[range]
    anchors: list[int]

    @classmethod
    def of(
        cls, label: str, codes: np.ndarray, phrases: list[range], idf: np.ndarray
    ) -> "_Entry":
        def sort_by_idf(positions: Sequence[int]) -> list[int]:
            return sorted(positions, key=lambda pos: -idf[codes[pos]])

        anchors = [
            pos
            for phrase in phrases
            for pos in sort_by_idf(phrase)[:_ANCHORS_PER_PHRASE]
        ]
        return cls(label, codes, idf[codes], phrases, sort_by_idf(anchors))

    def matches(
        self, index: _PositionalIndex, slack: int
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(row, first_word, end_word, coverage)`` wherever all key phrases match."""
        rarest_anchor, *other_anchors = self.anchors
        postings = index.of(self.codes[rarest_anchor])
        template_starts, rows = postings - rarest_anchor, positions_to_rows(
            index.offsets, postings
        )
        for anchor in other_anchors:
            if not len(template_starts):
                return
            has_anchor = (
                index.near(self.codes[[anchor]], template_starts + anchor, rows, slack)
                >= 0
            )
            template_starts, rows = template_starts[has_anchor], rows[has_anchor]

        def find_starts(span: range) -> np.ndarray:
            return index.near(
                self.codes[span], template_starts + span.start, rows, slack
            )

        phrase_starts = np.array([find_starts(phrase) for phrase in self.phrases])
        full_matches = np.flatnonzero((phrase_starts >= 0).all(axis=0))
        if not len(full_matches):
            return
        is_missing = np.array(
            [find_starts(range(pos, pos + 1)) < 0 for pos in range(len(self.codes))]
        )
        coverage = 1 - self.weights @ is_missing / self.weights.sum()
        first_word = phrase_starts[0] - index.offsets[rows]
        end_word = phrase_starts[-1] + len(self.phrases[-1]) - index.offsets[rows]
        # Nearby anchor hits can resolve to the same match; deduplicate by highest coverage.
        full_matches = full_matches[np.argsort(-coverage[full_matches], kind="stable")]
        best_matches = full_matches[
            np.unique(phrase_starts[0][full_matches], return_index=True)[1]
        ]
        yield from zip(
            *(
                column[best_matches].tolist()
                for column in (rows, first_word, end_word, coverage)
            )
        )
