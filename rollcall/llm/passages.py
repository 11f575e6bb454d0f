"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Deduplicate identical texts. Compute the LSH band signatures of each text's passages using
   compact windows, and map each signature to the earliest text that contains it.
2. Join the spans of later texts that share a signature to that earliest text and verify them.
   A passage in a million documents thus yields a million candidates rather than all pairs.
3. This can miss the source of an exact duplicate only if each of its signatures occurs in at
   least three texts. Texts with such a passage are also matched by exact fingerprint.
4. The source of a near duplicate can be missed if any signature is that frequent. Words not yet
   removed are matched against all other texts sharing their signatures, in ``hidden_sources``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    lit,
    sort_array,
    stack,
    struct,
)

from rollcall.llm.arrays import (
    bounded_slices,
    merge_intervals,
    counts_to_offsets,
    positions_to_rows,
    owners,
    concat_ranges,
    row_sums,
)
from rollcall.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    map_batches,
    text_bytes,
    text_chunks,
)
from rollcall.llm.compact_windows import Runs
from rollcall.llm.hidden_sources import match_additional_sources
from rollcall.llm.passage_matcher import PassageMatcher
from rollcall.llm.shards import (
    SHARD_BYTES,
    KeyExtractor,
    ShardedTexts,
    SharedKeys,
    repartition_round_robin,
    map_with_shared_keys,
)
from rollcall.llm.staging import store
from rollcall.llm.words import NON_SPACE, Words
from rollcall.operators.joins import salted_lookup

_PASSAGE_COLUMNS = ("first_word", "end_word", "source_id")
_MATCHES_SCHEMA = "doc_id long, first_word long, end_word long, source_id long"
_RESULT_SCHEMA = (
    "doc_id long, repeated boolean, "
    "passages array<struct<first_word: long, end_word: long, source_id: long>>, "
    "n_words long, n_cut_words long, text string"
)


def remove_duplicate_passages(
    docs_df: DataFrame,
    matcher: PassageMatcher = PassageMatcher(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``passages``, ``n_words``, ``n_cut_words`` and deduplicated ``text`` per ``doc_id``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A passage is a zero-based, half-open
    word span with the ``source_id`` of a lower-id document that also contains it. Passages are
    sorted and may overlap. The first occurrence is always retained, as are repeats within a single
    document. Each passage is removed with its trailing whitespace; all other text is unchanged.
    The ``repeated`` column is true if a document contains such a passage or is the source of one.

    Null text has no words and remains null. Rows with a null ``doc_id`` are dropped, and rows
    sharing a ``doc_id`` are deduplicated by keeping the maximum ``text`` value.
    """
    corpus = ShardedTexts.of(docs_df, shard_bytes)
    candidates_df = store(_generate_candidates(corpus, matcher), "passage-candidates")
    near_matches_df = store(_verify(candidates_df, matcher), "passages")
    exact_matches_df = store(
        _find_exact_matches(candidates_df.where("crowded"), corpus.shards, matcher),
        "passages",
    )
    direct_matches_df = near_matches_df.union(exact_matches_df)
    additional_matches_df = match_additional_sources(
        candidates_df, direct_matches_df, matcher, corpus.shards, shard_bytes
    )
    canonical_df = candidates_df.where(col("n_words") >= matcher.min_words)
    canonical_df = canonical_df.selectExpr(
        "digest", "0L first_word", "n_words end_word", "doc_id source_id"
    )
    duplicate_docs_df = corpus.spread_to_members(canonical_df).where(
        "doc_id != source_id"
    )

    doc_and_source_rows = stack(
        lit(2), "doc_id", struct(*_PASSAGE_COLUMNS), "source_id"
    )
    passages_df = direct_matches_df.unionByName(additional_matches_df).unionByName(
        duplicate_docs_df
    )
    stacked_df = passages_df.select(doc_and_source_rows.alias("doc_id", "passage"))
    passages_by_doc_df = stacked_df.groupBy("doc_id").agg(
        collect_set("passage").alias("found")
    )
    annotated_df = corpus.docs.join(passages_by_doc_df, "doc_id", "left").select(
        "doc_id",
        isnotnull("found").alias("repeated"),
        sort_array(coalesce("found", array())).alias("passages"),
        "text",
    )
    return map_batches(annotated_df, _remove_passages_from_batches, _RESULT_SCHEMA)


def _make_key_extractor(
    matcher: PassageMatcher, compute_runs: Callable[..., Runs]
) -> KeyExtractor:
    def extract_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens, sizes = Words.of(texts, NON_SPACE).shingles(matcher.shingle_words)
        runs = compute_runs(tokens, sizes)
        return runs.signature, np.diff(
            np.searchsorted(runs.first, counts_to_offsets(sizes))
        )

    return extract_keys


class _SharedRuns:
    """The runs in a chunk whose signatures also occur in other texts.

    For each run, ``text`` is its row in the chunk, and ``first`` and ``end`` bound the words its
    windows cover. ``holders`` is the number of texts containing its ``signature``, ``source`` is
    the id of the earliest of them, and ``earlier`` is true if that id precedes the run's own text.
    """

    def __init__(
        self,
        chunk: pa.RecordBatch,
        shared_keys: SharedKeys,
        matcher: PassageMatcher,
        compute_runs: Callable[..., Runs],
    ):
        self.words = Words.of(chunk["text"], NON_SPACE)
        tokens, sizes = self.words.shingles(matcher.shingle_words)
        runs = compute_runs(tokens, sizes)
        offsets = counts_to_offsets(sizes)
        run_idx, key_idx = shared_keys.find(runs.signature)
        runs = runs.take(run_idx)
        self.text = positions_to_rows(offsets, runs.first)
        self.signature = runs.signature
        self.first = runs.first - offsets[self.text]
        self.end = runs.last - offsets[self.text] + matcher.min_words
        self.holders = shared_keys.holders[key_idx]
        self.source = shared_keys.first_ids[key_idx]
        self.earlier = self.source < chunk["doc_id"].to_numpy()[self.text]

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Merge overlapping runs per text and earlier source, and return the row, first word, end
        word and source id of each span."""
        source_ids, source_idx = np.unique(
            self.source[self.earlier], return_inverse=True
        )
        group_keys = self.text[self.earlier] << 32 | source_idx
        group_keys, first, end = merge_intervals(
            group_keys, self.first[self.earlier], self.end[self.earlier]
        )
        return group_keys >> 32, first, end, source_ids[group_keys & 0xFFFFFFFF]

    def shared_parts(self, row_mask: np.ndarray) -> dict[str, pa.Array]:
        """Return each selected text's run ``signatures`` and covered spans (``stretches``)."""
        run_mask = row_mask[self.text]
        run_rows = self.text[run_mask]
        signatures = self.signature[run_mask].view(np.int64)
        span_rows, first, end = merge_intervals(
            run_rows, self.first[run_mask], self.end[run_mask]
        )
        fields = {"first": first, "text": self.words.excerpts(span_rows, first, end)}
        spans = pa.record_batch(fields).to_struct_array()
        return {
            "signatures": to_list_array(
                signatures, np.bincount(run_rows, minlength=len(row_mask))
            ),
            "stretches": to_list_array(
                spans, np.bincount(span_rows, minlength=len(row_mask))
            ),
        }


def _generate_candidates(corpus: ShardedTexts, matcher: PassageMatcher) -> DataFrame:
    """Return each distinct text's candidate ``excerpts`` and the columns needed downstream."""

    def build_candidates(chunk: pa.RecordBatch, shared_keys: SharedKeys) -> dict:
        runs = _SharedRuns(chunk, shared_keys, matcher, matcher.runs)
        words, (rows, first, end, source_ids) = runs.words, runs.stretches()
        fields = {
            "source_id": source_ids,
            "first": first,
            "words": words.excerpts(rows, first, end),
        }
        excerpts = pa.record_batch(fields).to_struct_array()

        is_frequent = runs.holders > 2
        window_counts = (runs.end - runs.first - matcher.min_words + 1)[is_frequent]
        band_counts = np.bincount(
            concat_ranges(
                (words.offsets[runs.text] + runs.first)[is_frequent], window_counts
            )
        )
        needs_exact_match, has_frequent_signature, needs_text = np.zeros(
            (3, len(chunk)), bool
        )
        needs_exact_match[
            positions_to_rows(
                words.offsets, np.flatnonzero(band_counts == matcher.bands)
            )
        ] = True
        has_frequent_signature[runs.text[is_frequent]] = True
        needs_text[runs.text[is_frequent | ~runs.earlier]] = True
        return {
            **{name: chunk[name] for name in ("shard", "digest", "doc_id")},
            "n_words": words.counts,
            "crowded": needs_exact_match,
            "text": chunk["text"].take(
                pa.array(np.arange(len(chunk)), mask=~needs_text)
            ),
            "excerpts": to_list_array(
                excerpts, np.bincount(rows, minlength=len(chunk))
            ),
            **runs.shared_parts(has_frequent_signature),
        }

    output_schema = (
        "shard int, digest binary, doc_id long, n_words long, crowded boolean, text string, "
        "excerpts array<struct<source_id: long, first: long, words: binary>>, "
        "signatures array<long>, stretches array<struct<first: long, text: binary>>"
    )
    extract_keys = _make_key_extractor(matcher, matcher.runs)
    return map_with_shared_keys(
        corpus.texts,
        corpus.shards,
        extract_keys,
        build_candidates,
        output_schema,
        with_first_ids=True,
    )


def _verify(candidates_df: DataFrame, matcher: PassageMatcher) -> DataFrame:
    """Join candidate excerpts to their source texts and verify them.

    Excerpts are grouped by source and shard to bound the row size. Hot source keys are salted to
    mitigate join skew.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpt_counts = pc.list_value_length(batch["excerpts"]).to_numpy()
            excerpt_bytes = pc.binary_length(
                batch["excerpts"].flatten().field("words")
            ).to_numpy()
            row_bytes = row_sums(
                excerpt_bytes, counts_to_offsets(excerpt_counts)
            ) + pc.binary_length(batch["text"])
            for chunk in bounded_slices(row_bytes, CHUNK_BYTES):
                excerpts = batch["excerpts"][chunk].flatten()
                source_rows = owners(excerpt_counts[chunk])
                excerpt_idx, first, end = matcher.verify(
                    excerpts.field("words"), batch["text"][chunk], source_rows
                )
                word_offsets = excerpts.field("first").to_numpy()[excerpt_idx]
                source_ids = batch["source_id"][chunk].take(source_rows[excerpt_idx])
                columns = [
                    excerpts.field("doc_id").take(excerpt_idx),
                    first + word_offsets,
                    end + word_offsets,
                ]
                yield pa.record_batch(
                    [*columns, source_ids], ["doc_id", *_PASSAGE_COLUMNS]
                )

    excerpts_df = (
        candidates_df.select("shard", "doc_id", inline("excerpts"))
        .groupBy("source_id", "shard")
        .agg(collect_list(struct("doc_id", "first", "words")).alias("excerpts"))
    )
    sources_df = candidates_df.where("text IS NOT NULL").select(
        col("doc_id").alias("source_id"), "text"
    )
    return map_batches(
        salted_lookup(excerpts_df, sources_df, ["source_id"], "shard"),
        verify_batches,
        _MATCHES_SCHEMA,
    )


def _find_exact_matches(
    texts_df: DataFrame, n_shards: int, matcher: PassageMatcher
) -> DataFrame:
    """Return the passages that exactly match a passage of an earlier text in ``texts_df``."""

    def match_chunk(chunk: pa.RecordBatch, shared_keys: SharedKeys) -> dict:
        rows, *passage_values = _SharedRuns(
            chunk, shared_keys, matcher, matcher.fingerprints
        ).stretches()
        return {
            "doc_id": chunk["doc_id"].take(rows),
            **dict(zip(_PASSAGE_COLUMNS, passage_values)),
        }

    repartitioned_df = repartition_round_robin(
        texts_df.select("shard", "doc_id", "text"), "shard"
    )
    extract_keys = _make_key_extractor(matcher, matcher.fingerprints)
    return map_with_shared_keys(
        repartitioned_df,
        n_shards,
        extract_keys,
        match_chunk,
        _MATCHES_SCHEMA,
        8,
        with_first_ids=True,
    )


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            yield _remove_passages_from_chunk(batch[chunk])


def _remove_passages_from_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(docs["text"], NON_SPACE)
    encoded_texts = text_bytes(docs["text"])
    passages = docs["passages"].flatten()
    rows, first, end = merge_intervals(
        owners(pc.list_value_length(docs["passages"]).to_numpy()),
        passages.field("first_word").to_numpy(),
        passages.field("end_word").to_numpy(),
    )
    # Account for the space that ``Words`` prepends to every text.
    text_offsets = (
        counts_to_offsets([len(content) + 1 for content in encoded_texts]) + 1
    )
    word_starts = np.append(words.starts, len(words.data))
    byte_spans = (
        word_starts[words.offsets[rows] + np.array([first, end])] - text_offsets[rows]
    )
    row_bounds = np.searchsorted(rows, np.arange(len(docs) + 1))
    for row in np.flatnonzero(np.diff(row_bounds)):
        keep_bounds = [
            0,
            *byte_spans.T[row_bounds[row] : row_bounds[row + 1]].ravel(),
            len(encoded_texts[row]),
        ]
        encoded_texts[row] = b"".join(
            encoded_texts[row][start:stop]
            for start, stop in zip(keep_bounds[::2], keep_bounds[1::2])
        )
    null_mask = docs["text"].is_null().to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            **{name: docs[name] for name in ("doc_id", "repeated", "passages")},
            "n_words": words.counts,
            "n_cut_words": row_sums(end - first, row_bounds),
            "text": pa.array(encoded_texts, pa.string(), mask=null_mask),
        }
    )
