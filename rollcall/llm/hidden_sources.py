"""Find near-duplicate passages whose source is not the first document with any of their signatures.

1. Compute an upper bound on passage coverage by assuming that a single source contains every
   shingle seen in any earlier text. Words within that bound that are not yet cut are *open*;
   together with their context they form a *gap*. A frequent line in a new context produces no gap,
   so the documents containing it never become candidate pairs.
2. Route each gap to the shards that contain its signatures. Compare it with candidate sources in
   id order until no open words or candidates remain.
3. Search the shards with the earliest candidates first. Search the others only if they could still
   cut an open word or provide an earlier source. Each word is therefore assigned its earliest
   matching source, regardless of how the texts are sharded.

A gap with no match, such as two frequent lines that are adjacent for the first time, is screened
against every earlier document that shares a signature. That cost is O(gaps * candidates).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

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
    owners,
    concat_ranges,
)
from rollcall.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    flatten_list_array,
    release_memory,
    text_chunks,
)
from rollcall.llm.passage_matcher import PassageMatcher
from rollcall.llm.shards import (
    SharedKeys,
    repartition_round_robin,
    map_with_shared_keys,
)
from rollcall.llm.staging import store
from rollcall.llm.words import NON_SPACE, Words
from rollcall.operators.joins import salted_lookup
from rollcall.session import get_task_count

_GAP_KEY = ["doc_id", "first"]
_GAPS_SCHEMA = (
    "doc_id long, first long, words binary, open array<int>, needed array<int>, "
    "signatures array<long>"
)
# One row per passage and open gap ``word`` that it cuts.
_CUT_COLUMNS = [*_GAP_KEY, "word", "source_id", "first_word", "end_word"]

_EARLY_SHARDS = 3
_ITEMS_PER_BATCH = 1 << 18


def match_additional_sources(
    texts: DataFrame,
    passages: DataFrame,
    matcher: PassageMatcher,
    n_shards: int,
    tile_bytes: int,
) -> DataFrame:
    """Return additional passages that cut words not covered by ``passages``.

    ``texts`` must have ``shard``, ``doc_id``, ``text``, ``signatures`` (those shared with other
    texts) and ``stretches`` (the spans covered by the windows of those signatures).
    """
    texts = texts.where(size("signatures") > 0)
    gaps = store(_find_gaps(texts, passages, matcher, n_shards), "passage-gaps")
    if gaps.isEmpty():
        return passages.limit(0)
    shard_index = store(_shards_by_signature(texts, gaps), "signature-shards")

    gaps = gaps.withColumn("before", col("doc_id"))
    early_shards = shard_index.withColumn("shards", F.slice("shards", 1, _EARLY_SHARDS))
    early_routes = store(_route_gaps_to_shards(gaps, early_shards), "gap-routes")
    cuts = _search_tiles(gaps, early_routes, texts, matcher, tile_bytes)

    cut_stats = _get_first_cut_per_word(cuts).groupBy(*_GAP_KEY)
    cut_stats = cut_stats.agg(
        count("word").alias("cut"), F.max("source_id").alias("latest")
    )
    id_bound = when(col("cut") == size("open"), col("latest")).otherwise(col("doc_id"))
    gaps = (
        gaps.join(cut_stats, _GAP_KEY, "left")
        .withColumn("before", id_bound)
        .drop("cut", "latest")
    )
    remaining_routes = store(
        _route_gaps_to_shards(gaps, shard_index).join(
            early_routes, [*_GAP_KEY, "shard"], "left_anti"
        ),
        "gap-routes",
    )
    if not remaining_routes.isEmpty():
        cuts = cuts.union(
            _search_tiles(gaps, remaining_routes, texts, matcher, tile_bytes)
        )
    return _get_first_cut_per_word(cuts).select(*passages.columns).distinct()


def _get_first_cut_per_word(cuts: DataFrame) -> DataFrame:
    first_cut = F.min(struct("source_id", "first_word", "end_word")).alias("passage")
    return (
        cuts.groupBy(*_GAP_KEY, "word")
        .agg(first_cut)
        .select(*_GAP_KEY, "word", "passage.*")
    )


class _SpanChunk:
    """Shingles and signature runs for a chunk of text spans."""

    def __init__(self, texts: pa.Array, matcher: PassageMatcher):
        self.words = Words.of(texts, NON_SPACE)
        self.tokens, self.sizes = self.words.shingles(matcher.shingle_words)
        self.offsets, self.leads = counts_to_offsets(self.sizes), matcher.leads(
            self.tokens
        )
        self.runs = matcher.runs(self.tokens, self.sizes)
        self.run_owners = positions_to_rows(self.offsets, self.runs.first)


def _find_gaps(
    texts: DataFrame, passages: DataFrame, matcher: PassageMatcher, n_shards: int
) -> DataFrame:
    cut_spans = collect_set(struct("first_word", "end_word")).alias("cut")
    # A span has at most one word for every two bytes.
    overlap_expr = "filter(cut, p -> p.end_word > first AND p.first_word <= first + length(text) / 2) cut"
    stretches = (
        texts.join(passages.groupBy("doc_id").agg(cut_spans), "doc_id", "left")
        .select("shard", "doc_id", "cut", inline("stretches"))
        .selectExpr("shard", "doc_id", "first", "text", overlap_expr)
    )
    extract_keys = partial(_extract_match_keys, matcher)
    build_columns = partial(_build_gap_columns, matcher)
    partitioned = repartition_round_robin(stretches, "shard")
    return map_with_shared_keys(
        partitioned,
        n_shards,
        extract_keys,
        build_columns,
        _GAPS_SCHEMA,
        with_first_ids=True,
    )


def _extract_match_keys(
    matcher: PassageMatcher, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle and signature keys grouped by text, and the key count per text.

    A window with a repeated shingle can match on fewer common shingles, so its signature is also
    emitted in bitwise-inverted form.
    """
    chunk = _SpanChunk(texts, matcher)
    runs = chunk.runs
    repetitive = np.flatnonzero(matcher.repetitive(chunk.leads))
    has_repeats = count_in_intervals(repetitive, runs.first, runs.last + 1) > 0
    keys = np.concatenate([chunk.tokens, runs.signature, ~runs.signature[has_repeats]])
    rows = np.concatenate(
        [owners(chunk.sizes), chunk.run_owners, chunk.run_owners[has_repeats]]
    )
    return keys[np.argsort(rows, kind="stable")], np.bincount(
        rows, minlength=len(texts)
    )


def _build_gap_columns(
    matcher: PassageMatcher, stretches: pa.RecordBatch, shared: SharedKeys
) -> dict:
    """Build the ``_GAPS_SCHEMA`` columns, with one row per gap.

    ``words`` is the excerpt starting at word offset ``first``, and ``open`` lists the positions of
    its open words. ``needed`` is the number of common shingles each window requires, and
    ``signatures`` holds the lookup keys for candidate sources.
    """
    chunk = _SpanChunk(stretches["text"], matcher)
    doc_ids = stretches["doc_id"].to_numpy()
    words = chunk.words
    runs = chunk.runs
    span_starts = stretches["first"].to_numpy()

    def occurs_earlier(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        positions, shared_idx = shared.find(keys)
        seen = np.zeros(len(keys), bool)
        seen[positions] = shared.first_ids[shared_idx] < doc_ids[rows[positions]]
        return seen

    def build_window_mask(run_mask: np.ndarray) -> np.ndarray:
        return (
            coverage(runs.first[run_mask], runs.last[run_mask] + 1, len(chunk.tokens))
            > 0
        )

    def build_word_mask(
        rows: np.ndarray, first: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        bounds = words.offsets[rows] + np.clip([first, end], 0, words.counts[rows])
        return coverage(*bounds, len(words.starts)) > 0

    token_seen = occurs_earlier(chunk.tokens, owners(chunk.sizes))
    signature_seen = occurs_earlier(runs.signature, chunk.run_owners)
    min_common = matcher.least_common(
        chunk.leads,
        build_window_mask(occurs_earlier(~runs.signature, chunk.run_owners)),
    )
    min_common *= build_window_mask(signature_seen)
    cut_spans, rows = (
        stretches["cut"].flatten(),
        pc.list_parent_indices(stretches["cut"]).to_numpy(),
    )
    is_cut = build_word_mask(
        rows, *(bound.to_numpy() - span_starts[rows] for bound in cut_spans.flatten())
    )
    open_words = np.flatnonzero(
        build_word_mask(
            *matcher.reach(chunk.leads, token_seen, min_common, chunk.sizes)
        )
        & ~is_cut
    )

    # Include enough context for the windows covering an open word, plus the windows that could
    # extend them to the minimum passage length.
    rows, context = positions_to_rows(words.offsets, open_words), 2 * matcher.min_words
    context_bounds = np.clip(
        [open_words - context, open_words + context], *words.offsets[[rows, rows + 1]]
    )
    rows, start, stop = merge_intervals(rows, *context_bounds)
    first = start - words.offsets[rows]
    end = stop - words.offsets[rows]
    sizes = end - first - matcher.shingle_words + 1
    n_open = count_in_intervals(open_words, start, stop)

    word_shift = (words.offsets - chunk.offsets)[chunk.run_owners]
    run_start = runs.first + word_shift
    run_stop = runs.last + word_shift + matcher.min_words
    is_candidate = signature_seen & (
        count_in_intervals(open_words, run_start, run_stop) > 0
    )
    gap_idx = positions_to_rows(
        start, open_words[np.searchsorted(open_words, run_start[is_candidate])]
    )
    n_signatures = np.bincount(gap_idx, minlength=len(rows))
    return {
        "doc_id": doc_ids[rows],
        "first": first + span_starts[rows],
        "words": words.excerpts(rows, first, end),
        "open": to_list_array(
            (open_words - np.repeat(start, n_open)).astype("i4"), n_open
        ),
        "needed": to_list_array(
            min_common[concat_ranges(chunk.offsets[rows] + first, sizes)].astype("i4"),
            sizes,
        ),
        "signatures": to_list_array(
            runs.signature[is_candidate].view(np.int64), n_signatures
        ),
    }


def _shards_by_signature(texts: DataFrame, gaps: DataFrame) -> DataFrame:
    """Map each gap signature to the ``shards`` containing it, ordered by lowest matching id."""
    signature = explode("signatures").alias("signature")
    return (
        texts.select("shard", "doc_id", signature)
        .join(gaps.select(signature).distinct(), "signature", "left_semi")
        .groupBy("signature", "shard")
        .agg(F.min("doc_id").alias("first_id"))
        .groupBy("signature")
        .agg(sort_array(collect_list(struct("first_id", "shard"))).alias("shards"))
    )


def _route_gaps_to_shards(gaps: DataFrame, shard_index: DataFrame) -> DataFrame:
    """Return one row per gap and ``shard`` that has a candidate source id below ``before``.

    Each row includes the gap's size in ``bytes``.
    """
    gap_bytes = (
        length("words") + 4 * (size("open") + size("needed")) + 8 * size("signatures")
    )
    sized_gaps = gaps.withColumn("bytes", gap_bytes)
    gap_signatures = sized_gaps.select(
        *_GAP_KEY, "before", "bytes", explode("signatures").alias("signature")
    )
    eligible_shards = F.filter(
        "shards", lambda shard: shard["first_id"] < col("before")
    )
    # A gap's signatures mostly map to the same shards, so deduplicate before flattening.
    distinct_shards = array_distinct(
        flatten(collect_set(sort_array(eligible_shards["shard"])))
    )
    grouped = salted_lookup(
        gap_signatures, shard_index, ["signature"], "doc_id"
    ).groupBy(*_GAP_KEY, "bytes")
    return grouped.agg(distinct_shards.alias("shard")).withColumn(
        "shard", explode("shard")
    )


def _search_tiles(
    gaps: DataFrame,
    routes: DataFrame,
    texts: DataFrame,
    matcher: PassageMatcher,
    tile_bytes: int,
) -> DataFrame:
    """Cogroup gaps and source texts into tiles, and search each tile for matching passages.

    A tile holds the texts of one shard and about ``tile_bytes`` of gaps.
    """

    def search_tile(tile_gaps: pa.Table, sources: pa.Table) -> pa.Table:
        release_memory()
        cuts = _Tile(tile_gaps, sources, matcher).cuts() if len(tile_gaps) else []
        return pa.table(
            list(np.hstack([np.empty((len(_CUT_COLUMNS), 0), np.int64), *cuts])),
            _CUT_COLUMNS,
        )

    tile_counts = routes.groupBy("shard").agg(
        ceil(F.sum("bytes") / tile_bytes).alias("tiles")
    )
    routed_gaps = routes.join(broadcast(tile_counts), "shard").join(
        gaps.hint("merge"), _GAP_KEY
    )
    routed_gaps = routed_gaps.withColumn("tile", pmod(xxhash64(*_GAP_KEY), "tiles"))
    tile = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    sources = texts.join(broadcast(tile_counts), "shard")
    sources = sources.select("shard", tile, "doc_id", "text", "signatures")
    routed_gaps, sources = (
        df.repartition(get_task_count(df.sparkSession), "shard", "tile").groupBy(
            "shard", "tile"
        )
        for df in (routed_gaps, sources)
    )
    schema = ", ".join(f"{name} long" for name in _CUT_COLUMNS)
    return store(
        routed_gaps.cogroup(sources).applyInArrow(search_tile, schema), "gap-cuts"
    )


class _Tile:
    """A batch of gaps and the texts in one shard that share their signatures, sorted by id."""

    def __init__(self, gaps: pa.Table, sources: pa.Table, matcher: PassageMatcher):
        self._matcher = matcher
        self._excerpts = gaps["words"].combine_chunks()
        self._ids, self._first, self._before = (
            gaps[name].to_numpy() for name in (*_GAP_KEY, "before")
        )
        self._asked, self._n_asked = flatten_list_array(gaps["signatures"])
        self._needed, self._sizes = flatten_list_array(gaps["needed"])
        self._offsets = counts_to_offsets(self._sizes)
        self._tokens = np.concatenate(
            [tokens for tokens, _ in self._shingles(self._excerpts)]
        )
        self._leads = matcher.leads(self._tokens)
        open_words, counts = flatten_list_array(gaps["open"])
        self._open = owners(counts) << 32 | open_words

        sources = sources.sort_by("doc_id")
        signatures, counts = flatten_list_array(sources["signatures"])
        match_idx = np.flatnonzero(find(distinct(self._asked), signatures) >= 0)
        match_idx = match_idx[np.argsort(signatures[match_idx])]
        rows, self._holders = np.unique(owners(counts)[match_idx], return_inverse=True)
        self._signatures = signatures[match_idx]
        self._source_ids = sources["doc_id"].to_numpy()[rows]
        self._texts = sources["text"].take(rows).combine_chunks()
        self._lengths = pc.binary_length(self._texts).to_numpy()
        salted_tokens = [
            tokens + text_idx * GOLDEN_RATIO_64
            for tokens, text_idx in self._shingles(self._texts)
        ]
        self._held = np.sort(np.concatenate(salted_tokens))

    def cuts(self) -> Iterator[np.ndarray]:
        """Yield batches of cuts as column arrays in ``_CUT_COLUMNS`` order.

        Each gap is compared with its candidate sources in exponentially growing batches.
        """
        match_starts = np.searchsorted(self._signatures, self._asked)
        n_matches = (
            np.searchsorted(self._signatures, self._asked, side="right") - match_starts
        )
        signature_gap_idx = owners(self._n_asked)
        offsets = counts_to_offsets(self._n_asked)
        for gap_slice in bounded_slices(
            np.diff(counts_to_offsets(n_matches)[offsets]), 4 * _ITEMS_PER_BATCH
        ):
            signature_slice = slice(offsets[gap_slice.start], offsets[gap_slice.stop])
            candidates = self._holders[
                concat_ranges(match_starts[signature_slice], n_matches[signature_slice])
            ]
            pairs = distinct(
                np.repeat(
                    signature_gap_idx[signature_slice], n_matches[signature_slice]
                )
                << 32
                | candidates
            )
            gap_idx, source_idx = np.divmod(pairs, 1 << 32)
            pending = self._source_ids[source_idx] < self._before[gap_idx]
            batch_size = 1
            while pending.any():
                gap_idx = gap_idx[pending]
                source_idx = source_idx[pending]
                in_batch = (
                    np.arange(len(gap_idx)) - np.searchsorted(gap_idx, gap_idx)
                    < batch_size
                )
                yield from self._verify(
                    *self._promising(gap_idx[in_batch], source_idx[in_batch])
                )
                pending = ~in_batch & (
                    count_in_intervals(self._open, gap_idx << 32, gap_idx + 1 << 32) > 0
                )
                batch_size *= 4

    def _shingles(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shingle hashes and their text indices, one chunk at a time."""
        for chunk in text_chunks(texts):
            tokens, sizes = Words.of(texts[chunk], NON_SPACE).shingles(
                self._matcher.shingle_words
            )
            yield tokens, (owners(sizes) + chunk.start).astype(np.uint64)

    def _promising(
        self, gap_idx: np.ndarray, source_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose source shares enough shingles to possibly cover an open word."""
        is_candidate = np.zeros(len(gap_idx), bool)
        for batch in bounded_slices(self._sizes[gap_idx], _ITEMS_PER_BATCH):
            sizes = self._sizes[gap_idx[batch]]
            token_idx = concat_ranges(self._offsets[gap_idx[batch]], sizes)
            salt = np.repeat(
                source_idx[batch].astype(np.uint64) * GOLDEN_RATIO_64, sizes
            )
            in_source = find(self._held, self._tokens[token_idx] + salt) >= 0
            pair_idx, first, end = self._matcher.reach(
                self._leads[token_idx], in_source, self._needed[token_idx], sizes
            )
            base_key = gap_idx[batch][pair_idx] << 32
            is_candidate[batch][
                pair_idx[
                    count_in_intervals(self._open, base_key + first, base_key + end) > 0
                ]
            ] = True
        return gap_idx[is_candidate], source_idx[is_candidate]

    def _verify(
        self, gap_idx: np.ndarray, source_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidate pairs in order, yield their cuts and drop cut words from ``_open``."""
        for batch in bounded_slices(
            8 * self._sizes[gap_idx] + self._lengths[source_idx], CHUNK_BYTES
        ):
            unique_sources, inverse_idx = np.unique(
                source_idx[batch], return_inverse=True
            )
            excerpts = self._excerpts.take(gap_idx[batch])
            pair_idx, *spans = self._matcher.verify(
                excerpts, self._texts.take(unique_sources), inverse_idx
            )
            is_open = np.ones(len(self._open), bool)
            for gap, source, span in zip(
                gap_idx[batch][pair_idx], source_idx[batch][pair_idx], np.array(spans).T
            ):
                span_slice = slice(*np.searchsorted(self._open, (gap << 32) + span))
                cut_words = self._open[span_slice][is_open[span_slice]] & 0xFFFFFFFF
                gap_start = self._first[gap]
                if len(cut_words):
                    is_open[span_slice] = False
                    cut = (
                        self._ids[gap],
                        gap_start,
                        cut_words,
                        self._source_ids[source],
                        *(span + gap_start),
                    )
                    yield np.array(np.broadcast_arrays(*cut))
            self._open = self._open[is_open]
