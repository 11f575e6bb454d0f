"""Detect benchmark contamination in documents using Wu-Manber search for word n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    collect_set,
    flatten,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from rollcall.llm.arrays import (
    bounded_slices,
    distinct,
    counts_to_offsets,
    positions_to_rows,
    owners,
    concat_ranges,
)
from rollcall.llm.batches import to_list_array, map_texts
from rollcall.llm.staging import store
from rollcall.llm.words import ALPHANUMERIC, Words
from rollcall.llm.wu_manber import PatternSet
from rollcall.operators.ordering import add_running_total

WINDOW_WORDS = 13
# A search index takes about 15 times the size of the benchmark items it is built from.
INDEX_BYTES = 8 << 20

_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find n-gram overlap between the ``text`` of ``docs`` and the ``text`` of ``benchmark`` items.

    Words are runs of letters and digits, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or all words of a shorter item. Returns one row per input row:

    * the ``keep`` columns and ``n_words``;
    * ``hit_words``: the zero-based positions of the words covered by any matching window;
    * ``item_ids``: the distinct ids of the items with a matching window, as sorted strings;
    * ``contaminated``: whether at least one word, and at least ``min_percent`` of all words, match.

    Null texts have no words, and items without words have no windows. Items with a null
    ``item_id`` contribute to ``hit_words`` but not to ``item_ids``. An empty benchmark matches
    nothing, and duplicate items count once. Texts are never truncated, and other columns are not
    read.

    The search index is shipped to the executors to avoid shuffling the documents. A benchmark
    larger than ``index_bytes`` is split into shards of that size, with one document scan per shard.
    """
    shards = _split_benchmark(benchmark, index_bytes)
    indexes = (_WindowIndex.of(shard.toArrow(), window_words) for shard in shards)
    if len(shards) == 1:
        hits = map_texts(docs, next(indexes).hits, _HITS_SCHEMA, keep)
    else:
        hits = _search_indexes(docs, indexes, keep)
    n_hit_words = size("hit_words").cast("long")
    is_contaminated = (n_hit_words > 0) & (
        100 * n_hit_words >= min_percent * F.col("n_words")
    )
    return hits.withColumn("contaminated", is_contaminated)


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards that exceed ``index_bytes`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.where(F.col("text") != "")
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= index_bytes:
        return [items]
    offset_df, total = add_running_total(
        items.distinct(), ["item_id", "text"], "end", item_bytes
    )
    offset_df = store(offset_df, "benchmark")
    shard_id = floor((F.col("end") - 1) / index_bytes)
    return [
        offset_df.where(shard_id == i) for i in range((total - 1) // index_bytes + 1)
    ]


def _search_indexes(
    docs: DataFrame, indexes: Iterator["_WindowIndex"], keep: Sequence[str]
) -> DataFrame:
    """Scan the documents once per index and merge later hits into the first scan's rows."""
    join_key = struct("doc_id", sha2("text", 256).alias("digest"))
    keyed = docs.withColumn("_document", join_key)
    base = store(
        map_texts(keyed, next(indexes).hits, _HITS_SCHEMA, [*keep, "_document"]), "hits"
    )
    scans = (
        map_texts(keyed, index.hits, _HITS_SCHEMA, ["_document"]) for index in indexes
    )
    shard_hits = [store(scan.where(size("hit_words") > 0), "hits") for scan in scans]
    if not shard_hits:
        return base.drop("_document")
    hit_cols = ("hit_words", "item_ids")
    agg_exprs = [flatten(collect_set(col)).alias(f"_more_{col}") for col in hit_cols]
    extra_hits = (
        reduce(DataFrame.unionByName, shard_hits).groupBy("_document").agg(*agg_exprs)
    )
    merged_cols = {
        col: sort_array(array_union(col, coalesce(f"_more_{col}", col)))
        for col in hit_cols
    }
    joined = base.join(store(extra_hits, "hits"), "_document", "left").withColumns(
        merged_cols
    )
    return joined.select(base.drop("_document").columns)


@dataclass(frozen=True)
class _WindowIndex:
    """An inverted index from each distinct window to the benchmark items that contain it.

    Each window length has its own tables, so a short item does not reduce all shift distances.
    A window's id is the starting word position of one of its occurrences in the items.
    """

    patterns: list[PatternSet]
    holder_offsets: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_WindowIndex":
        words = Words.of(items["text"], ALPHANUMERIC)
        word_strings = words.strings(np.arange(len(words.starts)))
        word_ids = word_strings.dictionary_encode().indices.to_numpy()
        lengths = np.minimum(words.counts, window_words)
        window_ids = np.full(len(word_ids), -1)
        patterns = []
        for length in distinct(lengths[lengths > 0]).tolist():
            mask = lengths == length
            starts = concat_ranges(
                words.offsets[:-1][mask], words.counts[mask] - length + 1
            )
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            window_keys = windows.view(f"V{windows.itemsize * length}").ravel()
            _, first_indices, inverse = np.unique(
                window_keys, return_index=True, return_inverse=True
            )
            window_ids[starts] = starts[first_indices][inverse]
            patterns.append(PatternSet.of(words, starts[first_indices], length))

        item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_indices = pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()
        item_by_word = item_indices[owners(words.counts)]
        is_indexed = (window_ids >= 0) & (item_by_word >= 0)
        postings = distinct(window_ids[is_indexed] << 32 | item_by_word[is_indexed])
        posting_offsets = counts_to_offsets(
            np.bincount(postings >> 32, minlength=len(word_ids))
        )
        return cls(patterns, posting_offsets, postings.astype(np.int32), item_ids)

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.of(texts, ALPHANUMERIC)
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        matches = [np.zeros(0, np.int64)]
        for pattern_set in self.patterns:
            match_starts, window_ids = pattern_set.search(words)
            coverage_deltas[match_starts] += 1
            coverage_deltas[match_starts + pattern_set.length] -= 1
            matches.append(
                positions_to_rows(words.offsets, match_starts) << 32 | window_ids
            )
        hit_idx = np.flatnonzero(np.cumsum(coverage_deltas))
        rows = positions_to_rows(words.offsets, hit_idx)
        hit_words = to_list_array(
            hit_idx - words.offsets[rows], np.bincount(rows, minlength=len(texts))
        )
        return (
            words.counts,
            hit_words,
            self._items(distinct(np.concatenate(matches)), len(texts)),
        )

    def _items(self, matches: np.ndarray, n_texts: int) -> pa.Array:
        """Resolve bit-packed (text row, window id) pairs to a list of item ids per text."""
        rows = matches >> 32
        window_ids = matches.astype(np.int32)
        posting_starts = self.holder_offsets[window_ids]
        posting_counts = self.holder_offsets[window_ids + 1] - posting_starts
        pairs = [matches[:0]]
        for chunk in bounded_slices(posting_counts, 1 << 20):
            item_idx = self.holders[
                concat_ranges(posting_starts[chunk], posting_counts[chunk])
            ]
            pairs.append(
                distinct(np.repeat(rows[chunk], posting_counts[chunk]) << 32 | item_idx)
            )
        unique_pairs = distinct(np.concatenate(pairs))
        counts = np.bincount(unique_pairs >> 32, minlength=n_texts)
        return to_list_array(self.item_ids.take(unique_pairs.astype(np.int32)), counts)
