"""Tests for tokenization, interval merging, connected components and the shared-key shuffle."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm.arrays import merge_intervals, counts_to_offsets, positions_to_rows
from rollcall.llm.components import connected_components
from rollcall.llm.labels import get_majority_labels
from rollcall.llm.shards import ShardedTexts, map_with_shared_keys
from rollcall.llm.staging import deduplicate_by_key
from rollcall.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm.support import (
    documents,
    least_reachable,
    plain_words,
    prose,
    spaced_words,
    windows,
)
from tests.support import LONG_MAX, LONG_MIN, make_df

TEXTS = st.lists(st.none() | st.text("aAb \n\0é_", max_size=40), max_size=6)


@pytest.mark.parametrize(
    "alphabet, split", [(NON_SPACE, spaced_words), (ALPHANUMERIC, plain_words)]
)
@given(TEXTS)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(alphabet, split, texts):
    tokenized = Words.of(pa.array(texts, pa.string()), alphabet)
    actual_words = tokenized.strings(np.arange(len(tokenized.starts))).to_pylist()
    assert actual_words == [word.encode() for text in texts for word in split(text)]

    hashes, sizes = tokenized.shingles(3)
    expected = [windows(split(text), 3) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 6))))
def test_merge_intervals_preserves_coverage_without_overlap(intervals):
    groups, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    merged = zip(*merge_intervals(groups, starts, starts + lengths))
    covered = [
        (key, point) for key, start, end in merged for point in range(start, end)
    ]
    assert covered == sorted(
        {(key, start + i) for key, start, n in intervals for i in range(n)}
    )


@pytest.mark.parametrize("large", [False, True])
def test_connected_components_of_path_and_star_graphs(spark, request, large):
    if large:
        request.getfixturevalue("sliced")
    path = random.Random(1).sample(range(1000), 300)
    edges = [*zip(path, path[1:]), *((LONG_MAX, node) for node in range(2000, 2300))]
    edges += [(LONG_MIN, 2100), (5000, 5000), (-1, -2), (-1, -2)]
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        make_df(spark, edges, "a long, b long").repartition(8)
    )
    assert sorted(result_df.collect()) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


def test_each_shard_receives_document_frequency_and_first_id_of_shared_words(spark):
    texts = [prose(i % 40, 12) for i in range(60)]
    corpus = ShardedTexts.of(documents(spark, texts), shard_bytes=500)

    def extract_keys(chunk):
        tokenized = Words.of(chunk, NON_SPACE)
        return tokenized.hashes, tokenized.counts

    def get_shared_word_stats(chunk, shared_keys):
        tokenized = Words.of(chunk["text"], NON_SPACE)
        positions, key_indices = shared_keys.find(tokenized.hashes)
        return {
            "doc_id": chunk["doc_id"].take(
                positions_to_rows(counts_to_offsets(tokenized.counts), positions)
            ),
            "word": tokenized.strings(positions).cast(pa.string()),
            "holders": shared_keys.holders[key_indices],
            "first": shared_keys.first_ids[key_indices],
        }

    output_schema = "doc_id long, word string, holders long, first long"
    result_df = map_with_shared_keys(
        corpus.texts,
        corpus.shards,
        extract_keys,
        get_shared_word_stats,
        output_schema,
        8,
        True,
    )
    postings = [
        (doc_id, word)
        for doc_id, text in enumerate(texts[:40])
        for word in set(text.split())
    ]
    doc_freq = Counter(word for _, word in postings)
    first_ids = {w: n for n, w in reversed(postings)}
    assert corpus.shards > 8
    assert set(result_df.collect()) == {
        (n, w, doc_freq[w], first_ids[w]) for n, w in postings if doc_freq[w] > 1
    }


def test_duplicates_are_counted_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    texts = ["hot" if i % 3 else str(i % 12) for i in range(60)]
    result_df = ShardedTexts.of(documents(spark, texts).coalesce(2)).texts
    expected = [(1, 40, "hot"), *((doc_id, 5, str(doc_id)) for doc_id in (0, 3, 6, 9))]
    assert sorted(result_df.select("doc_id", "copies", "text").collect()) == sorted(
        expected
    )


def test_deduplicate_by_key_keeps_max_row(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")]
    deduplicated_df = deduplicate_by_key(
        make_df(spark, rows, "doc_id long, text string"), "doc_id"
    )
    assert dict(deduplicated_df.collect()) == {1: "b", 2: None, 3: "c"}
    assert deduplicated_df.count() == 3


def test_labels_use_majority_vote_and_ignore_invalid_values(spark):
    rows = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (4, 0),
        (None, 1),
    ]
    labels_df = get_majority_labels(
        make_df(spark, rows, "doc_id long, toxic int"), "toxic"
    )
    assert sorted(labels_df.collect()) == [(1, 1), (4, 0)]
