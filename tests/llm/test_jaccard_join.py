"""Tests comparing the signature-tree join with brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import jaccard_join, queries
from rollcall.llm.jaccard_join import jaccard_components
from rollcall.llm.signature_tree import (
    ExactOverlapCounter,
    Nodes,
    SignatureTree,
    find_candidate_leaf_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_words,
    least_reachable,
    read_table,
    spaced_words,
    windows,
    words,
)
from tests.support import LONG_MAX, LONG_MIN, make_df


def find_similar_pairs(sets, min_percent=75):
    return [
        (a, b)
        for (a, left), (b, right) in combinations(sets.items(), 2)
        if left
        and 100 * len(left) >= min_percent * len(right)
        and not left.isdisjoint(right)
        if 100 * len(left & right) >= min_percent * len(left | right)
    ]


def brute_force_components(texts, width=5, min_percent=75):
    sets = {
        doc_id: set(windows(spaced_words(text), width))
        for doc_id, text in texts.items()
    }
    edges = find_similar_pairs(sets, min_percent)
    roots = least_reachable(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (doc_id, len(sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in sets
    }


@pytest.fixture(scope="module")
def texts():
    """Return a large cluster spanning the threshold, a near-duplicate chain and edge cases."""
    cluster = [mutate_words(words(1, 80), seed, seed % 5) for seed in range(120)]
    chain = [words(2, 200)[start : start + 50] for start in range(0, 120, 5)]
    tokens = [f"w{i}" for i in range(45)]
    at_threshold = [tokens[:34], tokens[:44], [*tokens[11:], "x"][::-1], tokens[::-1]]
    long_docs = [words(3, 9000), mutate_words(words(3, 9000), 0, 40), words(3, 6000)]
    short_texts = [
        "a b",
        "A\tB",
        "a b a",
        "b a",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
        "a " * 4,
    ]
    contents = [
        *map(" ".join, cluster + chain + at_threshold + long_docs),
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    doc_ids = [
        LONG_MAX,
        LONG_MIN,
        *random.Random(0).sample(range(-500, 500), len(contents) - 2),
    ]
    return dict(zip(doc_ids, contents))


@pytest.mark.parametrize("block_tokens", [400, jaccard_join.BLOCK_TOKENS])
@pytest.mark.parametrize("count_links", [False, True])
def test_join_matches_brute_force(spark, texts, count_links, block_tokens):
    options = {"shard_bytes": 20_000, "block_tokens": block_tokens}
    result_df = jaccard_components(
        documents(spark, texts), count_links=count_links, **options
    )
    expected = {
        doc_id: row[: 3 + count_links]
        for doc_id, row in brute_force_components(texts).items()
    }
    assert collect_by_id(result_df) == expected


def test_custom_shingle_width_and_threshold_without_broadcasts(spark, texts, sliced):
    result_df = jaccard_components(documents(spark, texts), 2, 90, block_tokens=3000)
    assert collect_by_id(result_df) == {
        doc_id: row[:3] for doc_id, row in brute_force_components(texts, 2, 90).items()
    }


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_components(
        dict(read_table(corpus_dir, "documents", "doc_id", "text"))
    )
    result_df = queries.near_duplicate_documents(spark, corpus_dir)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id"]
    assert collect_by_id(result_df) == {
        doc_id: row[:3] for doc_id, row in expected.items()
    }


def test_duplicate_and_null_ids(spark):
    rows = [(3, "b"), (3, "b"), (2, "a"), (2, "b"), (1, "a"), (None, "b")]
    result_df = jaccard_components(make_df(spark, rows, "doc_id long, text string"))
    assert sorted(result_df.collect()) == [(1, 1, 1), (2, 1, 2), (3, 1, 2)]


def make_tile(sets):
    node_ids = np.arange(len(sets))
    zeros = np.zeros(len(sets), np.int64)
    columns = {
        "tokens": [sorted(tokens) for tokens in sets],
        "size": list(map(len, sets)),
    }
    columns |= dict.fromkeys(["cluster", "block", "ours"], zeros)
    return pa.table(
        {**columns, "node": node_ids, "label": node_ids, "copies": zeros + 1}
    )


def test_traversal_prunes_most_pairs_without_false_negatives():
    rng = random.Random(4)
    token_pools = [rng.sample(range(2**62), rng.randint(10, 300)) for _ in range(60)]
    sets = [
        {t for t in pool if rng.random() < 0.88}
        for pool in token_pools
        for _ in range(5)
    ]
    tree = SignatureTree(Nodes.of_sets(make_tile(sets)))
    candidates = [
        pair
        for pairs in find_candidate_leaf_pairs(tree, tree, 75)
        for pair in zip(*pairs)
    ]
    assert set(find_similar_pairs(dict(enumerate(sets)))) <= set(candidates)
    assert len(set(candidates)) == len(candidates) <= 60 * 10


def test_near_duplicate_cluster_is_connected_without_comparing_all_pairs(monkeypatch):
    compared = []
    original_between = ExactOverlapCounter.between

    def spy_between(self, left, right):
        compared.extend(left)
        return original_between(self, left, right)

    monkeypatch.setattr(ExactOverlapCounter, "between", spy_between)
    sets = [{*range(100), 1000 + i} - {i % 100} for i in range(1000)]
    actual = jaccard_join._join_tile(make_tile(sets), 75, count_links=False)
    assert actual["root"].to_pylist() == [0] * 1000
    assert len(compared) < 20 * len(sets)
