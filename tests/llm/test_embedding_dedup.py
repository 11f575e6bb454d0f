"""Tests comparing LSH near-duplicate search with brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from rollcall.llm import embedding_dedup, queries
from rollcall.llm.embedding_dedup import embedding_components
from rollcall.llm.stable_hashing import StableHashing
from tests.llm.support import collect_by_id, least_reachable, write_corpus
from tests.support import column, make_df

SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the inputs."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(matrix):
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = least_reachable(range(len(matrix)), np.argwhere(adjacency).tolist())
    return {
        vec_id: (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    }


@pytest.mark.parametrize("n_vectors", [100, 10**5, 10**9])
def test_tuned_hash_tables_reach_target_recall_at_threshold(n_vectors):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.standard_normal((1500, 48)))
    hashing = StableHashing.tuned(0.95, 0.95, 0, 512 / n_vectors, seed=0)
    collisions = hashing.buckets(vectors) == hashing.buckets(
        rotate_to_cosine(vectors, 0.95, rng)
    )
    assert collisions.any(axis=1).mean() > 0.93


def test_query_finds_pairs_just_above_threshold_and_none_below(spark, tmp_path):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((1000, 64)))
    neighbors = rotate_to_cosine(
        base_vectors, np.repeat([[0.9501], [0.9499]], 500, axis=0), rng
    )
    rows = enumerate(np.vstack([base_vectors, 7 * neighbors]).tolist())
    result_df = queries.near_duplicate_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    matched_rows = [
        row for row in collect_by_id(result_df).values() if row.n_links or not row.kept
    ]
    assert all(
        row[1:3] == (1, row.vec_id % 1000) and row.component_id < 500
        for row in matched_rows
    )
    assert len(matched_rows) >= 0.98 * 1000


@pytest.mark.parametrize("block_size, large", [(1024, False), (16, False), (48, True)])
def test_link_counts_are_exact_for_skewed_clusters(spark, request, block_size, large):
    """A third of the rows form a dense cluster, with boundary vectors matching only part of it."""
    if large:
        request.getfixturevalue("sliced")
    rng = np.random.default_rng(2)
    centroid = np.tile(normalize_rows(rng.standard_normal(16)), (200, 1))
    cluster = rotate_to_cosine(centroid, 0.999, rng)
    boundary = rotate_to_cosine(centroid[:90], rng.uniform(0.92, 0.99, (90, 1)), rng)
    background = rng.standard_normal((250, 16))
    matrix = rng.permutation(
        np.vstack([cluster, boundary, background, centroid[:40], background[:20] * 3])
    )
    vectors_df = make_df(spark, enumerate(matrix.tolist()), SCHEMA)
    options = {"recall": 1 - 1e-7, "block_size": block_size, "tables_per_pass": 16}
    assert collect_by_id(
        embedding_components(vectors_df, **options)
    ) == brute_force_dedup(matrix)


def test_isolated_dense_cluster_is_never_shuffled_to_a_tile(spark, monkeypatch):
    compared_nodes = set()
    original_compare = embedding_dedup._compare

    def spy_compare(assignments_df, *args):
        compared_nodes.update(column(assignments_df, "node"))
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(embedding_dedup, "_compare", spy_compare)
    rng = np.random.default_rng(3)
    cluster = rotate_to_cosine(
        np.tile(normalize_rows(rng.standard_normal(64)), (500, 1)), 0.9995, rng
    )
    matrix = np.vstack([cluster, rng.standard_normal((1000, 64))])
    actual = collect_by_id(
        embedding_components(make_df(spark, enumerate(matrix.tolist()), SCHEMA))
    )
    assert actual == brute_force_dedup(matrix)
    assert compared_nodes == set(range(500, 1500))


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 1e290],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (0, [1.0, 0.0]),
        (0, None),
        (None, [1.0, 0.0]),
    ]
    actual = collect_by_id(embedding_components(make_df(spark, rows, SCHEMA)))
    assert [actual[vec_id] for vec_id in range(3)] == [
        (0, 2, 0, True),
        (1, 2, 0, False),
        (2, 2, 0, False),
    ]
    assert [actual[vec_id] for vec_id in range(3, len(actual))] == [
        (k, 0, k, True) for k in range(3, 17)
    ]
