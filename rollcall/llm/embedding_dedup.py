"""Find near-duplicate embeddings with p-stable LSH, verified by exact cosine similarity.

Candidate pairs are compared by matrix multiplication within tasks, which emit only counts and
spanning edges. Each pair is counted in the first hash table in which it collides. Three
optimizations limit the cost of hot buckets:

* Identical vectors are deduplicated into one point with a copy count.
* Vectors within half the threshold angle of a centroid form a ball. By the triangle inequality
  they all match each other, so these pairs are counted without being compared. A ball is not
  shuffled to a bucket at all if no other vector there is close enough to a centroid to match.
* Buckets larger than the block size are split into blocks, and each block pair is a separate tile.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollcall.llm.arrays import distinct, run_starts, union_components
from rollcall.llm.batches import to_list_array, flatten_list_array
from rollcall.llm.components import connected_components, with_root
from rollcall.llm.shards import content_digest
from rollcall.llm.stable_hashing import StableHashing
from rollcall.llm.staging import deduplicate_by_key, store
from rollcall.operators.joins import lookup, salted_lookup
from rollcall.session import get_task_count

# Maximum number of hot buckets whose centroids define a ball. Other vectors are compared as usual.
_MAX_CENTRES = 256
_NO_BALL = -1
_VECTORS_PER_CALL = 4096
_TILE_KEY = ("table", "dimensions", "bucket", "ours", "theirs")


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.995,
    unrelated_cosine: float = 0.0,
    block_size: int = 256,
    tables_per_pass: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``. Two rows are
    linked if their ``embedding`` values share a bucket in any hash table and have a cosine
    similarity of at least ``min_cosine`` in double precision. A pair exactly at the threshold is
    found with probability ``recall`` regardless of input size, and closer pairs with higher
    probability. ``component_id`` is the minimum ``vec_id`` in the row's component, including the
    row itself, and the row with that id is marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Rows with a null ``vec_id`` are dropped, and rows that
    share a ``vec_id`` are deduplicated, keeping the greatest vector.

    The remaining parameters only affect cost. If unrelated vectors have a cosine similarity well
    above zero, pass it as ``unrelated_cosine`` to keep buckets near half of ``block_size``. Only
    ``tables_per_pass`` copies of the vectors are shuffled at a time.
    """
    if not (0 <= unrelated_cosine < min_cosine < 1 and 0 < recall < 1):
        raise ValueError(
            "need 0 <= unrelated_cosine < min_cosine < 1, and 0 < recall < 1"
        )
    df = deduplicate_by_key(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    df = df.withColumn("digest", when(is_valid, content_digest(to_json("embedding"))))
    digest_groups = df.where("digest IS NOT NULL").groupBy("digest")
    points = digest_groups.agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        any_value("embedding").alias("embedding"),
    )
    points = store(points.withColumn("dimensions", F.size("embedding")), "vectors")
    n_points = points.count()
    bucket_fraction = block_size / 2 / max(n_points, 1)
    lsh = StableHashing.tuned(
        min_cosine, recall, unrelated_cosine, bucket_fraction, seed
    )
    centroids = _find_hot_bucket_centroids(
        _assign_buckets(points, lsh, [], min_cosine), block_size // 2
    )
    points = store(
        _assign_buckets(points, lsh, centroids, min_cosine), "hashed-vectors"
    )

    calls = max(
        4 * get_task_count(df.sparkSession),
        n_points * tables_per_pass // _VECTORS_PER_CALL,
    )
    links_per_pass = [
        store(
            _compare(_assign_tiles(points, tables, block_size), calls, min_cosine),
            "vector-links",
        )
        for tables in np.array_split(
            range(lsh.tables), -(-lsh.tables // tables_per_pass)
        )
    ]
    links = reduce(DataFrame.unionByName, links_per_pass, _links_within_balls(points))
    degrees = links.groupBy("node").agg(F.sum("degree").alias("degree"))
    roots = connected_components(links.select("node", "root").distinct())
    point_stats = points.select("digest", "node", "copies").join(
        degrees, "node", "left"
    )
    point_stats = with_root(point_stats, "node", roots, "root")
    members = salted_lookup(df.drop("embedding"), point_stats, ["digest"], "vec_id")
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("degree", lit(0))
    component_id = coalesce("root", "vec_id")
    return members.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize valid, equal-length embeddings in double precision."""
    matrix = (
        flatten_list_array(embeddings)[0]
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_buckets(
    points: DataFrame,
    lsh: StableHashing,
    centroids: list[np.ndarray],
    min_cosine: float,
) -> DataFrame:
    """Add each point's LSH ``buckets``, the first ``ball`` that contains it, and an ``in_reach``
    flag indicating whether it could match a member of any ball."""
    # The 1e-9 margins keep both thresholds conservative under floating-point rounding.
    angle = math.acos(min_cosine)
    ball_cosine = math.cos(angle / 2) + 1e-9
    reach_cosine = math.cos(1.5 * angle) - 1e-9

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in distinct(batch["dimensions"].to_numpy()):
                group = batch.filter(pc.equal(batch["dimensions"], dimensions))
                unit_vectors = _normalize_embeddings(group["embedding"])
                ball = np.full(len(group), _NO_BALL)
                in_reach = np.zeros(len(group), bool)
                for ball_id, centroid in reversed(list(enumerate(centroids))):
                    if len(centroid) == dimensions:
                        cosines = unit_vectors @ centroid
                        ball[cosines >= ball_cosine] = ball_id
                        in_reach |= cosines >= reach_cosine
                buckets = to_list_array(
                    lsh.buckets(unit_vectors).ravel(), [lsh.tables] * len(group)
                )
                yield pa.record_batch(
                    [*group.columns, buckets, ball, in_reach], schema.names
                )

    bucket_schema = StructType.fromDDL(
        "buckets array<long>, ball long, in_reach boolean"
    )
    schema = StructType(points.schema.fields + bucket_schema.fields)
    return points.mapInArrow(hash_batches, schema)


def _find_hot_bucket_centroids(points: DataFrame, min_size: int) -> list[np.ndarray]:
    """Return the unit centroids of the largest buckets in the first hash table, largest first."""
    keyed = points.select(
        xxhash64(col("buckets")[0], "dimensions").alias("key"), "embedding"
    )
    sizes = keyed.groupBy("key").count().where(col("count") > min_size)
    hot_keys = [
        row.key
        for row in sizes.orderBy(desc("count"), "key").limit(_MAX_CENTRES).collect()
    ]
    if not hot_keys:
        return []
    exploded = keyed.where(col("key").isin(hot_keys)).select(
        "key", posexplode("embedding")
    )
    sums = (
        exploded.groupBy("key", "pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
        .sort_by("pos")
    )
    totals = (sums.filter(pc.field("key") == key)["sum"].to_numpy() for key in hot_keys)
    return [
        total / norm
        for total in totals
        if 0 < (norm := np.linalg.norm(total)) < math.inf
    ]


def _links_within_balls(points: DataFrame) -> DataFrame:
    members = points.where(col("ball") != _NO_BALL)
    balls = members.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    # Safe to broadcast: there is at most one ball per centroid.
    return members.join(broadcast(balls), "ball").selectExpr(
        "node", "root", "all - copies degree"
    )


def _assign_tiles(points: DataFrame, tables: np.ndarray, block_size: int) -> DataFrame:
    """Replicate each point to the comparison tiles of its buckets in the given hash tables.

    A bucket's largest ball forms its core blocks, which are numbered after the loose blocks that
    hold its other points. A tile pairs a loose block (``ours``) with itself or any later block
    (``theirs``). Most buckets fit in a single tile.
    """
    bucket_key = ["table", "dimensions", "bucket"]
    entries = points.drop("digest").withColumn("table", explode(lit(tables.tolist())))
    entries = entries.withColumn("bucket", col("buckets")[col("table")])
    ball_rank = when(col("ball") != _NO_BALL, struct("count", "ball"))
    ball_counts = entries.groupBy(*bucket_key, "ball", "in_reach").count()
    bucket_stats = ball_counts.groupBy(*bucket_key).agg(
        F.sum("count").alias("size"),
        F.sum(when(col("in_reach"), col("count"))).alias("in_reach"),
        F.max(ball_rank).alias("core"),
    )
    core_size = coalesce("core.count", lit(0))
    large_buckets = bucket_stats.where(
        (col("size") > block_size) | (core_size > 0)
    ).select(
        *bucket_key,
        col("core.ball").alias("core"),
        when(col("in_reach") > core_size, ceil(core_size / block_size)).alias(
            "core_blocks"
        ),
        ceil((col("size") - core_size) / block_size).alias("loose_blocks"),
    )
    entries = lookup(entries, store(large_buckets, "large-buckets"), bucket_key, "node")
    entries = entries.fillna({"core_blocks": 0, "loose_blocks": 1})

    n_loose = col("loose_blocks")
    n_core = col("core_blocks")
    salt = xxhash64("node")
    in_core = col("ball").eqNullSafe(col("core"))
    block = when(in_core, n_loose + pmod(salt, n_core)).otherwise(pmod(salt, n_loose))
    paired_blocks = sequence(
        lit(0), when(in_core, n_loose).otherwise(n_loose + n_core) - 1
    )
    candidates = entries.where(~in_core | (n_core > 0))
    return candidates.withColumns(
        {"block": block, "partner": explode(paired_blocks)}
    ).select(
        *bucket_key,
        least("block", "partner").alias("ours"),
        greatest("block", "partner").alias("theirs"),
        F.slice("buckets", 1, col("table")).alias("earlier_buckets"),
        *("block", "node", "copies", "ball", "embedding"),
    )


def _compare(seats: DataFrame, calls: int, min_cosine: float) -> DataFrame:
    """Return the ``node``, local ``root`` and added ``degree`` of each linked point per tile."""

    def compare_tiles(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in (*_TILE_KEY, "node")]
        ).combine_chunks()
        starts = run_starts(*(group[name].to_numpy() for name in _TILE_KEY))
        sizes = np.diff(starts, append=len(group))
        tiles = (
            group.slice(start, size) for start, size in zip(starts, sizes) if size > 1
        )
        links = [
            np.zeros((3, 0), np.int64),
            *(_link_tile(tile, min_cosine) for tile in tiles),
        ]
        return pa.table(list(np.hstack(links)), ["node", "root", "degree"])

    grouped = seats.withColumn("pack", pmod(xxhash64(*_TILE_KEY), lit(calls))).groupBy(
        "pack"
    )
    return grouped.applyInArrow(compare_tiles, "node long, root long, degree long")


def _link_tile(tile: pa.Table, min_cosine: float) -> np.ndarray:
    unit_vectors = _normalize_embeddings(tile["embedding"])
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("ours", "theirs")
    )
    src, dst = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
    src, dst = left[src], right[dst]
    nodes, copies, ball = (tile[name].to_numpy() for name in ("node", "copies", "ball"))
    is_unique_pair = (block[src] != block[dst]) | (src < dst)
    is_new = is_unique_pair & ((ball[src] != ball[dst]) | (ball[src] == _NO_BALL))
    src, dst = src[is_new], dst[is_new]
    if not len(src):
        return np.zeros((3, 0), np.int64)
    for prior_buckets in (
        flatten_list_array(tile["earlier_buckets"])[0].reshape(len(tile), -1).T
    ):
        is_new = prior_buckets[src] != prior_buckets[dst]
        src, dst = src[is_new], dst[is_new]
    degrees = np.zeros(len(tile), np.int64)
    np.add.at(degrees, np.append(src, dst), copies[np.append(dst, src)])
    roots = nodes[union_components(np.arange(len(tile)), src, dst)]
    return np.array([nodes, roots, degrees])[:, degrees > 0]
