"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Deduplicate identical texts and find the shingles that each text shares with others. Prune texts
   with too few shared shingles to reach the threshold, which removes most of them.
2. Apply the prefix filter: similar sets must share one of their rarest shingles. Sets connected
   this way form clusters, and no link crosses a cluster boundary.
3. Sort the sets by cluster and partition them into blocks of bounded size. They are the leaves of
   a signature tree, which is traversed against itself, first within each block in a single task.
4. For clusters that span blocks and are not yet connected, traverse the levels above the blocks
   with joins. Each remaining pair of blocks is a separate task. Nodes within one component are
   never expanded, so even a very large group of near-duplicates takes roughly linear work.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from rollcall.llm.arrays import (
    distinct,
    counts_to_offsets,
    positions_to_rows,
    concat_ranges,
    union_components,
)
from rollcall.llm.batches import to_list_array
from rollcall.llm.components import connected_components, with_root
from rollcall.llm.shards import (
    SHARD_BYTES,
    ShardedTexts,
    SharedKeys,
    map_with_shared_keys,
)
from rollcall.llm.signature_tree import (
    NODE_SCHEMA,
    ExactOverlapCounter,
    Nodes,
    SignatureTree,
    may_link,
    find_candidate_leaf_pairs,
)
from rollcall.llm.staging import store
from rollcall.llm.words import NON_SPACE, Words
from rollcall.operators.joins import lookup, salted_lookup
from rollcall.operators.ordering import add_running_total

BLOCK_TOKENS = 1 << 18

# Per-set bitmap overhead, in tokens, counted towards the block size.
_LEAF_TOKENS = 128
_UPPER_FAN_OUT = 16
_LEAF_ORDER = ("cluster", "label", "min_token", "size", "node")


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    count_links: bool = False,
    shard_bytes: int = SHARD_BYTES,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and its near-duplicate ``component_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by the set
    of its ``shingle_words``-word shingles, as 64-bit hashes; a shorter text is a single shingle.
    Two documents are linked if their Jaccard similarity is at least ``min_percent`` percent.
    ``component_id`` is the minimum ``doc_id`` in the document's connected component.

    Texts that are null or have no words are never linked, even to exact duplicates. Rows with a
    null ``doc_id`` are dropped, and duplicate ids are resolved by keeping the maximum text.

    ``count_links`` adds ``n_links``, the number of directly linked documents. Every similar pair
    of distinct texts must then be verified, which is quadratic in a group of near-duplicates.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    corpus = ShardedTexts.of(docs, shard_bytes)
    shingle_sets = store(
        _build_shingle_sets(corpus, shingle_words, min_percent), "shingle-sets"
    )
    tree_join = _TreeJoin(
        shingle_sets.where("weight > 0"), min_percent, count_links, block_tokens
    )
    text_stats = shingle_sets.select("digest", "node", "size", "copies")
    if count_links:
        roots, degrees = tree_join.with_all_links()
        text_stats = text_stats.join(degrees, "node", "left")
    else:
        roots = tree_join.with_enough_links()
    members = corpus.spread_to_members(with_root(text_stats, "node", roots, "root"))

    has_words = col("size") > 0
    component = when(has_words, col("root")).otherwise(col("doc_id"))
    columns = [
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
    ]
    if count_links:
        n_links = col("copies") - 1 + coalesce("degree", lit(0))
        columns.append(when(has_words, n_links).otherwise(0).alias("n_links"))
    return members.select(*columns)


def _build_shingle_sets(
    corpus: ShardedTexts, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return one row per distinct text with the ``size`` of its shingle set.

    Texts that could reach the similarity threshold also get their shared ``tokens``, a ``prefix``
    of those tokens ordered rarest first, and a positive ``weight``.
    """

    def extract_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, counts = Words.of(texts, NON_SPACE).shingles(shingle_words)
        shingle_sets = [
            distinct(hashes) for hashes in np.split(shingles, np.cumsum(counts)[:-1])
        ]
        return np.concatenate(shingle_sets), np.array(
            [len(tokens) for tokens in shingle_sets]
        )

    def build_columns(texts: pa.RecordBatch, shared: SharedKeys) -> dict:
        tokens, sizes = extract_shingles(texts["text"])
        positions, shared_idx = shared.find(tokens)
        rows = positions_to_rows(counts_to_offsets(sizes), positions)
        n_shared = np.bincount(rows, minlength=len(texts))
        min_overlap = np.maximum(-(-min_percent * sizes // 100), 1)
        n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
        n_shared = n_shared * (n_prefix > 0)
        keep_mask = n_prefix[rows] > 0
        tokens = tokens[positions[keep_mask]].view(np.int64)
        # The sort is stable and each set is in hash order, so ties break consistently across sets.
        by_frequency = tokens[
            np.lexsort((shared.holders[shared_idx[keep_mask]], rows[keep_mask]))
        ]
        starts = counts_to_offsets(n_shared)[:-1]
        return {
            "digest": texts["digest"],
            "node": texts["doc_id"],
            "copies": texts["copies"],
            "size": sizes,
            "weight": n_shared + _LEAF_TOKENS * (n_shared > 0),
            "min_token": np.append(tokens, 0)[starts] * (n_shared > 0),
            "tokens": to_list_array(tokens, n_shared),
            "prefix": to_list_array(
                by_frequency[concat_ranges(starts, n_prefix)], n_prefix
            ),
        }

    schema = (
        "digest binary, node long, copies long, size long, weight long, min_token long, "
        "tokens array<long>, prefix array<long>"
    )
    return map_with_shared_keys(
        corpus.texts, corpus.shards, extract_shingles, build_columns, schema
    )


class _TreeJoin:
    """Signature tree self-join over candidate shingle sets (steps 2-4 in the module docstring)."""

    def __init__(
        self,
        shingle_sets: DataFrame,
        min_percent: int,
        count_links: bool,
        block_tokens: int,
    ):
        self._contents = shingle_sets.select("node", "copies", "tokens")
        self._min_percent = min_percent
        self._count_links = count_links
        self._block_tokens = block_tokens
        leaves = shingle_sets.select(
            "node", "size", "weight", "min_token", col("node").alias("label")
        )
        self._leaves = with_root(
            leaves, "node", _cluster_by_prefix(shingle_sets), "cluster"
        )

    def with_all_links(self) -> tuple[DataFrame, DataFrame]:
        """Return the component roots and each node's ``degree``, counted in documents."""
        layout = self._lay_out(self._leaves, by_label=False)
        links = self._traverse_across_blocks(layout)
        degrees = links.groupBy("node").agg(F.sum("degree").alias("degree"))
        return connected_components(links.select("node", "root")), degrees

    def with_enough_links(self) -> DataFrame:
        """Return the component roots, skipping verification of already connected pairs."""
        layout = self._lay_out(self._leaves, by_label=False)
        # Also assign a block's first sets to the previous tile. The overlap connects large groups
        # across block boundaries.
        overlap_block = floor(
            (col("start") - self._block_tokens // 8) / self._block_tokens
        )
        tiles = explode(array_distinct(array("block", greatest(overlap_block, lit(0)))))
        tile_rows = layout.withColumn("ours", tiles).withColumn("theirs", col("ours"))
        tile_rows = tile_rows.withColumn("block", col("ours")).join(
            self._contents, "node"
        )
        local_links = self._traverse_tiles(tile_rows)
        roots = connected_components(local_links.select("node", "root"))

        labelled = store(
            with_root(layout.drop("label"), "node", roots, "label"), "labelled-sets"
        )
        has_multiple = [F.min(name) < F.max(name) for name in ("block", "label")]
        clusters = labelled.groupBy("cluster").agg(
            (has_multiple[0] & has_multiple[1]).alias("unsettled")
        )
        clusters = store(clusters.where("unsettled"), "unsettled-clusters")
        if clusters.isEmpty():
            return roots
        unresolved = lookup(labelled, clusters, ["cluster"], "node").where("unsettled")
        cross_block_links = self._traverse_across_blocks(
            self._lay_out(unresolved, by_label=True)
        )
        return connected_components(
            roots.unionByName(cross_block_links.select("node", "root"))
        )

    def _lay_out(self, leaves: DataFrame, by_label: bool) -> DataFrame:
        """Assign each leaf a ``start`` token offset in tree order and a ``block`` number."""
        sort_keys = [name for name in _LEAF_ORDER if by_label or name != "label"]
        weight = col("weight")
        with_totals, _ = add_running_total(
            leaves.select(*_LEAF_ORDER, weight), sort_keys, "end", weight
        )
        start = col("end") - weight
        layout_columns = {"start": start, "block": floor(start / self._block_tokens)}
        return store(with_totals.withColumns(layout_columns).drop("end"), "layout")

    def _traverse_across_blocks(self, layout: DataFrame) -> DataFrame:
        """Traverse the upper tree levels with joins, then run a task per candidate block pair."""
        with_tokens = layout.join(self._contents, "node")
        schema = f"number long, signature struct<{NODE_SCHEMA}>"
        levels = [
            store(
                with_tokens.groupBy("block").applyInArrow(_build_block_node, schema),
                "tree-level",
            )
        ]
        max_index = layout.agg(F.max("block")).first()[0] or 0
        while max_index := max_index // _UPPER_FAN_OUT:
            children = levels[-1].withColumn(
                "parent", floor(col("number") / _UPPER_FAN_OUT)
            )
            parents = children.groupBy("parent").applyInArrow(
                _build_parent_node, schema
            )
            levels.append(store(parents, "tree-level"))
        pairs = layout.sparkSession.range(1).selectExpr("id AS ours", "id AS theirs")
        for level in reversed(levels):
            pairs = store(
                _expand_candidate_pairs(pairs, level, self._min_percent), "node-pairs"
            )
        tile_blocks = pairs.withColumn(
            "block", explode(array_distinct(array("ours", "theirs")))
        )
        tile_blocks = tile_blocks.withColumn(
            "partner", col("ours") + col("theirs") - col("block")
        )
        return self._traverse_tiles(
            salted_lookup(tile_blocks, with_tokens, ["block"], "partner")
        )

    def _traverse_tiles(self, tile_rows: DataFrame) -> DataFrame:
        """Join the sets within each tile, keyed by the block pair (``ours``, ``theirs``)."""
        min_percent = self._min_percent
        count_links = self._count_links

        def sort_and_join(tile: pa.Table) -> pa.Table:
            return _join_tile(tile.sort_by("start"), min_percent, count_links)

        tiles = tile_rows.groupBy("ours", "theirs")
        # Materialize the links so that downstream tasks do not need a second Python worker.
        return store(
            tiles.applyInArrow(sort_and_join, "node long, root long, degree long"),
            "links",
        )


def _cluster_by_prefix(shingle_sets: DataFrame) -> DataFrame:
    """Cluster sets by linking each one to the lowest node id for each of its prefix tokens."""
    postings = shingle_sets.select("node", explode("prefix").alias("token"))
    first_nodes = postings.groupBy("token").agg(F.min("node").alias("first"))
    links = salted_lookup(postings, first_nodes, ["token"], "node").where(
        "node != first"
    )
    return connected_components(links.select("node", "first").distinct())


def _build_block_node(block: pa.Table) -> pa.Table:
    signature = Nodes.of_sets(block).parents(len(block))
    return pa.table({"number": block["block"][:1], "signature": signature.to_arrow()})


def _build_parent_node(children: pa.Table) -> pa.Table:
    signature = Nodes.from_arrow(children["signature"].combine_chunks()).parents(
        len(children)
    )
    return pa.table(
        {"number": children["parent"][:1], "signature": signature.to_arrow()}
    )


def _expand_candidate_pairs(
    pairs: DataFrame, child_level: DataFrame, min_percent: int
) -> DataFrame:
    """Descend one level in the dual-tree traversal, pruning child pairs that cannot match."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                Nodes.from_arrow(batch[f"{side}_node"]) for side in ("ours", "theirs")
            )
            yield batch.select(["ours", "theirs"]).filter(may_link(*sides, min_percent))

    for side in ("ours", "theirs"):
        first_child = col(side) * _UPPER_FAN_OUT
        pairs = pairs.withColumn(
            side, explode(sequence(first_child, first_child + _UPPER_FAN_OUT - 1))
        )
    pairs = pairs.where("ours <= theirs")
    for side, other_side in (("ours", "theirs"), ("theirs", "ours")):
        nodes = child_level.toDF(side, f"{side}_node")
        pairs = salted_lookup(pairs, nodes, [side], other_side).dropna(
            subset=f"{side}_node"
        )
    return pairs.mapInArrow(prune, "ours long, theirs long")


def _join_tile(tile: pa.Table, min_percent: int, count_links: bool) -> pa.Table:
    """Join a tile's two blocks by traversing their signature trees, or self-join a single block.

    Return one row per linked set, with the minimum label in its component (``root``) and the
    number of linked documents found (``degree``).
    """
    sizes, copies, labels = (
        tile[name].to_numpy() for name in ("size", "copies", "label")
    )
    unique_labels, label_idx = np.unique(labels, return_inverse=True)
    roots = np.arange(len(unique_labels))
    degrees = np.zeros(len(tile), np.int64)
    is_left = tile["block"].to_numpy() == tile["ours"][0].as_py()
    blocks = [rows for rows in map(np.flatnonzero, (is_left, ~is_left)) if len(rows)]
    leaves = Nodes.of_sets(tile)
    overlap_counter = ExactOverlapCounter(tile)
    trees = [SignatureTree(leaves.take(rows)) for rows in blocks]

    for left, right in find_candidate_leaf_pairs(trees[0], trees[-1], min_percent):
        left, right = blocks[0][left], blocks[-1][right]
        overlap = overlap_counter.between(left, right)
        is_match = 100 * overlap >= min_percent * (sizes[left] + sizes[right] - overlap)
        left, right = left[is_match], right[is_match]
        np.add.at(degrees, np.append(left, right), copies[np.append(right, left)])
        roots = union_components(roots, label_idx[left], label_idx[right])
        if len(left) and not count_links:
            for tree, rows in zip(trees, blocks):
                tree.relabel(roots[label_idx[rows]])
    links = pa.table(
        {
            "node": tile["node"],
            "root": unique_labels[roots[label_idx]],
            "degree": degrees,
        }
    )
    return links.filter(degrees > 0)
