"""Connected components of a banded graph, whose edges only connect nearby ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, shiftright

from rollcall.sources.storage import materialize

_BLOCK_BITS = 16


def _block_of(column: str, shift: int) -> Column:
    return shiftright(column, shift) if shift < 64 else lit(0)


def _label_block_components(links: pa.Table) -> pa.Table:
    """Label each id in a block with the minimum id of its component within that block."""
    ids, endpoints = np.unique(
        [links["low"].to_numpy(), links["high"].to_numpy()], return_inverse=True
    )
    low, high = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[low] != root[high]).any():
        min_root, max_root = np.sort([root[low], root[high]], axis=0)
        np.minimum.at(root, max_root, min_root)
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"id": ids, "root": ids[root]})


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(col("id").alias(column), col("root").alias("_root"))
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def banded_components(links: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Return every linked ``id`` with the minimum id of its component as ``root``.

    ``links`` is an edge list whose columns ``low`` and ``high`` may differ only by a small
    constant. Each block of consecutive ids is solved in its own task. The few cross-block
    edges then form a much smaller graph, solved recursively with blocks that are wider by the
    same factor. No task receives more than one block's worth of edges, and a path of any
    length needs at most four levels with the default block size.
    """

    def find_roots(edges: DataFrame, shift: int) -> DataFrame:
        edges = materialize(edges, "links")
        low_block = _block_of("low", shift)
        high_block = _block_of("high", shift)
        edges_with_block = edges.withColumn("block", low_block)
        intra_block = edges_with_block.where(low_block == high_block).groupBy("block")
        roots = intra_block.applyInArrow(_label_block_components, "id long, root long")
        cross_block = edges.where(low_block != high_block)
        if cross_block.isEmpty():
            return roots
        endpoints = cross_block.select(explode(array("low", "high")).alias("id"))
        roots = roots.unionByName(endpoints.withColumn("root", col("id")))
        roots = materialize(
            roots.groupBy("id").agg(F.min("root").alias("root")), "roots"
        )
        contracted_edges = _relabel(
            _relabel(cross_block, "low", roots), "high", roots
        ).distinct()
        return _relabel(roots, "root", find_roots(contracted_edges, shift + block_bits))

    return find_roots(links.select("low", "high"), block_bits).select("id", "root")
