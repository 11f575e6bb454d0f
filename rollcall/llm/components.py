"""Compute the connected components of a graph given as an edge list of ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from rollcall.llm.arrays import union_components
from rollcall.llm.staging import store
from rollcall.operators.joins import lookup

# Limit on the edges a task buffers in memory, and the approximate number assigned to each task.
EDGES_PER_TASK = 1 << 20


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into ``(node, parent)`` stars, preserving connectivity."""
    max_edges = EDGES_PER_TASK

    def build_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        ]
        ids, inverse = np.unique(endpoints, return_inverse=True)
        parents = ids[union_components(np.arange(len(ids)), *inverse.reshape(2, -1))]
        return pa.record_batch(
            {"node": ids[ids != parents], "parent": parents[ids != parents]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    return edges.mapInArrow(contract_partition, "node long, parent long")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum id in its component. Root nodes are omitted.

    ``input_edges`` must have two columns of non-null ids. Each iteration repoints every node from
    its minimum parent to that parent's own, and connects its other parents to the minimum one.
    This halves path lengths until only star graphs remain. High-degree nodes only pass through
    partial aggregations and salted or broadcast joins, which avoids skew. Every iteration is
    materialized, so losing an executor only recomputes part of one iteration.
    """
    edges = store(_contract_edges(input_edges), "links")
    parallelism = input_edges.sparkSession.sparkContext.defaultParallelism
    while True:
        n_partitions = max(parallelism, edges.count() // EDGES_PER_TASK)
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("root"))
        min_parents = store(min_parents.coalesce(n_partitions), "parents")
        joined = lookup(edges, min_parents, ["node"], "parent")
        joined = lookup(joined, min_parents.toDF("parent", "above"), ["parent"], "node")
        is_min_parent = col("parent") == col("root")
        if joined.where(~is_min_parent | col("above").isNotNull()).isEmpty():
            return min_parents
        src = when(is_min_parent, col("node")).otherwise(col("root"))
        next_edges = joined.select(
            src.alias("lower"), coalesce("above", "parent").alias("upper")
        )
        edges = store(
            _contract_edges(next_edges.distinct().coalesce(n_partitions)), "links"
        )


def with_root(df: DataFrame, key: str, roots: DataFrame, output_col: str) -> DataFrame:
    """Add the component root of each row's ``key``, defaulting to the key if not in ``roots``."""
    joined = df.join(roots.toDF(key, output_col), key, "left")
    return joined.withColumn(output_col, coalesce(output_col, key))
