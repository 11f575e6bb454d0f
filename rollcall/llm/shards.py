"""Shard the distinct texts of a corpus by size and find the keys shared between texts.

Most shingles in a corpus occur only once. To find the rest, each shard sends every distinct key
once to the task that owns its key range, and gets back only the keys found in multiple texts.
As with any partial aggregation, even a hot key in a third of all documents costs just one entry
per shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    left,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.llm.arrays import find, counts_to_offsets, row_sums, run_starts
from rollcall.llm.batches import (
    to_list_array,
    flatten_list_array,
    map_batches,
    text_chunks,
)
from rollcall.llm.staging import deduplicate_by_key, store
from rollcall.operators.joins import salted_lookup
from rollcall.session import get_task_count

SHARD_BYTES = 8 << 20

# Estimated per-row overhead in a shard, excluding the text.
_ROW_BYTES = 64

# Maps a chunk of texts to their 64-bit keys, flattened in text order, and the key count per text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def content_digest(content: Column) -> Column:
    """Return a 128-bit digest (truncated SHA-256) of a string or binary column."""
    return unhex(left(sha2(content, 256), lit(32)))


def repartition_round_robin(df: DataFrame, group_id_column: str) -> DataFrame:
    """Assign numbered groups to partitions round-robin. Hash partitioning would give some tasks
    several times as many groups as others."""
    return df.repartitionById(get_task_count(df.sparkSession), group_id_column)


@dataclass(frozen=True)
class _KeyPartitioner:
    """Partitions keys into ``parts`` ranges and encodes each as a ``width``-byte range offset.

    With four bytes, roughly one key in several thousand collides with another.
    """

    parts: int
    width: int

    @property
    def _span(self) -> int:
        return min(1 << 8 * self.width, (1 << 63) // self.parts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return keys % (self.parts * self._span)

    def split(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        partition_ids, offsets = np.divmod(slots, self._span)
        return partition_ids.astype(np.int32), offsets.astype(f"i{self.width}")

    def join(self, partition_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return partition_ids.astype(np.uint64) * self._span + offsets.view(
            f"u{self.width}"
        )


@dataclass(frozen=True)
class SharedKeys:
    """Corpus-wide statistics for the keys of one shard that occur in multiple texts."""

    space: _KeyPartitioner
    slots: np.ndarray
    holders: np.ndarray
    first_ids: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shared key's index in ``keys`` and in ``holders`` / ``first_ids``."""
        positions = find(self.slots, self.space.slots(keys))
        shared_indices = np.flatnonzero(positions >= 0)
        return shared_indices, positions[shared_indices]


@dataclass(frozen=True)
class ShardedTexts:
    """A corpus deduplicated by content and split into shards.

    ``docs`` maps each ``doc_id`` to its ``text``, and ``members`` maps it to its ``digest``.
    ``texts`` has one row per digest: ``shard``, the minimum ``doc_id``, ``copies`` and ``text``.
    """

    docs: DataFrame
    members: DataFrame
    texts: DataFrame
    shards: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "ShardedTexts":
        """Shard ``docs``, treating null text as empty. ``deduplicate_by_key`` makes IDs unique."""
        typed_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        docs = deduplicate_by_key(typed_df, "doc_id")
        hashed_df = docs.fillna("").withColumn("digest", content_digest(col("text")))
        row_bytes = (octet_length("text") + _ROW_BYTES).alias("bytes")
        members = store(hashed_df.select("doc_id", "digest", row_bytes), "members")
        total_bytes = members.agg(F.sum("bytes")).first()[0] or 0
        num_tasks = get_task_count(docs.sparkSession)
        num_shards = num_tasks * (total_bytes // (num_tasks * shard_bytes) + 1)
        merged_schema = "digest binary, doc_id long, copies long, text string"
        merged_df = map_batches(hashed_df, _merge_duplicates, merged_schema)
        sharded_df = merged_df.withColumn(
            "shard", pmod(xxhash64("digest"), lit(num_shards)).cast("int")
        )
        texts = (
            repartition_round_robin(sharded_df, "shard")
            .groupBy("shard", "digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.sum("copies").alias("copies"),
                any_value("text", ignoreNulls=True).alias("text"),
            )
        )
        return cls(docs, members.drop("bytes"), texts, num_shards)

    def spread_to_members(self, per_text_df: DataFrame) -> DataFrame:
        """Join the columns of ``per_text_df`` back to every ``doc_id`` on ``digest``."""
        return salted_lookup(self.members, per_text_df, ["digest"], "doc_id").drop(
            "digest"
        )


def _merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one row per digest. Once a text repeats within a batch, the
    task's later batches count it but emit null text, so it is shuffled about once per task.
    """
    hot_digests = pa.array([], pa.binary())
    for batch in batches:
        indexed = pa.table(batch).append_column("row", pa.array(np.arange(len(batch))))
        groups = indexed.group_by("digest", use_threads=False)
        merged = groups.aggregate([("doc_id", "min"), ("row", "count"), ("row", "min")])
        digests = merged["digest"].combine_chunks()
        copies = merged["row_count"]
        already_emitted = pc.is_in(digests, hot_digests).to_numpy(zero_copy_only=False)
        hot_digests = pa.concat_arrays(
            [hot_digests, digests.filter(~already_emitted & (copies.to_numpy() > 1))]
        )
        texts = indexed["text"].take(
            pa.array(merged["row_min"].to_numpy(), mask=already_emitted)
        )
        columns = [digests, merged["doc_id_min"], copies, texts]
        yield from pa.table(
            columns, ["digest", "doc_id", "copies", "text"]
        ).to_batches()


def map_with_shared_keys(
    texts: DataFrame,
    num_shards: int,
    extract_keys: KeyExtractor,
    map_chunk: Callable[[pa.RecordBatch, SharedKeys], dict],
    output_schema: str,
    key_bytes: int = 4,
    with_first_ids: bool = False,
) -> DataFrame:
    """Count the texts containing each key, then apply ``map_chunk`` to every chunk of every shard.

    ``map_chunk`` returns the columns of ``output_schema`` by name. Keys that collide in a slot are
    treated as one key across all texts, so frequencies may be overestimated but are never
    underestimated. The texts are shuffled once, and both passes reuse that shuffle.
    """
    partitioner = _KeyPartitioner(num_shards, key_bytes)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)
    key_type = {4: "int", 8: "long"}[key_bytes]

    def build_counts_schema(count_type: str) -> str:
        array_fields = f"keys array<{key_type}>, holders array<{count_type}>, first_ids array<long>"
        return f"shard int, part int, {array_fields}"

    def count_keys(shard: pa.Table) -> pa.Table:
        return _count_shard_keys(shard, extract_keys, partitioner, with_first_ids)

    def map_shard(shard: pa.Table, key_counts: pa.Table) -> pa.Table:
        key_counts = key_counts.sort_by("part")
        key_offsets, sizes = flatten_list_array(key_counts["keys"])
        slots = partitioner.join(
            np.repeat(key_counts["part"].to_numpy(), sizes), key_offsets
        )
        text_counts, first_ids = (
            flatten_list_array(key_counts[name])[0] for name in ("holders", "first_ids")
        )
        shared_keys = SharedKeys(partitioner, slots, text_counts, first_ids)
        results = [
            pa.record_batch(map_chunk(batch[chunk], shared_keys), arrow_schema)
            for batch in shard.to_batches()
            for chunk in text_chunks(batch["text"])
        ]
        return pa.Table.from_batches(results, arrow_schema)

    partial_counts_df = texts.groupBy("shard").applyInArrow(
        count_keys, build_counts_schema("int")
    )
    total_counts_df = (
        repartition_round_robin(partial_counts_df, "part")
        .groupBy("part")
        .applyInArrow(_aggregate_key_counts, build_counts_schema("long"))
    )
    cogrouped = texts.groupBy("shard").cogroup(
        repartition_round_robin(total_counts_df, "shard").groupBy("shard")
    )
    return cogrouped.applyInArrow(map_shard, schema)


def _count_shard_keys(
    shard: pa.Table,
    extract_keys: KeyExtractor,
    partitioner: _KeyPartitioner,
    with_first_ids: bool,
) -> pa.Table:
    """Count the shard's texts containing each distinct key, returning one row per key partition."""
    extracted = [
        extract_keys(shard["text"][chunk]) for chunk in text_chunks(shard["text"])
    ]
    keys, sizes = map(np.concatenate, zip(*extracted))
    slots = partitioner.slots(keys)
    order = np.argsort(slots, kind="stable")
    slots = slots[order]
    doc_ids = np.repeat(shard["doc_id"].to_numpy(), sizes)[order]
    distinct_indices = run_starts(slots, doc_ids)
    slots = slots[distinct_indices]
    doc_ids = doc_ids[distinct_indices]
    slot_starts = run_starts(slots)
    partition_ids, key_offsets = partitioner.split(slots[slot_starts])
    partition_starts = run_starts(partition_ids)
    partition_sizes = np.diff(partition_starts, append=len(partition_ids))
    first_ids = (
        np.minimum.reduceat(doc_ids, slot_starts) if with_first_ids else doc_ids[:0]
    )
    return pa.table(
        {
            "shard": np.full(
                len(partition_starts), shard["shard"][0].as_py(), np.int32
            ),
            "part": partition_ids[partition_starts],
            "keys": to_list_array(key_offsets, partition_sizes),
            "holders": to_list_array(
                np.diff(slot_starts, append=len(slots)).astype(np.int32),
                partition_sizes,
            ),
            "first_ids": to_list_array(first_ids, partition_sizes * with_first_ids),
        }
    )


def _aggregate_key_counts(questions: pa.Table) -> pa.Table:
    """Sum one key partition's partial counts and return the totals for each shard's shared keys."""
    keys, sizes = flatten_list_array(questions["keys"])
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(
        totals, inverse, flatten_list_array(questions["holders"])[0].astype(np.int64)
    )
    is_shared = totals[inverse] > 1
    shared_per_shard = row_sums(is_shared, counts_to_offsets(sizes))
    first_ids = questions["first_ids"]
    if len(doc_ids := flatten_list_array(first_ids)[0]):
        min_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, inverse, doc_ids)
        first_ids = to_list_array(min_ids[inverse[is_shared]], shared_per_shard)
    list_arrays = [
        to_list_array(values[is_shared], shared_per_shard)
        for values in (keys, totals[inverse])
    ]
    columns = [questions["shard"], questions["part"], *list_arrays, first_ids]
    return pa.table(columns, questions.column_names).filter(shared_per_shard > 0)
