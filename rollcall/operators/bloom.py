"""A Bloom filter of ids, stored as a DataFrame so it can outgrow a single machine's memory.

An id hashes to one block of four 64-bit words and sets two bits in each. Building is an
aggregation by block and probing is a join on it; the filter is never collected or explicitly
broadcast.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rollcall.functions.bitmaps import WORD_SHIFT, bit_mask

# Sixteen bits per id, for a false positive rate of about 0.2%.
_IDS_PER_BLOCK = 16
_WORD_COLUMNS = tuple(f"word_{index}" for index in range(4))


def _block(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).alias("block")


def _bit_mask(index: int) -> Column:
    hashed = xxhash64("id", lit(index))
    return bit_mask(hashed).bitwiseOR(bit_mask(shiftright(hashed, WORD_SHIFT)))


def build_filter(df: DataFrame) -> DataFrame:
    """Build a Bloom filter on the ``id`` column; every row stores the block count in ``blocks``."""
    distinct_count = df.agg(approx_count_distinct("id")).first()[0]
    num_blocks = distinct_count // _IDS_PER_BLOCK + 1
    words = (
        bit_or(_bit_mask(index)).alias(name) for index, name in enumerate(_WORD_COLUMNS)
    )
    return (
        df.groupBy(_block(num_blocks))
        .agg(*words)
        .withColumn("blocks", lit(num_blocks).cast("long"))
    )


def probe_filter(bloom: DataFrame, ids: DataFrame, output_column: str) -> DataFrame:
    """Add a membership flag to distinct ``ids``; false means the id is definitely absent."""
    metadata = bloom.select("blocks").first()
    if metadata is None:
        return ids.withColumn(output_column, lit(False))
    hits = (
        col(word).bitwiseAND(_bit_mask(index)) == _bit_mask(index)
        for index, word in enumerate(_WORD_COLUMNS)
    )
    probed = ids.select("*", _block(metadata.blocks)).join(bloom, "block", "left")
    return probed.select(
        *ids.columns, coalesce(reduce(and_, hits), lit(False)).alias(output_column)
    )
