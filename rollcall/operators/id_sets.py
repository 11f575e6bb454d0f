"""Exact id sets stored as bitmaps: rows of ``word`` and ``bits``, with 64 ids per row.

Account ids are dense and stored in crawl order, so packing them makes a shuffle up to 64 times
smaller. Duplicates are removed on the map side, and a large group is distributed across the
cluster by word. Sparse ids need no more rows than a plain distinct would.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    coalesce,
    col,
    explode,
    getbit,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_subtract,
    when,
)

from rollcall.functions.bitmaps import (
    WORD_BITS,
    bit_mask,
    mask_below,
    id_at,
    range_mask,
    word_index,
)
from rollcall.functions.integers import LONG_MAX, div
from rollcall.operators.ordering import add_running_total
from rollcall.operators.ranges import explode_range
from rollcall.session import get_task_count

ALL_ROWS = None

# Words are partitioned in contiguous blocks of 2**8, which keeps neighbouring ids together.
_RUN_BITS = 8


def pack_ids(rows: DataFrame, *keys: str | Column, id_column: str = "id") -> DataFrame:
    """Pack the distinct ids of each group into a bitmap."""
    value = col(id_column)
    return rows.groupBy(*keys, word_index(value).alias("word")).agg(
        bit_or(bit_mask(value)).alias("bits")
    )


def pack_ranges(ranges: DataFrame) -> DataFrame:
    """Pack each ``first_id`` to ``last_id`` range into bitmap words, repeating other columns."""
    first, last = col("first_id"), col("last_id")
    words = explode_range(ranges, "word", word_index(first), word_index(last))
    return words.withColumn("bits", range_mask(col("word"), first, last))


def unpack_ids(bitmap: DataFrame) -> DataFrame:
    """Explode a bitmap into one row per set bit, adding its ``id``."""
    return (
        bitmap.withColumn("_offset", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .where(getbit("bits", "_offset") == 1)
        .withColumn("id", id_at(col("word"), col("_offset")))
        .drop("_offset")
    )


def set_size(bits: str | Column = "bits") -> Column:
    """Return an aggregate expression for the cardinality of a group's bitmap."""
    return coalesce(F.sum(F.bit_count(bits)), lit(0))


def count_ids(rows: DataFrame, *keys: str, **counts: Column | None) -> DataFrame:
    """Count distinct ids per group, in one pass for any number of conditions.

    Each keyword names an output column and gives the condition that at least one of an id's rows
    must meet, or ``ALL_ROWS``.
    """
    bit = bit_mask(col("id"))
    aggregations = [
        bit_or(bit if condition is ALL_ROWS else when(condition, bit)).alias(name)
        for name, condition in counts.items()
    ]
    bitmaps = rows.groupBy(*keys, word_index(col("id"))).agg(*aggregations)
    return bitmaps.groupBy(*keys).agg(*(set_size(name).alias(name) for name in counts))


def rank_ids(bitmap: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``id`` with its zero-based ascending ``rank``, and the total number of ids."""
    bit_count = F.bit_count("bits")
    cumulative, total = add_running_total(
        bitmap.select("word", "bits"), ["word"], "through", bit_count
    )
    rank_in_word = F.bit_count(col("bits").bitwiseAND(mask_below(col("id"))))
    rank = col("through") - bit_count + rank_in_word
    # AQE would size the partitions by the packed words rather than by the unpacked ids.
    repartitioned = cumulative.repartition(
        get_task_count(bitmap.sparkSession), shiftright("word", _RUN_BITS)
    )
    return unpack_ids(repartitioned).select("id", rank.alias("rank")), total


def stretches(bitmap: DataFrame) -> DataFrame:
    """Return the ``first_id`` and ``last_id`` of each maximal range of consecutive ids in a set.

    A boundary is an id whose membership differs from that of the previous id. In ascending order,
    boundaries alternately open and close ranges, so a range of any length needs only two rows.
    """
    bits, word = col("bits"), col("word")
    in_word = struct(
        word.alias("word"), bits.bitwiseXOR(shiftleft(bits, 1)).alias("bits")
    )
    carry = struct(
        (word + 1).alias("word"), shiftrightunsigned(bits, WORD_BITS - 1).alias("bits")
    )
    boundaries = (
        bitmap.select(inline(array(in_word, carry)))
        .where(bits != 0)
        .groupBy("word")
        .agg(bit_xor(bits).alias("bits"))
        .where(bits != 0)
    )
    ranked, _ = rank_ids(boundaries)
    is_start = col("rank") % 2 == 0
    # The boundary after the maximum 64-bit id wraps around to the minimum.
    previous_id = coalesce(try_subtract("id", lit(1)), lit(LONG_MAX))
    return (
        ranked.groupBy(div(col("rank"), 2).alias("stretch"))
        .agg(
            F.max(when(is_start, col("id"))).alias("first_id"),
            F.max(when(~is_start, previous_id)).alias("last_id"),
        )
        .drop("stretch")
    )
