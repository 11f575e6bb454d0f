"""Id bitmaps with 64-bit words: id ``n`` maps to bit ``n mod 64`` of word ``floor(n / 64)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    greatest,
    instr,
    least,
    lit,
    lpad,
    nullif,
    reverse,
    shiftleft,
    shiftright,
    when,
)

WORD_SHIFT = 6
WORD_BITS = 1 << WORD_SHIFT


def _shift(function_name: str, value: int, num_bits: Column) -> Column:
    return call_function(function_name, lit(value).cast("long"), num_bits.cast("int"))


def _offset(id_col: Column) -> Column:
    return id_col.bitwiseAND(WORD_BITS - 1)


def word_index(id_col: Column) -> Column:
    """Return the index of the word that contains the id."""
    return shiftright(id_col, WORD_SHIFT)


def id_at(word: Column, offset: Column) -> Column:
    """Return the id at the given word index and bit offset."""
    return shiftleft(word, WORD_SHIFT).bitwiseOR(offset)


def bit_mask(id_col: Column) -> Column:
    """Return a mask with only the id's bit set."""
    return _shift("shiftleft", 1, _offset(id_col))


def mask_below(id_col: Column) -> Column:
    """Return a mask with all bits below the id's bit set."""
    return bitwise_not(_shift("shiftleft", -1, _offset(id_col)))


def mask_through(id_col: Column) -> Column:
    """Return a mask with the id's bit and all lower bits set."""
    return _shift("shiftrightunsigned", -1, WORD_BITS - 1 - _offset(id_col))


def clear_bits(bits: Column, mask: Column) -> Column:
    """Clear the bits that are set in ``mask``; a null mask clears nothing."""
    return bits.bitwiseAND(bitwise_not(coalesce(mask, lit(0))))


def range_mask(word: Column, first_id: Column, last_id: Column) -> Column:
    """Return a mask of the word's ids between ``first_id`` and ``last_id``, inclusive."""
    low = greatest(first_id, id_at(word, lit(0)))
    high = least(last_id, id_at(word, lit(WORD_BITS - 1)))
    return when(low <= high, clear_bits(mask_through(high), mask_below(low))).otherwise(
        0
    )


def lowest_clear_bit(bits: Column) -> Column:
    """Return the offset of the lowest unset bit, or null if all bits are set."""
    digits = reverse(lpad(F.bin(bits), WORD_BITS, "0"))
    return nullif(instr(digits, "0"), lit(0)) - 1
