"""Bitmap encoding for sets of integers: each ``word`` of 64 consecutive integers is stored as one bigint mask.

Grouping a counter by word deduplicates its values and packs up to 64 of them into one row before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    zeroifnull,
)

WORD_BITS = 64


def bitmap_word_start(value: Column) -> Column:
    """Return the first integer of the bitmap word that contains ``value``."""
    return value - pmod(value, lit(WORD_BITS))


def bitmask_agg(value: Column) -> Column:
    """Aggregate the non-null values of a single word into a bitmask."""
    bit = call_function("shiftleft", lit(1).cast("bigint"), pmod(value, lit(WORD_BITS)))
    return zeroifnull(bit_or(bit))


def decode_bitmask(word_start: Column, mask: Column) -> Column:
    """Decode a word's bitmask into an ascending array of integers."""
    set_bits = F.filter(
        sequence(lit(0), lit(WORD_BITS - 1)), lambda bit: bit_get(mask, bit) == 1
    )
    return transform(set_bits, lambda bit: word_start + bit)


def range_starts(mask: Column) -> Column:
    """Return a mask of the lowest bit in each run of consecutive set bits."""
    return mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))


def range_ends(mask: Column) -> Column:
    """Return a mask of the highest bit in each run of consecutive set bits."""
    return mask.bitwiseAND(bitwise_not(shiftrightunsigned(mask, 1)))
