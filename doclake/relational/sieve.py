"""A Bloom filter over join keys, in built-in functions and of bounded size.

All the bits of a key lie in one 64-bit word (Putze, Sanders and Singler, 2007), so a row is tested
with a single lookup. The filter takes two bytes a key at most, where a broadcast join takes dozens.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from doclake.functions.arrays import collect_in_order
from doclake.scratch import materialize

MAX_BITS = 8 * 32 * 1024 * 1024
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 2

_NUM_HASH_PROBES = 4
_WORDS_PER_BLOCK = 512


def sift(
    scanned: DataFrame, stored: DataFrame, keys: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Part ``scanned``, without a shuffle, into the rows whose key may be ``stored`` and the rest.

    The ``keys`` must have the same types on both sides. About one in 200 of the keys that are not
    stored passes too, and more once the filter has reached ``MAX_BITS``. When it would be too full
    to hold back half of them, none is built and all rows pass.
    """
    count = stored.count()
    if count * MIN_BITS_PER_KEY > MAX_BITS:
        return scanned, scanned.limit(0)
    words = max(math.ceil(min(count * BITS_PER_KEY, MAX_BITS) / 64), 1)
    hashed = xxhash64(*keys)
    word = shiftrightunsigned(hashed, 6 * _NUM_HASH_PROBES) % words
    mask = _bit_mask(hashed)
    blocks = materialize(
        stored.select(word.alias("word"), mask.alias("bits"))
        .union(stored.sparkSession.range(words).withColumn("bits", lit(0)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(_block(col("word")).alias("_block"))
        .agg(collect_in_order("word", "bits").alias("_words"))
    )
    tested = scanned.join(broadcast(blocks), _block(word) == col("_block"))
    passes = (
        col("_words")[(word % _WORDS_PER_BLOCK).cast("int")].bitwiseAND(mask) == mask
    )
    return tested.filter(passes).drop(*blocks.columns), tested.filter(~passes).drop(
        *blocks.columns
    )


def _block(word: Column) -> Column:
    return floor(word / _WORDS_PER_BLOCK)


def _bit_mask(hashed: Column) -> Column:
    """One bit for each of the hash's lowest groups of six bits."""
    places = (
        shiftright(hashed, 6 * probe).bitwiseAND(63)
        for probe in range(_NUM_HASH_PROBES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), at.cast("int")) for at in places
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
