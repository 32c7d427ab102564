"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007), in built-in functions.

A sketch is the ascending array of the ``size`` smallest distinct shingle hashes of a text. One with
fewer entries holds the whole set, and what is derived from such sketches is exact. Functions that
take sketches must be told the ``size`` that they were made with.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from doclake.functions.arrays import ColumnOrName, bind_once, column
from doclake.llm.words import SHINGLE_WORDS

SKETCH_SIZE = 128

_HASH_RANGE = 2.0**63
_HEX_DIGITS = 16


def compute_sketch(
    text: ColumnOrName, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text of any length, as ``array<bigint>``; never null.

    Words lie between ASCII white space, and A to Z are lower-cased. A text with fewer than
    ``width`` words has one shingle. Null, empty and blank texts have none and give the empty
    sketch. Equal texts give equal sketches, and no row depends on another.
    """

    def shingle_hashes(words: Column) -> Column:
        count = greatest(F.size(words) - width + 1, least(F.size(words), lit(1)))
        return transform(
            array_repeat(lit(0), count),
            lambda _, at: shiftrightunsigned(
                xxhash64(*(get(words, at + step) for step in range(width))), 1
            ),
        )

    spaced = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + "\t\n\v\f\r",
        string.ascii_lowercase + "     ",
    )
    words = array_remove(split(spaced, " "), "")
    return _bottom_k(
        bind_once(transform(words, lambda word: xxhash64(word)), shingle_hashes), size
    )


def merge_sketches(
    left: ColumnOrName, right: ColumnOrName, size: int = SKETCH_SIZE
) -> Column:
    """The sketch of the union of two shingle sets.

    Parts of a text that overlap by ``width - 1`` words merge into exactly the whole text's sketch.
    """
    return _bottom_k(concat(left, right), size)


def merge_sketches_by_key(
    parts: DataFrame,
    key: str,
    sketches: ColumnOrName = "sketch",
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """One merged ``sketch`` for each value of ``key``, null included, over groups of any size.

    Each task passes on only its ``size`` smallest hashes for a key.
    """
    place = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    return (
        parts.select(col(key).alias("key"), explode_outer(sketches).alias("hash"))
        .distinct()
        .withColumn("place", place)
        .filter(col("place") <= size)
        .groupBy(col("key").alias(key))
        .agg(sort_array(collect_list("hash")).alias("sketch"))
    )


def estimate_distinct_count(hashes: ColumnOrName, size: int = SKETCH_SIZE) -> Column:
    """An unbiased estimate of the distinct shingles, with a relative error of ``size ** -0.5``."""
    return bind_once(
        hashes,
        lambda bound: when(F.size(bound) < size, F.size(bound)).otherwise(
            (size - 1) * _HASH_RANGE / bound[size - 1]
        ),
    )


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, size: int = SKETCH_SIZE
) -> Column:
    """The estimated Jaccard similarity, from 0 to 1. Two empty sets are alike."""
    return _overlap_ratio(left, right, size, of_union=True)


def estimate_containment(
    part: ColumnOrName, whole: ColumnOrName, size: int = SKETCH_SIZE
) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has, from 0 to 1.

    An empty part is contained in everything. The result is null if the whole is so much larger
    that its sketch says nothing about any shingle of the part.
    """
    return _overlap_ratio(part, whole, size, of_union=False)


def to_hex(hashes: ColumnOrName) -> Column:
    """A sketch as text, with 16 lower-case digits for each hash."""
    digits = transform(hashes, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0"))
    return lower(array_join(digits, ""))


def from_hex(text: ColumnOrName) -> Column:
    digits = regexp_extract_all(text, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(digits, lambda value: conv(value, 16, 10).cast("long"))


def with_fingerprints(
    docs: DataFrame,
    text: ColumnOrName = "text",
    prefix: str = "",
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """Add ``sketch``, ``fingerprint`` (as text) and ``n_shingles`` (estimated), after ``prefix``.

    Needs no shuffle, and keeps every row, repeated or not. See ``sketch`` for odd texts.
    """
    name = f"{prefix}sketch"
    return docs.withColumn(name, compute_sketch(text, size)).withColumns(
        {
            f"{prefix}fingerprint": to_hex(name),
            f"{prefix}n_shingles": estimate_distinct_count(name, size),
        }
    )


def _bottom_k(hashes: Column, size: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, size)


def _overlap_ratio(
    left: ColumnOrName, right: ColumnOrName, size: int, of_union: bool
) -> Column:
    """Both sets are known in full up to the smaller last hash of the sketches that were cut off."""

    def share(pair: Column) -> Column:
        hashes = array_union(pair.left, pair.right) if of_union else pair.left
        horizon = least(
            get(pair.left, size - 1), get(pair.right, size - 1), lit(2**63 - 1)
        )
        known = bind_once(
            horizon,
            lambda limit: F.size(F.filter(hashes, lambda value: value <= limit)),
        )
        is_empty = F.size(pair.left) + (F.size(pair.right) if of_union else 0) == 0
        shared = F.size(array_intersect(pair.left, pair.right))
        return when(is_empty, 1.0).otherwise(try_divide(shared, known))

    return bind_once(
        struct(column(left).alias("left"), column(right).alias("right")), share
    )
