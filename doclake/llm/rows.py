"""Helpers for per-row random values and for joining results to rows with arbitrary column names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

from doclake.functions.arrays import ColumnOrName
from doclake.relational.joins import StoredLookup


def deterministic_uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / 2.0**53


def in_few_parts(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition per core to avoid writing ids and counts as many small files."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def lookup_texts(requested_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the maximum ``text`` per requested ``doc_id``, possibly with a few false positives."""
    id_lookup = StoredLookup(
        in_few_parts(requested_df.select("doc_id").distinct()), "doc_id"
    )
    candidates_df, _ = id_lookup.sift(docs.select("doc_id", "text"))
    return candidates_df.groupBy("doc_id").agg(F.max("text").alias("text"))


def join_texts(requested_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of ``requested_df`` to the maximum ``text`` for its ``doc_id``."""
    return lookup_texts(requested_df, docs).join(requested_df, "doc_id")


def pack_rows(rows: DataFrame, **keys: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside ``keys`` to avoid column name collisions."""
    return rows.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def beside(rows: DataFrame, results_df: DataFrame, **keys: Column) -> DataFrame:
    """Pack ``rows`` and left join them to ``results_df`` on ``keys``.

    If the results are too large to broadcast, the rows that may have a match are shuffled.
    """
    return StoredLookup(results_df, list(keys)).beside(pack_rows(rows, **keys))


def unpack_rows(rows: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Restore the packed columns. Each output replaces the same-named column or is appended."""
    new_cols = dict(outputs)
    names = rows.schema["row"].dataType.names
    unpacked_cols = [
        new_cols.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return rows.select(
        *unpacked_cols, *(value.alias(name) for name, value in new_cols.items())
    )
