"""Operators for logged requests and the chunks they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    first,
    lit,
    posexplode_outer,
    struct,
    when,
)

from doclake.functions.arrays import collect_in_order, element_count, distinct_strings
from doclake.operators.chunking import deduplicate_chunks
from doclake.relational.joins import StoredLookup, salted_join
from doclake.relational.keyed import repartition_across_tasks


def deduplicate_requests(query_log: DataFrame) -> DataFrame:
    """Keep one row per ``query_id``; rows with the same id are assumed to be identical."""
    return query_log.dropDuplicates(["query_id"])


def strategy() -> Column:
    return coalesce("retrieval_strategy", lit("unknown"))


def valid_latency() -> Column:
    return when(col("latency_ms") >= 0, col("latency_ms"))


def valid_rating() -> Column:
    return when(col("feedback_rating").between(1, 5), col("feedback_rating"))


def is_empty_retrieval() -> Column:
    return element_count("retrieved_chunk_ids") == 0


def explode_chunk_ids(df: DataFrame, ids_col: str = "retrieved_chunk_ids") -> DataFrame:
    """Explode ``ids_col`` into ``chunk_id`` rows, to detect hot keys without deduplicating first."""
    return df.select(explode_outer(ids_col).alias("chunk_id"))


def join_retrieved_chunks(query_log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join each request to the distinct published chunks it retrieved, with both sides' columns."""
    retrievals = (
        deduplicate_requests(query_log)
        .withColumn("chunk_id", explode(distinct_strings("retrieved_chunk_ids")))
        .drop("retrieved_chunk_ids")
    )
    published = deduplicate_chunks(chunks)
    return salted_join(
        retrievals,
        published,
        "chunk_id",
        by="query_id",
        like=explode_chunk_ids(query_log),
    )


def with_passages(
    df: DataFrame,
    key: str,
    ids_col: str,
    chunks: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate by ``key`` and add ``passages``, a struct of chunk columns per id in ``ids_col``.

    Each struct has a 1-based ``position`` and ``is_published``, which is false for null and
    unknown ids. The input row is attached only to its first id, so it is not duplicated in the
    shuffle, and each group holds a single row's ids. Chunks are filtered to the referenced ids at
    scan time; ``like`` can provide a cheaper source of those ids and may be a superset.
    """
    is_first = coalesce("index", lit(0)) == 0
    exploded = (
        df.dropDuplicates([key])
        .select("*", posexplode_outer(ids_col).alias("index", "chunk_id"))
        .select(
            key, "index", "chunk_id", when(is_first, struct(*df.columns)).alias("row")
        )
    )
    like = explode_chunk_ids(df, ids_col) if like is None else like
    reference_counts = StoredLookup(like.groupBy("chunk_id").count(), "chunk_id")
    published = deduplicate_chunks(reference_counts.matching(chunks)).withColumn(
        "is_published", lit(True)
    )
    passage = struct(
        (col("index") + 1).alias("position"),
        col("is_published").isNotNull().alias("is_published"),
        *chunks.columns,
    )
    passages = collect_in_order("index", when(col("index").isNotNull(), passage))
    joined = salted_join(
        exploded,
        published,
        "chunk_id",
        "left",
        by=key,
        like=reference_counts.rows,
        counted="count",
    )
    # Repartition by a hash of the key to force a shuffle. With the key itself, Spark would reuse
    # the few partitions it chose before the chunk text was joined in.
    return (
        repartition_across_tasks(joined.withColumn("hashed", F.hash(key)), "hashed")
        .groupBy("hashed", key)
        .agg(first("row", ignorenulls=True).alias("row"), passages.alias("passages"))
        .select("row.*", "passages")
    )
