"""Select the latest stored embeddings, check their health and plan reindexing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from doclake.functions import vectors
from doclake.operators.chunking import deduplicate_chunks
from doclake.relational.keyed import latest_per_key


def current_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each chunk's latest row by ``indexed_ts``, even if only an older row is valid."""
    return latest_per_key(embeddings, "chunk_id", "indexed_ts")


def with_norm(embeddings: DataFrame) -> DataFrame:
    """Add ``vector_norm``; null unless the vector is finite."""
    norm = when(vectors.is_finite("embedding_vector"), vectors.norm("embedding_vector"))
    return embeddings.withColumn("vector_norm", norm)


def is_indexable(model: str, dim: int) -> Column:
    """Check for a ready or pending row of ``model`` with a finite, nonzero vector of size ``dim``."""
    is_eligible = (
        (col("embedding_model") == model)
        & col("index_status").isin("ready", "pending")
        & _is_usable(dim)
    )
    return coalesce(is_eligible, lit(False))


def check_vector_health(embeddings: DataFrame) -> DataFrame:
    """Return the dimension, norm and health ``verdict`` of each chunk's latest vector.

    Metrics are computed before selecting the latest row, so no vectors are shuffled.
    """
    vector = col("embedding_vector")
    verdict = (
        when(vector.isNull(), "no_vector")
        .when(~col("embedding_dim").eqNullSafe(array_size(vector)), "wrong_length")
        .when(~vectors.is_finite(vector), "not_finite")
        .when(vectors.peak(vector) == 0, "zero")
        .otherwise("ok")
    )
    metrics = with_norm(embeddings).select(
        "chunk_id",
        "embedding_model",
        "index_status",
        array_size(vector).alias("actual_dim"),
        "vector_norm",
        verdict.alias("verdict"),
        "indexed_ts",
    )
    return current_vectors(metrics).drop("indexed_ts")


def build_reindex_plan(
    chunks: DataFrame, embeddings: DataFrame, model: str, dim: int
) -> DataFrame:
    """Return the published chunks to re-embed for ``model``, with the first applicable reason."""
    invalid_reason = (
        when(~col("embedding_model").eqNullSafe(model), "other_model")
        .when(~col("index_status").eqNullSafe("ready"), "not_ready")
        .when(~(col("embedding_dim").eqNullSafe(dim) & _is_usable(dim)), "bad_vector")
    )
    latest_embeddings = current_vectors(
        embeddings.select(
            "chunk_id", "embedding_model", "indexed_ts", invalid_reason.alias("fault")
        )
    )
    reason = coalesce(
        when(col("indexed_ts").isNull(), "missing"),
        "fault",
        when(col("indexed_ts") < col("gold_created_ts"), "stale"),
    )
    return (
        deduplicate_chunks(chunks)
        .join(latest_embeddings, "chunk_id", "left")
        .select(
            "chunk_id",
            "document_id",
            reason.alias("reason"),
            "embedding_model",
            "indexed_ts",
        )
        .filter(col("reason").isNotNull())
    )


def _is_usable(dim: int) -> Column:
    return vectors.is_sound("embedding_vector") & (
        array_size("embedding_vector") == dim
    )
