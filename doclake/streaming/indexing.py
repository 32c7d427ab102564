"""Streaming jobs that embed published chunks and update the vector index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from doclake.functions.dates import resolve_run_timestamp
from doclake.operators import vector_status
from doclake.operators.chunking import deduplicate_chunks
from doclake.operators.embedding import EmbeddingModel, HashingModel, embed_chunks
from doclake.operators.retrieval import get_chunk_facets
from doclake.plans.indexing import update_index
from doclake.relational.joins import filter_by_keys
from doclake.sources import tables
from doclake.sources.warehouse import Warehouse
from doclake.streaming.feeds import Progress, start_foreach_batch


def stream_embeddings(
    warehouse: Warehouse,
    chunks: DataFrame,
    config: Progress,
    model: EmbeddingModel = HashingModel(),
) -> StreamingQuery:
    """Embed each incoming chunk that is not yet in the embeddings table.

    Chunks are deduplicated against the table itself, so late duplicates and replayed batches are
    not embedded again. Only the buckets of the batch's documents are read.
    """

    def process_batch(batch_df: DataFrame) -> None:
        new_chunks = warehouse.unseen(tables.EMBEDDINGS, deduplicate_chunks(batch_df))
        warehouse.append(
            tables.EMBEDDINGS, embed_chunks(new_chunks, model, resolve_run_timestamp())
        )

    chunk_texts = chunks.select("chunk_id", "document_id", "chunk_index", "chunk_text")
    return start_foreach_batch(chunk_texts, process_batch, config)


def stream_index(
    warehouse: Warehouse,
    embeddings: DataFrame,
    chunks: DataFrame,
    manifest: DataFrame,
    model_name: str,
    dim: int,
    config: Progress,
) -> StreamingQuery:
    """Upsert or delete a chunk's index entry whenever its latest embedding changes.

    Streaming state holds the latest row per chunk, so an older row that arrives late neither
    overwrites an entry nor restores a deleted one. ``manifest`` supplies each entry's document
    type and date. The first batch fits the index's cells if it has none.
    """
    indexable_vector = when(
        vector_status.is_indexable(model_name, dim), col("embedding_vector")
    )
    latest_vectors = vector_status.current_vectors(
        embeddings.select(
            "chunk_id",
            "indexed_ts",
            "index_status",
            indexable_vector.alias("embedding_vector"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        indexable_df = batch_df.filter(col("embedding_vector").isNotNull()).withColumns(
            {"embedding_model": lit(model_name), "embedding_dim": lit(dim)}
        )
        chunk_facets = get_chunk_facets(
            filter_by_keys(chunks, indexable_df, "chunk_id"), manifest
        )
        update_index(warehouse, chunk_facets.join(indexable_df, "chunk_id"), batch_df)

    return start_foreach_batch(latest_vectors, process_batch, config)
