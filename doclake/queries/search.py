"""Retrieval queries for the pending questions."""

from pyspark.sql import DataFrame, SparkSession

from doclake.operators import retrieval, vector_index
from doclake.operators.embedding import EmbeddingModel, HashingModel
from doclake.plans.indexing import publish_index, search_index
from doclake.scratch import materialize
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse


def retrieval_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the search candidates that pass each question's filters."""
    data = Snapshot(spark, data_dir)
    return retrieval.count_candidates(
        retrieval.prepare_searches(data.questions), data.corpus
    )


def topk_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's exact top-k chunks by cosine similarity, with text and citation."""
    data = Snapshot(spark, data_dir)
    entries = materialize(retrieval.get_vector_entries(data.corpus))
    hits = retrieval.cosine_search(retrieval.prepare_searches(data.questions), entries)
    return retrieval.hydrate_hits(hits, data.chunks).select(
        "query_id",
        "hit_rank",
        "chunk_id",
        "document_id",
        "score",
        "chunk_text",
        "citation_label",
    )


def topk_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's approximate top-k chunks from an index of all ready vectors."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    publish_index(warehouse, materialize(retrieval.get_vector_entries(data.corpus)))
    hits = search_index(warehouse, retrieval.prepare_searches(data.questions))
    return hits.select("query_id", "chunk_id", "hit_rank", "score")


def index_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index's recall against exact search for each question."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    searches = retrieval.prepare_searches(data.questions)
    entries = materialize(retrieval.get_vector_entries(data.corpus))
    publish_index(warehouse, entries)
    exact_hits = retrieval.cosine_search(searches, entries)
    return vector_index.compute_recall(exact_hits, search_index(warehouse, searches))


def topk_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's top-k chunks by BM25 score."""
    data = Snapshot(spark, data_dir)
    searches = retrieval.prepare_searches(data.questions)
    return retrieval.keyword_search(searches, data.chunks, data.manifest)


def topk_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's top-k chunks by fusing its vector and keyword rankings."""
    data = Snapshot(spark, data_dir)
    entries = materialize(retrieval.get_vector_entries(data.corpus))
    return retrieval.hybrid_search(
        retrieval.prepare_searches(data.questions), entries, data.corpus
    )


def search_by_text(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = HashingModel()
) -> DataFrame:
    """Embed questions and chunks from raw text and return each question's most similar chunks."""
    data = Snapshot(spark, data_dir)
    searches = retrieval.prepare_searches(data.questions)
    return retrieval.text_search(searches, data.chunks, data.manifest, model)
