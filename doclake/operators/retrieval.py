"""Exact batch retrieval: cosine, BM25 keyword, hybrid and raw-text search.

Query filters are always applied before ranking. Results are ordered by score, then by chunk id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    log1p,
    min_by,
    size,
    struct,
    transform,
    when,
)

from doclake.functions import labels, text, vectors
from doclake.functions.arrays import collect_in_order, empty_string_array, value_counts
from doclake.operators import metadata, tiles
from doclake.operators.chunking import deduplicate_chunks, with_document_fields
from doclake.operators.embedding import EmbeddingModel, embed
from doclake.operators.manifest import get_current_rows
from doclake.operators.vector_status import current_vectors
from doclake.relational.joins import filter_by_keys, salted_join
from doclake.scratch import materialize, materialize_with_metric
from doclake.sources.inputs import Corpus

DEFAULT_TOP_K = 5
# BM25 saturation and length normalization (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75
# List depth and rank offset of reciprocal rank fusion (Cormack et al., 2009).
FUSION_DEPTH = 50
RRF_RANK_CONSTANT = 60

# Filterable chunk columns, and the columns that must match for two vectors to be comparable.
FACETS = ("business_unit", "sensitivity_level", "doc_type", "effective_date")
EMBEDDING_SPACE_KEY = ("embedding_model", "embedding_dim")

_CHUNK_LABEL_COLUMNS = ("chunk_id", "document_id", "business_unit", "sensitivity_level")


def prepare_searches(questions: DataFrame, levels: Column | None = None) -> DataFrame:
    """Add ``k`` and the ``levels`` to search (default: all up to the query's sensitivity level)."""
    return questions.withColumns(
        {
            "k": coalesce("top_k", lit(DEFAULT_TOP_K)),
            "levels": (
                labels.levels_up_to("sensitivity_level") if levels is None else levels
            ),
        }
    )


def filter_vector_searches(searches: DataFrame) -> DataFrame:
    """Keep searches with a finite, nonzero vector and add its size as ``embedding_dim``."""
    valid_searches = searches.filter(vectors.is_sound("question_vector"))
    return valid_searches.withColumn("embedding_dim", array_size("question_vector"))


def get_document_facets(manifest: DataFrame) -> DataFrame:
    """Return the cleaned type and effective date of each document."""
    documents = metadata.clean_labels(get_current_rows(manifest))
    return documents.select("document_id", "doc_type", "effective_date")


def get_chunk_facets(chunks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each published chunk's ids and labels, with its document's cleaned type and date."""
    return with_document_fields(
        chunks.select(*_CHUNK_LABEL_COLUMNS), get_document_facets(manifest)
    )


def get_chunk_facets_with_text(chunks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return chunk facets with ``chunk_text``, joined last so the text is shuffled only once."""
    texts = deduplicate_chunks(chunks).select("chunk_id", "chunk_text")
    return texts.join(get_chunk_facets(chunks, manifest), "chunk_id", "left")


def get_vector_entries(
    corpus: Corpus, statuses: Sequence[str] = ("ready",)
) -> DataFrame:
    """Return published chunks whose latest vector is finite, nonzero and in one of ``statuses``.

    ``embedding_dim`` is the actual size of the vector, regardless of the declared dimension.
    """
    valid_embeddings = (
        current_vectors(corpus.embeddings)
        .filter(
            col("index_status").isin(*statuses) & col("embedding_model").isNotNull()
        )
        .filter(vectors.is_sound("embedding_vector"))
        .withColumn("embedding_dim", array_size("embedding_vector"))
        .select(
            "chunk_id",
            *EMBEDDING_SPACE_KEY,
            "embedding_vector",
            "index_status",
            "indexed_ts"
        )
    )
    return get_chunk_facets(corpus.chunks, corpus.manifest).join(
        valid_embeddings, "chunk_id"
    )


def count_matching_items(
    searches: DataFrame, items: DataFrame, count_col: str, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Count the items matching each search's filters and ``join_keys``, omitting zero counts."""
    scoped_items = items.withColumn(
        "scope", explode(labels.matching_scope_keys("business_unit"))
    )
    return _count_by_facets(searches, scoped_items, count_col, join_keys)


def count_candidates(searches: DataFrame, corpus: Corpus) -> DataFrame:
    """Count the chunks, searchable chunks and documents that pass each query's filters."""
    chunks = materialize(get_chunk_facets(corpus.chunks, corpus.manifest))
    is_searchable = (col("index_status") == "ready") & vectors.is_sound(
        "embedding_vector"
    )
    latest_embeddings = current_vectors(
        corpus.embeddings.withColumn(
            "embedding_dim", when(is_searchable, array_size("embedding_vector"))
        )
    )
    searchable = chunks.join(
        latest_embeddings.select("chunk_id", *EMBEDDING_SPACE_KEY), "chunk_id"
    )
    # Within a scope, a document is a candidate if and only if its least sensitive chunk is.
    lowest_level = min_by("sensitivity_level", labels.level_rank("sensitivity_level"))
    documents = (
        chunks.withColumn("scope", explode(labels.matching_scope_keys("business_unit")))
        .groupBy("document_id", "scope", "doc_type", "effective_date")
        .agg(lowest_level.alias("sensitivity_level"))
    )
    result = searches.select("query_id")
    for counts in (
        count_matching_items(searches, chunks, "candidate_count"),
        count_matching_items(
            filter_vector_searches(searches),
            searchable,
            "searchable_count",
            EMBEDDING_SPACE_KEY,
        ),
        _count_by_facets(searches, documents, "document_count"),
    ):
        result = result.join(counts, "query_id", "left")
    return result.fillna(0)


def cosine_search(searches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each search's exact nearest neighbours among the materialized vector ``entries``."""
    return tiles.find_top_k_matches(
        filter_vector_searches(searches),
        entries,
        EMBEDDING_SPACE_KEY,
        tiles.COSINE_SCORER,
    )


def keyword_search(
    searches: DataFrame, chunks: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return the top chunks by BM25. Term statistics cover all published chunks, unfiltered."""
    query_terms = searches.select(
        "query_id", explode(array_distinct(text.terms("question_text"))).alias("term")
    )
    term_bags, corpus_stats = materialize_with_metric(
        _extract_query_term_bags(chunks, query_terms),
        struct(count("*").alias("chunks"), avg("length").alias("mean_length")),
    )
    doc_freq = count("*")
    idf = (
        term_bags.select(explode("bag.value").alias("term"))
        .groupBy("term")
        .agg(
            log1p((corpus_stats["chunks"] - doc_freq + 0.5) / (doc_freq + 0.5)).alias(
                "weight"
            )
        )
    )
    weighted_searches = (
        salted_join(query_terms, idf, "term", by="query_id")
        .groupBy("query_id")
        .agg(collect_list(struct("term", "weight")).alias("asked"))
        .join(searches, "query_id")
        .withColumns({"terms": col("asked.term"), "weights": col("asked.weight")})
    )
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / (corpus_stats["mean_length"] or 1)
    )
    tf_weights = transform(
        "bag.count", lambda tf: (BM25_K1 + 1) * tf / (tf + length_norm)
    )
    matching_chunks = term_bags.filter(size("bag") > 0)
    faceted_chunks = salted_join(
        matching_chunks,
        get_document_facets(manifest),
        "document_id",
        "left",
        by="chunk_id",
    )
    weighted_chunks = faceted_chunks.withColumns(
        {"terms": col("bag.value"), "weights": tf_weights}
    )
    return tiles.find_top_k_matches(
        weighted_searches, weighted_chunks, (), tiles.TERM_WEIGHT_SCORER
    )


def text_search(
    searches: DataFrame, chunks: DataFrame, manifest: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Embed queries and chunks with ``model``, ignoring stored vectors, and run a cosine search."""
    entries = (
        embed(
            get_chunk_facets_with_text(chunks, manifest),
            "chunk_text",
            "embedding_vector",
            model,
        )
        .withColumn("embedding_dim", array_size("embedding_vector"))
        .select("chunk_id", *FACETS, *EMBEDDING_SPACE_KEY, "embedding_vector")
    )
    embedded_searches = materialize(
        embed(searches, "question_text", "question_vector", model)
    )
    return cosine_search(embedded_searches, materialize(entries))


def with_fusion_depth(searches: DataFrame) -> DataFrame:
    return searches.withColumn("k", when(col("k") > 0, FUSION_DEPTH))


def reciprocal_rank_fusion(
    searches: DataFrame, vector_hits: DataFrame, keyword_hits: DataFrame
) -> DataFrame:
    """Merge two rankings by the sum of reciprocal ranks and keep each search's top ``k``."""

    def select_ranks(hits: DataFrame, rank_col: str) -> DataFrame:
        return hits.select("query_id", "chunk_id", col("hit_rank").alias(rank_col))

    def reciprocal_rank(rank_col: str) -> Column:
        return coalesce(1 / (col(rank_col) + RRF_RANK_CONSTANT), lit(0.0))

    fused = (
        select_ranks(vector_hits, "vector_rank")
        .join(
            select_ranks(keyword_hits, "keyword_rank"), ["query_id", "chunk_id"], "full"
        )
        .withColumn(
            "score",
            F.round(
                reciprocal_rank("vector_rank") + reciprocal_rank("keyword_rank"), 12
            ),
        )
    )
    return tiles.filter_top_k(tiles.with_rank(fused), searches).select(
        "query_id", "hit_rank", "chunk_id", "vector_rank", "keyword_rank", "score"
    )


def hybrid_search(searches: DataFrame, entries: DataFrame, corpus: Corpus) -> DataFrame:
    fusion_searches = with_fusion_depth(searches)
    keyword_hits = keyword_search(fusion_searches, corpus.chunks, corpus.manifest)
    return reciprocal_rank_fusion(
        searches, cosine_search(fusion_searches, entries), keyword_hits
    )


def hydrate_hits(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add document id, text and citation to ranked hits. Only the text of hits is shuffled."""
    hits = materialize(hits)
    passages = deduplicate_chunks(filter_by_keys(chunks, hits, "chunk_id")).select(
        "chunk_id", "document_id", "chunk_text", "citation_label"
    )
    return salted_join(hits, passages, "chunk_id", by="query_id")


def with_retrieved_chunk_ids(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``retrieved_chunk_ids``, best first; empty for a question without hits."""
    ids_per_query = hits.groupBy("query_id").agg(
        collect_in_order("hit_rank", "chunk_id").alias("ids")
    )
    return questions.join(ids_per_query, "query_id", "left").select(
        *questions.columns,
        coalesce("ids", empty_string_array()).alias("retrieved_chunk_ids")
    )


def _extract_query_term_bags(chunks: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return one row per published chunk with its ``length`` and a ``bag`` of query term counts.

    Text and all other terms are dropped before the shuffle. An empty sentinel term is added to
    each chunk so that chunks without any query term are still counted.
    """
    sentinel = struct(lit("").alias("value"), lit(0).alias("count"))
    chunk_terms = (
        chunks.select(*_CHUNK_LABEL_COLUMNS, text.terms("chunk_text").alias("terms"))
        .select(
            *_CHUNK_LABEL_COLUMNS,
            size("terms").alias("length"),
            value_counts("terms").alias("bag")
        )
        .select(*_CHUNK_LABEL_COLUMNS, "length", inline(array_append("bag", sentinel)))
    )
    term_keys = query_terms.select(explode(array("term", lit(""))).alias("value"))
    term_count = when(col("value") != "", struct("value", "count"))
    return (
        filter_by_keys(chunk_terms, term_keys, "value")
        .groupBy(*_CHUNK_LABEL_COLUMNS, "length")
        .agg(collect_set(term_count).alias("bag"))
    )


def _count_by_facets(
    searches: DataFrame, items: DataFrame, count_col: str, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Count matching items per search, pre-aggregating by facet to avoid an item-level join.

    Items are aggregated both with and without their date. Only searches with a date filter join
    to the per-date counts.
    """
    facet_keys = [*join_keys, "scope", "sensitivity_level", "by_date"]
    facet_counts = (
        items.withColumn("by_date", explode(lit([True, False])))
        .withColumn("effective_date", when(col("by_date"), col("effective_date")))
        .groupBy(*facet_keys, "doc_type", "effective_date")
        .agg(count("*").alias(count_col))
    )
    keyed_searches = (
        searches.withColumn("scope", labels.scope_key("business_unit"))
        .withColumn("by_date", coalesce("effective_from", "effective_to").isNotNull())
        .withColumn("sensitivity_level", explode("levels"))
    )
    item_counts = facet_counts.select(
        *facet_keys, count_col, struct("doc_type", "effective_date").alias("item")
    )
    return (
        salted_join(keyed_searches, item_counts, facet_keys, by="query_id")
        .filter(_passes_document_filters())
        .groupBy("query_id")
        .agg(F.sum(count_col).alias(count_col))
    )


def _passes_document_filters() -> Column:
    """Check whether ``item`` passes the search's optional document type and date filters."""
    effective_date = col("item.effective_date")
    return (
        (col("doc_type").isNull() | (col("doc_type") == col("item.doc_type")))
        & (col("effective_from").isNull() | (effective_date >= col("effective_from")))
        & (col("effective_to").isNull() | (effective_date <= col("effective_to")))
    )
