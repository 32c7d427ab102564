"""Batch question answering: authorization, retrieval, answer generation, flagging and logging."""

import math
import time
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_set,
    lit,
    when,
)

from doclake.functions.dates import utc_day, parse_iso_date
from doclake.operators import access, answering, retrieval, vector_index
from doclake.operators.answering import AnswerModel, ExtractiveModel
from doclake.operators.chunking import with_document_fields
from doclake.operators.embedding import EmbeddingModel, embed_questions
from doclake.operators.manifest import get_current_rows
from doclake.operators.requests import deduplicate_requests
from doclake.plans.indexing import get_indexable_entries, sync_index
from doclake.relational.joins import StoredLookup, filter_by_keys
from doclake.scratch import materialize, materialize_with_metric
from doclake.sources import tables
from doclake.sources.inputs import Corpus
from doclake.sources.warehouse import Warehouse

# Retrieval strategy names as recorded in the query log.
EXACT = "cosine_sql"
INDEXED = "vector_index"
HYBRID = "hybrid"
# Responses cite the top hit even when the evidence is weak, and are flagged accordingly.
DEFAULT_ANSWER_MODEL = ExtractiveModel(may_abstain=False)


@dataclass
class Desk:
    """Answers questions from a snapshot of the entitlements and corpus, caching derived data.

    The stored index is synced with the corpus before it is first searched, so current labels apply
    before ranking and every embedding model is covered. If ``embedder`` is set, questions do not
    need a precomputed vector. It must be the model that was used to embed the chunks.
    """

    warehouse: Warehouse
    entitlements: DataFrame
    corpus: Corpus
    model: AnswerModel = DEFAULT_ANSWER_MODEL
    embedder: EmbeddingModel | None = None

    def prepare(self) -> tuple[DataFrame, ...]:
        """Eagerly compute the cached DataFrames that are otherwise built on first use."""
        return self._principals, self._entries, self._searchable_index

    def serve(self, questions: DataFrame) -> int:
        """Answer and log the questions that are not yet in the query log, and return their count.

        Refused requests have no chunks, answer or confidence. Latency is measured from the start of
        this call until the replies are materialized. Replies are persisted first and then read back
        for the log, so the two tables stay consistent even if the job fails between the writes.
        """
        start_time = time.perf_counter()
        warehouse = self.warehouse
        pending = warehouse.unseen(tables.QUERY_LOG, deduplicate_requests(questions))
        requests, strategies = materialize_with_metric(
            self._authorize(pending), collect_set("retrieval_strategy")
        )
        if not strategies:
            return 0
        replies = materialize(
            self._reply(requests, self._retrieve(requests, strategies))
        )
        latency_ms = lit(math.ceil(1000 * (time.perf_counter() - start_time)))
        warehouse.append_new(tables.REQUEST_DECISIONS, requests)
        warehouse.append_new(
            tables.REPLIES, replies.withColumn("latency_ms", latency_ms)
        )

        stored_replies = warehouse.read_partitions(tables.REPLIES, requests).drop(
            "query_ts", "decision"
        )
        answered = requests.join(
            filter_by_keys(stored_replies, requests, "query_id"), "query_id"
        )
        log_rows = answered.withColumn("feedback_rating", lit(None).cast("int"))
        return warehouse.append(tables.QUERY_LOG, log_rows)

    @cached_property
    def _principals(self) -> DataFrame:
        return materialize(access.build_access_profiles(self.entitlements))

    @cached_property
    def _entries(self) -> DataFrame:
        return materialize(get_indexable_entries(self.corpus))

    @cached_property
    def _searchable_index(self) -> DataFrame:
        sync_index(self.warehouse, self._entries)
        pending_ids = self._entries.filter(col("index_status") != "ready").select(
            "chunk_id"
        )
        index = self.warehouse.read(tables.INDEX_ENTRIES)
        return StoredLookup(pending_ids, "chunk_id").not_matching(index)

    def _authorize(self, questions: DataFrame) -> DataFrame:
        if self.embedder:
            questions = embed_questions(questions, self.embedder)
        strategy = col("retrieval_strategy")
        return access.authorize(questions, self._principals).withColumns(
            {
                "retrieval_strategy": when(
                    strategy.isin(INDEXED, HYBRID), strategy
                ).otherwise(EXACT),
                "top_k": coalesce("top_k", lit(retrieval.DEFAULT_TOP_K)),
            }
        )

    def _retrieve(self, requests: DataFrame, strategies: list[str]) -> DataFrame:
        """Retrieve hits using each request's strategy. Exact and hybrid share one vector scan."""
        searches = retrieval.prepare_searches(
            requests.filter(_is_allowed()), col("allowed_levels")
        )
        exact, indexed, hybrid = (
            searches.filter(col("retrieval_strategy") == name)
            for name in (EXACT, INDEXED, HYBRID)
        )
        ready_entries = self._entries.filter(col("index_status") == "ready")
        fusion_searches = retrieval.with_fusion_depth(hybrid)
        vector_hits = materialize(
            retrieval.cosine_search(exact.unionByName(fusion_searches), ready_entries)
        )
        hits = vector_hits.join(exact, "query_id", "left_semi")
        if HYBRID in strategies:
            keyword_hits = retrieval.keyword_search(
                fusion_searches, self.corpus.chunks, self.corpus.manifest
            )
            fused_hits = retrieval.reciprocal_rank_fusion(
                hybrid, vector_hits, keyword_hits
            )
            hits = hits.unionByName(fused_hits.select(*hits.columns))
        if INDEXED in strategies:
            index = self._searchable_index
            cells = self.warehouse.read(tables.INDEX_CELLS)
            hits = hits.unionByName(vector_index.index_search(indexed, index, cells))
        return materialize(hits)

    def _reply(self, requests: DataFrame, hits: DataFrame) -> DataFrame:
        expiration_dates = get_current_rows(self.corpus.manifest).select(
            "document_id", parse_iso_date("expiration_date").alias("expires")
        )
        source_chunks = with_document_fields(
            filter_by_keys(self.corpus.chunks, hits, "chunk_id"), expiration_dates
        )
        requests_with_hits = retrieval.with_retrieved_chunk_ids(
            requests.drop("question_vector"), hits
        )
        prompts = answering.build_prompts(
            answering.with_context(requests_with_hits, source_chunks, "expires")
        )
        is_allowed = _is_allowed()
        flags = {
            "refused": ~is_allowed,
            "weak_evidence": is_allowed & ~answering.has_evidence(),
            "expired_source": array_min("context.expires") < utc_day("query_ts"),
        }
        return answering.answer(prompts, self.model, may_abstain=False).select(
            "query_id",
            "query_ts",
            "decision",
            "retrieved_chunk_ids",
            when(is_allowed, col("response_text")).alias("response_text"),
            when(is_allowed, answering.citation_payload()).alias("citation_payload"),
            when(is_allowed, col("confidence")).alias("confidence"),
            array_compact(
                array(*(when(condition, name) for name, condition in flags.items()))
            ).alias("flags"),
        )


def _is_allowed() -> Column:
    return col("decision") == "allowed"
