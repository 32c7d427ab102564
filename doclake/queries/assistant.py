"""Queries for prompts, answers, citations and feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nvl2, size

from doclake.operators import answering, retrieval
from doclake.operators.answering import AnswerModel, ExtractiveModel
from doclake.operators.requests import deduplicate_requests
from doclake.plans import serving
from doclake.plans.desk import DEFAULT_ANSWER_MODEL
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse


def batch_rag(
    spark: SparkSession, data_dir: str, model: AnswerModel = DEFAULT_ANSWER_MODEL
) -> DataFrame:
    """Run authorization, retrieval and answering on pending questions; return the logged rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    serving.answer_questions(
        warehouse, snapshot.questions, snapshot.entitlements, snapshot.corpus, model
    )
    query_log = warehouse.read(tables.QUERY_LOG)
    return query_log.join(warehouse.read(tables.REQUEST_DECISIONS), "query_id").select(
        "query_id",
        "requester_principal",
        "decision",
        "retrieval_strategy",
        "top_k",
        "retrieved_chunk_ids",
        "response_text",
        "citation_payload",
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the grounded prompt of every logged request from its retrieved passages."""
    prompts = _build_prompts_from_log(Snapshot(spark, data_dir))
    return prompts.select("query_id", "system_text", "prompt_text", "passage_count")


def generate_answers(
    spark: SparkSession, data_dir: str, model: AnswerModel = ExtractiveModel()
) -> DataFrame:
    """Generate a cited answer with a confidence score, or abstain, for every logged request."""
    return answering.answer(
        _build_prompts_from_log(Snapshot(spark, data_dir)), model
    ).select(
        "query_id", "response_text", "cited_chunk_ids", "confidence", "passage_count"
    )


def citation_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client's JSON citation list from each pending question's exact search hits."""
    snapshot = Snapshot(spark, data_dir)
    entries = materialize(retrieval.get_vector_entries(snapshot.corpus))
    hits = materialize(
        retrieval.cosine_search(retrieval.prepare_searches(snapshot.questions), entries)
    )
    requests = retrieval.with_retrieved_chunk_ids(
        snapshot.questions.select("query_id"), hits
    )
    return answering.with_context(requests, snapshot.chunks).select(
        "query_id",
        size("context").alias("citation_count"),
        answering.citation_payload().alias("citation_payload"),
    )


def feedback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's rating before and after merging user feedback."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, {tables.QUERY_LOG: deduplicate_requests(snapshot.log)}
    )
    applied_ratings = serving.merge_feedback(warehouse, snapshot.feedback)
    previous_rating = nvl2("accepted_events", "previous_rating", "feedback_rating")
    return (
        warehouse.read(tables.QUERY_LOG)
        .join(applied_ratings, "query_id", "left")
        .select(
            "query_id",
            previous_rating.alias("previous_rating"),
            "feedback_rating",
            "feedback_ts",
            coalesce("accepted_events", lit(0)).alias("accepted_events"),
        )
    )


def _build_prompts_from_log(snapshot: Snapshot) -> DataFrame:
    requests = snapshot.log.select("query_id", "question_text", "retrieved_chunk_ids")
    return answering.build_prompts(answering.with_context(requests, snapshot.chunks))
