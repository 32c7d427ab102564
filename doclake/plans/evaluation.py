"""Job that reruns the curated evaluation questions against the current corpus."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    size,
    try_divide,
)

from doclake.functions.arrays import empty_string_array, distinct_strings
from doclake.functions.dates import resolve_run_timestamp
from doclake.functions.labels import SENSITIVITY_LEVELS
from doclake.operators import answering, evaluation, retrieval
from doclake.operators.answering import AnswerModel, ExtractiveModel
from doclake.relational.keyed import latest_per_key
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.snapshot import INPUT_SCHEMAS
from doclake.sources.warehouse import Warehouse

# Takes questions (query_id, question_text) and chunks; returns query_id, hit_rank and chunk_id.
Retriever = Callable[[DataFrame, DataFrame], DataFrame]

_EXPECTATION_COLUMNS = ("expected_answer", "expected_citations")


def by_keyword(questions: DataFrame, chunks: DataFrame) -> DataFrame:
    """Retrieve the top five chunks per question by BM25, across all known sensitivity levels."""
    empty_requests, empty_manifest = (
        tables.empty_dataframe(questions.sparkSession, INPUT_SCHEMAS[schema_name])
        for schema_name in ("pending_questions", "manifest_rows")
    )
    requests = empty_requests.unionByName(questions, allowMissingColumns=True)
    searches = retrieval.prepare_searches(requests, lit(list(SENSITIVITY_LEVELS)))
    return retrieval.keyword_search(searches, chunks, empty_manifest)


def evaluate_curated(
    warehouse: Warehouse,
    chunks: DataFrame,
    retriever: Retriever = by_keyword,
    model: AnswerModel = ExtractiveModel(),
    run_ts: datetime | None = None,
) -> DataFrame:
    """Append one pending-review sample per curated question and return the samples with scores.

    Each question's latest sample provides ``previous_recall`` and the expected answer and
    citations, which are not passed to the retriever or the model. Sample ids are derived from the
    question and ``run_ts``, so a rerun with the same timestamp appends nothing.
    """
    run_ts = resolve_run_timestamp(run_ts)
    curated = evaluation.filter_curated_samples(warehouse.read(tables.EVAL_SAMPLES))
    new_sample_id = concat(
        lit(f"E-{run_ts:%Y%m%dT%H%M%S%f}-"), sha2("question_text", 256)
    )
    baseline = latest_per_key(
        curated, "question_text", "created_ts", "eval_sample_id"
    ).select(
        "question_text",
        new_sample_id.alias("eval_sample_id"),
        lit(run_ts).alias("created_ts"),
        col("eval_sample_id").alias("previous_sample_id"),
        *_EXPECTATION_COLUMNS,
        _recall().alias("previous_recall"),
    )
    pending = materialize(warehouse.unseen(tables.EVAL_SAMPLES, baseline))

    questions = pending.select(col("eval_sample_id").alias("query_id"), "question_text")
    questions_with_hits = materialize(
        retrieval.with_retrieved_chunk_ids(questions, retriever(questions, chunks))
    )
    answers = answering.answer(
        answering.build_prompts(answering.with_context(questions_with_hits, chunks)),
        model,
    )
    actuals = answers.select("query_id", "response_text", "retrieved_chunk_ids").toDF(
        "eval_sample_id", "actual_answer", "actual_citations"
    )
    samples = materialize(pending.join(actuals, "eval_sample_id"))
    warehouse.append(
        tables.EVAL_SAMPLES,
        evaluation.to_pending_review_rows(samples.withColumn("query_id", lit(None))),
    )
    return samples.join(
        evaluation.score_answers(samples, chunks), "eval_sample_id"
    ).select(
        *baseline.drop("previous_recall").columns,
        "actual_answer",
        "actual_citations",
        *evaluation.SCORES,
        _recall().alias("recall"),
        "previous_recall",
    )


def _recall() -> Column:
    expected = distinct_strings("expected_citations")
    matched = array_intersect(
        expected, coalesce("actual_citations", empty_string_array())
    )
    return try_divide(size(matched), size(expected))
