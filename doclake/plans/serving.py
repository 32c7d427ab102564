"""Jobs for the assistant's query log: answering, merging feedback and sampling for review."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doclake.functions.dates import resolve_run_timestamp
from doclake.operators import evaluation, feedback
from doclake.operators.answering import AnswerModel
from doclake.operators.embedding import EmbeddingModel
from doclake.operators.requests import deduplicate_requests
from doclake.plans.desk import DEFAULT_ANSWER_MODEL, Desk
from doclake.relational.joins import filter_by_keys
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.inputs import Corpus
from doclake.sources.warehouse import Warehouse


def answer_questions(
    warehouse: Warehouse,
    questions: DataFrame,
    entitlements: DataFrame,
    corpus: Corpus,
    model: AnswerModel = DEFAULT_ANSWER_MODEL,
    embedder: EmbeddingModel | None = None,
) -> int:
    """Answer and log a batch of questions, skipping those already logged; see ``Desk``."""
    return Desk(warehouse, entitlements, corpus, model, embedder).serve(questions)


def merge_feedback(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Merge each request's latest accepted rating into the query log; return the applied ratings.

    No other column is updated and no request is inserted. Rejected events are stored with their
    reason. Accepted events are stored too, so a late-arriving rating cannot overwrite a newer one.
    """
    query_log = warehouse.read(tables.QUERY_LOG)
    validated = materialize(feedback.validate_events(events, query_log))
    is_accepted = col("reason").isNull()
    for table, df in (
        (tables.REJECTED_FEEDBACK, validated.filter(~is_accepted)),
        (tables.ACCEPTED_FEEDBACK, validated.filter(is_accepted)),
    ):
        warehouse.append(table, warehouse.unseen(table, df))

    accepted = warehouse.read(tables.ACCEPTED_FEEDBACK)
    ratings = materialize(feedback.get_latest_ratings(validated, accepted))
    changed = ratings.filter(~col("new_rating").eqNullSafe(col("previous_rating")))
    updates = deduplicate_requests(filter_by_keys(query_log, changed, "query_id")).join(
        changed, "query_id"
    )
    warehouse.upsert(
        tables.QUERY_LOG, updates.withColumn("feedback_rating", col("new_rating"))
    )
    return ratings


def sample_for_review(
    warehouse: Warehouse,
    query_log: DataFrame,
    percent: int = 10,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Queue a deterministic sample of logged requests for review; return the appended samples."""
    existing = warehouse.read(tables.EVAL_SAMPLES)
    new_samples = materialize(
        evaluation.sample_requests(
            query_log, existing, resolve_run_timestamp(run_ts), percent
        )
    )
    warehouse.append(tables.EVAL_SAMPLES, new_samples)
    return new_samples
