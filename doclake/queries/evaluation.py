"""Queries that evaluate answer and retrieval quality."""

from pyspark.sql import DataFrame, SparkSession

from doclake.operators import evaluation
from doclake.plans import serving
from doclake.plans.evaluation import evaluate_curated
from doclake.sources import tables
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse


def check_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged answer's citation markers to chunks and validate the citations."""
    return evaluation.check_citations(Snapshot(spark, data_dir).log)


def citation_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's citation payload matches its retrieved chunks."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.audit_payloads(snapshot.log, snapshot.chunks)


def sample_for_review(
    spark: SparkSession, data_dir: str, percent: int = 10
) -> DataFrame:
    """Return requests newly sampled for evaluation, with their expected answers and citations."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark, {tables.EVAL_SAMPLES: snapshot.samples})
    return serving.sample_for_review(warehouse, snapshot.log, percent).select(
        "query_id",
        "eval_sample_id",
        "created_ts",
        "question_text",
        "expected_answer",
        "expected_citations",
        "actual_answer",
        "actual_citations",
        "review_status",
    )


def run_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun every curated question; return samples with scores and previous and current recall."""
    snapshot = Snapshot(spark, data_dir)
    return evaluate_curated(
        Warehouse.scratch(spark, {tables.EVAL_SAMPLES: snapshot.samples}),
        snapshot.chunks,
    )


def score_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute automatic groundedness, relevance and compliance scores per evaluation sample."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.score_answers(snapshot.samples, snapshot.chunks)


def score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between automatic and human scores."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.compute_score_agreement(snapshot.samples, snapshot.chunks)


def dangling_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evaluation samples whose expected citations reference unretrievable chunks."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.find_unretrievable_expectations(snapshot.samples, snapshot.chunks)


def eval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review outcomes and mean human scores per retrieval strategy."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.summarize_reviews(snapshot.samples, snapshot.log)


def retrieval_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and reciprocal rank per strategy against the expected citations."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.compute_retrieval_metrics(snapshot.samples, snapshot.log)


def eval_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of curated questions that miss citations retrieved by the previous run."""
    return evaluation.find_regressions(Snapshot(spark, data_dir).samples)
