"""Usage, latency and drift metrics for the assistant."""

from pyspark.sql import DataFrame, SparkSession

from doclake.operators import monitoring
from doclake.sources.snapshot import Snapshot


def query_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, latency, empty retrievals and ratings per strategy, with deltas."""
    return monitoring.compute_daily_drift(Snapshot(spark, data_dir).log)


def retrieval_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week drift in the regulatory domains of retrieved chunks."""
    data = Snapshot(spark, data_dir)
    return monitoring.compute_domain_distribution(data.log, data.chunks, data.manifest)


def document_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published document's retrieval count, distinct requesters and recency."""
    data = Snapshot(spark, data_dir)
    return monitoring.compute_document_exposure(data.log, data.chunks)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per strategy and month."""
    return monitoring.latency_percentiles(Snapshot(spark, data_dir).log)


def distinct_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct requesters per business unit and week."""
    return monitoring.estimate_weekly_reach(Snapshot(spark, data_dir).log)


def frequent_questions(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent questions and flag those already in the curated set."""
    data = Snapshot(spark, data_dir)
    return monitoring.find_frequent_questions(data.log, data.samples, min_share)
