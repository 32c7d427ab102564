"""Compliance analytics: obligations, risk, staleness, coverage and inventory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doclake.operators import analytics, extraction, metadata
from doclake.operators.manifest import get_current_rows
from doclake.plans.gold import publish_analytics
from doclake.queries.defaults import DEFAULT_REPORT_DATE
from doclake.sources import tables
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse


def corpus_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, versions, pages and sections per business unit and regulatory domain."""
    snapshot = Snapshot(spark, data_dir)
    return analytics.summarize_inventory(snapshot.files, snapshot.manifest)


def doc_analytics(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Report type, domain, controls, obligations, risk, age and coverage per current document."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    publish_analytics(
        warehouse, snapshot.files, snapshot.corpus, snapshot.reviews, as_of
    )
    return warehouse.read(tables.DOC_ANALYTICS)


def document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's embedding coverage and metadata completeness."""
    snapshot = Snapshot(spark, data_dir)
    return analytics.with_coverage(
        get_current_rows(snapshot.manifest), snapshot.chunks, snapshot.vectors
    ).select(
        "document_id",
        "chunk_count",
        "embedded_count",
        "metadata_count",
        "coverage_score",
    )


def obligation_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every explicit obligation in the current documents, with its heading and page."""
    snapshot = Snapshot(spark, data_dir)
    texts = extraction.decode_texts(snapshot.files)
    return analytics.build_obligation_register(
        get_current_rows(snapshot.manifest), texts
    )


def document_staleness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Report the days since each document took effect or was reviewed, and its expiry status."""
    snapshot = Snapshot(spark, data_dir)
    documents = metadata.clean_labels(get_current_rows(snapshot.manifest))
    return metadata.with_staleness(documents, snapshot.reviews, as_of).select(
        "document_id",
        "effective_date",
        "last_review_date",
        "staleness_days",
        "days_to_expiry",
        "is_expired",
    )


def documents_in_force(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Count documents in force, taking effect and expiring per month and regulatory domain."""
    documents = metadata.clean_labels(
        get_current_rows(Snapshot(spark, data_dir).manifest)
    )
    return metadata.compute_monthly_validity(documents, first_month, last_month)


def section_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sections added, removed or changed between a document's previous and current file."""
    snapshot = Snapshot(spark, data_dir)
    return analytics.section_changes(
        snapshot.manifest, extraction.decode_texts(snapshot.files)
    )
