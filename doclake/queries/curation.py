"""Queries for normalized metadata, data quality rules and curated documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from doclake.functions.arrays import empty_string_array
from doclake.operators import analytics, extraction, metadata
from doclake.operators.manifest import join_file_results, get_current_rows
from doclake.plans import curation
from doclake.sources import tables
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse


def normalize_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each document's metadata to canonical labels, typed dates and an owning team."""
    snapshot = Snapshot(spark, data_dir)
    return metadata.normalize(
        get_current_rows(snapshot.manifest), snapshot.reviews
    ).select(
        "document_id",
        "doc_type",
        "business_unit",
        "regulatory_domain",
        "sensitivity_level",
        "effective_date",
        "expiration_date",
        "owner_email",
        "owner_org",
    )


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each current document's type and domain from the manifest, falling back to text."""
    snapshot = Snapshot(spark, data_dir)
    inferred_labels = analytics.with_inferred_labels(
        extraction.decode_texts(snapshot.files)
    ).drop("text")
    return analytics.classify(
        join_file_results(get_current_rows(snapshot.manifest), inferred_labels)
    ).select("document_id", "doc_type", "type_source", "policy_domain", "domain_source")


def effective_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current section's business unit and stricter of section/document sensitivity."""
    snapshot = Snapshot(spark, data_dir)
    documents = metadata.clean_labels(get_current_rows(snapshot.manifest))
    sections = extraction.sections(extraction.decode_texts(snapshot.files))
    return metadata.with_section_sensitivity(
        join_file_results(documents, sections)
    ).select(
        "document_id",
        "section_id",
        "business_unit",
        "document_level",
        "sensitivity_level",
        "is_raised",
    )


def quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every manifest row with the data quality rules that it or its file fails."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    curation.enforce_expectations(warehouse, snapshot.landing)
    valid = warehouse.read(tables.VALID_MANIFEST).withColumn(
        "failed_rules", empty_string_array()
    )
    return valid.unionByName(warehouse.read(tables.QUARANTINED_MANIFEST)).select(
        "line_no",
        "document_id",
        (size("failed_rules") == 0).alias("is_valid"),
        "failed_rules",
    )


def curate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and normalize the documents that pass every data quality rule."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    curation.curate_documents(warehouse, snapshot.landing, snapshot.reviews)
    return warehouse.read(tables.CURATED_DOCUMENTS)
