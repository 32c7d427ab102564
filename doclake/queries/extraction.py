"""Queries that extract pages, sections, headings, versions and chunks from landed files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doclake.operators import chunking, extraction
from doclake.operators.silver import SilverOutputs
from doclake.plans import silver
from doclake.plans.curation import assess_extraction_quality
from doclake.queries.defaults import DEFAULT_REPORT_TS
from doclake.sources import tables
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse


def extraction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's extraction status, text length and ratio of legible characters."""
    return assess_extraction_quality(
        Warehouse.scratch(spark), Snapshot(spark, data_dir).files
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every readable file into numbered pages."""
    return extraction.pages(_load_readable_texts(spark, data_dir))


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every readable file into the numbered lines that outlines and obligations reference."""
    return extraction.explode_lines(_load_readable_texts(spark, data_dir))


def extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every readable file into titled sections at its upper-case headings."""
    return extraction.sections(_load_readable_texts(spark, data_dir)).select(
        "file_name", "section_order", "section_id", "section_title", "section_text"
    )


def heading_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of contents for every readable file."""
    return extraction.headings(_load_readable_texts(spark, data_dir)).select(
        "file_name", "line_number", "page_number", "heading", "body_lines"
    )


def section_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each section's depth, parent, normalized type and page span."""
    sections = extraction.sections(_load_readable_texts(spark, data_dir)).drop(
        "section_text", "section_id"
    )
    return extraction.with_parent_order(
        extraction.classify_sections(sections), ["file_name"]
    ).select(
        "file_name",
        "section_order",
        "section_title",
        "section_level",
        "parent_order",
        "norm_section_type",
        "start_page",
        "end_page",
    )


def page_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages that contain tables or signatures and report each page's extraction method."""
    return extraction.with_page_diagnostics(
        extraction.pages(_load_readable_texts(spark, data_dir))
    ).drop("page_text")


def version_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the version label from each readable file's text."""
    return extraction.with_version_labels(_load_readable_texts(spark, data_dir)).drop(
        "text"
    )


def chunk_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every section into overlapping chunks with token counts and character offsets."""
    return chunking.chunk_texts(_load_readable_texts(spark, data_dir)).select(
        "file_name",
        "chunk_index",
        "section_id",
        "chunk_text",
        "token_count",
        "start_char_offset",
        "end_char_offset",
    )


def silver_pages(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_REPORT_TS
) -> DataFrame:
    """Build the Silver pages table, with one row per page of each document version."""
    return _build_silver_tables(spark, data_dir, run_ts).pages


def silver_sections(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_REPORT_TS
) -> DataFrame:
    """Build the Silver sections table, with one row per section of each document version."""
    return _build_silver_tables(spark, data_dir, run_ts).sections


def silver_upsert(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Seed Silver with files modified before ``since``, upsert the rest and report the outcomes."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_recent = col("modified_ts") >= lit(since)
    silver.upsert_silver(
        warehouse, snapshot.files.filter(~is_recent), snapshot.manifest
    )
    outcomes = silver.upsert_silver(
        warehouse, snapshot.files.filter(is_recent), snapshot.manifest
    )
    key_columns = ["document_id", "file_name", "checksum"]
    documents = warehouse.read(tables.CURRENT_DOCUMENTS).select(key_columns)
    return (
        silver.with_page_and_section_counts(warehouse, documents, silver.CURRENT_TABLES)
        .join(outcomes, "document_id", "left")
        .select(*key_columns, "page_count", "section_count", "outcome")
        .fillna("unchanged", ["outcome"])
    )


def _build_silver_tables(
    spark: SparkSession, data_dir: str, run_ts: datetime
) -> SilverOutputs:
    snapshot = Snapshot(spark, data_dir)
    return silver.silver_from_parsed(
        silver.fingerprint_and_parse(snapshot.files), snapshot.manifest, run_ts
    )


def _load_readable_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.decode_texts(Snapshot(spark, data_dir).files)
