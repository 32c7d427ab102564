"""Build the Silver documents, pages and sections outputs from decoded documents."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, lit, struct

from doclake.functions.arrays import collect_in_order
from doclake.operators import extraction
from doclake.operators.manifest import join_file_results, get_current_rows
from doclake.relational.joins import salted_join
from doclake.scratch import materialize
from doclake.sources import tables

# The manifest fields that describe a document, as opposed to identifying it or its file.
DESCRIPTIVE_FIELDS = (
    "business_unit",
    "regulatory_domain",
    "document_type",
    "sensitivity_level",
    "effective_date",
    "expiration_date",
    "owner_name",
    "owner_email",
)


class SilverOutputs(NamedTuple):
    documents: DataFrame
    pages: DataFrame
    sections: DataFrame


def parse_files(files: DataFrame) -> DataFrame:
    """Parse ``content`` into a summary and pages, materialized so each file is read only once."""
    return materialize(
        extraction.with_document_summary(extraction.decode(files)).drop("text")
    )


def extract_outputs(parsed_files: DataFrame, run_ts: datetime) -> SilverOutputs:
    """Extract summaries, pages and sections from parsed files, all timestamped with ``run_ts``.

    A file that could not be decoded keeps a ``failure`` summary and has no pages or sections.
    """
    timestamped = parsed_files.withColumn("extraction_ts", lit(run_ts))
    return SilverOutputs(
        to_document_rows(timestamped.drop("page_texts")),
        extraction.pages(timestamped),
        extraction.sections(timestamped),
    )


def join_outputs_to_documents(
    documents: DataFrame, file_outputs: SilverOutputs
) -> SilverOutputs:
    """Join each file's extraction outputs to the documents that reference that file."""
    summaries, pages, sections = (
        join_file_results(documents, df.drop("checksum")) for df in file_outputs
    )
    return SilverOutputs(to_document_rows(summaries), pages, sections)


def with_manifest_fields(versions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the fields of each version's current manifest row; null if the manifest lacks its id."""
    manifest_fields = get_current_rows(manifest).select(
        "document_id", *DESCRIPTIVE_FIELDS
    )
    return salted_join(
        versions, manifest_fields, "document_id", "left", by=struct(*versions.columns)
    )


def select_table_columns(outputs: SilverOutputs) -> SilverOutputs:
    """Project each output to the columns of its Silver table."""
    documents, pages, sections = outputs
    return SilverOutputs(
        documents.select(*tables.SILVER_DOCUMENTS.columns),
        pages.select(*tables.SILVER_PAGES.columns),
        sections.select(*tables.SILVER_SECTIONS.columns),
    )


def to_document_rows(summaries: DataFrame) -> DataFrame:
    """Rename summary and manifest columns to match the documents table schema."""
    return summaries.withColumnsRenamed(
        {"document_type": "doc_type", "extraction_ts": "silver_updated_ts"}
    )


def reassemble_text(pages: DataFrame) -> DataFrame:
    """Rebuild each version's ``text`` from its stored pages. Each group is one landed file."""
    full_text = array_join(collect_in_order("page_number", "page_text"), "\f")
    return pages.groupBy(*tables.VERSION_KEY).agg(full_text.alias("text"))
