"""Jobs that run data quality checks, quarantine failures and publish curated documents."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count_if, lit, struct

from doclake.functions import layout, text
from doclake.functions.dates import resolve_run_timestamp
from doclake.operators import bronze, extraction, history, metadata, quality
from doclake.operators.manifest import join_file_results, get_current_rows
from doclake.scratch import materialize, materialize_with_metric
from doclake.sources import tables
from doclake.sources.inputs import Landing
from doclake.sources.warehouse import Warehouse


class QualityReport(NamedTuple):
    valid_rows: int
    quarantined_rows: int
    failures_per_rule: dict[str, int]


def assess_extraction_quality(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Score each file's extraction quality and quarantine files that cannot be decoded."""
    decoded = files.select("file_name", "content", text.decode("content").alias("text"))
    scored = materialize(
        extraction.with_extraction_quality(bronze.fingerprint_files(decoded)).drop(
            "text"
        )
    )
    failures = scored.filter(col("extraction_status") == "failure")
    warehouse.overwrite(tables.UNDECODABLE_FILES, failures)
    return scored.select(
        "file_name", "extraction_status", "text_length", "quality_score"
    )


def enforce_expectations(warehouse: Warehouse, landing: Landing) -> QualityReport:
    """Split the manifest into valid and quarantine tables, and count failures per rule."""
    rules = quality.manifest_rules()
    failure_count_exprs = (
        count_if(array_contains("failed_rules", name)).alias(name) for name in rules
    )
    checked, failures_per_rule = materialize_with_metric(
        quality.check_manifest(
            landing.manifest, extraction.decode_texts(landing.files), rules
        ),
        struct(*failure_count_exprs),
    )
    return QualityReport(
        warehouse.overwrite(tables.VALID_MANIFEST, checked.filter("is_valid")),
        warehouse.overwrite(
            tables.QUARANTINED_MANIFEST, checked.filter(~col("is_valid"))
        ),
        failures_per_rule.asDict(),
    )


def curate_documents(
    warehouse: Warehouse,
    landing: Landing,
    reviews: DataFrame,
    run_ts: datetime | None = None,
) -> dict[str, int]:
    """Ingest files with provenance, check expectations and publish the documents that pass.

    Each document is validated on its current manifest row, with no fallback to older rows. Returns
    the number of rows written to each table.
    """
    run_ts = resolve_run_timestamp(run_ts)
    manifest = landing.manifest
    decoded = bronze.fingerprint_files(
        landing.files.withColumn("text", text.decode("content"))
    )
    files = materialize(decoded)
    provenance = history.build_provenance(
        bronze.build_bronze_rows(files, manifest, run_ts), manifest
    )
    row_counts = {
        tables.BRONZE_PROVENANCE.name: warehouse.append_new(
            tables.BRONZE_PROVENANCE, provenance
        )
    }
    texts = files.filter(col("text").isNotNull()).select("file_name", "text")
    checked = materialize(quality.check_manifest(get_current_rows(manifest), texts))
    valid_docs = materialize(metadata.normalize(checked.filter("is_valid"), reviews))
    outputs = {
        tables.QUARANTINED_DOCUMENTS: checked.filter(~col("is_valid")),
        tables.CURATED_PAGES: _build_pages(valid_docs, texts, run_ts),
        tables.CURATED_SECTIONS: _build_sections(valid_docs, texts),
        tables.CURATED_DOCUMENTS: _build_documents(valid_docs, texts, run_ts),
    }
    return row_counts | {
        table.name: warehouse.overwrite(table, df) for table, df in outputs.items()
    }


def _build_documents(
    valid_docs: DataFrame, texts: DataFrame, run_ts: datetime
) -> DataFrame:
    summaries = extraction.with_extraction_quality(
        extraction.with_version_labels(extraction.with_document_summary(texts))
    )
    return join_file_results(valid_docs, summaries.drop("text")).withColumns(
        {
            "doc_title": layout.strip_title_markup("doc_title"),
            "language_code": col("doc_language"),
            "silver_updated_ts": lit(run_ts),
        }
    )


def _build_pages(
    valid_docs: DataFrame, texts: DataFrame, run_ts: datetime
) -> DataFrame:
    pages = extraction.with_page_diagnostics(extraction.pages(texts))
    return join_file_results(valid_docs, pages).withColumn("extraction_ts", lit(run_ts))


def _build_sections(valid_docs: DataFrame, texts: DataFrame) -> DataFrame:
    sections = extraction.classify_sections(extraction.sections(texts))
    return metadata.with_section_sensitivity(join_file_results(valid_docs, sections))
