"""Jobs that extract documents, pages and sections into Silver."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, nvl2, struct, when

from doclake.functions import text
from doclake.functions.dates import resolve_run_timestamp
from doclake.functions.files import checksum, fingerprint_columns
from doclake.operators import silver
from doclake.operators.bronze import build_bronze_rows
from doclake.operators.extraction import SUMMARY_FIELDS
from doclake.operators.manifest import join_file_results, get_latest_rows_per_file
from doclake.operators.silver import SilverOutputs
from doclake.relational.joins import filter_by_keys
from doclake.relational.keyed import latest_per_key
from doclake.scratch import materialize, materialize_with_metric
from doclake.sources import tables
from doclake.sources.archive import Archive
from doclake.sources.folders import with_content
from doclake.sources.manifest_csv import read_manifest
from doclake.sources.tables import Table
from doclake.sources.warehouse import Warehouse, exclude_existing_keys

SILVER_DATABASE = "curated"
SILVER_TABLES = (tables.SILVER_DOCUMENTS, tables.SILVER_PAGES, tables.SILVER_SECTIONS)
CURRENT_TABLES = (
    tables.CURRENT_DOCUMENTS,
    tables.CURRENT_PAGES,
    tables.CURRENT_SECTIONS,
)

_DERIVED_FIELDS = (*SUMMARY_FIELDS, "silver_updated_ts")


def read_versions(
    bronze: DataFrame, manifest: DataFrame, paths: Column | None = None
) -> DataFrame:
    """Join Bronze rows to their manifest fields and load ``content`` from ``content_path``.

    If an array of ``paths`` is given, the first file matching the row's checksum is read; the
    content is null if none matches. If ``bronze`` has no checksum column, it is computed from the
    file content.
    """
    ref_columns = (*tables.VERSION_KEY, "file_name", "content_path")
    file_refs = bronze.select(*(name for name in ref_columns if name in bronze.columns))
    enriched = silver.with_manifest_fields(file_refs, manifest)
    if "checksum" not in bronze.columns:
        return with_content(enriched, paths).withColumn("checksum", checksum("content"))
    return with_content(enriched, paths, col("checksum"))


def fingerprint_and_parse(files: DataFrame) -> DataFrame:
    """Fingerprint and parse a DataFrame of files in a single pass over their content."""
    return silver.parse_files(files.withColumns(fingerprint_columns("content")))


def silver_from_parsed(
    parsed: DataFrame, manifest: DataFrame, run_ts: datetime | None = None
) -> SilverOutputs:
    """Build the three Silver outputs for every manifest version of the parsed files."""
    run_ts = resolve_run_timestamp(run_ts)
    versions = build_bronze_rows(parsed, manifest, run_ts).select(
        *tables.VERSION_KEY, "file_name"
    )
    enriched = materialize(silver.with_manifest_fields(versions, manifest))
    return silver.select_table_columns(
        silver.join_outputs_to_documents(
            enriched, silver.extract_outputs(parsed, run_ts)
        )
    )


def silver_from_bronze(
    bronze: DataFrame, manifest_path: str, run_ts: datetime | None = None
) -> SilverOutputs:
    """Build the three Silver outputs from a DataFrame of Bronze rows without writing any table."""
    versions = read_versions(bronze, read_manifest(bronze.sparkSession, manifest_path))
    return silver.select_table_columns(
        silver.extract_outputs(
            silver.parse_files(versions), resolve_run_timestamp(run_ts)
        )
    )


def build_silver(
    warehouse: Warehouse,
    manifest_path: str,
    bronze_table: str = tables.BRONZE.name,
    database: str = SILVER_DATABASE,
    run_ts: datetime | None = None,
    strict: bool = False,
    archive_only: bool = False,
) -> dict[str, int]:
    """Rebuild the Silver tables from a Bronze table and return their row counts.

    A version whose source file was modified or deleted is read from the archive; with
    ``archive_only``, every version is. An unreadable version produces a ``failure`` row or, if
    ``strict`` is set, raises ``ValueError`` before anything is written.
    """
    archive_path = Archive(warehouse).storage_path()
    versions = read_versions(
        warehouse.read(tables.BRONZE.named(bronze_table)),
        read_manifest(warehouse.spark, manifest_path),
        array(archive_path) if archive_only else array("content_path", archive_path),
    )
    parsed = silver.parse_files(versions)
    if strict and (unreadable := parsed.filter(col("page_texts").isNull()).first()):
        raise ValueError(f"cannot read {unreadable['file_name']}")
    return write_silver_tables(
        warehouse,
        silver.extract_outputs(parsed, resolve_run_timestamp(run_ts)),
        database,
    )


def write_silver_tables(
    warehouse: Warehouse, outputs: SilverOutputs, database: str = SILVER_DATABASE
) -> dict[str, int]:
    """Overwrite the Silver tables and return their row counts."""
    targets = (table.in_database(database) for table in SILVER_TABLES)
    return {
        table.name: warehouse.overwrite(table, df)
        for table, df in zip(targets, outputs)
    }


def with_page_and_section_counts(
    warehouse: Warehouse, versions: DataFrame, layer_tables: Sequence[Table]
) -> DataFrame:
    """Count each version's pages and sections in ``SILVER_TABLES`` or ``CURRENT_TABLES``."""
    for table, count_column in zip(layer_tables[1:], ("page_count", "section_count")):
        counts = (
            warehouse.read(table)
            .groupBy(*tables.VERSION_KEY)
            .agg(count("*").alias(count_column))
        )
        versions = versions.join(counts, list(tables.VERSION_KEY), "left").fillna(
            0, [count_column]
        )
    return versions


def upsert_silver(
    warehouse: Warehouse,
    files: DataFrame,
    manifest: DataFrame,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Upsert newly landed files into the current Silver tables without reading any other files.

    Each document uses the file from its latest manifest row among the loaded files. Returns the
    ``outcome`` for each document written. The document row is written last, so a load that is
    interrupted after writing the pages is fully reprocessed on retry.
    """
    readable = files.filter(text.is_valid_utf8("content")).select(
        "file_name", "content"
    )
    parsed = fingerprint_and_parse(readable)
    candidates = join_file_results(
        get_latest_rows_per_file(manifest), parsed.select("file_name", "checksum")
    )
    updates = materialize(
        _filter_superseding_rows(
            warehouse, materialize(latest_per_key(candidates, "document_id", "line_no"))
        )
    )
    outputs = silver.join_outputs_to_documents(
        updates, silver.extract_outputs(parsed, resolve_run_timestamp(run_ts))
    )
    _upsert_current_tables(warehouse, outputs, updates)
    return updates.select("document_id", "outcome")


def update_documents(
    warehouse: Warehouse, incoming: DataFrame, run_ts: datetime | None = None
) -> None:
    """Upsert manifest rows into the current documents, reading archived files by ``checksum``.

    Only new files are extracted; a document with metadata-only changes keeps its pages. A document
    without a checksum gets the status ``missing_file``.
    """
    run_ts = resolve_run_timestamp(run_ts)
    source_columns = [
        name for name in tables.CURRENT_DOCUMENTS.columns if name not in _DERIVED_FIELDS
    ]
    incoming = materialize(silver.to_document_rows(incoming).select(source_columns))
    existing = warehouse.read_partitions(tables.CURRENT_DOCUMENTS, incoming)
    changed, changed_count = materialize_with_metric(
        exclude_existing_keys(incoming, existing, source_columns), count("*")
    )
    if not changed_count:
        return
    join_keys = [*tables.VERSION_KEY, "file_name"]
    summaries = filter_by_keys(
        existing.select(*join_keys, *SUMMARY_FIELDS), changed, join_keys
    )
    to_extract = changed.join(summaries, join_keys, "left_anti")
    outputs = silver.extract_outputs(
        silver.parse_files(Archive(warehouse).with_content(to_extract)), run_ts
    )
    status = nvl2("checksum", "extraction_status", lit("missing_file"))
    documents = (
        changed.join(summaries, join_keys)
        .withColumn("silver_updated_ts", lit(run_ts))
        .unionByName(outputs.documents.withColumn("extraction_status", status))
    )
    _upsert_current_tables(
        warehouse, outputs._replace(documents=documents), outputs.documents
    )


def _upsert_current_tables(
    warehouse: Warehouse, outputs: SilverOutputs, extracted: DataFrame
) -> None:
    replaced_ids = extracted.select("document_id")
    warehouse.upsert(tables.CURRENT_PAGES, outputs.pages, replaced_ids)
    warehouse.upsert(tables.CURRENT_SECTIONS, outputs.sections, replaced_ids)
    warehouse.upsert(tables.CURRENT_DOCUMENTS, outputs.documents)


def _filter_superseding_rows(warehouse: Warehouse, candidates: DataFrame) -> DataFrame:
    """Keep rows that are new, later than the stored row, or the same row with a new checksum."""
    stored = warehouse.read_partitions(tables.CURRENT_DOCUMENTS, candidates).select(
        "document_id", struct("line_no", "checksum").alias("stored")
    )
    is_new = col("stored").isNull()
    has_changed = col("checksum") != col("stored.checksum")
    line_no = col("line_no")
    stored_line_no = col("stored.line_no")
    outcome = (
        when(is_new, "inserted").when(has_changed, "updated").otherwise("unchanged")
    )
    return (
        candidates.join(stored, "document_id", "left")
        .filter(
            is_new
            | (line_no > stored_line_no)
            | ((line_no == stored_line_no) & has_changed)
        )
        .select(*candidates.columns, outcome.alias("outcome"))
    )
