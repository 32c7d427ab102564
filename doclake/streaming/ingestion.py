"""Streaming jobs that ingest landed files into Bronze and Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, length, lit
from pyspark.sql.streaming import StreamingQuery

from doclake.functions.dates import resolve_run_timestamp
from doclake.functions.files import checksum
from doclake.operators import bronze, extraction, silver
from doclake.operators.manifest import has_required_fields
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.archive import Archive
from doclake.sources.warehouse import Warehouse
from doclake.streaming.feeds import Progress, start_foreach_batch


def stream_bronze(
    warehouse: Warehouse,
    files: DataFrame,
    manifest: DataFrame,
    documents_folder: str,
    config: Progress,
) -> StreamingQuery:
    """Append a version to Bronze as soon as both its file and a manifest row have arrived.

    ``documents_folder`` is the location of the incoming files. Their content is archived on arrival.
    """
    files_with_path = files.select("file_name", "content").withColumn(
        "content_path", concat(lit(f"{documents_folder.rstrip('/')}/"), "file_name")
    )
    manifest_rows = manifest.select(*tables.ARRIVED_MANIFEST_ROWS.columns)

    def process_batch(batch_df: DataFrame) -> None:
        is_file = col("content").isNotNull()
        fingerprints = Archive(warehouse).keep(
            batch_df.filter(is_file).select(files_with_path.columns)
        )
        match_files_to_manifest(warehouse, fingerprints, batch_df.filter(~is_file))

    return start_foreach_batch(
        files_with_path.unionByName(manifest_rows, allowMissingColumns=True),
        process_batch,
        config,
    )


def match_files_to_manifest(
    warehouse: Warehouse, fingerprints: DataFrame, manifest_lines: DataFrame
) -> DataFrame:
    """Match files to manifest lines, append new versions to Bronze and return all matched versions.

    Both sides of the join are retained indefinitely, since a match may arrive at any time and a
    file can be referenced again. Matches are looked up in the buckets of the batch's file names,
    and existing versions in the buckets of its documents.
    """
    valid_lines = (
        manifest_lines.filter(has_required_fields())
        .select(*tables.ARRIVED_MANIFEST_ROWS.columns)
        .distinct()
    )
    for table, rows in (
        (tables.ARRIVED_FILES, fingerprints),
        (tables.ARRIVED_MANIFEST_ROWS, valid_lines),
    ):
        warehouse.append(table, warehouse.unseen(table, rows))
    file_matches = bronze.join_files_to_manifest(
        fingerprints,
        warehouse.read_partitions(tables.ARRIVED_MANIFEST_ROWS, fingerprints),
    )
    line_matches = bronze.join_files_to_manifest(
        warehouse.read_partitions(tables.ARRIVED_FILES, valid_lines), valid_lines
    )
    versions = materialize(
        bronze.deduplicate_versions(
            file_matches.unionByName(line_matches), resolve_run_timestamp()
        )
    )
    warehouse.append(tables.BRONZE, warehouse.unseen(tables.BRONZE, versions))
    return versions


def write_unmatched_files(warehouse: Warehouse) -> int:
    """Write the received files that have no manifest row yet and return their count."""
    manifest_file_names = (
        warehouse.read(tables.ARRIVED_MANIFEST_ROWS).select("file_name").distinct()
    )
    unmatched_files = warehouse.read(tables.ARRIVED_FILES).join(
        manifest_file_names, "file_name", "left_anti"
    )
    return warehouse.overwrite(tables.UNMATCHED_FILES, unmatched_files)


def stream_silver(
    warehouse: Warehouse, files: DataFrame, config: Progress
) -> StreamingQuery:
    """Append each incoming file's summary, pages and sections to their respective tables.

    Each micro-batch writes its own partition of each table, so a replay after a failure between
    writes overwrites the partial output.
    """
    files_with_checksum = files.select(
        "file_name", "content", checksum("content").alias("checksum")
    )

    def process_batch(batch_df: DataFrame) -> None:
        documents, pages, sections = silver.extract_outputs(
            batch_df, resolve_run_timestamp()
        )
        summaries = documents.withColumnRenamed("silver_updated_ts", "extraction_ts")
        warehouse.overwrite_partitions(tables.EXTRACTED_PAGES, pages)
        warehouse.overwrite_partitions(tables.EXTRACTED_SECTIONS, sections)
        warehouse.overwrite_partitions(tables.EXTRACTED_FILES, summaries)

    files_with_summary = extraction.with_document_summary(
        extraction.decode(files_with_checksum)
    )
    return start_foreach_batch(files_with_summary.drop("text"), process_batch, config)


def get_extraction_counts(warehouse: Warehouse) -> DataFrame:
    """Return each streamed file's extraction status and its page, section and character counts."""
    page_stats = (
        warehouse.read(tables.EXTRACTED_PAGES)
        .groupBy("file_name")
        .agg(
            count("*").alias("page_count"),
            (F.sum(length("page_text") + 1) - 1).alias("char_count"),
        )
    )
    section_stats = (
        warehouse.read(tables.EXTRACTED_SECTIONS)
        .groupBy("file_name")
        .agg(
            count("*").alias("section_count"),
            count_if(col("section_text") == "").alias("empty_sections"),
        )
    )
    count_cols = ("page_count", "section_count", "empty_sections", "char_count")
    return (
        warehouse.read(tables.EXTRACTED_FILES)
        .select("file_name", "extraction_status")
        .join(page_stats, "file_name", "left")
        .join(section_stats, "file_name", "left")
        .select("file_name", "extraction_status", *count_cols)
        .fillna(0)
    )
