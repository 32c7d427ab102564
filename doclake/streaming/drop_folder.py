"""Watches a landing folder for new files and keeps Bronze and current Silver up to date.

The folder contains ``documents/`` and ``metadata.csv``, as for batch ingestion, plus later manifest
files in ``deliveries/``. Files and manifest lines may arrive in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from doclake.plans import silver
from doclake.plans.bronze import DOCUMENTS_FOLDER, MANIFEST_NAME
from doclake.plans.manifest import persist_valid_lines
from doclake.relational.joins import filter_by_keys, salted_join
from doclake.relational.keyed import latest_per_key
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.archive import Archive
from doclake.sources.folders import with_content
from doclake.sources.manifest_csv import read_listed_deliveries
from doclake.sources.warehouse import Warehouse
from doclake.streaming.feeds import Progress, start_foreach_batch, watch_folders
from doclake.streaming.ingestion import match_files_to_manifest

DELIVERIES_FOLDER = "deliveries"


def stream_drop_folder(
    warehouse: Warehouse, folder: str, config: Progress
) -> StreamingQuery:
    """Archive dropped files; ingest and extract each document once its file and line have arrived.

    The latest manifest line for a document takes precedence. Regardless of arrival order, lines
    from the base manifest sort first, followed by deliveries by modification time and name. A file
    modified in place adds a version. Each micro-batch processes only the documents affected by its
    files and lines.
    """
    locations = (DOCUMENTS_FOLDER, MANIFEST_NAME, DELIVERIES_FOLDER)

    def process_batch(batch_df: DataFrame) -> None:
        is_document = col("place") == DOCUMENTS_FOLDER
        files = with_content(batch_df.filter(is_document)).filter(
            col("content").isNotNull()
        )
        fingerprints = Archive(warehouse).keep(files)
        warehouse.upsert(tables.DROPPED_FILES, fingerprints)
        manifest_lines = persist_valid_lines(
            warehouse, _parse_manifest_lines(batch_df.filter(~is_document))
        )
        versions = match_files_to_manifest(warehouse, fingerprints, manifest_lines)
        affected_ids = versions.select("document_id").union(
            manifest_lines.select("document_id")
        )
        silver.update_documents(
            warehouse, _get_latest_manifest_rows(warehouse, affected_ids)
        )

    file_stream = watch_folders(
        warehouse.spark, {location: f"{folder}/{location}" for location in locations}
    )
    return start_foreach_batch(file_stream, process_batch, config)


def get_document_status(warehouse: Warehouse) -> DataFrame:
    """Return each document's file, labels and status, with its page, section and version counts."""
    metadata_cols = [
        "document_id",
        "file_name",
        "business_unit",
        "sensitivity_level",
        "status",
        "checksum",
    ]
    documents = warehouse.read(tables.CURRENT_DOCUMENTS).withColumnRenamed(
        "extraction_status", "status"
    )
    version_counts = (
        warehouse.read(tables.BRONZE)
        .groupBy("document_id")
        .agg(count("*").alias("version_count"))
    )
    return (
        silver.with_page_and_section_counts(
            warehouse, documents.select(metadata_cols), silver.CURRENT_TABLES
        )
        .join(version_counts, "document_id", "left")
        .select(*metadata_cols, "page_count", "section_count", "version_count")
        .fillna(0)
    )


def _parse_manifest_lines(manifest_files: DataFrame) -> DataFrame:
    """Parse the base manifest and delivery files into manifest lines.

    Base manifest lines get a null ``delivered_ts`` and a name that cannot collide with a delivery.
    """
    file_name = col("file_name")
    prefix = f"{MANIFEST_NAME}/"
    is_base_manifest = col("place") == MANIFEST_NAME
    # A manifest written by Spark is a folder, with marker and checksum files beside its part files.
    renamed_files = manifest_files.filter(
        ~is_base_manifest | file_name.endswith(".csv")
    ).withColumn(
        "file_name",
        when(is_base_manifest, concat(lit(prefix), file_name)).otherwise(file_name),
    )
    is_delivery = ~col("delivery_name").startswith(prefix)
    return read_listed_deliveries(renamed_files).withColumn(
        "delivered_ts", when(is_delivery, col("delivered_ts"))
    )


def _get_latest_manifest_rows(
    warehouse: Warehouse, document_ids: DataFrame
) -> DataFrame:
    """Return each document's latest manifest line, with its file's checksum if it has arrived."""
    table = tables.DELIVERED_LINES
    manifest_lines = filter_by_keys(
        warehouse.read_partitions(table, document_ids), document_ids, "document_id"
    )
    latest_lines = materialize(
        latest_per_key(manifest_lines, "document_id", *table.key).withColumnRenamed(
            "row_no", "line_no"
        )
    )
    files = warehouse.read_partitions(tables.DROPPED_FILES, latest_lines)
    return salted_join(latest_lines, files, "file_name", "left", by="document_id")
