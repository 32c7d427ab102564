"""Build Bronze rows, one per document version, from landed files and their manifest.

A *version* is identified by a document id and the SHA-256 of the file content. Content is replaced
with a fingerprint at read time, so raw bytes never pass through a join or shuffle.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from doclake.functions import files as file_functions
from doclake.operators.manifest import (
    join_file_results,
    get_current_rows,
    drop_null_ids,
)
from doclake.relational.keyed import earliest_per_key
from doclake.relational.ordering import with_window_columns
from doclake.scratch import materialize
from doclake.sources.tables import BRONZE, VERSION_KEY


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with ``file_size_bytes`` and ``checksum``."""
    return files.withColumns(file_functions.fingerprint_columns("content")).drop(
        "content"
    )


def build_bronze_rows(
    fingerprints: DataFrame, manifest: DataFrame, ingest_ts: datetime
) -> DataFrame:
    """Join file fingerprints to the manifest and deduplicate by version, dropping unmatched rows."""
    return deduplicate_versions(
        join_files_to_manifest(fingerprints, manifest), ingest_ts
    )


def join_files_to_manifest(fingerprints: DataFrame, manifest: DataFrame) -> DataFrame:
    manifest_entries = drop_null_ids(manifest).select(
        "document_id", "file_name", "source_system"
    )
    return join_file_results(
        manifest_entries.distinct(),
        fingerprints.select("file_name", "content_path", "file_size_bytes", "checksum"),
    )


def deduplicate_versions(matched_files: DataFrame, ingest_ts: datetime) -> DataFrame:
    """Keep one Bronze row per version: the first by file name, then source system (nulls last)."""
    order_by = ("file_name", col("source_system").isNull(), "source_system")
    return (
        earliest_per_key(matched_files, VERSION_KEY, *order_by)
        .withColumns(
            {
                "source_path": col("content_path"),
                "file_extension": file_functions.extension("file_name"),
                "ingest_ts": lit(ingest_ts),
            }
        )
        .select(*BRONZE.columns)
    )


def get_current_versions(fingerprints: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the version referenced by each document's current manifest row, if the file exists."""
    return join_file_results(get_current_rows(manifest), fingerprints).select(
        *VERSION_KEY
    )


def file_inventory(files: DataFrame) -> DataFrame:
    """List every file with its row number in name order, extension, size and checksum."""
    # Computing range boundaries for the sort scans the input twice, so materialize to hash only once.
    fingerprints = materialize(fingerprint_files(files.select("file_name", "content")))
    return with_window_columns(
        fingerprints, [], ["file_name"], totals={"list_position": lit(1)}
    ).select(
        "file_name",
        "list_position",
        file_functions.extension("file_name").alias("file_extension"),
        "file_size_bytes",
        "checksum",
    )


def reconcile(fingerprints: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify each file name as ``matched``, ``unlisted`` (no manifest row) or ``missing_file``."""
    manifest_counts = (
        manifest.filter(col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(
            count("*").alias("manifest_lines"),
            count_distinct("document_id").alias("document_count"),
        )
    )
    status = (
        when(col("manifest_lines").isNull(), "unlisted")
        .when(col("file_size_bytes").isNull(), "missing_file")
        .otherwise("matched")
    )
    return manifest_counts.join(
        fingerprints.select("file_name", "file_size_bytes"), "file_name", "full"
    ).select(
        "file_name",
        status.alias("status"),
        coalesce("manifest_lines", lit(0)).alias("manifest_lines"),
        coalesce("document_count", lit(0)).alias("document_count"),
        "file_size_bytes",
    )
