"""Incremental load of new files and manifest deliveries into every layer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doclake.functions import text
from doclake.functions.chunks import ChunkSize
from doclake.functions.dates import resolve_run_timestamp
from doclake.operators.bronze import build_bronze_rows
from doclake.operators.chunking import build_chunks
from doclake.operators.embedding import EmbeddingModel, HashingModel, embed_chunks
from doclake.operators.manifest import join_file_results, get_current_rows
from doclake.plans import gold, indexing, silver
from doclake.plans.manifest import amend_manifest
from doclake.relational.joins import filter_by_keys
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.archive import Archive
from doclake.sources.inputs import Landing
from doclake.sources.tables import VERSION_KEY
from doclake.sources.warehouse import Warehouse


def update(
    warehouse: Warehouse,
    landing: Landing,
    manifest_updates: DataFrame,
    model: EmbeddingModel = HashingModel(),
    chunk_size: ChunkSize = ChunkSize(),
    run_ts: datetime | None = None,
) -> DataFrame:
    """Update the manifest, Bronze, Silver, Gold and the index; return a per-document report.

    Only documents whose current, readable version differs from the served version are extracted,
    chunked and embedded. All others keep their chunks and embeddings, regardless of embedding
    model, and only have their labels refreshed.

    The job is idempotent: every step compares the stored state with the target state, and a version
    is marked as served only after its embeddings are written. A failed run can be retried, and
    rerunning with the same input is a no-op.
    """
    run_ts = resolve_run_timestamp(run_ts)
    manifest = amend_manifest(warehouse, landing.manifest, manifest_updates)
    files = landing.files.withColumn("is_readable", text.is_valid_utf8("content"))
    fingerprints = Archive(warehouse).keep(files)
    current = materialize(
        join_file_results(
            get_current_rows(manifest), fingerprints.filter("is_readable")
        )
    )
    if warehouse.is_empty(tables.SERVED_VERSIONS):
        _bootstrap_served_versions(warehouse, current)
    warehouse.append_new(
        tables.BRONZE, build_bronze_rows(fingerprints, manifest, run_ts)
    )

    changed = materialize(
        gold.find_changed_documents(current, warehouse.read(tables.SERVED_VERSIONS))
    )
    _update_silver(warehouse, current, changed, run_ts)
    chunks = materialize(
        build_chunks(_read_stored_sections(warehouse, changed), run_ts, chunk_size)
    )
    embeddings = materialize(embed_chunks(chunks, model, run_ts))
    report = materialize(gold.replace_chunks(warehouse, changed, chunks, manifest))
    _delete_colliding_chunks(warehouse, chunks)
    warehouse.upsert(tables.EMBEDDINGS, embeddings, stored=True)
    gold.record_served_versions(warehouse, report)

    gold.relabel_chunks(warehouse, manifest)
    indexing.refresh_index(warehouse, manifest, model.name)
    return report


def _bootstrap_served_versions(warehouse: Warehouse, current: DataFrame) -> None:
    """Initialize the served versions table from Bronze, before this run appends to Bronze."""
    bronze_checksums = warehouse.read(tables.BRONZE).select(
        *VERSION_KEY, col("checksum").alias("served")
    )
    versions = current.join(bronze_checksums.distinct(), list(VERSION_KEY), "left")
    warehouse.append(
        tables.SERVED_VERSIONS, versions.withColumn("checksum", col("served"))
    )


def _update_silver(
    warehouse: Warehouse, current: DataFrame, changed: DataFrame, run_ts: datetime
) -> None:
    existing_ids = warehouse.read(tables.CURRENT_DOCUMENTS).select("document_id")
    candidate_ids = existing_ids.union(changed.select("document_id"))
    removed_ids = materialize(
        existing_ids.join(
            warehouse.read(tables.CURRENT_MANIFEST), "document_id", "left_anti"
        )
    )
    silver.update_documents(
        warehouse, current.join(candidate_ids, "document_id", "left_semi"), run_ts
    )
    if not removed_ids.isEmpty():
        for table in reversed(silver.CURRENT_TABLES):
            warehouse.delete(table, removed_ids)


def _read_stored_sections(warehouse: Warehouse, changed: DataFrame) -> DataFrame:
    documents, sections = (
        filter_by_keys(warehouse.read_partitions(table, changed), changed, VERSION_KEY)
        for table in (tables.CURRENT_DOCUMENTS, tables.CURRENT_SECTIONS)
    )
    changed_with_titles = changed.join(
        documents.select("document_id", "doc_title"), "document_id"
    )
    return sections.join(changed_with_titles, list(VERSION_KEY))


def _delete_colliding_chunks(warehouse: Warehouse, chunks: DataFrame) -> None:
    """Delete other documents' chunks whose ``chunk_id`` collides with a new chunk's."""
    key_columns = ["chunk_id", "document_id"]
    same_id_chunks = filter_by_keys(
        warehouse.read(tables.CHUNKS).select(key_columns), chunks, "chunk_id"
    )
    warehouse.delete(
        tables.CHUNKS, same_id_chunks.join(chunks, key_columns, "left_anti")
    )
