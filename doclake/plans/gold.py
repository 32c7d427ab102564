"""Jobs that build and maintain the Gold tables: chunks, embeddings and document analytics."""

from datetime import date, datetime
from itertools import filterfalse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from doclake.functions import layout, text
from doclake.functions.chunks import ChunkSize
from doclake.functions.dates import resolve_run_timestamp
from doclake.operators import analytics, audit, bronze, extraction, metadata, silver
from doclake.operators.chunking import build_chunks, deduplicate_chunks
from doclake.operators.embedding import EmbeddingModel, HashingModel, embed_chunks
from doclake.operators.manifest import join_file_results, get_current_rows
from doclake.plans.indexing import refresh_index, reindex
from doclake.plans.silver import SILVER_DATABASE, SILVER_TABLES
from doclake.relational.joins import StoredLookup, filter_by_keys
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.inputs import Corpus, Landing
from doclake.sources.tables import VERSION_KEY
from doclake.sources.warehouse import Warehouse

GOLD_TABLES = (tables.CHUNKS, tables.EMBEDDINGS, tables.DOC_ANALYTICS)


def build_gold(
    warehouse: Warehouse,
    reviews: DataFrame,
    model: EmbeddingModel = HashingModel(),
    size: ChunkSize = ChunkSize(),
    silver_database: str = SILVER_DATABASE,
    as_of: date | None = None,
    run_ts: datetime | None = None,
) -> dict[str, int]:
    """Rebuild the Gold tables from the current, successfully extracted versions in Silver.

    No table is modified until all embeddings are computed. Returns the row count of each table.
    """
    run_ts = resolve_run_timestamp(run_ts)
    documents, pages, sections = (
        warehouse.read(table.in_database(silver_database)) for table in SILVER_TABLES
    )
    current_docs = materialize(
        documents.filter(col("extraction_status") == "success")
        .join(warehouse.read(tables.CURRENT_VERSIONS), list(VERSION_KEY), "left_semi")
        .withColumnRenamed("doc_type", "document_type")
    )
    labelled_sections = sections.join(
        metadata.clean_labels(current_docs), list(VERSION_KEY)
    )
    chunks = materialize(build_chunks(labelled_sections, run_ts, size))
    vector_count = warehouse.replace(
        tables.EMBEDDINGS, embed_chunks(chunks, model, run_ts)
    )
    chunk_count = warehouse.overwrite(tables.CHUNKS, chunks)
    doc_analytics = analytics.build_document_analytics(
        _with_text_signals(current_docs, pages),
        reviews,
        chunks,
        warehouse.read(tables.EMBEDDINGS),
        as_of or run_ts.date(),
        run_ts,
    )
    row_counts = (
        chunk_count,
        vector_count,
        warehouse.overwrite(tables.DOC_ANALYTICS, doc_analytics),
    )
    warehouse.overwrite(tables.SERVED_VERSIONS, current_docs)
    return {table.name: count for table, count in zip(GOLD_TABLES, row_counts)}


def publish_analytics(
    warehouse: Warehouse,
    files: DataFrame,
    corpus: Corpus,
    reviews: DataFrame,
    as_of: date | None = None,
    run_ts: datetime | None = None,
) -> int:
    """Overwrite the analytics table using the landing files and the currently served chunks."""
    run_ts = resolve_run_timestamp(run_ts)
    texts = extraction.decode_texts(files)
    signals = analytics.with_control_counts(analytics.with_inferred_labels(texts)).drop(
        "text"
    )
    doc_analytics = analytics.build_document_analytics(
        join_file_results(get_current_rows(corpus.manifest), signals),
        reviews,
        corpus.chunks,
        corpus.embeddings,
        as_of or run_ts.date(),
        run_ts,
    )
    return warehouse.overwrite(tables.DOC_ANALYTICS, doc_analytics)


def refresh_gold(
    warehouse: Warehouse,
    landing: Landing,
    served_versions: DataFrame,
    size: ChunkSize = ChunkSize(),
    run_ts: datetime | None = None,
) -> DataFrame:
    """Rechunk changed documents, delete withdrawn ones and return a per-document report.

    A current document counts as changed if its id and file checksum are not in ``served_versions``.
    """
    decodable_files = landing.files.filter(text.is_valid_utf8("content")).select(
        "file_name", "content"
    )
    current_docs = join_file_results(
        get_current_rows(landing.manifest), bronze.fingerprint_files(decodable_files)
    )
    changed_docs = materialize(find_changed_documents(current_docs, served_versions))
    texts = extraction.decode_texts(
        filter_by_keys(landing.files, changed_docs, "file_name")
    )
    sections = extraction.sections(
        texts.withColumn("doc_title", layout.extract_title("text", "file_name"))
    )
    new_chunks = build_chunks(
        join_file_results(changed_docs, sections), resolve_run_timestamp(run_ts), size
    )
    return replace_chunks(warehouse, changed_docs, new_chunks, landing.manifest)


def find_changed_documents(
    current_docs: DataFrame, served_versions: DataFrame
) -> DataFrame:
    """Return current manifest rows whose ``checksum`` is not being served, with cleaned labels."""
    served_keys = served_versions.select(*VERSION_KEY).distinct()
    return metadata.clean_labels(
        current_docs.join(served_keys, list(VERSION_KEY), "left_anti")
    ).select(*VERSION_KEY, "file_name", "business_unit", "sensitivity_level")


def replace_chunks(
    warehouse: Warehouse,
    changed_docs: DataFrame,
    new_chunks: DataFrame,
    manifest: DataFrame,
) -> DataFrame:
    """Replace the chunks of changed documents and delete those of withdrawn documents.

    Chunk ids are positional, so old index entries and vectors are deleted before the new chunks are
    written. This ensures a stale vector is never paired with new text. Returns a per-document
    report.
    """
    key_columns = ["chunk_id", "document_id"]
    old_chunks = warehouse.read(tables.CHUNKS).select(key_columns)
    outcomes = materialize(
        _compute_refresh_outcomes(old_chunks.distinct(), changed_docs, manifest)
    )
    affected_docs = outcomes.filter(col("outcome") != "kept")
    stale_chunks = materialize(
        filter_by_keys(old_chunks, affected_docs, "document_id").distinct()
    )
    stale_vectors = materialize(
        filter_by_keys(
            warehouse.read(tables.EMBEDDINGS).select(key_columns),
            stale_chunks,
            "chunk_id",
        )
    )
    warehouse.delete(tables.INDEX_ENTRIES, stale_chunks.select("chunk_id"))
    warehouse.delete(tables.EMBEDDINGS, stale_vectors)
    warehouse.upsert(tables.CHUNKS, new_chunks, stale_chunks)

    current_chunks = warehouse.read(tables.CHUNKS).select(key_columns).distinct()
    dropped_vector_keys = stale_chunks.join(
        stale_vectors.select("chunk_id").distinct(), "chunk_id"
    )
    return (
        outcomes.join(
            _count_per_document(current_chunks, "chunks_after"), "document_id", "left"
        )
        .join(
            _count_per_document(dropped_vector_keys, "vectors_dropped"),
            "document_id",
            "left",
        )
        .fillna(0)
    )


def record_served_versions(warehouse: Warehouse, report: DataFrame) -> None:
    """Record the versions reported by ``replace_chunks`` as served.

    If a run fails before this step, the next run reprocesses the same documents.
    """
    warehouse.upsert(
        tables.SERVED_VERSIONS,
        report.filter(col("checksum").isNotNull()),
        report.filter(col("outcome") != "kept").select("document_id"),
    )


def relabel_chunks(warehouse: Warehouse, manifest: DataFrame) -> DataFrame:
    """Propagate the manifest's business units and sensitivity levels to the index and chunks.

    Returns the label changes.
    """
    changes = materialize(
        audit.find_label_changes(warehouse.read(tables.CHUNKS), manifest)
    )
    new_labels = StoredLookup(
        changes.select("chunk_id", "new_unit", "new_level"), "chunk_id"
    )
    for table in filterfalse(warehouse.is_empty, (tables.INDEX_ENTRIES, tables.CHUNKS)):
        affected_rows = new_labels.join(
            warehouse.read_partitions(table, changes), by="chunk_id"
        )
        relabelled = materialize(
            deduplicate_chunks(affected_rows).withColumns(
                {
                    "business_unit": col("new_unit"),
                    "sensitivity_level": col("new_level"),
                }
            )
        )
        stale_keys = relabelled.select("chunk_id", table.partition_source)
        warehouse.upsert(table, relabelled, stale_keys, stored=True)
    return changes


def synchronize(
    warehouse: Warehouse, landing: Landing, model: EmbeddingModel = HashingModel()
) -> DataFrame:
    """Sync chunks, labels, embeddings and any existing index with a landing folder.

    Returns a per-document report.
    """
    has_index = not warehouse.is_empty(tables.INDEX_CELLS)
    report = materialize(
        refresh_gold(warehouse, landing, warehouse.read(tables.SERVED_VERSIONS))
    )
    record_served_versions(warehouse, report)
    relabel_chunks(warehouse, landing.manifest)
    reindex(warehouse, warehouse.read(tables.CHUNKS), model)
    if has_index:
        refresh_index(warehouse, landing.manifest, model.name)
    return report


def _with_text_signals(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """Add control counts summed over pages, and inferred labels where the manifest lacks them.

    A label can span a page break, so inference needs the full text. It is reassembled only for
    documents with a missing label.
    """
    sum_exprs = (
        F.sum(name).cast("int").alias(name)
        for name in ("control_count", "obligation_count")
    )
    counts = (
        analytics.with_control_counts(pages, "page_text")
        .groupBy(*VERSION_KEY)
        .agg(*sum_exprs)
    )
    is_missing_label = (
        analytics.manifest_document_type().isNull()
        | analytics.manifest_regulatory_domain().isNull()
    )
    unlabelled_docs = documents.filter(is_missing_label)
    texts = silver.reassemble_text(filter_by_keys(pages, unlabelled_docs, VERSION_KEY))
    inferred_labels = analytics.with_inferred_labels(texts).drop("text")
    return documents.join(counts, list(VERSION_KEY)).join(
        inferred_labels, list(VERSION_KEY), "left"
    )


def _compute_refresh_outcomes(
    old_chunks: DataFrame, changed_docs: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return each document's ``outcome``, previous chunk count and, if changed, new checksum."""
    manifest_ids = (
        manifest.select("document_id").distinct().withColumn("is_listed", lit(True))
    )
    outcome = (
        when(col("chunks_before").isNull(), "added")
        .when(col("checksum").isNotNull(), "replaced")
        .when(col("is_listed"), "kept")
        .otherwise("removed")
    )
    return (
        _count_per_document(old_chunks, "chunks_before")
        .join(manifest_ids, "document_id", "left")
        .join(changed_docs, "document_id", "full")
        .select("document_id", "checksum", outcome.alias("outcome"), "chunks_before")
    )


def _count_per_document(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("document_id").agg(F.count("*").alias(count_column))
