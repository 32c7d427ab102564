"""Jobs that keep the embeddings table and the vector index in sync with the served chunks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, equal_null, lit, struct

from doclake.functions.dates import resolve_run_timestamp
from doclake.operators import vector_index, vector_status
from doclake.operators.chunking import deduplicate_chunks
from doclake.operators.embedding import EmbeddingModel, HashingModel, embed_chunks
from doclake.operators.retrieval import EMBEDDING_SPACE_KEY, get_vector_entries
from doclake.relational.joins import StoredLookup, filter_by_keys
from doclake.scratch import materialize, materialize_with_metric
from doclake.sources import tables
from doclake.sources.inputs import Corpus
from doclake.sources.warehouse import Warehouse

# Recluster an embedding space once it exceeds this multiple of the entry count it was trained on.
RECLUSTER_GROWTH_FACTOR = 4


def embed_all(
    warehouse: Warehouse,
    chunks: DataFrame,
    model: EmbeddingModel = HashingModel(),
    run_ts: datetime | None = None,
) -> int:
    """Embed all chunks, then replace the embeddings table with one row each; return the count."""
    embeddings = embed_chunks(
        deduplicate_chunks(chunks), model, resolve_run_timestamp(run_ts)
    )
    return warehouse.replace(tables.EMBEDDINGS, embeddings)


def reindex(
    warehouse: Warehouse,
    chunks: DataFrame,
    model: EmbeddingModel = HashingModel(),
    run_ts: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Embed the chunks that lack a valid vector for ``model`` and return the applied reindex plan.

    Superseded rows and vectors of unpublished chunks are deleted, leaving one row per published
    chunk. If ``model`` is a substitute for a ``target`` model, vectors that are valid for the
    target are kept, and new vectors are still tagged with the model that produced them.
    """
    existing = warehouse.read(tables.EMBEDDINGS)
    plan = materialize(
        vector_status.build_reindex_plan(
            chunks, existing, target or model.name, model.dim
        )
    )
    chunks_to_embed = deduplicate_chunks(filter_by_keys(chunks, plan, "chunk_id"))
    new_vectors = embed_chunks(chunks_to_embed, model, resolve_run_timestamp(run_ts))

    published_ids = (
        chunks.select("chunk_id").distinct().withColumn("is_published", lit(True))
    )
    duplicate_or_orphan_ids = materialize(
        existing.groupBy("chunk_id")
        .count()
        .join(published_ids, "chunk_id", "left")
        .filter((col("count") > 1) | col("is_published").isNull())
    )
    duplicate_ids = duplicate_or_orphan_ids.filter("is_published").join(
        plan, "chunk_id", "left_anti"
    )
    latest_vectors = vector_status.current_vectors(
        filter_by_keys(existing, duplicate_ids, "chunk_id")
    )
    stale_ids = plan.select("chunk_id").unionByName(
        duplicate_or_orphan_ids.select("chunk_id")
    )
    warehouse.upsert(
        tables.EMBEDDINGS,
        materialize(new_vectors.select(existing.columns).unionByName(latest_vectors)),
        stale_ids,
    )
    return plan


def get_indexable_entries(corpus: Corpus) -> DataFrame:
    """Return the published chunks that have a valid vector with ready or pending status."""
    return get_vector_entries(corpus, ("ready", "pending"))


def publish_index(
    warehouse: Warehouse, entries: DataFrame, cleared: Column | None = None
) -> None:
    """Recluster the embedding spaces of the materialized ``entries`` and replace them in the index.

    Spaces matching the ``cleared`` predicate are removed even if they have no new entries. All
    other spaces remain searchable.
    """
    new_cells, assigned = vector_index.train_and_assign_cells(_to_index_rows(entries))
    rebuilt_spaces = StoredLookup(
        vector_index.summarize_spaces(new_cells).select(
            *EMBEDDING_SPACE_KEY, "regions"
        ),
        EMBEDDING_SPACE_KEY,
    )
    is_replaced = col("regions").isNotNull() | lit(cleared).eqNullSafe(True)
    old_entries, old_cells = (
        rebuilt_spaces.join(warehouse.read(table), "left", by="cell")
        for table in (tables.INDEX_ENTRIES, tables.INDEX_CELLS)
    )
    stale_ids = (
        old_entries.filter(is_replaced)
        .select("chunk_id")
        .union(entries.select("chunk_id"))
    )
    all_cells = materialize(
        old_cells.filter(~is_replaced).select(new_cells.columns).union(new_cells)
    )
    warehouse.upsert(tables.INDEX_ENTRIES, assigned, stale_ids)
    warehouse.overwrite(tables.INDEX_CELLS, all_cells)


def build_index(
    warehouse: Warehouse, chunks: DataFrame, manifest: DataFrame, model: str, dim: int
) -> int:
    """Rebuild the index for a model's ready and pending vectors, and mark the pending ones ready.

    Returns the number of vectors indexed.
    """
    indexable = get_indexable_entries(
        Corpus(chunks, warehouse.read(tables.EMBEDDINGS), manifest)
    )
    model_entries = indexable.filter(vector_status.is_indexable(model, dim))
    entries, entry_count = materialize_with_metric(model_entries, count("*"))
    is_model_space = (col("embedding_model") == model) & (col("embedding_dim") == dim)
    publish_index(warehouse, entries, cleared=is_model_space)
    _mark_ready(warehouse, entries)
    return entry_count


def update_index(
    warehouse: Warehouse, entries: DataFrame, stale_ids: DataFrame
) -> None:
    """Upsert ``entries`` into the index, removing the old entries of the chunks in ``stale_ids``.

    Entries are assigned to existing cells. New cells are trained for any embedding space that has
    none or has exceeded ``RECLUSTER_GROWTH_FACTOR``.
    """
    entries = materialize(_to_index_rows(entries))
    cells = materialize(warehouse.read(tables.INDEX_CELLS))
    existing_spaces = StoredLookup(
        vector_index.summarize_spaces(cells), EMBEDDING_SPACE_KEY
    )
    assigned = vector_index.assign_cells(existing_spaces.matching(entries), cells)
    if not (new_space_entries := existing_spaces.not_matching(entries)).isEmpty():
        new_cells, newly_assigned = vector_index.train_and_assign_cells(
            new_space_entries
        )
        warehouse.append(tables.INDEX_CELLS, new_cells)
        assigned = assigned.unionByName(newly_assigned)
    warehouse.upsert(tables.INDEX_ENTRIES, assigned, stale_ids.select("chunk_id"))

    index = warehouse.read(tables.INDEX_ENTRIES)
    space_sizes = (
        index.groupBy(*EMBEDDING_SPACE_KEY)
        .count()
        .join(existing_spaces.rows, list(EMBEDDING_SPACE_KEY))
    )
    spaces_to_recluster = space_sizes.filter(
        col("count") > RECLUSTER_GROWTH_FACTOR * col("fitted_on")
    )
    if not spaces_to_recluster.isEmpty():
        publish_index(
            warehouse,
            materialize(
                filter_by_keys(index, spaces_to_recluster, EMBEDDING_SPACE_KEY).drop(
                    "cell"
                )
            ),
        )


def sync_index(warehouse: Warehouse, entries: DataFrame) -> int:
    """Sync the index to match the materialized ``entries`` and return the changed chunk count.

    Vectors are excluded from the comparison, and only cells with differences are rewritten.
    """
    index = warehouse.read(tables.INDEX_ENTRIES)
    entry_metadata = struct(
        *index.drop("embedding_vector", "previous_status", "cell").columns
    )
    expected = _to_index_rows(entries).select(
        "chunk_id", entry_metadata.alias("wanted")
    )
    joined = expected.join(
        index.select("chunk_id", entry_metadata.alias("held")), "chunk_id", "full"
    )
    changed_ids, changed_count = materialize_with_metric(
        joined.filter(~equal_null("wanted", "held")).select("chunk_id"), count("*")
    )
    if changed_count:
        update_index(
            warehouse, filter_by_keys(entries, changed_ids, "chunk_id"), changed_ids
        )
    return changed_count


def refresh_index(warehouse: Warehouse, manifest: DataFrame, model: str) -> None:
    """Sync the index with the chunks and embeddings tables, and mark ``model``'s vectors ready."""
    corpus = Corpus(
        warehouse.read(tables.CHUNKS), warehouse.read(tables.EMBEDDINGS), manifest
    )
    entries = materialize(vector_status.with_norm(get_indexable_entries(corpus)))
    sync_index(warehouse, entries)
    _mark_ready(warehouse, entries.filter(col("embedding_model") == model))


def search_index(warehouse: Warehouse, searches: DataFrame) -> DataFrame:
    """Run searches against the stored index."""
    entries = warehouse.read(tables.INDEX_ENTRIES)
    cells = warehouse.read(tables.INDEX_CELLS)
    return vector_index.index_search(searches, entries, cells)


def _to_index_rows(entries: DataFrame) -> DataFrame:
    entries_with_norm = (
        entries
        if "vector_norm" in entries.columns
        else vector_status.with_norm(entries)
    )
    return entries_with_norm.withColumnRenamed("index_status", "previous_status")


def _mark_ready(warehouse: Warehouse, entries: DataFrame) -> None:
    row_key = ["chunk_id", "indexed_ts"]
    pending_entries = entries.filter(col("index_status") == "pending")
    pending_rows = filter_by_keys(
        warehouse.read(tables.EMBEDDINGS), pending_entries, row_key
    ).dropDuplicates(row_key)
    ready_rows = materialize(pending_rows.withColumn("index_status", lit("ready")))
    warehouse.upsert(
        tables.EMBEDDINGS,
        ready_rows,
        ready_rows.select(*row_key, "document_id"),
        stored=True,
    )
