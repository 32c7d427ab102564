"""Queries over the served chunks, their embeddings and the vector index."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from doclake.functions.dates import resolve_run_timestamp
from doclake.operators import bronze, vector_status
from doclake.operators.embedding import EmbeddingModel, HashingModel
from doclake.operators.retrieval import FACETS
from doclake.plans import gold, indexing, nightly, silver
from doclake.queries.defaults import (
    DEFAULT_REPORT_DATE,
    DEFAULT_REPORT_TS,
    TARGET_DIM,
    TARGET_MODEL,
)
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.manifest_csv import parse_delivery_lines
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse


def gold_build(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Build Silver and Gold from the landed files and return the citable chunks."""
    data = Snapshot(spark, data_dir)
    parsed = silver.fingerprint_and_parse(data.files)
    current_versions = bronze.get_current_versions(parsed, data.manifest)
    warehouse = Warehouse.scratch(spark, {tables.CURRENT_VERSIONS: current_versions})
    silver.write_silver_tables(
        warehouse, silver.silver_from_parsed(parsed, data.manifest)
    )
    gold.build_gold(warehouse, data.reviews, as_of=as_of)
    return warehouse.read(tables.CHUNKS)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync served chunks with changed and withdrawn documents and return each chunk's outcome."""
    data = Snapshot(spark, data_dir)
    serving_tables = {
        tables.CHUNKS: data.chunks,
        tables.EMBEDDINGS: vector_status.with_norm(data.vectors),
    }
    warehouse = Warehouse.scratch(spark, serving_tables)
    return gold.refresh_gold(warehouse, data.landing, data.bronze).drop("checksum")


def nightly_update(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = HashingModel()
) -> DataFrame:
    """Run the landed files and manifest deliveries through every layer and return the index."""
    data = Snapshot(spark, data_dir)
    run_ts = resolve_run_timestamp()
    serving_tables = {
        tables.CHUNKS: data.chunks,
        tables.EMBEDDINGS: vector_status.with_norm(data.vectors),
    }
    warehouse = Warehouse.scratch(spark, serving_tables | {tables.BRONZE: data.bronze})
    indexing.publish_index(
        warehouse, materialize(indexing.get_indexable_entries(data.corpus))
    )
    deliveries = parse_delivery_lines(data.table("manifest_deliveries"))
    nightly.update(warehouse, data.landing, deliveries, model, run_ts=run_ts)
    is_new = (col("gold_created_ts") == lit(run_ts)).alias("is_new")
    return (
        warehouse.read(tables.INDEX_ENTRIES)
        .join(
            warehouse.read(tables.CHUNKS).select("chunk_id", is_new).distinct(),
            "chunk_id",
            "left",
        )
        .select("chunk_id", "document_id", "is_new", *FACETS, "embedding_model")
    )


def embed_chunks(
    spark: SparkSession, data_dir: str, model: EmbeddingModel = HashingModel()
) -> DataFrame:
    """Embed every published chunk and return the embeddings table."""
    warehouse = Warehouse.scratch(spark)
    indexing.embed_all(warehouse, Snapshot(spark, data_dir).chunks, model)
    return warehouse.read(tables.EMBEDDINGS)


def vector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimension, norm and any validation failure of each chunk's current vector."""
    return vector_status.check_vector_health(Snapshot(spark, data_dir).vectors)


def reindex_plan(
    spark: SparkSession, data_dir: str, model: str = TARGET_MODEL, dim: int = TARGET_DIM
) -> DataFrame:
    """List the published chunks that need re-embedding for the target model, with the reason."""
    data = Snapshot(spark, data_dir)
    return vector_status.build_reindex_plan(data.chunks, data.vectors, model, dim)


def reindex_apply(
    spark: SparkSession,
    data_dir: str,
    model: EmbeddingModel = HashingModel(dim=TARGET_DIM),
    run_ts: datetime = DEFAULT_REPORT_TS,
    target: str = TARGET_MODEL,
) -> DataFrame:
    """Apply the reindex plan and return the embeddings table with each chunk's outcome.

    By default the offline model substitutes for ``target`` and is recorded under its own name. Pass
    the real model to get vectors that are comparable with the retained ones.
    """
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, {tables.EMBEDDINGS: vector_status.with_norm(data.vectors)}
    )
    plan = indexing.reindex(warehouse, data.chunks, model, run_ts, target).select(
        "chunk_id", "reason"
    )
    outcome = (
        when(col("reason").isNull(), "kept")
        .when(col("reason") == "missing", "inserted")
        .otherwise("replaced")
    )
    embeddings = warehouse.read(tables.EMBEDDINGS)
    return embeddings.join(plan, "chunk_id", "left").select(
        "chunk_id",
        outcome.alias("outcome"),
        *embeddings.drop("chunk_id", "document_id").columns
    )


def build_vector_index(
    spark: SparkSession, data_dir: str, model: str = TARGET_MODEL, dim: int = TARGET_DIM
) -> DataFrame:
    """Build an index for the target model and return its entries with previous and new status."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, {tables.EMBEDDINGS: vector_status.with_norm(data.vectors)}
    )
    indexing.build_index(warehouse, data.chunks, data.manifest, model, dim)
    statuses = vector_status.current_vectors(warehouse.read(tables.EMBEDDINGS))
    return (
        warehouse.read(tables.INDEX_ENTRIES)
        .join(statuses.select("chunk_id", "index_status"), "chunk_id")
        .select(
            "chunk_id",
            "document_id",
            "business_unit",
            "sensitivity_level",
            "doc_type",
            "previous_status",
            "index_status",
            "cell",
        )
    )
