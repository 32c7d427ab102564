"""Starts streaming jobs by name, using the warehouse's chunks and the default embedding model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doclake.operators.embedding import HashingModel
from doclake.plans.bronze import DOCUMENTS_FOLDER
from doclake.sources import tables
from doclake.sources.warehouse import Warehouse
from doclake.streaming import indexing, ingestion, serving
from doclake.streaming.feeds import Progress, read_feed

JOB_FEEDS = {
    "bronze": ("landing_files", "manifest_rows"),
    "silver": ("landing_files",),
    "embeddings": ("published_chunks",),
    "index": ("chunk_vectors",),
    "query-log": ("query_log",),
    "alerts": ("query_log",),
}


def start_job(
    warehouse: Warehouse,
    job_name: str,
    root: str,
    config: Progress,
    manifest: DataFrame | None = None,
) -> StreamingQuery:
    """Start a job on its feeds, which are the subfolders of ``root`` named in ``JOB_FEEDS``."""
    feeds = [
        read_feed(warehouse.spark, table_name, f"{root}/{table_name}")
        for table_name in JOB_FEEDS[job_name]
    ]
    model = HashingModel()
    match job_name:
        case "bronze":
            documents_folder = f"{root}/{DOCUMENTS_FOLDER}"
            return ingestion.stream_bronze(warehouse, *feeds, documents_folder, config)
        case "silver":
            return ingestion.stream_silver(warehouse, *feeds, config)
        case "embeddings":
            return indexing.stream_embeddings(warehouse, *feeds, config, model)
        case "index":
            if manifest is None:
                raise ValueError(
                    "the index stream needs a manifest for its type and date filters"
                )
            chunks = warehouse.read(tables.CHUNKS)
            return indexing.stream_index(
                warehouse, *feeds, chunks, manifest, model.name, model.dim, config
            )
        case "query-log":
            return serving.stream_query_log(warehouse, *feeds, config)
        case _:
            return serving.stream_alerts(
                warehouse, *feeds, warehouse.read(tables.CHUNKS), config
            )
