"""Full rebuild from the landing folder to Gold, resumable after each layer."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from doclake.functions.dates import resolve_run_timestamp
from doclake.operators.embedding import EmbeddingModel, HashingModel
from doclake.plans.bronze import MANIFEST_NAME, ingest_bronze
from doclake.plans.gold import GOLD_TABLES, build_gold
from doclake.plans.silver import SILVER_TABLES, build_silver
from doclake.sources import tables
from doclake.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")


def rebuild(
    warehouse: Warehouse,
    source_folder: str,
    reviews: DataFrame,
    run_id: str,
    manifest_name: str = MANIFEST_NAME,
    model: EmbeddingModel = HashingModel(),
    as_of: date | None = None,
    last_layer: str = LAYERS[-1],
) -> list[str]:
    """Build the layers through ``last_layer`` that ``run_id`` has not finished; return their names.

    A layer is marked finished only after all its tables are written. Rerunning an interrupted layer
    creates no duplicates: Bronze appends only new versions, and the other layers overwrite.
    """
    jobs = {
        "bronze": partial(ingest_bronze, warehouse, source_folder, manifest_name),
        "silver": partial(build_silver, warehouse, f"{source_folder}/{manifest_name}"),
        "gold": partial(build_gold, warehouse, reviews, model, as_of=as_of),
    }
    checkpoints = warehouse.read(tables.FINISHED_LAYERS).filter(col("run_id") == run_id)
    finished = {row["layer"] for row in checkpoints.collect()}
    pending = [
        layer
        for layer in LAYERS[: LAYERS.index(last_layer) + 1]
        if layer not in finished
    ]
    for layer in pending:
        jobs[layer]()
        warehouse.append_record(
            tables.FINISHED_LAYERS,
            run_id=run_id,
            layer=layer,
            finished_ts=resolve_run_timestamp(),
        )
    return pending


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct documents in each Bronze, Silver and Gold table."""
    counts = (
        warehouse.read(table).agg(
            lit(table.short_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("document_id").alias("document_count"),
        )
        for table in (tables.BRONZE, *SILVER_TABLES, *GOLD_TABLES)
    )
    return reduce(DataFrame.unionByName, counts)
