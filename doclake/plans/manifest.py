"""Jobs that ingest delivered manifest files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from doclake.operators.manifest import (
    apply_deliveries,
    get_current_rows,
    has_required_fields,
)
from doclake.relational.ordering import with_window_columns
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.manifest_csv import read_deliveries, write_manifest
from doclake.sources.warehouse import Warehouse, exclude_existing_keys


def ingest_deliveries(warehouse: Warehouse, delivery_folder: str) -> DataFrame:
    """Read all delivered lines and quarantine those missing a document id or file name."""
    return _quarantine_invalid_lines(
        warehouse, read_deliveries(warehouse.spark, delivery_folder)
    )


def persist_valid_lines(warehouse: Warehouse, delivered_lines: DataFrame) -> DataFrame:
    """Persist and return the valid delivered lines, and quarantine the invalid ones."""
    valid_lines = _quarantine_invalid_lines(warehouse, delivered_lines).filter(
        "is_valid"
    )
    warehouse.append(
        tables.DELIVERED_LINES, warehouse.unseen(tables.DELIVERED_LINES, valid_lines)
    )
    return valid_lines


def amend_manifest(
    warehouse: Warehouse, manifest: DataFrame, delivered_lines: DataFrame
) -> DataFrame:
    """Return the manifest with all valid lines delivered so far appended.

    The current rows of the result are upserted into the current manifest table.
    """
    persist_valid_lines(warehouse, delivered_lines)
    max_line_no = manifest.agg(F.max("line_no")).first()[0] or 0
    stored_lines = warehouse.read(tables.DELIVERED_LINES)
    numbered_lines = with_window_columns(
        stored_lines, [], tables.DELIVERED_LINES.key, totals={"place": lit(1)}
    )
    appended_lines = numbered_lines.withColumn(
        "line_no", col("place") + max_line_no
    ).select(manifest.columns)
    amended = materialize(manifest.unionByName(appended_lines))

    current = materialize(get_current_rows(amended))
    existing = warehouse.read(tables.CURRENT_MANIFEST)
    new_rows, stale_rows = (
        exclude_existing_keys(*pair, existing.columns)
        for pair in ((current, existing), (existing, current))
    )
    warehouse.upsert(
        tables.CURRENT_MANIFEST, new_rows, stale_rows.select("document_id")
    )
    return amended


def update_manifest(
    warehouse: Warehouse,
    manifest: DataFrame,
    delivery_folder: str,
    output_path: str,
    receipts: DataFrame | None = None,
) -> DataFrame:
    """Apply a folder of deliveries to a manifest and export the result to a new CSV folder.

    Deliveries are ordered by file modification time, unless ``receipts`` provides a
    ``delivered_ts`` for their ``delivery_name``. Returns the updated rows with each row's outcome.
    """
    lines = ingest_deliveries(warehouse, delivery_folder)
    if receipts is not None:
        receipt_times = receipts.select(
            "delivery_name", col("delivered_ts").alias("received_ts")
        )
        lines = lines.join(receipt_times, "delivery_name", "left").withColumn(
            "delivered_ts", coalesce("received_ts", "delivered_ts")
        )
    updated = materialize(apply_deliveries(manifest, lines))
    write_manifest(updated, output_path)
    return updated


def _quarantine_invalid_lines(
    warehouse: Warehouse, delivered_lines: DataFrame
) -> DataFrame:
    """Quarantine invalid lines and return all lines with an ``is_valid`` flag.

    Lines with a null ``delivered_ts`` come from the base manifest and do not require a file name.
    """
    is_base_manifest_line = (
        col("delivered_ts").isNull() & col("document_id").isNotNull()
    )
    lines = materialize(
        delivered_lines.withColumn(
            "is_valid", has_required_fields() | is_base_manifest_line
        )
    )
    rejected_lines = warehouse.unseen(
        tables.REJECTED_DELIVERIES, lines.filter(~col("is_valid"))
    )
    warehouse.append(tables.REJECTED_DELIVERIES, rejected_lines)
    return lines
