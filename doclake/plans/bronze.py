"""Jobs that ingest files into the Bronze table."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from doclake import hadoop
from doclake.functions.dates import resolve_run_timestamp
from doclake.operators import bronze, history
from doclake.operators.manifest import has_required_fields
from doclake.scratch import materialize, materialize_with_metric
from doclake.sources import tables
from doclake.sources.archive import Archive
from doclake.sources.folders import read_named_files
from doclake.sources.inputs import Landing
from doclake.sources.manifest_csv import read_manifest
from doclake.sources.warehouse import Warehouse, exclude_existing_keys

DOCUMENTS_FOLDER = "documents"
MANIFEST_NAME = "metadata.csv"


class IngestReport(NamedTuple):
    rows_written: int
    incomplete_manifest_rows: int


def read_landing(
    spark: SparkSession, source_folder: str, manifest_name: str = MANIFEST_NAME
) -> Landing:
    """Read a landing folder's manifest and the files it references."""
    manifest = read_manifest(spark, f"{source_folder}/{manifest_name}")
    return Landing(
        read_named_files(manifest, f"{source_folder}/{DOCUMENTS_FOLDER}"), manifest
    )


def bronze_from_folder(
    spark: SparkSession,
    source_folder: str,
    manifest_name: str = MANIFEST_NAME,
    existing: DataFrame | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Return a landing folder's Bronze rows merged with ``existing``, without writing them."""
    files, manifest = read_landing(spark, source_folder, manifest_name)
    bronze_rows = bronze.build_bronze_rows(
        bronze.fingerprint_files(files), manifest, resolve_run_timestamp(run_ts)
    )
    if existing is None:
        return bronze_rows
    deduplicated = history.get_earliest_records(existing.select(*tables.BRONZE.columns))
    return deduplicated.unionByName(
        bronze_rows.join(deduplicated, list(tables.VERSION_KEY), "left_anti")
    )


def ingest_bronze(
    warehouse: Warehouse,
    source_folder: str,
    manifest_name: str = MANIFEST_NAME,
    table_name: str = tables.BRONZE.name,
    path: str | None = None,
    run_ts: datetime | None = None,
) -> IngestReport:
    """Append a landing folder's new versions to ``path`` if given, otherwise to the table.

    File contents are archived before their rows are written. Manifest rows missing a document id
    or file name are written to a separate table.
    """
    files, manifest = read_landing(warehouse.spark, source_folder, manifest_name)
    incomplete_count = warehouse.overwrite(
        tables.INCOMPLETE_MANIFEST, manifest.filter(~has_required_fields())
    )
    fingerprints = Archive(warehouse).keep(files)
    bronze_rows = bronze.build_bronze_rows(
        fingerprints, manifest, resolve_run_timestamp(run_ts)
    )
    if path:
        rows_written = _append_new_to_path(bronze_rows, path, warehouse.table_format)
    else:
        rows_written = warehouse.append_new(
            tables.BRONZE.named(table_name), bronze_rows
        )
    warehouse.overwrite(
        tables.CURRENT_VERSIONS, bronze.get_current_versions(fingerprints, manifest)
    )
    return IngestReport(rows_written, incomplete_count)


def merge_bronze(
    warehouse: Warehouse, landing: Landing, run_ts: datetime | None = None
) -> DataFrame:
    """Merge a landing batch into Bronze, keeping one row per version, and return the new rows.

    Duplicates from earlier runs are removed, keeping each version's earliest row, and rows without
    a document id are quarantined. A changed file adds a version and never overwrites one.
    """
    _repair_bronze(warehouse)
    fingerprints = Archive(warehouse).keep(landing.files)
    batch = materialize(
        bronze.build_bronze_rows(
            fingerprints, landing.manifest, resolve_run_timestamp(run_ts)
        )
    )
    new_rows = materialize(warehouse.unseen(tables.BRONZE, batch))
    warehouse.append(tables.BRONZE, new_rows)
    return new_rows


def _repair_bronze(warehouse: Warehouse) -> None:
    """Rewrite Bronze if it contains duplicates or rows without a document id.

    Clean rows are first written to a staging table, which is truncated only after Bronze has been
    rewritten. A non-empty staging table therefore indicates an interrupted rewrite, which this
    function resumes.
    """
    existing = warehouse.read(tables.BRONZE)
    is_clean = existing.agg(count("*") == count_distinct(*tables.VERSION_KEY)).first()[
        0
    ]
    if is_clean and warehouse.read(tables.BRONZE_REPAIR).isEmpty():
        return
    missing_id_rows = existing.filter(col("document_id").isNull()).distinct()
    warehouse.append_new(tables.UNIDENTIFIED_BRONZE, missing_id_rows)
    warehouse.append_new(tables.BRONZE_REPAIR, history.get_earliest_records(existing))
    warehouse.overwrite(tables.BRONZE, warehouse.read(tables.BRONZE_REPAIR))
    warehouse.overwrite(tables.BRONZE_REPAIR, existing.filter(lit(False)))


def _append_new_to_path(df: DataFrame, path: str, table_format: str) -> int:
    if hadoop.exists(df.sparkSession, path):
        existing = df.sparkSession.read.load(path, table_format, tables.BRONZE.schema)
        df = exclude_existing_keys(materialize(df), existing, tables.VERSION_KEY)
    new_rows, row_count = materialize_with_metric(
        df.select(*tables.BRONZE.columns), count("*")
    )
    new_rows.write.save(path, table_format, "append")
    return row_count
