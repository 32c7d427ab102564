"""Queries over the landing directory and the Bronze table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doclake.operators import bronze, history, synthetic
from doclake.operators.manifest import get_current_rows
from doclake.plans import corpus
from doclake.plans.bronze import merge_bronze
from doclake.queries.defaults import DEFAULT_REPORT_DATE, DEFAULT_REPORT_TS
from doclake.scratch import new_scratch_path
from doclake.sources import tables
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files in name order, with extension, size and checksum."""
    return bronze.file_inventory(Snapshot(spark, data_dir).files)


def landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with no manifest row and rows with no file, which ingestion would drop."""
    data = Snapshot(spark, data_dir)
    return bronze.reconcile(bronze.fingerprint_files(data.files), data.manifest)


def bronze_merge(
    spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_REPORT_TS
) -> DataFrame:
    """Merge the landed files into Bronze and return it, with ``is_new`` on inserted versions."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark, {tables.BRONZE: data.bronze})
    new_versions = merge_bronze(warehouse, data.landing, run_ts)
    flags = new_versions.select(*tables.VERSION_KEY, lit(True).alias("is_new"))
    merged = warehouse.read(tables.BRONZE).join(flags, list(tables.VERSION_KEY), "left")
    return merged.select(*tables.BRONZE.columns, "is_new").fillna(False)


def bronze_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's MIME type, initial labels and first ingestion run."""
    data = Snapshot(spark, data_dir)
    return history.build_provenance(data.bronze, data.manifest)


def verify_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the checksums stored in Bronze with those of the current files."""
    data = Snapshot(spark, data_dir)
    return history.verify_integrity(data.bronze, bronze.fingerprint_files(data.files))


def duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical content stored in Bronze under more than one document ID."""
    return history.find_duplicate_content(Snapshot(spark, data_dir).bronze)


def duplicate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster document IDs that are linked by versions with identical content."""
    return history.duplicate_families(Snapshot(spark, data_dir).bronze)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's numbered versions with their validity intervals."""
    return history.version_history(Snapshot(spark, data_dir).bronze)


def ingestion_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new versus re-ingested content for each ingestion run."""
    return history.summarize_ingestion_runs(Snapshot(spark, data_dir).bronze)


def render_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the standard Markdown document for each manifest entry."""
    rendered = synthetic.render(get_current_rows(Snapshot(spark, data_dir).manifest))
    return rendered.select("document_id", "header_text", "body")


def generate_corpus(
    spark: SparkSession, data_dir: str, seed: int = 7, today: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Write a synthetic landing directory as large as the real one and return its manifest."""
    num_files = Snapshot(spark, data_dir).table("landing_files").count()
    return corpus.generate_corpus(
        spark, new_scratch_path(spark, "corpus"), num_files, seed, today
    )
