"""Job that generates a synthetic landing folder for load tests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doclake.functions.dates import resolve_run_timestamp
from doclake.operators.synthetic import generate_manifest, render
from doclake.plans.bronze import DOCUMENTS_FOLDER, MANIFEST_NAME
from doclake.sources.folders import write_files
from doclake.sources.manifest_csv import scan_manifest, write_manifest


def generate_corpus(
    spark: SparkSession,
    output_folder: str,
    count: int = 10,
    seed: int = 7,
    today: date | None = None,
) -> DataFrame:
    """Write ``count`` documents and their manifest from the executors, and return the manifest.

    A rerun overwrites the same files.
    """
    manifest = generate_manifest(
        spark, count, seed, today or resolve_run_timestamp().date()
    )
    files = render(manifest).withColumnRenamed("body", "content")
    write_files(files, f"{output_folder}/{DOCUMENTS_FOLDER}")
    manifest_path = f"{output_folder}/{MANIFEST_NAME}"
    write_manifest(manifest, manifest_path, mode="overwrite")
    return scan_manifest(spark, manifest_path)
