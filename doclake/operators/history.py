"""Version history, duplicate detection and ingestion run statistics from the Bronze table.

Earlier runs may have appended duplicate versions or rows with a null id. Every operator in this
module handles both cases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    struct,
    unix_micros,
    when,
)

from doclake.functions.files import mime_type
from doclake.operators.manifest import drop_null_ids
from doclake.relational.graph import connected_components
from doclake.relational.joins import salted_join
from doclake.relational.keyed import earliest_per_key
from doclake.relational.ordering import with_window_columns
from doclake.sources.tables import VERSION_KEY


def get_earliest_records(bronze: DataFrame) -> DataFrame:
    """Return the earliest record for each document version."""
    return earliest_per_key(drop_null_ids(bronze), VERSION_KEY, "ingest_ts")


def build_provenance(bronze: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each version with its MIME type, initial document labels and first ingestion run."""
    initial_labels = earliest_per_key(
        drop_null_ids(manifest), "document_id", "line_no"
    ).select("document_id", "sensitivity_level", "business_unit")
    versions = get_earliest_records(bronze)
    return salted_join(
        versions, initial_labels, "document_id", "left", by="checksum"
    ).select(
        "document_id",
        "source_system",
        col("source_path").alias("source_uri"),
        col("ingest_ts").alias("ingestion_ts"),
        "file_name",
        mime_type("file_extension").alias("mime_type"),
        "file_size_bytes",
        col("checksum").alias("content_sha256"),
        col("content_path").alias("storage_path"),
        "sensitivity_level",
        "business_unit",
        format_string("run-%d", unix_micros("ingest_ts")).alias("ingestion_run_id"),
    )


def verify_integrity(bronze: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Compare each stored checksum with the current file: ``intact``, ``changed`` or ``missing``."""
    stored_checksums = (
        drop_null_ids(bronze)
        .groupBy("document_id", "file_name", "checksum")
        .agg(F.max("ingest_ts").alias("last_ingest_ts"))
    )
    current_checksums = fingerprints.select(
        "file_name", col("checksum").alias("current_checksum")
    )
    status = (
        when(col("current_checksum").isNull(), "missing")
        .when(col("current_checksum") == col("checksum"), "intact")
        .otherwise("changed")
    )
    return salted_join(
        stored_checksums,
        current_checksums,
        "file_name",
        "left",
        by=struct(*VERSION_KEY),
    ).select(
        "document_id",
        "file_name",
        "checksum",
        "current_checksum",
        status.alias("status"),
        "last_ingest_ts",
    )


def find_duplicate_content(bronze: DataFrame) -> DataFrame:
    """Return the checksums shared by more than one document id."""
    return (
        drop_null_ids(bronze)
        .groupBy("checksum")
        .agg(
            count_distinct("document_id").alias("document_count"),
            F.min("document_id").alias("first_document_id"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .filter(col("document_count") > 1)
    )


def duplicate_families(bronze: DataFrame) -> DataFrame:
    """Cluster document ids that have shared non-empty content, directly or transitively.

    Documents with the same checksum are linked to their minimum id rather than pairwise.
    """
    versions = (
        drop_null_ids(bronze)
        .filter(col("file_size_bytes") > 0)
        .select(*VERSION_KEY)
        .distinct()
    )
    shared_checksums = (
        versions.groupBy("checksum")
        .agg(F.min("document_id").alias("target"), F.max("document_id").alias("last"))
        .filter(col("target") != col("last"))
    )
    edges = salted_join(
        versions, shared_checksums, "checksum", by="document_id"
    ).select(col("document_id").alias("source"), "target")
    components = connected_components(edges).toDF("document_id", "family_id")
    cluster_sizes = components.groupBy("family_id").agg(
        (count("*") + 1).alias("family_size")
    )
    members = (
        drop_null_ids(bronze)
        .select("document_id")
        .distinct()
        .join(components, "document_id", "left")
        .withColumn("family_id", coalesce("family_id", "document_id"))
    )
    return salted_join(
        members, cluster_sizes, "family_id", "left", by="document_id", like=components
    ).select(
        "document_id", "family_id", coalesce("family_size", lit(1)).alias("family_size")
    )


def get_version_starts(bronze: DataFrame) -> DataFrame:
    """Return each version's first ingestion time (``valid_from``) and ingestion run count."""
    return (
        drop_null_ids(bronze)
        .groupBy(*VERSION_KEY)
        .agg(
            F.min("ingest_ts").alias("valid_from"),
            count_distinct("ingest_ts").alias("run_count"),
        )
    )


def version_history(bronze: DataFrame) -> DataFrame:
    """Return each document's numbered versions with their validity intervals (SCD Type 2)."""
    return with_window_columns(
        get_version_starts(bronze),
        ["document_id"],
        ["valid_from", "checksum"],
        totals={"version_no": lit(1)},
        following={"valid_to": col("valid_from")},
    ).select(
        "document_id",
        "checksum",
        col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_latest"),
        "run_count",
    )


def summarize_ingestion_runs(bronze: DataFrame) -> DataFrame:
    """Count the new documents, new versions and redundant rows in each ingestion run."""
    row_counts = bronze.groupBy("ingest_ts").agg(
        count("*").alias("rows_written"),
        count_if(col("document_id").isNull()).alias("rows_without_id"),
    )
    first_seen = F.min("ingest_ts").alias("ingest_ts")
    versions = drop_null_ids(bronze).groupBy(*VERSION_KEY).agg(first_seen)
    documents = versions.groupBy("document_id").agg(first_seen)

    def count_per_run(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("ingest_ts").agg(count("*").alias(count_col))

    runs = (
        row_counts.join(count_per_run(versions, "new_versions"), "ingest_ts", "left")
        .join(count_per_run(documents, "new_documents"), "ingest_ts", "left")
        .fillna(0)
        .withColumn(
            "redundant_rows",
            col("rows_written") - col("rows_without_id") - col("new_versions"),
        )
    )
    return with_window_columns(
        runs, [], ["ingest_ts"], totals={"total_versions": col("new_versions")}
    )
