"""Operators for the manifest, a log of document metadata where each document's last row is current."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from doclake.relational.joins import salted_join
from doclake.relational.keyed import latest_per_key
from doclake.sources.tables import MANIFEST_COLUMNS


def drop_null_ids(df: DataFrame) -> DataFrame:
    return df.filter(col("document_id").isNotNull())


def has_required_fields() -> Column:
    """Return true if both ``document_id`` and ``file_name`` are non-null."""
    return col("document_id").isNotNull() & col("file_name").isNotNull()


def get_current_rows(manifest: DataFrame) -> DataFrame:
    """Return the row with the highest ``line_no`` for each document."""
    return latest_per_key(drop_null_ids(manifest), "document_id", "line_no")


def get_latest_rows_per_file(manifest: DataFrame) -> DataFrame:
    """Return the latest row for each ``(document_id, file_name)`` pair."""
    return latest_per_key(
        manifest.filter(has_required_fields()), ["document_id", "file_name"], "line_no"
    )


def join_file_results(documents: DataFrame, file_results: DataFrame) -> DataFrame:
    """Inner join documents to per-file results on ``file_name``.

    Computing the results before the join parses each file once, even if many documents share it.
    """
    return salted_join(documents, file_results, "file_name", by="document_id")


def apply_deliveries(manifest: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert delivered rows and return each document's current row with its ``outcome``.

    Rows with the required fields are applied on top of the manifest, ordered by ``delivered_ts``,
    ``delivery_name`` and ``row_no``. Updates replace the entire row, so a later null overwrites an
    earlier value.
    """
    row_struct = struct(*MANIFEST_COLUMNS)
    arrival_order = struct("delivered_ts", "delivery_name", "row_no")
    existing = get_current_rows(manifest).select(
        "document_id", row_struct.alias("before")
    )
    updates = (
        deliveries.filter(has_required_fields())
        .groupBy("document_id")
        .agg(max_by(row_struct, arrival_order).alias("after"))
    )
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("after") != col("before"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(updates, "document_id", "full")
        .select(coalesce("after", "before").alias("row"), outcome.alias("outcome"))
        .select("row.*", "outcome")
    )
