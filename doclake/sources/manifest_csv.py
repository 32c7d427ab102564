"""Read and write manifests: UTF-8 CSV with a header and eleven string fields mapped by position."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)

from doclake.scratch import materialize
from doclake.sources.folders import read_line_splits, list_files
from doclake.sources.tables import MANIFEST_COLUMNS, MANIFEST_SCHEMA

# Quotes are escaped by doubling, as in RFC 4180, and whitespace in a field is preserved. Extra
# fields are dropped only after parsing, so maxColumns must be large enough to hold them.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxColumns": "1000000",
}
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def scan_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest file or a folder of part files, with no guaranteed row order."""
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .options(header="true", **_CSV_OPTIONS)
        .csv(path)
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest and add a 1-based ``line_no`` column.

    Large files are read in parallel splits. Row order is restored from the file path, the split
    offset and the position within the split.
    """
    split_key = ["file_path", "file_block_start"]
    manifest_df = materialize(
        scan_manifest(spark, path).select(
            *MANIFEST_COLUMNS,
            *(f"_metadata.{name}" for name in split_key),
            monotonically_increasing_id().alias("place"),
        )
    )
    # Safe to collect: one row per split, and the driver already lists the splits to plan the scan.
    split_stats = manifest_df.groupBy(split_key).agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    split_stats = split_stats.toArrow().sort_by(
        [(name, "ascending") for name in split_key]
    )
    line_counts = split_stats["lines"].to_numpy()
    offsets = line_counts.cumsum() - line_counts + 1 - split_stats["first"].to_numpy()
    offsets_df = spark.createDataFrame(split_stats.append_column("shift", [offsets]))
    return manifest_df.join(broadcast(offsets_df), split_key).select(
        (col("place") + col("shift")).alias("line_no"), *MANIFEST_COLUMNS
    )


def write_manifest(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the eleven manifest fields as CSV part files with headers, preserving row order."""
    df.select(*MANIFEST_COLUMNS).write.mode(mode).options(
        header="true", **_CSV_OPTIONS
    ).csv(path)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data rows of every CSV file in a folder of manifest deliveries.

    ``row_no`` is the 1-based line number after the header, skipping empty lines. ``delivered_ts``
    is the file's modification time.
    """
    return read_listed_deliveries(list_files(spark, folder))


def read_listed_deliveries(listing_df: DataFrame) -> DataFrame:
    """Like ``read_deliveries``, but for a file listing. Large files are read in parallel splits."""
    column_mapping = {"file_name": "delivery_name", "modified_ts": "delivered_ts"}
    splits_df = read_line_splits(listing_df).withColumnsRenamed(column_mapping)
    return parse_delivery_lines(
        splits_df.withColumn("csv_text", col("content").cast("string")), "split_start"
    )


def parse_delivery_lines(csv_df: DataFrame, *order_cols: str) -> DataFrame:
    """Parse ``csv_text`` into data rows. A delivery may span splits ordered by ``order_cols``."""
    split_key = ["delivery_name", "delivered_ts", *order_cols]
    lines = array_remove(split("csv_text", r"\r?\n"), "")
    splits_df = materialize(
        csv_df.select(*split_key, lines.alias("lines")).withColumn(
            "size", size("lines")
        )
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*split_key[:2]).orderBy(*split_key)
    )
    offsets_df = splits_df.select(
        *split_key, (running_total - col("size")).alias("offset")
    )
    fields = (
        _unquote_field(get("fields", i)).alias(name)
        for i, name in enumerate(MANIFEST_COLUMNS)
    )
    return (
        splits_df.select(*split_key, posexplode("lines").alias("place", "line"))
        .join(offsets_df, split_key)
        .select(
            *split_key[:2],
            (col("offset") + col("place")).cast("int").alias("row_no"),
            regexp_extract_all(concat("line", lit(",")), lit(_FIELD_PATTERN), 1).alias(
                "fields"
            ),
        )
        .filter(col("row_no") > 0)
        .select(*split_key[:2], "row_no", *fields)
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(
        when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(field),
        lit(""),
    )
