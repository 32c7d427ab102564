"""Helpers for reading feeds, watching folders and processing micro-batches.

A feed is a folder to which a producer adds Parquet files. No job here sets a watermark, because
late records must never be dropped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from doclake.scratch import materialize, scratch_scope
from doclake.sources.folders import list_files_per_row
from doclake.sources.snapshot import INPUT_SCHEMAS

# By default Spark ignores files more than a week older than the newest it has seen.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Progress:
    """A stream's checkpoint location and trigger interval, such as "1 minute".

    Without an interval, the stream processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None


def read_feed(
    spark: SparkSession,
    table_name: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one of the input tables as a stream, using its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).options(
        **_NO_FILE_AGE_LIMIT_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def watch_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Stream new and modified files, with each file's key in ``folders`` as its ``place`` column.

    Spark's file sources skip empty files, names that start with ``.`` or ``_``, and modified files.
    Instead, every trigger lists the folders, and stateful deduplication drops files already
    emitted. Producers should move files into place only once they are fully written.
    """
    ticks = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    listings = (
        list_files_per_row(ticks, path).withColumn("place", lit(name))
        for name, path in folders.items()
    )
    return reduce(DataFrame.unionByName, listings).dropDuplicates()


def start_foreach_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame], None], config: Progress
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, with a ``batch_id`` column.

    The batch is materialized in the caller's session, so it can be read repeatedly without being
    recomputed. A failed batch is replayed, so ``process_batch`` must be idempotent.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # The query ID is tied to the checkpoint, so batch IDs never collide across streams.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            process_batch(
                materialize(batch_df, spark).withColumn(
                    "batch_id", lit(f"{query_id}-{epoch_id}")
                )
            )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )
