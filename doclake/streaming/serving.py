"""Streaming jobs for the assistant: replies, the query log, hourly metrics and policy alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from doclake.functions.dates import truncate_to_utc_hour
from doclake.operators import audit, monitoring
from doclake.operators.requests import deduplicate_requests, explode_chunk_ids
from doclake.plans.desk import Desk
from doclake.relational.joins import StoredLookup, filter_by_keys
from doclake.sources import tables
from doclake.sources.warehouse import Warehouse, exclude_existing_keys
from doclake.streaming.feeds import Progress, start_foreach_batch


def stream_replies(
    service: Desk, questions: DataFrame, config: Progress
) -> StreamingQuery:
    """Answer and log each question in the micro-batch in which it arrives.

    Permissions, vectors and the index are prepared once, so restart the stream when they change.
    """
    service.prepare()
    return start_foreach_batch(questions, service.serve, config)


def stream_query_log(
    warehouse: Warehouse, requests: DataFrame, config: Progress
) -> StreamingQuery:
    """Log each request once and keep the hourly metrics up to date.

    Metrics for the hours in a batch are recomputed from the log rather than incremented, so late
    requests count toward their own hour and replays are idempotent. Other days of the log are
    skipped by partition pruning, and other hours by a filter on the scan.
    """
    query_hour = truncate_to_utc_hour("query_ts")

    def process_batch(batch_df: DataFrame) -> None:
        batch_hours = StoredLookup(
            batch_df.select(query_hour.alias("hour")).distinct(), "hour"
        )
        bounds = batch_hours.rows.agg(
            unix_seconds(F.min("hour")), unix_seconds(F.max("hour")) + 3600
        )
        start_ts, end_ts = (
            timestamp_seconds(lit(bound).cast("long")) for bound in bounds.first()
        )
        is_in_range = col("query_ts").between(start_ts, end_ts)

        def read_logged_requests() -> DataFrame:
            in_range_df = warehouse.read_partitions(tables.QUERY_LOG, batch_df).filter(
                is_in_range
            )
            return batch_hours.matching(in_range_df.withColumn("hour", query_hour))

        new_requests = exclude_existing_keys(
            deduplicate_requests(batch_df), read_logged_requests(), tables.QUERY_LOG.key
        )
        warehouse.append(tables.QUERY_LOG, new_requests)
        warehouse.upsert(
            tables.HOURLY_METRICS,
            monitoring.compute_hourly_metrics(read_logged_requests()),
        )

    return start_foreach_batch(requests, process_batch, config)


def stream_alerts(
    warehouse: Warehouse, requests: DataFrame, chunks: DataFrame, config: Progress
) -> StreamingQuery:
    """Append one alert per request that retrieved out-of-scope chunks, when it first arrives."""

    def process_batch(batch_df: DataFrame) -> None:
        retrieved_chunks = filter_by_keys(
            chunks, explode_chunk_ids(batch_df), "chunk_id"
        )
        warehouse.append_new(
            tables.POLICY_ALERTS, audit.build_policy_alerts(batch_df, retrieved_chunks)
        )

    request_scopes = requests.select(
        "query_id",
        "query_ts",
        "requester_principal",
        "business_unit",
        "sensitivity_level",
        "retrieved_chunk_ids",
    )
    return start_foreach_batch(request_scopes, process_batch, config)
