"""Validation and aggregation of user feedback ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from doclake.operators.requests import deduplicate_requests, valid_rating
from doclake.relational.joins import filter_by_keys, salted_join


def validate_events(events: DataFrame, query_log: DataFrame) -> DataFrame:
    """Deduplicate events and add ``previous_rating`` and a rejection ``reason`` (null if valid).

    Only the requester may rate a request, and the rating must be between 1 and 5.
    """
    logged_requests = deduplicate_requests(query_log).select(
        "query_id",
        "requester_principal",
        col("feedback_rating").alias("previous_rating"),
        lit(True).alias("is_logged"),
    )
    is_requester = (col("principal") == col("requester_principal")).eqNullSafe(True)
    reason = (
        when(col("is_logged").isNull(), "unknown_request")
        .when(~is_requester, "not_the_requester")
        .when(valid_rating().isNull(), "rating_off_scale")
    )
    distinct_events = events.dropDuplicates(["feedback_id"])
    joined = salted_join(
        distinct_events, logged_requests, "query_id", "left", by="feedback_id"
    )
    return joined.select(*events.columns, "previous_rating", reason.alias("reason"))


def get_latest_ratings(
    validated_events: DataFrame, accepted_events: DataFrame
) -> DataFrame:
    """Return the latest rating for each request with a valid event in ``validated_events``.

    ``accepted_events`` holds all events accepted so far. The result includes the previously logged
    rating, the ``new_rating`` with its timestamp, and the event count.
    """
    is_accepted = col("reason").isNull()
    rated_requests = (
        validated_events.filter(is_accepted)
        .select("query_id", "previous_rating")
        .distinct()
    )
    return (
        filter_by_keys(accepted_events, rated_requests, "query_id")
        .groupBy("query_id")
        .agg(
            max_by("feedback_rating", struct("feedback_ts", "feedback_id")).alias(
                "new_rating"
            ),
            F.max("feedback_ts").alias("feedback_ts"),
            count("*").alias("accepted_events"),
        )
        .join(rated_requests, "query_id")
    )
