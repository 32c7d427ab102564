"""Compliance audits of served requests and of the access labels on served chunks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    when,
)

from doclake.functions import labels
from doclake.functions.arrays import element_count, empty_string_array
from doclake.functions.dates import utc_day
from doclake.operators import access, metadata
from doclake.operators.chunking import deduplicate_chunks, with_document_fields
from doclake.operators.history import get_version_starts
from doclake.operators.manifest import get_current_rows
from doclake.operators.requests import (
    deduplicate_requests,
    explode_chunk_ids,
    join_retrieved_chunks,
)
from doclake.relational.joins import salted_join
from doclake.relational.ordering import with_window_columns
from doclake.scratch import materialize


def find_policy_violations(log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return hits that are unknown, outside the request's business unit or above its max sensitivity."""
    hits = deduplicate_requests(log).select(
        "*", posexplode("retrieved_chunk_ids").alias("index", "chunk_id")
    )
    published_chunks = deduplicate_chunks(_select_chunk_labels(chunks)).withColumn(
        "is_published", lit(True)
    )
    violation = (
        when(col("is_published").isNull(), "unknown_chunk")
        .when(_is_unit_mismatch(), "other_unit")
        .when(_exceeds_max_sensitivity().isNull(), "unknown_level")
        .when(_exceeds_max_sensitivity(), "above_ceiling")
    )
    return (
        salted_join(
            hits,
            published_chunks,
            "chunk_id",
            "left",
            by="query_id",
            like=explode_chunk_ids(log),
        )
        .select(
            "query_id",
            (col("index") + 1).alias("hit_position"),
            "chunk_id",
            "requester_principal",
            violation.alias("violation"),
            "chunk_unit",
            "chunk_level",
        )
        .filter(col("violation").isNotNull())
    )


def build_policy_alerts(log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return one alert per request that retrieved published chunks outside its unit or max sensitivity."""
    return (
        join_retrieved_chunks(log, _select_chunk_labels(chunks))
        .filter(_is_unit_mismatch() | _exceeds_max_sensitivity())
        .groupBy("query_id", "query_ts", "requester_principal")
        .agg(
            count_if(_is_unit_mismatch()).cast("int").alias("off_unit_count"),
            count_if(_exceeds_max_sensitivity())
            .cast("int")
            .alias("too_sensitive_count"),
            sort_array(collect_list("chunk_id")).alias("chunk_ids"),
        )
    )


def entitlement_findings(log: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Return requests whose role, unit or max sensitivity the requester is not currently entitled to."""
    max_level_by_role = {
        name: max(
            set(role.levels) & set(labels.SENSITIVITY_LEVELS),
            key=labels.SENSITIVITY_LEVELS.index,
        )
        for name, role in access.ROLES.items()
    }
    role_max_rank = labels.level_rank(
        labels.map_value("requester_role", max_level_by_role)
    )
    sensitivity_violation = when(
        labels.level_rank("sensitivity_level") > role_max_rank, "ceiling_too_high"
    )
    requests = deduplicate_requests(
        log.withColumn("chunks_retrieved", element_count("retrieved_chunk_ids"))
    )
    return (
        access.with_denial_reason(requests, access.build_access_profiles(entitlements))
        .select(
            "query_id",
            "requester_principal",
            "requester_role",
            "business_unit",
            coalesce("refusal", sensitivity_violation).alias("finding"),
            "chunks_retrieved",
        )
        .filter(col("finding").isNotNull())
    )


def find_unused_entitlements(entitlements: DataFrame, log: DataFrame) -> DataFrame:
    """Return users and services with granted roles or units that none of their requests have used.

    Groups are excluded because they do not make requests.
    """
    usage = log.groupBy(col("requester_principal").alias("principal")).agg(
        collect_set("requester_role").alias("claimed_roles"),
        collect_set("business_unit").alias("claimed_units"),
        F.max("query_ts").alias("last_request_ts"),
    )
    groups = entitlements.select(col("member_of").alias("principal")).distinct()

    def unused_grants(grant_type: str) -> Column:
        claimed = coalesce(f"claimed_{grant_type}", empty_string_array())
        return array_except(grant_type, claimed).alias(f"unused_{grant_type}")

    return (
        access.build_access_profiles(entitlements)
        .join(groups, "principal", "left_anti")
        .join(usage, "principal", "left")
        .select(
            "principal",
            unused_grants("roles"),
            unused_grants("units"),
            "last_request_ts",
        )
        .filter(size("unused_roles") + size("unused_units") > 0)
    )


def find_label_changes(chunks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return chunks whose labels are out of date with their document's, with the old and new values.

    A known sensitivity level is never lowered, since a section may be stricter than its document.
    """
    documents = metadata.clean_labels(get_current_rows(manifest)).select(
        "document_id",
        col("business_unit").alias("document_unit"),
        col("sensitivity_level").alias("document_level"),
    )
    old_level = col("sensitivity_level")
    document_level = col("document_level")
    old_rank = coalesce(labels.level_rank(old_level), lit(0))
    is_stricter = labels.level_rank(document_level) > old_rank
    new_level = when(is_stricter, document_level).otherwise(old_level)
    same_unit = col("new_unit").eqNullSafe(col("old_unit"))
    same_level = col("new_level").eqNullSafe(col("old_level"))
    return (
        with_document_fields(chunks, documents)
        .select(
            "chunk_id",
            "document_id",
            col("business_unit").alias("old_unit"),
            coalesce("document_unit", "business_unit").alias("new_unit"),
            old_level.alias("old_level"),
            new_level.alias("new_level"),
        )
        .filter(~(same_unit & same_level))
    )


def answer_lineage(
    log: DataFrame, chunks: DataFrame, bronze: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return the document version current at query time for each request and retrieved document.

    This is an as-of join: requests and versions are unioned into one timeline per document, and each
    request takes the preceding version. Cost scales with their sum, not their product, even for hot keys.
    """
    versions = materialize(get_version_starts(bronze).drop("run_count"))
    documents = (
        versions.groupBy("document_id")
        .agg(F.max("valid_from").alias("last_change"))
        .join(metadata.clean_labels(get_current_rows(manifest)), "document_id", "full")
        .select("document_id", "last_change", "expiration_date")
    )
    retrieval_events = (
        join_retrieved_chunks(
            log,
            with_document_fields(chunks.select("chunk_id", "document_id"), documents),
        )
        .groupBy(
            "query_id",
            "document_id",
            col("query_ts").alias("instant"),
            (col("last_change") > col("query_ts"))
            .eqNullSafe(True)
            .alias("superseded_since"),
            metadata.is_expired_on(utc_day("query_ts")).alias("was_expired"),
        )
        .agg(count("*").cast("int").alias("chunk_count"))
    )
    version_events = versions.withColumnsRenamed(
        {"valid_from": "instant", "checksum": "version"}
    )
    # Version rows have a null query_id, so they sort before requests with the same timestamp.
    timeline = with_window_columns(
        retrieval_events.unionByName(version_events, allowMissingColumns=True),
        ["document_id"],
        ["instant", "query_id", "version"],
        totals={"versions_so_far": col("version").isNotNull().cast("int")},
        previous={"checksum": col("version")},
    )
    return timeline.filter(col("query_id").isNotNull()).select(
        "query_id",
        "document_id",
        "chunk_count",
        "checksum",
        nullif(col("versions_so_far").cast("int"), lit(0)).alias("version_no"),
        "superseded_since",
        "was_expired",
    )


def _select_chunk_labels(chunks: DataFrame) -> DataFrame:
    return chunks.select(
        "chunk_id",
        col("business_unit").alias("chunk_unit"),
        col("sensitivity_level").alias("chunk_level"),
    )


def _is_unit_mismatch() -> Column:
    request_unit = col("business_unit")
    return request_unit.isNotNull() & ~request_unit.eqNullSafe(col("chunk_unit"))


def _exceeds_max_sensitivity() -> Column:
    """Return whether the chunk's level exceeds the request's maximum, or null if either is unknown."""
    return labels.level_rank("chunk_level") > labels.level_rank("sensitivity_level")
