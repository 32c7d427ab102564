"""Access control, per-caller views and audit queries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doclake.functions import layout
from doclake.operators import access, audit, extraction, metadata
from doclake.operators.manifest import join_file_results, get_current_rows
from doclake.plans import gold, governance
from doclake.queries.defaults import DEFAULT_REPORT_DATE
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse

DEFAULT_ANALYST = "u00001@corp.example"
DEFAULT_CALLERS = (
    "svc-assistant",
    "u00001@corp.example",
    "u00002@corp.example",
    "u00005@corp.example",
    "u00007@corp.example",
    "visitor@guest.example",
)


def effective_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal's direct and transitive group memberships."""
    return access.effective_groups(Snapshot(spark, data_dir).entitlements)


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each principal's roles, business units and how much of the corpus they can access."""
    data = Snapshot(spark, data_dir)
    return access.access_review(data.entitlements, data.chunks)


def secured_chunks(
    spark: SparkSession, data_dir: str, callers: Sequence[str] = DEFAULT_CALLERS
) -> DataFrame:
    """Return the chunks within each caller's business units and sensitivity scope."""
    data = Snapshot(spark, data_dir)
    view_names = {caller: f"secured_chunks_{i}" for i, caller in enumerate(callers)}
    return governance.register_secured_chunk_views(
        data.chunks, data.entitlements, view_names
    ).select(
        "caller",
        "chunk_id",
        "document_id",
        "chunk_text",
        "citation_label",
        "sensitivity_level",
        "business_unit",
    )


def secured_doc_analytics(
    spark: SparkSession, data_dir: str, callers: Sequence[str] = DEFAULT_CALLERS
) -> DataFrame:
    """Return the document analytics each caller can access as an analyst or compliance officer."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gold.publish_analytics(
        warehouse, data.files, data.corpus, data.reviews, DEFAULT_REPORT_DATE
    )
    view_names = {
        caller: f"secured_doc_analytics_{i}" for i, caller in enumerate(callers)
    }
    return governance.register_secured_analytics_views(
        warehouse, data.manifest, data.entitlements, view_names
    )


def masked_titles(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = tuple(access.ROLES)
) -> DataFrame:
    """Return each role's view of the current documents, with sensitive titles masked."""
    data = Snapshot(spark, data_dir)
    titles = extraction.decode_texts(data.files).select(
        "file_name", layout.extract_title("text", "file_name").alias("doc_title")
    )
    normalized_metadata = metadata.normalize(
        get_current_rows(data.manifest), data.reviews
    )
    documents = materialize(join_file_results(normalized_metadata, titles))

    def build_role_view(role: str) -> DataFrame:
        view = governance.register_masked_documents_view(
            documents, [role], f"masked_documents_{role}"
        )
        return view.select(lit(role).alias("caller_role"), "*")

    return reduce(DataFrame.unionByName, map(build_role_view, roles))


def analyst_document_view(
    spark: SparkSession, data_dir: str, caller: str = DEFAULT_ANALYST
) -> DataFrame:
    """Return the four document columns an analyst can access, for the documents in their scope."""
    data = Snapshot(spark, data_dir)
    quality_df = extraction.with_extraction_quality(
        extraction.decode_texts(data.files)
    ).drop("text")
    documents = join_file_results(
        metadata.normalize(get_current_rows(data.manifest), data.reviews), quality_df
    )
    return access.get_analyst_documents(documents, data.entitlements, caller)


def analyst_query_view(
    spark: SparkSession, data_dir: str, caller: str = DEFAULT_ANALYST
) -> DataFrame:
    """Return the five log columns an analyst can access, for their own business units."""
    data = Snapshot(spark, data_dir)
    return access.get_analyst_requests(data.log, data.entitlements, caller)


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending request's authorization decision and allowed sensitivity levels."""
    data = Snapshot(spark, data_dir)
    decisions = access.authorize(
        data.questions, access.build_access_profiles(data.entitlements)
    )
    return decisions.select("query_id", "decision", "allowed_levels")


def policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged retrievals outside the request's business unit or above its sensitivity limit."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    governance.audit_retrievals(warehouse, data.log, data.chunks)
    return warehouse.read(tables.POLICY_FINDINGS)


def entitlement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged requests served under a role or business unit the requester does not have."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    governance.audit_entitlements(warehouse, data.log, data.entitlements)
    return warehouse.read(tables.ENTITLEMENT_FINDINGS)


def unused_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find role and business unit grants that were never used, as candidates for revocation."""
    data = Snapshot(spark, data_dir)
    return audit.find_unused_entitlements(data.entitlements, data.log)


def relabel_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the manifest's labels to the served chunks and return the changes."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark, {tables.CHUNKS: data.chunks})
    return gold.relabel_chunks(warehouse, data.manifest)


def answer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each logged answer to its document versions, flagging superseded or expired ones."""
    data = Snapshot(spark, data_dir)
    return audit.answer_lineage(data.log, data.chunks, data.bronze, data.manifest)
