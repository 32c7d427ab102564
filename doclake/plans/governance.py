"""Per-caller secured views and query log audits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from doclake.operators import access, audit, metadata
from doclake.operators.manifest import get_current_rows
from doclake.sources import tables
from doclake.sources.warehouse import Warehouse

MASKED_VIEW_COLUMNS = (
    "document_id",
    "doc_type",
    "owner_org",
    "business_unit",
    "sensitivity_level",
    "doc_title_masked",
    "masking_reason",
)


def register_secured_chunk_views(
    chunks: DataFrame, entitlements: DataFrame, view_names: Mapping[str, str]
) -> DataFrame:
    """Register a temporary view per caller with the chunks that caller is authorized to read.

    ``view_names`` maps each caller to their view name. Returns the rows of all views, identified by
    a ``caller`` column.
    """
    return _register_caller_views(
        access.secured_chunks(chunks, entitlements, list(view_names)), view_names
    )


def register_secured_analytics_views(
    warehouse: Warehouse,
    manifest: DataFrame,
    entitlements: DataFrame,
    view_names: Mapping[str, str],
) -> DataFrame:
    """Like ``register_secured_chunk_views``, for the analytics table using the manifest labels."""
    label_columns = ("business_unit", "sensitivity_level")
    document_labels = metadata.clean_labels(get_current_rows(manifest)).select(
        "document_id", *label_columns
    )
    labelled = warehouse.read(tables.DOC_ANALYTICS).join(document_labels, "document_id")
    authorized_rows = access.filter_authorized_analytics(
        labelled, entitlements, list(view_names)
    )
    return _register_caller_views(authorized_rows.drop(*label_columns), view_names)


def register_masked_documents_view(
    documents: DataFrame,
    caller_roles: Sequence[str],
    view_name: str = "masked_documents",
) -> DataFrame:
    """Register a temporary view of curated documents with titles masked based on caller roles."""
    roles = lit(list(caller_roles)).cast("array<string>")
    masked = access.mask_titles(documents, roles).select(*MASKED_VIEW_COLUMNS)
    masked.createOrReplaceTempView(view_name)
    return masked


def audit_retrievals(
    warehouse: Warehouse, query_log: DataFrame, chunks: DataFrame
) -> int:
    """Overwrite the findings for out-of-scope chunk retrievals and return their count."""
    return warehouse.overwrite(
        tables.POLICY_FINDINGS, audit.find_policy_violations(query_log, chunks)
    )


def audit_entitlements(
    warehouse: Warehouse, query_log: DataFrame, entitlements: DataFrame
) -> int:
    """Overwrite the findings for requests served without entitlement and return their count."""
    findings = audit.entitlement_findings(query_log, entitlements)
    return warehouse.overwrite(tables.ENTITLEMENT_FINDINGS, findings)


def _register_caller_views(
    authorized_rows: DataFrame, view_names: Mapping[str, str]
) -> DataFrame:
    for caller, view_name in view_names.items():
        authorized_rows.filter(col("caller") == caller).drop(
            "caller"
        ).createOrReplaceTempView(view_name)
    return authorized_rows
