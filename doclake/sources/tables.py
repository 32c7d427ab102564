"""Lakehouse table definitions: names, schemas, keys and partitioning.

``raw`` holds ingested data, ``curated`` extracted content, ``semantic`` retrieval data,
``serving`` assistant activity, and ``governance`` audit results and quarantined records.
"""

from dataclasses import dataclass, replace
from enum import Enum
from typing import Self

from pyspark.sql import DataFrame, SparkSession


class Partitioning(Enum):
    """A table's partitioning strategy. Each value is the DDL for the partition column."""

    BY_HASH = "bucket int"
    BY_DAY = "day date"
    BY_MONTH = "month date"
    BY_BATCH = "batch_id string"
    BY_CELL = "cell bigint"

    @property
    def column(self) -> str:
        return self.value.split()[0]


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``partition_source`` is the column the partition value is derived from. If the row count per
    hash key is unbounded, ``overflow_by`` names the column used to distribute a skewed key's rows.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    partitioning: Partitioning | None = None
    partition_source: str | None = None
    overflow_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    @property
    def catalog(self) -> str:
        return ".".join(self.name.split(".")[:-2])

    @property
    def database(self) -> str:
        return ["default", *self.name.split(".")][-2]

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2]

    def named(self, name: str) -> Self:
        return replace(self, name=name)

    def in_database(self, database: str) -> Self:
        return self.named(f"{database}.{self.short_name}")


def column_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


# Pages per document are bounded by the size of one file, but chunks per document ID are unbounded.
_PARTITION_BY_DOCUMENT = (Partitioning.BY_HASH, "document_id")
_PARTITION_BY_DOCUMENT_OR_CHUNK = (*_PARTITION_BY_DOCUMENT, "chunk_id")
_PARTITION_BY_FILE = (Partitioning.BY_HASH, "file_name")
_PARTITION_BY_REQUEST_DAY = (Partitioning.BY_DAY, "query_ts")
_PARTITION_BY_BATCH = (Partitioning.BY_BATCH, "batch_id")

VERSION_KEY = ("document_id", "checksum")

# Manifest CSV fields, mapped by position.
MANIFEST_SCHEMA = """
    document_id string, file_name string, source_system string, business_unit string,
    regulatory_domain string, document_type string, sensitivity_level string,
    effective_date string, expiration_date string, owner_name string, owner_email string"""
MANIFEST_COLUMNS = column_names(MANIFEST_SCHEMA)
MANIFEST_ROW_SCHEMA = f"line_no bigint, {MANIFEST_SCHEMA}"

BRONZE = Table(
    "raw.bronze_documents",
    """document_id string, source_path string, file_name string, file_extension string,
    ingest_ts timestamp, file_size_bytes bigint, source_system string, checksum string,
    content_path string""",
    VERSION_KEY,
    *_PARTITION_BY_DOCUMENT,
)
BRONZE_REPAIR = BRONZE.named("raw.bronze_repair")
BRONZE_PROVENANCE = Table(
    "raw.bronze_provenance",
    """document_id string, source_system string, source_uri string, ingestion_ts timestamp,
    file_name string, mime_type string, file_size_bytes bigint, content_sha256 string,
    storage_path string, sensitivity_level string, business_unit string,
    ingestion_run_id string""",
    ("document_id", "content_sha256"),
)
CURRENT_VERSIONS = Table(
    "raw.current_versions", "document_id string, checksum string", ("document_id",)
)
ARRIVED_FILES = Table(
    "raw.arrived_files",
    "file_name string, content_path string, file_size_bytes bigint, checksum string",
    ("file_name", "checksum"),
    *_PARTITION_BY_FILE,
)
ARRIVED_MANIFEST_ROWS = Table(
    "raw.arrived_manifest_rows",
    "document_id string, file_name string, source_system string",
    ("document_id", "file_name", "source_system"),
    *_PARTITION_BY_FILE,
)
DROPPED_FILES = Table(
    "raw.dropped_files",
    "file_name string, checksum string",
    ("file_name",),
    *_PARTITION_BY_FILE,
)
DELIVERED_LINES = Table(
    "raw.delivered_lines",
    f"delivered_ts timestamp, delivery_name string, row_no int, {MANIFEST_SCHEMA}",
    ("delivered_ts", "delivery_name", "row_no"),
    *_PARTITION_BY_DOCUMENT,
)
CURRENT_MANIFEST = Table(
    "raw.current_manifest", MANIFEST_SCHEMA, ("document_id",), *_PARTITION_BY_DOCUMENT
)

SILVER_DOCUMENTS = Table(
    "curated.silver_documents",
    """document_id string, checksum string, doc_title string, doc_type string,
    doc_language string, effective_date string, expiration_date string, owner_name string,
    owner_email string, business_unit string, regulatory_domain string,
    sensitivity_level string, extraction_status string, page_count int, char_count bigint,
    silver_updated_ts timestamp""",
    VERSION_KEY,
)
SILVER_PAGES = Table(
    "curated.silver_document_pages",
    """document_id string, checksum string, page_number int, page_text string,
    extraction_ts timestamp""",
    (*VERSION_KEY, "page_number"),
)
SILVER_SECTIONS = Table(
    "curated.silver_document_sections",
    """document_id string, checksum string, section_id string, section_title string,
    section_order int, section_text string, start_page int, end_page int,
    extraction_ts timestamp""",
    (*VERSION_KEY, "section_order"),
)

CURRENT_DOCUMENTS = Table(
    "curated.current_documents",
    f"{SILVER_DOCUMENTS.schema}, file_name string, line_no bigint",
    ("document_id",),
    *_PARTITION_BY_DOCUMENT,
)
CURRENT_PAGES = Table(
    "curated.current_document_pages",
    SILVER_PAGES.schema,
    SILVER_PAGES.key,
    *_PARTITION_BY_DOCUMENT,
)
CURRENT_SECTIONS = Table(
    "curated.current_document_sections",
    SILVER_SECTIONS.schema,
    SILVER_SECTIONS.key,
    *_PARTITION_BY_DOCUMENT,
)

EXTRACTED_FILES = Table(
    "curated.extracted_files",
    """file_name string, checksum string, doc_title string, doc_language string,
    extraction_status string, page_count int, char_count bigint, extraction_ts timestamp""",
    ("file_name",),
    *_PARTITION_BY_BATCH,
)
EXTRACTED_PAGES = Table(
    "curated.extracted_pages",
    "file_name string, page_number int, page_text string, extraction_ts timestamp",
    ("file_name", "page_number"),
    *_PARTITION_BY_BATCH,
)
EXTRACTED_SECTIONS = Table(
    "curated.extracted_sections",
    """file_name string, section_id string, section_title string, section_order int,
    section_text string, start_page int, end_page int, extraction_ts timestamp""",
    ("file_name", "section_order"),
    *_PARTITION_BY_BATCH,
)

VALID_MANIFEST = Table("curated.valid_manifest_rows", MANIFEST_ROW_SCHEMA, ("line_no",))
CURATED_DOCUMENTS = Table(
    "curated.documents",
    """document_id string, doc_title string, doc_type string, language_code string,
    effective_date date, version_label string, owner_org string, extraction_status string,
    page_count int, char_count bigint, sensitivity_level string, business_unit string,
    quality_score double, silver_updated_ts timestamp""",
    ("document_id",),
)
CURATED_PAGES = Table(
    "curated.document_pages",
    """document_id string, page_number int, page_text string, ocr_confidence double,
    rotation_degrees int, has_tables boolean, has_signatures boolean, extraction_engine string,
    extraction_ts timestamp""",
    ("document_id", "page_number"),
)
CURATED_SECTIONS = Table(
    "curated.document_sections",
    """document_id string, section_id string, section_title string, section_level int,
    section_order int, start_page int, end_page int, section_text string,
    norm_section_type string, sensitivity_level string""",
    ("document_id", "section_order"),
)

CHUNKS = Table(
    "semantic.gold_chunks",
    """chunk_id string, document_id string, section_id string, chunk_index int,
    chunk_text string, token_count int, start_char_offset int, end_char_offset int,
    citation_label string, sensitivity_level string, business_unit string,
    gold_created_ts timestamp""",
    ("chunk_id",),
    *_PARTITION_BY_DOCUMENT_OR_CHUNK,
)
EMBEDDINGS = Table(
    "semantic.gold_chunk_embeddings",
    """chunk_id string, document_id string, embedding_model string, embedding_dim int,
    embedding_vector array<double>, vector_norm double, index_status string,
    indexed_ts timestamp""",
    ("chunk_id",),
    *_PARTITION_BY_DOCUMENT_OR_CHUNK,
)
SERVED_VERSIONS = Table(
    "semantic.served_versions",
    CURRENT_VERSIONS.schema,
    CURRENT_VERSIONS.key,
    *_PARTITION_BY_DOCUMENT,
)
DOC_ANALYTICS = Table(
    "semantic.gold_doc_analytics",
    """document_id string, doc_type string, policy_domain string, control_count int,
    obligation_count int, risk_score double, staleness_days int, coverage_score double,
    analytics_ts timestamp""",
    ("document_id",),
)
INDEX_ENTRIES = Table(
    "semantic.vector_index",
    """chunk_id string, document_id string, business_unit string, sensitivity_level string,
    doc_type string, effective_date date, embedding_model string, embedding_dim int,
    embedding_vector array<double>, vector_norm double, previous_status string,
    indexed_ts timestamp, cell bigint""",
    ("chunk_id",),
    Partitioning.BY_CELL,
    "cell",
)
INDEX_CELLS = Table(
    "semantic.vector_index_cells",
    """embedding_model string, embedding_dim int, region bigint, cell bigint,
    centre array<double>, fitted_on bigint""",
    ("embedding_model", "embedding_dim", "cell"),
)
TOPIC_CENTRES = Table(
    "semantic.topic_centres",
    "topic_id int, document_count bigint, centre array<double>",
    ("topic_id",),
)

QUERY_LOG = Table(
    "serving.rag_queries",
    """query_id string, query_ts timestamp, requester_principal string, requester_role string,
    business_unit string, sensitivity_level string, question_text string,
    retrieval_strategy string, top_k int, retrieved_chunk_ids array<string>,
    response_text string, citation_payload string, latency_ms int, feedback_rating int""",
    ("query_id",),
    *_PARTITION_BY_REQUEST_DAY,
)
REPLIES = Table(
    "serving.replies",
    """query_id string, query_ts timestamp, decision string, retrieved_chunk_ids array<string>,
    response_text string, citation_payload string, confidence double, flags array<string>,
    latency_ms int""",
    ("query_id",),
    *_PARTITION_BY_REQUEST_DAY,
)
EVAL_SAMPLES = Table(
    "serving.rag_eval_samples",
    """eval_sample_id string, created_ts timestamp, query_id string, question_text string,
    expected_answer string, expected_citations array<string>, actual_answer string,
    actual_citations array<string>, groundedness_score double, relevance_score double,
    compliance_score double, review_status string, reviewer string""",
    ("eval_sample_id",),
)
ACCEPTED_FEEDBACK = Table(
    "serving.accepted_feedback",
    """feedback_id bigint, query_id string, feedback_ts timestamp, principal string,
    feedback_rating int""",
    ("feedback_id",),
)
HOURLY_METRICS = Table(
    "serving.hourly_metrics",
    """hour_start timestamp, strategy string, request_count bigint, empty_count bigint,
    mean_latency_ms double, max_latency_ms int""",
    ("hour_start", "strategy"),
    Partitioning.BY_MONTH,
    "hour_start",
)

REQUEST_DECISIONS = Table(
    "governance.request_decisions",
    "query_id string, query_ts timestamp, decision string, allowed_levels array<string>",
    ("query_id",),
    *_PARTITION_BY_REQUEST_DAY,
)
POLICY_FINDINGS = Table(
    "governance.policy_findings",
    """query_id string, hit_position int, chunk_id string, requester_principal string,
    violation string, chunk_unit string, chunk_level string""",
    ("query_id", "hit_position"),
)
ENTITLEMENT_FINDINGS = Table(
    "governance.entitlement_findings",
    """query_id string, requester_principal string, requester_role string,
    business_unit string, finding string, chunks_retrieved int""",
    ("query_id",),
)
POLICY_ALERTS = Table(
    "governance.policy_alerts",
    """query_id string, query_ts timestamp, requester_principal string, off_unit_count int,
    too_sensitive_count int, chunk_ids array<string>""",
    ("query_id",),
    Partitioning.BY_MONTH,
    "query_ts",
)
UNIDENTIFIED_BRONZE = Table(
    "governance.unidentified_bronze_rows",
    BRONZE.schema,
    ("source_path", "checksum", "ingest_ts"),
)
INCOMPLETE_MANIFEST = Table(
    "governance.incomplete_manifest_rows", MANIFEST_ROW_SCHEMA, ("line_no",)
)
REJECTED_DELIVERIES = Table(
    "governance.rejected_delivery_lines",
    f"delivery_name string, row_no int, {MANIFEST_SCHEMA}",
    ("delivery_name", "row_no"),
    Partitioning.BY_HASH,
    "delivery_name",
)
QUARANTINED_MANIFEST = Table(
    "governance.quarantined_manifest_rows",
    f"{MANIFEST_ROW_SCHEMA}, failed_rules array<string>",
    ("line_no",),
)
QUARANTINED_DOCUMENTS = Table(
    "governance.quarantined_documents", QUARANTINED_MANIFEST.schema, ("document_id",)
)
UNMATCHED_FILES = Table(
    "governance.unmatched_files", ARRIVED_FILES.schema, ARRIVED_FILES.key
)
UNDECODABLE_FILES = Table(
    "governance.undecodable_files",
    "file_name string, file_size_bytes bigint, checksum string",
    ("file_name", "checksum"),
)
REJECTED_FEEDBACK = Table(
    "governance.rejected_feedback",
    f"{ACCEPTED_FEEDBACK.schema}, reason string",
    ("feedback_id",),
)
MODEL_RUNS = Table(
    "governance.model_runs",
    """model_name string, model_path string, trained_ts timestamp, metric string,
    holdout_rows bigint, holdout_value double""",
    ("model_path",),
)
FINISHED_LAYERS = Table(
    "governance.finished_layers",
    "run_id string, layer string, finished_ts timestamp",
    ("run_id", "layer"),
)
