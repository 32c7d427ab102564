"""Document-level and corpus-level compliance analytics.

In this module, ``documents`` always has one row per document with its raw manifest fields.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    transform,
    try_divide,
    unhex,
    when,
)

from doclake.functions import labels, layout, signals, text, vectors
from doclake.functions.arrays import element_count
from doclake.functions.files import checksum
from doclake.operators import extraction, metadata
from doclake.operators.chunking import deduplicate_chunks
from doclake.operators.manifest import (
    join_file_results,
    get_current_rows,
    get_latest_rows_per_file,
)
from doclake.operators.silver import DESCRIPTIVE_FIELDS
from doclake.operators.vector_status import current_vectors
from doclake.relational.joins import salted_join
from doclake.relational.keyed import repartition_across_tasks
from doclake.scratch import materialize
from doclake.sources.tables import DOC_ANALYTICS, VERSION_KEY

# The obligation count and age in days at which each factor reaches half its risk score weight.
_HALF_RISK_OBLIGATIONS = 10
_HALF_RISK_DAYS = 365


def with_inferred_labels(texts: DataFrame) -> DataFrame:
    """Add the most frequently mentioned document type and regulatory domain of each text."""
    return texts.withColumns(
        {
            "mentioned_type": signals.most_mentioned_label(
                "text", labels.DOCUMENT_TYPES
            ),
            "mentioned_domain": signals.most_mentioned_label(
                "text", labels.REGULATORY_DOMAINS
            ),
        }
    )


def with_control_counts(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``control_count`` and ``obligation_count`` for each text."""
    with_counts = df.withColumn("_counts", signals.control_counts(text_column))
    return with_counts.select(*df.columns, "_counts.*")


def manifest_document_type() -> Column:
    return labels.normalize_label("document_type", labels.DOCUMENT_TYPES)


def manifest_regulatory_domain() -> Column:
    return labels.normalize_label("regulatory_domain", labels.REGULATORY_DOMAINS)


def classify(documents: DataFrame) -> DataFrame:
    """Add type, domain and the source of each, preferring manifest labels over inferred ones."""

    def resolve_label(manifest_label: Column, inferred_column: str) -> Column:
        return coalesce(manifest_label, inferred_column, lit("other"))

    def resolve_source(manifest_label: Column, inferred_column: str) -> Column:
        return (
            when(manifest_label.isNotNull(), "manifest")
            .when(col(inferred_column).isNotNull(), "text")
            .otherwise("none")
        )

    doc_type = manifest_document_type()
    domain = manifest_regulatory_domain()
    return documents.withColumns(
        {
            "doc_type": resolve_label(doc_type, "mentioned_type"),
            "type_source": resolve_source(doc_type, "mentioned_type"),
            "policy_domain": resolve_label(domain, "mentioned_domain"),
            "domain_source": resolve_source(domain, "mentioned_domain"),
        }
    )


def with_coverage(
    documents: DataFrame, chunks: DataFrame, embeddings: DataFrame
) -> DataFrame:
    """Add ``coverage_score``: the mean of chunk embedding coverage and metadata completeness."""
    vector_validity = current_vectors(
        embeddings.select(
            "chunk_id",
            "indexed_ts",
            vectors.is_sound("embedding_vector").alias("is_sound"),
        )
    )
    chunk_counts = (
        deduplicate_chunks(chunks)
        .join(vector_validity, "chunk_id", "left")
        .groupBy("document_id")
        .agg(
            count("*").alias("chunk_count"),
            count_if("is_sound").alias("embedded_count"),
        )
    )
    populated_count = sum(
        text.is_filled(field).cast("int") for field in DESCRIPTIVE_FIELDS
    )
    embedding_coverage = coalesce(try_divide("embedded_count", "chunk_count"), lit(0.0))
    metadata_completeness = col("metadata_count") / len(DESCRIPTIVE_FIELDS)
    return (
        documents.join(chunk_counts, "document_id", "left")
        .fillna(0, ["chunk_count", "embedded_count"])
        .withColumn("metadata_count", populated_count)
        .withColumn("coverage_score", (embedding_coverage + metadata_completeness) / 2)
    )


def rule_based_risk() -> Column:
    """Return a risk score from 0 to 1 that increases with sensitivity, obligations, age and expiry.

    An unknown sensitivity level or age is treated as the worst case.
    """

    def saturate(value: Column, half_saturation: int) -> Column:
        return value / (value + half_saturation)

    max_rank = len(labels.SENSITIVITY_LEVELS)
    level_risk = (
        coalesce(labels.level_rank("sensitivity_level"), lit(max_rank)) - 1
    ) / (max_rank - 1)
    obligation_risk = saturate(col("obligation_count"), _HALF_RISK_OBLIGATIONS)
    staleness_days = col("staleness_days")
    age_risk = when(staleness_days.isNull(), 1.0).otherwise(
        saturate(greatest(staleness_days, lit(0)), _HALF_RISK_DAYS)
    )
    return (
        4 * level_risk
        + 3 * obligation_risk
        + 2 * age_risk
        + col("is_expired").cast("int")
    ) / 10


def build_document_analytics(
    documents: DataFrame,
    reviews: DataFrame,
    chunks: DataFrame,
    embeddings: DataFrame,
    as_of: date,
    run_ts: datetime,
) -> DataFrame:
    """Build the analytics table from documents that have inferred labels and control counts."""
    classified = classify(with_coverage(documents, chunks, embeddings))
    cleaned = metadata.clean_labels(
        classified.withColumn("document_type", col("doc_type"))
    )
    return (
        metadata.with_staleness(cleaned, reviews, as_of)
        .withColumns({"risk_score": rule_based_risk(), "analytics_ts": lit(run_ts)})
        .select(*DOC_ANALYTICS.columns)
    )


def build_obligation_register(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Return every body line that contains an obligation, with its heading and page."""
    obligations = (
        extraction.explode_body_lines(texts)
        .withColumn("obligation_count", signals.obligation_count("line_text"))
        .filter(col("obligation_count") > 0)
    )
    return join_file_results(
        documents.select("document_id", "file_name"), obligations
    ).drop("file_name")


def summarize_inventory(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count documents, versions, pages and sections per business unit and regulatory domain."""
    file_stats = files.withColumn("pages", layout.pages(text.decode("content"))).select(
        "file_name",
        checksum("content").alias("checksum"),
        col("pages").isNull().cast("int").alias("unreadable_count"),
        element_count("pages").alias("page_count"),
        element_count(layout.sections("pages")).alias("section_count"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("unreadable_count", "page_count", "section_count")
    ]
    document_stats = (
        join_file_results(get_latest_rows_per_file(manifest), file_stats)
        .dropDuplicates(list(VERSION_KEY))
        .groupBy("document_id")
        .agg(count("*").alias("version_count"), *sum_exprs)
    )
    return (
        document_stats.join(get_current_rows(manifest), "document_id")
        .groupBy("business_unit", "regulatory_domain")
        .agg(
            count("*").alias("document_count"),
            F.sum("version_count").alias("version_count"),
            *sum_exprs,
        )
    )


def section_changes(manifest: DataFrame, texts: DataFrame) -> DataFrame:
    """Return sections added, removed or changed between each document's previous and current file.

    Sections are matched on title and occurrence number of that title. Only digests of the section
    text are materialized and compared. A section that only moved is not reported as a change.
    """
    outline = transform(
        layout.sections(layout.pages("text")),
        lambda section: struct(
            section["section_order"].alias("section_order"),
            section["section_title"].alias("section_title"),
            unhex(checksum(section["section_text"])).alias("digest"),
        ),
    )
    outlines = materialize(texts.select("file_name", outline.alias("outline")))
    file_pairs = materialize(
        _pair_current_and_previous_files(manifest, outlines.select("file_name"))
    )
    files_by_side = file_pairs.unpivot(
        "document_id", ["old", "new"], "side", "file_name"
    )
    title_window = Window.partitionBy("document_id", "side", "section_title").orderBy(
        "section_order"
    )

    def select_section(side: str) -> Column:
        side_section = when(col("side") == side, struct("section_order", "digest"))
        return first(side_section, ignorenulls=True).alias(side)

    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old.digest") != col("new.digest"), "changed")
    )
    return (
        repartition_across_tasks(
            join_file_results(files_by_side, outlines), "document_id"
        )
        .select("document_id", "side", inline("outline"))
        .withColumn("occurrence", row_number().over(title_window))
        .groupBy("document_id", "section_title", "occurrence")
        .agg(select_section("old"), select_section("new"))
        .filter(change_type.isNotNull())
        .select(
            "document_id",
            "section_title",
            "occurrence",
            change_type.alias("change_type"),
            col("old.section_order").alias("old_order"),
            col("new.section_order").alias("new_order"),
        )
    )


def _pair_current_and_previous_files(
    manifest: DataFrame, readable_files: DataFrame
) -> DataFrame:
    """Pair each document's current file (``new``) with its last other manifest file (``old``).

    Only readable files are considered.
    """
    candidates = join_file_results(get_latest_rows_per_file(manifest), readable_files)
    current_files = get_current_rows(manifest).select(
        "document_id", col("file_name").alias("current")
    )
    is_current = col("file_name") == col("current")
    return (
        salted_join(candidates, current_files, "document_id", by="file_name")
        .groupBy("document_id")
        .agg(
            F.max(when(is_current, col("file_name"))).alias("new"),
            max_by("file_name", when(~is_current, col("line_no"))).alias("old"),
        )
        .dropna()
    )
