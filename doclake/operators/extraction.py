"""Extract documents, pages, sections and outlines from raw file content.

Operators take rows with a ``text`` column and pass all other columns through, so they work on files,
document versions and streams. Null text means the content could not be decoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    first,
    get,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from doclake.functions import layout, signals, text
from doclake.functions.arrays import element_count

EXTRACTION_ENGINE = "plaintext"
SUMMARY_FIELDS = (
    "doc_title",
    "doc_language",
    "extraction_status",
    "page_count",
    "char_count",
)


def decode(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``text``, which is null if the bytes are not valid UTF-8."""
    return files.withColumn("text", text.decode("content")).drop("content")


def decode_texts(files: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``text`` for the files that are valid UTF-8."""
    return decode(
        files.filter(text.is_valid_utf8("content")).select("file_name", "content")
    )


def with_extraction_quality(texts: DataFrame) -> DataFrame:
    """Add extraction quality metrics: status, text length and the ratio of legible characters."""
    return texts.withColumns(
        {
            "extraction_status": signals.extraction_status("text"),
            "text_length": coalesce(length("text"), lit(0)).cast("bigint"),
            "quality_score": text.legible_char_ratio("text"),
        }
    )


def with_document_summary(texts: DataFrame) -> DataFrame:
    """Add title, language, status and size, plus ``page_texts`` for reuse by downstream steps.

    A missing title falls back to ``file_name``.
    """
    return texts.withColumn("page_texts", layout.pages("text")).withColumns(
        {
            "doc_title": layout.extract_title("text", "file_name"),
            "doc_language": signals.detect_language(array_join("page_texts", "\n")),
            "extraction_status": when(col("text").isNull(), "failure").otherwise(
                "success"
            ),
            "page_count": element_count("page_texts"),
            "char_count": layout.char_count("page_texts"),
        }
    )


def with_version_labels(texts: DataFrame) -> DataFrame:
    """Add the first version number mentioned in each text and the number of version mentions."""
    return (
        texts.withColumn("_mentions", signals.extract_version_mentions("text"))
        .withColumns(
            {
                "version_label": get("_mentions", 0),
                "mention_count": element_count("_mentions"),
            }
        )
        .drop("_mentions")
    )


def pages(texts: DataFrame) -> DataFrame:
    """Return one row per page, with a one-based ``page_number`` and ``page_text``."""
    return (
        texts.select(
            "*", posexplode(_page_texts(texts)).alias("page_number", "page_text")
        )
        .withColumn("page_number", col("page_number") + 1)
        .drop("text", "page_texts")
    )


def with_page_diagnostics(page_rows: DataFrame) -> DataFrame:
    """Flag pages with tables or signatures. OCR confidence and rotation are null for plain text."""
    return page_rows.withColumns(
        {
            "has_tables": signals.has_table("page_text"),
            "has_signatures": signals.has_signature("page_text"),
            "extraction_engine": lit(EXTRACTION_ENGINE),
            "ocr_confidence": lit(None).cast("double"),
            "rotation_degrees": lit(None).cast("int"),
        }
    )


def sections(texts: DataFrame) -> DataFrame:
    """Return one row per section, with its order, id, title, text and page range."""
    return (
        texts.select("*", inline(layout.sections(_page_texts(texts))))
        .withColumn("section_id", layout.section_id("section_order"))
        .drop("text", "page_texts")
    )


def classify_sections(section_rows: DataFrame) -> DataFrame:
    """Add each section's nesting level and normalized type, both derived from its title."""
    return section_rows.withColumns(
        {
            "section_level": signals.section_level("section_title"),
            "norm_section_type": signals.section_type("section_title"),
        }
    )


def with_parent_order(
    section_rows: DataFrame, document_key: Sequence[str]
) -> DataFrame:
    """Add ``parent_order``: the nearest preceding section in the document with a lower level.

    Each section is exploded into one row per level from 1 to its own. A window finds the last
    preceding section at each lower level, and the latest of those is the parent. This avoids a self-join.
    """
    is_own_level = col("_level") == col("section_level")
    preceding_window = (
        Window.partitionBy(*document_key, "_level")
        .orderBy("section_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_order_at_level = F.max(
        when(col("_row").isNotNull(), col("section_order"))
    ).over(preceding_window)
    return (
        section_rows.repartition(*document_key)
        .withColumn("_level", explode(sequence(lit(1), "section_level")))
        .select(
            *document_key,
            "section_order",
            "_level",
            when(is_own_level, struct(*section_rows.columns)).alias("_row"),
        )
        .withColumn("_above", when(col("_row").isNull(), last_order_at_level))
        .groupBy(*document_key, "section_order")
        .agg(
            first("_row", ignorenulls=True).alias("_row"),
            F.max("_above").alias("parent_order"),
        )
        .select("_row.*", "parent_order")
    )


def explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per stripped, non-blank line, with its line number, page and ``is_heading``."""
    exploded_line = explode(layout.numbered_lines(layout.pages("text"))).alias("line")
    return (
        texts.select("*", exploded_line)
        .drop("text")
        .select("*", "line.*")
        .drop("line")
        .withColumnRenamed("text", "line_text")
    )


def headings(texts: DataFrame) -> DataFrame:
    """Return one row per heading, with its line number, page and number of body lines."""
    return (
        _explode_blocks(texts)
        .filter(col("heading").isNotNull())
        .withColumn("body_lines", size("body"))
        .drop("body")
    )


def explode_body_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-heading line, with its line number, page and nearest preceding heading."""
    passthrough_columns = [name for name in texts.columns if name != "text"]
    heading = coalesce("heading", lit(layout.UNTITLED_SECTION)).alias("heading")
    return (
        _explode_blocks(texts)
        .select(*passthrough_columns, heading, inline("body"))
        .select(
            *passthrough_columns,
            "line_number",
            "page_number",
            "heading",
            col("text").alias("line_text"),
        )
    )


def _explode_blocks(texts: DataFrame) -> DataFrame:
    return texts.select(
        "*", inline(layout.split_into_blocks(layout.pages("text")))
    ).drop("text")


def _page_texts(texts: DataFrame) -> Column:
    return col("page_texts") if "page_texts" in texts.columns else layout.pages("text")
