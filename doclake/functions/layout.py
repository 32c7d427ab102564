"""Document layout as nested arrays: pages, lines, heading blocks and sections.

Each document is parsed within its own row, so extraction never shuffles text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    flatten,
    format_string,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from doclake.functions import text
from doclake.functions.arrays import ColumnOrName, bind_once, column, span

# Default section title for text without a heading, and max document title length in code points.
UNTITLED_SECTION = "INTRODUCTION"
MAX_TITLE_LENGTH = 255

_HEADING_PATTERN = (
    r"(?s)\A(?=[^\p{IsLowercase}\p{IsTitlecase}]*+\z)(?=.*?\p{IsUppercase})(?=.*?\p{L})"
)


def pages(document: ColumnOrName) -> Column:
    """Split a document on form feeds into stripped, non-blank pages.

    A blank document produces one empty page; null text produces a null array.
    """
    return bind_once(
        text.split_and_strip(document, r"\f"),
        lambda page_texts: when(size(page_texts) == 0, array(lit(""))).otherwise(
            page_texts
        ),
    )


def char_count(page_texts: ColumnOrName) -> Column:
    """Return the length of the newline-joined pages, or 0 if there are none."""
    return coalesce(length(array_join(page_texts, "\n")), lit(0)).cast("bigint")


def extract_title(document: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Return the first line with its markup, truncated to ``MAX_TITLE_LENGTH``, or ``fallback``."""
    first_line = regexp_extract(document, f"[^{text.SPACE}][^{text.LINE_BREAK}]*", 0)
    return coalesce(
        substring(text.strip_to_null(first_line), 1, MAX_TITLE_LENGTH), column(fallback)
    )


def strip_title_markup(raw_title: ColumnOrName) -> Column:
    """Remove a leading byte-order mark and Markdown heading markers from a title."""
    return text.strip(regexp_replace(raw_title, r"\A\x{FEFF}?#*", ""))


def is_heading(line: ColumnOrName) -> Column:
    """Check that a line has a letter and an uppercase character, and no lowercase or titlecase."""
    return column(line).rlike(_HEADING_PATTERN)


def numbered_lines(page_texts: ColumnOrName) -> Column:
    """Number lines across all pages as ``array<struct<line_number, page_number, text, is_heading>>``."""
    lines_by_page = transform(
        page_texts,
        lambda page, index: transform(
            text.lines(page),
            lambda line: struct((index + 1).alias("page_number"), line.alias("text")),
        ),
    )
    return transform(
        flatten(lines_by_page),
        lambda line, index: struct(
            (index + 1).alias("line_number"),
            line["page_number"].alias("page_number"),
            line["text"].alias("text"),
            is_heading(line["text"]).alias("is_heading"),
        ),
    )


def split_into_blocks(page_texts: ColumnOrName) -> Column:
    """Group lines into blocks, each a heading plus the lines up to the next heading.

    Returns ``array<struct<heading, line_number, page_number, body>>``, where ``body`` holds
    numbered lines. Lines before the first heading form a block with a null heading.
    """

    def build_blocks(lines: Column, start_lines: Column) -> Column:
        def build_block(start_line: Column, index: Column) -> Column:
            start = start_line["line_number"] - when(
                start_line["is_heading"], 0
            ).otherwise(1)
            stop = coalesce(get(start_lines, index + 1)["line_number"] - 1, size(lines))
            return struct(
                when(start_line["is_heading"], start_line["text"]).alias("heading"),
                start_line["line_number"].alias("line_number"),
                start_line["page_number"].alias("page_number"),
                span(lines, start, stop - start).alias("body"),
            )

        return transform(start_lines, build_block)

    def is_block_start(line: Column) -> Column:
        return line["is_heading"] | (line["line_number"] == 1)

    return bind_once(
        numbered_lines(page_texts),
        lambda lines: bind_once(
            F.filter(lines, is_block_start),
            lambda start_lines: build_blocks(lines, start_lines),
        ),
    )


def sections(page_texts: ColumnOrName) -> Column:
    """Return ``array<struct<section_order, section_title, section_text, start_page, end_page>>``.

    Sections start at the first block with a body, so leading cover-page headings are dropped
    while later empty sections are kept. A document with no body lines becomes a single untitled
    section containing all its pages.
    """

    def block_to_section(block: Column, index: Column) -> Column:
        last_line = try_element_at(block["body"], lit(-1))
        return _section_struct(
            order=index + 1,
            heading=coalesce(block["heading"], lit(UNTITLED_SECTION)),
            parts=block["body"]["text"],
            start_page=block["page_number"],
            end_page=coalesce(last_line["page_number"], block["page_number"]),
        )

    def build_sections(all_pages: Column, blocks: Column) -> Column:
        has_body = transform(blocks, lambda block: size(block["body"]) > 0)
        first_body_pos = array_position(has_body, True).cast("int")
        fallback_section = _section_struct(
            lit(1), lit(UNTITLED_SECTION), all_pages, lit(1), size(all_pages)
        )
        return when(first_body_pos == 0, array(fallback_section)).otherwise(
            transform(
                F.slice(blocks, first_body_pos, size(blocks) - first_body_pos + 1),
                block_to_section,
            )
        )

    return bind_once(
        page_texts,
        lambda bound: bind_once(
            split_into_blocks(bound), lambda blocks: build_sections(bound, blocks)
        ),
    )


def section_id(section_order: ColumnOrName) -> Column:
    return format_string("sec_%03d", section_order)


def _section_struct(
    order: Column, heading: Column, parts: Column, start_page: Column, end_page: Column
) -> Column:
    return struct(
        order.alias("section_order"),
        heading.alias("section_title"),
        array_join(parts, "\n").alias("section_text"),
        start_page.alias("start_page"),
        end_page.alias("end_page"),
    )
