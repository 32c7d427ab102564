"""Citation markers and labels.

A marker such as ``[CIT-02]`` refers to a 1-based position in a request's list of passages.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from doclake.functions.arrays import ColumnOrName, column, empty_string_array

ABSTENTION_PHRASE = "insufficient evidence"

_MARKER_NAME_PATTERN = "CIT-([0-9]{2,})"
_MARKER_PATTERN = rf"\[{_MARKER_NAME_PATTERN}\]"


def format_marker_name(position: ColumnOrName) -> Column:
    return format_string("CIT-%02d", position)


def format_marker(position: ColumnOrName) -> Column:
    return concat(lit("["), format_marker_name(position), lit("]"))


def extract_markers(answer: ColumnOrName) -> Column:
    """Return all markers in an answer verbatim, including duplicates; never null."""
    return coalesce(
        regexp_extract_all(answer, lit(_MARKER_PATTERN), 0), empty_string_array()
    )


def remove_markers(answer: ColumnOrName) -> Column:
    return regexp_replace(answer, _MARKER_PATTERN, " ")


def resolve_marker(marker: ColumnOrName, passages: ColumnOrName) -> Column:
    """Return the element of ``passages`` that a bracketed marker refers to, or null."""
    return _element_at_position(passages, regexp_extract(marker, _MARKER_PATTERN, 1))


def resolve_marker_name(name: ColumnOrName, passages: ColumnOrName) -> Column:
    """Return the element of ``passages`` that a bare name such as ``CIT-02`` refers to, or null."""
    return _element_at_position(
        passages, regexp_extract(name, rf"\A{_MARKER_NAME_PATTERN}\z", 1)
    )


def is_abstention(answer: ColumnOrName) -> Column:
    return coalesce(column(answer).rlike(f"(?i){ABSTENTION_PHRASE}"), lit(False))


def citation_label(
    title: ColumnOrName, section_order: ColumnOrName, page: ColumnOrName
) -> Column:
    return format_string("%s §%d, p.%d", title, section_order, page)


def extract_cited_page(label: ColumnOrName) -> Column:
    """Return the page number at the end of a citation label, or null."""
    return regexp_extract(label, r"p\.([0-9]{1,9})\z", 1).try_cast("int")


def _element_at_position(values: ColumnOrName, position_str: Column) -> Column:
    return get(values, position_str.try_cast("int") - 1)
