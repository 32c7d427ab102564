"""Rule-based signals extracted from document text: language, versions, obligations and labels."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    coalesce,
    concat,
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    when,
)

from doclake.functions import layout, text
from doclake.functions.arrays import ColumnOrName, bind_once, column

# Words that identify a text as Spanish when delimited by ASCII spaces.
SPANISH_MARKERS = ("el", "la", "de", "y", "para")
# Terms that state an explicit obligation.
OBLIGATION_TERMS = ("must", "shall", "required")
# Section types and sensitivity levels matched in section titles, each in order of precedence.
SECTION_TYPES = (
    "scope",
    "definitions",
    "controls",
    "exceptions",
    "purpose",
    "introduction",
)
SECTION_SENSITIVITY_LEVELS = ("restricted", "confidential")

_DOTTED_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)*+"


def extraction_status(document: ColumnOrName) -> Column:
    """Return ``failure`` for null text, ``partial`` for upstream character loss, else ``success``."""
    document = column(document)
    return (
        when(document.isNull(), "failure")
        .when(document.contains("\N{REPLACEMENT CHARACTER}"), "partial")
        .otherwise("success")
    )


def detect_language(document: ColumnOrName) -> Column:
    """Return ``es`` if the text contains a Spanish marker word, else ``en``; null for null text."""
    padded = concat(lit(" "), document, lit(" "))
    is_spanish = padded.rlike(f" (?i:{'|'.join(SPANISH_MARKERS)}) ")
    return get(lit(["en", "es"]), is_spanish.cast("int"))


def extract_version_mentions(document: ColumnOrName) -> Column:
    """Return the numbers that follow "version" or "rev", verbatim and in order of appearance."""
    pattern = (
        f"{text.word_start_pattern('version', 'rev')}[.: ]++({_DOTTED_NUMBER_PATTERN})"
    )
    return regexp_extract_all(document, lit(pattern), 1)


def has_table(page: ColumnOrName) -> Column:
    """Check whether at least two lines each contain two or more column separators."""
    table_rows = F.filter(
        text.lines(page), lambda line: line.rlike(r"[|\t][^|\t]*+[|\t]")
    )
    return size(table_rows) >= 2


def has_signature(page: ColumnOrName) -> Column:
    return column(page).rlike(
        f"(?i:/s/)|{text.whole_word_pattern('signed by', 'signature')}"
    )


def obligation_count(line: ColumnOrName) -> Column:
    return regexp_count(line, lit(text.whole_word_pattern(*OBLIGATION_TERMS)))


def control_counts(document: ColumnOrName) -> Column:
    """Return ``struct<control_count, obligation_count>`` computed over non-heading lines.

    A control is a line that states an obligation or is a bullet point.
    """

    def build_counts(controls: Column, obligations: Column) -> Column:
        return struct(
            controls.alias("control_count"), obligations.alias("obligation_count")
        )

    def accumulate(acc: Column, line: Column) -> Column:
        return bind_once(
            obligation_count(line),
            lambda n_obligations: build_counts(
                acc["control_count"]
                + ((n_obligations > 0) | line.rlike(r"\A[-*•] ")).cast("int"),
                acc["obligation_count"] + n_obligations,
            ),
        )

    body_lines = F.filter(text.lines(document), lambda line: ~layout.is_heading(line))
    return aggregate(body_lines, build_counts(lit(0), lit(0)), accumulate)


def most_mentioned_label(document: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """Return the label whose terms occur most often as a phrase in the text; null if none occurs.

    Ties go to the label that sorts first.
    """
    separator = f"[^{text.ALPHANUMERIC}]++"
    label_patterns = {
        label: separator.join(re.findall(r"[^\W_]+", label)) for label in vocabulary
    }

    def count_mentions(matches: Column, label: str) -> Column:
        count = size(
            F.filter(
                matches, lambda match: match.rlike(rf"(?i)\A{label_patterns[label]}\z")
            )
        )
        return struct((-count).alias("deficit"), lit(label).alias("label"))

    mention_counts = bind_once(
        regexp_extract_all(
            document, lit(text.whole_word_pattern(*label_patterns.values())), 0
        ),
        lambda matches: array(
            *(count_mentions(matches, label) for label in vocabulary)
        ),
    )
    return array_min(F.filter(mention_counts, lambda entry: entry["deficit"] < 0))[
        "label"
    ]


def section_level(section_title: ColumnOrName) -> Column:
    """Return the nesting depth of a title's leading number: 2 for "2.1 FEES", 1 if unnumbered."""
    section_number = regexp_extract(section_title, rf"\A{_DOTTED_NUMBER_PATTERN}", 0)
    return regexp_count(section_number, lit(r"\.")) + 1


def section_type(section_title: ColumnOrName) -> Column:
    return coalesce(_first_matching_term(section_title, SECTION_TYPES), lit("other"))


def section_sensitivity(section_title: ColumnOrName) -> Column:
    """Return the sensitivity level named in a section title, or null."""
    return _first_matching_term(section_title, SECTION_SENSITIVITY_LEVELS)


def _first_matching_term(
    section_title: ColumnOrName, candidates: Sequence[str]
) -> Column:
    return get(array_intersect(lit(list(candidates)), text.terms(section_title)), 0)
