"""Controlled vocabularies for document metadata, and helpers that map free text to them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    create_map,
    lit,
    try_element_at,
    when,
)

from doclake.functions import text
from doclake.functions.arrays import ColumnOrName, column

# Canonical spellings. Sensitivity levels are ordered from lowest to highest.
BUSINESS_UNITS = ("Compliance", "Risk", "Legal", "Operations")
REGULATORY_DOMAINS = ("GDPR", "SOX", "HIPAA", "PCI-DSS", "ISO-27001")
DOCUMENT_TYPES = ("policy", "procedure", "contract", "control-narrative")
SENSITIVITY_LEVELS = ("public", "internal", "confidential", "restricted")


def map_value(value: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up a value in a small constant mapping; null if it is not found."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(lookup_map, column(value))


def level_rank(level: ColumnOrName) -> Column:
    """Rank a sensitivity level from 1 (public) to 4 (restricted); null without an exact match."""
    return map_value(
        level, {name: rank for rank, name in enumerate(SENSITIVITY_LEVELS, start=1)}
    )


def levels_up_to(max_level: ColumnOrName) -> Column:
    """Return the levels up to and including ``max_level``, lowest first; empty if it is unknown."""
    return F.slice(
        lit(list(SENSITIVITY_LEVELS)), 1, coalesce(level_rank(max_level), lit(0))
    )


def apply_level_floor(level: ColumnOrName, min_level: ColumnOrName) -> Column:
    """Raise ``level`` to at least ``min_level``; leave it unchanged if either is unknown."""
    return when(level_rank(min_level) > level_rank(level), column(min_level)).otherwise(
        column(level)
    )


def normalize_label(value: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """Map a stripped value to its canonical label, ignoring ASCII case; null if none matches."""
    canonical_labels = {label.lower(): label for label in vocabulary}
    return map_value(text.ascii_lower(text.strip(value)), canonical_labels)


def clean_unit(value: ColumnOrName) -> Column:
    """Normalize a known business unit to its canonical spelling; only strip other values."""
    return coalesce(normalize_label(value, BUSINESS_UNITS), text.strip_to_null(value))


def scope_key(business_unit: ColumnOrName) -> Column:
    """Build the join key for a business unit, or the all-units key if ``business_unit`` is null."""
    return coalesce(concat(lit("unit:"), business_unit), lit("all"))


def matching_scope_keys(business_unit: ColumnOrName) -> Column:
    """Return the scope keys a row matches: its business unit's key, if any, and the all-units key."""
    return array_distinct(array(scope_key(business_unit), scope_key(lit(None))))
