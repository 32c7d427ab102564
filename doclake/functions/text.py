"""Text helpers for decoding, whitespace, lines, tokens and terms.

A *token* is a maximal run of non-whitespace characters. A *term* is a maximal run of Unicode
letters and numbers, lowercased. The *lines* of a text are stripped and never blank.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    translate,
    try_divide,
    try_validate_utf8,
    when,
)

from doclake.functions.arrays import ColumnOrName, bind_once, column, empty_string_array

# Regex character class bodies for whitespace, line breaks and alphanumerics. The first two add the
# ASCII separators to the Unicode sets. Equivalent explicit ranges are much slower to match.
SPACE = r"\p{IsWhite_Space}\x1C-\x1F"
LINE_BREAK = r"\v\x1C-\x1E"
ALPHANUMERIC = r"\p{L}\p{N}"

_MAX_SEARCH_TERMS = 32


def decode(content: ColumnOrName) -> Column:
    """Decode bytes as strict UTF-8 and normalize CRLF and CR to LF; null for invalid UTF-8."""
    return regexp_replace(
        try_validate_utf8(column(content).cast("string")), r"\r\n?", "\n"
    )


def is_valid_utf8(content: ColumnOrName) -> Column:
    return F.is_valid_utf8(column(content).cast("string"))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return regexp_extract(text, rf"(?s)[^{SPACE}](?:.*[^{SPACE}])?", 0)


def strip_to_null(text: ColumnOrName) -> Column:
    """Return the stripped text, or null if it is blank."""
    return nullif(strip(text), lit(""))


def is_filled(text: ColumnOrName) -> Column:
    """Check whether a text is neither null nor blank; never returns null."""
    return coalesce(column(text).rlike(f"[^{SPACE}]"), lit(False))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only ASCII letters, so that homoglyphs such as the Kelvin sign stay distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_and_strip(text: ColumnOrName, separators: str) -> Column:
    """Split on a class of whitespace characters, strip each part and drop the blank ones."""
    return regexp_extract_all(
        text, lit(f"[^{SPACE}](?:[^{separators}]*[^{SPACE}])?"), 0
    )


def lines(text: ColumnOrName) -> Column:
    return split_and_strip(text, LINE_BREAK)


def token_count(text: ColumnOrName) -> Column:
    return regexp_count(text, lit(f"[^{SPACE}]+"))


def terms(text: ColumnOrName) -> Column:
    """Return the terms of a text in order; empty for null text."""
    raw_terms = regexp_extract_all(text, lit(f"[{ALPHANUMERIC}]+"), 0)
    return coalesce(
        transform(raw_terms, lambda term: lower(term)), empty_string_array()
    )


def count_matching_terms(query_terms: Column, texts: Column) -> Column:
    """Count how many of the distinct ``query_terms`` occur in each of the ``texts``.

    Short term lists use substring search, which is much cheaper than splitting the texts into terms.
    """

    def count_by_search(padded_terms: Column) -> Column:
        def count_matches(padded_text: Column) -> Column:
            return size(F.filter(padded_terms, lambda term: padded_text.contains(term)))

        return transform(
            transform(texts, lambda text: _space_delimited_terms(text)), count_matches
        )

    # Drop query terms that occur in no text first, to avoid scanning a very long list per text.
    def count_by_intersection(terms_per_text: Column) -> Column:
        return bind_once(
            array_intersect(query_terms, flatten(terms_per_text)),
            lambda matched: transform(
                terms_per_text,
                lambda text_terms: size(array_intersect(matched, text_terms)),
            ),
        )

    search_counts = bind_once(transform(query_terms, _pad_with_spaces), count_by_search)
    intersection_counts = bind_once(
        transform(texts, lambda text: terms(text)), count_by_intersection
    )
    return when(size(query_terms) <= _MAX_SEARCH_TERMS, search_counts).otherwise(
        intersection_counts
    )


def has_term(text: ColumnOrName) -> Column:
    return coalesce(column(text).rlike(f"[{ALPHANUMERIC}]"), lit(False))


def word_start_pattern(*words: str) -> str:
    """Build a regex for any of ``words``, ignoring ASCII case, not preceded by a letter or number."""
    initials = "".join(word[0].lower() + word[0].upper() for word in words)
    # The lookahead rejects most positions cheaply. A preceding letter may be a UTF-16 surrogate pair.
    return f"(?=[{initials}])(?<![{ALPHANUMERIC}]{{1,2}})(?i:{'|'.join(words)})"


def whole_word_pattern(*words: str) -> str:
    """Like ``word_start_pattern``, but the word must not be followed by a letter or number either."""
    return f"{word_start_pattern(*words)}(?![{ALPHANUMERIC}])"


def legible_char_ratio(text: ColumnOrName) -> Column:
    """Return the fraction of alphanumeric or whitespace code points; 0 for null or empty text."""

    def compute_ratio(bound: Column) -> Column:
        illegible_count = length(regexp_replace(bound, f"[{ALPHANUMERIC}{SPACE}]+", ""))
        return try_divide(length(bound) - illegible_count, length(bound))

    return coalesce(bind_once(text, compute_ratio), lit(0.0))


def _space_delimited_terms(text: Column) -> Column:
    """Return a text's terms delimited only by spaces. Listing ``a-z`` first speeds up the regex."""
    delimited_text = regexp_replace(text, f"[^a-z {ALPHANUMERIC}]", " ")
    return _pad_with_spaces(coalesce(lower(delimited_text), lit("")))


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))
