"""Deduplicates runs of lines across a corpus, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in every window of
``min_run`` lines. Identical windows select the same line, so all occurrences of a repeated run of
that length share a fingerprint. Matching positions are then extended in both directions.

There is no all-pairs comparison. Each position stores the hashes of its neighboring lines, and each
extended window is joined to the earliest window with the same content. The result is exact even
when the first occurrence of a fingerprint is surrounded by different lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_prepend,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from doclake.functions.arrays import bind_once, span
from doclake.llm.rows import beside, unpack_rows
from doclake.relational.joins import salted_join
from doclake.scratch import materialize

MIN_RUN = 1

_LINE_PADDING = " \t\r\f\v"


def remove_repeated_runs(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Remove runs of ``min_run`` or more lines that occurred earlier, preserving all rows.

    Lines are split on LF and compared after trimming ASCII whitespace. Blank lines neither count
    toward a run nor end it, and are removed if they fall inside a removed run. "Earlier" means in a
    smaller ``doc_id`` or earlier in the same text, so the first occurrence of every line is kept.
    By default each line is its own run, so all duplicate lines are removed and blank lines are kept.

    Replaces ``text`` and adds ``n_lines_removed`` and ``removed_runs``, which holds the first and
    last line number of each run, zero-based in the original text.

    Null, empty and short texts and rows with a null ID are unchanged. A fully duplicated text
    becomes blank. Duplicate rows count once and get the same result; different texts with the same
    ID are ordered by hash. Runtime is linear in text length.
    """
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    join_keys = {"doc_id": col("doc_id"), "version": xxhash64("text")}
    texts = (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", "text")
        .withColumns(join_keys)
    )
    matches = _filter_shared_fingerprints(
        materialize(_winnow_fingerprints(texts, min_run))
    )
    runs = (
        _later_occurrences(materialize(_extend_matches(matches, min_run)))
        .groupBy(*join_keys)
        .agg(sort_array(collect_set(struct("first_line", "last_line"))).alias("runs"))
        .withColumn("runs", _merged(col("runs")))
    )
    removed_runs = coalesce("runs", array().cast(runs.schema["runs"].dataType))
    return unpack_rows(
        beside(docs, runs, **join_keys),
        {
            "text": when(col("runs").isNull(), col("row.text")).otherwise(
                _remove_runs(col("row.text"), col("runs"))
            ),
            "n_lines_removed": aggregate(
                removed_runs,
                lit(0),
                lambda acc, run: acc + run.last_line - run.first_line + 1,
            ),
            "removed_runs": removed_runs,
        },
    )


def _hashed_lines(text: Column) -> Column:
    """Return the non-blank lines of ``text`` as ``array<struct<number, hash>>``."""
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(_LINE_PADDING)))
    return array_compact(
        transform(
            trimmed,
            lambda line, line_number: when(
                line != "",
                struct(line_number.alias("number"), xxhash64(line).alias("hash")),
            ),
        )
    )


def _winnow_fingerprints(texts: DataFrame, window_size: int) -> DataFrame:
    """Select the minimum hash of each window, taking the rightmost on ties.

    Each fingerprint includes ``window_size - 1`` lines of context on either side.
    """
    lines = col("lines")

    def window_argmin(_: Column, start: Column) -> Column:
        entries = transform(
            sequence(start, start + window_size - 1),
            lambda i: struct(lines[i].hash.alias("hash"), (-i).alias("from_right")),
        )
        return -array_min(entries).from_right

    min_indices = transform(
        array_repeat(lit(0), size(lines) - window_size + 1), window_argmin
    )
    contexts = transform(
        array_distinct(min_indices),
        lambda i: transform(
            sequence(i - window_size + 1, i + window_size - 1), lambda j: get(lines, j)
        ),
    )
    return (
        texts.select("doc_id", "version", _hashed_lines(col("text")).alias("lines"))
        .select("doc_id", "version", explode(contexts).alias("around"))
        .withColumn("fingerprint", col("around")[window_size - 1].hash)
    )


def _filter_shared_fingerprints(positions: DataFrame) -> DataFrame:
    """Return the positions whose fingerprint occurs more than once."""
    counts = materialize(
        positions.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    salt_key = struct("doc_id", "around", spark_partition_id())
    return salted_join(
        positions, counts, "fingerprint", "left_semi", by=salt_key, counted="count"
    )


def _extend_matches(matches: DataFrame, window_size: int) -> DataFrame:
    """Expand each match into every window of ``window_size`` lines that contains it."""
    window = col("stretch")
    candidates = array(
        *(F.slice("around", i + 1, window_size) for i in range(window_size))
    )
    return (
        matches.select("doc_id", "version", explode(candidates).alias("stretch"))
        .filter(window[0].isNotNull() & window[window_size - 1].isNotNull())
        .select(
            xxhash64(window.hash).alias("content"),
            F.hash(window.hash).alias("content_check"),
            "doc_id",
            "version",
            window[0].number.alias("first_line"),
            window[window_size - 1].number.alias("last_line"),
        )
        .distinct()
    )


def _later_occurrences(windows: DataFrame) -> DataFrame:
    """Return duplicate windows, excluding the first occurrence of each."""
    content_keys = ["content", "content_check"]
    position = struct("doc_id", "version", "first_line")
    first_occurrences = materialize(
        windows.groupBy(content_keys)
        .agg(F.min(position).alias("earliest"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    joined = salted_join(
        windows, first_occurrences, content_keys, by=position, counted="count"
    )
    return joined.filter(position != col("earliest"))


def _merged(runs: Column) -> Column:
    """Merge overlapping or adjacent runs. Assumes both starts and ends are in ascending order."""

    def has_gap(prev_run: Column, next_run: Column) -> Column:
        return coalesce(next_run.first_line > prev_run.last_line + 1, lit(True))

    return zip_with(
        F.filter(runs, lambda run, i: has_gap(get(runs, i - 1), run)),
        F.filter(runs, lambda run, i: has_gap(run, get(runs, i + 1))),
        lambda first_run, last_run: struct(
            first_run.first_line.alias("first_line"),
            last_run.last_line.alias("last_line"),
        ),
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(transform(runs, lambda run: run.last_line + 1), 0)
        ends = array_append(runs.first_line, size(lines))
        return flatten(
            zip_with(starts, ends, lambda start, end: span(lines, start, end - start))
        )

    return array_join(bind_once(split(text, "\n"), get_remaining_lines), "\n")
