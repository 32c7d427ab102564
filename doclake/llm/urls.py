"""Judges each capture by the URL lists as they stood when it was fetched, in built-in functions.

An *entry* has ``list_name``, ``pattern``, ``action``, ``effective_at`` and ``expires_at``. Its
pattern is a host, which covers its subdomains, and may go on with whole path segments. Its action
is ``block`` or ``allow``, or ``remove`` to take the pattern off that list. A *capture* has ``url``
and ``fetched_at``.

URLs and patterns are compared without scheme, user, port, query and fragment. Hosts ignore case and
a trailing dot; paths keep their case and ignore empty segments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lower,
    min_by,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from doclake.functions.arrays import ColumnOrName, bind_once
from doclake.llm.rows import beside, unpack_rows
from doclake.relational.joins import StoredLookup, salted_join
from doclake.relational.ordering import with_window_columns
from doclake.scratch import materialize, materialize_with_metric

# From the weakest to the strongest, which prevails between otherwise equal entries.
ACTIONS = ("remove", "allow", "block")

_SCHEME_AND_USERINFO_PATTERN = r"(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
_URL_PATTERN = (
    rf"^\s*+{_SCHEME_AND_USERINFO_PATTERN}(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"
)
_IP_ADDRESS_PATTERN = r"^(?:\[.*|[0-9.]++)$"
_ENTRY_KEY = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name``, ``pattern``, ``action``, ``valid_from`` and the exclusive ``valid_to``.

    An entry holds until it expires or its list has a later entry for the same pattern, and without
    either ``valid_to`` is null. Among entries of one instant the strongest action holds, and then
    the latest expiry. Entries without a host, a date or a known action are ignored, repeated ones
    count once, and a null list name is the empty one.
    """
    strength = array_position(lit(list(ACTIONS)), lower(trim("action")))
    expiry = col("expires_at").try_cast("timestamp")
    dated = (
        entries.select(
            coalesce("list_name", lit("")).alias("list_name"),
            bind_once(
                _parse_url("pattern"),
                lambda at: _format_pattern(at.labels, at.segments),
            ).alias("pattern"),
            col("effective_at").try_cast("timestamp").alias("valid_from"),
            struct(
                strength.alias("strength"), expiry.isNull(), expiry.alias("expiry")
            ).alias("rule"),
        )
        .filter(col("pattern").rlike("^[^/]") & (col("rule.strength") > 0))
        .filter(col("valid_from").isNotNull())
        .groupBy(*_ENTRY_KEY, "valid_from")
        .agg(F.max("rule").alias("rule"))
    )
    return (
        with_window_columns(
            dated, _ENTRY_KEY, ["valid_from"], following={"next": col("valid_from")}
        )
        .select(
            *_ENTRY_KEY,
            lit(list(ACTIONS))[col("rule.strength") - 1].alias("action"),
            "valid_from",
            least("next", "rule.expiry").alias("valid_to"),
        )
        .filter(
            (col("action") != "remove") & _is_before(col("valid_from"), col("valid_to"))
        )
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture, with its ``verdict`` and the ``entry`` that decided it.

    Of the entries in force at ``fetched_at``, the one with the longest host decides, then the
    longest path, then the stronger action, then the first list by name. The verdict is ``blocked``
    or ``allowed`` by that entry, ``unlisted`` without one, and ``invalid`` if the capture has no
    host or no time. Repeated rows get the same result. A URL of any length is cut to the deepest
    pattern, so it is looked up in a bounded number of ways.
    """
    depth = _parse_url("pattern")
    intervals, deepest = materialize_with_metric(
        build_validity_intervals(entries).withColumns(
            {"labels": size(depth.labels), "segments": size(depth.segments)}
        ),
        array(coalesce(F.max("labels"), lit(1)), coalesce(F.max("segments"), lit(0))),
    )
    visit = {
        "place": bind_once(
            _parse_url("url"), lambda at: _truncate_to_pattern(at, *map(lit, deepest))
        ),
        "fetched_at": col("fetched_at").try_cast("timestamp"),
    }
    is_valid = col("place").rlike("^[^/]") & col("fetched_at").isNotNull()
    visits = captures.select(*(value.alias(name) for name, value in visit.items()))
    covering = (
        visits.distinct()
        .filter(is_valid)
        .withColumn("pattern", explode(_candidate_patterns("place")))
    )
    listed = StoredLookup(intervals.select(_ENTRY_KEY).distinct(), "pattern")
    probes = materialize(listed.join(covering, by=struct(*visit)))

    instant = [*_ENTRY_KEY, "fetched_at"]
    in_force = _as_of_join(probes.select(instant).distinct(), intervals)
    entry = col("entry")
    precedence = struct(
        -entry.labels, -entry.segments, entry.action != "block", entry.list_name
    )
    decided = (
        salted_join(probes, in_force, instant, by="place")
        .groupBy(*visit)
        .agg(min_by(entry.dropFields("labels", "segments"), precedence).alias("entry"))
    )
    verdict = (
        when(entry.action == "block", "blocked")
        .when(entry.action == "allow", "allowed")
        .when(is_valid, "unlisted")
        .otherwise("invalid")
    )
    return unpack_rows(
        beside(captures, decided, **visit), {"verdict": verdict, "entry": entry}
    )


def extract_host(url: ColumnOrName) -> Column:
    return lower(regexp_extract(url, _URL_PATTERN, 1))


def _as_of_join(instants: DataFrame, intervals: DataFrame) -> DataFrame:
    """The ``entry`` in force at each instant that has one.

    Both are merged into one timeline per list and pattern, which is scanned in slices. The work is
    their sum, where a range join would pair every capture of a host with its whole history.
    """
    changes = intervals.select(
        *_ENTRY_KEY, col("valid_from").alias("fetched_at"), struct("*").alias("entry")
    )
    merged = changes.unionByName(instants, allowMissingColumns=True)
    return (
        with_window_columns(
            merged.withColumn("is_capture", col("entry").isNull()),
            _ENTRY_KEY,
            ["fetched_at", "is_capture"],
            previous={"latest": col("entry")},
        )
        .filter(col("is_capture") & col("latest").isNotNull())
        .filter(_is_before(col("fetched_at"), col("latest.valid_to")))
        .select(*_ENTRY_KEY, "fetched_at", col("latest").alias("entry"))
    )


def _is_before(instant: Column, end: Column) -> Column:
    return end.isNull() | (instant < end)


def _parse_url(url: ColumnOrName) -> Column:
    """A URL's host ``labels`` and path ``segments``. An IP address is a single label."""
    labels = bind_once(
        extract_host(url),
        lambda host: when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
            split(host, r"\.")
        ),
    )
    segments = split(rtrim(regexp_extract(url, _URL_PATTERN, 2)), "/")
    return struct(
        array_remove(labels, "").alias("labels"),
        array_remove(segments, "").alias("segments"),
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)


def _truncate_to_pattern(location: Column, labels: Column, segments: Column) -> Column:
    """The pattern of a location's last ``labels`` and first ``segments``."""
    first = greatest(size(location.labels) - labels + 1, lit(1))
    return _format_pattern(
        F.slice(location.labels, first, labels), F.slice(location.segments, 1, segments)
    )


def _candidate_patterns(place: ColumnOrName) -> Column:
    """All the patterns that cover a place: each host suffix with each path prefix."""

    def patterns(at: Column) -> Column:
        depths = sequence(lit(0), size(at.segments))
        return transform(
            at.labels,
            lambda _, index: transform(
                depths, lambda depth: _truncate_to_pattern(at, index + 1, depth)
            ),
        )

    return flatten(bind_once(_parse_url(place), patterns))
