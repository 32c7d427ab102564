"""Role-based access control: nested groups, roles, row filters, masking and column grants.

These operators filter and mask data for a given identity. They do not protect against direct reads
of the underlying files, so storage access must be restricted to the jobs.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from doclake.functions import labels
from doclake.functions.arrays import empty_string_array
from doclake.operators.chunking import deduplicate_chunks
from doclake.relational.graph import shortest_paths
from doclake.relational.joins import StoredLookup, salted_join
from doclake.scratch import materialize

# Placeholder for any missing or unrecognized sensitivity level.
UNLABELLED = "unlabelled"
# The replacement title and reason code shown in masked views.
MASKED_TITLE = "[MASKED_TITLE]"
MASKING_REASON = "TITLE_REDACTED_BY_POLICY"


@dataclass(frozen=True)
class Role:
    """The levels a role can read. ``is_overseer`` grants all business units and unmasked titles."""

    levels: tuple[str, ...]
    is_overseer: bool = False


# Access policy: role definitions, levels whose titles are never masked, columns granted to
# analysts, and roles with access to document analytics.
ROLES = {
    "admin": Role((*labels.SENSITIVITY_LEVELS, UNLABELLED), is_overseer=True),
    "compliance_officer": Role(
        ("internal", "confidential", "restricted"), is_overseer=True
    ),
    "analyst": Role(("public", "internal")),
    "llm_app": Role(("public", "internal", "confidential")),
}
UNMASKED_TITLE_LEVELS = ("public", "internal")
ANALYST_DOCUMENT_COLUMNS = ("document_id", "doc_type", "owner_org", "quality_score")
ANALYST_LOG_COLUMNS = (
    "query_id",
    "query_ts",
    "business_unit",
    "question_text",
    "feedback_rating",
)
ANALYTICS_ROLES = ("analyst", "compliance_officer")

_ACCESS_KEY = ("scope", "level")


@dataclass(frozen=True)
class Permissions:
    """A caller's roles and business units. Its predicates can be pushed down to the table scan."""

    roles: frozenset[str]
    units: frozenset[str]

    def as_any_of(self, *roles: str) -> Self:
        """Restrict to the given roles. The result is empty if the caller has none of them."""
        matching_roles = self.roles.intersection(roles)
        return type(self)(matching_roles, self.units if matching_roles else frozenset())

    def covers_unit(self) -> Column:
        if any(ROLES[role].is_overseer for role in self.roles):
            return lit(True)
        return col("business_unit").isin(sorted(self.units))

    def may_read(self) -> Column:
        """Return a predicate for rows in the caller's units at a level their roles can read."""
        levels = {level for role in self.roles for level in ROLES[role].levels}
        if UNLABELLED in levels:
            return self.covers_unit()
        return self.covers_unit() & col("sensitivity_level").isin(sorted(levels))


def effective_groups(entitlements: DataFrame) -> DataFrame:
    """Return each principal's direct and transitive groups, with the minimum depth of each."""
    memberships = _get_memberships(entitlements)
    return (
        salted_join(
            memberships, _build_group_closure(memberships), "member_of", by="principal"
        )
        .filter(col("principal") != col("group_name"))
        .groupBy("principal", "group_name")
        .agg((F.min("depth") + 1).alias("depth"))
        .withColumn("is_role", col("group_name").isin(*ROLES))
    )


def build_access_profiles(entitlements: DataFrame) -> DataFrame:
    """Return each principal's sorted ``roles`` and ``units``, both direct and inherited.

    Permissions are resolved once per group and then joined to its direct members, so user rows do
    not fan out with the depth of the group hierarchy.
    """
    memberships = _get_memberships(entitlements)
    grants = entitlements.filter(col("business_unit").isNotNull()).select(
        col("principal").alias("group_name"), "business_unit"
    )
    role = when(col("group_name").isin(*ROLES), col("group_name"))
    group_permissions = (
        salted_join(
            _build_group_closure(memberships),
            grants.distinct(),
            "group_name",
            "left",
            by="member_of",
        )
        .select("member_of", role.alias("role"), "business_unit")
        .dropna(how="all", subset=["role", "business_unit"])
        .distinct()
    )
    return (
        salted_join(memberships, group_permissions, "member_of", by="principal")
        .unionByName(entitlements, allowMissingColumns=True)
        .groupBy("principal")
        .agg(
            sort_array(collect_set("role")).alias("roles"),
            sort_array(collect_set("business_unit")).alias("units"),
        )
    )


def resolve_permissions(
    entitlements: DataFrame, callers: Sequence[str]
) -> dict[str, Permissions]:
    """Resolve permissions for a small set of callers by breadth-first search over their groups.

    Each iteration runs one filtered scan and collects only the grants reachable from the callers.
    """
    groups, units = defaultdict(set), defaultdict(set)

    def fetch_groups(principals: set[str]) -> set[str]:
        direct_grants = entitlements.filter(col("principal").isin(sorted(principals)))
        for row in (
            direct_grants.select("principal", "member_of", "business_unit")
            .distinct()
            .collect()
        ):
            groups[row.principal].add(row.member_of)
            units[row.principal].add(row.business_unit)
        return _collect_grants(groups, principals)

    def build_permissions(caller: str) -> Permissions:
        reachable = _find_reachable(
            {caller}, lambda principals: _collect_grants(groups, principals)
        )
        return Permissions(
            frozenset(_collect_grants(groups, reachable) & ROLES.keys()),
            frozenset(_collect_grants(units, reachable)),
        )

    _find_reachable(set(callers), fetch_groups)
    return {caller: build_permissions(caller) for caller in callers}


def secured_chunks(
    chunks: DataFrame, entitlements: DataFrame, callers: Sequence[str]
) -> DataFrame:
    """Return the chunks each ``caller`` is authorized to read, with all their columns.

    A chunk must belong to one of the caller's units, unless they have global access, and one of
    their roles must allow its sensitivity level. Different roles may satisfy the two checks.
    """
    permissions_by_caller = resolve_permissions(entitlements, callers)
    return _explode_by_caller(
        deduplicate_chunks(_filter_readable(chunks, permissions_by_caller)),
        permissions_by_caller,
    )


def filter_authorized_analytics(
    labelled_analytics: DataFrame, entitlements: DataFrame, callers: Sequence[str]
) -> DataFrame:
    """Return the analytics rows each ``caller`` can read as an analyst or compliance officer."""
    permissions_by_caller = {
        caller: permissions.as_any_of(*ANALYTICS_ROLES)
        for caller, permissions in resolve_permissions(entitlements, callers).items()
    }
    return _explode_by_caller(
        _filter_readable(labelled_analytics, permissions_by_caller),
        permissions_by_caller,
    )


def access_review(entitlements: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each principal's roles and units, with counts of visible chunks and documents.

    Principals are never joined directly to chunks. Counts are computed once per distinct set of
    permissions, against documents grouped by the set of labels on their chunks.
    """
    permission_columns = ["roles", "units"]
    profiles = materialize(build_access_profiles(entitlements))
    label_counts = (
        _explode_chunk_scopes(deduplicate_chunks(chunks))
        .groupBy("document_id", struct("scope", "level").alias("label"))
        .agg(count("*").alias("chunks"))
        .groupBy("document_id")
        .agg(sort_array(collect_list(struct("label", "chunks"))).alias("counts"))
    )
    label_sets = (
        label_counts.select(
            sha2(to_json("counts.label"), 256).alias("label_set"), "counts"
        )
        .select("label_set", inline("counts"))
        .groupBy("label_set", "label.scope", "label.level")
        .agg(F.sum("chunks").alias("chunks"), count("*").alias("documents"))
    )
    restricted_count = when(col("level") == "restricted", col("chunks")).otherwise(0)
    count_columns = ("visible_chunks", "visible_documents", "restricted_chunks")
    clearances = StoredLookup(
        _explode_clearances(profiles.select(*permission_columns).distinct()),
        _ACCESS_KEY,
    )
    visible_counts = (
        clearances.join(label_sets, by="label_set")
        .groupBy(*permission_columns, "label_set")
        .agg(
            F.sum("chunks").alias("visible_chunks"),
            F.max("documents").alias("visible_documents"),
            F.sum(restricted_count).alias("restricted_chunks"),
        )
        .groupBy(*permission_columns)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    review = salted_join(
        profiles, visible_counts, permission_columns, "left", by="principal"
    ).fillna(0)
    return review.select("principal", *permission_columns, *count_columns)


def mask_titles(documents: DataFrame, roles: Column) -> DataFrame:
    """Replace ``doc_title`` with ``doc_title_masked`` and ``masking_reason`` based on ``roles``."""
    is_visible = _has_global_access(roles) | col("sensitivity_level").isin(
        *UNMASKED_TITLE_LEVELS
    )
    return documents.withColumns(
        {
            "doc_title_masked": when(is_visible, col("doc_title")).otherwise(
                MASKED_TITLE
            ),
            "masking_reason": when(is_visible, None).otherwise(MASKING_REASON),
        }
    ).drop("doc_title")


def get_analyst_documents(
    documents: DataFrame, entitlements: DataFrame, caller: str
) -> DataFrame:
    """Return the granted columns of normalized documents within an analyst's units and levels."""
    readable = documents.filter(col("sensitivity_level").isin(*ROLES["analyst"].levels))
    return _filter_to_analyst_units(readable, entitlements, caller).select(
        *ANALYST_DOCUMENT_COLUMNS
    )


def get_analyst_requests(
    request_log: DataFrame, entitlements: DataFrame, caller: str
) -> DataFrame:
    """Return the granted columns of logged requests scoped to an analyst's units."""
    unit_requests = _filter_to_analyst_units(request_log, entitlements, caller)
    return unit_requests.select(*ANALYST_LOG_COLUMNS).dropDuplicates(["query_id"])


def with_denial_reason(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``refusal``: why ``profiles`` deny the claimed role and unit, or null if allowed."""
    claimed_role = col("requester_role")
    has_role = array_contains("roles", claimed_role).eqNullSafe(True)
    has_unit = array_contains("units", col("business_unit")).eqNullSafe(True)
    denial_reason = (
        when(col("roles").isNull(), "unknown_principal")
        .when(~has_role, "role_not_held")
        .when(~(_has_global_access(array(claimed_role)) | has_unit), "unit_not_granted")
    )
    requesters = profiles.withColumnRenamed("principal", "requester_principal")
    joined = salted_join(
        requests, requesters, "requester_principal", "left", by="query_id"
    )
    return joined.select(*requests.columns, denial_reason.alias("refusal"))


def authorize(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each request's ``decision`` and the ``allowed_levels`` it may retrieve, lowest first.

    ``profiles`` is the output of ``build_access_profiles``. Only the claimed role is considered,
    and its levels are further capped by the request's own sensitivity level.
    """
    levels = array_intersect(
        labels.levels_up_to("sensitivity_level"),
        readable_levels(array("requester_role")),
    )
    return (
        with_denial_reason(requests, profiles)
        .withColumns(
            {
                "decision": coalesce("refusal", lit("allowed")),
                "allowed_levels": when(col("refusal").isNull(), levels).otherwise(
                    empty_string_array()
                ),
            }
        )
        .drop("refusal")
    )


def readable_levels(roles: Column) -> Column:
    """Return the sensitivity levels readable by at least one role in the ``roles`` array."""

    def level_if_readable(level: str) -> Column:
        return when(_has_any_role(roles, lambda role: level in role.levels), level)

    return array_compact(
        array(*map(level_if_readable, (*labels.SENSITIVITY_LEVELS, UNLABELLED)))
    )


def _has_any_role(roles: Column, predicate: Callable[[Role], bool]) -> Column:
    return arrays_overlap(
        roles, lit([name for name, role in ROLES.items() if predicate(role)])
    )


def _has_global_access(roles: Column) -> Column:
    return _has_any_role(roles, lambda role: role.is_overseer)


def _explode_clearances(profiles: DataFrame) -> DataFrame:
    """Explode ``roles`` and ``units`` into non-overlapping ``scope`` and ``level`` grants."""
    scopes = when(
        _has_global_access(col("roles")), array(labels.scope_key(lit(None)))
    ).otherwise(transform("units", lambda unit: labels.scope_key(unit)))
    return profiles.withColumn("scope", explode(scopes)).withColumn(
        "level", explode(readable_levels(col("roles")))
    )


def _explode_chunk_scopes(chunks: DataFrame) -> DataFrame:
    """Return one row per chunk and matching ``scope``, with the ``level`` required to read it."""
    level = col("sensitivity_level")
    return chunks.withColumn(
        "level",
        when(level.isin(*labels.SENSITIVITY_LEVELS), level).otherwise(UNLABELLED),
    ).withColumn("scope", explode(labels.matching_scope_keys("business_unit")))


def _filter_to_analyst_units(
    df: DataFrame, entitlements: DataFrame, caller: str
) -> DataFrame:
    return df.filter(
        resolve_permissions(entitlements, [caller])[caller]
        .as_any_of("analyst")
        .covers_unit()
    )


def _filter_readable(
    df: DataFrame, permissions_by_caller: Mapping[str, Permissions]
) -> DataFrame:
    return df.filter(
        reduce(
            or_,
            (perms.may_read() for perms in permissions_by_caller.values()),
            lit(False),
        )
    )


def _explode_by_caller(
    df: DataFrame, permissions_by_caller: Mapping[str, Permissions]
) -> DataFrame:
    readers = array(
        *(
            when(perms.may_read(), caller)
            for caller, perms in permissions_by_caller.items()
        )
    )
    return df.select(
        explode(array_compact(readers.cast("array<string>"))).alias("caller"), "*"
    )


def _collect_grants(grants: Mapping[str, set], principals: set[str]) -> set[str]:
    return set().union(*(grants[principal] for principal in principals)) - {None}


def _find_reachable(
    start: set[str], get_neighbours: Callable[[set[str]], set[str]]
) -> set[str]:
    visited, frontier = set(), start
    while frontier:
        visited |= frontier
        frontier = get_neighbours(frontier) - visited
    return visited


def _get_memberships(entitlements: DataFrame) -> DataFrame:
    return entitlements.select("principal", "member_of").dropna().distinct()


def _build_group_closure(memberships: DataFrame) -> DataFrame:
    """Map each group (``member_of``) to its ancestors (``group_name``) and to itself at depth 0."""
    groups = memberships.select(col("member_of").alias("source")).distinct()
    group_edges = memberships.toDF("source", "target").join(
        groups, "source", "left_semi"
    )
    self_edges = groups.select(
        "source", col("source").alias("target"), lit(0).alias("depth")
    )
    return (
        shortest_paths(group_edges)
        .unionByName(self_edges)
        .toDF("member_of", "group_name", "depth")
    )
