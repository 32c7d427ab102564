"""Skew-resistant joins.

Adaptive query execution (AQE) alone is not enough. It splits partitions by input size only, so it
misses a few narrow rows that each join to a large file, and it cannot split at all when the other
side was just aggregated by the join key.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from doclake.functions.arrays import ColumnOrName
from doclake.relational import sieve
from doclake.relational.keyed import (
    Keys,
    normalize_keys,
    repartition_across_tasks,
    get_parallelism,
)
from doclake.scratch import materialize_with_metric

ROWS_PER_SALT = 100
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_SALTS_PER_TASK = 4


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Keys,
    how: str = "inner",
    *,
    by: ColumnOrName,
    like: DataFrame | None = None,
    counted: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` with a hash of ``by``.

    A key is hot if it accounts for half of a task's share of the rows, so there are at most twice
    as many hot keys as tasks, and all of them are salted. Only their lookup rows are replicated,
    and the result matches a plain join.

    Unless Spark will broadcast the lookup anyway, rows per key are counted eagerly: on ``df``, or
    on ``like``, a cheaper DataFrame with the same keys. This aggregation is skipped if ``counted``
    names a column of precomputed row counts per key, in ``like`` if given or else in the lookup.
    """
    keys = normalize_keys(keys)
    if _is_broadcastable(lookup):
        return df.join(lookup, keys, how)
    key_hash = F.hash(*_cast_keys_to_common_types(keys, df, lookup))
    if counted:
        key_counts = lookup if like is None else like
        hot_keys = _find_hot_keys(
            key_counts.select(key_hash, col(counted).alias("count"))
        )
    else:
        hot_keys = _find_hot_keys(
            (df if like is None else like).groupBy(key_hash).count()
        )
    if not hot_keys:
        return df.join(lookup, keys, how)

    num_salts = _salt_count(key_hash, hot_keys)
    salted_df = df.withColumn("_salt", pmod(xxhash64(by), num_salts).cast("int"))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if how == "inner":
        # If Spark broadcasts ``df``, the replicas must already be in different partitions.
        replicated_lookup = repartition_across_tasks(replicated_lookup, *keys, "_salt")
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


class StoredLookup:
    """A materialized lookup table, usually small, that is broadcast if its measured size allows."""

    def __init__(self, rows: DataFrame, keys: Keys) -> None:
        self.keys = normalize_keys(keys)
        self.rows, size_bytes = materialize_with_metric(
            rows, F.sum(octet_length(to_json(struct(*rows.columns))))
        )
        self.is_small = (size_bytes or 0) <= MAX_BROADCAST_BYTES
        if not size_bytes:
            # Lets the optimizer eliminate the join, and often the scan on its other side.
            self.rows = self.rows.limit(0)

    def join(self, df: DataFrame, how: str = "inner", *, by: ColumnOrName) -> DataFrame:
        if self.is_small:
            return df.join(broadcast(self.rows), self.keys, how)
        return salted_join(df, self.rows, self.keys, how, by=by)

    def matching(self, scan_df: DataFrame) -> DataFrame:
        """Semi join a table scan to the lookup, keeping the rows whose key is in it."""
        return self._join_scan(scan_df, "left_semi")

    def not_matching(self, scan_df: DataFrame) -> DataFrame:
        return self._join_scan(scan_df, "left_anti")

    def beside(self, scan_df: DataFrame) -> DataFrame:
        """Left join a table scan to the lookup."""
        return self._join_scan(scan_df, "left")

    def sift(self, scan_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a table scan into candidate matches and definite non-matches, without a shuffle."""
        if self.is_small:
            return self.matching(scan_df), self.not_matching(scan_df)
        return sieve.sift(
            scan_df,
            self.rows,
            _cast_keys_to_common_types(self.keys, scan_df, self.rows),
        )

    def _join_scan(self, scan_df: DataFrame, how: str) -> DataFrame:
        """Join a table scan to the lookup, shuffling only candidate matches if the lookup is large.

        No column distinguishes duplicate rows, so hot keys are salted by input partition ID.
        """
        if self.is_small:
            return scan_df.join(broadcast(self.rows), self.keys, how)
        candidates, unmatched = self.sift(scan_df)
        joined = salted_join(
            candidates, self.rows, self.keys, how, by=spark_partition_id()
        )
        return (
            joined
            if how == "left_semi"
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )


def filter_by_keys(scan_df: DataFrame, keys_df: DataFrame, keys: Keys) -> DataFrame:
    """Keep the rows of a table scan whose key is in ``keys_df``, broadcasting small key sets."""
    return StoredLookup(
        keys_df.select(*normalize_keys(keys)).distinct(), keys
    ).matching(scan_df)


def _cast_keys_to_common_types(
    keys: list[str], left: DataFrame, right: DataFrame
) -> list[Column]:
    """Cast the join keys to common types, as equal numbers of different types hash differently."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return [col(key).cast(field.dataType) for key, field in zip(keys, common_schema)]


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the plan's estimated size is within Spark's auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def _find_hot_keys(key_counts: DataFrame) -> dict[int, list[int]]:
    """Return the hot key hashes, grouped by salt count rounded up to a power of two."""
    total_salts = _SALTS_PER_TASK * get_parallelism(key_counts.sparkSession)
    rows_per_salt = greatest(
        key_counts.agg(F.sum("count")).scalar() / total_salts, lit(ROWS_PER_SALT)
    )
    salt_counts = key_counts.withColumn("count", ceil(col("count") / rows_per_salt))
    hot_keys = defaultdict(list)
    for key_hash, num_salts in salt_counts.filter(col("count") > 2).collect():
        hot_keys[1 << (num_salts - 1).bit_length()].append(key_hash)
    return hot_keys


def _salt_count(key_hash: Column, hot_keys: dict[int, list[int]]) -> Column:
    hot_keys_desc = sorted(hot_keys.items(), reverse=True)
    cases = (
        when(key_hash.isin(hashes), num_salts) for num_salts, hashes in hot_keys_desc
    )
    return coalesce(*cases, lit(1))
