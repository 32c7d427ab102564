"""Reads and writes of the lakehouse tables through Spark's catalog.

Tables are external, and Parquet by default. Parquet has no transactions, so each table supports one
writer at a time, and jobs are built from idempotent writes.

Hash-partitioned tables have N buckets, where N is a power of two, numbered from N to 2N - 1. A
bucket ID therefore encodes the bucket count it was hashed with, so keys can be found without a full
scan after the count has grown. A large document's chunks overflow into buckets with negative IDs.
"""

import math
import uuid
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from doclake import hadoop
from doclake.functions.dates import utc_day, utc_month
from doclake.relational.joins import StoredLookup
from doclake.scratch import (
    materialize,
    materialize_with_metric,
    register_cleanup,
    new_scratch_path,
    scratch_scope,
)
from doclake.sources.tables import Partitioning, Table, empty_dataframe

BYTES_PER_BUCKET = 2 * 1024**3
OVERFLOW_ROW_THRESHOLD = 1_000

_BUCKET_SIZING_DATABASES = ("curated", "semantic")
_PERIOD_FUNCTIONS = {Partitioning.BY_DAY: utc_day, Partitioning.BY_MONTH: utc_month}


class Warehouse:
    """The databases of one lakehouse, stored under ``root``.

    Tables are registered in the catalog on first use, so a later session finds them again even
    without a metastore. An already registered table is used at its existing location, so two
    lakehouses sharing a catalog each need a ``prefix``, which is prepended to every database name.
    ``buckets`` is the minimum number of hash partitions for documents. An update rewrites whole
    partitions, so by default the bucket count grows with the size of Silver and Gold.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        prefix: str = "",
        buckets: int | None = None,
        table_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = hadoop.qualify_path(
            spark, root or spark.conf.get("spark.sql.warehouse.dir")
        )
        self.prefix = prefix
        self.table_format = table_format
        self._least_buckets = buckets
        self._stored_bytes: int | None = None
        self._registered: set[str] = set()

    @classmethod
    def scratch(
        cls, spark: SparkSession, contents: Mapping[Table, DataFrame] | None = None
    ) -> Self:
        """Create a temporary warehouse in the shared scratch folder, seeded with ``contents``."""
        warehouse = cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"trial_{uuid.uuid4().hex[:12]}_",
        )
        register_cleanup(warehouse._drop_scratch_databases)
        for table, rows in (contents or {}).items():
            warehouse.append(table, rows)
        return warehouse

    @property
    def buckets(self) -> int:
        """The number of buckets that new rows are hashed into."""
        if self._stored_bytes is None:
            folders = (
                f"{self.root}/{self.prefix}{database}"
                for database in _BUCKET_SIZING_DATABASES
            )
            self._stored_bytes = sum(
                hadoop.total_size_bytes(self.spark, folder) for folder in folders
            )
        buckets_by_size = math.ceil(self._stored_bytes / BYTES_PER_BUCKET)
        min_buckets = self._least_buckets or max(
            buckets_by_size, self.spark.sparkContext.defaultParallelism
        )
        return 1 << (min_buckets - 1).bit_length()

    def name(self, table: Table) -> str:
        """Return the table's qualified name, registering it in the catalog if needed."""
        name = f"{self._database(table)}.`{table.short_name}`"
        if name not in self._registered:
            if not self.spark.catalog.tableExists(name):
                self._register(table, name)
            self._registered.add(name)
        return name

    def read(self, table: Table) -> DataFrame:
        return self._stored(table).select(*table.columns)

    def read_partitions(self, table: Table, like: DataFrame) -> DataFrame:
        """Read only the partitions that can contain the rows of ``like``."""
        return self._stored_around(table, like).select(*table.columns)

    def is_empty(self, table: Table) -> bool:
        return (
            bool(table.partitioning and not self._partitions(table))
            or self.read(table).isEmpty()
        )

    def overwrite(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table and return the number of rows written. Old rows are deleted first."""
        output_df = self._laid_out(table, rows)
        self._stored_bytes = None
        return self._insert(table, output_df, "OVERWRITE")

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Like ``overwrite``, but materialize the new rows before deleting the old ones."""
        with scratch_scope(self.spark):
            return self.overwrite(
                table, rows if self.is_empty(table) else materialize(rows)
            )

    def overwrite_partitions(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the partitions present in ``rows`` and return the number of rows written."""
        return self._insert(table, self._laid_out(table, rows), "OVERWRITE", "dynamic")

    def append(self, table: Table, rows: DataFrame) -> int:
        return self._insert(table, self._laid_out(table, rows), "INTO")

    def append_record(self, table: Table, **values: object) -> None:
        """Append a single row, such as an entry in a run log."""
        literals = {name: lit(value) for name, value in values.items()}
        self.append(table, self.spark.range(1, numPartitions=1).withColumns(literals))

    def append_new(self, table: Table, rows: DataFrame) -> int:
        """Append the rows whose key is not in the table yet and return their count."""
        with scratch_scope(self.spark):
            new_df = (
                rows if self.is_empty(table) else self.unseen(table, materialize(rows))
            )
            return self.append(table, new_df)

    def unseen(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, checking only the rows' own partitions."""
        return exclude_existing_keys(rows, self.read_partitions(table, rows), table.key)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        stale_keys: DataFrame | None = None,
        stored: bool = False,
    ) -> None:
        """Write ``rows``, replacing the existing rows that match ``stale_keys``.

        ``stale_keys`` is matched on all its columns and defaults to the keys of ``rows``. Only
        partitions containing a stale row are rewritten, and reads are pruned if ``stale_keys`` has
        the partition source column. New rows are written before old ones are deleted, so a failure
        between the steps leaves duplicates, which a retry removes, rather than missing rows.

        Set ``stored`` if ``rows`` is already materialized outside the table, to skip copying it.
        """
        with scratch_scope(self.spark):
            if not self._partitions(table):
                self.append(table, rows)
                return
            partitions_agg = collect_set(table.partitioning.column)
            rows = self._laid_out(table, rows)
            if stored:
                incoming_partitions = rows.agg(partitions_agg).first()[0]
            else:
                rows, incoming_partitions = materialize_with_metric(
                    rows, partitions_agg
                )
            stale_keys = rows.select(*table.key) if stale_keys is None else stale_keys
            self._replace_rows(table, stale_keys, rows, incoming_partitions)

    def delete(self, table: Table, stale_keys: DataFrame) -> None:
        """Delete the rows that match ``stale_keys``."""
        if self._partitions(table):
            with scratch_scope(self.spark):
                self._replace_rows(table, stale_keys, self._stored(table).limit(0), [])

    def _drop_scratch_databases(self) -> None:
        for database in {name.rpartition(".")[0] for name in self._registered}:
            self.spark.sql(f"DROP DATABASE {database} CASCADE")

    def _database(self, table: Table) -> str:
        parts = (table.catalog, self.prefix + table.database)
        return ".".join(f"`{part}`" for part in parts if part)

    def _register(self, table: Table, name: str) -> None:
        """Create the table in the catalog, picking up any files written by an earlier session."""
        folder = f"{self.root}/{self.prefix}{table.database}"
        location = f"{folder}/{table.short_name}"
        has_files = hadoop.exists(self.spark, location)
        hadoop.make_dirs(self.spark, location)
        schema, partition_clause = table.schema, ""
        if table.partitioning:
            partition_clause = f"PARTITIONED BY ({table.partitioning.column})"
            if table.partitioning.column not in table.columns:
                schema = f"{schema}, {table.partitioning.value}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database(table)} LOCATION {_quote_sql_string(folder)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {self.table_format} {partition_clause} "
            f"LOCATION {_quote_sql_string(location)}"
        )
        if has_files and table.partitioning and self.table_format in ("parquet", "orc"):
            self.spark.catalog.recoverPartitions(name)

    def _replace_rows(
        self,
        table: Table,
        stale_keys: DataFrame,
        rows: DataFrame,
        incoming_partitions: list,
    ) -> None:
        """Replace the rows that match ``stale_keys`` with ``rows``.

        ``rows`` must already have the partition column; ``incoming_partitions`` lists its values.
        """
        partition_col = col(table.partitioning.column)
        stale_lookup = StoredLookup(stale_keys, stale_keys.columns)
        existing_df = self._stored_around(table, stale_lookup.rows)
        affected_partitions = _collect_partition_values(
            stale_lookup.matching(existing_df), partition_col
        )
        is_affected = partition_col.isin(affected_partitions)
        if set(incoming_partitions) - set(affected_partitions):
            self._insert(table, rows.filter(~is_affected), "INTO")
        if not affected_partitions:
            return

        retained_df = stale_lookup.not_matching(existing_df.filter(is_affected))
        # Dynamic overwrite skips partitions with no output rows, so clear those explicitly.
        empty_partitions = set(affected_partitions) - set(incoming_partitions)
        if empty_partitions:
            empty_partitions -= set(
                _collect_partition_values(retained_df, partition_col)
            )
        self._insert(
            table,
            rows.filter(is_affected).unionByName(retained_df),
            "OVERWRITE",
            "dynamic",
        )
        for value in empty_partitions:
            self._empty_partition(table, value)

    def _empty_partition(self, table: Table, value: object) -> None:
        partition_col = table.partitioning.column
        self.spark.sql(
            f"INSERT OVERWRITE {self.name(table)} PARTITION ({partition_col}='{value}') TABLE {{rows}}",
            rows=empty_dataframe(self.spark, table.schema).drop(partition_col),
        )

    def _stored(self, table: Table) -> DataFrame:
        return self.spark.table(self.name(table))

    def _partitions(self, table: Table) -> list[str]:
        """List the table's partition values using only catalog metadata."""
        partition_specs = self.spark.sql(
            f"SHOW PARTITIONS {self.name(table)}"
        ).collect()
        return [row[0].partition("=")[2] for row in partition_specs]

    def _stored_around(self, table: Table, like: DataFrame) -> DataFrame:
        existing_df = self._stored(table)
        if table.partition_source not in like.columns:
            return existing_df
        if not (existing_partitions := self._partitions(table)):
            return existing_df.limit(0)
        partition_col = col(table.partitioning.column)
        if table.partitioning is not Partitioning.BY_HASH:
            return existing_df.filter(
                partition_col.isin(
                    _collect_partition_values(like, _partition_value(table))
                )
            )

        def get_bucket_counts(sign: int) -> set[int]:
            return {
                1 << int(n).bit_length() - 1
                for n in existing_partitions
                if sign * int(n) > 0
            }

        bucket_exprs = [
            _hash_bucket(table.partition_source, count)
            for count in get_bucket_counts(1)
        ]
        has_overflow_key = table.overflow_by in like.columns
        if has_overflow_key:
            bucket_exprs += [
                -_hash_bucket(table.overflow_by, count)
                for count in get_bucket_counts(-1)
            ]
        is_candidate = partition_col.isin(
            _collect_partition_values(like, explode(array(*bucket_exprs)))
        )
        return existing_df.filter(
            is_candidate if has_overflow_key else is_candidate | (partition_col < 0)
        )

    def _laid_out(self, table: Table, rows: DataFrame) -> DataFrame:
        if table.partitioning is None:
            return rows.select(*table.columns)
        if table.partitioning is not Partitioning.BY_HASH:
            value = _partition_value(table)
        else:
            value = _hash_bucket(table.partition_source, self.buckets)
        if table.overflow_by:
            rows, is_overflow = _with_overflow_condition(rows, table)
            value = when(
                is_overflow, -_hash_bucket(table.overflow_by, self.buckets)
            ).otherwise(value)
        partition_col = table.partitioning.column
        data_cols = [name for name in table.columns if name != partition_col]
        return rows.select(*data_cols, value.alias(partition_col))

    def _insert(
        self, table: Table, rows: DataFrame, insert_type: str, mode: str = "static"
    ) -> int:
        name = self.name(table)
        if table.partitioning not in (None, Partitioning.BY_BATCH):
            # Rebalance to avoid small files and to split partitions too large for one task.
            rows = rows.hint("rebalance", table.partitioning.column)
        observation = Observation()
        rows.sparkSession.sql(
            f"INSERT {insert_type} {name} WITH ('partitionOverwriteMode' = '{mode}') TABLE {{rows}}",
            rows=rows.observe(observation, F.count("*").alias("rows")),
        )
        self.spark.catalog.refreshTable(name)
        return observation.get["rows"]


def exclude_existing_keys(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``stored``. Key comparison is null-safe.

    An anti-join could only broadcast the large table. Semi-joining that table to the incoming keys
    first lets a small batch be checked against it without shuffling it.
    """
    key_struct = struct(*key).alias("_key")
    existing_keys = (
        stored.select(key_struct)
        .join(rows.select(key_struct), "_key", "left_semi")
        .distinct()
    )
    flagged_df = rows.select("*", key_struct).join(
        existing_keys.withColumn("_is_stored", lit(True)), "_key", "left"
    )
    return flagged_df.filter(col("_is_stored").isNull()).select(*rows.columns)


def _hash_bucket(source: str, count: int) -> Column:
    return (pmod(xxhash64(source), lit(count)) + count).cast("int")


def _partition_value(table: Table) -> Column:
    return _PERIOD_FUNCTIONS.get(table.partitioning, col)(table.partition_source)


def _with_overflow_condition(rows: DataFrame, table: Table) -> tuple[DataFrame, Column]:
    """Return the rows and a predicate selecting those that belong in an overflow bucket.

    Uses ``chunk_index`` if present. Otherwise rows are first counted per document, so they should
    already be materialized.
    """
    if "chunk_index" in rows.columns:
        return rows, col("chunk_index") >= OVERFLOW_ROW_THRESHOLD
    row_counts = rows.groupBy(table.partition_source).agg(F.count("*").alias("_rows"))
    large_documents = StoredLookup(
        row_counts.filter(col("_rows") > OVERFLOW_ROW_THRESHOLD), table.partition_source
    )
    return (
        large_documents.join(rows, "left", by=table.overflow_by),
        col("_rows").isNotNull(),
    )


def _collect_partition_values(rows: DataFrame, partition_col: Column) -> list:
    """Collect the distinct partition values to the driver: one per partition, not one per row."""
    return [row[0] for row in rows.select(partition_col).distinct().collect()]


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
