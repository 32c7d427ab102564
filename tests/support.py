"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doclake.sources.snapshot import INPUT_SCHEMAS
from doclake.sources.tables import Table
from doclake.sources.warehouse import Warehouse


def utc_timestamp(day: int, hour: int = 0, month: int = 6) -> datetime:
    return datetime(2024, month, day, hour, tzinfo=UTC)


def make_arrow_table(schema: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from a DDL schema and records. Missing fields are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(
    spark: SparkSession, table_or_schema: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from records, given an input table name or a DDL schema."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS.get(table_or_schema, table_or_schema), records)
    )


def write_snapshot(
    snapshot_dir: Path, records_by_table: Mapping[str, list[dict]]
) -> Path:
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, records_by_table.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return snapshot_dir


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def run_duckdb_sql(snapshot_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            conn.read_parquet(str(snapshot_dir / f"{name}.parquet")).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables match on the columns of ``expected``, ignoring row order."""

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        rows = table.select(expected.column_names).to_pylist()
        return sorted((tuple(row.values()) for row in rows), key=_sort_key)

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row!r:.400} != {expected_row!r:.400}"
    assert actual.num_rows == expected.num_rows


def write_landing_folder(
    landing_dir: Path, files: Mapping[str, bytes], manifest_lines: Iterable[str]
) -> str:
    """Write documents and a manifest to a landing directory. Later calls update it in place."""
    (landing_dir / "documents").mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (landing_dir / "documents" / name).write_bytes(content)
    (landing_dir / "metadata.csv").write_text(
        "\n".join(["header", *manifest_lines]), encoding="utf-8"
    )
    return str(landing_dir)


def list_data_files(warehouse: Warehouse, table: Table | None = None) -> set[Path]:
    """Return the Parquet files of ``table``, or of the whole warehouse if it is omitted."""
    glob_prefix = f"{table.short_name}/**/" if table else ""
    return set(
        Path(warehouse.root.removeprefix("file:")).rglob(f"{glob_prefix}*.parquet")
    )


def warm_query_cache(
    request: pytest.FixtureRequest, cached_fn: Callable[[str, str], object]
) -> None:
    """Warm the cache for each ``query`` and ``data`` pair used by the module's selected tests.

    Small jobs mostly wait on Spark, so they run concurrently. Failures are ignored here and
    surface in the corresponding test.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "query" in item.fixturenames
    ]
    for dataset in {case["data"] for case in cases}:
        request.getfixturevalue("snapshot")(dataset)
    with ThreadPoolExecutor(5) as pool:
        for case in cases:
            pool.submit(cached_fn, case["query"], case["data"])


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crashing(warehouse: Warehouse, method: str, table: Table) -> Iterator[None]:
    """Inject a failure just before ``method`` writes ``table`` and assert that the block raises."""
    original_write = getattr(warehouse, method)

    def write_or_crash(target: Table, *args: object, **kwargs: object) -> object:
        if target == table:
            raise RuntimeError("made-up crash")
        return original_write(target, *args, **kwargs)

    with patch.object(warehouse, method, write_or_crash):
        with pytest.raises(Exception, match="made-up crash"):
            yield


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-13)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    def to_comparable(value: object) -> tuple:
        if isinstance(value, float):
            return (1, round(value, 9))
        return (
            (0, 0)
            if value is None
            else (1, repr(value) if isinstance(value, list) else value)
        )

    return tuple(map(to_comparable, row))
