import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from doclake.queries.catalog import get_all_queries
from doclake.session import session_builder
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.support import write_snapshot

# Disable the C2 JIT compiler: its overhead outweighs the gains across thousands of tiny jobs.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a large, fractional UTC offset to expose time zone dependencies."""
    session = (
        session_builder("doclake-tests")
        .master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def snapshot(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str], Path]:
    """Resolve a dataset name (a scale factor, ``awkward`` or ``empty``) to its directory."""
    generators = {"awkward": awkward_tables, "empty": dict}

    @cache
    def get_snapshot_dir(name: str) -> Path:
        if name in generators:
            return write_snapshot(tmp_path_factory.mktemp(name), generators[name]())
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
        return Path(os.environ["TEST_DATA_DIR"]) / name

    return get_snapshot_dir


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, snapshot: Callable[[str], Path]) -> Snapshot:
    return Snapshot(spark, str(snapshot("awkward")))


@pytest.fixture(scope="session")
def result(
    spark: SparkSession, snapshot: Callable[[str], Path]
) -> Callable[[str, str], pa.Table]:
    """Return a function that runs a query on a snapshot and caches the result across tests."""

    @cache
    def run_query(query_name: str, dataset: str) -> pa.Table:
        return get_all_queries()[query_name](spark, str(snapshot(dataset))).toArrow()

    return run_query


@pytest.fixture
def stored_plans(
    monkeypatch: pytest.MonkeyPatch, capsys: pytest.CaptureFixture
) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans
