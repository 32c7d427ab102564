"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from doclake import hadoop


class _ScratchScope(NamedTuple):
    folder: str
    cleanup: ExitStack


_current_scope: ContextVar[_ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on storage shared by all executors."""
    scope = _current_scope.get()
    return f"{scope.folder if scope else _get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a new directory and delete it on exit.

    Scratch warehouses created in the block are also dropped from the catalog. Outside a scope both
    are retained, like Spark's own checkpoints, since a DataFrame may still read them.
    """
    scope_dir = new_scratch_path(spark, "scope")
    fs, scope_path = hadoop.get_fs_and_path(spark, scope_dir)
    with ExitStack() as cleanup:
        cleanup.callback(fs.delete, scope_path, True)
        cleanup.callback(
            _current_scope.reset, _current_scope.set(_ScratchScope(scope_dir, cleanup))
        )
        yield


def register_cleanup(callback: Callable[[], None]) -> None:
    """Register ``callback`` to run when the current ``scratch_scope`` exits, if there is one."""
    if scope := _current_scope.get():
        scope.cleanup.callback(callback)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and read it back, using ``spark`` if given.

    This truncates the lineage, and the result survives executor loss. Parquet also enables column
    pruning and gives Spark a measured size for deciding whether to broadcast it in a join.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="doclake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/doclake-{sc.applicationId}"
