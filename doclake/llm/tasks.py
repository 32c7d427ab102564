"""Helpers for running vectorized code inside Spark tasks on batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from doclake.functions.arrays import ColumnOrName
from doclake.relational.keyed import repartition_across_tasks
from doclake.session import limit_arrow_batch_size

BYTES_PER_SLICE = 384 * 1024


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into index ranges of total size about ``limit``, plus at most one item."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(row offset, texts)`` slices of bounded size. Nulls become empty strings."""
    texts = texts.fill_null("")
    for start, end in slice_by_size(
        pc.binary_length(texts).to_numpy() + 1, BYTES_PER_SLICE
    ):
        yield start, texts[start:end].to_pylist()


def map_texts(
    func_factory: Callable[[], Callable],
    return_type: str,
    text_col: ColumnOrName,
    *extra_cols: ColumnOrName,
) -> Column:
    """Compute a column of type ``return_type`` from full texts using an Arrow UDF.

    ``func_factory`` is called once per Python worker. The function it returns takes a list of texts
    and the matching rows of ``extra_cols``, and returns a list or Arrow array with one value per
    text. Null texts are passed as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    limit_arrow_batch_size(spark := SparkSession.active())
    # A worker reuses its copy of a broadcast value across tasks, so it acts as a per-worker cache.
    worker_cache = spark.sparkContext.broadcast([])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not worker_cache.value:
            worker_cache.value.append(func_factory())
        (func,) = worker_cache.value
        for batch in batches:
            text_array, *extra_arrays = batch.flatten()
            for start, texts in text_slices(text_array):
                values = func(
                    texts, *(array.slice(start, len(texts)) for array in extra_arrays)
                )
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )
        _release_memory()

    return arrow_udf(run, return_type)(struct(make_valid_utf8(text_col), *extra_cols))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on small batches and release unused worker memory after each task."""
    limit_arrow_batch_size(df.sparkSession)

    @wraps(func)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(run, schema)


def over_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups. The caller must bound each group's size.

    ``func`` takes the rows, sorted by ``order_by`` within each group, and the group offsets, and
    returns the output columns. Unlike ``applyInArrow``, this has negligible per-group overhead.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    limit_arrow_batch_size(df.sparkSession)

    def group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_arrays = [batch[key].to_numpy() for key in keys]
        key_changed = np.any([array[1:] != array[:-1] for array in key_arrays], axis=0)
        return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = group_offsets(batch)[:-1]
            pending = [batch[offsets[-1] :]]
            if offsets[-1]:
                yield pa.record_batch(
                    list(func(batch[: offsets[-1]], offsets)), schema=arrow_schema
                )
        for batch in filter(len, pending):
            yield pa.record_batch(
                list(func(batch, group_offsets(batch))), schema=arrow_schema
            )
        _release_memory()

    return (
        repartition_across_tasks(df, *keys)
        .sortWithinPartitions(*keys, order_by)
        .mapInArrow(run, schema)
    )


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
