"""Distributed listing, reading and writing of whole files on the executors.

Spark's ``binaryFile`` source skips empty files and names that start with ``.`` or ``_``, and it
cannot read paths from a column. A records store must not drop those files, so tasks use Arrow's
file systems (local mounts, HDFS, S3, GCS and Azure) while Spark distributes the paths across tasks.
"""

import errno
import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched, repeat
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    sequence,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from doclake.hadoop import exists, qualify_path
from doclake.relational.keyed import repartition_across_tasks
from doclake.scratch import materialize
from doclake.session import MAX_ARROW_BATCH_BYTES, limit_arrow_batch_size

SPLIT_BYTES = 16 * 1024 * 1024

_MAX_CONCURRENT_REQUESTS = 8
_LINE_SEARCH_BUFFER_BYTES = 64 * 1024
_NAMES_PER_BATCH = 10_000
_FILE_NAME_PATTERN = re.compile(r"[^/\x00]+")
_URI_PATTERN = re.compile(
    r"(?s)(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*):(?P<host>//[^/]*)?(?P<path>/.*)?"
)
# Map Hadoop object store schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LISTING_FIELDS = {
    "file_name": pa.string(),
    "modified_ts": pa.timestamp("us", "UTC"),
    "listed_bytes": pa.int64(),
    "content_path": pa.string(),
}


class _PathResolver:
    """Resolves paths as Spark does: a path without a scheme uses the default file system."""

    def __init__(self, spark: SparkSession) -> None:
        default_uri = _URI_PATTERN.fullmatch(qualify_path(spark, "/"))
        self._default = (default_uri["scheme"], default_uri["host"] or "//")
        self._opened: dict[str, tuple[fs.FileSystem, str]] = {}

    def stored_form(self, path: str) -> str:
        """Normalize a qualified path for storage, omitting the default file system's scheme."""
        scheme, host, fs_path = self._split(path)
        fs_path = os.path.realpath(fs_path) if scheme == "file" else fs_path.rstrip("/")
        return (
            fs_path if (scheme, host) == self._default else f"{scheme}:{host}{fs_path}"
        )

    def folder(self, path: str) -> tuple[fs.FileSystem, str]:
        if path not in self._opened:
            scheme, host, fs_path = self._split(path)
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{host}{quote(fs_path)}"
            self._opened[path] = fs.FileSystem.from_uri(uri)
        return self._opened[path]

    def file(self, path: str) -> tuple[fs.FileSystem, str]:
        parent, name = posixpath.split(path)
        filesystem, fs_path = self.folder(parent)
        return filesystem, f"{fs_path}/{name}"

    def read(self, path: str) -> bytes | None:
        filesystem, fs_path = self.file(path)
        try:
            with filesystem.open_input_stream(fs_path, compression=None) as stream:
                return stream.read()
        except OSError as error:
            is_missing = (
                isinstance(error, FileNotFoundError)
                or error.errno == errno.ENAMETOOLONG
            )
            if is_missing or not filesystem.get_file_info(fs_path).is_file:
                return None
            raise

    def read_first(
        self, paths: Sequence[str | None], checksum: str | None
    ) -> bytes | None:
        """Return the content of the first file that exists and matches ``checksum``, if given."""
        for content in map(self.read, filter(None, paths)):
            if content is not None and (
                checksum is None or checksum == hashlib.sha256(content).hexdigest()
            ):
                return content
        return None

    def is_local(self, path: str | None) -> bool:
        return self._split(path or "")[0] == "file"

    def _split(self, path: str) -> tuple[str, str, str]:
        uri = _URI_PATTERN.fullmatch(path)
        if uri is None:
            return (*self._default, path)
        return uri["scheme"], uri["host"] or "//", uri["path"] or "/"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in a folder, which must exist. See ``list_files_per_row``."""
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    return list_files_per_row(spark.range(1, numPartitions=1), folder)


def list_files_per_row(trigger_df: DataFrame, path: str) -> DataFrame:
    """List a folder (non-recursively) or a single file once for each row of ``trigger_df``.

    Returns ``file_name``, ``modified_ts``, ``listed_bytes`` and ``content_path``. Listing a folder
    is sequential, so a single task streams the names into a shuffle. Everything that reads file
    contents runs in parallel after the shuffle.
    """
    resolver = _PathResolver(trigger_df.sparkSession)
    path = stored_form(trigger_df.sparkSession, path)
    schema = pa.schema(_LISTING_FIELDS)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in range(sum(map(len, batches))):
            filesystem, fs_path = resolver.folder(path)
            folder = (
                posixpath.dirname(path)
                if filesystem.get_file_info(fs_path).is_file
                else path
            )
            rows = (
                (*entry, f"{folder}/{entry[0]}")
                for entry in _entries(filesystem, fs_path)
            )
            for row_batch in batched(rows, _NAMES_PER_BATCH):
                yield pa.record_batch(
                    [list(values) for values in zip(*row_batch)], schema=schema
                )

    return trigger_df.mapInArrow(list_partition, from_arrow_schema(schema))


def stored_form(spark: SparkSession, path: str) -> str:
    """Return the absolute path stored in tables, omitting the default file system's scheme."""
    return _PathResolver(spark).stored_form(qualify_path(spark, path))


def with_content(
    rows: DataFrame, paths: Column | None = None, checksum: Column | None = None
) -> DataFrame:
    """Add a ``content`` column read from ``content_path``, or null if the file is missing.

    If an array of ``paths`` is given, the first existing file is read instead. If ``checksum`` is
    given, files that do not match it are treated as missing. Remote reads run concurrently.
    """
    resolver = _PathResolver(rows.sparkSession)
    paths = array("content_path") if paths is None else paths
    requests_df = rows.withColumns(
        {"_paths": paths, "_checksum": lit(checksum).cast("string")}
    )

    def read_contents(batch: pa.RecordBatch) -> Iterator[bytes | None]:
        requests = zip(batch["_paths"].to_pylist(), batch["_checksum"].to_pylist())
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for group in batched(requests, _MAX_CONCURRENT_REQUESTS):
                map_fn = map if resolver.is_local(group[0][0][0]) else pool.map
                yield from map_fn(resolver.read_first, *zip(*group))

    return _with_file_content(requests_df, read_contents).drop("_paths", "_checksum")


def read_line_splits(listing_df: DataFrame) -> DataFrame:
    """Read each listed text file as line-aligned splits, so it does not have to fit in one row.

    A split's ``content`` holds the complete lines that start in the ``SPLIT_BYTES`` bytes from
    ``split_start``.
    """
    resolver = _PathResolver(listing_df.sparkSession)
    split_size = SPLIT_BYTES

    def read_contents(batch: pa.RecordBatch) -> Iterator[bytes]:
        for path, start in zip(
            batch["content_path"].to_pylist(), batch["split_start"].to_pylist()
        ):
            filesystem, fs_path = resolver.file(path)
            with filesystem.open_input_file(fs_path) as file:
                read_start, read_end = (
                    _find_next_line_start(file, offset)
                    for offset in (start, start + split_size)
                )
                yield file.read_at(read_end - read_start, read_start)

    split_starts = sequence(lit(0), col("listed_bytes") - 1, lit(split_size))
    splits_df = listing_df.where(col("listed_bytes") > 0).withColumn(
        "split_start", explode(split_starts)
    )
    return _with_file_content(splits_df, read_contents)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in a folder and read each one into ``content``."""
    return with_content(list_files(spark, folder)).where(col("content").isNotNull())


def read_named_files(names: DataFrame, folder: str) -> DataFrame:
    """Read the ``content`` of the files directly under ``folder`` that are named in ``file_name``.

    The folder is never listed, so it may hold any number of files.
    """
    spark = names.sparkSession
    if not exists(spark, folder):
        raise FileNotFoundError(folder)
    folder = _PathResolver(spark).stored_form(qualify_path(spark, folder))
    paths_df = (
        names.where(col("file_name").rlike(rf"\A{_FILE_NAME_PATTERN.pattern}\z"))
        .select("file_name")
        .distinct()
        .withColumn("content_path", concat(lit(f"{folder}/"), "file_name"))
    )
    return with_content(paths_df).where(col("content").isNotNull())


def write_files(files: DataFrame, folder: str, dated: bool = False) -> int:
    """Write each row's ``content`` to its ``file_name`` in a folder and return the file count.

    Other files are left untouched. Each file is staged and then moved into place, so a failed task
    or one superseded by its retry leaves no partial file. If ``dated``, the modification time is
    set to the row's ``modified_ts`` before the move, which requires a mounted file system.
    """
    if dated and not _PathResolver(files.sparkSession).is_local(folder):
        raise ValueError(f"cannot date files in {folder}")
    mtime_cols = [unix_micros("modified_ts").alias("_micros")] if dated else []
    output_df = files.select("file_name", "content", *mtime_cols)
    with _write_files_on_compute(output_df, folder, col("file_name")) as written_df:
        return written_df.count()


def write_files_if_absent(
    files: DataFrame, folder: str, subfolder: Column, name: Column
) -> DataFrame:
    """Write each ``content`` to ``subfolder/name`` if absent and return the other columns."""
    with _write_files_on_compute(
        files, folder, subfolder, name, replace=False
    ) as written_df:
        return materialize(written_df)


@contextmanager
def _write_files_on_compute(
    files: DataFrame, folder: str, *names: Column, replace: bool = True
) -> Iterator[DataFrame]:
    """Yield the rows without ``content``. Running an action inside the block writes the files."""
    filesystem, fs_path = _PathResolver(files.sparkSession).folder(
        qualify_path(files.sparkSession, folder)
    )
    staging_root = f"{fs_path}/_writing-{uuid.uuid4().hex}"
    has_mtime = "_micros" in files.columns

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use one staging directory per task to avoid lock contention on a shared directory.
        filesystem.create_dir(staging_dir := f"{staging_root}/{uuid.uuid4().hex}")
        created_dirs = {fs_path}
        for batch in batches:
            mtimes = batch["_micros"].to_pylist() if has_mtime else repeat(None)
            for path_parts, content, mtime_us in zip(
                batch["_target"].to_pylist(), batch["content"], mtimes
            ):
                if not all(map(_FILE_NAME_PATTERN.fullmatch, path_parts)):
                    raise ValueError(f"not a plain file name: {path_parts[-1]!r}")
                target = posixpath.join(fs_path, *path_parts)
                if replace or not filesystem.get_file_info(target).is_file:
                    if (parent := posixpath.dirname(target)) not in created_dirs:
                        filesystem.create_dir(parent)
                        created_dirs.add(parent)
                    with filesystem.open_output_stream(f"{staging_dir}/file") as stream:
                        stream.write(content.as_buffer())
                    if mtime_us is not None:
                        os.utime(f"{staging_dir}/file", ns=(1000 * mtime_us,) * 2)
                    filesystem.move(f"{staging_dir}/file", target)
            yield batch.drop_columns(["_target", "content"])

    output_df = files.withColumns(
        {"content": col("content").cast("binary"), "_target": array(*names)}
    )
    limit_arrow_batch_size(files.sparkSession)
    filesystem.create_dir(staging_root)
    try:
        yield output_df.mapInArrow(write_partition, files.drop("content").schema)
    finally:
        filesystem.delete_dir(staging_root)


def _with_file_content(
    rows: DataFrame, read_contents: Callable[[pa.RecordBatch], Iterator[bytes | None]]
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, content in enumerate(read_contents(batch), start=1):
                contents.append(content)
                buffered_bytes += len(content or b"")
                if (
                    buffered_bytes >= MAX_ARROW_BATCH_BYTES
                    or rows_read == batch.num_rows
                ):
                    batch_slice = batch.slice(rows_read - len(contents), len(contents))
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = StructType([*rows.schema, StructField("content", BinaryType())])
    return repartition_across_tasks(rows).mapInArrow(read_partition, schema)


def _find_next_line_start(file: pa.NativeFile, place: int) -> int:
    """Return the first line start at or after byte offset ``place``, or the file size if none."""
    if place == 0:
        return 0
    for start in range(place - 1, file.size(), _LINE_SEARCH_BUFFER_BYTES):
        if (
            newline_index := file.read_at(_LINE_SEARCH_BUFFER_BYTES, start).find(b"\n")
        ) >= 0:
            return start + newline_index + 1
    return file.size()


def _entries(filesystem: fs.FileSystem, path: str) -> Iterator[tuple[str, int, int]]:
    """Yield the name, mtime in microseconds and size of each file at a path, if it exists."""
    path_info = filesystem.get_file_info(path)
    if path_info.type == fs.FileType.Directory and isinstance(
        filesystem, fs.LocalFileSystem
    ):
        with os.scandir(path) as entries:
            for entry in entries:
                if entry.is_file():
                    yield entry.name, entry.stat().st_mtime_ns // 1000, entry.stat().st_size
    else:
        selector = fs.FileSelector(path, allow_not_found=True)
        for info in (
            [path_info] if path_info.is_file else filesystem.get_file_info(selector)
        ):
            if info.is_file:
                yield info.base_name, info.mtime_ns // 1000, info.size
