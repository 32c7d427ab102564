"""Tests for folder I/O, manifest files, warehouse tables and scratch storage."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, md5, rpad, unix_micros

from doclake.scratch import materialize, new_scratch_path, scratch_scope
from doclake.sources import folders, tables
from doclake.sources import warehouse as storage
from doclake.sources.manifest_csv import (
    read_deliveries,
    read_manifest,
    scan_manifest,
    write_manifest,
)
from doclake.sources.tables import MANIFEST_COLUMNS, Partitioning, Table
from doclake.sources.warehouse import Warehouse
from tests.awkward import FILES
from tests.support import (
    utc_timestamp,
    configured,
    list_data_files,
    make_df,
    collect_sorted_tuples,
    values,
)

NOTES_TABLE = Table(
    "raw.notes", "id int, ts timestamp, note string", ("id",), Partitioning.BY_DAY, "ts"
)


def make_notes_df(spark, *rows):
    return make_df(
        spark,
        NOTES_TABLE.schema,
        [{"id": i, "ts": utc_timestamp(day), "note": n} for i, day, n in rows],
    )


def test_write_files_sets_mtime_from_modified_ts(spark, tmp_path):
    rows = [
        {"file_name": f"{day}.txt", "content": b"x", "modified_ts": utc_timestamp(day)}
        for day in (1, 2)
    ]
    files_df = make_df(spark, "landing_files", rows)
    assert folders.write_files(files_df, str(tmp_path), dated=True) == 2
    expected_mtimes = files_df.select(
        "file_name", unix_micros("modified_ts") * 1000
    ).collect()
    assert {path.name: path.stat().st_mtime_ns for path in tmp_path.iterdir()} == dict(
        expected_mtimes
    )
    with pytest.raises(ValueError, match="cannot date"):
        folders.write_files(files_df, "s3a://bucket/folder", dated=True)


def test_files_with_unusual_names_round_trip(spark, awkward, tmp_path):
    folder = tmp_path / "100% #1"
    assert folders.write_files(awkward.files, str(folder)) == len(FILES)
    (folder / "nested").mkdir()
    (folder / "nested" / "ignored.txt").write_text("x")
    files_df = folders.read_files(spark, f"file:{folder}/")
    assert collect_sorted_tuples(
        files_df, "file_name", "content", "content_path"
    ) == sorted((name, content, f"{folder}/{name}") for name, content in FILES.items())


def test_write_files_creates_empty_folder_for_empty_input(spark, tmp_path):
    assert (
        folders.write_files(make_df(spark, "landing_files", []), str(tmp_path / "new"))
        == 0
    )
    assert list((tmp_path / "new").iterdir()) == []


def test_read_named_files_skips_invalid_names_and_missing_files(spark, tmp_path):
    (tmp_path / "in" / "nested").mkdir(parents=True)
    for name in ("in/.kept", "in/nested/deep", "outside"):
        (tmp_path / name).write_text("x")
    requested_names = [
        ".kept",
        ".kept",
        "nested",
        "nested/deep",
        "../outside",
        "..",
        "a\0",
        "n" * 999,
        "",
        None,
    ]
    names_df = make_df(
        spark, "manifest_rows", [{"file_name": name} for name in requested_names]
    )
    assert values(
        folders.read_named_files(names_df, f"{tmp_path}/in"), "file_name"
    ) == [".kept"]
    with pytest.raises(FileNotFoundError):
        folders.read_named_files(names_df, f"{tmp_path}/mistyped")


def test_write_files_rejects_path_traversal(spark, tmp_path):
    traversal_df = make_df(
        spark, "landing_files", [{"file_name": "../outside", "content": b""}]
    )
    with pytest.raises(Exception, match="not a plain file name"):
        folders.write_files(traversal_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside").exists()


def test_manifest_round_trips(spark, awkward, tmp_path):
    write_manifest(awkward.manifest, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        scan_manifest(spark, str(tmp_path / "out"))
    ) == collect_sorted_tuples(awkward.manifest.drop("line_no"))


def test_manifest_round_trips_arbitrary_single_line_text(spark, tmp_path):
    rng = random.Random(4)
    alphabet = [*'",\\# \t\0\x85a📄', "\N{BYTE ORDER MARK}", "null"]
    rows = [
        {
            name: "".join(rng.choices(alphabet, k=rng.randint(0, 4))) or None
            for name in MANIFEST_COLUMNS
        }
        for _ in range(20_000)
    ]
    manifest_df = make_df(spark, tables.MANIFEST_SCHEMA, rows)
    write_manifest(manifest_df.repartition(40), str(tmp_path / "out"))
    assert (
        collect_sorted_tuples(
            scan_manifest(spark, str(tmp_path / "out")).exceptAll(manifest_df)
        )
        == []
    )
    assert scan_manifest(spark, str(tmp_path / "out")).count() == len(rows)


def test_write_manifest_fails_if_path_exists(awkward, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_manifest(awkward.manifest, str(tmp_path))


def test_read_manifest_preserves_line_order_across_splits(spark, tmp_path):
    path = tmp_path / "metadata.csv"
    path.write_text(
        "header\n" + "".join(f"{number},f.txt\n" for number in range(1, 5001))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        numbered_rows = collect_sorted_tuples(
            read_manifest(spark, str(path)), "line_no", "document_id"
        )
    assert numbered_rows == [(number, str(number)) for number in range(1, 5001)]


@pytest.mark.parametrize("split_bytes", [3, 1_000])
def test_read_deliveries_preserves_raw_field_values_across_splits(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(folders, "SPLIT_BYTES", split_bytes)
    text = (
        '\r\n\nheader\r\n\ufeffD1,"a\0,b",\n\n" D1 ","",é\r\n#3,"say ""so""",x'
        + "," * 30
    )
    (tmp_path / "_odd.csv").write_bytes(text.encode())
    (tmp_path / "empty.csv").touch()
    deliveries_df = read_deliveries(spark, str(tmp_path))
    assert collect_sorted_tuples(
        deliveries_df, "row_no", "document_id", "file_name", "source_system"
    ) == [
        (1, "\ufeffD1", "a\0,b", None),
        (2, " D1 ", None, "é"),
        (3, "#3", 'say "so"', "x"),
    ]


def test_small_document_upsert_rewrites_one_bucket_and_large_document_spans_many(
    spark, warehouse
):
    bucketed_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix, buckets=16)
    chunk_counts = {f"D{number}": 20 for number in range(200)} | {"huge": 6_000}
    rows = [
        {
            "chunk_id": f"{document_id}:{index}",
            "document_id": document_id,
            "chunk_index": index,
        }
        for document_id, num_chunks in chunk_counts.items()
        for index in range(num_chunks)
    ]
    bucketed_warehouse.overwrite(
        tables.CHUNKS, make_df(spark, "published_chunks", rows)
    )
    bucket_counts_df = (
        spark.table(bucketed_warehouse.name(tables.CHUNKS)).groupBy("bucket").count()
    )
    assert max(values(bucket_counts_df, "count")) < 1_600

    files_before = list_data_files(bucketed_warehouse, tables.CHUNKS)
    updates_df = make_df(spark, "published_chunks", rows[:20]).withColumn(
        "chunk_text", lit("new")
    )
    assert (
        bucketed_warehouse.read_partitions(tables.CHUNKS, updates_df.limit(1)).count()
        < 2_000
    )
    bucketed_warehouse.upsert(
        tables.CHUNKS, updates_df, updates_df.select("document_id")
    )
    assert (
        len(
            {
                path.parent
                for path in files_before
                ^ list_data_files(bucketed_warehouse, tables.CHUNKS)
            }
        )
        == 1
    )
    bucketed_warehouse.delete(
        tables.CHUNKS, make_df(spark, "document_id string", rows[-1:])
    )
    assert bucketed_warehouse.read(tables.CHUNKS).count() == 4_000


def test_bucket_count_scales_with_stored_bytes(warehouse, awkward, monkeypatch):
    initial_buckets = warehouse.buckets
    warehouse.overwrite(tables.CHUNKS, awkward.chunks)
    stored_bytes = sum(path.stat().st_size for path in list_data_files(warehouse))
    monkeypatch.setattr(storage, "BYTES_PER_BUCKET", stored_bytes // 100)
    assert initial_buckets < warehouse.buckets == 128


def test_append_new_skips_existing_keys(spark, warehouse):
    assert warehouse.append_new(NOTES_TABLE, make_notes_df(spark, (1, 1, "a"))) == 1
    assert (
        warehouse.append_new(
            NOTES_TABLE, make_notes_df(spark, (1, 1, "again"), (2, 1, "b"))
        )
        == 1
    )
    assert values(warehouse.read(NOTES_TABLE), "note") == ["a", "b"]


def test_upsert_rewrites_only_partitions_with_stale_rows(spark, warehouse):
    warehouse.overwrite(
        NOTES_TABLE, make_notes_df(spark, (1, 1, "a"), (2, 1, "b"), (3, 2, "c"))
    )
    untouched_files = set(
        Path(warehouse.root.removeprefix("file:")).rglob("day=2024-06-02/*.parquet")
    )
    warehouse.upsert(
        NOTES_TABLE, make_notes_df(spark, (1, 1, "A"), (4, 2, "d"), (5, 3, "e"))
    )
    assert values(warehouse.read(NOTES_TABLE), "note") == ["A", "b", "c", "d", "e"]
    assert untouched_files and all(path.exists() for path in untouched_files)


def test_delete_can_empty_partition_and_table(spark, warehouse):
    warehouse.overwrite(
        NOTES_TABLE, make_notes_df(spark, (1, 1, "a"), (2, 2, "b"), (3, 2, "c"))
    )
    warehouse.delete(
        NOTES_TABLE, make_notes_df(spark, (1, 1, ""), (2, 1, "")).select("id")
    )
    assert values(warehouse.read(NOTES_TABLE), "note") == ["c"]
    warehouse.delete(NOTES_TABLE, warehouse.read(NOTES_TABLE).select("id"))
    assert warehouse.read(NOTES_TABLE).count() == 0


def test_upsert_matches_existing_rows_after_bucket_count_changes(
    spark, warehouse, awkward
):
    warehouse.overwrite(tables.CHUNKS, awkward.chunks.distinct())
    resized_warehouse = Warehouse(
        spark, warehouse.root, warehouse.prefix, warehouse.buckets + 5
    )
    updates_df = awkward.chunks.distinct().withColumn("chunk_text", lit("new"))
    resized_warehouse.upsert(
        tables.CHUNKS, updates_df, updates_df.select("document_id", "chunk_id")
    )
    assert collect_sorted_tuples(
        resized_warehouse.read(tables.CHUNKS)
    ) == collect_sorted_tuples(updates_df)


def test_tables_are_recovered_without_metastore(spark, warehouse):
    warehouse.overwrite(NOTES_TABLE, make_notes_df(spark, (1, 1, "a")))
    spark.sql(f"DROP TABLE {warehouse.name(NOTES_TABLE)}")
    assert values(
        Warehouse(spark, warehouse.root, warehouse.prefix).read(NOTES_TABLE), "note"
    ) == ["a"]


def test_relative_root_with_special_characters_resolves_against_cwd(spark, tmp_path):
    root = tmp_path / "Ann's 100% {lake}"
    Warehouse(spark, os.path.relpath(root), "relative_").append(
        NOTES_TABLE, make_notes_df(spark, (1, 1, "a"))
    )
    assert list(root.glob("relative_raw/notes/day=2024-06-01/*.parquet"))


def test_table_supports_catalog_qualified_name_and_orc_format(spark, warehouse):
    orc_warehouse = Warehouse(
        spark, warehouse.root, warehouse.prefix, table_format="orc"
    )
    orc_warehouse.overwrite(
        NOTES_TABLE.named("spark_catalog.raw.notes"), make_notes_df(spark, (1, 1, "a"))
    )
    assert values(orc_warehouse.read(NOTES_TABLE), "note") == ["a"]
    assert list(Path(warehouse.root.removeprefix("file:")).rglob("*.orc"))


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(new_scratch_path(spark, "probe"))
        spark.range(1).write.parquet(str(scoped_path))
        assert (
            scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_path.exists()
        )
        scratch_warehouse = Warehouse.scratch(
            spark, {NOTES_TABLE: make_notes_df(spark, (1, 1, "a"))}
        )
    assert not scoped_path.parent.exists() and not spark.catalog.databaseExists(
        f"{scratch_warehouse.prefix}raw"
    )
    assert outer_df.count() == 3


def test_write_files_limits_arrow_batch_size_for_session(spark, tmp_path):
    session = spark.newSession()
    megabyte = 1024 * 1024
    files_df = session.range(24, numPartitions=1).select(
        col("id").cast("string").alias("file_name"),
        rpad(col("id").cast("string"), megabyte, "x").alias("content"),
    )
    assert folders.write_files(files_df, str(tmp_path)) == 24

    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    assert (
        max(values(files_df.mapInArrow(get_batch_sizes, "bytes long"), "bytes"))
        < 5 * megabyte
    )
    stored_df = folders.read_files(session, str(tmp_path))
    assert collect_sorted_tuples(
        stored_df.select("file_name", md5("content"))
    ) == collect_sorted_tuples(files_df.select("file_name", md5("content")))
