"""Tests that the nightly update matches the reference SQL, survives a crash and is idempotent."""

import csv
import re

import pyarrow.parquet as pq

from doclake.operators import vector_index, vector_status
from doclake.operators.embedding import PythonModel
from doclake.plans import indexing, nightly
from doclake.queries.restated import build_sql
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.manifest_csv import parse_delivery_lines
from doclake.sources.snapshot import INPUT_SCHEMAS
from doclake.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    crashing,
    list_data_files,
    run_duckdb_sql,
    collect_sorted_tuples,
    values,
    write_snapshot,
)


def build_expected_index(snapshot_dir, updated_snapshot_dir):
    rows_by_table = {
        name: pq.read_table(snapshot_dir / f"{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }
    deliveries = sorted(
        (row["delivered_ts"], row["delivery_name"], row["csv_text"])
        for row in rows_by_table["manifest_deliveries"]
    )
    lines = [
        line for *_, text in deliveries for line in re.findall(r"[^\r\n]+", text)[1:]
    ]
    for line_no, fields in enumerate(csv.reader(lines), start=10**9):
        row = {
            name: value for name, value in zip(tables.MANIFEST_COLUMNS, fields) if value
        }
        if {"document_id", "file_name"} <= row.keys():
            rows_by_table["manifest_rows"].append(row | {"line_no": line_no})
    return run_duckdb_sql(
        write_snapshot(updated_snapshot_dir, rows_by_table), build_sql("updated_index")
    )


def test_updated_index_matches_reference_sql(result, snapshot, tmp_path):
    expected = build_expected_index(snapshot("sf0.01"), tmp_path)
    assert_same_rows(result("nightly_update", "sf0.01"), expected)
    assert set(expected["is_new"].to_pylist()) == {True, False}


def test_new_embedding_space_is_partitioned_into_regions_once(
    warehouse, awkward, stored_plans
):
    entries_df = materialize(indexing.get_indexable_entries(awkward.corpus))
    indexing.publish_index(warehouse, entries_df)
    assert sum("FlatMapCoGroupsInArrow" in plan for plan in stored_plans) == 1
    expected_df = vector_index.assign_cells(
        entries_df, vector_index.train_cells(entries_df)
    )
    index_df = warehouse.read(tables.INDEX_ENTRIES)
    assert (
        collect_sorted_tuples(index_df, "chunk_id", "cell")
        == collect_sorted_tuples(expected_df, "chunk_id", "cell")
        != []
    )


def test_update_resumes_after_crash_and_rerun_writes_nothing(
    spark, awkward, snapshot, tmp_path
):
    initial_tables = {
        tables.CHUNKS: awkward.chunks,
        tables.EMBEDDINGS: vector_status.with_norm(awkward.vectors),
    }
    warehouse = Warehouse.scratch(
        spark, initial_tables | {tables.BRONZE: awkward.bronze}
    )
    indexing.publish_index(
        warehouse, materialize(indexing.get_indexable_entries(awkward.corpus))
    )
    deliveries_df = parse_delivery_lines(awkward.table("manifest_deliveries"))

    with crashing(warehouse, "upsert", tables.CHUNKS):
        nightly.update(warehouse, awkward.landing, deliveries_df)
    report_df = nightly.update(warehouse, awkward.landing, deliveries_df)
    expected = build_expected_index(snapshot("awkward"), tmp_path).drop_columns(
        "is_new"
    )
    assert_same_rows(warehouse.read(tables.INDEX_ENTRIES).toArrow(), expected)
    changed_ids = values(
        report_df.filter("outcome IN ('added', 'replaced')"), "document_id"
    )
    assert (
        values(warehouse.read(tables.CURRENT_DOCUMENTS), "document_id")
        == changed_ids
        != []
    )

    def fail_if_called(texts):
        raise AssertionError("nothing has changed")

    files_before = list_data_files(warehouse)
    nightly.update(
        warehouse,
        awkward.landing,
        deliveries_df,
        PythonModel("idle", 1, lambda: fail_if_called),
    )
    assert list_data_files(warehouse) == files_before
