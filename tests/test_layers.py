"""Tests for the jobs from the landing folder to Gold, including idempotency and crash recovery.

All documents and people in these tests are fictional.
"""

import hashlib
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from doclake.functions import labels
from doclake.operators import history, synthetic, vector_status
from doclake.plans import bronze, curation, gold, manifest, rebuild, silver
from doclake.plans.corpus import generate_corpus
from doclake.sources import tables
from doclake.sources.archive import Archive
from doclake.sources.folders import write_files
from doclake.sources.manifest_csv import scan_manifest, write_manifest
from tests.support import (
    utc_timestamp,
    crashing,
    make_df,
    write_landing_folder,
    collect_dicts,
    collect_sorted_tuples,
    values,
)

FILES = {
    "one.txt": b"TITLE\nhello world",
    "two.txt": b"NORMA\fALCANCE\nTexto para uso",
    "broken.txt": b"\xff\xfe",
    "unlisted.txt": b"nobody names this",
}
MANIFEST_LINES = [
    "D1,one.txt,wiki,Risk,SOX,policy,public",
    "D2,two.txt,mail,Legal,GDPR,procedure,confidential,2024-02-02,2025-02-02",
    "D3,broken.txt",
    "D4,absent.txt",
    ",one.txt",
    "D1,one.txt,wiki,Compliance,SOX,policy,internal",
]
TODAY = date(2024, 6, 30)


@pytest.fixture
def folder(tmp_path):
    return write_landing_folder(tmp_path / "landing", FILES, MANIFEST_LINES)


def test_ingestion_records_checksum_for_each_manifest_file(warehouse, folder):
    report = bronze.ingest_bronze(warehouse, folder, run_ts=utc_timestamp(1))
    assert report == (3, 1)
    path = f"{folder}/documents/one.txt"
    checksum = hashlib.sha256(FILES["one.txt"]).hexdigest()
    first_row = collect_sorted_tuples(warehouse.read(tables.BRONZE))[0]
    assert first_row == (
        "D1",
        path,
        "one.txt",
        "txt",
        utc_timestamp(1),
        17,
        "wiki",
        checksum,
        path,
    )
    assert values(warehouse.read(tables.INCOMPLETE_MANIFEST), "line_no") == [5]


@pytest.mark.parametrize("to_path", [False, True])
def test_ingestion_is_idempotent_and_versions_changed_files(
    spark, warehouse, tmp_path, to_path
):
    path = str(tmp_path / "bronze") if to_path else None

    def ingest(files):
        landing_dir = write_landing_folder(tmp_path / "landing", files, MANIFEST_LINES)
        return bronze.ingest_bronze(
            warehouse, landing_dir, table_name="own.docs", path=path
        ).rows_written

    assert [ingest(FILES), ingest(FILES), ingest({"one.txt": b"new"})] == [3, 0, 1]
    table_df = warehouse.read(tables.BRONZE.named("own.docs"))
    stored_df = spark.read.parquet(path) if to_path else table_df
    assert stored_df.columns == tables.BRONZE.columns
    assert values(stored_df, "document_id") == ["D1", "D1", "D2", "D3"]
    assert table_df.isEmpty() == to_path


def test_bronze_from_folder_merges_with_existing_rows_without_writing(spark, folder):
    existing_df = bronze.bronze_from_folder(spark, folder, run_ts=utc_timestamp(1))
    assert collect_sorted_tuples(
        bronze.bronze_from_folder(spark, folder, existing=existing_df)
    ) == collect_sorted_tuples(existing_df)


def test_bronze_merge_quarantines_null_ids_and_recovers_from_failed_overwrite(
    warehouse, awkward
):
    warehouse.append(tables.BRONZE, awkward.bronze)
    with crashing(warehouse, "overwrite", tables.BRONZE):
        bronze.merge_bronze(warehouse, awkward.landing, utc_timestamp(29))
    warehouse.overwrite(tables.BRONZE, awkward.bronze.limit(0))

    inserted_df = bronze.merge_bronze(warehouse, awkward.landing, utc_timestamp(29))
    expected_rows = collect_sorted_tuples(
        history.get_earliest_records(awkward.bronze).unionByName(inserted_df)
    )
    assert collect_sorted_tuples(warehouse.read(tables.BRONZE)) == expected_rows
    null_id_df = awkward.bronze.filter("document_id IS NULL").distinct()
    assert (
        collect_sorted_tuples(warehouse.read(tables.UNIDENTIFIED_BRONZE))
        == collect_sorted_tuples(null_id_df)
        != []
    )

    assert bronze.merge_bronze(warehouse, awkward.landing, utc_timestamp(30)).isEmpty()
    assert collect_sorted_tuples(warehouse.read(tables.BRONZE)) == expected_rows


def test_silver_is_rebuilt_from_bronze_with_single_run_timestamp(warehouse, folder):
    bronze.ingest_bronze(warehouse, folder)
    for day in (1, 2):
        counts = silver.build_silver(
            warehouse, f"{folder}/metadata.csv", database="s", run_ts=utc_timestamp(day)
        )
    assert list(counts.values()) == [3, 3, 2]
    documents_df, pages_df, sections_df = (
        warehouse.read(t.in_database("s")) for t in silver.SILVER_TABLES
    )
    assert collect_sorted_tuples(
        documents_df, "doc_title", "doc_language", "business_unit", "extraction_status"
    ) == [
        ("NORMA", "es", "Legal", "success"),
        ("TITLE", "en", "Compliance", "success"),
        ("broken.txt", None, None, "failure"),
    ]
    assert values(pages_df, "page_text") == [
        "ALCANCE\nTexto para uso",
        "NORMA",
        "TITLE\nhello world",
    ]
    assert values(sections_df, "section_title") == ["ALCANCE", "TITLE"]
    assert {
        row[-1]
        for df in (documents_df, pages_df, sections_df)
        for row in collect_sorted_tuples(df)
    } == {utc_timestamp(2)}


def test_archive_preserves_pages_of_all_versions_after_source_file_changes(
    warehouse, tmp_path
):
    archive = Archive(warehouse)

    def ingest_and_get_inodes(content):
        bronze.ingest_bronze(
            warehouse,
            write_landing_folder(tmp_path, {"one.txt": content}, MANIFEST_LINES[:1]),
        )
        return {path: path.stat().st_ino for path in Path(archive.folder).glob("*/*")}

    first_inodes, second_inodes, third_inodes = map(
        ingest_and_get_inodes, (b"old\fwords", b"new", b"old\fwords")
    )
    assert (
        len(first_inodes) == 1
        and first_inodes.items() < second_inodes.items()
        and third_inodes == second_inodes
    )
    (tmp_path / "documents" / "one.txt").write_bytes(b"never ingested")
    for archive_only in (False, True):
        silver.build_silver(
            warehouse, f"{tmp_path}/metadata.csv", archive_only=archive_only
        )
        assert values(warehouse.read(tables.SILVER_PAGES), "page_text") == [
            "new",
            "old",
            "words",
        ]
    verified_df = archive.verify(warehouse.read(tables.BRONZE)).filter(
        "stored_checksum = checksum"
    )
    assert values(verified_df, "stored_size_bytes") == [3, 9]


def test_strict_silver_build_raises_on_unreadable_file(warehouse, folder):
    bronze.ingest_bronze(warehouse, folder)
    with pytest.raises(ValueError, match="broken.txt"):
        silver.build_silver(warehouse, f"{folder}/metadata.csv", strict=True)
    assert warehouse.read(tables.SILVER_DOCUMENTS).isEmpty()


def test_silver_accepts_minimal_schema_and_flags_missing_or_changed_files(
    spark, folder
):
    bronze_df = spark.createDataFrame(
        [
            (name, name, f"{folder}/documents/{name}")
            for name in ("one.txt", "gone.txt")
        ],
        "document_id string, file_name string, content_path string",
    )
    manifest_path = f"{folder}/metadata.csv"
    documents_df = silver.silver_from_bronze(bronze_df, manifest_path).documents
    assert collect_sorted_tuples(
        documents_df, "document_id", "extraction_status", "business_unit"
    ) == [
        ("gone.txt", "failure", None),
        ("one.txt", "success", None),
    ]
    stale_silver = silver.silver_from_bronze(
        bronze_df.withColumn("checksum", lit("older")), manifest_path
    )
    assert values(stale_silver.documents, "extraction_status") == ["failure", "failure"]


def test_out_of_order_and_retried_silver_upserts_match_full_load(warehouse, awkward):
    current_tables = (
        tables.CURRENT_DOCUMENTS,
        tables.CURRENT_PAGES,
        tables.CURRENT_SECTIONS,
    )
    full_load_warehouse = warehouse.scratch(warehouse.spark)
    silver.upsert_silver(
        full_load_warehouse, awkward.files, awkward.manifest, utc_timestamp(1)
    )

    is_newer = col("modified_ts") >= lit(utc_timestamp(1))
    older_df = awkward.files.filter(~is_newer)
    newer_df = awkward.files.filter(is_newer)
    silver.upsert_silver(warehouse, newer_df, awkward.manifest, utc_timestamp(1))
    with crashing(warehouse, "upsert", tables.CURRENT_SECTIONS):
        silver.upsert_silver(warehouse, older_df, awkward.manifest, utc_timestamp(1))
    silver.upsert_silver(warehouse, older_df, awkward.manifest, utc_timestamp(1))
    assert silver.upsert_silver(
        warehouse, newer_df, awkward.manifest, utc_timestamp(2)
    ).isEmpty()
    for table in current_tables:
        assert collect_sorted_tuples(warehouse.read(table)) == collect_sorted_tuples(
            full_load_warehouse.read(table)
        )


def test_rebuild_resumes_from_interrupted_layer(spark, warehouse, folder):
    reviews_df = make_df(spark, "document_reviews", [])
    with crashing(warehouse, "overwrite", tables.SILVER_SECTIONS):
        rebuild.rebuild(warehouse, folder, reviews_df, "nightly")
    assert rebuild.rebuild(warehouse, folder, reviews_df, "nightly") == [
        "silver",
        "gold",
    ]
    assert rebuild.rebuild(warehouse, folder, reviews_df, "nightly") == []
    resumed_counts = collect_sorted_tuples(rebuild.count_table_rows(warehouse))
    assert resumed_counts == [
        ("bronze_documents", 3, 3),
        ("gold_chunk_embeddings", 2, 2),
        ("gold_chunks", 2, 2),
        ("gold_doc_analytics", 2, 2),
        ("silver_document_pages", 3, 2),
        ("silver_document_sections", 2, 2),
        ("silver_documents", 3, 3),
    ]
    assert rebuild.rebuild(warehouse, folder, reviews_df, "next") == list(
        rebuild.LAYERS
    )
    assert collect_sorted_tuples(rebuild.count_table_rows(warehouse)) == resumed_counts


def test_analytics_from_silver_match_analytics_from_source_files(
    warehouse, awkward, tmp_path
):
    write_files(awkward.files, f"{tmp_path}/documents")
    write_manifest(awkward.manifest.orderBy("line_no"), f"{tmp_path}/metadata.csv")
    rebuild.rebuild(warehouse, str(tmp_path), awkward.reviews, "run", as_of=TODAY)
    rows_from_silver = collect_sorted_tuples(
        warehouse.read(tables.DOC_ANALYTICS).drop("analytics_ts")
    )
    rebuilt_corpus = awkward.corpus._replace(
        chunks=warehouse.read(tables.CHUNKS),
        embeddings=warehouse.read(tables.EMBEDDINGS),
    )
    gold.publish_analytics(
        warehouse, awkward.files, rebuilt_corpus, awkward.reviews, TODAY
    )
    assert (
        collect_sorted_tuples(warehouse.read(tables.DOC_ANALYTICS).drop("analytics_ts"))
        == rows_from_silver
    )


def test_gold_refresh_modifies_only_changed_and_removed_documents(warehouse, awkward):
    warehouse.append(tables.CHUNKS, awkward.chunks)
    warehouse.append(tables.EMBEDDINGS, vector_status.with_norm(awkward.vectors))
    report_df = gold.refresh_gold(
        warehouse, awkward.landing, awkward.bronze, run_ts=utc_timestamp(9)
    )
    is_unchanged = col("document_id").isin(
        values(report_df.filter("outcome = 'kept'"), "document_id")
    )
    refreshed_rows = collect_sorted_tuples(warehouse.read(tables.CHUNKS))
    assert collect_sorted_tuples(
        warehouse.read(tables.CHUNKS).filter(is_unchanged)
    ) == collect_sorted_tuples(awkward.chunks.filter(is_unchanged))
    retained_vectors_df = awkward.vectors.join(
        awkward.chunks.filter(~is_unchanged), "chunk_id", "left_anti"
    )
    assert values(warehouse.read(tables.EMBEDDINGS), "chunk_id") == values(
        retained_vectors_df, "chunk_id"
    )

    gold.refresh_gold(
        warehouse, awkward.landing, awkward.bronze, run_ts=utc_timestamp(9)
    )
    assert collect_sorted_tuples(warehouse.read(tables.CHUNKS)) == refreshed_rows


def test_synchronize_handles_document_reverted_to_earlier_version(
    spark, warehouse, tmp_path
):
    def sync_and_verify(content, lines=MANIFEST_LINES[:1]):
        landing = bronze.read_landing(
            spark, write_landing_folder(tmp_path, {"one.txt": content}, lines)
        )
        report_df = gold.synchronize(warehouse, landing)
        assert values(warehouse.read(tables.CHUNKS), "chunk_text") == [
            content.decode()
        ] * len(lines)
        assert warehouse.read(tables.EMBEDDINGS).count() == len(lines)
        return values(report_df, "outcome")

    outcomes = [
        sync_and_verify(content) for content in (b"old", b"new", b"old", b"old")
    ]
    assert outcomes == [["added"], ["replaced"], ["replaced"], ["kept"]]
    assert sync_and_verify(b"old", lines=[]) == ["removed"]


def test_relabel_updates_only_label_columns_and_is_idempotent(warehouse, awkward):
    label_columns = ("business_unit", "sensitivity_level")
    warehouse.append(tables.CHUNKS, awkward.chunks)
    changes_df = gold.relabel_chunks(warehouse, awkward.manifest)
    relabelled_df = warehouse.read(tables.CHUNKS).distinct()
    original_df = awkward.chunks.distinct()
    assert collect_sorted_tuples(
        relabelled_df.drop(*label_columns)
    ) == collect_sorted_tuples(original_df.drop(*label_columns))
    assert collect_sorted_tuples(
        relabelled_df.subtract(original_df), "chunk_id", *label_columns
    ) == collect_sorted_tuples(changes_df, "chunk_id", "new_unit", "new_level")
    assert gold.relabel_chunks(warehouse, awkward.manifest).isEmpty()


def test_every_document_is_either_curated_or_quarantined(warehouse, awkward):
    first_counts = curation.curate_documents(
        warehouse, awkward.landing, awkward.reviews
    )
    rerun_counts = curation.curate_documents(
        warehouse, awkward.landing, awkward.reviews
    )
    assert first_counts[tables.BRONZE_PROVENANCE.name] > 0
    assert rerun_counts == first_counts | {tables.BRONZE_PROVENANCE.name: 0}

    def read_document_ids(table):
        return values(warehouse.read(table), "document_id")

    curated_ids = read_document_ids(tables.CURATED_DOCUMENTS)
    manifest_ids = set(values(awkward.manifest, "document_id")) - {None}
    assert sorted(
        curated_ids + read_document_ids(tables.QUARANTINED_DOCUMENTS)
    ) == sorted(manifest_ids)
    assert (
        set(read_document_ids(tables.CURATED_PAGES))
        == set(read_document_ids(tables.CURATED_SECTIONS))
        == set(curated_ids)
    )


def test_quality_checks_count_failures_per_rule_and_quarantine_undecodable_files(
    spark, warehouse, folder
):
    landing = bronze.read_landing(spark, folder)
    expected_failures = dict(
        id_present=1, file_readable=2, text_present=2, level_known=3, dates_ordered=5
    )
    assert curation.enforce_expectations(warehouse, landing) == (
        1,
        5,
        expected_failures,
    )
    curation.assess_extraction_quality(warehouse, landing.files)
    assert values(warehouse.read(tables.UNDECODABLE_FILES), "file_name") == [
        "broken.txt"
    ]


def test_manifest_update_upserts_deliveries_and_quarantines_invalid_lines(
    spark, warehouse, folder, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'h\nD1,one.txt\n\n,lost.txt\nD3,broken.txt\nD9," a, b"\n'
    )
    manifest_df = bronze.read_landing(spark, folder).manifest
    for output_name in ("first", "second"):
        updated_df = manifest.update_manifest(
            warehouse, manifest_df, f"{tmp_path}/in", f"{tmp_path}/{output_name}"
        )
    assert collect_sorted_tuples(
        updated_df, "document_id", "file_name", "business_unit", "outcome"
    ) == [
        ("D1", "one.txt", None, "updated"),
        ("D2", "two.txt", "Legal", "unchanged"),
        ("D3", "broken.txt", None, "unchanged"),
        ("D4", "absent.txt", None, "unchanged"),
        ("D9", " a, b", None, "inserted"),
    ]
    assert collect_sorted_tuples(
        scan_manifest(spark, f"{tmp_path}/second")
    ) == collect_sorted_tuples(updated_df.drop("outcome"))
    rejected_df = warehouse.read(tables.REJECTED_DELIVERIES)
    assert collect_sorted_tuples(
        rejected_df, "delivery_name", "row_no", "file_name"
    ) == [("a.csv", 2, "lost.txt")]


def test_generated_corpus_can_be_ingested(spark, warehouse, tmp_path):
    generate_corpus(spark, str(tmp_path), 4, seed=1)
    generated_df = generate_corpus(spark, str(tmp_path), 4, seed=11)
    assert values(generated_df, "document_id") == [
        f"DOC-0000{number}" for number in range(1, 5)
    ]
    expected_contents = dict(
        collect_sorted_tuples(synthetic.render(generated_df), "file_name", "body")
    )
    assert {
        path.name: path.read_text() for path in (tmp_path / "documents").iterdir()
    } == expected_contents
    assert bronze.ingest_bronze(warehouse, str(tmp_path)) == (4, 0)


def test_generated_attributes_are_uniform_and_independent(spark):
    rows = collect_dicts(synthetic.generate_manifest(spark, 20_000, 7, TODAY))
    pair_counts = Counter(
        (row["business_unit"], row["sensitivity_level"]) for row in rows
    )
    assert set(pair_counts) == {
        (unit, level)
        for unit in labels.BUSINESS_UNITS
        for level in labels.SENSITIVITY_LEVELS
    }
    assert all(1_100 < count < 1_400 for count in pair_counts.values())
    date_ranges = [
        [
            date.fromisoformat(row[f"{prefix}_date"])
            for prefix in ("effective", "expiration")
        ]
        for row in rows
    ]
    assert {(TODAY - start).days for start, _ in date_ranges} == set(range(366))
    assert {(end - start).days for start, end in date_ranges} == {365, 730, 1095}
    assert len({(row["owner_name"], row["owner_email"]) for row in rows}) == 4


def test_run_ids_map_one_to_one_to_ingestion_timestamps(result):
    rows = result("bronze_provenance", "sf0.01").to_pylist()
    pairs = {(row["ingestion_ts"], row["ingestion_run_id"]) for row in rows}
    assert (
        len(pairs)
        == len({run_id for _, run_id in pairs})
        == len({ingestion_ts for ingestion_ts, _ in pairs})
    )
