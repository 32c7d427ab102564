"""Streaming results match batch results regardless of arrival order, crashes and restarts."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from doclake.operators import audit, extraction, monitoring, retrieval
from doclake.plans.desk import Desk
from doclake.plans.indexing import search_index
from doclake.sources import tables
from doclake.sources.inputs import Corpus
from doclake.streaming import drop_folder, indexing, ingestion, serving
from doclake.streaming.feeds import Progress, read_feed
from tests.support import (
    utc_timestamp,
    crashing,
    make_df,
    collect_sorted_tuples,
    values,
)


class FeedHarness:
    """File-based streaming sources for tests, plus the checkpoint of the query that reads them."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.progress = Progress(f"{root}/checkpoint")

    def send(self, feed_name, rows):
        rows = make_df(self.spark, feed_name, rows) if isinstance(rows, list) else rows
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{feed_name}")

    def read(self, feed_name):
        return read_feed(
            self.spark, feed_name, f"{self.root}/{feed_name}", files_per_batch=1
        )


@pytest.fixture
def feeds(spark, tmp_path):
    return FeedHarness(spark, tmp_path)


def test_bronze_stream_joins_files_and_manifest_rows_in_any_arrival_order(
    warehouse, feeds
):
    def send_batch(file_names, manifest_entries):
        feeds.send(
            "landing_files",
            [{"file_name": n, "content": n[0].encode()} for n in file_names],
        )
        feeds.send(
            "manifest_rows",
            [{"document_id": d, "file_name": n} for d, n in manifest_entries],
        )

    def run_stream():
        streams = feeds.read("landing_files"), feeds.read("manifest_rows")
        ingestion.stream_bronze(
            warehouse, *streams, "/in", feeds.progress
        ).awaitTermination()
        return collect_sorted_tuples(
            warehouse.read(tables.BRONZE), "document_id", "content_path"
        )

    send_batch(["a", "lonely"], [("D2", "b"), (None, "lonely")])
    assert run_stream() == []
    send_batch(["b", "a again"], [("D1", "a"), ("D1", "a again")])
    with crashing(warehouse, "append", tables.BRONZE):
        run_stream()
    send_batch([], [("D1", "a"), ("D3", "a")])
    assert run_stream() == [("D1", "/in/a"), ("D2", "/in/b"), ("D3", "/in/a")]
    assert ingestion.write_unmatched_files(warehouse) == 1
    assert values(warehouse.read(tables.UNMATCHED_FILES), "file_name") == ["lonely"]


def test_crash_between_silver_table_writes_creates_no_duplicates(
    spark, warehouse, feeds, awkward
):
    def run_stream():
        files_stream = feeds.read("landing_files")
        ingestion.stream_silver(
            warehouse, files_stream, feeds.progress
        ).awaitTermination()

    feeds.send("landing_files", awkward.files.filter("file_name < 'm'"))
    with crashing(warehouse, "overwrite_partitions", tables.EXTRACTED_SECTIONS):
        run_stream()
    assert not warehouse.read(tables.EXTRACTED_PAGES).isEmpty()
    feeds.send("landing_files", awkward.files.filter("file_name >= 'm'"))
    run_stream()

    texts_df = extraction.decode_texts(awkward.files)
    for table, expected_df in (
        (tables.EXTRACTED_PAGES, extraction.pages(texts_df)),
        (tables.EXTRACTED_SECTIONS, extraction.sections(texts_df)),
        (tables.EXTRACTED_FILES, awkward.files.select("file_name")),
    ):
        assert collect_sorted_tuples(
            warehouse.read(table), *expected_df.columns
        ) == collect_sorted_tuples(expected_df)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/scope-*"))


def test_independent_streams_share_silver_tables(spark, warehouse, tmp_path):
    for name in ("first", "second"):
        harness = FeedHarness(spark, tmp_path / name)
        harness.send("landing_files", [{"file_name": name, "content": b"page"}])
        ingestion.stream_silver(
            warehouse, harness.read("landing_files"), harness.progress
        ).awaitTermination()
    assert values(warehouse.read(tables.EXTRACTED_PAGES), "file_name") == [
        "first",
        "second",
    ]


def test_drop_folder_stream_handles_out_of_order_arrivals_without_data_loss(
    warehouse, tmp_path
):
    def write_input_file(path, content, day=1):
        (file := tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (utc_timestamp(day).timestamp(),) * 2)

    def run_stream():
        stream_config = Progress(f"{tmp_path}/checkpoint")
        drop_folder.stream_drop_folder(
            warehouse, f"{tmp_path}/in", stream_config
        ).awaitTermination()

    write_input_file("documents/.hidden", b"one page")
    write_input_file("documents/_empty", b"")
    write_input_file(
        "deliveries/_new.csv", b"h\nD1,.hidden,,Risk\nD2,bad\n,nameless", day=9
    )
    with crashing(warehouse, "upsert", tables.CURRENT_SECTIONS):
        run_stream()
    run_stream()
    write_input_file("documents/.hidden", b"TWO\fPAGES\nnow", day=2)
    write_input_file("documents/bad", b"\xff")
    write_input_file(
        "deliveries/metadata.csv", b"h\nD1,_empty,,Legal\nD3,_empty,,Legal", day=5
    )
    write_input_file("metadata.csv", b"h\nD1,gone\nD3,gone\nD4,gone", day=20)
    run_stream()
    assert collect_sorted_tuples(
        drop_folder.get_document_status(warehouse).drop("checksum", "sensitivity_level")
    ) == [
        ("D1", ".hidden", "Risk", "success", 2, 1, 3),
        ("D2", "bad", None, "failure", 0, 0, 1),
        ("D3", "_empty", "Legal", "success", 1, 1, 1),
        ("D4", "gone", None, "missing_file", 0, 0, 0),
    ]
    assert values(warehouse.read(tables.REJECTED_DELIVERIES), "file_name") == [
        "nameless"
    ]


def test_replies_are_flagged_and_logged_exactly_once_with_latency(
    spark, warehouse, feeds
):
    # The passages, users and questions are synthetic test data.
    passages = {
        "old": ("Keys rotate yearly.", [1.0, 0.0]),
        "new": ("Doors stay shut.", [0.0, 1.0]),
    }
    common_fields = {
        "sensitivity_level": "public",
        "embedding_model": "m",
        "index_status": "ready",
    }
    rows = [
        {
            "chunk_id": name,
            "document_id": name,
            "chunk_text": text,
            "embedding_vector": vector,
        }
        | {
            "line_no": 1,
            "indexed_ts": utc_timestamp(1),
            "expiration_date": f"2024-06-0{day}",
            **common_fields,
        }
        for day, (name, (text, vector)) in enumerate(passages.items(), start=4)
    ]
    table_names = ("published_chunks", "chunk_vectors", "manifest_rows")
    entitlements_df = make_df(
        spark, "user_entitlements", [{"principal": "me", "member_of": "admin"}]
    )
    service = Desk(
        warehouse,
        entitlements_df,
        Corpus(*(make_df(spark, table_name, rows) for table_name in table_names)),
    )

    def make_question(text, nearest_chunk_id, principal="me"):
        requester_fields = {
            "requester_principal": principal,
            "requester_role": "admin",
            "query_ts": utc_timestamp(5),
        }
        search_fields = {
            "question_text": text,
            "question_vector": passages[nearest_chunk_id][1],
            "top_k": 1,
        }
        return {"query_id": text} | requester_fields | search_fields | common_fields

    def run_stream(*questions):
        feeds.send("pending_questions", list(questions))
        serving.stream_replies(
            service, feeds.read("pending_questions"), feeds.progress
        ).awaitTermination()

    with crashing(warehouse, "append", tables.QUERY_LOG):
        run_stream(make_question("keys expire", "old"), make_question("lunch", "old"))
    run_stream(
        make_question("doors", "new"),
        make_question("secrets", "new", "stranger"),
        make_question("lunch", "old"),
    )
    replies_df = warehouse.read(tables.REPLIES)
    log_df = warehouse.read(tables.QUERY_LOG)
    assert collect_sorted_tuples(
        replies_df, "query_id", "retrieved_chunk_ids", "confidence", "flags"
    ) == [
        ("doors", ["new"], 1.0, []),
        ("keys expire", ["old"], 0.5, ["expired_source"]),
        ("lunch", ["old"], 0.0, ["weak_evidence", "expired_source"]),
        ("secrets", [], None, ["refused"]),
    ]
    assert collect_sorted_tuples(
        log_df, "query_id", "latency_ms"
    ) == collect_sorted_tuples(replies_df, "query_id", "latency_ms")
    assert min(values(log_df, "latency_ms")) > 0


def test_late_duplicate_chunk_is_not_reembedded(warehouse, feeds, awkward):
    def run_stream(chunks_df):
        feeds.send("published_chunks", chunks_df)
        stream = feeds.read("published_chunks")
        indexing.stream_embeddings(warehouse, stream, feeds.progress).awaitTermination()
        return collect_sorted_tuples(
            warehouse.read(tables.EMBEDDINGS), "chunk_id", "indexed_ts"
        )

    after_first_run = run_stream(awkward.chunks.filter("chunk_index = 0"))
    after_second_run = run_stream(awkward.chunks)
    assert set(after_first_run) < set(after_second_run)
    assert [chunk_id for chunk_id, _ in after_second_run] == values(
        awkward.chunks.distinct(), "chunk_id"
    )
    assert len({indexed_ts for _, indexed_ts in after_second_run}) == 2


def test_stale_vector_does_not_overwrite_entry_or_undo_delete(spark, warehouse, feeds):
    chunks_df = make_df(
        spark, "published_chunks", [{"chunk_id": c, "document_id": "D"} for c in "abc"]
    )
    common_fields = {"embedding_model": "m", "index_status": "ready"}

    def send_vectors(*updates):
        rows = [
            {"chunk_id": c, "indexed_ts": utc_timestamp(day), "embedding_vector": v}
            for c, day, v in updates
        ]
        feeds.send("chunk_vectors", [row | common_fields for row in rows])

    def run_stream():
        stream = feeds.read("chunk_vectors")
        static_dfs = chunks_df, make_df(spark, "manifest_rows", [])
        indexing.stream_index(
            warehouse, stream, *static_dfs, "m", 1, feeds.progress
        ).awaitTermination()
        return collect_sorted_tuples(
            warehouse.read(tables.INDEX_ENTRIES), "chunk_id", "embedding_vector"
        )

    send_vectors(
        ("a", 5, [5.0]), ("b", 5, [5.0]), ("c", 5, [5.0]), ("unpublished", 5, [5.0])
    )
    assert run_stream() == [("a", [5.0]), ("b", [5.0]), ("c", [5.0])]
    send_vectors(("a", 3, [3.0]), ("b", 7, [0.0]), ("c", 7, [7.0]))
    with crashing(warehouse, "upsert", tables.INDEX_ENTRIES):
        run_stream()
    send_vectors(("b", 6, [6.0]))
    assert run_stream() == [("a", [5.0]), ("c", [7.0])]


def test_streamed_index_adds_cells_and_filters_by_type_and_date(
    spark, warehouse, feeds
):
    rows = [
        {
            "chunk_id": f"c{n}",
            "document_id": f"D{n % 3}",
            "embedding_vector": [n - 150.0, 50.0],
        }
        | {
            "sensitivity_level": "public",
            "embedding_model": "m",
            "index_status": "ready",
        }
        | {"indexed_ts": utc_timestamp(1)}
        for n in range(300)
    ]
    document_metadata = [
        ("policy", "2020-01-01"),
        ("contract", "2024-01-01"),
        (" Policy", "2024-01-01"),
    ]
    manifest_rows = [
        {
            "line_no": n,
            "document_id": f"D{n}",
            "document_type": doc_type,
            "effective_date": effective_date,
        }
        for n, (doc_type, effective_date) in enumerate(document_metadata)
    ]
    static_dfs = make_df(spark, "published_chunks", rows), make_df(
        spark, "manifest_rows", manifest_rows
    )
    feeds.send("chunk_vectors", rows[:1])
    feeds.send("chunk_vectors", rows[1:])
    stream = feeds.read("chunk_vectors")
    indexing.stream_index(
        warehouse, stream, *static_dfs, "m", 2, feeds.progress
    ).awaitTermination()
    assert len(set(values(warehouse.read(tables.INDEX_ENTRIES), "cell"))) > 8

    filters = {"doc_type": "policy", "effective_from": date(2023, 1, 1), "top_k": 2}
    question = rows[0] | filters | {"query_id": "q", "question_vector": [0.0, 1.0]}
    hits_df = search_index(
        warehouse,
        retrieval.prepare_searches(make_df(spark, "pending_questions", [question])),
    )
    assert collect_sorted_tuples(hits_df, "hit_rank", "chunk_id") == [
        (1, "c149"),
        (2, "c152"),
    ]


def test_late_and_duplicate_requests_are_counted_once_by_event_hour(
    warehouse, feeds, awkward
):
    def run_stream():
        requests_stream = feeds.read("query_log")
        serving.stream_query_log(
            warehouse, requests_stream, feeds.progress
        ).awaitTermination()

    feeds.send("query_log", awkward.log.filter("query_id < 'Q2'"))
    with crashing(warehouse, "upsert", tables.HOURLY_METRICS):
        run_stream()
    feeds.send("query_log", awkward.log.filter("query_id >= 'Q15'"))
    run_stream()
    assert collect_sorted_tuples(
        warehouse.read(tables.QUERY_LOG)
    ) == collect_sorted_tuples(awkward.log.distinct())
    assert collect_sorted_tuples(
        warehouse.read(tables.HOURLY_METRICS)
    ) == collect_sorted_tuples(monitoring.compute_hourly_metrics(awkward.log))


def test_alert_is_emitted_exactly_once_on_first_arrival(warehouse, feeds, awkward):
    for batch_df in (
        awkward.log.filter(col("query_ts") > utc_timestamp(5)),
        awkward.log,
    ):
        feeds.send("query_log", batch_df)
        requests_stream = feeds.read("query_log")
        serving.stream_alerts(
            warehouse, requests_stream, awkward.chunks, feeds.progress
        ).awaitTermination()
        expected = collect_sorted_tuples(
            audit.build_policy_alerts(batch_df, awkward.chunks)
        )
        assert (
            collect_sorted_tuples(warehouse.read(tables.POLICY_ALERTS))
            == expected
            != []
        )


def test_stream_with_processing_time_trigger_keeps_running(warehouse, feeds):
    feeds.send("query_log", [{"query_id": "first", "query_ts": utc_timestamp(2)}])
    stream_config = Progress(feeds.progress.checkpoint, "1 second")
    query = serving.stream_query_log(warehouse, feeds.read("query_log"), stream_config)
    try:
        query.processAllAvailable()
        feeds.send("query_log", [{"query_id": "late", "query_ts": utc_timestamp(1)}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(tables.HOURLY_METRICS), "hour_start") == [
        utc_timestamp(1),
        utc_timestamp(2),
    ]
