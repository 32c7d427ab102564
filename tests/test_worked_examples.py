"""Tests on small inputs with hand-computed expected results. All texts are synthetic."""

import math
from datetime import date

import pytest

from doclake.plans.evaluation import evaluate_curated
from doclake.queries.catalog import get_all_queries
from doclake.sources import tables
from tests.support import (
    utc_timestamp,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
    write_snapshot,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **inputs: get_all_queries()[query_name](
        spark, str(write_snapshot(tmp_path, inputs))
    )


def rows(column_names, *values, **constant_columns):
    return [dict(zip(column_names.split(), row)) | constant_columns for row in values]


def test_section_structure(run):
    text = b"Preface\n1. SCOPE\nall\n1.2.1 CONTROLS AND SCOPE\none\ftwo\n1.3 FEES\fANNEX\nend"
    assert collect_sorted_tuples(
        run("section_structure", landing_files=rows("file_name content", ("f", text)))
    ) == [
        ("f", 1, "INTRODUCTION", 1, None, "introduction", 1, 1),
        ("f", 2, "1. SCOPE", 1, None, "scope", 1, 1),
        ("f", 3, "1.2.1 CONTROLS AND SCOPE", 3, 2, "scope", 1, 2),
        ("f", 4, "1.3 FEES", 2, 2, "other", 2, 2),
        ("f", 5, "ANNEX", 1, None, "other", 3, 3),
    ]


def test_documents_in_force(run):
    manifest = rows(
        "line_no document_id regulatory_domain effective_date expiration_date",
        (1, "A", "GDPR", "2020-01-01", "2030-01-01"),
        (2, "A", " sox", "2023-12-31", "2024-02-01"),
        (3, "B", "SOX", "2024-01-02", "2024-03-31"),
        (4, "C", "SOX", "2024-02-30", "2025-01-01"),
        (5, "D", "HIPAA", "2024-05-01", "2024-04-01"),
    )
    monthly_counts = collect_sorted_tuples(
        run("documents_in_force", manifest_rows=manifest)
    )
    assert monthly_counts[:3] == [
        ("SOX", date(2024, 1, 1), 1, 1, 0),
        ("SOX", date(2024, 2, 1), 2, 0, 1),
        ("SOX", date(2024, 3, 1), 1, 0, 1),
    ]
    assert [row[2:] for row in monthly_counts[3:]] == [(0, 0, 0)] * 21


def test_query_drift(run):
    query_log = rows(
        "query_id query_ts retrieved_chunk_ids latency_ms feedback_rating",
        *[("a", utc_timestamp(1), ["c"], 10, 4)] * 2,
        ("b", utc_timestamp(1, 23), [], 30, 9),
        ("c", utc_timestamp(4), None, 100, None),
        ("d", utc_timestamp(5), ["c"], -1, 2),
    )
    assert collect_sorted_tuples(run("query_drift", query_log=query_log)) == [
        (date(2024, 6, 1), "unknown", 2, 0.5, 20.0, 30, 4.0, None, None, None),
        (date(2024, 6, 4), "unknown", 1, 1.0, 100.0, 100, None, -1, 70, 4.0),
        (date(2024, 6, 5), "unknown", 1, 0.0, None, None, 2.0, 0, None, None),
    ]


def test_answer_lineage(run):
    lineage_df = run(
        "answer_lineage",
        query_log=rows(
            "query_id query_ts retrieved_chunk_ids",
            ("early", utc_timestamp(1), ["a1", "b1", "unknown"]),
            ("late", utc_timestamp(9), ["a1", "a2", "a1"]),
            ("midway", utc_timestamp(8, 23), ["a2"]),
        ),
        published_chunks=rows(
            "chunk_id document_id", ("a1", "A"), ("a2", "A"), ("b1", "B")
        ),
        bronze_history=rows(
            "checksum ingest_ts",
            ("x", utc_timestamp(2)),
            ("y", utc_timestamp(9)),
            ("x", utc_timestamp(10)),
            document_id="A",
        ),
        manifest_rows=rows(
            "line_no document_id expiration_date", (1, "A", "2024-06-08")
        ),
    )
    assert collect_sorted_tuples(lineage_df) == [
        ("early", "A", 1, None, None, True, False),
        ("early", "B", 1, None, None, False, False),
        ("late", "A", 2, "y", 2, False, True),
        ("midway", "A", 1, "x", 1, True, False),
    ]


def test_citation_payload_audit(run):
    query_log = rows(
        "query_id citation_payload",
        ("1", None),
        ("2", '[{"marker":"CIT-01"'),
        ("3", "[]"),
        ("4", '[{"marker":"CIT-01","label":"A"},{"marker":"CIT-002"}]'),
        (
            "5",
            '[{"marker":"CIT-01","label":"A"},{"marker":"CIT-1","label":"A"},{"marker":"CIT-03"}]',
        ),
        retrieved_chunk_ids=["a", "b", "unknown"],
    )
    chunks = rows("chunk_id citation_label", ("a", "A"), ("b", None))
    assert collect_sorted_tuples(
        run("citation_payload_audit", query_log=query_log, published_chunks=chunks)
    ) == [
        ("1", "absent", None, None),
        ("2", "malformed", None, None),
        ("3", "ok", 0, 0),
        ("4", "ok", 2, 0),
        ("5", "mismatch", 3, 2),
    ]


def test_eval_regressions(run):
    samples = rows(
        "eval_sample_id created_ts actual_citations query_id",
        ("s1", utc_timestamp(1), ["b", "a", "z", None], None),
        ("s2", utc_timestamp(1), ["c"], None),
        ("drawn", utc_timestamp(2), [], "a request"),
        ("s3", utc_timestamp(3), ["c"], None),
        ("s4", utc_timestamp(4), None, None),
        question_text="Q",
        expected_citations=["a", "b", "c", None],
    )
    assert collect_sorted_tuples(run("eval_regressions", eval_samples=samples)) == [
        ("s2", "s1", "Q", utc_timestamp(1), ["a", "b"]),
        ("s4", "s3", "Q", utc_timestamp(4), ["c"]),
    ]


def test_topk_keyword(run):
    chunks = rows(
        "chunk_id chunk_text sensitivity_level",
        *[("a", "Key, key!", "public")] * 2,
        ("b", "key of the door", "public"),
        ("c", "secret key", "restricted"),
        ("d", None, "public"),
    )
    questions = rows(
        "query_id question_text sensitivity_level", ("q", "KEY key door?", "internal")
    )
    # BM25 statistics: four chunks averaging two terms; three contain "key" and one contains "door".
    key_idf = math.log(1 + 1.5 / 3.5)
    door_idf = math.log(1 + 3.5 / 1.5)
    assert collect_sorted_tuples(
        run("topk_keyword", published_chunks=chunks, pending_questions=questions)
    ) == [
        ("q", 1, "b", round((key_idf + door_idf) * 2.2 / 3.1, 6)),
        ("q", 2, "a", round(key_idf * 4.4 / 3.2, 6)),
    ]


def test_curated_questions_are_reevaluated_once_per_run_timestamp(spark, warehouse):
    samples = rows(
        "eval_sample_id created_ts expected_citations actual_citations",
        ("older", utc_timestamp(1), ["b"], ["b"]),
        ("latest", utc_timestamp(2), ["a", "a", "gone", None], None),
        question_text="When do keys rotate?",
        expected_answer="Keys rotate monthly.",
        review_status="approved",
    )
    warehouse.append(tables.EVAL_SAMPLES, make_df(spark, "eval_samples", samples))
    chunk_values = ("a", "Keys rotate yearly."), ("b", "Doors stay shut.")
    chunks_df = make_df(
        spark,
        "published_chunks",
        rows("chunk_id chunk_text", *chunk_values, sensitivity_level="restricted"),
    )

    (new_sample,) = collect_dicts(
        evaluate_curated(warehouse, chunks_df, run_ts=utc_timestamp(3))
    )
    assert (new_sample["previous_sample_id"], new_sample["actual_answer"]) == (
        "latest",
        "Keys rotate yearly. [CIT-01]",
    )
    assert list(new_sample.values())[-6:] == [["a"], 1.0, 0.5, 1.0, 0.5, 0.0]
    assert evaluate_curated(warehouse, chunks_df, run_ts=utc_timestamp(3)).isEmpty()
    assert collect_sorted_tuples(
        warehouse.read(tables.EVAL_SAMPLES), "created_ts", "review_status", "query_id"
    ) == [
        (utc_timestamp(1), "approved", None),
        (utc_timestamp(2), "approved", None),
        (utc_timestamp(3), "pending", None),
    ]
