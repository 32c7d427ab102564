"""End-to-end CLI tests on a small corpus, from generation to an audited answer."""

import json

import pyarrow.parquet as pq
import pytest

from doclake import cli
from doclake.sources import tables
from doclake.streaming.jobs import JOB_FEEDS
from tests.support import utc_timestamp, collect_dicts, write_snapshot


@pytest.fixture
def run(warehouse, capsys):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main(
            [
                f"--warehouse={warehouse.root}",
                f"--prefix={warehouse.prefix}",
                command,
                *flags,
            ]
        )
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_end_to_end_from_corpus_generation_to_audit(run, warehouse, tmp_path):
    # The requester and the question are synthetic.
    question = {
        "query_id": "q",
        "query_ts": utc_timestamp(1),
        "requester_principal": "me",
        "requester_role": "admin",
        "sensitivity_level": "restricted",
        "question_text": "When do keys rotate?",
        "retrieval_strategy": "vector_index",
        "top_k": 1,
    }
    inputs = {
        "pending_questions": [question],
        "user_entitlements": [{"principal": "me", "member_of": "admin"}],
        "feedback_events": [
            {
                "feedback_id": 1,
                "query_id": "q",
                "feedback_ts": utc_timestamp(2),
                "principal": "me",
                "feedback_rating": 4,
            }
        ],
    }
    write_snapshot(tmp_path, inputs)
    questions, entitlements, events = (f"{tmp_path}/{name}.parquet" for name in inputs)
    landing_dir = tmp_path / "landing"
    manifest = landing_dir / "metadata.csv"

    assert run("generate", output_folder=landing_dir, count=6) == {"documents": 6}
    assert run("rebuild", source_folder=landing_dir, run_id="first")["gold_chunks"] == 6
    (landing_dir / "documents" / "doc-00002.txt").write_text(
        "KEYS\nKeys rotate yearly."
    )
    assert run("refresh", source_folder=landing_dir) == {"kept": 5, "replaced": 1}
    assert run("build-index", manifest=manifest) == {"entries": 6}
    assert (
        run(
            "answer", questions=questions, entitlements=entitlements, manifest=manifest
        )["logged"]
        == 1
    )
    assert run("merge-feedback", events=events) == {"rated_requests": 1}
    assert run("sample", percent=100) == {"queued": 1}
    assert run("evaluate")["questions"] == 0
    assert set(run("audit", entitlements=entitlements).values()) == {0}

    (log_entry,) = collect_dicts(warehouse.read(tables.QUERY_LOG))
    assert log_entry["retrieved_chunk_ids"] == ["DOC-00002:sec_001:0"]
    assert (log_entry["response_text"], log_entry["feedback_rating"]) == (
        "Keys rotate yearly. [CIT-01]",
        4,
    )

    run("query", name="effective_groups", data_dir=tmp_path, output=tmp_path / "groups")
    assert pq.read_table(tmp_path / "groups")["group_name"].to_pylist() == ["admin"]


def test_layers_can_run_individually(run, tmp_path):
    landing_dir = tmp_path / "landing"
    manifest = landing_dir / "metadata.csv"
    reviews = write_snapshot(tmp_path, {}) / "document_reviews.parquet"
    run("generate", output_folder=landing_dir, count=3)
    assert run("ingest", source_folder=landing_dir)["rows_written"] == 3
    assert set(run("build-silver", manifest=manifest).values()) == {3}
    assert set(run("build-gold").values()) == {3}
    assert run("curate", source_folder=landing_dir)["curated.documents"] == 3
    assert run("upsert-silver", source_folder=landing_dir) == {"inserted": 3}
    assert (
        len(
            run(
                "train",
                source_folder=landing_dir,
                reviews=reviews,
                output=tmp_path / "out",
            )
        )
        == 3
    )

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "more.csv").write_text("header\nD9,nine.txt")
    dir_options = {"deliveries": tmp_path / "in", "output": tmp_path / "new"}
    assert run("apply-deliveries", manifest=manifest, **dir_options) == {
        "unchanged": 3,
        "inserted": 1,
    }
    (landing_dir / "documents" / "nine.txt").write_text("A late document.")
    assert run("update", source_folder=landing_dir, deliveries=tmp_path / "in") == {
        "kept": 3,
        "added": 1,
    }


@pytest.mark.parametrize("job", JOB_FEEDS)
def test_streaming_job_starts_and_terminates_on_empty_feeds(run, tmp_path, job):
    for feed in JOB_FEEDS[job]:
        (tmp_path / feed).mkdir()
    (manifest := tmp_path / "metadata.csv").write_text("header")
    run(
        "stream",
        job=job,
        feeds=tmp_path,
        checkpoint=tmp_path / "checkpoint",
        manifest=manifest,
    )
    assert (tmp_path / "checkpoint" / "metadata").exists()


def test_unknown_query_error_lists_valid_names(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--name=nothing", "--data-dir=."])
    assert "corpus_holdings" in capsys.readouterr().err
