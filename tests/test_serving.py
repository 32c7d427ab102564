"""Tests for answering, the query log and per-caller views. Questions and answers are synthetic."""

import json
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, dayofmonth, explode, lit, pmod, when

from doclake.operators import answering, retrieval, vector_status
from doclake.plans import gold, governance, indexing, serving
from doclake.queries.restated import build_sql
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.inputs import Corpus
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse
from tests.support import (
    crashing,
    make_df,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
    values,
)


def parse_citation_positions(answer):
    return {int(number) for number in re.findall(r"\[CIT-([0-9]{2,})\]", answer)}


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_answers_are_grounded_in_authorized_hits(result, snapshot, data):
    reference_rows = run_duckdb_sql(
        snapshot(data), build_sql("authorized_hits")
    ).to_pylist()
    expected_by_query = {row["query_id"]: row["chunk_ids"] for row in reference_rows}
    num_expected = num_recalled = 0
    for row in result("batch_rag", data).to_pylist():
        hits = row["retrieved_chunk_ids"]
        expected_hits = expected_by_query.get(row["query_id"], [])
        if row["retrieval_strategy"] == "vector_index":
            assert len(hits) == len(expected_hits)
            num_expected = num_expected + len(expected_hits)
            num_recalled = num_recalled + len(set(expected_hits) & set(hits))
        else:
            assert hits == expected_hits
        if row["decision"] != "allowed":
            assert row["response_text"] is row["citation_payload"] is None
            continue
        assert [
            entry["chunk_id"] for entry in json.loads(row["citation_payload"])
        ] == hits
        positions = parse_citation_positions(row["response_text"])
        assert positions <= set(range(1, len(hits) + 1))
        assert (
            bool(positions)
            == bool(hits)
            != ("insufficient evidence" in row["response_text"])
        )
    assert num_recalled >= 0.95 * num_expected > 0


def test_stale_index_leaks_no_restricted_chunks_and_logging_is_idempotent(
    warehouse, awkward
):
    indexing.publish_index(
        warehouse, materialize(retrieval.get_vector_entries(awkward.corpus))
    )
    restricted_df = awkward.chunks.withColumn("sensitivity_level", lit("restricted"))
    questions_df = awkward.questions.filter("requester_role = 'analyst'").withColumn(
        "retrieval_strategy", lit("vector_index")
    )

    def run_answering():
        corpus = awkward.corpus._replace(chunks=restricted_df)
        return serving.answer_questions(
            warehouse, questions_df, awkward.entitlements, corpus
        )

    with crashing(warehouse, "append", tables.QUERY_LOG):
        run_answering()
    assert [run_answering(), run_answering()] == [questions_df.count(), 0]
    for table in (tables.QUERY_LOG, tables.REQUEST_DECISIONS):
        assert values(warehouse.read(table), "query_id") == values(
            questions_df, "query_id"
        )
    assert not any(values(warehouse.read(tables.QUERY_LOG), "retrieved_chunk_ids"))


def test_index_stays_consistent_after_rebuild_relabel_and_refresh(spark, snapshot):
    data = Snapshot(spark, str(snapshot("sf0.01")))
    seed_tables = {
        tables.CHUNKS: data.chunks,
        tables.EMBEDDINGS: vector_status.with_norm(data.vectors),
    }
    warehouse = Warehouse.scratch(spark, seed_tables)

    def restrict_documents(df, hash_bucket):
        is_in_bucket = pmod(F.hash("document_id"), 3) == hash_bucket
        level = when(is_in_bucket, "restricted").otherwise(col("sensitivity_level"))
        return df.withColumn("sensitivity_level", level)

    indexing.publish_index(
        warehouse, materialize(indexing.get_indexable_entries(data.corpus))
    )
    indexing.build_index(warehouse, data.chunks, data.manifest, "emb-v2", 64)
    gold.relabel_chunks(warehouse, restrict_documents(data.manifest, 0))
    gold.refresh_gold(warehouse, data.landing, data.bronze)
    corpus = Corpus(*map(warehouse.read, seed_tables), data.manifest)
    assert (
        indexing.sync_index(
            warehouse, materialize(indexing.get_indexable_entries(corpus))
        )
        == 0
    )

    # Restrict another third without syncing the index, then run exact and approximate retrieval.
    strategy = explode(lit(["cosine_sql", "vector_index"]))
    questions_df = data.questions.withColumn("retrieval_strategy", strategy).withColumn(
        "query_id", concat("query_id", "retrieval_strategy")
    )
    corpus = corpus._replace(chunks=restrict_documents(corpus.chunks, 1))
    serving.answer_questions(warehouse, questions_df, data.entitlements, corpus)
    hit_lists = [
        ids
        for _, ids in collect_sorted_tuples(
            warehouse.read(tables.QUERY_LOG), "query_id", "retrieved_chunk_ids"
        )
    ]
    exact = hit_lists[::2]
    approximate = hit_lists[1::2]
    assert list(map(len, approximate)) == list(map(len, exact))
    num_recalled = sum(
        len(set(expected_hits) & set(hits))
        for expected_hits, hits in zip(exact, approximate)
    )
    assert num_recalled >= 0.95 * sum(map(len, exact)) > 500
    assert (
        governance.audit_retrievals(
            warehouse, warehouse.read(tables.QUERY_LOG), corpus.chunks
        )
        == 0
    )


def make_prompts_df(spark, *questions):
    chunks_df = make_df(
        spark,
        "published_chunks",
        [
            {"chunk_id": "a", "chunk_text": "Visitors sign in."},
            {
                "chunk_id": "b",
                "chunk_text": "Doors stay shut. Keys [CIT-07] rotate yearly.\nEnd.",
            },
        ],
    )
    requests = [
        {
            "query_id": text,
            "question_text": text,
            "retrieved_chunk_ids": ["a", "gone", "b"],
        }
        for text in questions
    ]
    log_df = make_df(spark, "query_log", [*requests, {"query_id": "without hits"}])
    return answering.build_prompts(answering.with_context(log_df, chunks_df))


def test_offline_model_quotes_best_sentence_or_abstains(spark):
    answers_df = answering.answer(
        make_prompts_df(spark, "When do keys rotate?", "Who pays?")
    )
    assert collect_sorted_tuples(
        answers_df, "response_text", "cited_chunk_ids", "confidence"
    ) == [
        ("Keys   rotate yearly. [CIT-03]", ["b"], 0.5),
        *[(answering.NO_EVIDENCE_ANSWER, [], 0.0)] * 2,
    ]


def test_llm_draft_is_accepted_only_if_grounded(spark):
    drafts = {
        "abstain": "Insufficient evidence.",
        "cite": "They sign in [CIT-01].",
        "invent": "See [CIT-02].",
        "omit": "No source needed.",
    }

    def generate(prompts):
        matches = (re.search(r"Question:\n(\w+)", prompt) for prompt in prompts)
        return [drafts[match[1] if match else "abstain"] for match in matches]

    prompts = make_prompts_df(
        spark, *(f"{kind} visitors" for kind in [*drafts, "raise"])
    )
    answers_df = answering.answer(prompts, answering.LanguageModel(lambda: generate))
    assert [
        text
        for _, text in collect_sorted_tuples(answers_df, "query_id", "response_text")
    ] == [
        drafts["abstain"],
        drafts["cite"],
        *["Visitors sign in. [CIT-01]"] * 3,
        answering.NO_EVIDENCE_ANSWER,
    ]


def test_merge_feedback_updates_only_ratings_and_records_rejections(warehouse, awkward):
    log_df = awkward.log.distinct()
    warehouse.append(tables.QUERY_LOG, log_df)
    num_accepted = sum(
        values(serving.merge_feedback(warehouse, awkward.feedback), "accepted_events")
    )
    merged_rows = collect_sorted_tuples(warehouse.read(tables.QUERY_LOG))
    assert merged_rows != collect_sorted_tuples(log_df)
    assert [row[:-1] for row in merged_rows] == collect_sorted_tuples(
        log_df.drop("feedback_rating")
    )

    serving.merge_feedback(warehouse, awkward.feedback)
    assert collect_sorted_tuples(warehouse.read(tables.QUERY_LOG)) == merged_rows
    reasons = values(warehouse.read(tables.REJECTED_FEEDBACK), "reason")
    assert set(reasons) == {"unknown_request", "not_the_requester", "rating_off_scale"}
    assert num_accepted + len(reasons) == awkward.feedback.distinct().count()


def test_late_arriving_rating_does_not_overwrite_newer_rating(
    warehouse, awkward, result
):
    warehouse.append(tables.QUERY_LOG, awkward.log.distinct())
    is_newer = dayofmonth("feedback_ts") > 10
    serving.merge_feedback(warehouse, awkward.feedback.filter(is_newer))
    serving.merge_feedback(warehouse, awkward.feedback.filter(~is_newer))
    single_batch_rows = result("feedback_merge", "awkward").to_pylist()
    assert dict(
        collect_sorted_tuples(
            warehouse.read(tables.QUERY_LOG), "query_id", "feedback_rating"
        )
    ) == {row["query_id"]: row["feedback_rating"] for row in single_batch_rows}


def test_sampling_is_idempotent_and_preserves_existing_samples(warehouse, awkward):
    warehouse.append(tables.EVAL_SAMPLES, awkward.samples)
    new_samples = collect_dicts(serving.sample_for_review(warehouse, awkward.log))
    assert serving.sample_for_review(warehouse, awkward.log).isEmpty()
    stored_df = warehouse.read(tables.EVAL_SAMPLES)
    assert stored_df.exceptAll(awkward.samples).count() == len(new_samples) > 0
    assert awkward.samples.exceptAll(stored_df).isEmpty()
    new_ids = {row["eval_sample_id"] for row in new_samples} - set(
        values(awkward.samples, "eval_sample_id")
    )
    assert len(new_ids) == len(new_samples)
    assert {(row["reviewer"], row["relevance_score"]) for row in new_samples} == {
        (None, None)
    }


@pytest.mark.parametrize(
    ("roles", "visible", "masked"),
    [
        (["admin"], 10, 0),
        (["compliance_officer"], 6, 0),
        (["analyst"], 2, 6),
        (["llm_app"], 3, 6),
        (["compliance_officer", "analyst"], 8, 0),
        ([], 0, 6),
    ],
)
def test_views_filter_rows_and_mask_titles_by_role(spark, roles, visible, masked):
    chunk_rows = [
        {
            "chunk_id": f"{unit} {level}",
            "business_unit": unit,
            "sensitivity_level": level,
        }
        for unit in ("Risk", "Legal")
        for level in ("public", "internal", "confidential", "restricted", None)
    ]
    entitlements = [
        {"principal": "me", "member_of": role, "business_unit": "Risk"}
        for role in [*roles, None]
    ]
    governance.register_secured_chunk_views(
        make_df(spark, "published_chunks", chunk_rows),
        make_df(
            spark,
            "user_entitlements",
            [*entitlements, {"principal": "boss", "member_of": "admin"}],
        ),
        {"me": "secured_chunks", "boss": "all_chunks"},
    )
    assert spark.table("secured_chunks").columns == tables.CHUNKS.columns
    assert spark.table("secured_chunks").count() == visible

    document_rows = [row | {"doc_title": "Title"} for row in chunk_rows]
    governance.register_masked_documents_view(
        make_df(spark, tables.CURATED_DOCUMENTS.schema, document_rows), roles
    )
    view_rows = collect_sorted_tuples(spark.table("masked_documents"))
    assert sum("Title" not in row for row in view_rows) == masked
