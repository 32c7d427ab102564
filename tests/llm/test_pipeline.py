"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

import corpus_pipeline
from doclake import hadoop
from doclake.llm.pieces import Tokenizer
from doclake.scratch import materialize
from tests.llm.support import corpus, has_extras, make_synthetic_text
from tests.support import collect_dicts, values


def test_each_stage_handles_edge_case_rows(spark):
    rng = random.Random(0)
    syllables_by_lang = {"aa": "ka lo mi su ne ri", "bb": "tr ob ung sch pf ei"}
    langs = ["aa", "bb"] * 100
    texts = [
        "\n".join(
            make_synthetic_text(syllables_by_lang[lang], 30, rng) for _ in range(4)
        )
        for lang in langs
    ]
    rows = [(n, texts[n], langs[n], "web" if n >= 20 else "books") for n in range(200)]
    unique_line = make_synthetic_text(syllables_by_lang["aa"], 30, rng)
    rows += [
        *((200, None, "aa", "web"), (201, "", None, None), (202, "1 2 3", "aa", "web")),
        (203, f"{texts[0]} {texts[1]}", None, "web"),
        (204, texts[0], "aa", "web"),
        (205, f"{unique_line}\n{texts[0]}", None, "books"),
        (206, texts[2].replace("\n", " ") + " kalo", "aa", "web"),
        (207, make_synthetic_text(syllables_by_lang["aa"], 40_000, rng), "aa", "web"),
        (None, make_synthetic_text(syllables_by_lang["bb"], 30, rng), "bb", None),
        rows[4],
    ]
    docs = corpus(spark, ((*row, len(row[1] or "")) for row in rows))
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        results[name] = collect_dicts(docs)
        assert all(map(has_extras, results[name]))

    def get_doc_ids(stage_name):
        return sorted(
            -1 if row["doc_id"] is None else row["doc_id"]
            for row in results[stage_name]
        )

    assert get_doc_ids("language_id") == sorted(
        [-1, 4, *range(200), 204, 205, 206, 207]
    )
    assert get_doc_ids("line_dedup") == sorted([-1, 4, *range(200), 205, 206, 207])
    assert get_doc_ids("near_dedup") == [-1, *range(200), 205, 207]
    (deduped_row,) = (row for row in results["near_dedup"] if row["doc_id"] == 205)
    assert (deduped_row["text"], deduped_row["n_chars"]) == (
        unique_line,
        len(unique_line),
    )
    books_count, web_count = (
        sum(n in get_doc_ids("source_mix") for n in id_range)
        for id_range in (range(20), range(20, 200))
    )
    assert 0 < web_count / 180 < books_count / 20
    decoded = collect_dicts(
        docs.select("doc_id", Tokenizer().decode("token_ids").alias("text"))
    )
    assert {tuple(row.values()) for row in decoded} == {
        (row["doc_id"], row["text"]) for row in results["source_mix"]
    }


def test_rerun_resumes_after_completed_stages(spark, tmp_path, monkeypatch):
    spark.range(6).write.parquet(str(tmp_path / "documents.parquet"))
    scratch_files = []

    def filter_even_ids(spark, docs, sf_dir):
        even_df = materialize(docs.filter("id % 2 = 0"))
        scratch_files.append(even_df.inputFiles()[0])
        return even_df

    def run_pipeline(final_expr):
        stages = [
            ("evens", filter_even_ids),
            ("last", lambda spark, docs, _: docs.select(final_expr.alias("id"))),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    with pytest.raises(PySparkException, match="made-up crash"):
        run_pipeline(raise_error("made-up crash").cast("long"))
    assert values(run_pipeline(col("id") + 1), "id") == [1, 3, 5]
    assert len(scratch_files) == 1 and not hadoop.exists(spark, scratch_files[0])


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "token_ids" in result.columns
