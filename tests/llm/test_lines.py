"""Test that removing repeated runs of lines matches a sequential reference implementation."""

import random
import re

import pytest

import corpus_pipeline
from doclake.llm import queries
from doclake.llm.lines import remove_repeated_runs
from doclake.scratch import materialize
from tests.llm.support import corpus, has_extras
from tests.support import collect_dicts, collect_sorted_tuples


def reference_deduplicate_lines(texts: list[str], min_run: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank) - min_run + 1):
            indices = non_blank[start : start + min_run]
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_matches_reference_on_highly_repetitive_lines(spark, as_if_large, min_run):
    rng = random.Random(min_run)
    choices = ["a", "b", "c", " c\r", "d", ""]
    texts = ["\n".join(rng.choices(choices, k=rng.randrange(25))) for _ in range(120)]
    result = remove_repeated_runs(corpus(spark, enumerate(texts)), min_run)
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        enumerate(reference_deduplicate_lines(texts, min_run))
    )


def test_query_and_pipeline_stage_remove_one_and_two_line_duplicates(spark, tmp_path):
    texts = ["a\nb\nfooter", "own\nfooter", "a\nb\nend\nend", "footer"]
    expected = list(enumerate(["a\nb\nfooter", "own", "end", ""]))
    docs = corpus(spark, enumerate(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_tuples(
            queries.line_dedup(spark, str(tmp_path)), "doc_id", "text"
        )
        == expected
    )
    stage_output_df = corpus_pipeline.delete_repeated_lines(spark, docs, "")
    assert collect_sorted_tuples(stage_output_df, "doc_id", "text") == expected[:3]


@pytest.mark.parametrize(
    ("min_run", "rest", "removed", "runs"),
    [
        (1, "own\n\nend", 6, [(1, 1), (3, 5), (7, 8)]),
        (3, "own\nend\na\nb", 5, [(1, 5)]),
    ],
)
def test_handles_edge_case_rows_without_python_udfs(
    spark, stored_plans, min_run, rest, removed, runs
):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "own\n a\n\nb\nc\nd\nend\na\nb"),
        (3, "b\nc\nd"),
        (4, None),
        (5, ""),
        (None, "a\nb\nc"),
        (6, long_text),
        (7, f"head\n{long_text}\ntail"),
    ]
    result = materialize(remove_repeated_runs(corpus(spark, rows), min_run))
    assert collect_sorted_tuples(result, "doc_id", "text", "n_lines_removed") == [
        (None, "a\nb\nc", 0),
        (1, "a\nb\nc\nd", 0),
        (1, "a\nb\nc\nd", 0),
        (2, rest, removed),
        (3, "", 3),
        (4, None, 0),
        (5, "", 0),
        (6, long_text, 0),
        (7, "head\ntail", 30_000),
    ]
    (second_doc,) = collect_dicts(result.where("doc_id = 2"))
    assert second_doc["removed_runs"] == [
        {"first_line": a, "last_line": b} for a, b in runs
    ]
    assert has_extras(second_doc)
    assert len(stored_plans) > 1 and not re.search(
        "Python|Pandas|InArrow", "".join(stored_plans)
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_runs(corpus(spark, [])).isEmpty()
