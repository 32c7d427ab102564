"""Test that bottom-k sketches are exact for short texts, accurate for long ones, and mergeable."""

import re

import pytest
from pyspark.sql.functions import lit

from doclake.llm import fingerprints
from doclake.llm.fingerprints import compute_sketch
from doclake.scratch import materialize
from tests.llm.support import corpus, has_extras, make_unique_words, table
from tests.support import collect_dicts, collect_sorted_tuples


def compute_pair_similarity(spark, pairs):
    """Estimate (Jaccard similarity, containment of a in b, shingle count of a) per pair (a, b)."""
    pairs_df = table(
        spark, "n int, a string, b string", ((n, *pair) for n, pair in enumerate(pairs))
    )
    metrics_df = pairs_df.select(
        "n", compute_sketch("a").alias("a"), compute_sketch("b").alias("b")
    ).select(
        "n",
        fingerprints.estimate_jaccard("a", "b").alias("resemblance"),
        fingerprints.estimate_containment("a", "b").alias("containment"),
        fingerprints.estimate_distinct_count("a").alias("count"),
    )
    return [row[1:] for row in collect_sorted_tuples(metrics_df)]


def test_estimates_for_short_texts_are_exact(spark):
    cases = {
        ("a b c d e f", "A  b\tc\nd e f g h"): (0.5, 1.0, 2),
        ("a b", "a b c"): (0.0, 0.0, 1),
        ("É", "é"): (0.0, 0.0, 1),
        ("x x x x x x x x", "x x x x x"): (1.0, 1.0, 1),
        (None, " \n"): (1.0, 1.0, 0),
        ("", "a"): (0.0, 1.0, 0),
        ("a", ""): (0.0, 0.0, 1),
    }
    assert compute_pair_similarity(spark, cases) == list(cases.values())


def test_estimates_for_long_texts_are_unbiased(spark):
    texts = [make_unique_words(prefix, 4_004) for prefix in range(40)]
    metrics = compute_pair_similarity(
        spark, [(" ".join(words[:2_004]), " ".join(words[1_000:])) for words in texts]
    )
    means = [sum(values) / len(values) for values in zip(*metrics)]
    assert means == pytest.approx([0.25, 0.5, 2_000], rel=0.06)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = make_unique_words("long", 60_000)
    chunks = [
        (1, " ".join(words[start : start + 1_004])) for start in range(0, 60_000, 1_000)
    ]
    sketches_df = fingerprints.with_fingerprints(corpus(spark, [*chunks, (None, "")]))
    expected_df = corpus(spark, [(None, None), (1, " ".join(words))]).select(
        "doc_id", compute_sketch("text")
    )
    assert collect_sorted_tuples(
        fingerprints.merge_sketches_by_key(sketches_df, "doc_id")
    ) == collect_sorted_tuples(expected_df)
    part_sketches = (
        compute_sketch(lit(" ".join(part))) for part in (words[:504], words[500:])
    )
    assert (
        spark.range(1).select(fingerprints.merge_sketches(*part_sketches)).first()[0]
        == collect_sorted_tuples(expected_df)[1][1]
    )


def test_fingerprints_round_trip_without_python_udfs_or_shuffle(spark, stored_plans):
    text = " ".join(make_unique_words(0, 500))
    docs = corpus(spark, [(1, text), (1, text), (None, None)])
    result = materialize(fingerprints.with_fingerprints(docs))
    rows = collect_dicts(
        result.withColumn("back", fingerprints.from_hex("fingerprint"))
    )
    assert all(row["back"] == row["sketch"] and has_extras(row) for row in rows)
    assert sorted(map(len, {row["fingerprint"] for row in rows})) == [0, 16 * 128]
    assert len(rows) == 3 and not re.search("Python|Exchange", "".join(stored_plans))
    assert fingerprints.with_fingerprints(corpus(spark, [])).isEmpty()
