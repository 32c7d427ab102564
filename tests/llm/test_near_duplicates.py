"""Test that LSH banding finds the same components as a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from doclake.llm import near_duplicates, setsketch, tiles
from doclake.llm.words import mix64
from tests.llm.support import (
    corpus,
    has_extras,
    make_unique_words,
    reference_connected_components,
)
from tests.support import collect_dicts, collect_sorted_tuples, values


def brute_force_near_duplicates(texts):
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in texts
    ]
    edges = [
        (src, dst)
        for src, dst in combinations(range(len(shingles)), 2)
        if 4 * len(shingles[src] & shingles[dst])
        >= 3 * len(shingles[src] | shingles[dst])
    ]
    roots = reference_connected_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(words, num_edits, rng):
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_merged_sketches_match_sketch_of_union():
    hashes = mix64(np.arange(100_000))
    left, right, empty, union = setsketch.compute_sketches(
        [hashes[:70_000], hashes[40_000:], hashes[:0], hashes]
    )
    assert (setsketch.merge_sketches(left, right) == union).all() and not empty.any()


@pytest.mark.parametrize(
    ("own", "other", "shared"), [(1, 0, 3), (30, 70, 300), (600, 200, 200)]
)
def test_jaccard_estimate_maximizes_likelihood_and_is_accurate(own, other, shared):
    hash_sets = mix64(np.arange(300 * (own + shared + other))).reshape(300, -1)
    left = setsketch.compute_sketches(hash_sets[:, : own + shared])
    right = setsketch.compute_sketches(hash_sets[:, own:])
    sizes = np.array([own + shared, other + shared])
    true_jaccard = shared / (own + shared + other)
    estimates = setsketch.estimate_jaccard_mle(left, right, *sizes)
    assert (left == right).mean() == pytest.approx(true_jaccard, abs=0.01)
    assert np.std(estimates - true_jaccard) <= 1.1 * np.sqrt(
        true_jaccard * (1 - true_jaccard) / setsketch.REGISTERS
    )

    (u, v), base = sizes / sizes.sum(), setsketch.BASE
    grid = np.linspace(0, min(u / v, v / u), 2_000)[1:-1]
    p_greater, p_less = (
        -np.log1p(-x * (base - 1) / base) / np.log(base)
        for x in (u - v * grid, v - u * grid)
    )
    counts = [
        (left[0] > right[0]).sum(),
        (left[0] < right[0]).sum(),
        (left[0] == right[0]).sum(),
    ]
    log_likelihood = counts @ np.log([p_greater, p_less, 1 - p_greater - p_less])
    assert estimates[0] == pytest.approx(grid[log_likelihood.argmax()], abs=0.003)


def test_skewed_buckets_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(0)
    shared_passage = make_unique_words("passage", 60)
    texts = [
        *(
            apply_random_edits(make_unique_words("tight", 120), 1, rng)
            for _ in range(80)
        ),
        *(
            apply_random_edits(make_unique_words("loose", 120), rng.randint(1, 4), rng)
            for _ in range(120)
        ),
        *(
            [*shared_passage, *make_unique_words(i, rng.randint(5, 90))]
            for i in range(120)
        ),
        *(
            make_unique_words("chain", 400)[start : start + 100]
            for start in range(0, 300, 10)
        ),
        *[make_unique_words("copy", 30)] * 100,
    ]
    rng.shuffle(texts)
    components_df = near_duplicates.components(
        corpus(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted_tuples(components_df) == brute_force_near_duplicates(texts)


def test_dissimilar_templated_pages_are_pruned_before_pairwise_comparison(
    spark, monkeypatch
):
    compared_ids = set()

    def spy_in_tiles(members_df, *args):
        compared_ids.update(values(members_df, "doc_id"))
        return tiles.in_tiles(members_df, *args)

    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "in_tiles", spy_in_tiles)
    # With 90 shared shingles, pages that each add 15 words are exactly at the Jaccard threshold.
    added_word_counts = [*[25] * 200, 16, 15, 15, 15]
    texts = [
        [*make_unique_words("template", 94), *make_unique_words(i, count)]
        for i, count in enumerate(added_word_counts)
    ]
    components_df = near_duplicates.components(
        corpus(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted_tuples(components_df) == brute_force_near_duplicates(texts)
    assert {201, 202, 203} <= compared_ids and not compared_ids & set(range(201))


def test_handles_edge_case_rows(spark):
    long_doc_words = make_unique_words("long", 200_000)
    texts = [None, "", " \n", "a b", "A\tb ", "a\xa0b", "É", "é"]
    texts += [
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "3 4 5 6 7 8",
        " ".join(long_doc_words),
        " ".join(long_doc_words[40_000:]),
    ]
    docs = corpus(
        spark,
        [*enumerate(texts), (3, "a b"), (4, "A\tb "), (None, "a b"), (None, "a b")],
    )
    assert collect_sorted_tuples(
        near_duplicates.components(docs), "doc_id", "n_shingles", "component_id"
    ) == [
        *((None, 1, None), (None, 1, None), (0, 0, 0), (1, 0, 1), (2, 0, 2)),
        *((3, 1, 3), (3, 1, 3), (4, 1, 3), (4, 1, 3), (5, 1, 5), (6, 1, 6), (7, 1, 7)),
        *((8, 3, 8), (9, 4, 8), (10, 2, 10), (11, 199_996, 11), (12, 159_996, 11)),
    ]
    deduplicated_df = near_duplicates.keep_one(docs)
    assert values(deduplicated_df, "doc_id") == [
        None,
        None,
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        10,
        11,
    ]
    assert deduplicated_df.columns == docs.columns and all(
        map(has_extras, collect_dicts(deduplicated_df))
    )


def test_empty_input_returns_empty_result(spark):
    assert near_duplicates.components(corpus(spark, [])).isEmpty()
