"""Test that the CRF computes exact posteriors and identifies synthetic languages per word."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from doclake.llm import language
from doclake.llm.crf import forward_backward
from tests.llm.support import corpus, has_extras, make_synthetic_text
from tests.support import collect_dicts, collect_sorted_tuples, values

SYLLABLES = {"aa": "ka lo mi su ne", "bb": "tr ob ung sch ne", "cc": "é qui eau ç ne"}


@pytest.fixture(scope="module")
def labelled(spark):
    """Build an imbalanced training corpus in which most documents share one language."""
    rng = random.Random(0)
    langs = ["aa"] * 900 + ["bb"] * 60 + ["cc"] * 40
    rows = [
        (n, make_synthetic_text(SYLLABLES[lang], 80, rng), lang)
        for n, lang in enumerate(langs)
    ]
    return corpus(
        spark, [*rows, (None, "ka lo", None), (None, None, "dd"), (None, "123", "ee")]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit(labelled, sample_documents=90)


def test_forward_backward_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 7, 8, 11])
    scores = 3 * rng.standard_normal((3, 11))
    transitions = rng.standard_normal((3, 3))
    posteriors = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            posteriors[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions, bounds)
    assert np.allclose(actual[0], posteriors) and np.allclose(
        actual[1], transition_counts
    )


def test_model_is_independent_of_row_order(labelled, model):
    refitted = language.fit(labelled.repartition(3), sample_documents=90)
    assert (
        model.languages == ("aa", "bb", "cc")
        and (refitted.weights == model.weights).all()
    )


def test_code_switched_text_is_segmented_at_language_boundaries(spark, model):
    rng = random.Random(1)
    # "ne" occurs in all three languages, so it can only be classified from its context.
    first = f"{make_synthetic_text(SYLLABLES['bb'], 598, rng)} ne trung"
    second = f"queau ne ne {make_synthetic_text(SYLLABLES['cc'], 296, rng)} équi"
    (row,) = collect_dicts(
        language.identify_language(
            corpus(spark, [(1, f"🙂 {first}, {second}!")]), model
        )
    )
    assert [tuple(segment.values()) for segment in row["segments"]] == [
        ("bb", 2, 2 + len(first)),
        ("cc", 4 + len(first), 4 + len(first) + len(second)),
    ]
    assert row["lang_pred"] == "bb" and row["score"] == pytest.approx(2 / 3, abs=0.02)
    assert has_extras(row)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = f"{make_synthetic_text(SYLLABLES['aa'], 30_000, rng)} {make_synthetic_text(SYLLABLES['cc'], 200_000, rng)}"
    texts = [None, "", "12 + 3 ́", "мир и труд", "KALO", "trung" * 50_000, long_text]
    docs = corpus(spark, [*enumerate(texts), (4, "KALO", "cc"), (None, "schung")])
    predictions_df = language.identify_language(docs, model)
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == [
        *((None, "bb"), (0, "und"), (1, "und"), (2, "und"), (3, "aa")),
        *((4, "aa"), (4, "aa"), (5, "bb"), (6, "cc")),
    ]
    assert values(predictions_df.filter("score = 0"), "doc_id") == [0, 1, 2, 3]
    assert values(language.filter_by_language_score(docs, model), "doc_id") == [
        None,
        4,
        4,
        5,
        6,
    ]
    assert values(
        language.identify_language(corpus(spark, [(1, None)]), model), "lang_pred"
    ) == ["und"]
    assert language.identify_language(corpus(spark, []), model).isEmpty()


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = language.fit(corpus(spark, []))
    docs = corpus(spark, [(1, "words"), (2, "42")])
    assert (
        collect_sorted_tuples(
            language.identify_language(docs, untrained_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert values(
        language.filter_by_language_score(docs, untrained_model), "doc_id"
    ) == [1]
