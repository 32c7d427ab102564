"""Test that raked sampling probabilities satisfy several target margins simultaneously."""

import random

import numpy as np
import pytest

from doclake.llm import mixing
from doclake.llm.mixing import Margin
from tests.llm.support import has_extras, table
from tests.support import collect_dicts, collect_sorted_tuples

SCHEMA = "doc_id long, source string, lang string, topic string, tokens long"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "news": 0.2},
    "lang": {"en": 0.6},
    "topic": {"law": 0.5, "art": 0.5},
}
MARGINS = {name: Margin(name, shares) for name, shares in TARGETS.items()}


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus skewed to one source, with language, topic and length dependent on source."""
    rng = random.Random(0)

    def make_doc(doc_id):
        source = rng.choices(["web", "books", "news"], [7, 1, 2])[0]
        lang = rng.choices(["en", "de", None], [8 if source == "web" else 2, 1, 1])[0]
        topic = rng.choices(["law", "art"], [3 if source == "news" else 1, 1])[0]
        return (
            doc_id,
            source,
            lang,
            topic,
            rng.randint(1, 300 if source == "books" else 100),
        )

    return table(spark, SCHEMA, map(make_doc, range(30_000)))


@pytest.mark.parametrize("budget", [None, 1_400_000])
def test_expected_and_sampled_shares_meet_all_targets(docs, budget):
    mixture = mixing.calibrate(docs, MARGINS, "tokens", budget)
    decisions = mixture.decide(docs).toPandas()
    expected_tokens = decisions.tokens * decisions.probability
    sampled_tokens = decisions.tokens * decisions.kept
    for name, shares in TARGETS.items():
        for value, share in shares.items():
            mask = decisions[name] == value
            assert expected_tokens[mask].sum() / expected_tokens.sum() == pytest.approx(
                share
            )
            assert sampled_tokens[mask].sum() / sampled_tokens.sum() == pytest.approx(
                share, abs=0.01
            )
    assert decisions.probability.max() == pytest.approx(1)
    assert budget is None or expected_tokens.sum() == pytest.approx(budget)
    assert np.allclose(mixture.report.target, mixture.report.expected)
    sample = collect_dicts(mixture.sample(docs.repartition(3)))
    assert {row["doc_id"] for row in sample} == set(decisions.doc_id[decisions.kept])
    assert has_extras(sample[0])


def test_report_shows_infeasible_targets(spark):
    df = table(
        spark, SCHEMA, [(1, "web", "en", "law", 10), (2, "news", "de", "law", 10)]
    )
    margins = {
        "lang": Margin("lang", {"en": 0.9}),
        "source": Margin("source", {"web": 0.5}),
    }
    report = mixing.calibrate(df, margins, "tokens").report.set_index("value")
    assert report.loc["en", ["target", "expected"]].tolist() == pytest.approx(
        [0.9, 0.5]
    )


def test_tempering_caps_boost_and_outlier_does_not_shrink_sample(spark):
    rows = [
        (1, "web", "en", "", 90_000),
        (2, "books", "en", "", 10_000),
        (3, None, None, None, 1),
    ]
    docs = table(spark, SCHEMA, rows)
    decisions_df = mixing.calibrate(
        docs, mixing.default_margins("topic"), "tokens"
    ).decide(docs)
    web_prob, books_prob, _ = (
        prob for _, prob in collect_sorted_tuples(decisions_df, "doc_id", "probability")
    )
    assert (web_prob, books_prob) == pytest.approx((0.85 / 0.9 / 1.5, 1), abs=1e-4)


def test_long_tail_sources_are_tempered_individually(spark):
    sizes = np.array([600_000, *[990, 1_010] * 600])
    docs = table(
        spark,
        SCHEMA,
        ((n, f"s{n}", "en", "", int(size)) for n, size in enumerate(sizes)),
    )
    decisions_df = mixing.calibrate(
        docs, mixing.default_margins("topic"), "tokens"
    ).decide(docs)
    expected_tokens = sizes * [
        prob for _, prob in collect_sorted_tuples(decisions_df, "doc_id", "probability")
    ]
    assert expected_tokens / expected_tokens.sum() == pytest.approx(
        sizes**0.5 / (sizes**0.5).sum()
    )


@pytest.mark.parametrize("budget", [None, 900])
def test_distributed_raking_matches_local_raking(spark, monkeypatch, budget):
    rows = [(1, "web", "en", "", 900), (2, "web", None, "", 300)]
    docs = table(spark, SCHEMA, [*rows, (3, "", "en", "", 301), (4, "", None, "", 100)])
    margins = {
        "lang": Margin("lang", exponent=0.7),
        "source": Margin("source", {"web": 0.6}),
    }
    local = mixing.calibrate(docs, margins, "tokens", budget)
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    distributed = mixing.calibrate(docs, margins, "tokens", budget)
    local_report, distributed_report = (
        m.report.set_index(["margin", "value"]).sort_index()
        for m in (local, distributed)
    )
    assert len(local_report) == 4 and np.allclose(local_report, distributed_report)


@pytest.mark.parametrize(
    "rows", [[], [(None,) * 5, (1, "web", "en", "law", 0), (1, "web", "en", "law", 0)]]
)
def test_keeps_all_rows_when_corpus_has_no_tokens(spark, rows):
    docs = table(spark, SCHEMA, rows)
    for margins in (MARGINS, mixing.default_margins("topic")):
        assert mixing.calibrate(docs, margins, "tokens").sample(docs).count() == len(
            rows
        )


def test_classifies_topic_by_keywords_anywhere_in_text(spark):
    texts = [
        None,
        "",
        "word " * 100_000 + "THEOREM",
        "price, copyright",
        "x = f(); price",
    ]
    topics_df = table(spark, "n int, text string", enumerate(texts)).select(
        "n", mixing.classify_topic("text")
    )
    assert collect_sorted_tuples(topics_df) == list(
        enumerate(["general", "general", "science", "commerce", "software"])
    )
