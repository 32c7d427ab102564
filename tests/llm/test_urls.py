"""Test that URL captures are filtered by the rules valid at fetch time. All hosts are fictitious."""

import random
import re

from doclake.llm import urls
from doclake.scratch import materialize
from tests.llm.support import has_extras, table
from tests.support import utc_timestamp, collect_dicts, collect_sorted_tuples

ENTRY_SCHEMA = """
    list_name string, rule string, action string, effective_at timestamp, expires_at timestamp"""
CAPTURE_SCHEMA = "n int, url string, fetched_at timestamp"


def make_url_lists_df(spark, rows):
    return (
        table(spark, ENTRY_SCHEMA, rows)
        .drop("pattern")
        .withColumnRenamed("rule", "pattern")
    )


def test_builds_validity_intervals_from_dated_entries(spark):
    entries = [
        ("spam", "a.test", "block", utc_timestamp(1), None),
        ("spam", "a.test", "block", utc_timestamp(1), None),
        ("spam", "HTTP://A.test./", "remove", utc_timestamp(5), None),
        ("spam", "a.test", "allow", utc_timestamp(9), None),
        ("spam", "a.test", " Block", utc_timestamp(9), utc_timestamp(12)),
        ("spam", "a.test", "block", utc_timestamp(9), utc_timestamp(10)),
        (None, "a.test//x/?q", "allow", utc_timestamp(2), None),
        ("spam", "expired.test", "block", utc_timestamp(3), utc_timestamp(3)),
        *(
            ("spam", None, "block", utc_timestamp(1), None),
            ("spam", "/path", "block", utc_timestamp(1), None),
        ),
        *(
            ("spam", "a.test", "frown", utc_timestamp(2), None),
            ("spam", "a.test", "remove", None, None),
        ),
    ]
    assert collect_sorted_tuples(
        urls.build_validity_intervals(make_url_lists_df(spark, entries))
    ) == [
        ("", "a.test/x", "allow", utc_timestamp(2), None),
        ("spam", "a.test", "block", utc_timestamp(1), utc_timestamp(5)),
        ("spam", "a.test", "block", utc_timestamp(9), utc_timestamp(12)),
    ]


def test_classifies_edge_case_captures_without_python_udfs(spark, stored_plans):
    entries = [
        ("spam", "bad.test", "block", utc_timestamp(2), utc_timestamp(8)),
        ("appeals", "bad.test", "allow", utc_timestamp(1), None),
        ("appeals", "bad.test/ok", "allow", utc_timestamp(1), None),
        ("spam", "3.4", "block", utc_timestamp(1), None),
        ("spam", "[::1]", "block", utc_timestamp(1), None),
    ]
    cases = [
        ("https://bad.test/", utc_timestamp(2), "blocked"),
        ("https://bad.test/", utc_timestamp(2), "blocked"),
        ("https://bad.test/", utc_timestamp(8), "allowed"),
        ("http://user:word@WWW.Bad.Test.:80/okay?ok#ok", utc_timestamp(3), "blocked"),
        ("bad.test//ok/page", utc_timestamp(3), "allowed"),
        (f"http://{'a.' * 20_000}bad.test{'/b' * 20_000}", utc_timestamp(3), "blocked"),
        ("http://[::1]:8080/", utc_timestamp(3), "blocked"),
        ("http://notbad.test/", utc_timestamp(3), "unlisted"),
        ("http://bad.test@good.test/bad.test", utc_timestamp(3), "unlisted"),
        ("http://1.2.3.4/", utc_timestamp(3), "unlisted"),
        ("https://bad.test/", utc_timestamp(31, month=5), "unlisted"),
        *(
            (None, utc_timestamp(3), "invalid"),
            ("", utc_timestamp(3), "invalid"),
            ("https://bad.test/", None, "invalid"),
        ),
    ]
    captures = table(
        spark,
        CAPTURE_SCHEMA,
        ((n, url, fetched_at) for n, (url, fetched_at, _) in enumerate(cases)),
    )
    result = materialize(
        urls.apply_url_rules(captures, make_url_lists_df(spark, entries))
    )
    assert collect_sorted_tuples(result, "n", "verdict") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]
    assert all(map(has_extras, collect_dicts(result)))
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_skewed_host_with_long_history_matches_rule_replay(spark, as_if_large):
    rng = random.Random(0)
    patterns = ["hot.test", "hot.test/a", "www.hot.test"]
    hours = [utc_timestamp(day, hour) for day in range(1, 29) for hour in range(24)]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(patterns),
            rng.choice([*urls.ACTIONS, "remove"]),
            hour,
            None,
        )
        for hour in sorted(rng.sample(hours, 300))
    ]
    captures = [
        (n, "https://www.hot.test/a/b", rng.choice(hours)) for n in range(2_000)
    ]

    def replay_rules(as_of):
        state = {
            (name, pattern): action
            for name, pattern, action, effective_at, _ in entries
            if effective_at <= as_of
        }
        active_rules = [
            (patterns.index(p), action)
            for (_, p), action in state.items()
            if action != "remove"
        ]
        return max(active_rules, default=(0, "unlist"))[1] + "ed"

    result = urls.apply_url_rules(
        table(spark, CAPTURE_SCHEMA, captures), make_url_lists_df(spark, entries)
    )
    assert collect_sorted_tuples(result, "n", "verdict") == [
        (n, replay_rules(fetched_at)) for n, _, fetched_at in captures
    ]


def test_handles_empty_tables(spark):
    captures = table(spark, CAPTURE_SCHEMA, [(1, "http://a.test", utc_timestamp(1))])
    assert collect_sorted_tuples(
        urls.apply_url_rules(captures, make_url_lists_df(spark, [])), "verdict"
    ) == [("unlisted",)]
    assert urls.apply_url_rules(
        captures.limit(0),
        make_url_lists_df(spark, [("x", "a.test", "block", utc_timestamp(1))]),
    ).isEmpty()
