"""Test passage deduplication against naive reference implementations, including exact recall."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doclake.llm import chaining, passages, seeding
from doclake.llm.chaining import Alignment, Match
from doclake.llm.words import shingles, build_whitespace_alphabet, split_words
from tests.llm.support import corpus, has_extras, make_unique_words
from tests.support import collect_dicts, collect_sorted_tuples

WORDS = st.lists(st.integers(0, 3), max_size=12)
MATCHES = st.builds(Match, st.integers(0, 150), st.integers(0, 150), st.integers(1, 20))


def gap_cost(left, right):
    return chaining.GAP_COST * (
        right.start - left.end + right.source_start - left.source_end
    )


def run_cut_repeats(spark, texts):
    docs = corpus(spark, enumerate(map(" ".join, texts)))
    return sorted(
        collect_dicts(passages.remove_repeated_passages(docs)),
        key=lambda row: row["doc_id"],
    )


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_edit_distance_matches_full_dp_table(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert chaining.edit_distance(left, right) == row[-1]


@settings(deadline=None, database=None)
@given(st.lists(MATCHES, min_size=1, max_size=25))
def test_first_chain_has_optimal_score(matches):
    best_scores = {}
    for match in sorted(matches):
        gains = [
            score - gap_cost(prev, match)
            for prev, score in best_scores.items()
            if prev.end <= match.start and prev.source_end <= match.source_start
        ]
        best_scores[match] = match.length + max([0, *gains])
    chains = chaining.chains(matches)
    score = sum(match.length for match in chains[0]) - sum(
        gap_cost(*p) for p in pairwise(chains[0])
    )
    assert abs(score - max(best_scores.values())) < 1e-9
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


def test_alignment_extends_over_edits_and_stops_at_unrelated_words():
    source = list(range(100))
    text = [
        -1,
        -2,
        *source[10:20],
        *source[21:50],
        -3,
        *source[50:70],
        -4,
        *source[71:90],
        -5,
        -6,
    ]
    assert list(chaining.align_chain([Match(21, 30, 8)], text, source, 0.8)) == [
        Alignment(2, 82, 3)
    ]


def test_minimizers_select_rightmost_minimum_per_window():
    hashes = np.random.default_rng(0).integers(0, 9, 200).astype(
        np.uint64
    ) << np.uint64(40)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, passages.SEED_WINDOW)
    expected = (
        np.arange(len(windows))
        + passages.SEED_WINDOW
        - 1
        - windows[:, ::-1].argmin(axis=1)
    )
    assert (passages.minimizers(hashes) == expected).all()


def test_removes_exact_and_near_duplicate_passages_but_keeps_short_ones(spark):
    shared = make_unique_words("shared", 150)
    edited = [
        *shared[:40],
        "new",
        *shared[41:80],
        *make_unique_words("aside", 12),
        *shared[80:120],
        *shared[122:],
    ]
    rows = run_cut_repeats(
        spark,
        [
            [*make_unique_words(0, 300), *shared, *make_unique_words(1, 30)],
            ["🙂", *map(str.upper, shared[20:70]), "end"],
            [*make_unique_words(2, 20), *shared[20:69], *make_unique_words(3, 20)],
            ["start", *edited, "end"],
            make_unique_words(4, 60) * 2,
        ],
    )
    assert [len(row["passages"]) for row in rows] == [0, 1, 0, 1, 0]
    assert (rows[1]["text"], rows[3]["text"]) == ("🙂  end", "start  end")
    assert rows[3]["passages"] == [
        {
            "start": 6,
            "end": 6 + len(" ".join(edited)),
            "source_ids": [0],
            "identity": 1 - 15 / 160,
        }
    ]
    assert has_extras(rows[0])


def test_finds_passage_when_all_seeds_first_occur_in_shorter_fragments(spark):
    passage = make_unique_words("whole", 55)
    rows = run_cut_repeats(
        spark,
        [
            [*passage[:45], *make_unique_words(0, 20)],
            [*make_unique_words(1, 20), *passage[10:]],
            passage,
            passage,
        ],
    )
    assert [[span["source_ids"] for span in row["passages"]] for row in rows] == [
        [],
        [],
        [],
        [[2]],
    ]


def test_finds_edited_passage_when_all_seeds_first_occur_in_shorter_fragments(spark):
    # The edited copies are synthetic.
    passage = make_unique_words("whole", 55)
    long_passage = make_unique_words("long", 404)
    fragments = [passage[:45], passage[10:]] * 6 + [
        long_passage[i : i + 30] for i in range(0, 400, 20)
    ]
    texts = [
        [*make_unique_words(n, 20), *words, *make_unique_words(-n - 1, 20)]
        for n, words in enumerate(fragments)
    ]
    edited = ["new" if i % 8 == 7 else word for i, word in enumerate(long_passage)]
    rows = run_cut_repeats(
        spark,
        [*texts, passage, long_passage, [*passage[:27], "new", *passage[28:]], edited],
    )
    assert not any(row["passages"] for row in rows[:-2])
    assert [(row["text"], row["passages"][0]["source_ids"]) for row in rows[-2:]] == [
        ("", [len(texts)]),
        ("", [len(texts) + 1]),
    ]


def test_pages_sharing_a_template_are_not_fetched_pairwise(spark, monkeypatch):
    # The pages are synthetic. The body of the last one shares no seed with any other page.
    header = make_unique_words("head", 14)
    footer = make_unique_words("foot", 14)
    pair_counts = []
    original_fetch = passages._source_blocks
    pages = [[*header, *make_unique_words(n, 30), *footer] for n in range(120)]
    edited = [
        "new" if 14 <= i < 44 and i % 4 == 2 else word
        for i, word in enumerate(pages[77])
    ]

    def count_and_fetch(required_blocks, docs):
        pair_counts.append(
            required_blocks.select("doc_id", "source_id").distinct().count()
        )
        return original_fetch(required_blocks, docs)

    monkeypatch.setattr(passages, "_source_blocks", count_and_fetch)
    monkeypatch.setattr(passages, "TILE_SIDE", 25)
    rows = run_cut_repeats(spark, [*pages, edited])
    assert not any(row["passages"] for row in rows[:-1])
    assert (rows[-1]["text"], rows[-1]["passages"][0]["source_ids"]) == ("", [77])
    assert max(pair_counts) <= len(rows)


def test_fully_removes_passages_with_evenly_spaced_edits(spark):
    # The edited copies are synthetic.
    sources = [
        make_unique_words(name, count)
        for name, count in zip("abcde", (404, 54, 71, 44, 50))
    ]
    copies = [
        ["new" if i % 8 == 7 else word for i, word in enumerate(sources[0])],
        ["new" if i % 5 == 4 else word for i, word in enumerate(sources[1])],
        [word for i, word in enumerate(sources[2]) if i % 6 != 5],
        [word for i in range(0, 44, 4) for word in ("new", *sources[3][i : i + 4])][1:],
        ["new" if i % 5 == 2 else word for i, word in enumerate(sources[4])],
    ]
    rows = run_cut_repeats(
        spark,
        [
            *(
                [*make_unique_words(n, 100), *source]
                for n, source in enumerate(sources)
            ),
            *copies,
        ],
    )
    assert [row["passages"] for row in rows[:5]] == [[]] * 5
    assert [row["text"] for row in rows[5:]] == [""] * 5


def test_removes_every_exact_duplicate_window_in_shuffled_phrases(spark, as_if_large):
    rng = random.Random(0)
    phrases = [make_unique_words(f"p{i}", rng.randint(5, 35)) for i in range(9)]
    texts = [
        sum(rng.choices([*phrases, make_unique_words(n, 40)], k=6), [])
        for n in range(150)
    ]
    seen, duplicate_count = set(), 0
    for words, row in zip(texts, run_cut_repeats(spark, texts)):
        text, doc_windows = " ".join(words), set()
        for pos in range(len(words) - 49):
            doc_windows.add(window := " ".join(words[pos : pos + 50]))
            start = len(text) - len(" ".join(words[pos:]))
            if window in seen:
                duplicate_count += 1
                assert any(
                    s["start"] <= start <= s["end"] - len(window)
                    for s in row["passages"]
                )
        seen |= doc_windows
        assert all(
            word in row["text"]
            for word in words
            if word.endswith("w20") and word[0] != "p"
        )
    assert duplicate_count > 1_000


def test_handles_edge_case_rows(spark):
    text = " ".join(make_unique_words(0, 60))
    long_text = " ".join(make_unique_words(1, 150_000))
    spam = "buy " * 20_000
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
    ]
    rows += [(5, long_text), (6, f"head {long_text} tail"), (7, spam), (8, spam)]
    assert collect_sorted_tuples(
        passages.remove_repeated_passages(corpus(spark, rows)), "doc_id", "text"
    ) == [
        *((None, text), (1, text), (1, text), (2, ""), (2, ""), (3, None), (4, "")),
        *((5, long_text), (6, "head  tail"), (7, spam), (8, " ")),
    ]
    assert passages.remove_repeated_passages(corpus(spark, [])).isEmpty()


def test_skips_chaining_for_texts_sharing_only_boilerplate(monkeypatch):
    chain_calls = []
    monkeypatch.setattr(
        passages, "chains", lambda matches: chain_calls.append(matches) or []
    )
    boilerplate = make_unique_words("stock", 14)
    text, *others = (
        " ".join([*boilerplate, *make_unique_words(n, 30), *boilerplate])
        for n in range(40)
    )
    blocks = [
        {"source_id": n, "block": 0, "words": source}
        for n, source in enumerate([*others, text])
    ]
    passages._Aligner(50, 0.8).search_further(
        [text], pa.array([None]), pa.array([blocks])
    )
    assert len(chain_calls) == 1


@pytest.mark.parametrize("identity", [0.6, 0.8, 0.9, 1])
def test_alignable_filter_keeps_all_unedited_words(identity):
    rng = random.Random(0)
    for _ in range(300):
        length = rng.randint(50, 70)
        pairs = [
            (word, word) for word in rng.choices(range(rng.choice([9, 999])), k=length)
        ]
        for pos in rng.sample(range(length), int(round(length * (1 - identity), 6))):
            word, new_word = pairs[pos][0], rng.randrange(999)
            edits = [(word, new_word)], [(word, None)], [pairs[pos], (None, new_word)]
            pairs[pos : pos + 1] = rng.choice(edits)
        sides = [[pair for pair in pairs if pair[side] is not None] for side in (0, 1)]
        words = [
            np.array([pair[side] for pair in sides[side]], np.uint64) for side in (0, 1)
        ]
        for side in (0, 1):
            is_alignable = chaining.alignable(
                words[side], words[1 - side], identity, 50
            )
            assert is_alignable[[left == right for left, right in sides[side]]].all()


@pytest.mark.parametrize("identity", [0.6, 0.8, 0.9, 1])
def test_candidate_filter_keeps_true_source(identity):
    rng = random.Random(0)
    for _ in range(300):
        text = rng.choices(range(rng.choice([9, 999])), k=rng.randint(50, 70))
        source, edit_count = list(text), int(round(len(text) * (1 - identity), 6))
        for pos in sorted(
            rng.sample(range(2, len(text) - 2), edit_count), reverse=True
        ):
            source[pos : pos + 1] = rng.choice([[], [1000], [1000, text[pos]]])
        texts = [
            np.array(words, np.uint64) for words in (text, source, range(2000, 2060))
        ]
        tables = chaining.build_overlap_index(texts, np.array([1, 2]))(0, [0, 1])
        is_target = np.arange(len(text)) == rng.randrange(len(text))
        assert chaining.spanning(
            *tables, (6, 44), is_target, identity, 50
        ).tolist() == [True, False]


@settings(deadline=None, database=None, max_examples=500)
@given(WORDS, WORDS, st.integers(0, 6))
def test_aligned_prefixes_stay_within_extension_bounds(text, source, allowed_edits):
    args = tuple(text), tuple(source), allowed_edits
    for words, edits in chaining._aligned_prefixes(*args):
        assert any(
            words <= max_words and edits >= min_edits
            for max_words, min_edits in chaining._extension_bounds(*args)
        )


def make_boilerplate_texts(count):
    """Build synthetic texts from short phrases, each of which first appears as its own text."""
    rng = random.Random(0)
    phrases = [make_unique_words(f"p{i}", 7) for i in range(40)]
    return [*phrases, *(sum(rng.sample(phrases, 30), []) for _ in range(count))]


def test_cuts_are_joined_per_document_not_per_phrase_pair(spark, monkeypatch):
    texts = make_boilerplate_texts(4)
    df_class = type(spark.range(0))
    row_counts = []
    original_join = df_class.join

    def count_and_join(df, other, *args):
        if other.columns == ["doc_id", "cuts"]:
            row_counts.append(df.count())
        return original_join(df, other, *args)

    monkeypatch.setattr(df_class, "join", count_and_join)
    assert not any(row["passages"] for row in run_cut_repeats(spark, texts))
    assert 0 < max(row_counts) <= len(texts)


def test_adjacent_blocks_are_fetched_together(spark):
    words = make_unique_words("long", 2000)
    block_size = seeding.BLOCK_WORDS
    spans = [(1, 0, 2 * block_size, 20 * block_size), (2, 0, 0, 5), (2, 0, 1990, 2100)]
    spans = spark.createDataFrame(
        spans, "doc_id long, source_id long, first int, beyond int"
    )
    required_blocks = passages._required_blocks(spans, 0)
    fetched = collect_dicts(
        passages._source_blocks(required_blocks, corpus(spark, [(0, " ".join(words))]))
    )
    assert {
        row["doc_id"]: "".join(block["words"] for block in row["blocks"]).split()
        for row in fetched
    } == {
        1: words[2 * block_size : 21 * block_size],
        2: words[:block_size] + words[31 * block_size :],
    }
    assert required_blocks.count() == 6


def test_repeated_seeds_match_naive_search_with_skewed_bucket(spark):
    # The spam is synthetic.
    texts = [
        *make_boilerplate_texts(3),
        ["buy"] * 3000,
        [*make_unique_words(0, 70), *["buy"] * 3000],
    ]
    docs = corpus(spark, reversed(list(enumerate(map(" ".join, texts))))).coalesce(1)
    first_seen = {}
    anchors = set()
    pieces = defaultdict(list)
    shared_counts = Counter()
    for doc_id, words in enumerate(texts):
        kmers, _ = shingles(
            split_words([" ".join(words)], build_whitespace_alphabet()),
            seeding.SEED_WORDS,
        )
        for pos in seeding.minimizers(kmers).tolist():
            if (first := first_seen.setdefault(int(kmers[pos]), (doc_id, pos))) != (
                doc_id,
                pos,
            ):
                anchors.add((doc_id, *first, pos))
        for pos, skip in product(range(len(words) - 5), (0, 1)):
            tail = min(pos + 4 + skip, len(words) - 2)
            seed = (*words[pos : pos + 4], *words[tail : tail + 2])
            source_id, source_pos = first_seen.setdefault(seed, (doc_id, pos))
            if source_id < doc_id:
                pieces[doc_id, source_id, source_pos // 64, pos // 64].append(pos)
                shared_counts[doc_id, source_id] += 1
    rows = collect_dicts(
        seeding.find_repeated_seeds(docs, seeding.choose_seed_shape(50, 0.8))
    )

    def flatten(column):
        return sorted(
            (row["doc_id"], *item.values()) for row in rows for item in row[column]
        )

    assert flatten("anchors") == sorted(anchors)
    assert flatten("pieces") == sorted(
        (*key[:3], positions[0], positions[-1] + 6, shared_counts[key[:2]])
        for key, positions in pieces.items()
    )


def test_hot_seed_is_processed_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(seeding, "_REPEAT_BYTES_AT_ONCE", 1)
    batches, bucket = [], np.zeros(100, np.uint32)
    for ids in np.arange(2000)[::-1].reshape(-1, 100):
        seeds = seeding._Seeds(np.zeros(100, np.uint64), ids, np.zeros(100, np.int32))
        batches += seeding._pack_records(
            seeds, bucket, seeding._flag_repeats(seeds, bucket, 4)
        )
    chunks = list(
        seeding._iter_bucket_chunks([pa.concat_batches(batches).sort_by("are_repeats")])
    )
    hits = [seeding._dense_hits(seeds, processed) for _, seeds, processed in chunks]
    assert max(len(seeds.ids) for _, seeds, _ in chunks) < 120
    assert sorted(
        pair
        for chunk_hits in hits
        for pair in zip(chunk_hits.ids, chunk_hits.source_ids)
    ) == [(doc_id, 0) for doc_id in range(1, 2000)]
