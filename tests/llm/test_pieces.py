"""Test that streaming Viterbi token IDs match ``sentencepiece`` and decode back to the input."""

import os
import random
import string
import sys
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from doclake.llm import viterbi
from doclake.llm.pieces import DEFAULT_MODEL, Tokenizer
from doclake.llm.viterbi import StreamingViterbi, Vocabulary
from tests.llm.support import corpus, has_extras, table
from tests.support import collect_dicts, values

TEXT_FRAGMENTS = [
    "the",
    "ing",
    "tion",
    " ",
    "   ",
    "\n",
    "aaa",
    "-",
    "==",
    "é",
    "梦",
    "🙂",
    "<s>",
    "0",
    "\0",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def package(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def search():
    return StreamingViterbi(Tokenizer().vocabulary())


def encode_text(search, text):
    return search.encode([text])[0].as_py()


@settings(max_examples=400, deadline=None, database=None)
@given(text=TEXTS)
def test_bpe_encoding_matches_sentencepiece(search, package, text):
    assert encode_text(search, package.normalize(text)) == package.encode(text)


@settings(max_examples=200, deadline=None, database=None)
@given(
    scores=st.dictionaries(st.text("ab▁", min_size=2, max_size=4), st.integers(-9, -1)),
    text=st.text("ab▁", max_size=40),
)
def test_encoding_is_a_maximum_likelihood_path(scores, text):
    scores = scores | {"a": -4, "b": -5, "▁": -3}
    pieces = list(scores)
    vocabulary = Vocabulary(
        dict(zip(pieces, range(len(pieces)))), scores, False, -1, ()
    )
    path = [
        pieces[token_id] for token_id in encode_text(StreamingViterbi(vocabulary), text)
    ]
    best_scores = [0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[start] + scores.get(text[start:end], -999)
                for start in range(end)
            )
        )
    assert "".join(path) == text and sum(map(scores.get, path)) == best_scores[-1]


def test_batch_encoding_matches_sentencepiece_under_cache_eviction(
    package, monkeypatch
):
    monkeypatch.setattr(viterbi, "REMEMBERED_STEPS", 7)
    monkeypatch.setattr(viterbi, "_RECENT_STEPS", 11)
    encoder = StreamingViterbi(Tokenizer().vocabulary())
    rng = random.Random(0)
    for _ in range(3):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40)))
            for _ in range(300)
        ]
        assert encoder.encode(
            list(map(package.normalize, texts))
        ).to_pylist() == package.encode(texts)


def test_step_cache_allocates_few_objects(package):
    encoder = StreamingViterbi(Tokenizer().vocabulary())
    rng = random.Random(0)
    text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(20_000)
    )
    encode_text(encoder, "warm")
    blocks_before = sys.getallocatedblocks()
    encoded = encoder.encode([package.normalize(text)])
    assert sys.getallocatedblocks() - blocks_before < len(text)
    assert encoded.to_pylist() == [package.encode(text)]


def test_edge_case_rows_round_trip(spark, package):
    texts = [
        None,
        "",
        " ",
        "  two\n\tlines ",
        "</s> 🙂\0",
        "x" * 200_000,
        "many words " * 150_000,
    ]
    tokenizer = Tokenizer()
    encoded_df = tokenizer.tokenize(
        corpus(spark, [*enumerate(texts), (None, "again"), (None, "again")])
    )
    rows = collect_dicts(encoded_df.withColumn("back", tokenizer.decode("token_ids")))
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row["token_ids"] == package.encode(row["text"] or "")
        assert row["n_tokens"] == len(row["token_ids"]) and has_extras(row)
        assert row["back"] == (row["text"] or "")
    assert tokenizer.tokenize(corpus(spark, [])).isEmpty()


def test_decode_handles_null_control_and_invalid_ids(spark, package):
    hello_ids = package.encode("hello")
    lead_byte_id = package.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, 99_999],
        [*hello_ids, lead_byte_id],
    ]
    decoded_df = table(spark, "ids array<int>", zip(id_lists)).select(
        Tokenizer().decode("ids").alias("text")
    )
    assert values(decoded_df, "text") == [None, "", "hello", "hello ⁇  ⁇ ", "hello�"]


def test_unigram_model_without_byte_fallback(spark, model_path, tmp_path):
    # Synthetic model: the supplied pieces with random scores, so no two paths tie.
    model = ModelProto.FromString(model_path.read_bytes())
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    del model.pieces[3:259]
    for piece, score in zip(
        model.pieces, np.random.default_rng(0).uniform(-12, -3, 32_000)
    ):
        piece.score = score
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    text = "Regulatory documents describe obligations\n\n\U000e0100 and controls."
    (row,) = collect_dicts(Tokenizer(str(path)).tokenize(corpus(spark, [(1, text)])))
    assert row["token_ids"] == SentencePieceProcessor(model_file=str(path)).encode(text)
