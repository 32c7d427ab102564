"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a run of Unicode letters and marks. Its features are its character n-grams, its affixes
and its language in the lexicon. Corpora only have document-level labels, so transition weights are
learned from synthetic code-switched sequences spliced from documents in all languages.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    make_valid_utf8,
    map_from_arrays,
    struct,
    substring,
    when,
)

from doclake.functions.arrays import ColumnOrName, column
from doclake.llm.crf import Batch, forward_backward, scatter_add, train
from doclake.llm.rows import deterministic_uniform, pack_rows, unpack_rows
from doclake.llm.tasks import to_list_array, to_struct_array, map_texts
from doclake.llm.words import (
    TokenizedTexts,
    odd_multipliers,
    counts_to_offsets,
    concat_ranges,
    split_words,
)

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 2_000
EXCERPT_CHARS = 1_000
MIN_SCORE = 0.65
CHAIN_WORDS = 256

_NGRAM_SIZES = (1, 2, 3)
_AFFIX_LENGTHS = (3, 4)
_MIN_LEXICON_COUNT = 3
_MAX_SPLICE_WORDS = 40
_TRAINING_CHAIN_WORDS = 64
_TRAINING_BATCH_WORDS = 2_048
_MIN_TRAINING_BATCHES = 100

_RESULT_TYPE = """struct<
    lang_pred string, score double, segments array<struct<lang string, start int, end int>>>"""


class LanguageModel(NamedTuple):
    """A fitted language identification model. Its size is bounded by the training sample size."""

    languages: tuple[str, ...]
    lexicon: (
        pd.Series
    )  # word hash -> index of the language in which the word occurs most often
    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray


def fit(
    labeled_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Takes a stratified sample of at most ``sample_documents`` documents, split evenly across
    languages, and reads ``excerpt_chars`` characters from a random offset in each. Sampling is based
    on the text hash, so duplicates count once and the model does not depend on row order.
    """
    valid_df = labeled_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    valid_df = valid_df.where(col("lang").isNotNull() & _has_letter("text"))
    lang_counts = dict(valid_df.groupBy("lang").count().take(sample_documents + 1))
    if len(lang_counts) > sample_documents:
        raise ValueError("there are more languages than sample_documents")
    quota = sample_documents // max(len(lang_counts), 1)

    # Oversample by 2x to allow for duplicates, then fill each quota with the lowest random values.
    sampling_rates = map_from_arrays(
        lit(list(lang_counts)).cast("array<string>"),
        lit([quota / count for count in lang_counts.values()]).cast("array<double>"),
    )
    max_offset = greatest(F.length("text") - excerpt_chars, lit(0))
    start = (deterministic_uniform(1, "text") * max_offset).cast("int") + 1
    sample = (
        valid_df.withColumn(
            "turn", deterministic_uniform(0, "text") / sampling_rates[col("lang")]
        )
        .where(col("turn") < 2)
        .select("turn", "lang", substring("text", start, excerpt_chars).alias("text"))
        .distinct()
        .orderBy("turn", "lang")
        .take(sample_documents)
    )
    return fit_texts([row.text for row in sample], [row.lang for row in sample])


def fit_texts(texts: Sequence[str], langs: Sequence[str]) -> LanguageModel:
    """Train a model on in-memory texts and their language labels."""
    languages, text_labels = np.unique(np.array(langs, object), return_inverse=True)
    words = split_words(texts, _letter_alphabet())
    labels = text_labels.repeat(np.diff(words.bounds))
    word_counts = (
        pd.DataFrame({"word": words.hashes, "label": labels})
        .groupby(["word", "label"])
        .size()
    )
    frequent_words = (
        word_counts[word_counts >= _MIN_LEXICON_COUNT]
        .sort_values(kind="stable")
        .reset_index()
    )
    lexicon = frequent_words.drop_duplicates("word", keep="last").set_index("word")[
        "label"
    ]

    word_ids, feature_word_ids, feature_keys = _extract_features(words, lexicon)
    order = np.argsort(feature_word_ids, kind="stable")
    feature_ids, unique_keys = pd.factorize(feature_keys[order])
    feature_counts = np.bincount(feature_word_ids)
    feature_offsets = counts_to_offsets(feature_counts)

    def generate_batches() -> Iterator[Batch]:
        for indices in _spliced_batches(len(labels)):
            sizes = feature_counts[word_ids[indices]]
            yield Batch(
                owners=np.arange(len(indices)).repeat(sizes),
                features=feature_ids[
                    concat_ranges(feature_offsets[word_ids[indices]], sizes)
                ],
                labels=labels[indices],
                bounds=np.append(
                    np.arange(0, len(indices), _TRAINING_CHAIN_WORDS), len(indices)
                ),
            )

    weights, transitions = train(generate_batches(), len(languages), len(unique_keys))
    return LanguageModel(
        tuple(languages), lexicon, pd.Index(unique_keys), weights, transitions
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns, computed from ``text`` only.

    The score is the expected fraction of words in the predicted language; words with no known
    features count toward no language. Ties are broken by language name. Segments are maximal runs
    of words with the same most likely label, given as code point offsets with an exclusive end.

    Texts are never truncated: all words are labeled, in evenly sized chains of at most
    ``CHAIN_WORDS``. Texts that are null, empty or have no letters get ``und`` with score 0, as do
    all texts if the model had no training data. Preserves all rows, including duplicates, and does
    not shuffle.
    """
    prediction = col("found")
    return unpack_rows(
        pack_rows(docs, found=_language_prediction("text", model)),
        {
            "lang_pred": prediction.lang_pred,
            "score": prediction.score,
            "segments": prediction.segments,
        },
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose predicted language has a score of at least ``min_score``.

    A model with no training data cannot score texts, so every row containing a letter is kept.
    """
    docs_with_letters = docs.where(_has_letter("text"))
    if not model.languages:
        return docs_with_letters
    return docs_with_letters.where(
        _language_prediction("text", model).score >= min_score
    )


def _has_letter(text: ColumnOrName) -> Column:
    return column(text).rlike(r"\p{L}")


def _language_prediction(text: ColumnOrName, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_TYPE)

    def make_predictor() -> Callable[[list[str]], pa.Array]:
        alphabet = _letter_alphabet()
        return lambda texts: _predict_batch(split_words(texts, alphabet), model)

    return map_texts(
        make_predictor, _RESULT_TYPE, when(_has_letter(text), column(text))
    )


def _predict_batch(words: TokenizedTexts, model: LanguageModel) -> pa.StructArray:
    word_ids, feature_word_ids, feature_keys = _extract_features(words, model.lexicon)
    feature_ids = model.features.get_indexer(feature_keys)
    feature_word_ids = feature_word_ids[feature_ids >= 0]
    feature_ids = feature_ids[feature_ids >= 0]
    vocab_size = word_ids.max(initial=-1) + 1
    scores = scatter_add(feature_word_ids, model.weights, feature_ids, vocab_size).take(
        word_ids, axis=1
    )
    posteriors, _ = forward_backward(
        scores, model.transitions, _chain_bounds(words.bounds)
    )

    word_counts = np.diff(words.bounds)
    text_ids = np.arange(len(word_counts)).repeat(word_counts)
    known_words = np.flatnonzero(
        np.bincount(feature_word_ids, minlength=vocab_size)[word_ids]
    )
    shares = scatter_add(
        text_ids[known_words], posteriors, known_words, len(word_counts)
    ) / np.maximum(word_counts, 1)
    lang_names = pa.array([*model.languages, UNDETERMINED])

    labels = posteriors.argmax(axis=0)
    first_words = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(text_ids, prepend=-1)
    )
    last_words = np.append(first_words, len(labels))[1:] - 1
    text_offsets = words.origins[text_ids[first_words]]
    segments = to_struct_array(
        lang=lang_names.take(labels[first_words]),
        start=words.starts[first_words] - text_offsets,
        end=words.ends[last_words] - text_offsets,
    )
    return to_struct_array(
        lang_pred=lang_names.take(
            np.where(word_counts > 0, shares.argmax(axis=0), len(model.languages))
        ),
        score=shares.max(axis=0).clip(0, 1),
        segments=to_list_array(segments, np.searchsorted(first_words, words.bounds)),
    )


def _extract_features(
    words: TokenizedTexts, lexicon: pd.Series
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's vocabulary ID, plus parallel arrays of vocabulary IDs and feature keys."""
    word_ids, unique_hashes = pd.factorize(words.hashes)
    vocab_ids = np.arange(len(unique_hashes))
    representatives = np.empty_like(vocab_ids)
    representatives[word_ids] = np.arange(len(word_ids))
    starts = words.starts[representatives]
    ends = words.ends[representatives]
    prefix_salt, suffix_salt, lexicon_salt, *multipliers = odd_multipliers(
        3 + max(_NGRAM_SIZES + _AFFIX_LENGTHS)
    )

    def hash_ngrams(positions: np.ndarray, length: int) -> np.ndarray:
        return sum(
            words.symbols[i:].take(positions) * multipliers[i] for i in range(length)
        )

    pairs = []
    for length in _NGRAM_SIZES:
        padding = int(length > 1)
        counts = ends - starts + 2 * padding - length + 1
        pairs.append(
            (
                vocab_ids.repeat(counts),
                hash_ngrams(concat_ranges(starts - padding, counts), length) + length,
            )
        )
    for length in _AFFIX_LENGTHS:
        long_words = np.flatnonzero(ends - starts > length)
        pairs.append(
            (long_words, hash_ngrams(starts[long_words], length) + prefix_salt)
        )
        pairs.append(
            (long_words, hash_ngrams(ends[long_words] - length, length) + suffix_salt)
        )
    lexicon_indices = lexicon.index.get_indexer(unique_hashes)
    lexicon_words = np.flatnonzero(lexicon_indices >= 0)
    pairs.append(
        (
            lexicon_words,
            lexicon.to_numpy(np.uint64)[lexicon_indices[lexicon_words]] + lexicon_salt,
        )
    )
    return word_ids, *map(np.concatenate, zip(*pairs))


def _letter_alphabet() -> np.ndarray:
    """Build a lowercase lookup table for letters and marks, scanning Unicode planes 0 to 3."""
    alphabet = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = [
        char
        for char in map(chr, range(0x40000))
        if unicodedata.category(char)[0] in "LM"
    ]
    alphabet[list(map(ord, letters))] = [ord(char.lower()[0]) for char in letters]
    return alphabet


def _chain_bounds(text_bounds: np.ndarray) -> np.ndarray:
    word_counts = np.diff(text_bounds)
    chain_counts = -(-word_counts // CHAIN_WORDS)
    text_ids = np.arange(len(word_counts)).repeat(chain_counts)
    offsets = (
        concat_ranges(np.zeros_like(chain_counts), chain_counts)
        * word_counts[text_ids]
        // chain_counts[text_ids]
    )
    return np.append(text_bounds[text_ids] + offsets, text_bounds[-1])


def _spliced_batches(num_words: int) -> Iterator[np.ndarray]:
    """Yield batches of word indices. Each epoch splits the sample into short, shuffled spans."""
    rng, num_batches = np.random.default_rng(0), 0
    while num_words and num_batches < _MIN_TRAINING_BATCHES:
        span_bounds = counts_to_offsets(
            rng.integers(1, _MAX_SPLICE_WORDS + 1, num_words)
        )
        span_bounds = np.append(span_bounds[span_bounds < num_words], num_words)
        order = rng.permutation(len(span_bounds) - 1)
        word_indices = concat_ranges(span_bounds[order], np.diff(span_bounds)[order])
        for start in range(0, num_words, _TRAINING_BATCH_WORDS):
            num_batches += 1
            yield word_indices[start : start + _TRAINING_BATCH_WORDS]
