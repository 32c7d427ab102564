"""Vectorized word tokenization and shingling for batches of texts, using 64-bit hashes."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SHINGLE_WORDS = 5

_ASCII_SPACES = " \t\n\v\f\r"
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts. Positions index into ``symbols``, the concatenated texts."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    origins: np.ndarray  # start offset of each text in ``symbols``
    bounds: np.ndarray  # the words of text i are bounds[i]:bounds[i + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def odd_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(count)) | np.uint64(1)


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_whitespace_alphabet() -> np.ndarray:
    """Build a code point lookup table that splits on ASCII whitespace and lowercases A-Z."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet[list(map(ord, _ASCII_SPACES))] = 0
    return alphabet


def split_words(texts: Sequence[str], alphabet: np.ndarray) -> TokenizedTexts:
    """Find and hash all words. ``alphabet`` maps code points to symbols, with 0 for delimiters."""
    joined = "\n".join(["", *texts, ""])
    symbols = alphabet.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
    is_word_char = symbols != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]

    # Weight each symbol by its position in the word. Trailing delimiters are 0 and add nothing.
    segment_starts = np.concatenate([[0], starts])
    lengths = np.diff(segment_starts, append=len(symbols))
    weighted = odd_multipliers(lengths.max()).take(
        concat_ranges(np.zeros_like(segment_starts), lengths)
    )
    weighted *= symbols
    hashes = mix64(np.add.reduceat(weighted, segment_starts)[1:])

    text_offsets = counts_to_offsets([len(text) + 1 for text in texts]) + 1
    return TokenizedTexts(
        symbols,
        starts,
        ends,
        hashes,
        text_offsets[:-1],
        np.searchsorted(starts, text_offsets),
    )


def shingles(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in order, and each text's offset into them.

    A text shorter than ``width`` yields one shingle of all its words; one with no words yields none.
    """
    word_counts = np.diff(words.bounds)
    padded_starts = words.bounds[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(1 + len(words.hashes) + width * len(word_counts), np.uint64)
    padded[concat_ranges(padded_starts + 1, word_counts)] = words.hashes

    # Polynomial hash by doubling: each bit of the width doubles the window; a set bit adds a word.
    sums = unigram_terms = padded[1:] * np.uint64(_HASH_BASE)
    window_size = 1
    for bit in f"{width:b}"[1:]:
        sums = sums[:-window_size] + sums[window_size:] * np.uint64(
            pow(_HASH_BASE, window_size, 1 << 64)
        )
        window_size *= 2
        if bit == "1":
            sums = sums[:-1] + unigram_terms[window_size:] * np.uint64(
                pow(_HASH_BASE, window_size, 1 << 64)
            )
            window_size += 1
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(sums[concat_ranges(padded_starts, shingle_counts)]), counts_to_offsets(
        shingle_counts
    )


def compute_shingle_sets(
    texts: Sequence[str], alphabet: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    hashes, offsets = shingles(split_words(texts, alphabet), width)
    return [
        _sorted_unique(text_hashes) for text_hashes in np.split(hashes, offsets[1:-1])
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
