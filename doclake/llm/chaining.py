"""Collinear chaining (Abouelhoda and Ohlebusch, 2005) and alignment of two word sequences.

The sequences are the *text*, which is searched for matching passages, and an earlier *source*.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

GAP_COST = 0.08
MAX_GAP_EDITS = 20

_MAX_DROP_EDITS = 4
_ROUNDING_TOLERANCE = 1e-3
# Caching pays off for texts with repeated lines, where many matches share the same context.
_SIDE_CACHE_SIZE = 1024
_NO_PREDECESSOR = (float("-inf"), -1)
_OUT_OF_BOUNDS = -2


class Match(NamedTuple):
    """A run of words that matches exactly in both sequences."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A text span aligned to the source with ``edits`` insertions, deletions and substitutions."""

    start: int
    end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / (self.end - self.start)


class _PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int) -> None:
        self._tree = [_NO_PREDECESSOR] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        while index < len(self._tree) and self._tree[index] < value:
            self._tree[index] = value
            index += index & -index

    def best(self, index: int) -> tuple[float, int]:
        result = _NO_PREDECESSOR
        while index:
            result = max(result, self._tree[index])
            index &= index - 1
        return result


def alignable(
    words: np.ndarray,
    other: np.ndarray,
    min_identity: float,
    min_words: int,
    seams: Sequence = (),
) -> np.ndarray:
    """Return a mask of the hashed words that could match in a long enough alignment with ``other``.

    Each word missing from ``other`` counts as one edit, and each additional missing bigram as half
    an edit. This is a lower bound on the edits, whichever side is the source. Alignments cannot
    cross ``seams``, the offsets in ``words`` at which a new sequence starts.
    """
    shared_idx = np.flatnonzero(_is_in(words, other))
    min_matches = math.ceil(min_words * min_identity - _ROUNDING_TOLERANCE)
    mask = np.zeros(len(words), bool)
    if len(shared_idx) < min_matches:
        return mask
    skipped = np.diff(shared_idx) - 1
    is_missing_bigram = ~_is_in(_pair_hashes(words[shared_idx]), _pair_hashes(other))
    edits = np.where(skipped > 0, skipped, is_missing_bigram / 2)
    edits[np.diff(np.searchsorted(seams, shared_idx, "right")) > 0] = len(shared_idx)
    # Each matched word adds this much to a span's edit budget, which the span must not exceed.
    budget = (1 - min_identity) / min_identity
    ranks = np.arange(len(shared_idx))
    excess = np.append(0, np.cumsum(edits)) - budget * ranks
    ends = np.searchsorted(
        np.minimum.accumulate(excess[::-1])[::-1], excess + budget + _ROUNDING_TOLERANCE
    )
    mask[shared_idx] = (
        np.maximum.accumulate(ends * (ends - ranks >= min_matches)) > ranks
    )
    return mask


def build_overlap_index(
    texts: Sequence[np.ndarray], source_indices: np.ndarray
) -> Callable:
    """Index the hashed words of ``texts``, treating the texts at ``source_indices`` as sources.

    Returns a lookup function that takes a text index and positions in ``source_indices``. It gives
    two boolean tables: which of those sources contain each of the text's words, and which contain
    each of its bigrams.
    """

    def build_table(
        sequences: Sequence[np.ndarray],
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        _, inverse, counts = np.unique(
            np.concatenate(sequences), return_inverse=True, return_counts=True
        )
        # Hashes that occur only once all map to row 0, which is False for every source.
        row_ids = np.cumsum(counts > 1) * (counts > 1)
        rows = np.split(row_ids[inverse], np.cumsum(list(map(len, sequences)))[:-1])
        table = np.zeros((row_ids.max(initial=0) + 1, len(source_indices)), bool)
        for col, source_idx in enumerate(source_indices):
            table[rows[source_idx], col] = True
        table[0] = False
        return table, rows

    tables = build_table(texts), build_table(list(map(_pair_hashes, texts)))
    return lambda text, cols: [table[rows[text]][:, cols] for table, rows in tables]


def spanning(
    has_word: np.ndarray,
    has_pair: np.ndarray,
    gap: tuple[int, int],
    is_wanted: np.ndarray,
    min_identity: float,
    min_words: int,
) -> np.ndarray:
    """Return a mask of the sources that could align across ``gap`` and cover an ``is_wanted`` word.

    The tables come from ``build_overlap_index``. As in ``alignable``, the edit count is a lower
    bound.
    """
    if len(has_word) < min_words:
        return np.zeros(has_word.shape[1], bool)
    gains = has_word - float(min_identity)
    gains[1:] -= (has_word[1:] & has_word[:-1] & ~has_pair) / 2
    prefix_sums = np.cumsum(gains, axis=0)
    # An alignment starts with one matching bigram and ends with another.
    prefix_min = np.minimum.accumulate(
        np.where(has_pair, prefix_sums[:-1], np.inf), axis=0
    )
    positions = np.arange(len(has_word))
    last_wanted = np.maximum.accumulate(np.where(is_wanted, positions, -1))
    latest_start = np.minimum(
        np.minimum(positions + 1 - min_words, last_wanted), gap[0] - 1
    )
    end_positions = np.flatnonzero((latest_start >= 0) & (positions >= gap[1]))
    slack = (
        prefix_sums[end_positions]
        - prefix_min[latest_start[end_positions]]
        + (1 - min_identity)
    )
    return (has_pair[end_positions - 1] & (slack >= -_ROUNDING_TOLERANCE)).any(axis=0)


def _pair_hashes(words: np.ndarray) -> np.ndarray:
    return words[:-1] * np.uint64(3) + words[1:]


def _is_in(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    if not len(reference):
        return np.zeros(len(values), bool)
    sorted_reference = np.sort(reference)
    return (
        sorted_reference.take(sorted_reference.searchsorted(values), mode="clip")
        == values
    )


def chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition the matches into collinear chains, highest-scoring chain first.

    A chain's score is its number of matched words minus ``GAP_COST`` for each word skipped in
    either sequence. The gap cost separates into one term per match, so finding the best predecessor
    is a prefix maximum query.
    """
    if len(matches) == 1:
        return [list(matches)]
    indices = range(len(matches))
    ends = [
        (start + length, source_start + length)
        for start, source_start, length in matches
    ]
    source_ends = sorted({source_end for _, source_end in ends})
    pending = sorted(indices, key=lambda idx: -ends[idx][0])
    tree = _PrefixMaxTree(len(source_ends))
    scores = {}
    predecessors = {}
    for idx in sorted(indices, key=matches.__getitem__):
        start, source_start, length = matches[idx]
        while ends[pending[-1]][0] <= start:
            end, source_end = ends[ended_idx := pending.pop()]
            adjusted_score = scores[ended_idx] + GAP_COST * (end + source_end)
            tree.offer(
                bisect_right(source_ends, source_end), (adjusted_score, ended_idx)
            )
        adjusted_score, prev_idx = tree.best(bisect_right(source_ends, source_start))
        gain = adjusted_score - GAP_COST * (start + source_start)
        scores[idx], predecessors[idx] = (
            (length + gain, prev_idx) if gain > 0 else (length, None)
        )

    result = []
    for idx in sorted(indices, key=lambda idx: -scores[idx]):
        chain = []
        while idx in predecessors:
            chain.append(matches[idx])
            idx = predecessors.pop(idx)
        if chain:
            result.append(chain[::-1])
    return result


def align_chain(
    chain: Sequence[Match],
    text: Sequence[int],
    source: Sequence[int],
    min_identity: float,
    min_words: int = 0,
) -> Iterator[Alignment]:
    """Align a chain's gaps, split at the worst until ``min_identity`` is met, and extend the ends.

    Alignments still shorter than ``min_words`` are widened to that length if the identity
    threshold allows it.
    """
    gap_edits = [
        edit_distance(
            text[left.end : right.start], source[left.source_end : right.source_start]
        )
        for left, right in pairwise(chain)
    ]
    # This per-edit penalty keeps every extension at or above min_identity.
    edit_cost = 1 / (1 - min_identity) if min_identity < 1 else len(text) + 1
    segments = [(0, len(gap_edits))]
    while segments:
        first, last = segments.pop()
        head, tail, inner_edits = chain[first], chain[last], gap_edits[first:last]
        core = Alignment(head.start, tail.end, sum(inner_edits))
        if (
            max_edits := max(inner_edits, default=0)
        ) > MAX_GAP_EDITS or core.identity < min_identity:
            splits = [
                first + i for i, edits in enumerate(inner_edits) if edits == max_edits
            ]
            segments += zip([first, *(split + 1 for split in splits)], [*splits, last])
            continue
        left_len, left_edits = _extend(
            text, source, head.start - 1, head.source_start - 1, -1, edit_cost
        )
        right_len, right_edits = _extend(
            text, source, tail.end, tail.source_end, 1, edit_cost
        )
        alignment = Alignment(
            core.start - left_len,
            core.end + right_len,
            core.edits + left_edits + right_edits,
        )
        if alignment.end - alignment.start < min_words:
            candidates = _widen_alignment(
                core, head, tail, text, source, min_identity, min_words
            )
            alignment = max(
                candidates, key=lambda other: other.identity, default=alignment
            )
        yield alignment


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    if left == right:
        return 0
    match_masks: dict[int, int] = {}
    for i, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(left)) - 1
    v_pos, v_neg = full_mask, 0
    for word in right:
        match_mask = match_masks.get(word, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def _extend(
    text: Sequence[int],
    source: Sequence[int],
    pos: int,
    source_pos: int,
    step: int,
    edit_cost: float,
) -> tuple[int, int]:
    """Return the length (in text words) and edit count of the best extension in one direction.

    Uses greedy X-drop extension (Zhang et al., 2000): for each edit count, track the furthest point
    on each diagonal and prune points that score too far below the best.
    """
    remaining = len(text) - pos if step > 0 else pos + 1
    source_remaining = len(source) - source_pos if step > 0 else source_pos + 1
    length = 0
    limit = min(remaining, source_remaining)
    while (
        length < limit
        and text[pos + step * length] == source[source_pos + step * length]
    ):
        length += 1
    text_window = _lookahead_words(text, pos + step * length, step, edit_cost)
    source_window = _lookahead_words(
        source, source_pos + step * length, step, edit_cost
    )
    if set(pairwise(text_window)).isdisjoint(pairwise(source_window)):
        return length, 0
    best = (0, 0)
    best_score = 0.0
    edits = 0
    frontier = {0: length}
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, length in frontier.items():
            limit = min(remaining, source_remaining - diagonal)
            shifted_pos = source_pos + step * diagonal
            while (
                length < limit
                and text[pos + step * length] == source[shifted_pos + step * length]
            ):
                length += 1
            score = length - edit_cost * edits
            if length > limit or score < best_score - edit_cost * _MAX_DROP_EDITS:
                continue
            if score > best_score:
                best, best_score = (length, edits), score
            for next_diagonal, next_length in (
                (diagonal, length + 1),
                (diagonal - 1, length + 1),
                (diagonal + 1, length),
            ):
                if next_length > next_frontier.get(next_diagonal, -1):
                    next_frontier[next_diagonal] = next_length
        frontier, edits = next_frontier, edits + 1
    return best


def _widen_alignment(
    core: Alignment,
    head: Match,
    tail: Match,
    text: Sequence[int],
    source: Sequence[int],
    min_identity: float,
    min_words: int,
) -> Iterator[Alignment]:
    """Yield the extensions of a short ``core`` that meet ``min_words`` and ``min_identity``."""
    max_edits = math.ceil(min_words * (1 - min_identity)) + 1
    margin = min_words - (core.end - core.start) + max_edits
    start = max(head.start - margin, 0)
    source_start = max(head.source_start - margin, 0)
    text_window = text[start : tail.end + margin]
    source_window = source[source_start : tail.source_end + margin]
    # An edit breaks at most two bigrams, so counting shared bigrams cheaply rejects most cores.
    text_counts = _pair_counts(tuple(text_window))
    source_counts = _pair_counts(tuple(source_window))
    num_shared = sum(
        min(text_counts[pair], source_counts[pair])
        for pair in text_counts.keys() & source_counts.keys()
    )
    if num_shared < min_words - 1 - 2 * max_edits:
        return
    left = (
        text[start : head.start][::-1],
        source[source_start : head.source_start][::-1],
    )
    right = (
        text[tail.end : tail.end + margin],
        source[tail.source_end : tail.source_end + margin],
    )
    sides = [tuple(map(tuple, side)) for side in (left, right)]

    def combine_extensions(
        lefts: list[tuple[int, int]], rights: list[tuple[int, int]]
    ) -> Iterator[Alignment]:
        for (left_len, left_edits), (right_len, right_edits) in product(lefts, rights):
            start = core.start - left_len
            end = core.end + right_len
            if end - start >= min_words:
                candidate = Alignment(start, end, core.edits + left_edits + right_edits)
                if candidate.identity >= min_identity:
                    yield candidate

    if any(
        combine_extensions(*(_extension_bounds(*side, max_edits) for side in sides))
    ):
        yield from combine_extensions(
            *(_aligned_prefixes(*side, max_edits) for side in sides)
        )


@lru_cache(_SIDE_CACHE_SIZE)
def _pair_counts(words: tuple) -> Counter:
    return Counter(pairwise(words))


@lru_cache(_SIDE_CACHE_SIZE)
def _extension_bounds(
    text: tuple, source: tuple, allowed: int
) -> list[tuple[int, int]]:
    """Return cheap, optimistic ``(length, edits)`` bounds on the results of ``_aligned_prefixes``.

    Each word outside the longest common subsequence (LCS) counts as an edit. The LCS is computed
    with a bit-parallel algorithm (Hyyrö, 2004).
    """
    match_masks: dict[int, int] = {}
    for i, word in enumerate(source):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    full_mask = unmatched = (1 << len(source)) - 1
    max_lengths, edits, prev_mask = {0: 1}, 0, 0
    for length, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        carry_sum = unmatched + (matched := unmatched & match_mask)
        if carry_sum <= full_mask and (edits := edits + 1) > allowed:
            break
        if prev_mask << 1 & match_mask:
            max_lengths[edits] = length
        unmatched = (carry_sum | unmatched - matched) & full_mask
        prev_mask = match_mask
    return [(length, edits) for edits, length in max_lengths.items()]


@lru_cache(_SIDE_CACHE_SIZE)
def _aligned_prefixes(
    text: tuple, source: tuple, allowed: int
) -> list[tuple[int, int]]:
    """Return ``(length, edits)`` for the longest aligned prefixes that end in a matching bigram.

    Each prefix is longer than all those with fewer edits.
    """
    prefixes = []
    longest = -1
    frontier = [0]
    text_len = len(text)
    source_len = len(source)
    for edits in range(allowed + 1):
        furthest, prev_longest = [_OUT_OF_BOUNDS] * 2, longest
        for diagonal, start in enumerate(frontier, -edits):
            length = start
            limit = (
                text_len if text_len + diagonal < source_len else source_len - diagonal
            )
            if not 0 <= length <= limit:
                furthest.append(_OUT_OF_BOUNDS)
                continue
            while length < limit and text[length] == source[length + diagonal]:
                length += 1
            if length > longest and (length - start >= 2 or not edits):
                longest = length
            furthest.append(length)
        if longest > prev_longest:
            prefixes.append((longest, edits))
        furthest += [_OUT_OF_BOUNDS] * 2
        frontier = [
            below if below > (best := same if same > above else above) else best + 1
            for below, same, above in zip(furthest, furthest[1:], furthest[2:])
        ]
    return prefixes


def _lookahead_words(
    words: Sequence[int], pos: int, step: int, edit_cost: float
) -> Sequence[int]:
    """Return the words an extension could reach with only single-word matches between edits."""
    window_size = 2 * math.ceil(edit_cost * _MAX_DROP_EDITS / (edit_cost - 2)) + 4
    return (
        words[pos : pos + window_size]
        if step > 0
        else words[max(pos - window_size, 0) : pos + 1]
    )
