"""Streaming Viterbi tokenization over a vocabulary of subword pieces.

The search consumes one character at a time. It tracks a window of the boundaries at which a
partially matched piece starts, bounded by the length of the longest piece. Every final path passes
through one of these boundaries, so once their backpointer paths all start with the same piece, its
token ids are emitted and everything up to its end is discarded.

The remaining state depends only on the pending characters, so each state transition (a *step*) is
computed once and cached. If no piece crosses the start of a word, all paths converge there, and all
words can be processed together as a vectorized batch.
"""

from array import array
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from doclake.llm.tasks import to_list_array
from doclake.llm.words import counts_to_offsets, concat_ranges

SPACE = "▁"
REMEMBERED_STEPS = 400_000

# A step maps (boundary, character) to (next boundary, emitted token ids). Each pair is packed into
# one integer, with the boundary index in the high bits.
_SHIFT = 32
_LOW_MASK = (1 << _SHIFT) - 1
_END_OF_WORD = 0x110000
_RECENT_STEPS = 1_000_003
_NEIGHBOUR_CACHE_SIZE = 20_000
_FEW_WORDS = 16
_UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """A subword vocabulary. Scores are log-probabilities, or merge priorities if ``by_merges``."""

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    by_merges: bool
    unknown_id: int
    byte_ids: tuple[
        int, ...
    ]  # empty unless the model uses byte fallback for unknown characters


class _Boundary:
    """A lattice node at the end of the pending characters, with a backpointer to its best path."""

    __slots__ = ("back", "piece", "score", "opening", "window")

    def __init__(
        self, back: "_Boundary | None" = None, piece: str = "", score: float = 0
    ) -> None:
        self.back = back
        self.piece = piece
        self.score = score
        self.opening = back and back.opening or piece
        self.window: tuple[
            _Boundary | str, ...
        ] = ()  # flat (start, prefix) per partial match


class StreamingViterbi:
    """Tokenizes normalized text into subword pieces.

    With log-probabilities, the best path has the highest total score. BPE merge priorities are not
    additive, so a path is instead valid if applying BPE to each pair of adjacent pieces reproduces
    that pair. Exactly one path is valid: the result of applying BPE to the whole text (Berglund and
    van der Merwe, "Formalizing BPE Tokenization", 2023).
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._unfinished = {
            piece[:end] for piece in vocabulary.ids for end in range(1, len(piece))
        }
        # Intern these strings so that cached boundaries share them instead of holding copies.
        self._spellings = {text: text for text in (*self._unfinished, *vocabulary.ids)}
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._spans_words = any(
            SPACE in piece.lstrip(SPACE) for piece in vocabulary.ids
        )
        self._recent = np.empty((_RECENT_STEPS, 2), np.int64)
        self._slots = memoryview(self._recent.ravel())
        self._forget()

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._step_count > REMEMBERED_STEPS:
            self._forget()
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        text_starts = counts_to_offsets(list(map(len, texts)))
        is_space = chars == ord(SPACE)
        is_split = np.zeros(len(chars) + 1, bool)
        is_split[1:-1] = is_space[1:] & ~is_space[:-1] & (not self._spans_words)
        is_split[text_starts] = True
        splits = np.flatnonzero(is_split)
        word_starts = splits + np.arange(len(splits))

        outputs = self._stream(
            np.insert(chars, splits[1:], _END_OF_WORD), word_starts[:-1]
        )
        output_offsets = np.array(self._output_bounds)
        counts = np.diff(output_offsets)[outputs]
        ids = np.array(self._output_ids)[concat_ranges(output_offsets[outputs], counts)]
        return to_list_array(
            ids,
            counts_to_offsets(counts)[
                word_starts[np.searchsorted(splits, text_starts)]
            ],
        )

    def _forget(self) -> None:
        self._boundaries = [_Boundary()]
        self._output_ids, self._output_bounds = array("i"), array("q", [0])
        self._outputs: dict[tuple[int, ...], int] = {}
        self._neighbours: dict[tuple[str, ...], bool] = {}
        self._displaced: dict[int, int] = {}
        self._step_count = 0
        self._recent.fill(-1)

    def _stream(self, chars: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Scan from each position to the end of its word; return each character's output index."""
        outputs = np.empty(len(chars), np.int64)
        states = np.zeros_like(positions)
        while len(positions) > _FEW_WORDS:
            current_chars = chars[positions]
            outcomes = self._outcomes(states | current_chars)
            outputs[positions] = outcomes & _LOW_MASK
            is_active = current_chars != _END_OF_WORD
            positions = positions[is_active] + 1
            states = outcomes[is_active] & ~_LOW_MASK
        word_ends = np.flatnonzero(chars == _END_OF_WORD) + 1
        for start, outcome in zip(positions.tolist(), states.tolist()):
            remaining = chars[
                start : word_ends[np.searchsorted(word_ends, start, "right")]
            ]
            for position, char in enumerate(remaining.tolist(), start):
                outcome = self._outcome(outcome & ~_LOW_MASK | char)
                outputs[position] = outcome & _LOW_MASK
        return outputs

    def _outcomes(self, steps: np.ndarray) -> np.ndarray:
        """Look up a batch of steps in the direct-mapped cache, resolving any misses."""
        cached_steps, outcomes = self._recent.take(steps % _RECENT_STEPS, axis=0).T
        misses = np.flatnonzero(cached_steps != steps)
        unique_steps, inverse = np.unique(steps[misses], return_inverse=True)
        resolved = np.fromiter(map(self._outcome, unique_steps.tolist()), np.int64)
        outcomes[misses] = resolved[inverse]
        return outcomes

    def _outcome(self, step: int) -> int:
        """Look up or compute one step. Only steps evicted from their slot go in the overflow map."""
        slots = self._slots
        index = 2 * (step % _RECENT_STEPS)
        if slots[index] != step:
            outcome = (
                self._displaced.pop(step)
                if step in self._displaced
                else self._learn(step)
            )
            if slots[index] >= 0:
                self._displaced[slots[index]] = slots[index + 1]
            slots[index], slots[index + 1] = step, outcome
        return slots[index + 1]

    def _learn(self, step: int) -> int:
        state, ids = self._advance(self._boundaries[step >> _SHIFT], step & _LOW_MASK)
        if ids not in self._outputs:
            self._outputs[ids] = len(self._outputs)
            self._output_ids.extend(ids)
            self._output_bounds.append(len(self._output_ids))
        self._step_count += 1
        return state | self._outputs[ids]

    def _advance(
        self, boundary: _Boundary, code_point: int
    ) -> tuple[int, tuple[int, ...]]:
        """Consume one character and return the next state and the emitted token ids."""
        if code_point == _END_OF_WORD:
            return 0, tuple(chain.from_iterable(map(self._ids, _backtrack(boundary))))
        char = chr(code_point)
        extended = (
            self._spellings.get(prefix + char) for prefix in boundary.window[1::2]
        )
        arcs = [*zip(boundary.window[::2], extended), (boundary, char)]
        complete_arcs = [
            arc for arc in arcs[:-1] if arc[1] in self._vocabulary.ids
        ] + arcs[-1:]
        next_boundary = (
            self._merged(complete_arcs)
            if self._vocabulary.by_merges
            else self._likeliest(complete_arcs)
        )
        next_boundary.window = sum(
            (arc for arc in arcs if arc[1] in self._unfinished), ()
        )
        if any(
            start.opening != next_boundary.opening
            for start in next_boundary.window[::2]
        ):
            self._boundaries.append(next_boundary)
            return len(self._boundaries) - 1 << _SHIFT, ()

        first_piece, *remaining = _backtrack(next_boundary)
        ids, outcome = list(self._ids(first_piece)), 0
        for char in "".join(remaining):
            outcome = self._outcome(outcome & ~_LOW_MASK | ord(char))
            output = outcome & _LOW_MASK
            ids += self._output_ids[
                self._output_bounds[output] : self._output_bounds[output + 1]
            ]
        return outcome & ~_LOW_MASK, tuple(ids)

    def _likeliest(self, arcs: list[tuple[_Boundary, str]]) -> _Boundary:
        scores = self._vocabulary.scores
        path_scores = [
            start.score + scores.get(piece, self._unknown_score)
            for start, piece in arcs
        ]
        best_score = max(path_scores)
        return _Boundary(*arcs[path_scores.index(best_score)], best_score)

    def _merged(self, arcs: list[tuple[_Boundary, str]]) -> _Boundary:
        if len(self._neighbours) > _NEIGHBOUR_CACHE_SIZE:
            self._neighbours.clear()
        for start, piece in arcs[:-1]:
            pair = (start.piece, piece) if start.piece else (piece,)
            if pair not in self._neighbours:
                self._neighbours[pair] = (
                    _apply_bpe_merges("".join(pair), self._vocabulary.scores) == pair
                )
            if self._neighbours[pair]:
                return _Boundary(start, piece)
        return _Boundary(*arcs[-1])

    def _ids(self, piece: str) -> tuple[int, ...]:
        vocabulary = self._vocabulary
        if piece in vocabulary.ids or not vocabulary.byte_ids:
            return (vocabulary.ids.get(piece, vocabulary.unknown_id),)
        return tuple(vocabulary.byte_ids[byte] for byte in piece.encode())


def _backtrack(boundary: _Boundary) -> list[str]:
    pieces = []
    while boundary.back:
        pieces.append(boundary.piece)
        boundary = boundary.back
    return pieces[::-1]


def _apply_bpe_merges(text: str, priorities: Mapping[str, float]) -> tuple[str, ...]:
    """Repeatedly merge the highest-priority adjacent pair, choosing the leftmost on ties."""
    symbols, no_merge = list(text), float("-inf")
    while len(symbols) > 1:
        pair_priorities = [
            priorities.get(left + right, no_merge) for left, right in pairwise(symbols)
        ]
        if (best := max(pair_priorities)) == no_merge:
            break
        index = pair_priorities.index(best)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return tuple(symbols)
