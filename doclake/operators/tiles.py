"""Filtered top-k search that avoids a cross join of queries and chunks.

Queries and entries are cogrouped by join key. Each key's rows are split into tiles of bounded
size, however skewed the data. A task scores one tile, by matrix multiplication or with an inverted
index, and returns only each query's top k. A final ranking merges the results of all tiles.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from doclake.relational.joins import StoredLookup
from doclake.relational.keyed import repartition_across_tasks
from doclake.scratch import materialize_with_metric

# A full tile of vectors has a score matrix of 32 MB.
ENTRIES_PER_TILE = 8192
QUESTIONS_PER_TILE = 512
SCORE_DECIMALS = 6

_QUESTION_FIELDS = (
    "query_id",
    "k",
    "business_unit",
    "doc_type",
    "effective_from",
    "effective_to",
)
_ENTRY_FIELDS = ("chunk_id", "business_unit", "doc_type", "effective_date")
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.string()), ("chunk_id", pa.string()), ("score", pa.float64())]
)
# Scores that differ by more than this cannot tie after rounding.
_TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS

# Per query in a tile: its k and a boolean mask of the entries that pass its filters.
_QueryConstraints = Iterator[tuple[int, np.ndarray]]
# Per query: ascending row indices of candidates (a superset of its top k) and their scores.
_Candidates = Iterator[tuple[np.ndarray, np.ndarray]]


class Scorer(NamedTuple):
    """The input columns for scoring, and a function that yields each query's candidates in a tile.

    A scorer that builds no score matrix can scale up the queries and entries per tile. Each side
    is replicated once per bucket of the other side, so larger tiles shuffle less data.
    """

    question_columns: tuple[str, ...]
    entry_columns: tuple[str, ...]
    contenders: Callable[[pa.Table, pa.Table, _QueryConstraints], _Candidates]
    question_multiple: int = 1
    entry_multiple: int = 1


class _Postings(NamedTuple):
    """A term's posting list: ascending entry row indices, their weights and the maximum weight."""

    rows: np.ndarray
    weights: np.ndarray
    peak: float


def find_top_k_matches(
    searches: DataFrame, entries: DataFrame, join_keys: Sequence[str], scorer: Scorer
) -> DataFrame:
    """Return ``query_id``, ``hit_rank``, ``chunk_id`` and ``score`` for each search's top ``k``.

    A search is scored against the entries that match its ``join_keys`` and one of its ``levels``,
    and pass its business unit, type and date filters. ``entries`` is read twice, so it should be
    materialized.
    """
    join_keys = [*join_keys, "sensitivity_level"]
    searches, max_k = materialize_with_metric(
        searches.filter(col("k") > 0)
        .withColumn("sensitivity_level", explode("levels"))
        .select(*join_keys, *_QUESTION_FIELDS, *scorer.question_columns),
        F.max("k"),
    )
    entries = entries.select(*join_keys, *_ENTRY_FIELDS, *scorer.entry_columns)

    def count_buckets(df: DataFrame, bucket_size: int, count_col: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            ceil(count("*") / bucket_size).alias(count_col)
        )

    shard_counts = count_buckets(
        entries, ENTRIES_PER_TILE * scorer.entry_multiple, "shard"
    )
    batch_counts = count_buckets(
        searches, QUESTIONS_PER_TILE * scorer.question_multiple, "batch"
    )
    tile_grid = StoredLookup(shard_counts.join(batch_counts, join_keys), join_keys)

    def group_by_tile(
        df: DataFrame, id_col: str, bucket_col: str, other_bucket_col: str
    ) -> GroupedData:
        """Hash each row into one bucket and replicate it across all buckets of the other side."""
        return (
            df.withColumn(bucket_col, pmod(xxhash64(id_col), col(bucket_col)))
            .withColumn(
                other_bucket_col, explode(sequence(lit(0), col(other_bucket_col) - 1))
            )
            .groupBy(*join_keys, "shard", "batch")
        )

    def search_tile(questions: pa.Table, candidates: pa.Table) -> pa.Table:
        return _score_tile(questions, candidates, scorer)

    hits = (
        group_by_tile(
            repartition_across_tasks(tile_grid.join(searches, by="query_id")),
            "query_id",
            "batch",
            "shard",
        )
        .cogroup(
            group_by_tile(
                tile_grid.join(entries, by="chunk_id"), "chunk_id", "shard", "batch"
            )
        )
        .applyInArrow(search_tile, "query_id string, chunk_id string, score double")
    )
    # A constant rank limit lets each task drop its excess hits before the shuffle.
    ranked_hits = with_rank(hits).filter(col("hit_rank") <= (max_k or 0))
    return filter_top_k(ranked_hits, searches).select(
        "query_id", "hit_rank", "chunk_id", "score"
    )


def with_rank(hits: DataFrame) -> DataFrame:
    """Add a 1-based ``hit_rank`` per query, ordered by descending score, then by ``chunk_id``."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "chunk_id")
    return hits.withColumn("hit_rank", row_number().over(rank_window))


def filter_top_k(ranked_hits: DataFrame, searches: DataFrame) -> DataFrame:
    k_per_query = searches.select("query_id", "k").distinct()
    return (
        ranked_hits.join(k_per_query, "query_id")
        .filter(col("hit_rank") <= col("k"))
        .drop("k")
    )


def l2_normalize(vector_column: pa.ChunkedArray) -> np.ndarray:
    """Scale finite, nonzero vectors to unit length.

    Dividing by the maximum absolute value first keeps the squares from overflowing or underflowing.
    """
    vectors = pc.list_flatten(vector_column).to_numpy().reshape(len(vector_column), -1)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _score_tile(questions: pa.Table, entries: pa.Table, scorer: Scorer) -> pa.Table:
    if not questions.num_rows or not entries.num_rows:
        return _HITS_SCHEMA.empty_table()
    entries = entries.sort_by("chunk_id")
    get_mask = _build_filter_mask_fn(entries)
    question_rows = questions.select(_QUESTION_FIELDS).to_pylist()
    constraints = ((question["k"], get_mask(question)) for question in question_rows)
    hit_indices, scores = [], []
    for question, (row_indices, raw_scores) in zip(
        question_rows, scorer.contenders(questions, entries, constraints)
    ):
        rounded_scores = _round_scores(raw_scores)
        top_indices = _top_k_indices(rounded_scores, question["k"])
        hit_indices.append(row_indices[top_indices])
        scores.append(rounded_scores[top_indices])
    query_indices = np.arange(len(question_rows)).repeat(list(map(len, hit_indices)))
    columns = [
        questions["query_id"].take(query_indices),
        entries["chunk_id"].take(np.concatenate(hit_indices)),
    ]
    return pa.table([*columns, np.concatenate(scores)], schema=_HITS_SCHEMA)


def _build_filter_mask_fn(entries: pa.Table) -> Callable[[dict], np.ndarray]:
    """Return a function that maps a query to a boolean mask of the entries passing its filters."""
    filters = {
        "business_unit": (pc.equal, "business_unit"),
        "doc_type": (pc.equal, "doc_type"),
        "effective_from": (pc.greater_equal, "effective_date"),
        "effective_to": (pc.less_equal, "effective_date"),
    }

    @cache
    def compute_mask(name: str, value: object) -> np.ndarray:
        if value is None:
            return np.ones(entries.num_rows, bool)
        compare, field = filters[name]
        return compare(entries[field], value).fill_null(False).to_numpy()

    return lambda question: np.logical_and.reduce(
        [compute_mask(name, question[name]) for name in filters]
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values, breaking ties by lowest index."""
    if k >= len(values):
        return np.arange(len(values))
    candidates = np.flatnonzero(values >= np.partition(values, -k)[-k])
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _round_scores(scores: np.ndarray) -> np.ndarray:
    """Round half away from zero, as in SQL. Adding 0.0 normalizes negative zero."""
    scale = 10**SCORE_DECIMALS
    return np.trunc(scores * scale + np.copysign(0.5, scores)) / scale + 0.0


def _score_cosine(
    questions: pa.Table, entries: pa.Table, demands: _QueryConstraints
) -> _Candidates:
    similarities = (
        l2_normalize(questions["question_vector"])
        @ l2_normalize(entries["embedding_vector"]).T
    )
    for scores, (_, filter_mask) in zip(similarities, demands):
        row_indices = np.flatnonzero(filter_mask & ~np.isnan(scores))
        yield row_indices, scores[row_indices]


def _score_sparse_dot_product(
    questions: pa.Table, entries: pa.Table, demands: _QueryConstraints
) -> _Candidates:
    """Sum the products of positive term weights, in term order so identical texts tie exactly."""
    terms = pc.list_flatten(questions["terms"])
    vocabulary = terms.unique().sort()
    inverted_index = _build_postings(entries, vocabulary)
    term_ids = pc.index_in(terms, vocabulary).to_numpy()
    weights = pc.list_flatten(questions["weights"]).to_numpy()
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(questions["terms"]).to_numpy())
    )
    for (start, end), (k, filter_mask) in zip(pairwise(offsets), demands):
        query_weights = dict(
            zip(term_ids[start:end].tolist(), weights[start:end].tolist())
        )
        query_terms = [
            (query_weights[term_id], inverted_index[term_id])
            for term_id in sorted(query_weights)
            if term_id in inverted_index
        ]
        row_indices = _prune_with_maxscore(query_terms, k, filter_mask)
        scores = np.zeros(len(row_indices))
        for weight, postings in query_terms:
            positions = postings.rows.searchsorted(row_indices, "right") - 1
            scores += (
                weight
                * postings.weights[positions]
                * (postings.rows[positions] == row_indices)
            )
        yield row_indices, scores


def _build_postings(entries: pa.Table, vocabulary: pa.Array) -> dict[int, _Postings]:
    """Build a posting list for each term that occurs in ``entries``, keyed by vocabulary index."""
    term_ids = (
        pc.index_in(pc.list_flatten(entries["terms"]), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    sort_order = np.argsort(term_ids, kind="stable")
    offsets = np.searchsorted(term_ids[sort_order], np.arange(len(vocabulary) + 1))
    row_indices = pc.list_parent_indices(entries["terms"]).to_numpy()[sort_order]
    weights = pc.list_flatten(entries["weights"]).to_numpy()[sort_order]
    return {
        term_id: _Postings(
            row_indices[start:end], weights[start:end], float(weights[start:end].max())
        )
        for term_id, (start, end) in enumerate(pairwise(offsets))
        if start < end
    }


def _prune_with_maxscore(
    query_terms: list[tuple[float, _Postings]], k: int, filter_mask: np.ndarray
) -> np.ndarray:
    """Return the filtered entries that may be in the top ``k`` (MaxScore; Turtle and Flood, 1995).

    Terms are accumulated in descending order of their score upper bound. Once the remaining terms
    can add little to a score that ``k`` entries have reached, their long posting lists are skipped.
    """
    partial_scores = np.zeros(len(filter_mask))
    threshold = 0.0
    remaining_bound = (
        sum(weight * postings.peak for weight, postings in query_terms) + _TIE_MARGIN
    )
    for weight, postings in sorted(
        query_terms, key=lambda term: -term[0] * term[1].peak
    ):
        updated_scores = partial_scores[postings.rows] + weight * postings.weights
        partial_scores[postings.rows] = updated_scores
        remaining_bound -= weight * postings.peak
        if (
            len(
                above_threshold := updated_scores[
                    (updated_scores > threshold) & filter_mask[postings.rows]
                ]
            )
            >= k
        ):
            threshold = np.partition(above_threshold, -k)[-k]
        if 3 * remaining_bound < threshold:
            break
    return np.flatnonzero(
        (partial_scores > max(threshold - remaining_bound, 0)) & filter_mask
    )


COSINE_SCORER = Scorer(("question_vector",), ("embedding_vector",), _score_cosine)
TERM_WEIGHT_SCORER = Scorer(
    ("terms", "weights"),
    ("terms", "weights"),
    _score_sparse_dot_product,
    question_multiple=128,
    entry_multiple=4,
)
