"""Clusters near-duplicate documents using locality-sensitive hashing (LSH) on SetSketch registers.

1. Documents with identical shingle sets are deduplicated, with the smallest ID as representative.
2. Representatives that match on a band of registers share a bucket. Within bounded-size tiles, a
   joint maximum likelihood estimate selects candidate pairs, each only in its first matching band.
3. Candidates are verified on the full sets, and the resulting edges form connected components.

A large bucket is first searched block by block, with its first member replicated to every block as
a pivot. This connects a large cluster of near duplicates in linear time. Members that remain
unconnected are then compared exhaustively, skipping pairs within the bucket's largest component,
documents that share too few registers with other components, and documents with too many unique
shingles. The number of neighbors or candidates is therefore never capped.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from doclake.llm.rows import pack_rows, unpack_rows, join_texts
from doclake.llm.setsketch import (
    REGISTER_TYPE,
    REGISTERS,
    estimate_jaccard_mle,
    compute_sketches,
)
from doclake.llm.tasks import (
    to_list_array,
    over_groups,
    map_texts,
    slice_by_size,
    text_slices,
)
from doclake.llm.tiles import TILE_KEY, assign_block, in_tiles
from doclake.llm.words import (
    SHINGLE_WORDS,
    counts_to_offsets,
    concat_ranges,
    compute_shingle_sets,
    build_whitespace_alphabet,
)
from doclake.relational.graph import connected_components
from doclake.relational.joins import StoredLookup, salted_join
from doclake.scratch import materialize, materialize_with_metric

THRESHOLD = 0.75
MISS_RATE = 1e-5
BLOCK_DOCUMENTS = 256
SHINGLES_PER_BLOCK = 2_000_000

_ESTIMATE_SLACK = 5.2  # standard errors
_PAIR_BATCH_SIZE = 1 << 14
_SET_DEDUP_KEYS = ["set_hash", "sketch_hash"]

_Counts = Column | np.ndarray | int


class _SearchConfig(NamedTuple):
    threshold: Fraction
    width: int

    @property
    def band_size(self) -> int:
        """Largest band size whose false negative rate at the threshold is within ``MISS_RATE``."""
        sizes = range(1, REGISTERS + 1)
        miss_rates = {
            size: (1 - float(self.threshold) ** size) ** (REGISTERS // size)
            for size in sizes
        }
        return max((size for size in sizes if miss_rates[size] <= MISS_RATE), default=1)

    @property
    def least_estimate(self) -> float:
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / REGISTERS)
        return self.threshold - _ESTIMATE_SLACK * std_error


def components(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    A document's shingle set is its distinct n-grams of ``shingle_size`` words, or one shingle of all
    its words if it is shorter. Words are split on ASCII whitespace, and only A to Z are lowercased.
    Documents are linked if their Jaccard similarity is at least ``threshold``. There are no false
    positives, and a pair exactly at the threshold is missed with probability below ``MISS_RATE``.
    Each component is identified by its smallest ``doc_id``, which is the document that is kept.

    Texts are never truncated. Null, empty and blank texts are never linked. Rows with a null ID are
    never linked and are always kept. Duplicate rows count once and get the same result. If an ID
    has several texts, its near-duplicate links are verified against the maximum text in sort order.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    search = _SearchConfig(Fraction(threshold).limit_denominator(10_000), shingle_size)
    sketches = materialize(
        docs.select("doc_id", _sketch_column(shingle_size).alias("sketch"))
        .select("doc_id", "sketch.*")
        .withColumn("sketch_hash", xxhash64("registers"))
    )
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representatives = materialize(
        sketches.filter(is_comparable)
        .groupBy(*_SET_DEDUP_KEYS, "n_shingles", "registers")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    labels = (
        _with_component(
            representatives, _find_component_roots(representatives, docs, search)
        )
        .filter((col("copies") > 1) | (col("component") != col("doc_id")))
        .select(*_SET_DEDUP_KEYS, "copies", "component")
    )
    joined = salted_join(
        sketches,
        materialize(labels),
        _SET_DEDUP_KEYS,
        "left",
        by="doc_id",
        counted="copies",
    )
    component_id = coalesce(when(is_comparable, col("component")), "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def keep_one(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the documents that ``components`` marks as kept, unchanged, with one row per ID."""
    duplicate_ids = materialize(
        components(docs, threshold, shingle_size)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    rows = pack_rows(docs, doc_id=col("doc_id"))
    unique_rows = StoredLookup(duplicate_ids.select("doc_id"), "doc_id").not_matching(
        rows
    )
    duplicate_rows = StoredLookup(
        duplicate_ids.filter("kept").select("doc_id"), "doc_id"
    ).matching(rows)
    deduped_rows = duplicate_rows.groupBy("doc_id").agg(
        max_by("row", struct("row.text")).alias("row")
    )
    return unpack_rows(unique_rows.unionByName(deduped_rows), {})


def _sketch_column(shingle_size: int) -> Column:
    def make_sketcher() -> Callable[[list[str]], list[tuple]]:
        alphabet = build_whitespace_alphabet()

        def sketch_batch(texts: list[str]) -> list[tuple]:
            shingle_sets = compute_shingle_sets(texts, alphabet, shingle_size)
            return [
                (len(hashes), int(hashes.view(np.int64).sum()), registers.tobytes())
                for hashes, registers in zip(
                    shingle_sets, compute_sketches(shingle_sets)
                )
            ]

        return sketch_batch

    return map_texts(
        make_sketcher,
        "struct<n_shingles long, set_hash long, registers binary>",
        "text",
    )


def _slice_registers(first: int | Column, count: int) -> Column:
    register_bytes = REGISTER_TYPE.itemsize
    return substring(
        "registers", lit(first) * register_bytes + 1, count * register_bytes
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _find_component_roots(
    representatives: DataFrame, docs: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Return ``(node, root)`` for each representative connected to one with a smaller ID."""
    members, max_blocks = materialize_with_metric(
        _bucket_members(representatives, search), F.max("blocks")
    )
    assigned_blocks = when(
        col("doc_id") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(array(assign_block("doc_id", col("blocks"))))
    diagonal_tiles = members.withColumn("block", explode(assigned_blocks)).withColumns(
        {"low": col("block"), "high": col("block"), "component": col("doc_id")}
    )
    roots = connected_components(_find_links(diagonal_tiles, docs, search))
    if (max_blocks or 0) <= 1:
        return roots
    large_bucket_members = materialize(
        _with_component(members.filter(col("blocks") > 1), roots)
    )
    candidates = materialize(
        large_bucket_members.join(
            _prune_by_shared_registers(large_bucket_members, search),
            "doc_id",
            "left_semi",
        )
    )
    remaining_tiles = in_tiles(
        _prune_by_unique_shingles(candidates, docs, search),
        "doc_id",
        "component",
        _member_load(),
    )
    new_edges, num_new_edges = materialize_with_metric(
        _find_links(remaining_tiles, docs, search), F.count("*")
    )
    return connected_components(new_edges.union(roots)) if num_new_edges else roots


def _member_load() -> Column:
    """Return the fraction of a block's capacity that one member uses."""
    return greatest(lit(1 / BLOCK_DOCUMENTS), col("n_shingles") / SHINGLES_PER_BLOCK)


def _bucket_members(representatives: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, with their registers."""
    band_size, band = search.band_size, col("band")
    banded = representatives.withColumn(
        "band", explode(lit(list(range(REGISTERS // band_size))))
    ).withColumn(
        "bucket", xxhash64(band, _slice_registers(band * band_size, band_size))
    )
    buckets = materialize(
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("pivot"),
            ceil(F.sum(_member_load())).cast("int").alias("blocks"),
        )
        .filter(col("size") > 1)
    )
    members = salted_join(
        banded.select("bucket", "band", "doc_id"),
        buckets,
        "bucket",
        by="doc_id",
        counted="size",
    )
    return members.join(
        representatives.select("doc_id", "n_shingles", "registers"), "doc_id"
    )


def _prune_by_shared_registers(members: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the members that share enough register values with other components.

    This prunes, in linear time, the many documents that only have a passage in common.
    """
    index = col("index")
    register_values = (
        members.select("doc_id", "component", "registers")
        .distinct()
        .withColumn("index", explode(lit(list(range(REGISTERS)))))
        .select(
            "doc_id",
            "component",
            xxhash64(index, _slice_registers(index, 1)).alias("value"),
        )
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared_values = materialize(
        register_values.groupBy("value")
        .agg(F.count("*").alias("uses"), is_shared)
        .filter("is_shared")
    )
    return (
        salted_join(
            register_values,
            shared_values,
            "value",
            "left_semi",
            by="doc_id",
            counted="uses",
        )
        .groupBy("doc_id")
        .count()
        .filter(col("count") >= search.least_estimate * REGISTERS)
    )


def _prune_by_unique_shingles(
    members: DataFrame, docs: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Drop members with too many unique shingles to match any other member of their bucket.

    Pages generated from one template fill a bucket with many components and are too similar to
    prune by registers. A shingle unique to one document is in all of its unions and none of its
    intersections, so counting them gives an exact upper bound on similarity in linear time.
    """
    fragmented_buckets, num_fragmented = materialize_with_metric(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("crowd"), count_distinct("component").alias("components")
        )
        .filter(col("components") > BLOCK_DOCUMENTS),
        F.count("*"),
    )
    if not num_fragmented:
        return members
    fragmented_members, other_members = (
        salted_join(
            members, fragmented_buckets, "bucket", how, by="doc_id", counted="crowd"
        )
        for how in ("left_semi", "left_anti")
    )
    texts = join_texts(
        materialize(fragmented_members.select("doc_id").distinct()), docs
    )
    unique_counts = materialize(
        fragmented_members.join(
            _count_unique_shingles(texts, search.width), "doc_id", "left"
        ).fillna({"own": 0})
    )
    bucket_stats = materialize(
        unique_counts.groupBy("bucket").agg(
            F.count("*").alias("crowd"), F.min("own").alias("fewest")
        )
    )
    set_size = col("n_shingles")
    return materialize(
        salted_join(unique_counts, bucket_stats, "bucket", by="doc_id", counted="crowd")
        .filter(
            _meets_threshold(set_size - col("own"), set_size + col("fewest"), search)
        )
        .select(members.columns)
        .unionByName(other_members)
    )


def _count_unique_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Count each document's shingles that occur in no other text, omitting documents with none."""

    def make_shingler() -> Callable[[list[str]], pa.Array]:
        alphabet = build_whitespace_alphabet()

        def shingle_batch(batch: list[str]) -> pa.Array:
            shingle_sets = compute_shingle_sets(batch, alphabet, shingle_size)
            return to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                counts_to_offsets(list(map(len, shingle_sets))),
            )

        return shingle_batch

    shingle = explode(map_texts(make_shingler, "array<long>", "text"))
    return (
        texts.select("doc_id", shingle.alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )


def _find_links(
    tiled_members: DataFrame, docs: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Return a spanning forest of the verified edges in each tile."""
    candidates = materialize(
        over_groups(
            tiled_members.select(
                *TILE_KEY,
                "block",
                "band",
                "doc_id",
                "component",
                "n_shingles",
                "registers",
            ),
            TILE_KEY,
            "doc_id",
            partial(_candidate_partners, search=search),
            "bucket long, low int, high int, doc_id long, partners array<long>",
        )
    )
    return over_groups(
        join_texts(candidates, docs),
        TILE_KEY,
        "doc_id",
        partial(_verified_spanning_forest, search=search),
        "source long, target long",
    )


def _candidate_partners(
    tiles: pa.RecordBatch, bounds: np.ndarray, search: _SearchConfig
) -> list:
    """Return each member of a candidate pair, along with its partners that have a smaller ID."""
    low, high, block, band, doc_ids, component, set_sizes = (
        tiles[name].to_numpy()
        for name in (
            "low",
            "high",
            "block",
            "band",
            "doc_id",
            "component",
            "n_shingles",
        )
    )
    registers = np.frombuffer(b"".join(tiles["registers"].to_pylist()), REGISTER_TYPE)
    registers = registers.reshape(-1, REGISTERS)
    band_size = search.band_size
    num_bands = REGISTERS // band_size
    tile_starts = bounds[:-1].repeat(np.diff(bounds))
    ranks = np.arange(len(tiles)) - tile_starts

    candidate_pairs = []
    for start, end in slice_by_size(ranks, _PAIR_BATCH_SIZE):
        pair_counts = ranks[start:end]
        pairs = np.array(
            [
                np.arange(start, end).repeat(pair_counts),
                concat_ranges(tile_starts[start:end], pair_counts),
            ]
        )
        left_idx, right_idx = pairs
        needs_comparison = (component[left_idx] != component[right_idx]) & (
            (block[left_idx] != block[right_idx]) | (low[left_idx] == high[left_idx])
        )
        passes_size_filter = _meets_threshold(
            set_sizes[pairs].min(axis=0), set_sizes[pairs].max(axis=0), search
        )
        left_idx, right_idx = pairs = pairs[:, needs_comparison & passes_size_filter]
        left = registers[left_idx]
        right = registers[right_idx]
        register_matches = (left == right)[:, : num_bands * band_size].reshape(
            -1, num_bands, band_size
        )
        is_first_band = register_matches.all(axis=2).argmax(axis=1) == band[left_idx]
        estimate = estimate_jaccard_mle(
            left, right, set_sizes[left_idx], set_sizes[right_idx]
        )
        candidate_pairs.append(
            pairs[:, is_first_band & (estimate >= search.least_estimate)]
        )

    left_idx, right_idx = np.concatenate(candidate_pairs, axis=1)
    member_idx = np.union1d(left_idx, right_idx)
    partners = to_list_array(
        doc_ids[right_idx],
        np.append(np.searchsorted(left_idx, member_idx), len(left_idx)),
    )
    return [*tiles.select([*TILE_KEY, "doc_id"]).take(member_idx).columns, partners]


def _verified_spanning_forest(
    tiles: pa.RecordBatch, bounds: np.ndarray, search: _SearchConfig
) -> np.ndarray:
    """Verify candidate pairs on their full shingle sets, skipping those already connected in a tile."""
    alphabet = build_whitespace_alphabet()
    shingle_sets = (
        hashes
        for _, texts in text_slices(tiles["text"])
        for hashes in compute_shingle_sets(texts, alphabet, search.width)
    )
    doc_ids = tiles["doc_id"].to_numpy()
    partners = tiles["partners"]
    edges = []
    for start, end in pairwise(bounds):
        member_ids = doc_ids[start:end]
        member_sets = [next(shingle_sets) for _ in range(start, end)]
        roots = np.arange(end - start)
        for i, shingles in enumerate(member_sets):
            pending = np.searchsorted(member_ids, partners[start + i].values.to_numpy())
            while len(pending := pending[roots[pending] != roots[i]]):
                j, pending = pending[0], pending[1:]
                if _are_similar(shingles, member_sets[j], search):
                    min_root, max_root = sorted((roots[j], roots[i]))
                    roots[roots == max_root] = min_root
        edges.append(
            np.array([member_ids, member_ids[roots]])[
                :, member_ids != member_ids[roots]
            ]
        )
    return np.concatenate(edges, axis=1)


def _are_similar(left: np.ndarray, right: np.ndarray, search: _SearchConfig) -> bool:
    combined = np.sort(np.concatenate([left, right]))
    intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
    return _meets_threshold(
        intersection_size, len(combined) - intersection_size, search
    )


def _meets_threshold(
    intersection_size: _Counts, union_size: _Counts, search: _SearchConfig
) -> Column | np.ndarray | bool:
    return (
        intersection_size * search.threshold.denominator
        >= union_size * search.threshold.numerator
    )
