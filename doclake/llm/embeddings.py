"""Link vectors with high cosine similarity using query-aware LSH (Huang et al., 2015).

Under a random projection, the difference between two unit vectors at distance ``d`` is normally
distributed with standard deviation ``d``. Each vector is therefore treated as a query: a window is
centred on it in each of many sorted projections, and vectors that collide with it in enough windows
become candidates for exact verification.

A window contains a fixed fraction of all vectors, so counting collisions over the whole table would
be quadratic. Vectors are instead partitioned into cells by the signs of additional projections,
using as many layouts (hash tables) as the target recall requires, and collisions are counted within
each cell. A pair is counted only once, in the first layout in which it shares a cell.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from operator import add, mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    first,
    lit,
    median,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
    zip_with,
)

from doclake.functions.arrays import collect_in_order
from doclake.functions.vectors import is_sound, l2_normalize
from doclake.llm.tasks import to_list_array, over_groups
from doclake.llm.tiles import TILE_KEY, in_tiles, label_connected_components
from doclake.relational.graph import connected_components
from doclake.relational.joins import StoredLookup, salted_join
from doclake.relational.keyed import latest_per_key
from doclake.scratch import materialize, materialize_with_metric

MIN_COSINE = 0.95
RECALL = 0.999
PROJECTIONS = 32
VECTORS_PER_CELL = 256
BLOCK_VECTORS = 768

_WINDOW_DEVIATIONS = 2.0
_CENTRE_SAMPLE_SIZE = 200
_ROUNDING_TOLERANCE = 1e-9
_VECTOR_DEDUP_KEYS = ["vector_hash", "vector_check"]


class Calibration(NamedTuple):
    """LSH parameters that achieve the target recall for a pair exactly at ``min_cosine``."""

    min_cosine: float
    half_window: float
    min_collisions: int
    sign_bits: int
    layouts: int


def calibrate(num_vectors: int, min_cosine: float, recall: float) -> Calibration:
    """Choose LSH parameters, splitting the miss rate evenly between cells and collision counts."""
    max_miss_rate = (1 - recall) / 2
    p_collision = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
    collision_cdf = accumulate(
        math.comb(PROJECTIONS, k)
        * p_collision**k
        * (1 - p_collision) ** (PROJECTIONS - k)
        for k in range(PROJECTIONS)
    )
    sign_bits = math.ceil(math.log2(max(num_vectors / VECTORS_PER_CELL, 2)))
    p_same_cell = (1 - math.acos(min_cosine) / math.pi) ** sign_bits
    return Calibration(
        min_cosine=min_cosine,
        half_window=_WINDOW_DEVIATIONS * math.sqrt(2 - 2 * min_cosine),
        min_collisions=sum(p <= max_miss_rate for p in collision_cdf),
        sign_bits=sign_bits,
        layouts=math.ceil(math.log(max_miss_rate) / math.log1p(-p_same_cell)),
    )


def components(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Reads ``vec_id`` and ``embedding``. Pairs whose double-precision cosine similarity equals
    ``min_cosine`` are linked with probability ``recall``. More similar pairs are linked with higher
    probability, and less similar pairs are never linked. ``n_links`` counts the other vectors that
    are linked directly. ``component_id`` is the smallest id in the connected component, and that
    vector is the one kept.

    Vectors that are null, empty or zero, or that contain null or non-finite values, are never
    linked. Rows with a null id are never linked and always kept. Vectors of different dimensions
    are never linked to each other. Rows that share an id are deduplicated to their greatest valid
    vector and get the same result.

    Exact duplicates and tight clusters of near duplicates take linear time. A large cluster that is
    too loose to be fully linked is split across many tiles and takes quadratic time.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    valid_vectors = materialize(
        embeddings.filter(
            col("vec_id").isNotNull() & is_sound(_as_double_array("embedding"))
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("vector"))
        .withColumns(
            dict(zip(_VECTOR_DEDUP_KEYS, (xxhash64("vector"), F.hash("vector"))))
        )
    )
    distinct_vectors, num_distinct = materialize_with_metric(
        valid_vectors.groupBy(_VECTOR_DEDUP_KEYS).agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        ),
        count("*"),
    )
    edges = materialize(
        _search(distinct_vectors, calibrate(num_distinct, min_cosine, recall))
    )
    roots = connected_components(edges.select(col("node").alias("source"), "target"))
    linked = materialize(
        distinct_vectors.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "node", "left")
        .select(
            *_VECTOR_DEDUP_KEYS,
            "copies",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("component"),
        )
        .filter(col("n_links") > 0)
    )
    members = salted_join(
        valid_vectors.drop("vector"),
        linked,
        _VECTOR_DEDUP_KEYS,
        by="vec_id",
        counted="copies",
    )
    joined = StoredLookup(
        members.select("vec_id", "n_links", "component"), "vec_id"
    ).join(embeddings.select("vec_id"), "left", by=spark_partition_id())
    component_id = coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def collision_counts(projections: np.ndarray, half_window: float) -> np.ndarray:
    """For each pair of rows, count the projections in which they differ by at most ``half_window``."""
    size = len(projections)
    counts = np.zeros((size, size), np.uint8)
    ranks = np.empty(size, np.min_scalar_type(2 * size))
    for values in projections.T:
        order = np.argsort(values)
        ranks[order] = np.arange(size)
        starts = np.searchsorted(values[order], values - half_window, "left").astype(
            ranks.dtype
        )
        ends = np.searchsorted(values[order], values + half_window, "right").astype(
            ranks.dtype
        )
        # Unsigned ranks below the window wrap around, so one comparison checks both bounds.
        counts += (ranks - starts[:, None] < (ends - starts)[:, None]).view(np.uint8)
    return counts


def _search(distinct_vectors: DataFrame, calibration: Calibration) -> DataFrame:
    """Return edges from ``node`` to a connected ``target``, each with a partial ``links`` count."""
    nodes = distinct_vectors.select("node", "copies", "vector")

    def assign_buckets(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "*", posexplode(_assign_cells(calibration)).alias("layout", "cell")
        )
        return exploded.withColumn(
            "bucket", xxhash64(F.size("vector"), "layout", "cell")
        ).drop("cell")

    cluster_edges = materialize(
        _link_tight_clusters(assign_buckets(nodes), calibration)
    )
    members = assign_buckets(
        nodes.join(
            cluster_edges.select("node", col("target").alias("ball")), "node", "left"
        )
    )
    return over_groups(
        in_tiles(members, "node", "ball", lit(1 / BLOCK_VECTORS)),
        TILE_KEY,
        "node",
        partial(_find_tile_links, calibration=calibration),
        "node long, links long, target long",
    ).unionByName(cluster_edges)


def _link_tight_clusters(members: DataFrame, calibration: Calibration) -> DataFrame:
    """Count ``links`` within tight near-duplicate clusters, with the smallest ``node`` as ``target``.

    Vectors within half the threshold angle of a common centre are all linked to each other, so
    their pairs can be counted without enumerating them. Each vector is tested against the median
    of its largest bucket.
    """
    bucket_size = col("count")
    large_buckets = StoredLookup(
        members.groupBy("bucket").count().filter(bucket_size > BLOCK_VECTORS), "bucket"
    )
    candidates = materialize(
        latest_per_key(
            large_buckets.join(members, by="node"), "node", "count", "bucket"
        )
    )
    centres = (
        candidates.filter(pmod(xxhash64("node"), bucket_size) < _CENTRE_SAMPLE_SIZE)
        .select(
            "bucket",
            posexplode(l2_normalize(_as_double_array("vector"))).alias("axis", "value"),
        )
        .groupBy("bucket", "axis")
        .agg(median("value").alias("value"))
        .groupBy("bucket")
        .agg(collect_in_order("axis", "value").alias("centre"))
        .filter(is_sound("centre"))
        .withColumn("centre", l2_normalize("centre"))
    )
    cosine = aggregate(
        zip_with(l2_normalize(_as_double_array("vector")), "centre", mul), lit(0.0), add
    )
    cluster_members = materialize(
        StoredLookup(centres, "bucket")
        .join(candidates, by="node")
        .filter(
            cosine
            > math.cos(math.acos(calibration.min_cosine) / 2) + _ROUNDING_TOLERANCE
        )
        .select("bucket", "node", "copies")
    )
    totals = cluster_members.groupBy("bucket").agg(
        F.sum("copies").alias("total"), F.min("node").alias("target")
    )
    return salted_join(
        cluster_members, totals, "bucket", by="node", counted="total"
    ).select("node", (col("total") - col("copies")).alias("links"), "target")


def _as_double_array(col_name: str) -> Column:
    return col(col_name).cast("array<double>")


def _assign_cells(calibration: Calibration) -> Column:
    def compute_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            dims = vectors.value_lengths().to_numpy()
            cells = np.empty((len(vectors), calibration.layouts), np.int64)
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                cells[rows] = _project(
                    _to_scaled_matrix(vectors.take(rows)), calibration
                )[1]
            yield to_list_array(
                cells.ravel(), np.arange(len(cells) + 1) * calibration.layouts
            )

    return arrow_udf(compute_cells, "array<long>")("vector")


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _project(
    vectors: np.ndarray, calibration: Calibration
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's projections for collision counting and its cell in each layout."""
    num_bits = calibration.sign_bits
    num_layouts = calibration.layouts
    directions = np.random.default_rng(0).standard_normal(
        (vectors.shape[1], PROJECTIONS + num_bits * num_layouts)
    )
    projections = vectors @ directions / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = (projections[:, PROJECTIONS:] > 0).reshape(-1, num_layouts, num_bits)
    return projections[:, :PROJECTIONS], signs @ (1 << np.arange(num_bits))


def _find_tile_links(
    tiles: pa.RecordBatch, bounds: np.ndarray, calibration: Calibration
) -> np.ndarray:
    results = []
    for start, end in pairwise(bounds):
        tile = tiles[start:end]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = _verified_pairs(tile, calibration)
        endpoints = np.concatenate([left, right])
        neighbours = np.concatenate([right, left])
        link_counts = np.bincount(endpoints, copies[neighbours], len(tile)).astype(
            np.int64
        )
        targets = nodes[label_connected_components(len(tile), left, right)]
        results.append(np.array([nodes, link_counts, targets])[:, link_counts > 0])
    return np.concatenate(results, axis=1)


def _verified_pairs(tile: pa.RecordBatch, calibration: Calibration) -> np.ndarray:
    vectors = _to_scaled_matrix(tile["vector"])
    block_ids = tile["block"].to_numpy()
    projections, cells = _project(vectors, calibration)
    is_candidate = np.tril(
        collision_counts(projections, calibration.half_window)
        >= calibration.min_collisions,
        -1,
    )
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= block_ids[:, None] != block_ids
    cluster_ids = pc.coalesce(tile["ball"], tile["node"]).to_numpy()
    pairs = np.array(np.nonzero(is_candidate & (cluster_ids[:, None] != cluster_ids)))
    for earlier_cells in cells.T[: tile["layout"][0].as_py()]:
        pairs = pairs[:, earlier_cells[pairs[0]] != earlier_cells[pairs[1]]]

    candidate_rows, inverse = np.unique(pairs, return_inverse=True)
    left, right = inverse.reshape(pairs.shape)
    dot_products = vectors[candidate_rows] @ vectors[candidate_rows].T
    norms = np.sqrt(dot_products.diagonal())
    cosines = dot_products[left, right] / (norms[left] * norms[right])
    return pairs[:, cosines >= calibration.min_cosine]
