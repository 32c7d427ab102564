"""An inverted-file (IVF) vector index (Jegou et al., 2011) stored in two regular tables.

The vectors of each embedding space are clustered into regions, and each region into cells. A search
finds the regions nearest to its query vector, then probes only the nearest cells within them.
Scores and filters stay exact; only neighbours in unprobed cells can be missed.

At both levels, a group of ``n`` vectors gets ``n ** (1 / 4)`` centroids, with no size cap. A task
only ever holds the centroids of one group, and centroids are never broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doclake.operators import retrieval
from doclake.operators.retrieval import EMBEDDING_SPACE_KEY
from doclake.operators.tiles import COSINE_SCORER, find_top_k_matches, l2_normalize
from doclake.relational.joins import StoredLookup, salted_join
from doclake.scratch import materialize, materialize_with_metric
from doclake.sources.tables import INDEX_CELLS

# Approximate training sample size per centroid. Every vector is still indexed.
SAMPLES_PER_CENTROID = 128
VECTORS_PER_TASK = 8192

_GROUP_KEY = [*EMBEDDING_SPACE_KEY, "region"]
# Regions are stored as the cells of root region 0. Cell ids are prefixed with their region id.
_ROOT_REGION = 0
_IDS_PER_GROUP = 100_000
_KMEANS_ITERATIONS = 10


def train_cells(entries: DataFrame) -> DataFrame:
    """Train region and cell centroids for each embedding space in the materialized ``entries``."""
    return _train_hierarchy(
        entries.select("chunk_id", *EMBEDDING_SPACE_KEY, "embedding_vector")
    )[0]


def train_and_assign_cells(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``train_cells`` and ``assign_cells``, assigning regions only once."""
    cells, region_entries = _train_hierarchy(entries)
    return cells, _assign_cells_in_regions(region_entries, cells)


def assign_cells(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the nearest ``cell`` of the nearest region to materialized entries in trained spaces."""
    return _assign_cells_in_regions(_assign_regions(entries, cells), cells)


def summarize_spaces(cells: DataFrame) -> DataFrame:
    """Return each space's ``regions`` and ``cells`` counts and its ``fitted_on`` entry count."""
    is_region = col("region") == _ROOT_REGION
    return cells.groupBy(*EMBEDDING_SPACE_KEY).agg(
        count_if(is_region).alias("regions"),
        count_if(~is_region).alias("cells"),
        F.max("fitted_on").alias("fitted_on"),
    )


def select_probe_cells(
    searches: DataFrame,
    cells: DataFrame,
    probe_factor: float = 2.0,
    probe_fraction: Column | None = None,
) -> DataFrame:
    """Return ``query_id`` and ``cell`` for the nearest cells to probe for each search.

    Selects ``probe_factor * log2(cells)`` cells, or ``probe_fraction`` of all cells if greater.
    """

    def get_probe_count(count_col: str, min_fraction: Column) -> Column:
        return greatest(
            ceil(probe_factor * log2(count_col)),
            ceil(min_fraction * col(count_col)),
            lit(1),
        )

    probe_fraction = lit(0.0) if probe_fraction is None else probe_fraction
    queries = materialize(
        salted_join(
            searches, summarize_spaces(cells), EMBEDDING_SPACE_KEY, by="query_id"
        ).select(
            "query_id",
            *EMBEDDING_SPACE_KEY,
            "question_vector",
            get_probe_count("regions", sqrt(probe_fraction)).alias("regions"),
            get_probe_count("cells", probe_fraction).alias("cells"),
        )
    )
    region_probes = _use_cell_as_region(
        _assign_nearest_centroids(
            _with_root_region(queries), cells, "question_vector", "regions"
        )
    )
    distance_rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "cell")
    )
    return (
        _assign_nearest_centroids(
            materialize(region_probes), cells, "question_vector", "cells"
        )
        .withColumn("place", distance_rank)
        .where(col("place") <= col("cells"))
        .select("query_id", "cell")
    )


def index_search(
    searches: DataFrame,
    entries: DataFrame,
    cells: DataFrame,
    probe_factor: float = 2.0,
    oversampling: int = 20,
) -> DataFrame:
    """Return the approximate nearest neighbours for each search.

    A search probes ``probe_factor * log2(cells)`` cells, so the fraction of entries scanned falls
    as the index grows. It probes more if its filters are so selective that those cells would hold
    fewer than ``oversampling * k`` eligible entries. A search that still finds fewer than
    ``min(k, eligible)`` hits falls back to an exhaustive search.
    """
    searches = retrieval.filter_vector_searches(searches).where(col("k") > 0)
    eligible_counts = retrieval.count_matching_items(
        searches, entries, "eligible", EMBEDDING_SPACE_KEY
    )
    searches = materialize(searches.join(eligible_counts, "query_id"))

    probe_fraction = col("k") / col("eligible") * oversampling
    probes, probed_cells = materialize_with_metric(
        select_probe_cells(searches, cells, probe_factor, probe_fraction),
        collect_set("cell"),
    )
    hits = materialize(
        find_top_k_matches(
            searches.join(probes, "query_id"),
            entries.where(col("cell").isin(probed_cells)),
            [*EMBEDDING_SPACE_KEY, "cell"],
            COSINE_SCORER,
        )
    )

    hit_counts = hits.groupBy("query_id").agg(count("*").alias("found"))
    incomplete_searches = searches.join(hit_counts, "query_id", "left").where(
        coalesce("found", lit(0)) < least("k", "eligible")
    )
    if incomplete_searches.isEmpty():
        return hits
    fallback_hits = retrieval.cosine_search(incomplete_searches, entries)
    return hits.join(incomplete_searches, "query_id", "left_anti").unionByName(
        fallback_hits
    )


def compute_recall(exact_hits: DataFrame, approximate_hits: DataFrame) -> DataFrame:
    """Compute the recall of the approximate search for each query that has exact hits."""
    joined = exact_hits.select("query_id", "chunk_id", "score").join(
        approximate_hits.select(
            "query_id", "chunk_id", col("score").alias("index_score")
        ),
        ["query_id", "chunk_id"],
        "full",
    )
    in_both = col("score").isNotNull() & col("index_score").isNotNull()
    return (
        joined.groupBy("query_id")
        .agg(
            count("score").cast("int").alias("exact_hits"),
            F.max("score").alias("exact_best_score"),
            count_if(in_both).cast("int").alias("found_hits"),
            try_divide(count_if(in_both), count("score")).alias("recall"),
            F.max("index_score").alias("index_best_score"),
        )
        .where(col("exact_hits") > 0)
    )


def _train_hierarchy(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the centroids of both levels, and the entries with their assigned regions."""
    training_cols = "chunk_id", *_GROUP_KEY, "embedding_vector"
    regions = materialize(
        _fit_centroids(_with_root_region(entries).select(*training_cols))
    )
    region_entries = _assign_regions(entries, regions)
    return (
        regions.unionByName(
            materialize(_fit_centroids(region_entries.select(*training_cols)))
        ),
        region_entries,
    )


def _assign_regions(entries: DataFrame, cells: DataFrame) -> DataFrame:
    return materialize(
        _use_cell_as_region(
            _assign_nearest_centroids(
                _with_root_region(entries), cells, "embedding_vector"
            )
        )
    )


def _assign_cells_in_regions(region_entries: DataFrame, cells: DataFrame) -> DataFrame:
    return _assign_nearest_centroids(region_entries, cells, "embedding_vector").drop(
        "region", "distance"
    )


def _with_root_region(df: DataFrame) -> DataFrame:
    return df.withColumn("region", lit(_ROOT_REGION).cast("bigint"))


def _use_cell_as_region(assignments: DataFrame) -> DataFrame:
    return assignments.drop("region", "distance").withColumnRenamed("cell", "region")


def _count_group_sizes(df: DataFrame) -> StoredLookup:
    return StoredLookup(
        df.groupBy(_GROUP_KEY).agg(count("*").alias("size")), _GROUP_KEY
    )


def _fit_centroids(vectors: DataFrame) -> DataFrame:
    """Fit k-means centroids for each group on a deterministic sample, drawn by chunk id hash."""

    def fit_group(sample: pa.Table) -> pa.Table:
        group_size = sample["size"][0].as_py()
        region = sample["region"][0].as_py()
        points = l2_normalize(sample.sort_by("chunk_id")["embedding_vector"])
        centroids = _kmeans(points, math.ceil(group_size ** (1 / 4)))
        group_rows = sample.slice(0, len(centroids))
        cell_ids = region * _IDS_PER_GROUP + np.arange(len(centroids)) + 1
        columns = [
            *group_rows.select(_GROUP_KEY).columns,
            cell_ids,
            list(centroids),
            group_rows["size"],
        ]
        return pa.table(columns, INDEX_CELLS.columns)

    group_size = col("size")
    is_sampled = pmod(xxhash64("chunk_id"), group_size) < SAMPLES_PER_CENTROID * ceil(
        group_size ** (1 / 4)
    )
    sample = _count_group_sizes(vectors).join(vectors, by="chunk_id").where(is_sampled)
    return sample.groupBy(_GROUP_KEY).applyInArrow(fit_group, INDEX_CELLS.schema)


def _kmeans(points: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids with k-means++ seeding, dropping empty clusters."""
    rng = np.random.default_rng(0)
    centroids = []
    min_sq_distances = np.full(len(points), 4.0)
    while len(centroids) < max_clusters and min_sq_distances.any():
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centroids[-1]) ** 2).sum(axis=1).round(12)
        )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _squared_distances(points, np.array(centroids)).argmin(axis=1)
        centroids = [
            points[assignments == cluster_id].mean(axis=0)
            for cluster_id in np.unique(assignments)
        ]
    return np.array(centroids)[
        np.unique(_squared_distances(points, np.array(centroids)).argmin(axis=1))
    ]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances from unit vectors to centroids."""
    return 1 + (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _assign_nearest_centroids(
    df: DataFrame, cells: DataFrame, vector_col: str, count_col: str | None = None
) -> DataFrame:
    """Add the ``cell`` and ``distance`` of the nearest centroid in each row's group.

    ``df`` should be materialized. For queries, pass ``count_col`` to get one row for each of that
    many nearest centroids.
    """
    schema = StructType(
        [*df.schema, *StructType.fromDDL("cell bigint, distance double")]
    )

    def assign_shard(shard_rows: pa.Table, centroids: pa.Table) -> pa.Table:
        if shard_rows.num_rows and centroids.num_rows:
            centroids = centroids.sort_by("cell")
            sq_distances = _squared_distances(
                l2_normalize(shard_rows[vector_col]),
                np.stack(centroids["centre"].to_numpy()),
            )
        else:
            sq_distances = np.zeros((shard_rows.num_rows, 0))
        num_nearest = (
            shard_rows[count_col].to_numpy()
            if count_col
            else np.ones(shard_rows.num_rows)
        )
        row_indices, ranks = np.nonzero(
            np.arange(sq_distances.shape[1]) < num_nearest[:, None]
        )
        centroid_indices = np.argsort(sq_distances, axis=1, kind="stable")[
            row_indices, ranks
        ]
        return (
            shard_rows.drop_columns("shard")
            .take(row_indices)
            .append_column("cell", centroids["cell"].take(centroid_indices))
            .append_column("distance", [sq_distances[row_indices, centroid_indices]])
            .cast(to_arrow_schema(schema))
        )

    group_sizes = _count_group_sizes(df)
    num_shards = ceil(col("size") / VECTORS_PER_TASK)
    id_col = "query_id" if count_col else "chunk_id"
    sharded_df = group_sizes.join(df, by=id_col).select(
        *df.columns, pmod(xxhash64(id_col), num_shards).alias("shard")
    )
    replicated_centroids = group_sizes.join(cells, by="cell").select(
        *_GROUP_KEY,
        "cell",
        "centre",
        explode(sequence(lit(0), num_shards - 1)).alias("shard"),
    )
    return (
        sharded_df.groupBy(*_GROUP_KEY, "shard")
        .cogroup(replicated_centroids.groupBy(*_GROUP_KEY, "shard"))
        .applyInArrow(assign_shard, schema)
    )
