"""Test that collision counting finds the same edges as a brute-force pairwise comparison."""

import math

import numpy as np

from doclake.llm import embeddings
from doclake.llm.tasks import over_groups
from tests.llm.support import reference_connected_components, table
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def rotate_to_cosine(vectors, cosines, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_collision_counts_match_brute_force():
    projections = np.random.default_rng(0).standard_normal((300, 9)).round(1)
    collisions = np.abs(projections[:, None] - projections) <= 0.45
    assert (
        embeddings.collision_counts(projections, 0.45) == collisions.sum(axis=2)
    ).all()


def test_large_clusters_spanning_many_tiles_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((200, 24)))
    cluster = rotate_to_cosine(
        base[:1].repeat(200, axis=0), rng.uniform(0.95, 1, 200), rng
    )
    borderline = rotate_to_cosine(base, rng.uniform(0.93, 0.97, 200), rng)
    vectors = rng.permutation(
        np.vstack([base, cluster, borderline, base[1:2].repeat(100, axis=0)])
    )
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    components_df = embeddings.components(
        table(spark, SCHEMA, enumerate(vectors.tolist())), recall=1 - 1e-7
    )
    assert collect_sorted_tuples(components_df) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_dense_cluster_is_counted_without_enumerating_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tiled_row_counts = []
    base = l2_normalize(rng.standard_normal((300, 32)))
    cluster = rotate_to_cosine(
        base[:1].repeat(10_000, axis=0), rng.uniform(0.993, 1, 10_000), rng
    )

    def spy_over_groups(df, *args):
        tiled_row_counts.append(df.count())
        return over_groups(df, *args)

    monkeypatch.setattr(embeddings, "over_groups", spy_over_groups)
    components_df = embeddings.components(
        table(spark, SCHEMA, enumerate(np.vstack([base, cluster]).tolist()))
    )
    assert collect_sorted_tuples(components_df.groupBy("n_links", "kept").count()) == [
        (0, True, 299),
        (10_000, False, 10_000),
        (10_000, True, 1),
    ]
    assert tiled_row_counts[0] < 20 * len(cluster)


def test_recall_at_similarity_threshold_meets_target(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((2_000, 64)))
    vectors = np.vstack(
        [base, rotate_to_cosine(base, np.full(len(base), 0.950001), rng)]
    )
    df = table(spark, SCHEMA, enumerate(vectors.tolist()))

    def measure_recall(target_recall):
        return embeddings.components(df, recall=target_recall).filter(
            "NOT kept"
        ).count() / len(base)

    assert measure_recall(embeddings.RECALL) >= 0.995 > measure_recall(0.8) >= 0.8


def test_handles_edge_case_rows(spark):
    vectors = [
        *([3e200, 4e200], [3e-200, 4e-200], [3.0, 4.0], [3.0, 4.0]),
        *(
            None,
            [],
            [0.0, 0.0],
            [0.0, 0.0],
            [3.0, None],
            [3.0, math.nan],
            [3.0, math.inf],
        ),
        *([3.0, 4.0, 0.0], [-3.0, -4.0]),
    ]
    rows = [*enumerate(vectors), (3, [3.0, 4.0]), (None, [3.0, 4.0])]
    assert collect_sorted_tuples(embeddings.components(table(spark, SCHEMA, rows))) == [
        (None, 0, None, True),
        *((vec_id, 3, 0, vec_id == 0) for vec_id in (0, 1, 2, 3, 3)),
        *((vec_id, 0, vec_id, True) for vec_id in range(4, 13)),
    ]
    assert embeddings.components(table(spark, SCHEMA, [])).isEmpty()
