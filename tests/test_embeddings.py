"""Tests for embedding models, reindexing and the vector index."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from doclake.operators import retrieval, vector_index, vector_status
from doclake.operators.embedding import HashingModel, PythonModel, embed_chunks
from doclake.plans import indexing
from doclake.queries.restated import build_sql
from doclake.scratch import materialize
from doclake.sources import tables
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse
from tests.support import (
    utc_timestamp,
    make_df,
    collect_dicts,
    run_duckdb_sql,
    collect_sorted_tuples,
    values,
)


def make_chunks_df(spark, *texts):
    rows = [
        {"chunk_id": f"c{n:03}", "chunk_text": text} for n, text in enumerate(texts)
    ]
    return make_df(spark, "published_chunks", rows)


def l2_normalize(vectors):
    matrix = np.array(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def mean_pairwise_cosine(groups):
    total = sum(
        (l2_normalize(group).sum(axis=0) ** 2).sum() - len(group) for group in groups
    )
    return total / sum(len(group) * (len(group) - 1) for group in groups)


@pytest.fixture(scope="module")
def indexed(spark, snapshot):
    """Index the snapshot's vectors and return the (searches, entries, cells) DataFrames."""
    dataset = Snapshot(spark, str(snapshot("sf0.01")))
    warehouse = Warehouse.scratch(spark)
    indexing.publish_index(
        warehouse, materialize(retrieval.get_vector_entries(dataset.corpus))
    )
    index_dfs = (
        warehouse.read(table) for table in (tables.INDEX_ENTRIES, tables.INDEX_CELLS)
    )
    return retrieval.prepare_searches(dataset.questions), *index_dfs


@pytest.mark.parametrize("model", [HashingModel(), HashingModel(dim=64)])
def test_adjacent_chunks_are_more_similar_than_average(spark, snapshot, model):
    chunks_df = Snapshot(spark, str(snapshot("sf0.01"))).chunks.distinct()
    embeddings_df = embed_chunks(chunks_df, model, utc_timestamp(1)).where(
        "index_status = 'pending'"
    )
    rows = collect_dicts(
        embeddings_df.join(chunks_df.select("chunk_id", "chunk_index"), "chunk_id")
    )
    vectors = {
        (row["document_id"], row["chunk_index"]): row["embedding_vector"]
        for row in rows
    }
    adjacent_pairs = [
        [v, vectors[d, i + 1]] for (d, i), v in vectors.items() if (d, i + 1) in vectors
    ]
    assert (
        mean_pairwise_cosine(adjacent_pairs)
        > mean_pairwise_cosine([list(vectors.values())]) + 0.06
    )
    for row in rows:
        assert row["vector_norm"] == pytest.approx(
            np.linalg.norm(row["embedding_vector"])
        )


def test_embedding_is_deterministic_and_does_not_truncate_text(spark):
    long_text = "keep the log " * 20_000
    embeddings_df = embed_chunks(
        make_chunks_df(spark, long_text, long_text, long_text + "end"),
        HashingModel(),
        utc_timestamp(1),
    )
    original, duplicate, extended = (
        row[1]
        for row in collect_sorted_tuples(embeddings_df, "chunk_id", "embedding_vector")
    )
    assert original == duplicate != extended


def test_cancelling_hash_collisions_still_produce_valid_vector(spark):
    chunks_df = make_chunks_df(spark, *(f"a{n} b{n}" for n in range(40)))
    embeddings_df = embed_chunks(chunks_df, HashingModel(dim=1), utc_timestamp(1))
    assert set(values(embeddings_df, "index_status")) == {"pending"}


def test_custom_model_errors_are_isolated_per_chunk(spark):
    def encode(texts):
        vectors_by_text = {
            "fine": [3.0, 4.0],
            "short": [1.0],
            "zero": [0.0, 0.0],
            "wild": [np.nan, 1.0],
        }
        return [np.array(vectors_by_text[text], np.float32) for text in texts]

    chunks_df = make_chunks_df(
        spark, "fine", "raises", "short", "zero", "wild", "?!", "fine"
    ).coalesce(1)
    embeddings_df = embed_chunks(
        chunks_df, PythonModel("own", 2, lambda: encode), utc_timestamp(1)
    )
    outcomes = [
        row[1:]
        for row in collect_sorted_tuples(
            embeddings_df, "chunk_id", "index_status", "vector_norm"
        )
    ]
    assert outcomes == [("pending", 5.0), *[("error", None)] * 5, ("pending", 5.0)]


def test_model_outage_fails_job_and_preserves_existing_vectors(spark, warehouse):
    def raise_connection_error(texts):
        raise ConnectionError("made-up outage")

    chunks_df = make_chunks_df(spark, "one", "two")
    failing_model = PythonModel("own", 2, lambda: raise_connection_error)
    indexing.embed_all(warehouse, chunks_df)
    rows_before = collect_sorted_tuples(warehouse.read(tables.EMBEDDINGS))
    for job in (indexing.embed_all, indexing.reindex):
        with pytest.raises(Exception, match="made-up outage"):
            job(warehouse, chunks_df, failing_model)
    assert collect_sorted_tuples(warehouse.read(tables.EMBEDDINGS)) == rows_before != []


def test_vector_norm_avoids_overflow_and_underflow(spark):
    vectors = [[3e-200, 4e-200], [3.0, -4.0], [3e200, 4e200]]
    rows = [
        {
            "chunk_id": str(vector),
            "embedding_dim": 2,
            "embedding_vector": vector,
            "indexed_ts": utc_timestamp(1),
        }
        for vector in vectors
    ]
    health_df = vector_status.check_vector_health(make_df(spark, "chunk_vectors", rows))
    assert values(health_df, "vector_norm") == pytest.approx(
        [5e-200, 5, 5e200], rel=1e-15, abs=0
    )


def test_reindex_preserves_valid_vectors_and_recovers_from_crash(warehouse, awkward):
    model = HashingModel("stand-in", 64)
    initial_df = vector_status.with_norm(awkward.vectors).select(
        *tables.EMBEDDINGS.columns
    )
    warehouse.append(tables.EMBEDDINGS, initial_df)
    plan_df = indexing.reindex(
        warehouse, awkward.chunks, model, utc_timestamp(30), "emb-v2"
    )
    rows_after = collect_sorted_tuples(warehouse.read(tables.EMBEDDINGS))
    up_to_date_chunks_df = awkward.chunks.join(plan_df, "chunk_id", "left_anti")
    retained_df = vector_status.current_vectors(initial_df).join(
        up_to_date_chunks_df, "chunk_id", "left_semi"
    )
    assert (
        [row for row in rows_after if row[-1] != utc_timestamp(30)]
        == collect_sorted_tuples(retained_df)
        != []
    )
    assert {row[2] for row in rows_after if row[-1] == utc_timestamp(30)} == {
        "stand-in"
    }

    # Simulate an interrupted upsert: some new rows are written, but no old rows are deleted.
    crashed_warehouse = Warehouse.scratch(
        warehouse.spark, {tables.EMBEDDINGS: initial_df}
    )
    reindexed_df = warehouse.read(tables.EMBEDDINGS).where(
        "embedding_model = 'stand-in'"
    )
    crashed_warehouse.append(tables.EMBEDDINGS, materialize(reindexed_df.limit(5)))
    indexing.reindex(
        crashed_warehouse, awkward.chunks, model, utc_timestamp(30), "emb-v2"
    )
    assert (
        collect_sorted_tuples(crashed_warehouse.read(tables.EMBEDDINGS)) == rows_after
    )


def test_index_rebuild_creates_no_duplicates(warehouse, awkward):
    warehouse.append(tables.EMBEDDINGS, vector_status.with_norm(awkward.vectors))
    counts, statuses = [], []
    for _ in range(2):
        counts.append(
            indexing.build_index(
                warehouse, awkward.chunks, awkward.manifest, "emb-v2", 64
            )
        )
        statuses.append(values(warehouse.read(tables.INDEX_ENTRIES), "previous_status"))
    assert counts[0] == counts[1] == len(statuses[1])
    assert list(map(set, statuses)) == [{"pending", "ready"}, {"ready"}]


def test_index_cells_group_similar_vectors(indexed):
    vectors_by_cell = defaultdict(list)
    for entry in collect_dicts(
        indexed[1].where("embedding_model = 'emb-v2' AND embedding_dim = 64")
    ):
        vectors_by_cell[entry["cell"]].append(entry["embedding_vector"])
    assert len(vectors_by_cell) >= 8
    assert (
        mean_pairwise_cosine(vectors_by_cell.values())
        > mean_pairwise_cosine([sum(vectors_by_cell.values(), [])]) + 0.05
    )


def test_every_model_is_clustered_and_scan_fraction_shrinks_with_index_size(spark):
    rng = np.random.default_rng(0)
    centroids = np.random.default_rng(1).standard_normal((60, 16))
    sizes = {f"m{number}": 60 for number in range(7)} | {
        "s": 600,
        "t": 6_000,
        "u": 60_000,
    }

    def sample_clustered_vectors(count):
        return rng.choice(centroids, count) + 0.3 * rng.standard_normal((count, 16))

    def make_vectors_df(vectors_by_model, id_col, vector_col):
        schema = f"{id_col} string, embedding_model string, embedding_dim int, {vector_col} array<double>"
        rows = (
            {
                id_col: f"{model}:{n}",
                "embedding_model": model,
                "embedding_dim": 16,
                vector_col: vector,
            }
            for model, matrix in vectors_by_model.items()
            for n, vector in enumerate(matrix.tolist())
        )
        return materialize(make_df(spark, schema, rows))

    index_vectors = {
        model: sample_clustered_vectors(size) for model, size in sizes.items()
    }
    query_vectors = {model: sample_clustered_vectors(40) for model in "stu"}
    entries_df = make_vectors_df(index_vectors, "chunk_id", "embedding_vector")
    cells_df = vector_index.train_cells(entries_df)
    cell_by_chunk = dict(
        collect_sorted_tuples(
            vector_index.assign_cells(entries_df, cells_df), "chunk_id", "cell"
        )
    )
    cells_by_model = {
        m: np.array([cell_by_chunk[f"{m}:{n}"] for n in range(size)])
        for m, size in sizes.items()
    }
    assert all(len(set(cell_ids)) > 4 for cell_ids in cells_by_model.values())

    probes_df = vector_index.select_probe_cells(
        make_vectors_df(query_vectors, "query_id", "question_vector"), cells_df
    )
    probed_cells = probes_df.toPandas().groupby("query_id")["cell"].apply(list)
    scan_fractions = []
    for model, queries in query_vectors.items():
        is_scanned = np.array(
            [
                np.isin(cells_by_model[model], probed_cells[f"{model}:{n}"])
                for n in range(40)
            ]
        )
        nearest_indices = np.argsort(
            -l2_normalize(queries) @ l2_normalize(index_vectors[model]).T
        )[:, :5]
        assert np.take_along_axis(is_scanned, nearest_indices, 1).mean() >= 0.95
        scan_fractions.append(is_scanned.mean())
    assert scan_fractions[0] > 1.5 * scan_fractions[1] > 2.25 * scan_fractions[2]


def test_index_search_returns_exact_scores_with_high_recall(result, snapshot):
    candidates = run_duckdb_sql(
        snapshot("sf0.01"), build_sql("question_candidates")
    ).to_pylist()
    cosines = {(row["query_id"], row["chunk_id"]): row["cosine"] for row in candidates}
    exact_hits, index_hits = (
        {
            (row["query_id"], row["chunk_id"]): row["score"]
            for row in result(query, "sf0.01").to_pylist()
        }
        for query in ("topk_cosine", "topk_indexed")
    )
    assert all(cosines[pair] == score for pair, score in index_hits.items())
    assert len(index_hits) == len(exact_hits)
    assert len(index_hits.keys() & exact_hits.keys()) >= 0.95 * len(exact_hits)
    recall_pdf = result("index_recall", "sf0.01").to_pandas()
    assert recall_pdf["found_hits"].sum() >= 0.95 * recall_pdf["exact_hits"].sum()
    assert (recall_pdf["index_best_score"] <= recall_pdf["exact_best_score"]).all()


def test_full_probe_is_exact_and_minimal_probe_still_returns_k_hits(indexed):
    searches_df, entries_df, cells_df = indexed
    exact_df = retrieval.cosine_search(searches_df, entries_df)
    assert collect_sorted_tuples(
        vector_index.index_search(searches_df, entries_df, cells_df, 100)
    ) == collect_sorted_tuples(exact_df)
    minimal_probe_df = vector_index.index_search(
        searches_df, entries_df, cells_df, 0.001, oversampling=0
    )
    assert collect_sorted_tuples(minimal_probe_df) != collect_sorted_tuples(exact_df)
    assert collect_sorted_tuples(
        minimal_probe_df, "query_id", "hit_rank"
    ) == collect_sorted_tuples(exact_df, "query_id", "hit_rank")


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_text_search_matches_brute_force_ranking(spark, result, snapshot, data):
    dataset = Snapshot(spark, str(snapshot(data)))
    questions_df = dataset.questions.select(
        *(col("query_id").alias(name) for name in ("chunk_id", "document_id")),
        col("question_text").alias("chunk_text"),
    )
    texts_df = dataset.chunks.unionByName(questions_df, allowMissingColumns=True)
    embedding_rows = collect_dicts(
        embed_chunks(texts_df, HashingModel(), utc_timestamp(1)).dropna(
            subset="embedding_vector"
        )
    )
    unit_vectors = {
        row["chunk_id"]: l2_normalize([row["embedding_vector"]])[0]
        for row in embedding_rows
    }
    rankings = defaultdict(list)
    for row in run_duckdb_sql(
        snapshot(data), build_sql("question_candidates")
    ).to_pylist():
        if row["query_id"] in unit_vectors and row["chunk_id"] in unit_vectors:
            score = round(
                float(unit_vectors[row["query_id"]] @ unit_vectors[row["chunk_id"]]), 6
            )
            rankings[row["query_id"]].append((-score, row["chunk_id"]))
    for hit in result("search_by_text", data).to_pylist():
        assert sorted(rankings[hit["query_id"]])[hit["hit_rank"] - 1] == (
            -hit["score"],
            hit["chunk_id"],
        )
