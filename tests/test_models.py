"""Evaluate trained models on holdout documents and approximate aggregates against exact values."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from doclake.functions.labels import SENSITIVITY_LEVELS
from doclake.operators import analytics, learning
from doclake.plans import models
from doclake.queries.defaults import DEFAULT_REPORT_DATE
from doclake.queries.restated import build_sql
from doclake.sources import tables
from doclake.sources.snapshot import Snapshot
from tests.support import collect_dicts, run_duckdb_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def supplied(spark, snapshot):
    return Snapshot(spark, str(snapshot("sf0.1")))


def test_document_type_model_is_trained_saved_and_logged(warehouse, supplied):
    scored_pdf = models.train_document_type_model(
        warehouse, supplied.landing
    ).toPandas()
    holdout_pdf = scored_pdf[
        scored_pdf["is_holdout"] & scored_pdf["given_type"].notna()
    ]
    accuracy = (holdout_pdf["given_type"] == holdout_pdf["predicted_type"]).mean()
    assert accuracy > 0.78
    assert scored_pdf["confidence"].between(0, 1).all()
    (run,) = collect_dicts(warehouse.read(tables.MODEL_RUNS))
    assert (run["holdout_rows"], run["holdout_value"]) == (
        len(holdout_pdf),
        pytest.approx(accuracy),
    )
    assert PipelineModel.load(run["model_path"]).stages


def test_policy_domain_model_meets_accuracy_threshold(warehouse, supplied):
    scored_pdf = models.learn_policy_domain(
        warehouse, supplied.chunks, supplied.manifest
    ).toPandas()
    holdout_pdf = scored_pdf[
        scored_pdf["is_holdout"] & scored_pdf["given_domain"].notna()
    ]
    is_correct = holdout_pdf["given_domain"] == holdout_pdf["predicted_domain"]
    accuracy_by_document = is_correct.groupby(holdout_pdf["document_id"]).mean()
    (run,) = collect_dicts(warehouse.read(tables.MODEL_RUNS))
    assert run["holdout_rows"] == len(accuracy_by_document)
    assert pytest.approx(accuracy_by_document.mean()) == run["holdout_value"] > 0.6
    assert (
        scored_pdf["confidence"].isna() == scored_pdf["predicted_domain"].isna()
    ).all()


def test_classifiers_meet_accuracy_thresholds_on_small_corpus(result):
    for query, label, min_accuracy in (
        ("document_type", "type", 0.7),
        ("policy_domain", "domain", 0.55),
    ):
        holdout_pdf = (
            result(f"learn_{query}", "sf0.01").to_pandas().query("is_holdout").dropna()
        )
        is_correct = holdout_pdf[f"given_{label}"] == holdout_pdf[f"predicted_{label}"]
        assert (
            is_correct.groupby(holdout_pdf["document_id"]).mean().mean() > min_accuracy
        )


def test_predicted_domain_is_null_iff_chunk_has_no_tokens(result):
    unscored_pdf = (
        result("learn_policy_domain", "awkward")
        .to_pandas()
        .query("predicted_domain.isna()")
    )
    no_tokens_pdf = (
        result("embed_chunks", "awkward").to_pandas().query("index_status == 'error'")
    )
    assert set(unscored_pdf["chunk_id"]) == set(no_tokens_pdf["chunk_id"]) != set()


def test_risk_model_outperforms_mean_baseline(warehouse, supplied):
    scored_pdf = models.train_risk_model(
        warehouse, supplied.landing, supplied.reviews, DEFAULT_REPORT_DATE
    ).toPandas()
    assert scored_pdf["risk_score"].between(0, 1).all()
    holdout_pdf = scored_pdf[scored_pdf["is_holdout"]].dropna()

    def rmse(predicted):
        return np.sqrt(((holdout_pdf["assessed_risk"] - predicted) ** 2).mean())

    training_mean = scored_pdf[~scored_pdf["is_holdout"]]["assessed_risk"].mean()
    assert rmse(holdout_pdf["risk_score"]) < 0.7 * rmse(training_mean)


def test_holdout_labels_do_not_leak_into_predictions(warehouse, awkward):
    def overwrite_holdout_labels(df, label_col, value):
        return df.withColumn(
            label_col, when(learning.is_holdout(), value).otherwise(col(label_col))
        )

    def train_and_predict(manifest_df, reviews_df):
        types_df = models.train_document_type_model(
            warehouse, awkward.landing._replace(manifest=manifest_df)
        )
        risks_df = models.train_risk_model(warehouse, awkward.landing, reviews_df)
        return collect_sorted_tuples(
            types_df.drop("given_type")
        ), collect_sorted_tuples(risks_df.drop("assessed_risk"))

    assert train_and_predict(awkward.manifest, awkward.reviews) == train_and_predict(
        overwrite_holdout_labels(awkward.manifest, "document_type", "procedure"),
        overwrite_holdout_labels(awkward.reviews, "assessed_risk", 1.0),
    )


def test_rule_based_risk_increases_monotonically_with_each_input(spark):
    grid_axes = (SENSITIVITY_LEVELS, (0, 1, 500), (0, 30, 9_000), (False, True))
    grid_df = spark.createDataFrame(
        itertools.product(*grid_axes),
        "sensitivity_level string, obligation_count int, staleness_days int, is_expired boolean",
    )
    risks = np.reshape(
        grid_df.select(analytics.rule_based_risk()).collect(), list(map(len, grid_axes))
    )
    assert 0 <= risks.min() and risks.max() <= 1
    assert all((np.diff(risks, axis=axis) > 0).all() for axis in range(len(grid_axes)))


def test_topic_clusters_are_compact_deterministic_and_saved(
    spark, warehouse, result, snapshot
):
    snapshot_dir = snapshot("sf0.01")
    chunk_rows = run_duckdb_sql(snapshot_dir, build_sql("served_chunks")).to_pylist()
    document_by_chunk = {row["chunk_id"]: row["document_id"] for row in chunk_rows}
    unit_vectors_by_document = defaultdict(list)
    for row in run_duckdb_sql(snapshot_dir, build_sql("current_vectors")).to_pylist():
        vector = row["embedding_vector"]
        if row["is_sound"] and (row["embedding_model"], len(vector)) == ("emb-v2", 64):
            unit_vectors_by_document[document_by_chunk.get(row["chunk_id"])].append(
                np.divide(vector, row["vector_norm"])
            )

    assignments_pdf = result("discover_topics", "sf0.01").to_pandas()
    points = np.array(
        [
            np.mean(unit_vectors_by_document[document_id], axis=0)
            for document_id in assignments_pdf["document_id"]
        ]
    )
    centroids = np.array(
        [
            points[assignments_pdf["topic_id"] == topic_id].mean(axis=0)
            for topic_id in assignments_pdf["topic_id"]
        ]
    )
    assert np.allclose(
        assignments_pdf["distance"], np.linalg.norm(points - centroids, axis=1)
    )
    assert (assignments_pdf["distance"] ** 2).sum() < 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    dataset = Snapshot(spark, str(snapshot_dir))
    rerun_df = models.discover_topics(
        warehouse, dataset.chunks, dataset.vectors.repartition(5), "emb-v2", 64
    )
    assert collect_sorted_tuples(rerun_df, "document_id", "topic_id") == sorted(
        zip(assignments_pdf["document_id"], assignments_pdf["topic_id"])
    )
    assert (
        warehouse.read(tables.TOPIC_CENTRES).count()
        == assignments_pdf["topic_id"].nunique()
        <= 30
    )


@pytest.mark.parametrize("data", ["sf0.1", "awkward"])
def test_latency_percentiles_are_within_rank_error_bound(result, snapshot, data):
    latencies = defaultdict(list)
    for row in run_duckdb_sql(snapshot(data), build_sql("logged_requests")).to_pylist():
        if row["latency"] is not None:
            latencies[row["strategy"], row["query_date"].replace(day=1)].append(
                row["latency"]
            )
    for row in result("latency_percentiles", data).to_pylist():
        sorted_latencies = sorted(latencies[row["strategy"], row["month_start"]])
        ranks = np.arange(1, len(sorted_latencies) + 1)
        for percentile in (50, 95, 99):
            is_within_tolerance = (
                abs(ranks - percentile / 100 * len(sorted_latencies))
                <= 0.001 * len(sorted_latencies) + 1
            )
            assert (
                row[f"p{percentile}_ms"]
                in np.array(sorted_latencies)[is_within_tolerance]
            )


@pytest.mark.parametrize("data", ["sf0.1", "awkward"])
def test_approximate_distinct_counts_are_within_tolerance(result, snapshot, data):
    requesters = defaultdict(set)
    chunk_ids = defaultdict(set)
    for row in run_duckdb_sql(snapshot(data), build_sql("logged_requests")).to_pylist():
        scope_week = (
            "*" if row["business_unit"] is None else row["business_unit"],
            row["week_start"],
        )
        requesters[scope_week].add(row["requester_principal"])
        chunk_ids[scope_week].update(row["retrieved_chunk_ids"] or [])
    for row in result("distinct_requesters", data).to_pylist():
        scope_week = (row["scope"], row["week_start"])
        cumulative_requesters = set().union(
            *(
                requesters[key]
                for key in requesters
                if key[0] == scope_week[0] and key <= scope_week
            )
        )
        exact_sets = {
            "requesters": requesters[scope_week],
            "requesters_to_date": cumulative_requesters,
            "chunks_served": chunk_ids[scope_week],
        }
        for column, exact_set in exact_sets.items():
            assert row[column] == pytest.approx(len(exact_set - {None}), rel=0.03)
