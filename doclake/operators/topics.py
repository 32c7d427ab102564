"""Discover topics by clustering documents on their chunk embeddings."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, broadcast, col, count, lit

from doclake.functions import vectors
from doclake.operators.chunking import deduplicate_chunks
from doclake.operators.vector_status import current_vectors
from doclake.scratch import materialize, materialize_with_metric

_DOCUMENTS_PER_TASK = 100_000
_MIN_TASKS = 8
_KMEANS_ITERATIONS = 15


class Topics(NamedTuple):
    members: DataFrame
    centres: DataFrame


def compute_document_vectors(
    chunks: DataFrame, embeddings: DataFrame, model: str, dim: int
) -> DataFrame:
    """Average each document's L2-normalized chunk vectors into ``features``.

    Only a chunk's latest vector is used, and only if it is finite, nonzero and matches ``model``
    and ``dim``.
    """
    valid_embeddings = (
        current_vectors(embeddings)
        .filter(
            (col("embedding_model") == model) & (array_size("embedding_vector") == dim)
        )
        .filter(vectors.is_sound("embedding_vector"))
        .select("chunk_id", "embedding_vector")
    )
    unit_vector = array_to_vector(vectors.l2_normalize("embedding_vector"))
    return (
        deduplicate_chunks(chunks)
        .join(valid_embeddings, "chunk_id")
        .groupBy("document_id")
        .agg(
            count("*").alias("chunk_count"),
            Summarizer.mean(unit_vector).alias("features"),
        )
    )


def discover_topics(
    documents: DataFrame, topic_count: int = 30, seed: int = 7
) -> Topics:
    """Cluster documents into at most ``topic_count`` topics and add their centroid distances."""
    documents, document_count = materialize_with_metric(documents, count("*"))
    if document_count > 1 and topic_count > 1:
        # K-means initialization is seeded per partition, so partitioning must be deterministic.
        num_partitions = max(
            _MIN_TASKS, math.ceil(document_count / _DOCUMENTS_PER_TASK)
        )
        repartitioned = documents.repartition(
            num_partitions, "document_id"
        ).sortWithinPartitions("document_id")
        # The block solver fails when there are fewer distinct vectors than clusters.
        kmeans = KMeans(
            k=topic_count, maxIter=_KMEANS_ITERATIONS, seed=seed, solver="row"
        )
        assignments = (
            kmeans.setPredictionCol("topic_id").fit(repartitioned).transform(documents)
        )
    else:
        assignments = documents.withColumn("topic_id", lit(0))

    centroids = materialize(
        assignments.groupBy("topic_id").agg(
            count("*").alias("document_count"),
            vector_to_array(Summarizer.mean(col("features"))).alias("centre"),
        )
    )
    members = assignments.join(broadcast(centroids), "topic_id").select(
        "document_id",
        "chunk_count",
        "topic_id",
        vectors.euclidean_distance(vector_to_array(col("features")), "centre").alias(
            "distance"
        ),
    )
    return Topics(members, centroids)
