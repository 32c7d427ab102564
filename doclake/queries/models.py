"""Classification, risk scoring and topic modeling queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doclake.plans import models
from doclake.queries.defaults import DEFAULT_REPORT_DATE, TARGET_DIM, TARGET_MODEL
from doclake.sources.snapshot import Snapshot
from doclake.sources.warehouse import Warehouse


def learn_document_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current document's type from its text, alongside the manifest label."""
    data = Snapshot(spark, data_dir)
    return models.train_document_type_model(Warehouse.scratch(spark), data.landing)


def learn_policy_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each published chunk's regulatory domain from its text."""
    data = Snapshot(spark, data_dir)
    return models.learn_policy_domain(
        Warehouse.scratch(spark), data.chunks, data.manifest
    )


def learn_risk_score(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Score each current document's risk with a model trained on human reviews."""
    data = Snapshot(spark, data_dir)
    return models.train_risk_model(
        Warehouse.scratch(spark), data.landing, data.reviews, as_of
    )


def discover_topics(
    spark: SparkSession, data_dir: str, model: str = TARGET_MODEL, dim: int = TARGET_DIM
) -> DataFrame:
    """Assign each document a topic by unsupervised learning on its chunk embeddings."""
    data = Snapshot(spark, data_dir)
    return models.discover_topics(
        Warehouse.scratch(spark), data.chunks, data.vectors, model, dim
    )
