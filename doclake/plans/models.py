"""Jobs that train and save a model, score with the saved copy and record holdout metrics."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_set,
    count,
    equal_null,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from doclake.functions import labels, text
from doclake.functions.dates import resolve_run_timestamp
from doclake.operators import extraction, learning, topics
from doclake.scratch import materialize, materialize_with_metric
from doclake.sources import tables
from doclake.sources.inputs import Landing
from doclake.sources.warehouse import Warehouse

_NEUTRAL_RISK = 0.5


def train_document_type_model(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Train a text classifier on the manifest's types and predict each current document's type."""
    examples = learning.build_type_examples(
        extraction.decode_texts(landing.files), landing.manifest
    )
    tokens = learning.unigrams_and_bigrams("text")
    scored = _train_and_classify(
        warehouse, "document_type", examples, tokens, labels.DOCUMENT_TYPES
    )
    return scored.withColumnsRenamed(
        {"given": "given_type", "predicted": "predicted_type"}
    )


def learn_policy_domain(
    warehouse: Warehouse, chunks: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Train on document-level domain labels and predict the domain of each chunk with a term."""
    scored = _train_and_classify(
        warehouse,
        "policy_domain",
        learning.build_domain_examples(chunks, manifest),
        text.terms("text"),
        labels.REGULATORY_DOMAINS,
        is_scorable=text.has_term("text"),
    )
    return scored.withColumnsRenamed(
        {"given": "given_domain", "predicted": "predicted_domain"}
    )


def train_risk_model(
    warehouse: Warehouse,
    landing: Landing,
    reviews: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Train a regressor on human assessments and score each current document's risk from 0 to 1."""
    texts = extraction.decode_texts(landing.files)
    examples, label_range = materialize_with_metric(
        learning.build_risk_examples(
            texts, landing.manifest, reviews, as_of or resolve_run_timestamp().date()
        ),
        array(
            *(
                agg_func(when(_is_training(), col("given")))
                for agg_func in (F.min, F.max)
            )
        ),
    )
    min_label, max_label = label_range
    if min_label == max_label:
        constant = lit(_NEUTRAL_RISK if min_label is None else min_label)
        scored = examples.withColumn("prediction", constant)
        model_path = None
    else:
        train_df = examples.filter(_is_training())
        model, model_path = _fit_and_save(
            warehouse, "risk_score", learning.build_risk_regressor(), train_df
        )
        scored = model.transform(examples)
    risk = F.round(least(greatest("prediction", lit(0.0)), lit(1.0)), 6)
    scored = scored.select(
        "document_id", "given", "is_holdout", risk.alias("risk_score")
    )
    squared_error = (col("risk_score") - col("given")) ** 2
    rmse = sqrt(avg("value"))
    result = _save_scores_and_metrics(
        warehouse, "risk_score", model_path, scored, "rmse", squared_error, rmse
    )
    return result.withColumnRenamed("given", "assessed_risk")


def discover_topics(
    warehouse: Warehouse,
    chunks: DataFrame,
    embeddings: DataFrame,
    model: str,
    dim: int,
    topic_count: int = 30,
) -> DataFrame:
    """Cluster documents into topics, save the centroids and return the topic assignments."""
    document_vectors = topics.compute_document_vectors(chunks, embeddings, model, dim)
    assignments, centroids = topics.discover_topics(document_vectors, topic_count)
    warehouse.overwrite(tables.TOPIC_CENTRES, centroids)
    return assignments


def _is_training() -> Column:
    return col("given").isNotNull() & ~col("is_holdout")


def _train_and_classify(
    warehouse: Warehouse,
    model_name: str,
    examples: DataFrame,
    tokens: Column,
    classes: Sequence[str],
    is_scorable: Column | None = None,
) -> DataFrame:
    """Train a classifier and replace ``text`` with ``predicted`` and ``confidence`` columns.

    Falls back to a constant prediction if the training set has fewer than two classes.
    """
    is_scorable = lit(True) if is_scorable is None else is_scorable
    is_training = _is_training() & is_scorable
    examples, train_classes = materialize_with_metric(
        examples, collect_set(when(is_training, col("given")))
    )
    if len(train_classes) > 1:
        tokenized = examples.withColumn("words", tokens)
        pipeline = learning.build_text_classifier(sorted(train_classes))
        model, model_path = _fit_and_save(
            warehouse, model_name, pipeline, tokenized.filter(is_training)
        )
        scored = model.transform(tokenized)
        predicted = col("predicted")
        confidence = F.round(array_max(vector_to_array(col("probability"))), 6)
    else:
        scored, model_path = examples, None
        predicted = lit((train_classes or classes)[0])
        confidence = lit(1 / len(classes))
    scored = scored.select(
        *examples.drop("text").columns,
        when(is_scorable, predicted).alias("predicted"),
        when(is_scorable, confidence).alias("confidence"),
    )
    is_correct = when(col("given").isNotNull(), equal_null("predicted", "given")).cast(
        "int"
    )
    return _save_scores_and_metrics(
        warehouse, model_name, model_path, scored, "accuracy", is_correct, avg("value")
    )


def _fit_and_save(
    warehouse: Warehouse, model_name: str, pipeline: Pipeline, train_df: DataFrame
) -> tuple[PipelineModel, str]:
    """Fit the pipeline and save it to a unique path, so earlier models stay available."""
    model_path = (
        f"{warehouse.root}/{warehouse.prefix}models/{model_name}/{uuid.uuid4().hex}"
    )
    pipeline.fit(train_df).save(model_path)
    return PipelineModel.load(model_path), model_path


def _save_scores_and_metrics(
    warehouse: Warehouse,
    model_name: str,
    model_path: str | None,
    scored: DataFrame,
    metric_name: str,
    row_metric: Column,
    metric_agg: Column,
) -> DataFrame:
    """Materialize the scores and record the holdout document count and evaluation metric.

    ``metric_agg`` aggregates ``value``, the per-document mean of ``row_metric``, so documents are
    weighted equally regardless of their chunk count.
    """
    scored = materialize(scored)
    document_metrics = (
        scored.filter("is_holdout")
        .groupBy("document_id")
        .agg(avg(row_metric).alias("value"))
    )
    holdout_count, metric_value = document_metrics.agg(
        count("value"), metric_agg
    ).first()
    warehouse.append_record(
        tables.MODEL_RUNS,
        model_name=model_name,
        model_path=model_path,
        trained_ts=resolve_run_timestamp(),
        metric=metric_name,
        holdout_rows=holdout_count,
        holdout_value=metric_value,
    )
    return scored
