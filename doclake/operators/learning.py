"""Training data and Spark ML pipelines for document labels and risk.

The train/holdout split uses a hash of the document id, so it is deterministic and no document
appears in both sets.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    datediff,
    get,
    greatest,
    lit,
    md5,
    substring,
    transform,
    when,
)

from doclake.functions import labels, text
from doclake.functions.arrays import ColumnOrName, bind_once
from doclake.operators import analytics, metadata
from doclake.operators.chunking import with_document_fields
from doclake.operators.manifest import join_file_results, get_current_rows
from doclake.relational.keyed import latest_per_key

_NUM_HASH_FEATURES = 2**17
# Most hash buckets are empty in a small corpus, so add-one smoothing would outweigh the real counts.
_SMOOTHING = 0.05


def is_holdout() -> Column:
    """Return true for documents in the holdout set (about 25%)."""
    return substring(md5("document_id"), 1, 1).isin("0", "1", "2", "3")


def unigrams_and_bigrams(text_col: ColumnOrName) -> Column:
    """Return an array of the text's unigrams followed by its bigrams."""

    def append_bigrams(terms: Column) -> Column:
        bigrams = transform(
            terms, lambda term, i: concat(term, lit(" "), get(terms, i + 1))
        )
        return concat(terms, array_compact(bigrams))

    return bind_once(text.terms(text_col), append_bigrams)


def build_text_classifier(classes: list[str]) -> Pipeline:
    """Build a pipeline that classifies the ``words`` array into the string column ``predicted``.

    The string column ``given`` is the training label. Complement naive Bayes (Rennie et al., 2003)
    trains in a single pass and is robust to class imbalance.
    """
    return Pipeline(
        stages=[
            StringIndexerModel.from_labels(
                classes, "given", "label", handleInvalid="keep"
            ),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
            ),
            NaiveBayes(modelType="complement", smoothing=_SMOOTHING),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=classes),
        ]
    )


def build_risk_regressor() -> Pipeline:
    """Build a single-pass ridge regression pipeline that predicts ``given`` from ``features``."""
    return Pipeline(
        stages=[LinearRegression(labelCol="given", regParam=0.005, solver="normal")]
    )


def build_type_examples(texts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each current document's ``text``, with its manifest type as ``given`` if known."""
    documents = metadata.clean_labels(get_current_rows(manifest))
    return join_file_results(documents, texts).select(
        "document_id",
        _null_if_unknown("doc_type", labels.DOCUMENT_TYPES).alias("given"),
        is_holdout().alias("is_holdout"),
        "text",
    )


def build_domain_examples(chunks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each published chunk's ``text``, with its document's domain as ``given`` if known."""
    domains = metadata.clean_labels(get_current_rows(manifest)).select(
        "document_id",
        _null_if_unknown("regulatory_domain", labels.REGULATORY_DOMAINS).alias("given"),
    )
    return with_document_fields(chunks, domains).select(
        "chunk_id",
        "document_id",
        "given",
        is_holdout().alias("is_holdout"),
        col("chunk_text").alias("text"),
    )


def build_risk_examples(
    texts: DataFrame, manifest: DataFrame, reviews: DataFrame, as_of: date
) -> DataFrame:
    """Return each current document's ``features``, with its latest risk in [0, 1] as ``given``.

    Features are derived only from the file and the manifest row, never from a review.
    """
    text_metrics = analytics.with_control_counts(texts).select(
        "file_name",
        "control_count",
        "obligation_count",
        text.token_count("text").alias("tokens"),
    )
    valid_reviews = reviews.filter(col("assessed_risk").between(0, 1))
    assessments = latest_per_key(
        valid_reviews, "document_id", "reviewed_ts", "review_id"
    ).select("document_id", col("assessed_risk").alias("given"))
    return (
        join_file_results(
            metadata.clean_labels(get_current_rows(manifest)), text_metrics
        )
        .join(assessments, "document_id", "left")
        .select(
            "document_id",
            "given",
            is_holdout().alias("is_holdout"),
            _risk_features(lit(as_of)).alias("features"),
        )
    )


def _null_if_unknown(label_col: str, vocabulary: tuple[str, ...]) -> Column:
    return when(col(label_col).isin(*vocabulary), col(label_col))


def _risk_features(as_of_col: Column) -> Column:
    """Build the feature vector, scaled to [0, 1] so that outliers cannot dominate the fit."""

    def saturate(amount: Column, half_saturation: float) -> Column:
        return amount / (amount + half_saturation)

    obligation_count = col("obligation_count")
    categories = {
        "sensitivity_level": labels.SENSITIVITY_LEVELS,
        "regulatory_domain": labels.REGULATORY_DOMAINS,
        "doc_type": labels.DOCUMENT_TYPES,
    }
    features = [
        saturate(obligation_count, 10),
        saturate(obligation_count / (col("tokens") + 1), 0.1),
        saturate(col("control_count"), 10),
        saturate(greatest(datediff(as_of_col, "effective_date"), lit(0)), 730),
        metadata.is_expired_on(as_of_col),
        col("expiration_date").isNull(),
        *(
            col(name).eqNullSafe(value)
            for name, values in categories.items()
            for value in values
        ),
    ]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))
