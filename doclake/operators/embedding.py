"""Text embedding with a pluggable model and an offline default."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, sqrt, when, zip_with

from doclake.functions import text, vectors
from doclake.functions.arrays import bind_once
from doclake.operators.inference import ModelLoader, infer


class EmbeddingModel(Protocol):
    """A deterministic mapping from text to vectors of length ``dim``."""

    name: str
    dim: int

    def encode(self, df: DataFrame, text_expr: Column, output_column: str) -> DataFrame:
        """Add each text's vector as the ``array<double>`` column ``output``; null on failure."""


@dataclass(frozen=True)
class HashingModel:
    """Signed feature hashing of a text's terms (Weinberger et al., 2009).

    Needs no model weights and runs entirely in the JVM. Similarity is lexical: texts are close if
    they share terms. Term counts are square-root scaled so that frequent words do not dominate.
    """

    name: str = "hashed-terms-v1"
    dim: int = 256

    def encode(self, df: DataFrame, text_expr: Column, output_column: str) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="_terms", outputCol="_counts", numFeatures=2 * self.dim
        )
        term_counts = hashing_tf.transform(
            df.withColumn("_terms", text.terms(text_expr))
        )
        vector = bind_once(vector_to_array(col("_counts")), self._fold)
        return term_counts.withColumn(output_column, vector).drop("_terms", "_counts")

    def _fold(self, counts: Column) -> Column:
        """Subtract the second half of the hash buckets from the first, after square-root scaling.

        If the halves are equal, return the unscaled first half so they do not cancel to a zero vector.
        """
        positive = F.slice(counts, 1, self.dim)
        negative = F.slice(counts, self.dim + 1, self.dim)
        signed = zip_with(positive, negative, lambda a, b: sqrt(a) - sqrt(b))
        return when(positive == negative, positive).otherwise(signed)


@dataclass(frozen=True)
class PythonModel:
    """Adapter for a Python model. ``load`` returns a function mapping a list of texts to vectors."""

    name: str
    dim: int
    load: ModelLoader
    batch_size: int = 64

    def encode(self, df: DataFrame, text_expr: Column, output_column: str) -> DataFrame:
        return df.withColumn(
            output_column, infer(text_expr, self.load, "array<double>", self.batch_size)
        )


def embed(
    df: DataFrame, text_column: str, output_column: str, model: EmbeddingModel
) -> DataFrame:
    """Add a validated embedding per row, or null if the text has no terms or the model fails on it."""
    embeddable_text = when(text.has_term(text_column), col(text_column))

    def null_if_invalid(vector: Column) -> Column:
        return when(
            (array_size(vector) == model.dim) & vectors.is_sound(vector), vector
        )

    return model.encode(df, embeddable_text, output_column).withColumns(
        {
            output_column: bind_once(output_column, null_if_invalid),
            "embedding_model": lit(model.name),
        }
    )


def embed_questions(questions: DataFrame, model: EmbeddingModel) -> DataFrame:
    """Fill in missing ``question_vector`` values by embedding the question text."""
    is_missing_vector = col("question_vector").isNull()
    embedded = embed(
        questions.filter(is_missing_vector), "question_text", "question_vector", model
    )
    return questions.filter(~is_missing_vector).unionByName(embedded)


def embed_chunks(
    chunks: DataFrame, model: EmbeddingModel, run_ts: datetime
) -> DataFrame:
    """Build one embeddings table row per row of ``chunks``, with status ``pending`` or ``error``.

    ``chunk_index`` is passed through if present, so vectors get the same storage layout as their chunks.
    """
    vector = col("embedding_vector")
    return embed(chunks, "chunk_text", "embedding_vector", model).select(
        "chunk_id",
        "document_id",
        *{"chunk_index"}.intersection(chunks.columns),
        "embedding_model",
        lit(model.dim).alias("embedding_dim"),
        vector,
        vectors.norm(vector).alias("vector_norm"),
        when(vector.isNull(), "error").otherwise("pending").alias("index_status"),
        lit(run_ts).alias("indexed_ts"),
    )
