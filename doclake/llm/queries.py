"""Run the corpus operators with production settings on a directory of ``<table>.parquet`` files."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from doclake.functions.text import token_count
from doclake.llm import (
    embeddings,
    language,
    lines,
    mixing,
    near_duplicates,
    passages,
    pii,
)
from doclake.llm.pieces import Tokenizer
from doclake.scratch import materialize

SQL_DIR = Path(__file__).with_name("sql")
FOLDS = 5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_sql(query: Callable) -> str:
    """Load the equivalent DuckDB SQL for a query. Only queries expressible in SQL have one."""
    return (SQL_DIR / f"{query.__name__}.sql").read_text(encoding="utf-8")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen lines removed."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return lines.remove_repeated_runs(docs).drop("removed_runs")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-kind PII counts and digest, all spans, and redacted text."""
    redacted_df = pii.redact(read_table(spark, data_dir).select("doc_id", "text"))
    return redacted_df.select(
        "doc_id",
        *(
            size(pii.filter_spans_by_kind("pii_spans", kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(
            pii.format_spans(pii.filter_spans_by_kind("pii_spans", *pii.BASE_KINDS)),
            256,
        ).alias("base_sha256"),
        pii.format_spans("pii_spans").alias("spans"),
        "redacted_text",
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = Tokenizer(model_path)
    encoded_df = tokenizer.tokenize(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    round_trips = tokenizer.decode("token_ids") == coalesce("text", lit(""))
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and segments, holding one fold out of model training."""
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS == 0).alias("held_out")
    docs = read_table(spark, data_dir)
    model = language.fit(docs.filter(~held_out))
    return language.identify_language(
        docs.select("doc_id", held_out, "text"), model
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and decision for a flatter source/language mix."""
    profile_df = materialize(
        read_table(spark, data_dir).select(
            "doc_id",
            "source",
            "lang",
            mixing.classify_topic("text").alias("topic"),
            coalesce(token_count("text"), lit(0)).cast("long").alias("n_tokens"),
        )
    )
    return mixing.calibrate(
        profile_df, mixing.default_margins("topic"), "n_tokens"
    ).decide(profile_df)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.95 and its connected component."""
    return embeddings.components(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduped_df = passages.remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id", size("passages").alias("n_passages"), "passages", "text"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity 0.75 on 5-word shingles."""
    return near_duplicates.components(read_table(spark, data_dir))
