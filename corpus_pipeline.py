"""Turns a table of raw documents into a deduplicated, balanced and tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including any beyond ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``. Empty input produces empty output, and texts are always read in full.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from doclake import hadoop
from doclake.functions.text import is_filled, token_count
from doclake.llm import language, lines, mixing, near_duplicates
from doclake.llm.pieces import Tokenizer
from doclake.llm.queries import read_table
from doclake.llm.rows import pack_rows, unpack_rows
from doclake.scratch import new_scratch_path, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes a
    document from training. Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language_score(docs, language.fit(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed for shortened documents. All others pass through unchanged, even if
    their text or id is null. Duplicate rows are not matched against each other here; the next
    stage deduplicates them.
    """
    deduped_df = lines.remove_repeated_runs(
        pack_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_shortened = col("n_lines_removed") > 0
    n_chars = when(is_shortened, length("text")).otherwise(col("row.n_chars"))
    return unpack_rows(
        deduped_df.filter(~is_shortened | is_filled("text")),
        {"text": col("text"), "n_chars": n_chars},
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of any duplicate rows.

    Documents with no words or a null id are never treated as near duplicates and are kept.
    """
    return near_duplicates.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to rebalance sources and languages while preserving the topic distribution.

    A null source or language is its own category. Null and empty texts have zero weight, and
    duplicate rows are kept or dropped together.
    """
    margins = mixing.default_margins(mixing.classify_topic("text"))
    return mixing.calibrate(docs, margins, token_count("text")).sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null or empty text has no tokens."""
    return Tokenizer().tokenize(docs).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Outputs go to ``work_folder``, by default a new folder under ``spark.checkpoint.dir``. Pass the
    folder of an earlier run over the same documents to resume after its completed stages.
    """
    work_folder = work_folder or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = _load_or_compute(
            spark, f"{work_folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the successful attempt in ``folder``, or run a new one and clean up its scratch files.

    Incomplete attempts are skipped and left in place.
    """
    attempt_paths = (f"{folder}/attempt-{attempt}" for attempt in count(1))
    for path in attempt_paths:
        if hadoop.exists(spark, f"{path}/_SUCCESS"):
            break
        if not hadoop.exists(spark, path):
            with scratch_scope(spark):
                compute().write.parquet(path)
            break
    return spark.read.parquet(path)
