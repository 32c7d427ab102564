"""Test the built-in corpus queries on the supplied tables."""

import duckdb
import pytest
from pyspark.sql.functions import bool_and, col, crc32, when

from doclake.llm import queries
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(snapshot):
    return str(snapshot("sf0.01"))


@pytest.mark.parametrize(
    "query",
    [
        queries.line_dedup,
        queries.embedding_components,
        queries.near_duplicate_components,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = conn.sql(queries.load_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, folder).toArrow(), expected)


def test_language_id_is_accurate_on_holdout_without_label_leakage(
    spark, folder, tmp_path
):
    docs = queries.read_table(spark, folder)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    masked_df = docs.withColumn(
        "lang", when(is_held_out, "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        queries.language_id(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    )
    assert (
        "hidden" not in set(predictions.lang_pred)
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97


def test_all_documents_round_trip_through_token_ids(spark, folder):
    assert queries.piece_ids(spark, folder).agg(bool_and("round_trips")).first()[0]


def test_source_mix_downsamples_majority_language(spark, folder):
    mix = queries.source_mix(spark, folder).toPandas()
    is_majority_lang = mix.lang == mix.lang.mode()[0]
    share_before, share_after = (
        tokens[is_majority_lang].sum() / tokens.sum()
        for tokens in (mix.n_tokens, mix.n_tokens * mix.kept)
    )
    assert share_after < share_before and 0.2 < mix.kept.mean() < 1
