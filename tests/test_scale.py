"""Skew-handling primitives match plain Spark results, and query plans keep their expected shape."""

import random
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, spark_partition_id, when

from doclake.functions.chunks import ChunkSize
from doclake.operators import chunking, evaluation, extraction, retrieval, tiles
from doclake.operators.synthetic import generate_manifest
from doclake.queries.catalog import get_all_queries
from doclake.queries.restated import build_sql
from doclake.relational import graph, joins, sieve
from doclake.relational.ordering import with_window_columns
from doclake.sources.snapshot import Snapshot
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    run_duckdb_sql,
    collect_sorted_tuples,
)

LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-data code paths."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(tiles, "ENTRIES_PER_TILE", 7)
    monkeypatch.setattr(tiles, "QUESTIONS_PER_TILE", 20)
    with configured(spark, LARGE_SCALE_CONF):
        yield


def make_skewed_df(spark, num_rows):
    """Build a skewed DataFrame where 50% of the rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 97)
    return spark.range(num_rows).select(key.alias("key"), "id")


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, how):
    skewed_df = make_skewed_df(spark, 60_000)
    lookup_df = spark.range(120).select(
        (col("id") % 90).alias("key"), col("id").alias("value")
    )
    if how == "left_anti":
        lookup_df = lookup_df.where("key <> 0")
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = joins.salted_join(skewed_df, lookup_df, "key", how, by="id")
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed_df.join(lookup_df, "key", how)
        )
        partition_sizes = Counter(
            collect_sorted_tuples(joined_df.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_salted_join_matches_hot_key_against_wider_key_type(spark):
    skewed_df = make_skewed_df(spark, 6_000).withColumn("key", col("key").cast("int"))
    lookup_df = spark.range(3).toDF("key")
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = joins.salted_join(skewed_df, lookup_df, "key", by="id")
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed_df.join(lookup_df, "key")
        )


def test_salted_join_splits_hundreds_of_hot_keys(spark):
    num_hot_keys, rows_per_key = 300, 1_000
    key = when(
        col("id") < num_hot_keys * rows_per_key, col("id") % num_hot_keys
    ).otherwise(col("id"))
    skewed_df = spark.range(num_hot_keys * rows_per_key + 10_000).select(
        key.alias("key"), "id"
    )
    lookup_df = spark.range(num_hot_keys).select(col("id").alias("key"))
    with configured(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "400"}):
        joined_df = joins.salted_join(skewed_df, lookup_df, "key", by="id")
        tasks_pdf = joined_df.select(
            "key", spark_partition_id().alias("task")
        ).toPandas()
    assert len(tasks_pdf) == num_hot_keys * rows_per_key
    assert tasks_pdf.groupby("key")["task"].nunique().min() > 4


@pytest.mark.parametrize(
    ("max_bits", "most_strays"), [(sieve.MAX_BITS, 0.01), (40_000, 0.25), (64, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_bits, most_strays
):
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    split_dfs = sieve.sift(
        spark.range(100_000), spark.range(0, 100_000, 10), [col("id")]
    )
    candidate_keys, rejected_keys = (df.toArrow()["id"].to_pylist() for df in split_dfs)
    assert sorted(candidate_keys + rejected_keys) == list(range(100_000))
    assert all(key % 10 for key in rejected_keys)
    assert len(candidate_keys) <= 10_000 + most_strays * 90_000


def test_large_stored_lookup_matches_plain_join(spark, as_if_large):
    skewed_df = make_skewed_df(spark, 2_000).withColumn("key", col("key").cast("int"))
    lookup_df = spark.createDataFrame(
        [(0, "a"), (5, "b"), (5, "c"), (None, "d")], "key long, v string"
    )
    lookup = joins.StoredLookup(lookup_df, "key")
    join_methods = {
        "left_semi": lookup.matching,
        "left_anti": lookup.not_matching,
        "left": lookup.beside,
    }
    for how, join in join_methods.items():
        assert collect_sorted_tuples(join(skewed_df)) == collect_sorted_tuples(
            skewed_df.join(lookup_df, "key", how)
        )


def test_bloom_filter_is_applied_without_shuffle(spark, as_if_large, capsys):
    for df in joins.StoredLookup(spark.range(50), "id").sift(spark.range(1_000)):
        plan = get_physical_plan(df, capsys)
        assert "BroadcastHashJoin" in plan and " Exchange " not in plan


def test_with_window_columns_matches_native_window_functions(spark, as_if_large):
    df = make_skewed_df(spark, 5_000).withColumn(
        "rare", when(col("id") % 1500 == 0, col("id"))
    )
    sparse_col = col("rare")
    window = Window.partitionBy("key").orderBy("id")
    actual_df = with_window_columns(
        df,
        ["key"],
        ["id"],
        totals={"total": col("id")},
        previous={"before": sparse_col},
        following={"after": sparse_col},
    )
    expected_df = df.select(
        "*",
        F.sum("id").over(window),
        last(sparse_col, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first(sparse_col, True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(3).sample(range(600), 600)
    star = [(9_999, leaf) for leaf in range(1_000, 4_000)]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star], "source int, target int"
    )
    assert collect_sorted_tuples(graph.connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 600)),
        *((node, 1_000) for node in [*range(1_001, 4_000), 9_999]),
    ]


def test_shortest_paths_on_directed_cycle(spark):
    num_nodes = 70
    edges_df = spark.createDataFrame(
        [(n, (n + 1) % num_nodes) for n in range(num_nodes)], "source int, target int"
    )
    assert collect_sorted_tuples(graph.shortest_paths(edges_df)) == [
        (a, b, (b - a) % num_nodes)
        for a in range(num_nodes)
        for b in range(num_nodes)
        if a != b
    ]


@pytest.mark.parametrize(
    "query",
    [
        "access_review",
        "answer_lineage",
        "build_prompts",
        "duplicate_families",
        "eval_regressions",
        "file_inventory",
        "gold_refresh",
        "retrieval_candidates",
        "section_changes",
        "secured_chunks",
        "topk_cosine",
        "topk_hybrid",
        "version_history",
    ],
)
def test_large_data_code_paths_match_reference_sql(spark, snapshot, as_if_large, query):
    snapshot_dir = snapshot("awkward")
    assert_same_rows(
        get_all_queries()[query](spark, str(snapshot_dir)).toArrow(),
        run_duckdb_sql(snapshot_dir, build_sql(query)),
    )


def test_extraction_avoids_shuffles_and_python_udfs(awkward, capsys):
    texts_df = extraction.decode_texts(awkward.table("landing_files"))
    for transform in (
        extraction.pages,
        extraction.sections,
        extraction.headings,
        chunking.chunk_texts,
    ):
        plan = get_physical_plan(transform(texts_df), capsys)
        assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        "documents_in_force",
        "retrieval_mix_drift",
        "retrieval_candidates",
        "topk_keyword",
    ],
)
def test_grid_and_search_queries_avoid_cross_joins(spark, snapshot, capsys, query):
    plan = get_physical_plan(
        get_all_queries()[query](spark, str(snapshot("awkward"))), capsys
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_access_filter_is_pushed_down_to_chunk_scan(spark, snapshot, capsys):
    secured_df = get_all_queries()["secured_chunks"](
        spark, str(snapshot("sf0.01")), ["u00001@corp.example"]
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(secured_df, capsys)
    assert re.search(
        r"PushedFilters: \[.*business_unit.*sensitivity_level.*\], ReadSchema", plan
    )
    assert "Join" not in plan


def test_only_cited_texts_and_query_terms_are_shuffled(
    spark, snapshot, stored_plans, capsys
):
    data = Snapshot(spark, str(snapshot("sf0.01")))
    scoring_plan = get_physical_plan(
        evaluation.score_answers(data.samples, data.chunks), capsys
    )
    chunk_scan_stage = scoring_plan.partition("chunk_text:string>")[0].rpartition(
        " Exchange "
    )[2]
    assert "LeftSemi" in chunk_scan_stage

    retrieval.keyword_search(
        retrieval.prepare_searches(data.questions), data.chunks, data.manifest
    )
    (text_scan_plan,) = (plan for plan in stored_plans if "chunk_text" in plan)
    post_shuffle, _, pre_shuffle = text_scan_plan.rpartition(" Exchange ")
    assert "chunk_text" not in post_shuffle and "LeftSemi" in pre_shuffle


def test_chunk_offsets_are_correct_for_very_long_section(spark):
    num_words = 200_000
    texts_df = make_df(spark, "text string", [{"text": "ab " * num_words}])
    chunks_df = chunking.chunk_texts(texts_df, ChunkSize(1, 0))
    assert chunks_df.where("start_char_offset = 3 * chunk_index").count() == num_words


def test_document_with_many_sections_is_fully_chunked(spark):
    num_sections = 100_000
    texts_df = make_df(
        spark, "text string", [{"text": "1.1 RULE\nkeep it\n" * num_sections}]
    )
    assert (
        chunking.chunk_texts(texts_df).agg(F.max("chunk_index")).first()[0]
        == num_sections - 1
    )


def test_cosine_search_is_scale_invariant_at_extreme_magnitudes(spark, awkward):
    searches_df = retrieval.prepare_searches(awkward.questions)
    entries_df = retrieval.get_vector_entries(awkward.corpus)

    def scale_vectors(df, vector_col, factor):
        return df.withColumn(
            vector_col, F.transform(vector_col, lambda value: value * factor)
        )

    scaled_hits_df = retrieval.cosine_search(
        scale_vectors(searches_df, "question_vector", 1e-250),
        scale_vectors(entries_df, "embedding_vector", 1e250),
    )
    assert collect_sorted_tuples(scaled_hits_df) == collect_sorted_tuples(
        retrieval.cosine_search(searches_df, entries_df)
    )


def test_generated_rows_do_not_depend_on_partitioning(spark):
    def generate_rows(num_partitions):
        with configured(
            spark, {"spark.sql.leafNodeDefaultParallelism": num_partitions}
        ):
            return collect_sorted_tuples(
                generate_manifest(spark, 200, 7, date(2024, 6, 30))
            )

    assert generate_rows("1") == generate_rows("13")


def make_weighted_terms(num_searches, num_entries):
    """Generate searches and entries with few distinct weights, skewed terms and many ties."""
    rng = random.Random(0)

    def make_bag_of_words(size):
        terms = sorted({f"t{int(rng.paretovariate(0.6))}" for _ in range(size)})
        weights = [rng.choice([0.1, 0.3, 0.3000001]) * len(term) ** 3 for term in terms]
        return {
            "terms": terms,
            "weights": weights,
            "business_unit": rng.choice([None, "a", "b"]),
        }

    searches = [
        {
            "query_id": f"q{n}",
            "k": rng.choice([1, 5]),
            "levels": ["public"],
            **make_bag_of_words(6),
        }
        for n in range(num_searches)
    ]
    entries = [
        {"chunk_id": f"c{n}", "sensitivity_level": "public", **make_bag_of_words(9)}
        for n in range(num_entries)
    ]
    return searches, entries


def find_term_matches(spark, searches, entries):
    common_schema = "terms array<string>, weights array<double>, business_unit string, doc_type string"
    search_schema = "query_id string, k int, levels array<string>, effective_from date, effective_to date"
    entry_schema = "chunk_id string, sensitivity_level string, effective_date date"
    input_dfs = make_df(spark, f"{search_schema}, {common_schema}", searches), make_df(
        spark, f"{entry_schema}, {common_schema}", entries
    )
    return tiles.find_top_k_matches(*input_dfs, (), tiles.TERM_WEIGHT_SCORER)


@pytest.mark.parametrize("entries_per_tile", [10, 1_000])
def test_pruned_keyword_search_matches_brute_force(
    spark, monkeypatch, entries_per_tile
):
    monkeypatch.setattr(tiles, "ENTRIES_PER_TILE", entries_per_tile)
    monkeypatch.setattr(tiles, "QUESTIONS_PER_TILE", 1)
    searches, entries = make_weighted_terms(300, 400)
    expected = []
    for search in searches:
        query_weights = dict(zip(search["terms"], search["weights"]))
        candidates = []
        for entry in entries:
            score = 0.0
            for term, weight in zip(entry["terms"], entry["weights"]):
                score += query_weights.get(term, 0) * weight
            if score and search["business_unit"] in (None, entry["business_unit"]):
                candidates.append((-int(score * 1e6 + 0.5) / 1e6, entry["chunk_id"]))
        top_k = enumerate(sorted(candidates)[: search["k"]], 1)
        expected += [
            (search["query_id"], rank, chunk_id, -score)
            for rank, (score, chunk_id) in top_k
        ]
    assert sorted(
        collect_sorted_tuples(find_term_matches(spark, searches, entries))
    ) == sorted(expected)


def test_thousands_of_keyword_searches_do_not_replicate_entries(spark, monkeypatch):
    lookups = []

    def spy_stored_lookup(df, keys):
        lookups.append(joins.StoredLookup(df, keys))
        return lookups[-1]

    monkeypatch.setattr(tiles, "StoredLookup", spy_stored_lookup)
    assert not find_term_matches(spark, *make_weighted_terms(5_000, 50)).isEmpty()
    assert [collect_sorted_tuples(lookup.rows, "batch") for lookup in lookups] == [
        [(1,)]
    ]
