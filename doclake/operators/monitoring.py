"""Usage, latency and drift metrics computed from the assistant's query log.

Window functions in this module run over aggregates, such as daily rows per strategy, never over
individual requests.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    percentile_approx,
    posexplode_outer,
    struct,
    try_divide,
    when,
    xxhash64,
)

from doclake.functions import dates, text
from doclake.operators import metadata, requests
from doclake.operators.chunking import deduplicate_chunks, with_document_fields
from doclake.operators.evaluation import filter_curated_samples
from doclake.operators.manifest import get_current_rows
from doclake.relational.joins import salted_join
from doclake.relational.ordering import with_window_columns
from doclake.scratch import materialize

# Quantile rank error is at most 1/10,000; 2^14 HLL registers give a standard error of 0.8%.
_QUANTILE_ACCURACY = 10_000
_HLL_LG_CONFIG_K = 14


def compute_daily_drift(query_log: DataFrame) -> DataFrame:
    """Compute daily volume, empty retrieval rate, latency and ratings per strategy.

    Each day is compared with the strategy's previous day with requests. The 95th percentile is
    exact, computed from a histogram with one row per millisecond value.
    """
    group_cols = ["query_date", "strategy"]
    request_metrics = query_log.select(
        "query_id",
        dates.utc_day("query_ts").alias("query_date"),
        requests.strategy().alias("strategy"),
        requests.valid_latency().alias("latency"),
        requests.valid_rating().alias("rating"),
        requests.is_empty_retrieval().alias("is_empty"),
    )
    histogram = (
        requests.deduplicate_requests(request_metrics)
        .groupBy(*group_cols, "latency")
        .agg(
            count("*").alias("requests"),
            count("latency").alias("timed"),
            count_if("is_empty").alias("empty"),
            count("rating").alias("rated"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    day_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("timed").over(day_window.orderBy("latency"))
    daily_metrics = (
        histogram.withColumn(
            "is_tail", cumulative_count * 100 >= F.sum("timed").over(day_window) * 95
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("requests").alias("request_count"),
            (F.sum("empty") / F.sum("requests")).alias("empty_share"),
            try_divide(F.sum(col("latency") * col("timed")), F.sum("timed")).alias(
                "mean_latency_ms"
            ),
            F.min(when(col("is_tail"), col("latency"))).alias("p95_latency_ms"),
            try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
        )
    )

    def previous_value(col_name: str) -> Column:
        return lag(col_name).over(Window.partitionBy("strategy").orderBy("query_date"))

    return daily_metrics.withColumns(
        {
            "count_change": col("request_count") - previous_value("request_count"),
            "p95_change": col("p95_latency_ms") - previous_value("p95_latency_ms"),
            "previous_rating": previous_value("mean_rating"),
        }
    )


def compute_hourly_metrics(query_log: DataFrame) -> DataFrame:
    """Compute request counts, empty retrieval counts and latency per UTC hour and strategy."""
    request_metrics = query_log.select(
        "query_id",
        dates.truncate_to_utc_hour("query_ts").alias("hour_start"),
        requests.strategy().alias("strategy"),
        requests.valid_latency().alias("latency"),
        requests.is_empty_retrieval().alias("is_empty"),
    )
    return (
        requests.deduplicate_requests(request_metrics)
        .groupBy("hour_start", "strategy")
        .agg(
            count("*").alias("request_count"),
            count_if("is_empty").alias("empty_count"),
            avg("latency").alias("mean_latency_ms"),
            F.max("latency").alias("max_latency_ms"),
        )
    )


def latency_percentiles(query_log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per strategy and UTC month with mergeable sketches."""
    quantiles = percentile_approx("latency_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        requests.deduplicate_requests(query_log.filter(col("latency_ms") >= 0))
        .groupBy(
            requests.strategy().alias("strategy"),
            dates.utc_month("query_ts").alias("month_start"),
        )
        .agg(
            count("*").alias("request_count"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )


def estimate_weekly_reach(query_log: DataFrame) -> DataFrame:
    """Estimate distinct requesters, chunks and cumulative requesters per business unit and week.

    These are HyperLogLog estimates. The cumulative count merges the weekly sketches, so the log is
    scanned only once.
    """
    is_first = coalesce("index", lit(0)) == 0
    weekly_sketches = (
        requests.deduplicate_requests(query_log)
        .select(
            coalesce("business_unit", lit("*")).alias("scope"),
            dates.truncate_to_utc_week("query_ts").alias("week_start"),
            "requester_principal",
            "retrieved_chunk_ids",
        )
        .select("*", posexplode_outer("retrieved_chunk_ids").alias("index", "chunk_id"))
        .groupBy("scope", "week_start")
        .agg(
            count_if(is_first).alias("request_count"),
            _hll_sketch(when(is_first, col("requester_principal"))).alias("people"),
            _hll_sketch(col("chunk_id")).alias("chunks"),
        )
    )
    cumulative_sketch = hll_union_agg("people").over(
        Window.partitionBy("scope").orderBy("week_start")
    )
    return weekly_sketches.select(
        "scope",
        "week_start",
        "request_count",
        hll_sketch_estimate("people").alias("requesters"),
        hll_sketch_estimate(cumulative_sketch).alias("requesters_to_date"),
        hll_sketch_estimate("chunks").alias("chunks_served"),
    )


def find_frequent_questions(
    query_log: DataFrame, samples: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return questions that make up at least ``min_share`` of the total, flagging curated ones.

    Questions that normalize to the same terms are grouped together. Counts are exact.
    """
    question_key = array_join(text.terms("question_text"), " ").alias("question_key")
    questions = query_log.filter(text.has_term("question_text")).select(
        "query_id", question_key
    )
    counts = materialize(
        requests.deduplicate_requests(questions)
        .groupBy("question_key")
        .agg(count("*").alias("ask_count"))
    )
    total = counts.agg(F.sum("ask_count")).scalar()
    curated = (
        filter_curated_samples(samples)
        .select(question_key)
        .distinct()
        .withColumn("is_curated", lit(True))
    )
    frequent = counts.filter(col("ask_count") / total >= min_share)
    return frequent.join(curated, "question_key", "left").fillna(False)


def compute_domain_distribution(
    query_log: DataFrame, chunks: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Compute each regulatory domain's share of retrieved passages for every week with retrievals."""
    documents = metadata.clean_labels(get_current_rows(manifest))
    chunk_domains = with_document_fields(
        chunks.select("chunk_id", "document_id"),
        documents.select("document_id", "regulatory_domain"),
    ).fillna("UNKNOWN", ["regulatory_domain"])
    counts = materialize(
        requests.join_retrieved_chunks(query_log, chunk_domains)
        .groupBy(
            dates.truncate_to_utc_week("query_ts").alias("week_start"),
            "regulatory_domain",
        )
        .agg(count("*").alias("retrieval_count"))
    )
    # Collect the weeks into an array so each domain also gets rows for weeks it had no retrievals.
    weekly_totals = (
        counts.groupBy("week_start")
        .agg(F.sum("retrieval_count").alias("week_total"))
        .agg(collect_list(struct("week_start", "week_total")))
        .scalar()
    )
    total = counts.agg(F.sum("retrieval_count")).scalar()
    share = col("retrieval_count") / col("week_total")
    domain_window = Window.partitionBy("regulatory_domain").orderBy("week_start")
    return (
        counts.groupBy("regulatory_domain")
        .agg(F.sum("retrieval_count").alias("domain_total"))
        .withColumn("calendar", weekly_totals)
        .select("regulatory_domain", "domain_total", inline("calendar"))
        .join(counts, ["week_start", "regulatory_domain"], "left")
        .fillna(0)
        .select(
            "week_start",
            "regulatory_domain",
            "retrieval_count",
            share.alias("week_share"),
            lag(share).over(domain_window).alias("previous_share"),
            (col("domain_total") / total).alias("overall_share"),
        )
    )


def compute_document_exposure(query_log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute request count, distinct requesters and last retrieval time per published document."""
    chunk_documents = chunks.select("chunk_id", "document_id")
    retrieval_stats = (
        requests.join_retrieved_chunks(query_log, chunk_documents)
        .select("query_id", "document_id", "requester_principal", "query_ts")
        .distinct()
        .groupBy("document_id")
        .agg(
            count("*").alias("request_count"),
            count_distinct("requester_principal").alias("requester_count"),
            F.max("query_ts").alias("last_retrieved_ts"),
        )
    )
    retrieved_ids = query_log.select(
        explode("retrieved_chunk_ids").alias("chunk_id")
    ).distinct()
    chunk_stats = (
        deduplicate_chunks(chunk_documents)
        .join(retrieved_ids.withColumn("is_used", lit(True)), "chunk_id", "left")
        .groupBy("document_id")
        .agg(
            count("*").alias("chunk_count"),
            count_if(col("is_used").isNull()).alias("unused_chunks"),
        )
    )
    usage = materialize(
        retrieval_stats.join(chunk_stats, "document_id", "right").fillna(0)
    )
    # Rank the distinct request counts to avoid a global sort of the documents.
    tie_counts = usage.groupBy((-col("request_count")).alias("place")).agg(
        count("*").alias("tied")
    )
    ranks = with_window_columns(
        tie_counts, [], ["place"], totals={"at_least": col("tied")}
    ).select(
        (-col("place")).alias("request_count"),
        (col("at_least") - col("tied") + 1).alias("usage_rank"),
    )
    ranked = salted_join(usage, ranks, "request_count", by="document_id")
    return ranked.select(*usage.columns, "usage_rank")


def _hll_sketch(value: Column) -> Column:
    """Build an HLL sketch, hashing values first because the sketch would skip empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)
