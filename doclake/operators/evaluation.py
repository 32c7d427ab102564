"""Answer evaluation: citation checks, automatic scoring, sampling and benchmarks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    forall,
    from_json,
    get,
    inline,
    lit,
    md5,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from doclake.functions import citations, text
from doclake.functions.arrays import bind_once, distinct_strings
from doclake.functions.labels import SENSITIVITY_LEVELS
from doclake.operators import requests
from doclake.relational.joins import salted_join
from doclake.relational.keyed import latest_per_key
from doclake.relational.ordering import with_window_columns
from doclake.sources.tables import EVAL_SAMPLES

# Review statuses keyed by their count column name, and the scores that human reviewers assign.
REVIEW_STATUSES = {
    "pending_count": "pending",
    "approved_count": "approved",
    "rejected_count": "rejected",
    "escalated_count": "manual-escalation",
}
SCORES = ("groundedness", "relevance", "compliance")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by ``eval_sample_id``; rows with the same id are assumed identical."""
    return samples.dropDuplicates(["eval_sample_id"])


def filter_curated_samples(samples: DataFrame) -> DataFrame:
    """Return samples that come from the curated question set rather than a logged request."""
    return samples.filter(col("query_id").isNull() & col("question_text").isNotNull())


def check_citations(log: DataFrame) -> DataFrame:
    """Resolve each answer's citation markers against its retrieved chunk ids and assign a verdict."""

    def resolve_chunk_id(marker: Column) -> Column:
        return citations.resolve_marker(marker, "retrieved_chunk_ids")

    unresolved_markers = array_distinct(
        F.filter("markers", lambda marker: resolve_chunk_id(marker).isNull())
    )
    verdict = (
        when(~text.is_filled("response_text"), "no_answer")
        .when(size("unresolved_markers") > 0, "bad_marker")
        .when(size("markers") > 0, "cited")
        .when(citations.is_abstention("response_text"), "abstained")
        .otherwise("uncited")
    )
    results = (
        log.withColumn("markers", citations.extract_markers("response_text"))
        .withColumn("unresolved_markers", unresolved_markers)
        .select(
            "query_id",
            size("markers").alias("marker_count"),
            distinct_strings(transform("markers", resolve_chunk_id)).alias(
                "cited_chunk_ids"
            ),
            "unresolved_markers",
            verdict.alias("verdict"),
        )
    )
    return requests.deduplicate_requests(results)


def audit_payloads(log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Validate the citation payloads sent to clients against the labels of the retrieved chunks."""
    cited_chunk_ids = transform(
        "entries",
        lambda entry: citations.resolve_marker_name(
            entry["marker"], "retrieved_chunk_ids"
        ),
    )
    payloads = log.withColumn(
        "entries", _parse_payload(col("citation_payload"))
    ).select(
        "query_id",
        col("citation_payload").isNull().alias("is_absent"),
        col("entries.label").alias("labels"),
        cited_chunk_ids.alias("cited"),
    )
    chunk_labels = chunks.select("chunk_id", "citation_label")

    def label_matches_passage(label: Column, passage: Column) -> Column:
        return passage["is_published"] & label.eqNullSafe(passage["citation_label"])

    match_flags = zip_with("labels", "passages", label_matches_passage)
    status = (
        when(col("is_absent"), "absent")
        .when(col("labels").isNull(), "malformed")
        .when(col("wrong_count") == 0, "ok")
        .otherwise("mismatch")
    )
    return (
        requests.with_passages(
            payloads, "query_id", "cited", chunk_labels, requests.explode_chunk_ids(log)
        )
        .withColumn("wrong_count", array_size(array_remove(match_flags, True)))
        .select(
            "query_id",
            status.alias("status"),
            array_size("labels").alias("entry_count"),
            "wrong_count",
        )
    )


def score_answers(samples: DataFrame, chunks: DataFrame) -> DataFrame:
    """Score each sample's answer from 0 to 1 based on its terms and citation markers.

    Groundedness is the fraction of answer terms found in the cited chunks. Relevance is the Jaccard
    similarity to the expected answer. An answer is compliant if all its markers resolve, or if it
    has no markers and abstains.
    """

    def answer_terms(answer_column: str) -> Column:
        return array_distinct(text.terms(citations.remove_markers(answer_column)))

    cited_chunk_ids = transform(
        citations.extract_markers("actual_answer"),
        lambda marker: citations.resolve_marker(marker, "actual_citations"),
    )
    answers = samples.select(
        "eval_sample_id",
        "actual_answer",
        "expected_answer",
        array_distinct(cited_chunk_ids).alias("cited"),
    )
    passage_terms = text.terms(array_join("passages.chunk_text", " "))
    is_compliant = when(
        size("cited") == 0, citations.is_abstention("actual_answer")
    ).otherwise(forall("passages", lambda passage: passage["is_published"]))
    intersection = array_intersect("actual", "expected")
    union = array_union("actual", "expected")
    chunk_lookup = chunks.select("chunk_id", "chunk_text")
    return (
        requests.with_passages(answers, "eval_sample_id", "cited", chunk_lookup)
        .withColumns(
            {
                "actual": answer_terms("actual_answer"),
                "expected": answer_terms("expected_answer"),
            }
        )
        .select(
            "eval_sample_id",
            _size_ratio(array_intersect("actual", passage_terms), col("actual")).alias(
                "groundedness"
            ),
            _size_ratio(intersection, union).alias("relevance"),
            when(is_compliant, 1.0).otherwise(0.0).alias("compliance"),
        )
    )


def compute_score_agreement(samples: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compare automatic and human scores per score type, ignoring human scores outside [0, 1]."""
    score_pairs = (
        struct(
            lit(score).alias("score"),
            col(f"{score}_score").alias("human"),
            col(score).alias("automatic"),
        )
        for score in SCORES
    )
    human = col("human")
    automatic = col("automatic")
    return (
        score_answers(samples, chunks)
        .join(deduplicate_samples(samples), "eval_sample_id")
        .select(inline(array(*score_pairs)))
        .filter(human.between(0, 1))
        .groupBy("score")
        .agg(
            count("*").alias("sample_count"),
            avg(human).alias("mean_human"),
            avg(automatic).alias("mean_automatic"),
            avg(F.abs(human - automatic)).alias("mean_gap"),
            avg(((human >= 0.5) == (automatic >= 0.5)).cast("int")).alias(
                "same_side_share"
            ),
        )
    )


def find_unretrievable_expectations(samples: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return samples whose expected citations include chunks that can never be retrieved.

    These chunks are unpublished, or have an unknown sensitivity level that no requester can access.
    """
    retrievable_chunks = chunks.filter(
        col("sensitivity_level").isin(*SENSITIVITY_LEVELS)
    ).select("chunk_id")
    expectations = samples.select(
        "eval_sample_id",
        col("query_id").isNull().alias("is_curated"),
        distinct_strings("expected_citations").alias("expected"),
    )
    missing_chunk_ids = F.filter("passages", lambda passage: ~passage["is_published"])[
        "chunk_id"
    ]
    return (
        requests.with_passages(
            expectations, "eval_sample_id", "expected", retrievable_chunks
        )
        .select(
            "eval_sample_id",
            "is_curated",
            size("expected").alias("expected_count"),
            sort_array(missing_chunk_ids).alias("missing_citations"),
        )
        .filter(size("missing_citations") > 0)
    )


def sample_requests(
    log: DataFrame, samples: DataFrame, run_ts: datetime, percent: int = 10
) -> DataFrame:
    """Sample a percentage of requests as new evaluation rows, skipping those already sampled.

    Sampling hashes the request id, so it is deterministic across runs. Questions that are also in
    the curated set inherit its latest expected answer and citations.
    """
    hash_bucket = conv(substring(md5("query_id"), 1, 8), 16, 10).cast("bigint") % 100
    selected_requests = log.filter(hash_bucket < percent)
    already_sampled = (
        samples.select("query_id").distinct().withColumn("is_sampled", lit(True))
    )
    new_requests = (
        requests.deduplicate_requests(selected_requests)
        .join(already_sampled, "query_id", "left")
        .filter(col("is_sampled").isNull())
    )
    expectations = latest_per_key(
        filter_curated_samples(samples), "question_text", "created_ts", "eval_sample_id"
    ).select("question_text", "expected_answer", "expected_citations")
    new_samples = salted_join(
        new_requests,
        expectations,
        "question_text",
        "left",
        by="query_id",
        like=selected_requests,
    )
    return to_pending_review_rows(
        new_samples.withColumns(
            {
                "eval_sample_id": concat(
                    lit(f"S-{run_ts:%Y%m%dT%H%M%S%f}-"), "query_id"
                ),
                "created_ts": lit(run_ts),
                "actual_answer": col("response_text"),
                "actual_citations": col("retrieved_chunk_ids"),
            }
        )
    )


def to_pending_review_rows(samples: DataFrame) -> DataFrame:
    """Conform new samples to the evaluation table schema, as pending with null reviewer and scores."""
    return samples.withColumns(
        {
            "review_status": lit("pending"),
            "reviewer": lit(None).cast("string"),
            **{f"{score}_score": lit(None).cast("double") for score in SCORES},
        }
    ).select(*EVAL_SAMPLES.columns)


def summarize_reviews(samples: DataFrame, log: DataFrame) -> DataFrame:
    """Count review statuses and average human scores per strategy, ignoring scores outside [0, 1]."""

    def mean_valid_score(score: str) -> Column:
        human_score = col(f"{score}_score")
        return avg(when(human_score.between(0, 1), human_score)).alias(f"mean_{score}")

    status_counts = (
        count_if(col("review_status") == status).alias(name)
        for name, status in REVIEW_STATUSES.items()
    )
    return (
        _with_strategy(deduplicate_samples(samples), log)
        .groupBy("strategy")
        .agg(
            count("*").alias("sample_count"),
            *status_counts,
            *map(mean_valid_score, SCORES),
        )
    )


def compute_retrieval_metrics(samples: DataFrame, log: DataFrame) -> DataFrame:
    """Compute precision, recall, MRR and hit rate per strategy for samples with expected citations."""
    first_hit_rank = array_position("actual_citations", get("found", 0))
    sample_metrics = (
        samples.withColumns(
            {
                "expected": distinct_strings("expected_citations"),
                "actual": distinct_strings("actual_citations"),
            }
        )
        .filter(size("expected") > 0)
        .withColumn("found", array_intersect("actual", "expected"))
        .select(
            "eval_sample_id",
            "query_id",
            _size_ratio(col("found"), col("actual")).alias("precision"),
            _size_ratio(col("found"), col("expected")).alias("recall"),
            coalesce(try_divide(lit(1), first_hit_rank), lit(0.0)).alias(
                "reciprocal_rank"
            ),
        )
    )
    return (
        _with_strategy(deduplicate_samples(sample_metrics), log)
        .groupBy("strategy")
        .agg(
            count("*").alias("sample_count"),
            avg("precision").alias("mean_precision"),
            avg("recall").alias("mean_recall"),
            avg("reciprocal_rank").alias("mean_reciprocal_rank"),
            avg((col("recall") > 0).cast("int")).alias("hit_rate"),
        )
    )


def find_regressions(samples: DataFrame) -> DataFrame:
    """Return runs of a curated question that miss expected citations retrieved by the previous run."""
    runs = deduplicate_samples(filter_curated_samples(samples)).select(
        "question_text",
        "created_ts",
        "eval_sample_id",
        distinct_strings("expected_citations").alias("expected"),
        distinct_strings("actual_citations").alias("actual"),
    )
    lost_citations = array_except(
        array_intersect("expected", "before.actual"), "actual"
    )
    return (
        with_window_columns(
            runs,
            ["question_text"],
            ["created_ts", "eval_sample_id"],
            previous={"before": struct("eval_sample_id", "actual")},
        )
        .select(
            "eval_sample_id",
            col("before.eval_sample_id").alias("previous_sample_id"),
            "question_text",
            "created_ts",
            sort_array(lost_citations).alias("lost_citations"),
        )
        .filter(array_size("lost_citations") > 0)
    )


def _size_ratio(subset: Column, superset: Column) -> Column:
    return coalesce(try_divide(size(subset), size(superset)), lit(0.0))


def _with_strategy(samples: DataFrame, log: DataFrame) -> DataFrame:
    """Add each sample's retrieval strategy. Curated samples have no request and bypass the join."""
    has_request = col("query_id").isNotNull()
    strategies = requests.deduplicate_requests(log).select(
        "query_id", "retrieval_strategy"
    )
    request_samples = salted_join(
        samples.filter(has_request), strategies, "query_id", "left", by="eval_sample_id"
    )
    return request_samples.select(
        *samples.columns, requests.strategy().alias("strategy")
    ).unionByName(samples.filter(~has_request).withColumn("strategy", lit("curated")))


def _parse_payload(payload: Column) -> Column:
    """Parse a payload's entries, returning null unless it is exactly one JSON array of objects.

    Spark's parser ignores content after the first value and accepts a single object as an array.
    To reject both cases, the payload is wrapped in an outer array and followed by a sentinel array
    containing the payload's hash, which must parse intact.
    """
    sentinel = md5(payload)
    wrapped_json = concat(
        lit("["), payload, lit(',[{"marker":"'), sentinel, lit('"}]]')
    )

    def extract_entries_if_valid(parsed: Column) -> Column:
        entries = get(parsed, 0)
        has_sentinel = (size(parsed) == 2) & (
            get(get(parsed, 1), 0)["marker"] == sentinel
        )
        return when(
            has_sentinel & forall(entries, lambda entry: entry.isNotNull()), entries
        )

    schema = "array<array<struct<marker: string, label: string>>>"
    return bind_once(
        from_json(wrapped_json, schema, _STRICT_JSON), extract_entries_if_valid
    )
