"""Command-line interface for the jobs.

Each command is a function below. Its parameters after ``warehouse`` become its CLI options.
"""

import argparse
import inspect
import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from doclake.operators.embedding import HashingModel
from doclake.plans import (
    bronze,
    corpus,
    curation,
    gold,
    governance,
    indexing,
    models,
    nightly,
    serving,
    silver,
)
from doclake.plans import manifest as manifest_jobs
from doclake.plans import rebuild as rebuild_job
from doclake.plans.desk import Desk
from doclake.plans.evaluation import evaluate_curated
from doclake.queries.catalog import get_all_queries
from doclake.relational.keyed import latest_per_key
from doclake.scratch import scratch_scope
from doclake.session import session_builder
from doclake.sources import tables
from doclake.sources.folders import read_files, read_named_files
from doclake.sources.inputs import Corpus, Landing
from doclake.sources.manifest_csv import read_deliveries, read_manifest
from doclake.sources.snapshot import INPUT_SCHEMAS
from doclake.sources.warehouse import Warehouse
from doclake.streaming.drop_folder import get_document_status, stream_drop_folder
from doclake.streaming.feeds import Progress, read_feed
from doclake.streaming.ingestion import write_unmatched_files
from doclake.streaming.jobs import JOB_FEEDS, start_job
from doclake.streaming.serving import stream_replies


def generate(
    warehouse: Warehouse, output_folder: str, count: int = 10, seed: int = 7
) -> dict:
    """Write a synthetic landing folder."""
    manifest_df = corpus.generate_corpus(warehouse.spark, output_folder, count, seed)
    return {"documents": manifest_df.count()}


def ingest(
    warehouse: Warehouse,
    source_folder: str,
    manifest_name: str = bronze.MANIFEST_NAME,
    table_name: str = tables.BRONZE.name,
    path: str = "",
) -> dict:
    """Append new document versions from a landing folder to Bronze, optionally at a given path."""
    return bronze.ingest_bronze(
        warehouse, source_folder, manifest_name, table_name, path
    )._asdict()


def build_silver(
    warehouse: Warehouse,
    manifest: str,
    bronze_table: str = tables.BRONZE.name,
    database: str = silver.SILVER_DATABASE,
) -> dict:
    """Rebuild documents, pages and sections from Bronze."""
    return silver.build_silver(warehouse, manifest, bronze_table, database)


def build_gold(warehouse: Warehouse, reviews: str = "") -> dict:
    """Rebuild chunks, embeddings and analytics from Silver."""
    return gold.build_gold(
        warehouse, _read_input(warehouse, "document_reviews", reviews)
    )


def rebuild(
    warehouse: Warehouse, source_folder: str, run_id: str, reviews: str = ""
) -> dict:
    """Build all three layers; reuse a run id to resume an interrupted run."""
    reviews_df = _read_input(warehouse, "document_reviews", reviews)
    layers = rebuild_job.rebuild(warehouse, source_folder, reviews_df, run_id)
    counts_df = rebuild_job.count_table_rows(warehouse).select(
        "table_name", "row_count"
    )
    return {"layers_built": layers} | dict(counts_df.collect())


def curate(warehouse: Warehouse, source_folder: str, reviews: str = "") -> dict:
    """Publish the documents that meet the quality rules and quarantine the rest."""
    landing = bronze.read_landing(warehouse.spark, source_folder)
    reviews_df = _read_input(warehouse, "document_reviews", reviews)
    return curation.curate_documents(warehouse, landing, reviews_df)


def apply_deliveries(
    warehouse: Warehouse, manifest: str, deliveries: str, output: str
) -> dict:
    """Apply a folder of delivered CSV files to a manifest and export the updated manifest."""
    manifest_df = read_manifest(warehouse.spark, manifest)
    return _count_by_status(
        manifest_jobs.update_manifest(warehouse, manifest_df, deliveries, output),
        "outcome",
    )


def upsert_silver(warehouse: Warehouse, source_folder: str) -> dict:
    """Upsert the current documents from a landing folder that contains only new files."""
    files_df = read_files(warehouse.spark, f"{source_folder}/{bronze.DOCUMENTS_FOLDER}")
    manifest_df = read_manifest(
        warehouse.spark, f"{source_folder}/{bronze.MANIFEST_NAME}"
    )
    return _count_by_status(
        silver.upsert_silver(warehouse, files_df, manifest_df), "outcome"
    )


def refresh(warehouse: Warehouse, source_folder: str) -> dict:
    """Rechunk, relabel and embed only what has changed since Gold was built or refreshed."""
    landing = bronze.read_landing(warehouse.spark, source_folder)
    return _count_by_status(gold.synchronize(warehouse, landing), "outcome")


def update(warehouse: Warehouse, source_folder: str, deliveries: str) -> dict:
    """Propagate new files and manifest deliveries through every layer and into the index."""
    manifest_df = read_manifest(
        warehouse.spark, f"{source_folder}/{bronze.MANIFEST_NAME}"
    )
    deliveries_df = read_deliveries(warehouse.spark, deliveries)
    file_name_dfs = (
        df.select("file_name")
        for df in (manifest_df, deliveries_df, warehouse.read(tables.DELIVERED_LINES))
    )
    files_df = read_named_files(
        reduce(DataFrame.union, file_name_dfs),
        f"{source_folder}/{bronze.DOCUMENTS_FOLDER}",
    )
    return _count_by_status(
        nightly.update(warehouse, Landing(files_df, manifest_df), deliveries_df),
        "outcome",
    )


def build_index(
    warehouse: Warehouse,
    manifest: str,
    model: str = HashingModel.name,
    dim: int = HashingModel.dim,
) -> dict:
    """Index a model's stored embeddings and mark them ready for retrieval."""
    manifest_df = read_manifest(warehouse.spark, manifest)
    chunks_df = warehouse.read(tables.CHUNKS)
    return {
        "entries": indexing.build_index(warehouse, chunks_df, manifest_df, model, dim)
    }


def answer(
    warehouse: Warehouse, questions: str, entitlements: str, manifest: str
) -> dict:
    """Answer and log a batch of questions; those without a vector are embedded first."""
    questions_df = _read_input(warehouse, "pending_questions", questions)
    return {
        "logged": _build_query_service(warehouse, entitlements, manifest).serve(
            questions_df
        )
    }


def merge_feedback(warehouse: Warehouse, events: str) -> dict:
    """Merge user ratings into the query log."""
    ratings_df = serving.merge_feedback(
        warehouse, _read_input(warehouse, "feedback_events", events)
    )
    return {"rated_requests": ratings_df.count()}


def sample(warehouse: Warehouse, percent: int = 10) -> dict:
    """Queue a deterministic sample of the logged requests for review."""
    query_log_df = warehouse.read(tables.QUERY_LOG)
    return {
        "queued": serving.sample_for_review(warehouse, query_log_df, percent).count()
    }


def evaluate(warehouse: Warehouse) -> dict:
    """Rerun the curated questions and report their current and previous mean recall."""
    samples_df = evaluate_curated(warehouse, warehouse.read(tables.CHUNKS))
    mean_exprs = (avg(name).alias(name) for name in ("recall", "previous_recall"))
    return samples_df.agg(F.count("*").alias("questions"), *mean_exprs).first().asDict()


def audit(warehouse: Warehouse, entitlements: str) -> dict:
    """Check the query log against chunk labels and entitlements."""
    query_log_df = warehouse.read(tables.QUERY_LOG)
    chunks_df = warehouse.read(tables.CHUNKS)
    entitlements_df = _read_input(warehouse, "user_entitlements", entitlements)
    return {
        "policy_findings": governance.audit_retrievals(
            warehouse, query_log_df, chunks_df
        ),
        "entitlement_findings": governance.audit_entitlements(
            warehouse, query_log_df, entitlements_df
        ),
    }


def train(warehouse: Warehouse, source_folder: str, reviews: str, output: str) -> dict:
    """Train the type, domain and risk models and write their scores to new folders."""
    landing = bronze.read_landing(warehouse.spark, source_folder)
    chunks_df = warehouse.read(tables.CHUNKS)
    reviews_df = _read_input(warehouse, "document_reviews", reviews)
    scores_by_model = {
        "document_type": models.train_document_type_model(warehouse, landing),
        "policy_domain": models.learn_policy_domain(
            warehouse, chunks_df, landing.manifest
        ),
        "risk_score": models.train_risk_model(warehouse, landing, reviews_df),
    }
    for name, scores_df in scores_by_model.items():
        scores_df.write.parquet(f"{output}/{name}")
    latest_runs = latest_per_key(
        warehouse.read(tables.MODEL_RUNS), "model_name", "trained_ts"
    ).collect()
    return {
        run["model_name"]: {run["metric"]: run["holdout_value"]} for run in latest_runs
    }


def stream(
    warehouse: Warehouse,
    job: str,
    feeds: str,
    checkpoint: str,
    interval: str = "",
    manifest: str = "",
) -> dict:
    """Run a streaming job on a folder of feeds; without an interval, stop once caught up."""
    manifest_df = read_manifest(warehouse.spark, manifest) if manifest else None
    streaming_query = start_job(
        warehouse, job, feeds, Progress(checkpoint, interval), manifest_df
    )
    streaming_query.awaitTermination()
    return (
        {"unmatched_files": write_unmatched_files(warehouse)} if job == "bronze" else {}
    )


def watch(
    warehouse: Warehouse, source_folder: str, checkpoint: str, interval: str = ""
) -> dict:
    """Keep Bronze and the current documents up to date with a drop folder."""
    stream_drop_folder(
        warehouse, source_folder, Progress(checkpoint, interval)
    ).awaitTermination()
    return _count_by_status(get_document_status(warehouse), "status")


def serve(
    warehouse: Warehouse,
    questions: str,
    entitlements: str,
    manifest: str,
    checkpoint: str,
    interval: str = "",
) -> dict:
    """Reply to the questions in a feed as they arrive."""
    questions_stream = read_feed(warehouse.spark, "pending_questions", questions)
    service = _build_query_service(warehouse, entitlements, manifest)
    stream_replies(
        service, questions_stream, Progress(checkpoint, interval)
    ).awaitTermination()
    return _count_by_status(warehouse.read(tables.REPLIES), "decision")


def query(warehouse: Warehouse, name: str, data_dir: str, output: str = "") -> dict:
    """Run a predefined query on a snapshot; show its first rows, or write all to a new folder."""
    result_df = get_all_queries()[name](warehouse.spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()
    return {"columns": result_df.columns}


COMMANDS = (
    generate,
    ingest,
    build_silver,
    build_gold,
    rebuild,
    curate,
    apply_deliveries,
    upsert_silver,
    refresh,
    update,
    build_index,
    answer,
    merge_feedback,
    sample,
    evaluate,
    audit,
    train,
    stream,
    watch,
    serve,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as a line of JSON."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    warehouse_args = [options.pop(name) for name in ("warehouse", "prefix", "buckets")]
    spark = session_builder(f"doclake {command.__name__}").getOrCreate()
    with scratch_scope(spark):
        print(json.dumps(command(Warehouse(spark, *warehouse_args), **options)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doclake")
    parser.add_argument(
        "--warehouse", help="where tables lie; default: spark.sql.warehouse.dir"
    )
    parser.add_argument("--prefix", default="", help="goes before every database name")
    parser.add_argument(
        "--buckets", type=int, help="partitions of the document and chunk tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    choices = {"name": sorted(get_all_queries()), "job": list(JOB_FEEDS)}
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parameter.annotation,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                choices=choices.get(parameter.name),
            )
    return parser


def _build_query_service(
    warehouse: Warehouse, entitlements: str, manifest: str
) -> Desk:
    retrieval_corpus = Corpus(
        warehouse.read(tables.CHUNKS),
        warehouse.read(tables.EMBEDDINGS),
        read_manifest(warehouse.spark, manifest),
    )
    entitlements_df = _read_input(warehouse, "user_entitlements", entitlements)
    return Desk(warehouse, entitlements_df, retrieval_corpus, embedder=HashingModel())


def _read_input(warehouse: Warehouse, input_name: str, path: str) -> DataFrame:
    """Read an input table from Parquet, or return an empty DataFrame if no path is given."""
    spark = warehouse.spark
    schema = INPUT_SCHEMAS[input_name]
    return (
        spark.read.schema(schema).parquet(path)
        if path
        else tables.empty_dataframe(spark, schema)
    )


def _count_by_status(df: DataFrame, status_col: str) -> dict[str, int]:
    return dict(df.groupBy(status_col).count().collect())
