"""Read a folder of Parquet exports, one per input table, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from doclake.sources import tables
from doclake.sources.inputs import Corpus, Landing

INPUT_SCHEMAS = {
    "landing_files": "file_name string, modified_ts timestamp, content binary",
    "manifest_rows": tables.MANIFEST_ROW_SCHEMA,
    "manifest_deliveries": "delivery_name string, delivered_ts timestamp, csv_text string",
    "bronze_history": tables.BRONZE.schema,
    "document_reviews": """
        review_id bigint, document_id string, reviewed_ts timestamp, reviewer string,
        owner_org string, assessed_risk double""",
    "published_chunks": tables.CHUNKS.schema,
    "chunk_vectors": """
        chunk_id string, document_id string, embedding_model string, embedding_dim int,
        embedding_vector array<double>, index_status string, indexed_ts timestamp""",
    "user_entitlements": "principal string, member_of string, business_unit string",
    "pending_questions": """
        query_id string, query_ts timestamp, requester_principal string, requester_role string,
        business_unit string, sensitivity_level string, question_text string,
        retrieval_strategy string, top_k int, doc_type string, effective_from date,
        effective_to date, embedding_model string, question_vector array<double>""",
    "query_log": tables.QUERY_LOG.schema,
    "feedback_events": tables.ACCEPTED_FEEDBACK.schema,
    "eval_samples": tables.EVAL_SAMPLES.schema,
}


class Snapshot:
    """The input tables under ``folder``, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def files(self) -> DataFrame:
        """The landing files, each with a ``content_path`` giving its location in the export."""
        content_path = concat(lit(f"{self.folder}/landing_files.parquet/"), "file_name")
        return self._spread(self.table("landing_files")).withColumn(
            "content_path", content_path
        )

    @property
    def manifest(self) -> DataFrame:
        return self.table("manifest_rows")

    @property
    def bronze(self) -> DataFrame:
        return self.table("bronze_history")

    @property
    def reviews(self) -> DataFrame:
        return self.table("document_reviews")

    @property
    def chunks(self) -> DataFrame:
        return self.table("published_chunks")

    @property
    def vectors(self) -> DataFrame:
        return self.table("chunk_vectors")

    @property
    def entitlements(self) -> DataFrame:
        return self.table("user_entitlements")

    @property
    def questions(self) -> DataFrame:
        return self.table("pending_questions")

    @property
    def log(self) -> DataFrame:
        return self.table("query_log")

    @property
    def feedback(self) -> DataFrame:
        return self.table("feedback_events")

    @property
    def samples(self) -> DataFrame:
        return self.table("eval_samples")

    @property
    def landing(self) -> Landing:
        return Landing(self.files, self.manifest)

    @property
    def corpus(self) -> Corpus:
        return Corpus(self.chunks, self.vectors, self.manifest)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition to use all cores if compressed text yields few splits; skip larger scans."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores)
            if 2 * df.rdd.getNumPartitions() <= num_cores
            else df
        )
