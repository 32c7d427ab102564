"""Data quality rule evaluation, and the default rules for manifest rows and their files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lower, size, when

from doclake.functions import text
from doclake.functions.dates import parse_iso_date
from doclake.functions.labels import SENSITIVITY_LEVELS
from doclake.relational.joins import salted_join


def apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_rules``, in rule order, and ``is_valid``. A rule that evaluates to null fails."""
    failures = (
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )
    return df.withColumn("failed_rules", array_compact(array(*failures))).withColumn(
        "is_valid", size("failed_rules") == 0
    )


def manifest_rules() -> dict[str, Column]:
    """Return the default rules for a manifest row and its file's ``has_text`` flag."""
    return {
        "id_present": text.is_filled("document_id"),
        "file_readable": col("has_text").isNotNull(),
        "text_present": col("has_text"),
        "level_known": lower(text.strip("sensitivity_level")).isin(*SENSITIVITY_LEVELS),
        "dates_ordered": parse_iso_date("effective_date")
        <= parse_iso_date("expiration_date"),
    }


def check_manifest(
    manifest: DataFrame, texts: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Validate each manifest row against the readable ``texts``, joining only a flag per file."""
    text_flags = texts.select("file_name", text.is_filled("text").alias("has_text"))
    joined = salted_join(manifest, text_flags, "file_name", "left", by="line_no")
    return apply_rules(joined, rules or manifest_rules()).drop("has_text")
