"""Generate a synthetic manifest of any size and render its rows as standard Markdown documents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    date_add,
    date_sub,
    format_string,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from doclake.functions import labels

# Values to sample from: fictional source systems and owners, and validity periods in days.
SOURCE_SYSTEMS = ("records_vault", "intranet", "mail_archive", "partner_exchange")
OWNERS = ("Ilka Verhane", "Tomo Brask", "Odile Quenby", "Ravi Solmark")
VALIDITY_DAYS = (365, 730, 1095)

# The standard document's header template, the manifest fields that fill it, and its fixed text.
_HEADER_TEMPLATE = (
    "# %s Document\n\n"
    "Document ID: %s\n"
    "Business Unit: %s\n"
    "Regulatory Domain: %s\n"
    "Sensitivity: %s\n"
    "Owner: %s (%s)\n"
    "Effective Date: %s\n"
    "Expiration Date: %s\n\n"
)
_HEADER_FIELDS = (
    "document_id",
    "business_unit",
    "regulatory_domain",
    "sensitivity_level",
    "owner_name",
    "owner_email",
    "effective_date",
    "expiration_date",
)
_STANDARD_TEXT = (
    "## Purpose\n"
    "This text sets out how the owning unit meets its duties in the domain named above.\n\n"
    "## Control Requirements\n"
    "- The owner must confirm once a year that this text is still accurate.\n"
    "- Staff must report any departure from it to the owner without delay.\n"
    "- A written record is required for every control that is carried out.\n"
)


def generate_manifest(
    spark: SparkSession, count: int, seed: int, today: date
) -> DataFrame:
    """Generate ``count`` manifest rows with independent, uniformly distributed attributes.

    Each value is derived from a hash of the seed, row number and field, so the output is
    deterministic regardless of partitioning or task retries.
    """
    if count < 0:
        raise ValueError("count must not be negative")

    def sample_int(field: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(f"{seed}:{field}"), "id"), lit(upper_bound)).cast(
            "int"
        )

    def sample_value(field: str, values: Sequence) -> Column:
        return lit(list(values))[sample_int(field, len(values))]

    document_id = format_string("DOC-%05d", "id")
    effective_date = date_sub(lit(today), sample_int("age", 366))
    owner = sample_value("owner", OWNERS)
    return spark.range(1, count + 1).select(
        document_id.alias("document_id"),
        concat(lower(document_id), lit(".txt")).alias("file_name"),
        sample_value("source", SOURCE_SYSTEMS).alias("source_system"),
        sample_value("unit", labels.BUSINESS_UNITS).alias("business_unit"),
        sample_value("domain", labels.REGULATORY_DOMAINS).alias("regulatory_domain"),
        sample_value("type", labels.DOCUMENT_TYPES).alias("document_type"),
        sample_value("level", labels.SENSITIVITY_LEVELS).alias("sensitivity_level"),
        effective_date.cast("string").alias("effective_date"),
        date_add(effective_date, sample_value("term", VALIDITY_DAYS))
        .cast("string")
        .alias("expiration_date"),
        owner.alias("owner_name"),
        concat(translate(lower(owner), " ", "."), lit("@example.com")).alias(
            "owner_email"
        ),
    )


def render(documents: DataFrame) -> DataFrame:
    """Add each manifest row's Markdown ``header_text`` and full ``body``; nulls render as blank."""
    values = [_title_case("document_type"), *_HEADER_FIELDS]
    header = format_string(
        _HEADER_TEMPLATE, *(coalesce(value, lit("")) for value in values)
    )
    return documents.withColumn("header_text", header).withColumn(
        "body", concat("header_text", lit(_STANDARD_TEXT))
    )


def _title_case(col_name: str) -> Column:
    """Capitalize every sequence of letters; ``initcap`` would miss those after a hyphen."""

    def capitalize(token: Column) -> Column:
        capitalized = concat(upper(left(token, lit(1))), lower(substr(token, lit(2))))
        return when(token.rlike(r"\p{L}"), capitalized).otherwise(token)

    tokens = regexp_extract_all(col_name, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")
