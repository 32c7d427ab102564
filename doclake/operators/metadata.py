"""Document metadata: canonical labels, typed dates, owners, staleness and validity periods."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    lower,
    sequence,
    trunc,
    upper,
    when,
)

from doclake.functions import labels, signals, text
from doclake.functions.dates import utc_day, parse_iso_date
from doclake.relational.keyed import latest_per_key


def clean_labels(documents: DataFrame) -> DataFrame:
    """Normalize the manifest's labels and parse its dates.

    Blank values and invalid dates become null. Unknown labels are kept so that they can be
    detected downstream. The cleaned ``document_type`` is renamed to ``doc_type``.
    """
    return documents.withColumns(
        {
            "doc_type": lower(text.strip_to_null("document_type")),
            "business_unit": labels.clean_unit("business_unit"),
            "regulatory_domain": upper(text.strip_to_null("regulatory_domain")),
            "sensitivity_level": lower(text.strip_to_null("sensitivity_level")),
            "effective_date": parse_iso_date("effective_date"),
            "expiration_date": parse_iso_date("expiration_date"),
            "owner_email": lower(text.strip_to_null("owner_email")),
        }
    ).drop("document_type")


def normalize(documents: DataFrame, reviews: DataFrame) -> DataFrame:
    """Clean labels and add the latest ``owner_org`` from reviews, defaulting to the business unit."""
    reviews_with_owner = reviews.filter(col("owner_org").isNotNull())
    owners = latest_per_key(
        reviews_with_owner, "document_id", "reviewed_ts", "review_id"
    )
    return (
        clean_labels(documents)
        .join(owners.select("document_id", "owner_org"), "document_id", "left")
        .withColumn("owner_org", coalesce("owner_org", "business_unit"))
    )


def with_staleness(
    cleaned_documents: DataFrame, reviews: DataFrame, as_of: date
) -> DataFrame:
    """Add the days since each document took effect or was last reviewed, and its expiry status.

    Reviews dated after ``as_of`` are ignored.
    """
    as_of_col = lit(as_of)
    last_reviews = (
        reviews.filter(utc_day("reviewed_ts") <= as_of_col)
        .groupBy("document_id")
        .agg(utc_day(F.max("reviewed_ts")).alias("last_review_date"))
    )
    return cleaned_documents.join(last_reviews, "document_id", "left").withColumns(
        {
            "staleness_days": datediff(
                as_of_col, greatest("effective_date", "last_review_date")
            ),
            "days_to_expiry": datediff("expiration_date", as_of_col),
            "is_expired": is_expired_on(as_of_col),
        }
    )


def is_expired_on(day: Column) -> Column:
    return coalesce(col("expiration_date") < day, lit(False))


def compute_monthly_validity(
    cleaned_documents: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count the documents in force, starting and expiring per regulatory domain and month."""
    months = sequence(
        lit(first_month.replace(day=1)), lit(last_month), expr("INTERVAL 1 MONTH")
    )
    periods = (
        cleaned_documents.filter(col("regulatory_domain").isNotNull())
        .filter(col("effective_date") <= col("expiration_date"))
        .groupBy("regulatory_domain", "effective_date", "expiration_date")
        .agg(count("*").alias("documents"))
    )
    month = col("month_start")

    def count_documents_if(condition: Column) -> Column:
        return F.sum(when(condition, col("documents")).otherwise(0))

    start = col("effective_date")
    end = col("expiration_date")
    return (
        periods.withColumn("month_start", explode(months))
        .groupBy("regulatory_domain", "month_start")
        .agg(
            count_documents_if(month.between(start, end)).alias("in_force"),
            count_documents_if(month == trunc(start, "month")).alias("starting"),
            count_documents_if(month == trunc(end, "month")).alias("expiring"),
        )
    )


def with_section_sensitivity(sections: DataFrame) -> DataFrame:
    """Raise the document's cleaned ``sensitivity_level`` to the section title's level, if higher.

    An unknown level is never replaced, so that its sections stay hidden.
    """
    level = labels.apply_level_floor(
        "document_level", signals.section_sensitivity("section_title")
    )
    return (
        sections.withColumnRenamed("sensitivity_level", "document_level")
        .withColumn("sensitivity_level", level)
        .withColumn(
            "is_raised", ~col("sensitivity_level").eqNullSafe(col("document_level"))
        )
    )
