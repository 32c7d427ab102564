"""Skew-resistant per-key deduplication and repartitioning helpers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, min_by, struct

from doclake.functions.arrays import ColumnOrName

Keys = str | Sequence[str]


def normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_per_key(df: DataFrame, keys: Keys, *order_by: ColumnOrName) -> DataFrame:
    """Deduplicate by key, keeping the row with the maximum ``order_by``.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    return _select_row_per_key(max_by, df, normalize_keys(keys), order_by)


def earliest_per_key(df: DataFrame, keys: Keys, *order_by: ColumnOrName) -> DataFrame:
    """Deduplicate by key, keeping the row with the minimum ``order_by``."""
    return _select_row_per_key(min_by, df, normalize_keys(keys), order_by)


def get_parallelism(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism before work whose cost Spark cannot infer from input size."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def _select_row_per_key(
    agg_func: Callable[[str, Column], Column],
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    agg_exprs = (
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
