"""Pairwise comparison within arbitrarily large buckets, using tiles of bounded size.

An oversized bucket is hash-partitioned into blocks. A tile holds two blocks, ``low`` and ``high``,
and covers the pairs between them, or the pairs within the block if both are the same. Tasks emit a
spanning forest of the edges found in a tile instead of every matching pair.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from doclake.relational.joins import salted_join
from doclake.scratch import materialize

TILE_KEY = ("bucket", "low", "high")


def assign_block(member_col: str, num_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", member_col), num_blocks).cast("int")


def in_tiles(
    members_df: DataFrame, member_col: str, group_col: str, load: Column
) -> DataFrame:
    """Assign members to tiles covering all pairs per ``bucket``; same-group pairs may be skipped.

    ``load`` is the fraction of a block that a member occupies. The largest group in an oversized
    bucket gets dedicated blocks that are never paired with each other, so its cost is linear.
    Members with a null ``group_col`` belong to no group.
    """
    total_load = F.sum("load")
    largest_group = F.max(when(col(group_col).isNotNull(), struct("load", group_col)))
    largest_load = coalesce(largest_group["load"], lit(0))
    oversized_df = materialize(
        members_df.groupBy("bucket", group_col)
        .agg(F.sum(load).alias("load"), count("*").alias("crowd"))
        .groupBy("bucket")
        .agg(
            largest_group[group_col].alias("largest"),
            ceil(largest_load).alias("largest_blocks"),
            ceil(total_load - largest_load).alias("other_blocks"),
            when(total_load > 1, F.sum("crowd")).alias("crowd"),
        )
        .filter(col("crowd").isNotNull())
    )
    in_largest = col(group_col) == col("largest")
    other_blocks = col("other_blocks")
    dedicated_block = when(
        in_largest, other_blocks + assign_block(member_col, col("largest_blocks"))
    )
    num_partners = other_blocks + when(in_largest, 0).otherwise(col("largest_blocks"))
    return (
        salted_join(
            members_df, oversized_df, "bucket", "left", by=member_col, counted="crowd"
        )
        .fillna({"other_blocks": 1, "largest_blocks": 0})
        .filter(other_blocks > 0)
        .withColumn(
            "block",
            dedicated_block.otherwise(assign_block(member_col, other_blocks)).cast(
                "int"
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), num_partners.cast("int") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*members_df.columns, "block", "low", "high")
    )


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
