"""Running totals and lag/lead values over ordered groups of any size.

A window function sorts an entire group in one task. Here the rows are range-partitioned by group
and sort order, which splits a large group into slices. Windows are evaluated within each slice, and
one summary row per slice carries state across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from doclake.scratch import materialize


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns within each group of ``keys``, or over all rows if ``keys`` is empty.

    Each mapping is keyed by output column name. ``totals`` are running sums that include the
    current row. ``previous`` and ``following`` are the nearest non-null value in an earlier or a
    later row. ``order_by`` must break all ties between rows whose order within a group matters.
    """
    totals = totals or {}
    previous = previous or {}
    following = following or {}
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": struct(*keys) if keys else lit(0),
                "_slice": spark_partition_id(),
            }
        )
    )
    slice_window = Window.partitionBy("_group", "_slice")
    group_window = Window.partitionBy("_group")
    slice_aggs, carry_exprs, output_exprs = {}, {}, {}

    for name, value in totals.items():
        slice_aggs[name] = F.sum(value)
        carry_exprs[name] = F.sum(name).over(
            _preceding_rows_frame(group_window.orderBy("_slice"))
        )
        running_window = slice_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        output_exprs[name] = F.sum(value).over(running_window) + coalesce(
            f"_{name}", lit(0)
        )

    for values, direction, agg_func in (
        (previous, asc, max_by),
        (following, desc, min_by),
    ):
        for name, value in values.items():
            slice_aggs[name] = agg_func(
                value, when(value.isNotNull(), struct(*order_by))
            )
            carry_exprs[name] = last(name, True).over(
                _preceding_rows_frame(group_window.orderBy(direction("_slice")))
            )
            local_value = last(value, True).over(
                _preceding_rows_frame(slice_window.orderBy(*map(direction, order_by)))
            )
            output_exprs[name] = coalesce(local_value, f"_{name}")

    # Keep only groups that span a slice boundary, which leaves at most two rows per slice.
    boundary_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*(agg_expr.alias(name) for name, agg_expr in slice_aggs.items()))
        .select(
            "_group",
            "_slice",
            count("*").over(group_window).alias("_slices"),
            *(value.alias(f"_{name}") for name, value in carry_exprs.items()),
        )
        .filter(col("_slices") > 1)
    )
    return partitioned_df.join(
        broadcast(boundary_df), ["_group", "_slice"], "left"
    ).select(*df.columns, *(value.alias(name) for name, value in output_exprs.items()))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
