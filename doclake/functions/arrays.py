"""Array helpers that keep per-row work linear in the size of the row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_size,
    bit_count,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Without this, an expression referenced inside an array lambda is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def span(bound_array: Column, start: Column, length: Column) -> Column:
    """Return ``length`` elements of an array bound by ``bind_once``, from the 0-based ``start``.

    Unlike ``slice``, which copies the whole array first, the cost is proportional to ``length``.
    """
    return transform(
        array_repeat(lit(0), length), lambda _, offset: bound_array[start + offset]
    )


def cumulative_sums(numbers: ColumnOrName) -> Column:
    """Return the inclusive prefix sums of an array, doubling the summed range on each pass."""

    def add_shifted(sums: Column, offset: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    def prefix_sums(values: Column) -> Column:
        indices = transform(values, lambda _, i: i)
        return aggregate(
            F.filter(indices, lambda i: bit_count(i) == 1), values, add_shifted
        )

    return bind_once(numbers, prefix_sums)


def element_count(values: ColumnOrName) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return coalesce(array_size(values), lit(0))


def distinct_strings(values: ColumnOrName) -> Column:
    """Return the distinct non-null strings of an array in order of first appearance; never null."""
    non_null_values = F.filter(values, lambda value: value.isNotNull())
    return coalesce(array_distinct(non_null_values), empty_string_array())


def empty_string_array() -> Column:
    return array().cast("array<string>")


def value_counts(values: ColumnOrName) -> Column:
    """Count each distinct element, returning ``array<struct<value, count>>`` sorted by value."""

    def run_length_encode(sorted_values: Column) -> Column:
        run_ends = F.filter(
            transform(sorted_values, lambda _, index: index),
            lambda index: ~sorted_values[index].eqNullSafe(
                get(sorted_values, index + 1)
            ),
        )
        return bind_once(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, run_index: struct(
                    sorted_values[end].alias("value"),
                    (end - coalesce(get(ends, run_index - 1), lit(-1))).alias("count"),
                ),
            ),
        )

    return bind_once(sort_array(values), run_length_encode)


def collect_in_order(position: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate a group's non-null values into an array ordered by ``position``.

    Use only for groups of bounded size, such as the elements of one exploded row.
    """
    value = column(value)
    pair = struct(column(position).alias("position"), value.alias("value"))
    return sort_array(collect_list(when(value.isNotNull(), pair)))["value"]
