"""Synthetic corpus builders and pure-Python reference implementations of the operators."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_df

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "version",
    "found",
    "count",
    "runs",
    "pattern",
    "value_0",
    "_salt",
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame and add the conflicting columns, each filled with its own name."""
    column_names = StructType.fromDDL(schema).names
    df = make_df(spark, schema, [dict(zip(column_names, row)) for row in rows])
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )


def has_extras(row: dict) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def make_unique_words(prefix: Hashable, count: int) -> list[str]:
    """Return ``count`` distinct words that are unique to ``prefix``."""
    return [f"{prefix}w{i}" for i in range(count)]


def make_synthetic_text(syllables: str, word_count: int, rng: random.Random) -> str:
    """Generate text in a synthetic language from space-separated syllables."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
