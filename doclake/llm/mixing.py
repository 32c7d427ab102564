"""Samples a corpus to match target token shares by source, language and topic simultaneously.

Spark aggregates token counts into one cell per combination of values. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), fits the cells to the target margins and yields a
factor for each value. A document's sampling probability is the product of its factors.

Every value gets its own target and factor, however rare it is. Up to ``LOCAL_CELLS`` cells are raked
on the driver; larger inputs run the same algorithm as Spark jobs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add, mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    count_if,
    least,
    lit,
    lower,
    map_from_arrays,
    struct,
    substr,
    when,
)

from doclake.functions.arrays import ColumnOrName, bind_once, column
from doclake.llm.rows import deterministic_uniform, pack_rows, unpack_rows
from doclake.relational.joins import StoredLookup
from doclake.scratch import materialize, materialize_with_metric

LOCAL_CELLS = 1_000_000

# Lowercase keywords for coarse topic classification of corpora that have no topic labels.
TOPIC_KEYWORDS = {
    "commerce": ("price", "shipping", "discount"),
    "legal": ("licen", "copyright", "liability"),
    "science": ("theorem", "hypothesis", "doi:"),
    "software": (" = ", "();", "#include"),
}
GENERAL_TOPIC = "general"

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500
_MAX_FACTOR = 1e30
_METRIC_COLUMNS = ("factor", "present", "target", "expected")


@dataclass(frozen=True)
class Margin:
    """Target token distribution along one dimension.

    ``shares`` maps values to target shares. All other values, including null, are pooled into one
    group that gets the remaining share. Values with no tokens are ignored, and the other targets
    are normalized to sum to 1.

    Without ``shares``, each target is proportional to the value's current share raised to
    ``exponent``: 1 preserves the distribution and 0 makes it uniform. A share grows by at most a
    factor of ``max_boost``, because the whole sample shrinks by the same factor. Null is treated as
    a regular value.
    """

    value: ColumnOrName
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0
    max_boost: float = 1.5


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities.

    ``levels`` holds one lookup table per margin, with each value's ``factor`` and its ``present``,
    ``target`` and ``expected`` token share. The last two differ when the targets are infeasible, in
    which case later margins take precedence.
    """

    margins: Mapping[str, Margin]
    levels: Sequence[StoredLookup]

    @cached_property
    def report(self) -> pd.DataFrame:
        """Collect ``levels`` to pandas, keyed by ``margin`` and ``value`` (null when pooled)."""
        margin_dfs = (
            level.rows.select(
                lit(name).alias("margin"),
                _decode_join_key(*level.keys).alias("value"),
                *_METRIC_COLUMNS,
            )
            for name, level in zip(self.margins, self.levels)
        )
        return reduce(DataFrame.union, margin_dfs).toArrow().to_pandas()

    def decide(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add each row's sampling ``probability`` and a ``kept`` flag; see ``sample``."""
        output_columns = {name: col(name) for name in ("probability", "kept")}
        return unpack_rows(self._decided(docs, seed), output_columns)

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled rows unchanged. Shuffles only if a lookup is too large to broadcast.

        Sampling is based on a hash of ``doc_id``, so reruns and task retries select the same rows.
        Rows with the same ID get the same random value, as do all rows with a null ID.
        """
        return unpack_rows(self._decided(docs, seed).where("kept"), {})

    def _decided(self, docs: DataFrame, seed: int) -> DataFrame:
        rows = pack_rows(
            docs,
            **_margin_join_keys(self.margins),
            draw=deterministic_uniform(seed, "doc_id"),
            product=lit(1.0),
        )
        for level in self.levels:
            rows = (
                level.join(rows, "left", by="draw")
                .withColumn("product", col("product") * coalesce("factor", lit(1.0)))
                .drop(*_METRIC_COLUMNS)
            )
        probability = least("product", lit(1.0))
        return rows.withColumns(
            {"probability": probability, "kept": col("draw") < probability}
        )


def default_margins(topic: ColumnOrName) -> dict[str, Margin]:
    """Return margins that preserve topic shares and flatten languages mildly and sources more."""
    return {
        "topic": Margin(topic),
        "lang": Margin("lang", exponent=0.7),
        "source": Margin("source", exponent=0.5),
    }


def calibrate(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    token_count: ColumnOrName,
    token_budget: float | None = None,
) -> Mixture:
    """Fit sampling probabilities that match all ``margins`` in expectation, scanning ``docs`` once.

    The expected sample size is ``token_budget`` tokens. Probabilities are capped at 1, and uncapped
    cells make up the shortfall. Without a budget, the sample is the largest that needs no capping.

    Documents with a null or zero token count have no weight, and duplicate rows count once per
    occurrence. If the corpus has no tokens, every probability is 1.
    """
    join_keys = _margin_join_keys(margins)
    cell_tokens, total_tokens = materialize_with_metric(
        docs.select(*join_keys.values(), token_count)
        .toDF(*join_keys, "tokens")
        .groupBy(*join_keys)
        .agg(F.sum("tokens").cast("double").alias("tokens"))
        .where(col("tokens") > 0),
        F.sum("tokens"),
    )
    cells = cell_tokens.select(
        *join_keys, (col("tokens") / (total_tokens or 1)).alias("weight")
    )
    levels = {
        key: _target_shares(cells, key, margin)
        for key, margin in zip(join_keys, margins.values())
    }
    kept_share = None if token_budget is None else token_budget / (total_tokens or 1)
    rake_fn = _rake_in_memory if cells.count() <= LOCAL_CELLS else _rake_in_spark
    return Mixture(
        margins, list(map(StoredLookup, rake_fn(cells, levels, kept_share), join_keys))
    )


def rake(
    weights: np.ndarray,
    codes: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    kept_share: float | None = None,
) -> list[np.ndarray]:
    """Fit a factor for each value of each margin. Cell ``i`` has the value ``codes[margin][i]``."""
    cap, scale = (np.inf, 1) if kept_share is None else (1, kept_share)
    factors = [np.ones(len(target)) for target in targets]
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for code, target, factor in zip(codes, targets, factors):
            marginal = np.bincount(
                code, weights * np.minimum(_factor_products(factors, codes), cap)
            )
            max_error = np.abs(marginal - scale * target).max(initial=max_error)
            factor *= np.divide(
                scale * target, marginal, np.ones(len(target)), where=marginal > 0
            )
        # Factors diverge only when the targets are infeasible.
        if max_error < _TOLERANCE * scale or max(map(np.max, factors)) > _MAX_FACTOR:
            break
    if kept_share is None:
        factors[0] /= _factor_products(factors, codes).max(initial=0) or 1
    return factors


def classify_topic(
    text: ColumnOrName, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most keywords in the full text, or ``general`` if none match.

    Ties are broken by topic name.
    """

    def select_best_topic(lower_text: Column) -> Column:
        candidates = [
            struct(lit(-0.5).alias("misses"), lit(GENERAL_TOPIC).alias("topic"))
        ]
        for topic, words in keywords.items():
            hits = reduce(
                add, (lower_text.contains(word).cast("double") for word in words)
            )
            candidates.append(
                struct((-hits).alias("misses"), lit(topic).alias("topic"))
            )
        return array_min(array(*candidates)).topic

    return bind_once(lower(coalesce(text, lit(""))), select_best_topic)


def _margin_join_keys(margins: Mapping[str, Margin]) -> dict[str, Column]:
    """Encode each margin's value as a join key: prefixed with ``=``, or empty if null or pooled."""
    join_keys = {}
    for i, margin in enumerate(margins.values()):
        value = column(margin.value).cast("string")
        if margin.shares:
            value = when(value.isin(list(margin.shares)), value)
        join_keys[f"key_{i}"] = coalesce(concat(lit("="), value), lit(""))
    return join_keys


def _decode_join_key(key: str) -> Column:
    return when(col(key) != "", substr(key, lit(2)))


def _target_shares(cells: DataFrame, key: str, margin: Margin) -> DataFrame:
    """Compute the ``present`` and ``target`` share for each value of a margin."""
    shares_df = materialize(cells.groupBy(key).agg(F.sum("weight").alias("present")))
    if margin.shares:
        shares = list(map(float, margin.shares.values()))
        if min(shares) < 0:
            raise ValueError("target shares cannot be negative")
        share_map = map_from_arrays(lit(list(margin.shares)), lit(shares))
        raw_target = coalesce(
            share_map[_decode_join_key(key)], lit(max(1 - sum(shares), 0.0))
        )
        return shares_df.withColumn(
            "target", raw_target / (shares_df.agg(F.sum(raw_target)).first()[0] or 1)
        )

    # Redistribute the excess from capped values to the rest until no further values hit their cap.
    raw_target = col("present") ** margin.exponent
    cap = col("present") * margin.max_boost
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = raw_target * scale > cap
        num_capped, capped_total, uncapped_total = shares_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, raw_target)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_total:
            return shares_df.withColumn("target", least(raw_target * scale, cap))
        scale = (1 - (capped_total or 0)) / uncapped_total
        prev_num_capped = num_capped


def _rake_in_memory(
    cells: DataFrame, levels: Mapping[str, DataFrame], kept_share: float | None
) -> list[DataFrame]:
    cells_pdf = cells.toArrow().to_pandas().sort_values(list(levels))
    level_pdfs = {
        key: df.toArrow().to_pandas().sort_values(key) for key, df in levels.items()
    }
    weights = cells_pdf["weight"].to_numpy()
    codes = [
        pd.Index(pdf[key]).get_indexer(cells_pdf[key])
        for key, pdf in level_pdfs.items()
    ]
    targets = [pdf["target"].to_numpy() for pdf in level_pdfs.values()]
    factors = rake(weights, codes, targets, kept_share)
    sampled_weights = weights * np.minimum(_factor_products(factors, codes), 1)
    sampled_weights /= sampled_weights.sum() or 1
    return [
        cells.sparkSession.createDataFrame(
            pdf.assign(factor=factor, expected=np.bincount(code, sampled_weights)),
            f"{key} string, present double, target double, factor double, expected double",
        )
        for (key, pdf), code, factor in zip(level_pdfs.items(), codes, factors)
    ]


def _rake_in_spark(
    cells: DataFrame, levels: Mapping[str, DataFrame], kept_share: float | None
) -> list[DataFrame]:
    """Run the ``rake`` algorithm on DataFrames, tracking each cell's ``product`` of factors."""
    cap, scale = (np.inf, 1) if kept_share is None else (1.0, kept_share)
    levels = {key: df.withColumn("factor", lit(1.0)) for key, df in levels.items()}
    cells = cells.withColumn("product", lit(1.0))
    weight, product, factor, marginal = map(
        col, ("weight", "product", "factor", "reached")
    )
    target = col("target") * scale
    adjustment = when(marginal > 0, target / marginal).otherwise(1.0)
    for _ in range(_MAX_ITERATIONS):
        convergence_stats = []
        for key, df in levels.items():
            marginals_df = cells.groupBy(key).agg(
                F.sum(weight * least(product, lit(cap))).alias("reached")
            )
            adjustments = StoredLookup(
                df.join(marginals_df, key).withColumns(
                    {"step": adjustment, "factor": factor * adjustment}
                ),
                key,
            )
            convergence_stats.append(
                adjustments.rows.agg(
                    F.max(F.abs(marginal - target)), F.max(factor)
                ).first()
            )
            levels[key] = adjustments.rows.drop("reached", "step")
            cells = materialize(
                adjustments.join(cells, by=struct(*levels)).select(
                    *levels, weight, (product * col("step")).alias("product")
                )
            )
        max_error, max_factor = np.max(convergence_stats, axis=0)
        if max_error <= _TOLERANCE * scale or max_factor > _MAX_FACTOR:
            break
    if kept_share is None:
        first_key = next(iter(levels))
        max_product = cells.agg(F.max(product)).first()[0] or 1
        levels[first_key], product = (
            levels[first_key].withColumn("factor", factor / max_product),
            product / max_product,
        )
    sampled_weight = F.sum(weight * least(product, lit(1.0)))
    expected = (sampled_weight / (cells.agg(sampled_weight).first()[0] or 1)).alias(
        "expected"
    )
    return [
        df.join(cells.groupBy(key).agg(expected), key) for key, df in levels.items()
    ]


def _factor_products(
    factors: Sequence[np.ndarray], codes: Sequence[np.ndarray]
) -> np.ndarray:
    return reduce(mul, (factor[code] for factor, code in zip(factors, codes)))
