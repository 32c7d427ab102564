"""Batch inference with a user-supplied Python model."""

import logging
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

Model = Callable[[list], Sequence]
ModelLoader = Callable[[], Model]

# Health-check input that distinguishes an outage from bad inputs until a prediction has succeeded.
PROBE_TEXT = "Records are kept for seven years."


def infer(
    inputs: Column, load_model: ModelLoader, result_type: str, batch_size: int
) -> Column:
    """Return the model's prediction for each input, or null for null and failed inputs.

    The model is loaded once per task, and inputs are deduplicated within each Arrow batch. After
    any failure, the model is health-checked with a known-good input. If that also fails, the model
    is at fault rather than the inputs, and the error propagates and fails the job.
    """

    @pandas_udf(result_type)
    def apply_model(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, known_good = load_model(), PROBE_TEXT
        for batch in batches:
            results = {}
            for mini_batch in batched(batch.dropna().unique(), batch_size):
                predictions = _predict_with_bisection(model, list(mini_batch))
                known_good = next(iter(predictions), known_good)
                if failed := [
                    value for value in mini_batch if value not in predictions
                ]:
                    model([known_good])
                    # Retry the failed inputs in case a transient outage has since ended.
                    predictions |= _predict_with_bisection(model, failed)
                results |= predictions
            yield pd.Series([results.get(value) for value in batch], dtype=object)

    # Mark as nondeterministic so the optimizer cannot copy the UDF into a filter and run it twice.
    return apply_model.asNondeterministic()(inputs)


def _predict_with_bisection(model: Model, inputs: list) -> dict:
    """Run the model on a batch, bisecting on error to isolate and skip the failing inputs."""
    try:
        return dict(zip(inputs, model(inputs), strict=True))
    except Exception:
        if len(inputs) == 1:
            logging.getLogger(__name__).exception("the model failed on one input")
            return {}
    middle = len(inputs) // 2
    return _predict_with_bisection(model, inputs[:middle]) | _predict_with_bisection(
        model, inputs[middle:]
    )
