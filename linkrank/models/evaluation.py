"""Model predictions and their evaluation metrics on held-out data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from linkrank.plans.storage import materialize, new_scratch_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's ``predictions``, with ``metric`` values for the model and a naive baseline.

    Both values are None if there is no held-out data.
    """

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None

    def report(self, path: str | None = None) -> DataFrame:
        """Write and log a new ``metric, model, baseline`` table, then return the predictions.

        If ``path`` is omitted, the table is written to the shared scratch directory.
        """
        spark = self.predictions.sparkSession
        path = path or new_scratch_path(spark, "metrics")
        metric_cols = (
            lit(value).cast("double") for value in (self.model, self.baseline)
        )
        metrics = spark.range(1, numPartitions=1).select(lit(self.metric), *metric_cols)
        metrics.toDF("metric", "model", "baseline").write.parquet(path)
        # Log at WARNING so the metrics are visible even when logging is not configured.
        logger.warning(
            "%s: model %s, baseline %s (%s)",
            self.metric,
            self.model,
            self.baseline,
            path,
        )
        return self.predictions


def evaluate(
    predictions: DataFrame, metric: str, model: Column, baseline: Column
) -> EvaluationResult:
    """Materialize ``predictions`` and compute the ``model`` and ``baseline`` aggregates."""
    predictions = materialize(predictions)
    return EvaluationResult(
        predictions, metric, *predictions.agg(model, baseline).first()
    )
