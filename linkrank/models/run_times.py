"""Run time prediction by script, machine class and worker count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, regexp_extract

from linkrank.models.evaluation import EvaluationResult, evaluate
from linkrank.plans.ordering import with_position
from linkrank.plans.skew import skew_join
from linkrank.plans.storage import materialize

PROCESS_NAME_PATTERN = r"\A(\d+)-([a-z_]+)-(\d+)\z"
_NAME_PARTS = ["machine", "script", "workers"]

# Clamp log values to this bound so that extreme inputs cannot overflow to infinity.
_MAX_LOG = 100


@dataclass(frozen=True)
class RunTimeModel:
    """A log-linear model of run time by machine class, script and worker count.

    The regression generalizes to unseen configurations. Predictions for observed configurations are
    adjusted towards their own median, weighted by run count. Medians make both robust to outliers.
    """

    trend: PipelineModel
    corrections: DataFrame

    @classmethod
    def fit(cls, timings: DataFrame) -> RunTimeModel:
        """Fit on one or more ``process, seconds`` rows whose names match `PROCESS_NAME_PATTERN`."""
        configs = timings.groupBy("process").agg(
            expr(f"least(ln(percentile_approx(seconds, 0.5)), {_MAX_LOG}) AS label"),
            expr("count(*) AS n_runs"),
        )
        configs = materialize(_with_features(configs))
        index_cols, one_hot_cols = (
            [f"{part}_{suffix}" for part in _NAME_PARTS] for suffix in ("no", "flags")
        )
        stages = [
            StringIndexer(
                inputCols=_NAME_PARTS, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, "log_machine", "log_workers"],
                outputCol="features",
            ),
            LinearRegression(weightCol="n_runs", regParam=0.01),
        ]
        trend = Pipeline(stages=stages).fit(configs)
        corrections = trend.transform(configs).selectExpr(
            "process", "(label - prediction) * n_runs / (n_runs + 1) AS correction"
        )
        return cls(trend, corrections)

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to ``runs``, based on the ``process`` column."""
        configs = self.trend.transform(
            _with_features(runs.select("process").distinct())
        )
        log_seconds_expr = (
            f"greatest(least(prediction + nvl(correction, 0), {_MAX_LOG}), -{_MAX_LOG})"
        )
        estimates = configs.join(self.corrections, "process", "left").selectExpr(
            "process", f"exp({log_seconds_expr}) AS predicted_seconds"
        )
        return skew_join(runs, estimates, ["process"]).select(
            *runs.columns, "predicted_seconds"
        )


def backtest_run_times(timings: DataFrame) -> EvaluationResult:
    """Train on the first 80% of valid ``line_id, process, seconds`` rows and test on the rest."""
    valid_timings = timings.filter("seconds > 0").filter(
        col("process").rlike(PROCESS_NAME_PATTERN)
    )
    numbered = with_position(
        valid_timings.select("line_id", "process", "seconds"), ["line_id"]
    )
    n_timings = numbered.count()
    is_training = col("position") <= n_timings - n_timings // 5
    training = numbered.filter(is_training)
    held_out = numbered.filter(~is_training).drop("position")

    metric = "median relative error on held-out timings"
    if not n_timings:
        return EvaluationResult(
            held_out.withColumn("predicted_seconds", lit(1.0)), metric, None, None
        )
    training_median = training.agg(percentile_approx("seconds", 0.5)).first()[0]
    model_error, baseline_error = (
        percentile_approx(F.abs(prediction / col("seconds") - 1), 0.5)
        for prediction in (col("predicted_seconds"), lit(training_median))
    )
    predictions = RunTimeModel.fit(training).predict(held_out)
    return evaluate(predictions, metric, model_error, baseline_error)


def _with_features(configs: DataFrame) -> DataFrame:
    parsed_cols = {
        name: regexp_extract("process", PROCESS_NAME_PATTERN, group)
        for group, name in enumerate(_NAME_PARTS, start=1)
    }
    log_exprs = [
        f"least(log1p(double({name})), {_MAX_LOG}) AS log_{name}"
        for name in ("machine", "workers")
    ]
    return configs.withColumns(parsed_cols).selectExpr("*", *log_exprs)
