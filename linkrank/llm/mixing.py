"""Mix a corpus to target weights by iterative proportional fitting (raking) on DataFrames.

Tokens are counted per cell, a combination of source, language, topic or any other classes. Cell
weights are scaled to each marginal in turn until they converge. A weight is the sampling
probability of the cell's documents, so its effective value is capped at 1, and the other cells of a
class compensate for those that are saturated.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    create_map,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from linkrank.llm.rows import WORD_PATTERN, text_or_empty
from linkrank.plans.skew import fits_broadcast, salted_join
from linkrank.plans.storage import materialize_with_metrics, write_scratch_table

_SWEEPS_PER_JOB = 5

# Without a cap, the weights of a class that is too small for its target would eventually overflow.
_MAX_WEIGHT = 1e100


@dataclass(frozen=True)
class MixTarget:
    """The target token distribution over the classes of one column.

    A class's share is proportional to its weight times its token count to the power ``exponent``.
    With exponent 0 the weights are the shares; 1 keeps the natural distribution; values in between
    flatten it. Nulls and classes missing from ``weights`` use the weight ``default``.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    exponent: float = 0.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight_of(self, class_col: Column) -> Column:
        """Look up the weight of a class."""
        map_args = [
            lit(item) for name, w in self.weights.items() for item in (name, float(w))
        ]
        lookups = [try_element_at(create_map(*map_args), class_col)] if map_args else []
        return coalesce(*lookups, lit(float(self.default)))


def classify_by_keywords(
    keywords: Mapping[str, Sequence[str]], default: str = "general"
) -> Column:
    """Return the first topic that has a keyword anywhere in ``text``, or else ``default``."""
    matches = [
        when(reduce(or_, [text_or_empty().contains(word) for word in words]), topic)
        for topic, words in keywords.items()
    ]
    return coalesce(*matches, lit(default))


def mix_to_targets(
    docs: DataFrame,
    targets: Sequence[tuple[Column | str, MixTarget]],
    token_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 500,
) -> DataFrame:
    """Add or replace ``n_tokens``, ``probability`` and ``sampled`` in ``docs``.

    In expectation, the sample contains ``token_share`` of all tokens (words) and meets each of
    ``targets``, given as (column, `MixTarget`) pairs. Sampling is without replacement: a class that
    is too small is included in full. If targets conflict, the first takes precedence. Raking stops
    when a sweep reallocates less than ``tolerance`` of the sample's tokens, or with a warning after
    ``max_sweeps``.

    Null is treated as its own class. A null or empty text has no tokens and gets its cell's
    probability. The random draw depends only on seed, id and text, so duplicate rows are kept or
    dropped together.
    """
    flagged = _with_sample_flag(docs, targets, token_share, seed, tolerance, max_sweeps)
    output_columns = ["n_tokens", "probability", "sampled"]
    return flagged.withColumn("row", col("row").dropFields(*output_columns)).select(
        "row.*", *output_columns
    )


def sample_to_targets(
    docs: DataFrame,
    targets: Sequence[tuple[Column | str, MixTarget]],
    token_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 500,
) -> DataFrame:
    """Return the rows that `mix_to_targets` samples, with the input columns unchanged."""
    flagged = _with_sample_flag(docs, targets, token_share, seed, tolerance, max_sweeps)
    return flagged.filter("sampled").select("row.*")


def _with_sample_flag(
    docs: DataFrame,
    targets: Sequence[tuple[Column | str, MixTarget]],
    token_share: float,
    seed: int,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    if not targets or not 0 < token_share <= 1:
        raise ValueError("mixing needs a target and a token share above 0 and up to 1")
    class_columns = [
        col(column) if isinstance(column, str) else column for column, _ in targets
    ]
    df = docs.select(
        struct("*").alias("row"),
        array(*(column.cast("string") for column in class_columns)).alias("classes"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("n_tokens"),
        xxhash64(lit(seed), "doc_id", text_or_empty()).alias("lot"),
    ).withColumn("cell", xxhash64(to_json("classes")))

    cells = _RakingCells.count(df).aimed_at(
        [target for _, target in targets], token_share
    )
    probabilities = cells.raked(len(targets), tolerance, max_sweeps)
    if cells.are_few:
        df = df.join(broadcast(probabilities), "cell", "left")
    else:
        df = salted_join(df, probabilities, "cell", "lot", "left")
    uniform_draw = shiftrightunsigned("lot", 11) / float(1 << 53)
    return df.withColumn("sampled", uniform_draw < col("probability"))


@dataclass(frozen=True)
class _RakingCells:
    """``cell, classes, tokens`` rows, raked in one partition if there are few enough to broadcast."""

    rows: DataFrame
    are_few: bool

    @classmethod
    def count(cls, df: DataFrame) -> _RakingCells:
        counts = df.groupBy("cell", "classes").agg(F.sum("n_tokens").alias("tokens"))
        counts, metrics = materialize_with_metrics(counts, size="count(*)")
        can_broadcast = fits_broadcast(df.sparkSession, metrics["size"])
        return cls(counts.coalesce(1) if can_broadcast else counts, can_broadcast)

    def aimed_at(
        self, targets: Sequence[MixTarget], token_share: float
    ) -> _RakingCells:
        """Add the initial ``weight`` and ``wanted``, the target token counts of a cell's classes."""
        df = self.rows
        metric_exprs = {"tokens": "sum(tokens)"}
        for axis, target in enumerate(targets):
            weight = target.weight_of(col("classes")[axis]) * F.pow(
                "total", target.exponent
            )
            df = self._with_class_total(df, axis, col("tokens")).withColumns(
                {f"share_{axis}": weight, f"part_{axis}": try_divide("tokens", "total")}
            )
            metric_exprs[f"shares_{axis}"] = f"sum(share_{axis} * part_{axis})"
        df, metrics = materialize_with_metrics(df, **metric_exprs)
        token_budget = token_share * (metrics["tokens"] or 0)
        target_tokens = [
            col(f"share_{axis}") * (token_budget / (metrics[f"shares_{axis}"] or 1))
            for axis in range(len(targets))
        ]
        new_columns = {
            "wanted": array(*target_tokens),
            "weight": lit(float(token_share)),
        }
        df = df.withColumns(new_columns).select(
            "cell", "classes", "tokens", *new_columns
        )
        return _RakingCells(df, self.are_few)

    def raked(self, n_axes: int, tolerance: float, max_sweeps: int) -> DataFrame:
        """Rake the weights until convergence or ``max_sweeps``, and return ``cell, probability``."""
        probability = least("weight", lit(1.0))
        df = self.rows
        sweeps_per_job = _SWEEPS_PER_JOB if self.are_few else 1
        for _ in range(0, max_sweeps, sweeps_per_job):
            df = (df.coalesce(1) if self.are_few else df).withColumn(
                "before", probability
            )
            for axis in [*reversed(range(n_axes))] * sweeps_per_job:
                factor = coalesce(try_divide(col("wanted")[axis], "total"), lit(1.0))
                df = self._with_class_total(df, axis, col("tokens") * probability)
                weight = least(col("weight") * factor, lit(_MAX_WEIGHT))
                df = df.withColumn("weight", weight)
            delta_expr = "try_divide(sum(tokens * abs(least(weight, 1) - before)), sum(tokens * before))"
            df, metrics = materialize_with_metrics(df, moved=delta_expr)
            if (metrics["moved"] or 0) <= tolerance * sweeps_per_job:
                break
        else:
            warnings.warn(
                f"the weights still move after {max_sweeps} sweeps", stacklevel=2
            )
        return df.select("cell", probability.alias("probability"))

    def _with_class_total(
        self, df: DataFrame, axis: int, value_col: Column
    ) -> DataFrame:
        """Add ``total``, the sum of ``value_col`` over the cells of the same class on this axis."""
        class_key = F.slice("classes", axis + 1, 1)
        if self.are_few:
            return df.withColumn(
                "total", F.sum(value_col).over(Window.partitionBy(class_key))
            )
        df = write_scratch_table(df.drop("total").withColumn("class", class_key))
        totals = df.groupBy("class").agg(F.sum(value_col).alias("total"))
        return salted_join(df, totals, "class", "cell").drop("class")
