"""The timing log: one ``('class-script-workers', seconds)`` line per job submission.

``timings`` are ``process, seconds`` rows, where ``process`` is the quoted name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    rlike,
    split,
    when,
)

from linkrank.plans.ordering import SlicedWindow, compute_exact_medians, with_position
from linkrank.plans.storage import materialize

# Capture groups: failure marker, process name, seconds. Trailing text is allowed.
LOG_ENTRY_PATTERN = r"\A\s*(error for )?\('([^']+)', (\d++\.?\d*+|\.\d++)\)"

# Machine class prefixes to strip, so that a script's runs on both classes share a label.
LABEL_PREFIX_PATTERN = r"\A[84]-"

# Substring in the names of scripts that partition the links by source.
PARTITIONED_MARKER = "_keyed"

# Panels of the runtime report, each mapped to a (prefix, suffix) filter on the process name.
PANELS = {"class_8": ("8", ""), "class_8_workers_2": ("8", "2"), "class_4": ("4", "")}


def check_process_name(process: str) -> None:
    """Raise ``ValueError`` if the name could not be parsed back from the log."""
    if not process or set(process) & set("'\r\n"):
        raise ValueError(
            f"a run needs a name without quotes or line breaks, not {process!r}"
        )


def format_log_line(process: str, seconds: float) -> str:
    """Format a single log entry."""
    return f"('{process}', {seconds:.3f})"


def parse_submissions(lines: DataFrame) -> DataFrame:
    """Parse ``value`` into ``process``, ``seconds`` and ``failed``, dropping non-matching lines."""
    return lines.filter(rlike("value", lit(LOG_ENTRY_PATTERN))).select(
        *(name for name in lines.columns if name != "value"),
        regexp_extract("value", LOG_ENTRY_PATTERN, 2).alias("process"),
        regexp_extract("value", LOG_ENTRY_PATTERN, 3).cast("double").alias("seconds"),
        (regexp_extract("value", LOG_ENTRY_PATTERN, 1) != "").alias("failed"),
    )


def parse_timings(lines: DataFrame) -> DataFrame:
    """Parse ``value`` into ``process`` and ``seconds``, keeping only successful submissions."""
    return parse_submissions(lines).filter("NOT failed").drop("failed")


def add_run_labels(timings: DataFrame) -> DataFrame:
    """Add ``label``: the process name with `LABEL_PREFIX_PATTERN` stripped."""
    return timings.withColumn(
        "label", regexp_replace("process", LABEL_PREFIX_PATTERN, "")
    )


def filter_runs_by_name(timings: DataFrame, prefix: str, suffix: str = "") -> DataFrame:
    """Filter timings by machine class (``prefix``) and worker count (``suffix``).

    Both are plain string matches: prefix 4 matches 48-x, and suffix 2 matches x-12.
    """
    return timings.filter(_matches_process_name(prefix, suffix))


def sort_runs(timings: DataFrame) -> DataFrame:
    """Add ``position``, ordering by process, then descending duration, then ``line_id``."""
    return with_position(timings, ["process", desc("seconds"), "line_id"])


def get_distinct_labels(timings: DataFrame) -> DataFrame:
    """Return the distinct labels, numbered by first appearance in the sorted log."""
    labels = (
        add_run_labels(timings)
        .groupBy("label")
        .agg(expr("min(process) AS first_process"))
    )
    return with_position(labels, ["first_process"])


def build_timing_panels(
    timings: DataFrame, panels: Mapping[str, tuple[str, str]] = PANELS
) -> DataFrame:
    """Return the sorted, labelled series for each panel's bar chart."""
    memberships = [
        when(_matches_process_name(*affixes), panel)
        for panel, affixes in panels.items()
    ]
    panel_rows = timings.select(
        explode(array_compact(array(*memberships))).alias("panel"), "process", "seconds"
    )
    # The id only distributes tied timings across slices; their order does not affect the result.
    panel_rows = materialize(panel_rows.withColumn("id", monotonically_increasing_id()))
    window = SlicedWindow.over(
        panel_rows, ["panel"], ["process", desc("seconds"), "id"]
    )
    return add_run_labels(window.running_totals(rows="1")).selectExpr(
        "panel", "running_rows AS position", "process", "label", "seconds"
    )


def summarize_timings(submissions: DataFrame) -> DataFrame:
    """Return success and failure counts per process, with duration stats for successful runs."""
    durations = submissions.selectExpr(
        "process", "IF(failed, NULL, seconds) AS seconds"
    )
    stats = durations.groupBy("process").agg(
        expr("count(seconds) AS n_runs"),
        expr("count_if(seconds IS NULL) AS n_failed"),
        expr("min(seconds) AS min_seconds"),
        expr("avg(seconds) AS mean_seconds"),
        expr("max(seconds) AS max_seconds"),
    )
    medians = compute_exact_medians(durations, ["process"], "seconds")
    return stats.join(medians, "process", "left").selectExpr(
        "process",
        "n_runs",
        "n_failed",
        "min_seconds",
        "median AS median_seconds",
        "mean_seconds",
        "max_seconds",
    )


def compute_worker_speedup(timings: DataFrame) -> DataFrame:
    """Compute each setup's speedup in median duration relative to its smallest worker count.

    Window partitions stay small because a worker count has at most four digits.
    """
    pattern = r"(?s)\A(.+)-(\d{1,4})\z"
    parsed = timings.filter(rlike("process", lit(pattern))).select(
        regexp_extract("process", pattern, 1).alias("setup"),
        regexp_extract("process", pattern, 2).cast("int").alias("workers"),
        "seconds",
    )
    window_sql = "OVER (PARTITION BY setup ORDER BY workers)"
    return compute_exact_medians(parsed, ["setup", "workers"], "seconds").selectExpr(
        "setup",
        "workers",
        "count AS n_runs",
        "median AS median_seconds",
        f"first(workers) {window_sql} AS base_workers",
        f"try_divide(first(median) {window_sql}, median) AS speedup",
    )


def compute_partitioning_gain(timings: DataFrame) -> DataFrame:
    """Compare the median duration of each partitioned process with its unpartitioned baseline."""
    medians = materialize(compute_exact_medians(timings, ["process"], "seconds"))
    partitioned = medians.filter(col("process").contains(PARTITIONED_MARKER)).select(
        "process",
        array_join(split("process", PARTITIONED_MARKER, 2), "").alias("plain_process"),
        col("median").alias("keyed_seconds"),
    )
    baseline = medians.selectExpr("process AS plain_process", "median AS plain_seconds")
    return partitioned.join(baseline, "plain_process", "left").selectExpr(
        *partitioned.columns,
        "plain_seconds",
        "try_divide(keyed_seconds, plain_seconds) AS time_ratio",
    )


def _matches_process_name(prefix: str, suffix: str) -> Column:
    process = col("process")
    return process.startswith(prefix) & process.endswith(suffix)
