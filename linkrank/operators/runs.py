"""Summaries and comparisons of stored ranking runs.

``entries`` has ``run, node, rank`` rows with finite ranks and may contain duplicates.
``run_metadata`` lists the runs as ``run, complete, written_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from linkrank.operators.rank_lines import classify_rank_lines
from linkrank.plans.ordering import (
    get_top_per_group,
    compute_value_positions,
    with_position,
)
from linkrank.plans.skew import skew_join
from linkrank.plans.storage import materialize

RELATIVE_TOLERANCE = 1e-9


def deduplicate_run_ranks(entries: DataFrame) -> DataFrame:
    """Deduplicate by run and node, keeping the highest rank."""
    return entries.groupBy("run", "node").agg(expr("max(rank) AS rank"))


def get_completed_runs(run_metadata: DataFrame) -> DataFrame:
    """Return ``run, written_at`` for completed runs with a non-null timestamp."""
    return run_metadata.filter("complete AND written_at IS NOT NULL").select(
        "run", "written_at"
    )


def get_latest_runs(run_metadata: DataFrame, limit: int) -> list[str]:
    """Return the names of the latest ``limit`` completed runs, newest first."""
    sorted_runs = get_completed_runs(run_metadata).orderBy(
        desc("written_at"), desc("run")
    )
    return [row["run"] for row in sorted_runs.take(limit)]


def top_page_agg() -> Column:
    """Aggregate to a struct with the highest ``rank``, breaking ties by the smallest ``node``.

    NaN, which Spark sorts above every number, and negative infinity are excluded.
    """
    is_valid_rank = "NOT isnan(rank) AND rank > double('-infinity')"
    return expr(f"min(IF({is_valid_rank}, struct(-rank AS place, node, rank), NULL))")


def get_best_page_per_run(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the top ``node`` and ``rank`` for each of the ``runs`` from its ``run, value`` lines
    (null if there is none), and ``n_unreadable``, the number of unparsable lines skipped.
    """
    run_summaries = (
        classify_rank_lines(lines)
        .groupBy("run")
        .agg(
            top_page_agg().alias("best"),
            expr("count_if(problem <> 'blank') AS unreadable"),
        )
    )
    return runs.join(run_summaries, "run", "left").selectExpr(
        "run", "best.node", "best.rank", "coalesce(unreadable, 0) AS n_unreadable"
    )


def get_top_pages_per_run(entries: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` pages of each run by rank, with their ``position``."""
    top_pages = get_top_per_group(
        deduplicate_run_ranks(entries), ["run"], [desc("rank"), "node"], limit
    )
    return top_pages.select("run", "position", "node", "rank")


def audit_runs(lines: DataFrame, run_metadata: DataFrame) -> DataFrame:
    """Count the files, lines, entries and pages of each run and assign it a ``status``.

    ``lines`` has ``run, file_path, value``. A run is dirty if any line is unparsable, blank or a
    duplicate entry for a page.
    """
    valid_node_sql = "IF(abs(rank) < double('infinity'), node, NULL) AS node"
    node_counts = (
        classify_rank_lines(lines)
        .selectExpr("run", valid_node_sql)
        .groupBy("run", "node")
        .count()
    )
    line_stats = node_counts.groupBy("run").agg(
        expr("sum(count) AS n_lines"),
        expr("sum(IF(node IS NULL, 0, count)) AS n_entries"),
        expr("count(node) AS n_nodes"),
    )
    file_counts = lines.groupBy("run").agg(expr("count(DISTINCT file_path) AS n_files"))
    count_columns = ["n_files", "n_lines", "n_entries", "n_nodes"]
    status_sql = """
        CASE WHEN complete IS NULL THEN 'unlisted'
             WHEN NOT complete THEN 'incomplete'
             WHEN n_entries = 0 THEN 'empty'
             WHEN n_lines > n_nodes THEN 'dirty'
             ELSE 'ok' END
    """
    runs = (
        file_counts.join(line_stats, "run")
        .join(run_metadata, "run", "full")
        .fillna(0, count_columns)
    )
    return runs.selectExpr("run", *count_columns, f"{status_sql} AS status")


def compare_runs(entries: DataFrame) -> DataFrame:
    """Compare each pair of runs by their shared pages and the rank differences of those pages.

    A page has at most one row per run, so the self-join never produces more rows for one page
    than the result has, and those rows are partially aggregated before the shuffle.
    """
    ranks = materialize(deduplicate_run_ranks(entries))
    ranks_a = ranks.toDF("run_a", "node", "rank_a")
    ranks_b = ranks.toDF("run_b", "node", "rank_b")
    abs_diff_sql = "abs(rank_a - rank_b)"
    exceeds_tolerance = (
        f"{abs_diff_sql} > {RELATIVE_TOLERANCE} * greatest(abs(rank_a), abs(rank_b))"
    )
    pair_stats = (
        ranks_a.join(ranks_b.hint("shuffle_hash"), "node")
        .filter("run_a < run_b")
        .groupBy("run_a", "run_b")
        .agg(
            expr("count(*) AS n_shared"),
            expr(f"count_if({exceeds_tolerance}) AS n_differing"),
            expr(f"max({abs_diff_sql}) AS max_gap"),
        )
    )
    pairs = _build_run_pairs(ranks).join(pair_stats, ["run_a", "run_b"], "left")
    return pairs.fillna(0, ["n_shared", "n_differing"]).selectExpr(
        "run_a",
        "run_b",
        "n_shared",
        "n_a - n_shared AS n_only_a",
        "n_b - n_shared AS n_only_b",
        "n_differing",
        "max_gap",
        "n_a = n_shared AND n_b = n_shared AND n_differing = 0 AS agree",
    )


def _build_run_pairs(ranks: DataFrame) -> DataFrame:
    """Return ``run_a, n_a, run_b, n_b``: all pairs with ``run_a < run_b`` and their row counts."""
    runs = with_position(ranks.groupBy("run").count(), ["run"])
    runs_b = runs.filter("position > 1").selectExpr(
        "run AS run_b", "count AS n_b", "explode(sequence(1, position - 1)) AS position"
    )
    return (
        runs.toDF("run_a", "n_a", "position").join(runs_b, "position").drop("position")
    )


def compute_rank_correlations(entries: DataFrame, run_metadata: DataFrame) -> DataFrame:
    """Return the Spearman correlation between the latest completed run and each other run.

    Positions are computed over the pages present in both runs; ties get their mean position.
    """
    baseline_run = lit(next(iter(get_latest_runs(run_metadata, 1)), None)).cast(
        "string"
    )
    ranks = materialize(deduplicate_run_ranks(entries))
    other_ranks = ranks.filter(col("run") != baseline_run)
    baseline_ranks = ranks.filter(col("run") == baseline_run).selectExpr(
        "node", "rank AS newest"
    )
    unpivoted_ranks = materialize(
        other_ranks.join(baseline_ranks, "node").selectExpr(
            "run", "node", "posexplode(array(rank, newest)) AS (side, rank)"
        )
    )
    # Center the positions to zero mean, which keeps the sums below well scaled.
    centered_positions = compute_value_positions(
        unpivoted_ranks, ["run", "side"], "rank"
    ).selectExpr("run", "side", "rank", "(first + last - total - 1) / 2 AS distance")
    paired_positions = (
        skew_join(unpivoted_ranks, centered_positions, ["run", "side", "rank"])
        .groupBy("run", "node")
        .agg(
            expr("max(IF(side = 0, distance, NULL)) AS x"),
            expr("max(IF(side = 1, distance, NULL)) AS y"),
        )
    )
    correlations = paired_positions.groupBy("run").agg(
        expr("count(*) AS n_shared"),
        expr("try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y))) AS correlation"),
    )
    runs = (
        other_ranks.select("run")
        .distinct()
        .join(correlations, "run", "left")
        .fillna(0, ["n_shared"])
    )
    return runs.select("run", baseline_run.alias("baseline"), "n_shared", "correlation")


def compute_rank_changes(entries: DataFrame, run_metadata: DataFrame) -> DataFrame:
    """Compare page positions between the two latest completed runs; ties share a position."""
    latest_runs = get_latest_runs(run_metadata, 2)
    new_run, old_run = latest_runs if len(latest_runs) == 2 else (None, None)
    run = col("run")
    ranks = materialize(
        deduplicate_run_ranks(
            entries.filter((run == new_run) | (run == old_run))
        ).select((run == new_run).alias("is_new"), "node", "rank")
    )
    positions = compute_value_positions(ranks, ["is_new"], "rank", descending=True)
    paired_positions = (
        skew_join(ranks, positions, ["is_new", "rank"])
        .groupBy("node")
        .agg(
            expr("max(IF(is_new, NULL, rank)) AS old_rank"),
            expr("max(IF(is_new, rank, NULL)) AS new_rank"),
            expr("max(IF(is_new, NULL, first)) AS old_position"),
            expr("max(IF(is_new, first, NULL)) AS new_position"),
        )
    )
    move_sql = """
        CASE WHEN old_position IS NULL THEN 'new'
             WHEN new_position IS NULL THEN 'gone'
             WHEN new_position < old_position THEN 'up'
             WHEN new_position > old_position THEN 'down'
             ELSE 'same' END
    """
    return paired_positions.withColumn("move", expr(move_sql))
