"""Jobs that process the rank files and timing logs of previous runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from linkrank.operators.rank_lines import (
    classify_rank_lines,
    filter_run_lines,
    extract_named_ranks,
    parse_finite_ranks,
    get_rejected_lines,
)
from linkrank.operators.run_log import parse_timings, build_timing_panels
from linkrank.operators.runs import get_best_page_per_run, get_completed_runs
from linkrank.plans.concurrency import run_concurrently
from linkrank.plans.skew import skew_join
from linkrank.plans.storage import materialize, materialize_with_metrics
from linkrank.sources.run_folders import list_runs, scan_runs
from linkrank.sources.tables import write_table
from linkrank.sources.text import read_lines
from linkrank.sources.versioned import PartitionedTable, VersionedTable

logger = logging.getLogger(__name__)

# Limits both the size of the broadcast run list and the number of ranks collected per page.
RUNS_PER_UPSERT = 1_000

RUN_RANKS_SCHEMA = (
    "line_id BIGINT, run STRING, dialect STRING, node STRING, rank DOUBLE"
)
REJECTS_SCHEMA = "line_id BIGINT, run STRING, value STRING, reason STRING"
SERVING_SCHEMA = (
    "node STRING, n_runs BIGINT,"
    " latest ARRAY<STRUCT<written_at TIMESTAMP, run STRING, rank DOUBLE>>"
)


def find_best_pages(
    spark: SparkSession, root: str, rejects_path: str | None = None
) -> DataFrame:
    """Return ``run, node, rank`` for the top page of each run under ``root``, or nulls if none.

    Malformed lines are skipped and their count is logged. If ``rejects_path`` is set, they are
    also written there as a new table.
    """
    lines = scan_runs(spark, root)
    if rejects_path is not None:
        write_table(get_rejected_lines(lines), rejects_path)
    top_pages = get_best_page_per_run(lines, list_runs(spark, root))
    top_pages, metrics = materialize_with_metrics(
        top_pages, unreadable="coalesce(sum(n_unreadable), 0)"
    )
    if metrics["unreadable"]:
        logger.warning(
            "skipped %d unreadable rank lines under %s", metrics["unreadable"], root
        )
    return top_pages.drop("n_unreadable")


def import_runs(
    spark: SparkSession, root: str, url_prefix: str, path: str
) -> DataFrame:
    """Import the runs under ``root`` into new tables under ``path`` and return ``named_ranks``.

    The run queries read ``run_folders`` and ``rank_lines``, so they can use ``path`` as input.
    ``named_ranks`` has ``run, name, rank, n_lines, complete``, with the highest finite rank of
    each page under ``url_prefix``. Malformed lines are written to ``rejected_lines`` and their
    count is logged.
    """
    run_folders = write_table(list_runs(spark, root), f"{path}/run_folders.parquet")
    lines_with_ids = scan_runs(spark, root).select(
        monotonically_increasing_id().alias("line_id"), "file_path", "value"
    )
    lines = filter_run_lines(write_table(lines_with_ids, f"{path}/rank_lines.parquet"))
    if num_rejected := write_table(
        get_rejected_lines(lines), f"{path}/rejected_lines.parquet"
    ).count():
        logger.warning("skipped %d unreadable rank lines under %s", num_rejected, root)
    ranks = materialize(
        extract_named_ranks(parse_finite_ranks(lines), url_prefix)
        .groupBy("run", "name")
        .agg(expr("max(rank) AS rank"), expr("count(*) AS n_lines"))
    )
    ranks_with_status = skew_join(ranks, run_folders.select("run", "complete"), ["run"])
    return write_table(ranks_with_status, f"{path}/named_ranks.parquet")


def report_run_times(spark: SparkSession, log_path: str) -> DataFrame:
    """Parse a timing log and return data series for comparing run durations."""
    return build_timing_panels(parse_timings(read_lines(spark, log_path)))


class RunRankTable:
    """A table of parsed rank lines partitioned by run, with a quarantine table for rejects."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ranks = PartitionedTable(spark, f"{path}/ranks", RUN_RANKS_SCHEMA, "run")
        self.quarantine = PartitionedTable(
            spark, f"{path}/quarantine", REJECTS_SCHEMA, "run"
        )

    def load(self, lines: DataFrame) -> None:
        """Load ``line_id, run, value`` lines, overwriting the partition of each input run."""
        classified = materialize(
            classify_rank_lines(lines.select("line_id", "run", "value"))
        )
        # Collects only one run name per partition directory.
        runs = [row["run"] for row in classified.select("run").distinct().collect()]
        rejected = classified.filter("problem <> 'blank'").withColumnRenamed(
            "problem", "reason"
        )
        run_concurrently(
            lines.sparkSession,
            lambda: self.quarantine.replace_partitions(runs, rejected),
            lambda: self.ranks.replace_partitions(
                runs, classified.filter("problem IS NULL")
            ),
        )


class ServingTable:
    """A serving table of each page's latest rank, upserted from completed runs in any order.

    Each row holds a page's two latest ranks and their runs. Each commit includes a ledger of the
    runs applied so far.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, SERVING_SCHEMA, keys=["node"])

    def apply_runs(self, ranks: DataFrame, run_folders: DataFrame) -> None:
        """Upsert the completed runs that have not been applied yet, each run atomically."""
        while True:
            applied_runs = self._table.read_ledger("run STRING")
            pending_runs = get_completed_runs(run_folders).join(
                applied_runs, "run", "left_anti"
            )
            batch = pending_runs.orderBy("written_at", "run").limit(RUNS_PER_UPSERT)
            batch, metrics = materialize_with_metrics(batch, runs="count(*)")
            if metrics["runs"]:
                ledger = applied_runs.union(batch.select("run")).coalesce(1)
                self._table.upsert(self._merged(ranks, batch), ledger=ledger)
            if metrics["runs"] < RUNS_PER_UPSERT:
                break

    def read(self) -> DataFrame:
        """Return ``node, run, rank, previous_rank, n_runs``."""
        return self._table.read().selectExpr(
            "node",
            "latest[0].run AS run",
            "latest[0].rank AS rank",
            "get(latest, 1).rank AS previous_rank",
            "n_runs",
        )

    def _merged(self, ranks: DataFrame, pending_runs: DataFrame) -> DataFrame:
        updates = (
            ranks.join(broadcast(pending_runs), "run")
            .groupBy("node", "run", "written_at")
            .agg(expr("array(struct(written_at, run, max(rank) AS rank)) AS latest"))
            .selectExpr("node", "1L AS n_runs", "latest", "true AS is_new")
        )
        return (
            self._table.read()
            .unionByName(updates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                expr("sum(n_runs) AS n_runs"),
                expr(
                    "slice(sort_array(flatten(collect_list(latest)), false), 1, 2) AS latest"
                ),
                expr("bool_or(is_new) AS changed"),
            )
            .filter("changed")
        )
