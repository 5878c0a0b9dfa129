"""Jobs that run PageRank on a link graph and write the results."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from linkrank.functions.ranks import rank_desc
from linkrank.functions.text import strip_brackets
from linkrank.operators.graph import LinkGraph, extract_crawl_links
from linkrank.operators.matrix import LinkMatrix
from linkrank.operators.numbering import EncodedLinks
from linkrank.operators.pagerank import DAMPING, ITERATIONS, check_iterations, pagerank
from linkrank.operators.pagerank_variants import (
    quarterly_pagerank,
    get_observed_quarters,
)
from linkrank.operators.rank_reports import (
    build_inspection_report,
    format_rank_sentences,
)
from linkrank.operators.run_log import (
    check_process_name,
    format_log_line,
    parse_timings,
    build_timing_panels,
)
from linkrank.operators.triples import dump_links, parse_triples, to_edges
from linkrank.plans.ordering import compute_exact_medians, get_top_per_group
from linkrank.plans.storage import CHECKPOINT_INTERVAL, materialize
from linkrank.sources.filesystem import Folder, escape_glob
from linkrank.sources.run_folders import list_runs, scan_runs
from linkrank.sources.tables import write_table
from linkrank.sources.text import (
    check_dialect,
    decode_ranks,
    read_lines,
    read_ranks,
    limit_split_size,
    write_ranks,
)
from linkrank.sources.versioned import PartitionedTable, VersionedTable

# Partition counts for full runs and previews when links are partitioned by source.
DEFAULT_PARTITIONS = 16
REPORT_PARTITIONS = 4

# Timing log names for the baseline and partitioned runs, formatted as class-script-workers.
TIMED_RUNS = ("8-frames-2", "8-frames_keyed-2")

LINKS_SCHEMA = "src STRING, dst STRING"
RANKS_SCHEMA = "node STRING, rank DOUBLE"
QUARTER_RANKS_SCHEMA = "quarter_start DATE, page_id BIGINT, rank DOUBLE"

# Variants to compare: run name -> (output dialect, number of partitions by source).
VARIANTS = {
    "compact": ("compact", None),
    "compact_partitioned": ("compact", DEFAULT_PARTITIONS),
    "tuple": ("tuple", None),
    "tuple_partitioned": ("tuple", DEFAULT_PARTITIONS),
}

Kept = TypeVar("Kept")


def read_links(
    spark: SparkSession,
    path: str,
    checkpoint_fn: Callable[[DataFrame], Kept] = materialize,
) -> Kept:
    """Parse a text dump once and checkpoint its links, since decompression is the costliest step.

    ``checkpoint_fn`` checkpoints the ``src, dst`` links in the representation the caller needs.
    """
    lines = read_lines(spark, path)
    with limit_split_size(lines):
        return checkpoint_fn(dump_links(lines))


def build_link_graph(links: DataFrame, partitions: int | None = None) -> LinkGraph:
    """Build a graph from ``links``, partitioned by source if ``partitions`` is set."""
    if partitions is None:
        return LinkGraph.build(links)
    return LinkGraph.partitioned(links, partitions)


def rank_dump(
    spark: SparkSession,
    input_path: str,
    iterations: int,
    output_path: str,
    dialect: str = "compact",
    partitions: int | None = None,
    damping: float = DAMPING,
) -> None:
    """Run PageRank on a text dump and write the ranks as text to a new directory.

    Raises `FileExistsError` before doing any work if ``output_path`` exists.
    """
    check_iterations(iterations)
    check_dialect(dialect)
    if Folder(spark, output_path).exists():
        raise FileExistsError(f"the output folder exists: {output_path}")
    encoded = read_links(spark, input_path, EncodedLinks.build)
    ranks = pagerank(build_link_graph(encoded.links, partitions), iterations, damping)
    write_ranks(encoded.with_addresses(ranks), output_path, dialect)


def rank_dump_partitioned(
    spark: SparkSession,
    input_path: str,
    iterations: int,
    output_path: str,
    dialect: str = "compact",
    partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Run `rank_dump` with the links partitioned by source."""
    rank_dump(spark, input_path, iterations, output_path, dialect, partitions)


def run_timed(
    spark: SparkSession, log_path: str, name: str, job: Callable[[], None]
) -> float:
    """Run ``job``, log its duration under ``name`` (e.g. 8-frames-2) and return it in seconds.

    The timing log is a directory of text files because object stores do not support appends.
    """
    check_process_name(name)
    log_dir = Folder(spark, log_path)
    log_dir.make_folder()
    start_time = time.monotonic()
    job()
    seconds = round(time.monotonic() - start_time, 3)
    log_dir.write_text(
        f"timing-{uuid.uuid4().hex}.txt", f"{format_log_line(name, seconds)}\n"
    )
    return seconds


def benchmark_partitioning(
    spark: SparkSession,
    input_path: str,
    iterations: int,
    output_root: str,
    log_path: str,
    run_names: tuple[str, str] = TIMED_RUNS,
    report_path: str | None = None,
) -> DataFrame:
    """Time PageRank with and without partitioning, log both runs and compare them to prior runs.

    Returns ``run, n_pages, total_rank, n_timings, seconds, earlier_median``. A timing report for
    the full log is written to ``report_path``, which defaults to a sibling of ``output_root``.
    """
    summaries = []
    for name, partitions in zip(run_names, (None, DEFAULT_PARTITIONS), strict=True):
        output_path = f"{output_root}/{name}"
        job = partial(
            rank_dump, spark, input_path, iterations, output_path, partitions=partitions
        )
        seconds = run_timed(spark, log_path, name, job)
        agg_exprs = "count(*) AS n_pages", "coalesce(sum(rank), 0) AS total_rank"
        summary = read_ranks(spark, output_path).selectExpr(*agg_exprs)
        summaries.append(
            summary.withColumns({"process": lit(name), "seconds": lit(seconds)})
        )
    runs = materialize(reduce(DataFrame.union, summaries))

    timings = materialize(parse_timings(read_lines(spark, escape_glob(log_path))))
    write_table(
        build_timing_panels(timings), report_path or f"{output_root.rstrip('/')}-times"
    )
    run_timings = timings.filter(col("process").isin(*run_names))
    prior_medians = compute_exact_medians(
        run_timings.exceptAll(runs.select(*run_timings.columns)), ["process"], "seconds"
    )
    return runs.join(prior_medians, "process", "left").selectExpr(
        "process AS run",
        "n_pages",
        "total_rank",
        "coalesce(count, 0) + 1 AS n_timings",
        "seconds",
        "median AS earlier_median",
    )


def inspect_dump(spark: SparkSession, input_path: str) -> DataFrame:
    """Report a text dump's top out-degrees and sample rows from each stage of one iteration."""
    triples = parse_triples(read_lines(spark, input_path))
    with limit_split_size(triples):
        links = materialize(to_edges(triples))
    return build_inspection_report(triples, build_link_graph(links))


def preview_ranks(
    spark: SparkSession, input_path: str, partitioned: bool = False
) -> DataFrame:
    """Run one PageRank iteration on a text dump and format each page's rank as a sentence."""
    graph = build_link_graph(
        read_links(spark, input_path), REPORT_PARTITIONS if partitioned else None
    )
    return format_rank_sentences(pagerank(graph, iterations=1))


def rank_crawl(
    observations: DataFrame,
    catalog: DataFrame,
    table_path: str,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Run PageRank on a crawl and write a new ``page_id, url, rank`` table."""
    ranks = pagerank(
        LinkGraph.build(extract_crawl_links(observations)), iterations
    ).toDF("page_id", "rank")
    ranks_with_urls = ranks.join(catalog, "page_id", "left")
    return write_table(ranks_with_urls.select("page_id", "url", "rank"), table_path)


def backfill_quarters(
    observations: DataFrame, table_path: str, quarters: Sequence[date] | None = None
) -> DataFrame:
    """Backfill a crawl's quarter-end ranks into a table partitioned by ``quarter_start``.

    If ``quarters`` (start dates) is given, only those partitions are recomputed and overwritten.
    """
    links = extract_crawl_links(observations)
    quarters = get_observed_quarters(links) if quarters is None else quarters
    ranks = quarterly_pagerank(links, quarters).withColumnRenamed("node", "page_id")
    table = PartitionedTable(
        links.sparkSession, table_path, QUARTER_RANKS_SCHEMA, "quarter_start"
    )
    table.replace_partitions(quarters, ranks)
    return table.read()


class ResumableRanking:
    """A long-running PageRank job over URL links that can be safely interrupted at any time.

    Links and ranks are checkpointed under ``checkpoint_path``. A job created with the same path,
    in this or a later process, reuses the saved links and resumes from the last committed
    iteration. Raises `ValueError` if ``source`` differs from that of the original job.
    """

    def __init__(
        self,
        links: DataFrame,
        iterations: int,
        checkpoint_path: str,
        save_every: int = CHECKPOINT_INTERVAL,
        source: str = "",
    ) -> None:
        check_iterations(iterations)
        if save_every < 1:
            raise ValueError(f"save_every must be positive, not {save_every}")
        self._links = links
        self._iterations = iterations
        self._save_every = save_every
        self._saved_links = VersionedTable(
            links.sparkSession, f"{checkpoint_path}/links", LINKS_SCHEMA
        )
        self._saved = VersionedTable(
            links.sparkSession, f"{checkpoint_path}/ranks", RANKS_SCHEMA
        )
        checkpoint_dir = Folder(links.sparkSession, checkpoint_path)
        if not checkpoint_dir.exists("source"):
            checkpoint_dir.write_text("source", source)
        elif (saved_source := checkpoint_dir.read_text("source")) != source:
            raise ValueError(
                f"{checkpoint_path} holds the progress of {saved_source!r}, not of {source!r}"
            )

    def advance(self) -> Iterator[int]:
        """Run the remaining iterations, yielding the iteration number after each checkpoint."""
        completed = self._saved.latest_version()
        if completed == self._iterations:
            return
        if completed is not None and completed > self._iterations:
            raise ValueError(
                f"iteration {completed} is saved, but only {self._iterations} are wanted"
            )
        self._saved_links.replace(self._links, version=0)
        links = self._saved_links.read()
        graph = LinkMatrix.build(links, links.count())
        while completed != self._iterations:
            initial_ranks = None if completed is None else self._saved.read(completed)
            num_steps = min(self._save_every, self._iterations - (completed or 0))
            completed = (completed or 0) + num_steps
            self._saved.replace(
                pagerank(graph, num_steps, start=initial_ranks), version=completed
            )
            yield completed

    def finish(self) -> DataFrame:
        """Run to completion and return the final ``node, rank`` rows, writing them only once."""
        for _ in self.advance():
            pass
        return self._saved.read(self._iterations)


def compare_variants(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    log_path: str,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Rank a dump with each of `VARIANTS` and return each run's page count and top-ranked page.

    ``output_root`` must be empty. `run_timed` times each run end to end, from read to write.
    """
    check_iterations(iterations)
    if not Folder(spark, output_root).is_empty():
        raise FileExistsError(f"the output root is not empty: {output_root}")
    for run, variant in VARIANTS.items():
        job = partial(
            rank_dump, spark, input_path, iterations, f"{output_root}/{run}", *variant
        )
        run_timed(spark, log_path, run, job)
    return _summarise_variants(spark, output_root)


def _summarise_variants(spark: SparkSession, output_root: str) -> DataFrame:
    lines = materialize(
        decode_ranks(scan_runs(spark, output_root)).select("run", "value", "rank")
    )
    agg_exprs = expr("count(*) AS n_pages"), expr("max(rank) AS highest")
    run_stats = materialize(lines.groupBy("run").agg(*agg_exprs))
    # Only decode and sort nodes whose rank could tie with the maximum after rounding.
    candidates = lines.join(broadcast(run_stats), "run").filter(
        "rank >= highest - 1e-5"
    )
    candidates = materialize(candidates.select("run", "value"))
    tuple_runs = [run for run, (dialect, _) in VARIANTS.items() if dialect == "tuple"]
    is_tuple = col("run").isin(tuple_runs)
    decoded = decode_ranks(candidates.filter(is_tuple), "tuple").union(
        decode_ranks(candidates.filter(~is_tuple), "compact")
    )
    ranks = decoded.select("run", strip_brackets("node").alias("node"), "rank")
    top_pages = get_top_per_group(ranks, ["run"], [rank_desc("rank"), "node"], 1)
    runs = list_runs(spark, output_root).join(
        run_stats.join(top_pages, "run"), "run", "left"
    )
    return runs.selectExpr("run", "coalesce(n_pages, 0) AS n_pages", "node", "rank")
