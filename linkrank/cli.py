"""Run PageRank on link dumps and analyze the results with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkrank.jobs import dumps as dump_jobs
from linkrank.jobs import ranking as ranking_jobs
from linkrank.jobs import runs as run_jobs
from linkrank.operators.pagerank import DAMPING, ITERATIONS
from linkrank.operators.triples import dump_links
from linkrank.queries import (
    dumps,
    learning,
    ranking,
    reports,
    runs,
    stages,
    streams,
    structure,
    timings,
)
from linkrank.session import build_session
from linkrank.sources.filesystem import Folder
from linkrank.sources.run_folders import watch_runs
from linkrank.sources.tables import SCHEMAS, write_table
from linkrank.sources.text import RANK_DIALECTS, read_lines
from linkrank.streaming.base import read_parquet_stream, read_text_feed
from linkrank.streaming.changes import HourlyChanges, LiveDegrees, TrendingTargets
from linkrank.streaming.links import EdgeIngest, RankRefresh
from linkrank.streaming.runs import BestPageWatch

QUERIES = {
    name: query
    for module in (
        ranking,
        reports,
        dumps,
        stages,
        runs,
        timings,
        streams,
        structure,
        learning,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming job name -> (job class, table that defines its input schema).
STREAM_JOBS = {
    "edges": (EdgeIngest, "link_lines"),
    "ranks": (RankRefresh, "page_links"),
    "degrees": (LiveDegrees, "link_changes"),
    "hours": (HourlyChanges, "link_changes"),
    "trending": (TrendingTargets, "link_changes"),
    "best": (BestPageWatch, "rank_lines"),
}

# Stream readers for the jobs that support text input.
TEXT_FEEDS = {"edges": read_text_feed, "best": watch_runs}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("linkrank").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"linkrank: {exc}\n")
    if result is not None and args.save:
        write_table(result, args.save)
    elif result is not None:
        result.show(args.show, truncate=False)


def _rank(spark: SparkSession, args: Namespace) -> None:
    """Run PageRank on a text dump and write the ranks to a new directory."""
    options = args.dialect, args.partitions, args.damping
    job = partial(
        ranking_jobs.rank_dump,
        spark,
        args.input,
        args.iterations,
        args.output,
        *options,
    )
    if args.log:
        ranking_jobs.run_timed(spark, args.log, args.name, job)
    else:
        job()


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a dump's top pages by out-degree and sample rows from each stage of one iteration."""
    sort_key = expr(
        "array_position(array('top', 'triple', 'start', 'share', 'rank'), section)"
    )
    return ranking_jobs.inspect_dump(spark, args.input).orderBy(sort_key, "position")


def _time(spark: SparkSession, args: Namespace) -> DataFrame:
    """Benchmark PageRank with and without partitioning against previously logged runs."""
    return ranking_jobs.benchmark_partitioning(
        spark,
        args.input,
        args.iterations,
        args.root,
        args.log,
        tuple(args.names),
        args.series,
    )


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import the run directories under a root as tables, with ranks keyed by run and page name."""
    return run_jobs.import_runs(spark, args.root, args.prefix, args.tables)


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a PageRank job that resumes from its last checkpoint on restart."""
    links = dump_links(read_lines(spark, args.input))
    source = Folder(spark, args.input).path
    job = ranking_jobs.ResumableRanking(
        links, args.iterations, args.progress, source=source
    )
    return job.finish()


def _look(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview the rank of each page in a dump after one iteration."""
    return ranking_jobs.preview_ranks(spark, args.input, args.partitioned).select(
        "line"
    )


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank a dump with all four variants, log their durations and find each run's top page."""
    return ranking_jobs.compare_variants(
        spark, args.input, args.root, args.log, args.iterations
    )


def _best(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the top-ranked page in each run directory under a root."""
    return run_jobs.find_best_pages(spark, args.root, args.rejects).orderBy("run")


def _times(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a report comparing the run durations in a timing log."""
    return run_jobs.report_run_times(spark, args.log).orderBy("panel", "position")


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write a sample dump with all outgoing links of a random subset of pages."""
    dump_jobs.write_sample_dump(
        read_lines(spark, args.input), args.output, args.fraction, args.seed
    )


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update tables incrementally as files arrive in a feed directory."""
    job_class, table_name = STREAM_JOBS[args.job]
    job = job_class(spark, args.path)
    if args.dump:
        if not isinstance(job, LiveDegrees):
            raise ValueError("only the degrees job starts from a dump")
        job.create(dump_links(read_lines(spark, args.dump)))
    if not args.text:
        feed = read_parquet_stream(
            spark, args.feed, SCHEMAS[table_name], args.files_per_batch
        )
    elif args.job in TEXT_FEEDS:
        feed = TEXT_FEEDS[args.job](spark, args.feed, args.files_per_batch)
    else:
        raise ValueError(f"only these jobs read text: {', '.join(TEXT_FEEDS)}")
    job.start(feed, args.every).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables."""
    return QUERIES[args.name](spark, args.tables)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, has_result: bool = True) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if has_result:
            subparser.add_argument(
                "--save", metavar="PATH", help="write the whole result as Parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=200, metavar="N", help="rows to print"
            )
        return subparser.add_argument

    add_arg = add_command("rank", _rank, has_result=False)
    add_arg("input", help="plain or compressed text: a file, a folder or a glob")
    add_arg("iterations", type=int)
    add_arg("output", help="a folder that does not exist yet")
    add_arg("--dialect", choices=RANK_DIALECTS, default="compact")
    add_arg("--damping", type=float, default=DAMPING)
    add_arg(
        "--partitions",
        type=int,
        nargs="?",
        const=ranking_jobs.DEFAULT_PARTITIONS,
        help="keep each source's links in one of this many partitions (%(const)s if not named)",
    )
    add_arg(
        "--log",
        metavar="PATH",
        help="add the run's time to the timing log in this folder",
    )
    add_arg("--name", default="", help="the run's name in the log, such as 8-frames-2")

    add_arg = add_command("inspect", _inspect)
    add_arg("input")

    add_arg = add_command("time", _time)
    add_arg("input")
    add_arg("iterations", type=int)
    add_arg("root", help="the folder for the two runs")
    add_arg("log", help="the folder of the timing log")
    add_arg(
        "--names",
        nargs=2,
        default=ranking_jobs.TIMED_RUNS,
        metavar=("PLAIN", "PARTITIONED"),
    )
    add_arg(
        "--series",
        metavar="PATH",
        help="where to write the log's series (default: ROOT-times)",
    )

    add_arg = add_command("import", _import)
    add_arg("root")
    add_arg("prefix", help="what precedes a page's name in its address")
    add_arg("tables", help="a new folder, which the run queries can then read")

    add_arg = add_command("resume", _resume)
    add_arg("input")
    add_arg("iterations", type=int)
    add_arg("progress", help="the folder that holds the saved iterations")

    add_arg = add_command("look", _look)
    add_arg("input")
    add_arg(
        "--partitioned",
        action="store_true",
        help="divide the links four ways by source",
    )

    add_arg = add_command("compare", _compare)
    add_arg("input")
    add_arg("root", help="an empty folder for the runs")
    add_arg("log", help="the folder of the timing log")
    add_arg("--iterations", type=int, default=ITERATIONS)

    add_arg = add_command("best", _best)
    add_arg("root")
    add_arg("--rejects", metavar="PATH", help="write the unreadable lines as Parquet")

    add_arg = add_command("times", _times)
    add_arg("log")

    add_arg = add_command("sample", _sample, has_result=False)
    add_arg("input")
    add_arg("output")
    add_arg("--fraction", type=float, default=0.1)
    add_arg("--seed", type=int, default=0)

    add_arg = add_command("stream", _stream)
    add_arg("job", choices=STREAM_JOBS)
    add_arg("feed")
    add_arg("path", help="the folder of the job's tables and checkpoint")
    add_arg(
        "--text",
        action="store_true",
        help="follow dump files (edges) or an output root (best)",
    )
    add_arg("--dump", help="the text dump that the degrees job starts from")
    add_arg(
        "--every", help='keep running, with a batch every interval such as "1 minute"'
    )
    add_arg("--files-per-batch", type=int)

    add_arg = add_command("query", _query)
    add_arg("name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s")
    add_arg(
        "tables", help="the folder that holds link_lines.parquet and the other tables"
    )
    return parser
