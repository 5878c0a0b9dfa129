"""Tests for streaming job recovery after a mid-batch failure."""

from __future__ import annotations

import random

import pytest

from linkrank import cli
from linkrank.queries import inputs, streams_sql
from linkrank.sources.tables import SCHEMAS
from linkrank.streaming.base import read_parquet_stream
from linkrank.streaming.changes import HourlyChanges, LiveDegrees, TrendingTargets
from linkrank.streaming.links import EdgeIngest, RankRefresh
from linkrank.streaming.runs import BestPageWatch
from tests.odd_tables import make_edge_case_rows
from tests.support import assert_same_rows, run_sql, stop_before_commit, write_parquet

# Maps each job class to its input feed, output tables (result table last) and expected-result SQL.
JOBS = {
    EdgeIngest: ("link_lines", ["edges"], streams_sql.INGESTED_EDGES),
    RankRefresh: ("page_links", ["ranks"], streams_sql.PUBLISHED_RANKS),
    BestPageWatch: ("rank_lines", ["best"], streams_sql.BEST_ENTRIES),
    LiveDegrees: ("link_changes", ["states", "degrees"], streams_sql.LIVE_DEGREES),
    HourlyChanges: ("link_changes", ["hours"], streams_sql.HOURLY_CHANGES),
    TrendingTargets: (
        "link_changes",
        ["counts", "leaders"],
        streams_sql.TRENDING_TARGETS,
    ),
}


@pytest.mark.parametrize("job_class", JOBS)
def test_restarted_job_does_not_lose_or_duplicate_rows(
    spark, tmp_path, odd_tables, job_class
):
    feed, tables, expected_sql = JOBS[job_class]
    rows = make_edge_case_rows()[feed]
    random.Random(2).shuffle(rows)

    def create_job():
        job = job_class(spark, f"{tmp_path}/job")
        if isinstance(job, LiveDegrees):
            job.create(inputs.dump_links(spark, odd_tables))
        return job

    def write_batch(batch_id):
        path = tmp_path / "feed" / f"{batch_id}.parquet"
        write_parquet(path, rows[batch_id :: len(tables) + 1], SCHEMAS[feed])

    def run_job():
        return (
            create_job()
            .catch_up(read_parquet_stream(spark, f"{tmp_path}/feed", SCHEMAS[feed]))
            .collect()
        )

    write_batch(0)
    result = run_job()
    assert result
    for batch_id, table in enumerate(tables, start=1):
        write_batch(batch_id)
        with stop_before_commit(f"{table}/{batch_id + 1:010d}"):
            run_job()
        if table == tables[-1]:
            assert_same_rows(create_job().read(), result)
        result = run_job()
    assert_same_rows(result, run_sql(expected_sql, odd_tables)[1])
    if job_class is RankRefresh:
        stored_edges = create_job().edges.read().collect()
        assert len(stored_edges) == len(set(stored_edges))


def test_edge_ingest_quarantines_all_malformed_lines(spark, tmp_path):
    # Lines 1 and 2 are intentionally truncated.
    lines = [
        (1, "a", "<s> <p>"),
        (2, "a", "<s> <p>"),
        (3, "a", "# x"),
        (4, "a", "<s> <p> <o>"),
    ]
    write_parquet(tmp_path / "feed" / "lines.parquet", lines, SCHEMAS["link_lines"])
    cli.main(
        [
            "stream",
            "edges",
            f"{tmp_path}/feed",
            f"{tmp_path}/job",
            f"--save={tmp_path}/out",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [("<s>", "<o>")])
    assert_same_rows(EdgeIngest(spark, f"{tmp_path}/job").quarantine.read(), lines[:2])
