"""Test the file-based ranking jobs and their CLI commands."""

from __future__ import annotations

import ast
import bz2
import logging
from datetime import UTC, date, datetime

import pytest

from linkrank import cli
from linkrank.jobs import ranking
from linkrank.jobs.runs import find_best_pages
from linkrank.operators.run_log import parse_timings
from linkrank.operators.triples import dump_links
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.text import read_lines, read_ranks, write_ranks
from tests import brute_force
from tests.odd_tables import EDGE_CASE_DUMP, EDGE_CASE_NODES
from tests.support import (
    assert_same_rows,
    create_df,
    stop_before_commit,
    create_lines_df,
)

EDGES = brute_force.parse_dump_edges(EDGE_CASE_DUMP)


@pytest.fixture
def dump(tmp_path):
    """Write the edge-case dump, half as plain text and half as bzip2."""
    folder = tmp_path / "dump"
    folder.mkdir()
    (folder / "a.nt").write_bytes("\n".join(EDGE_CASE_DUMP[::2]).encode())
    (folder / "b.nt.bz2").write_bytes(
        bz2.compress("\r\n".join(EDGE_CASE_DUMP[1::2]).encode())
    )
    return str(folder)


def read_output_lines(folder):
    contents = (part.read_bytes() for part in folder.glob("part-*"))
    return [line.decode() for content in contents for line in content.splitlines()]


@pytest.mark.parametrize("options", [[], ["--partitions"], ["--partitions", "3"]])
def test_rank_command_writes_compact_lines(spark, dump, tmp_path, options):
    cli.main(["rank", dump, "2", str(tmp_path / "out"), *options])
    fields = [line[1:-1].rsplit(",", 1) for line in read_output_lines(tmp_path / "out")]
    assert not any(" " in rank for _, rank in fields)
    actual = [(node, float(rank)) for node, rank in fields]
    assert_same_rows(actual, brute_force.pagerank(EDGES, 2).items())


def test_tuple_lines_are_python_literals(spark, dump, tmp_path):
    cli.main(["rank", dump, "3", str(tmp_path / "out"), "--dialect", "tuple"])
    actual = map(ast.literal_eval, read_output_lines(tmp_path / "out"))
    assert_same_rows(actual, brute_force.pagerank(EDGES, 3).items())


@pytest.mark.parametrize("dialect", ["compact", "tuple"])
def test_rank_lines_round_trip_exactly(spark, tmp_path, dialect):
    ranks = [(node, 10.0 ** (3 * i - 12) / 3) for i, node in enumerate(EDGE_CASE_NODES)]
    write_ranks(
        create_df(spark, ranks, ranking.RANKS_SCHEMA), str(tmp_path / "out"), dialect
    )
    actual = read_ranks(spark, str(tmp_path / "out"), dialect)
    assert dict(actual.select("node", "rank").collect()) == dict(ranks)


def test_existing_output_folder_is_not_overwritten(spark, dump, tmp_path):
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        ranking.rank_dump(spark, dump, 3, dump)
    with pytest.raises(FileExistsError):
        ranking.compare_variants(spark, dump, dump, str(tmp_path / "log"))
    assert sorted(tmp_path.rglob("*")) == files_before


def test_negative_iteration_count_is_rejected(spark, dump, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["rank", dump, "-1", str(tmp_path / "out")])
    assert "must not be negative" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("partitioned", [False, True])
def test_preview_formats_ranks_as_sentences(spark, dump, partitioned):
    rows = ranking.preview_ranks(spark, dump, partitioned).collect()
    assert_same_rows([row[:2] for row in rows], brute_force.pagerank(EDGES, 1).items())
    for node, rank, line in rows:
        assert (
            line.endswith(".")
            and float(line.removeprefix(f"{node} has rank: ")[:-1]) == rank
        )


def test_compare_variants_appends_to_timing_log(spark, dump, tmp_path):
    log_path = tmp_path / "log"
    log_path.mkdir()
    (log_path / "earlier.txt").write_text("('earlier', 1.5)\n")
    best_pages = ranking.compare_variants(
        spark, dump, str(tmp_path / "runs"), str(log_path), 1
    ).collect()
    assert len({(row.n_pages, row.node) for row in best_pages}) == 1
    logged_processes = [
        row.process for row in parse_timings(read_lines(spark, str(log_path))).collect()
    ]
    assert sorted(logged_processes) == sorted(["earlier", *ranking.VARIANTS])


def test_interrupted_ranking_resumes_from_last_committed_checkpoint(spark, tmp_path):
    def create_job():
        links = dump_links(create_lines_df(spark, EDGE_CASE_DUMP))
        return ranking.ResumableRanking(links, 5, str(tmp_path), save_every=2)

    with stop_before_commit("0000000004"):
        create_job().finish()
    assert list(create_job().advance()) == [4, 5]
    files_before = sorted(tmp_path.rglob("*"))
    assert_same_rows(create_job().finish(), brute_force.pagerank(EDGES, 5).items())
    assert sorted(tmp_path.rglob("*")) == files_before


def test_backfill_overwrites_only_requested_quarter(spark, tmp_path):
    q1, q2 = date(2025, 1, 1), date(2025, 4, 1)
    links = [
        (1, 1, datetime(2025, 3, 31, 23, tzinfo=UTC)),
        (2, 2, datetime(2025, 4, 1, tzinfo=UTC)),
    ]
    ranking.backfill_quarters(
        create_df(spark, links, SCHEMAS["page_links"]), str(tmp_path)
    )
    corrected = create_df(spark, [(3, 3, links[0][2])], SCHEMAS["page_links"])
    table = ranking.backfill_quarters(corrected, str(tmp_path), [q2])
    assert_same_rows(table, [(q1, 1, 1.0), (q2, 3, 1.0)])


def test_find_best_pages_reads_only_top_level_files_of_each_run(
    spark, tmp_path, caplog
):
    # Synthetic rank files with two intentionally malformed lines.
    files = {
        "tsv/part-0": "<u:A>\t2.5\n<u:B>\toops\n",
        "tsv/deeper/part-0": "(<u:Z>,99.0)\n",
        "tsv/deeper/broken.gz": "opening this file would fail the job",
        "tsv/day=1/part-0": "(<u:Z>,99.0)\n",
        "my run+%20[1]/part-0": "(<u:A>,1.25)\n(<u:Paris,_Texas>,3.5)\n",
        "my run+%20[1]/part-1": "(<u:Mercury_(planet)>,3.5)\n(<u:N>,nan)",
        "_tuple=1/part-0": "('<u:A>', 0.5)\n(\"<u:O'Hare>\", 4.0)\njunk\n\n",
        "hopeless/part-0": "(<u:A>,-inf)\n",
        "empty/_SUCCESS": "",
        "loose.txt": "(<u:Z>,99.0)\n",
    }
    root = tmp_path / "out {1}"
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    with caplog.at_level(logging.WARNING):
        best_pages = find_best_pages(spark, str(root), str(tmp_path / "rejects"))
    assert_same_rows(
        best_pages,
        [
            ("tsv", "u:A", 2.5),
            ("my run+%20[1]", "u:Mercury_(planet)", 3.5),
            ("_tuple=1", "u:O'Hare", 4.0),
            ("hopeless", None, None),
            ("empty", None, None),
        ],
    )
    assert "skipped 2 unreadable" in caplog.text
    rejects = spark.read.parquet(str(tmp_path / "rejects")).select(
        "file_path", "reason"
    )
    assert_same_rows(
        rejects, [("tsv/part-0", "bad_number"), ("_tuple=1/part-0", "bad_shape")]
    )
