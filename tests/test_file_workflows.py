"""End-to-end CLI workflow tests on real files. All dumps and ranks are synthetic."""

from __future__ import annotations

import bz2
import logging
import statistics

import pytest

from linkrank import cli
from linkrank.jobs.runs import find_best_pages
from linkrank.queries import ranking, runs
from linkrank.sources.run_folders import scan_runs
from tests import brute_force
from tests.odd_tables import EDGE_CASE_DUMP
from tests.support import SEVEN_PAGE_DUMP, assert_same_rows

EDGES = brute_force.parse_dump_edges(EDGE_CASE_DUMP)


@pytest.fixture
def dump(tmp_path):
    path = tmp_path / "dump" / "links.nt.bz2"
    path.parent.mkdir()
    path.write_bytes(bz2.compress("\n".join(SEVEN_PAGE_DUMP).encode()))
    return str(path)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command and collects its result rows."""

    def run_command(*args):
        result_path = str(tmp_path_factory.mktemp("result") / "rows")
        cli.main([*map(str, args), "--save", result_path])
        return spark.read.parquet(result_path).collect()

    return run_command


def write_tree(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_logged_ranking_appears_in_timing_reports(run, dump, tmp_path):
    log_path = str(tmp_path / "log")
    cli.main(
        [
            "rank",
            dump,
            "3",
            str(tmp_path / "out"),
            "--log",
            log_path,
            "--name",
            "8-frames-2",
        ]
    )
    series = [(row.panel, row.label, row.seconds > 0) for row in run("times", log_path)]
    assert_same_rows(
        series, [("class_8", "frames-2", True), ("class_8_workers_2", "frames-2", True)]
    )

    comparison = run("time", dump, 0, tmp_path / "runs", log_path)
    expected = [("8-frames-2", 6, 6.0, 2, False), ("8-frames_keyed-2", 6, 6.0, 1, True)]
    assert_same_rows(
        [(*row[:4], row.earlier_median is None) for row in comparison], expected
    )
    assert (tmp_path / "runs-times" / "_SUCCESS").exists()


def test_timed_runs_are_compared_with_previous_timings(spark, odd_tables):
    ranks = brute_force.pagerank(EDGES, 3)
    history = {"8-frames-2": [70.5] * 9, "8-frames_keyed-2": [12.0]}
    actual = (
        ranking.timed_runs_job(spark, odd_tables).filter("seconds > 0").drop("seconds")
    )
    totals = len(ranks), sum(ranks.values())
    expected = [
        (name, *totals, len(t) + 1, statistics.median(t)) for name, t in history.items()
    ]
    assert_same_rows(actual, expected)


def test_inspection_rows_are_consistent_with_full_dump(spark, odd_tables):
    degree = {
        src: len(targets) for src, targets in brute_force.build_adjacency(EDGES).items()
    }
    expected = {
        "top": {(src, None): count for src, count in degree.items()},
        "triple": dict.fromkeys(EDGES),
        "start": {(src, None): 1 for src in degree},
        "share": {(src, dst): 1 / degree[src] for src, dst in EDGES},
        "rank": {
            (node, None): rank for node, rank in brute_force.pagerank(EDGES, 1).items()
        },
    }
    rows = sorted(ranking.inspect_dump_job(spark, odd_tables).collect())
    for section, size in zip(
        expected, [10, 5, 5, 5, len(expected["rank"])], strict=True
    ):
        assert [row.position for row in rows if row.section == section] == [
            *range(1, size + 1)
        ]
    for section, _, node, predicate, target, amount in rows:
        assert amount == pytest.approx(expected[section][node, target])
        assert (predicate is not None) == (section == "triple")
    top_sources = sorted(degree, key=lambda src: (-degree[src], src))[:10]
    assert [row.node for row in rows if row.section == "top"] == top_sources


def test_inspect_command_prints_sections_in_order(spark, dump, capsys):
    cli.main(["inspect", dump])
    first_column = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.split("\n")
        if "|" in line
    ]
    assert [*dict.fromkeys(first_column)] == [
        "section",
        "top",
        "triple",
        "start",
        "share",
        "rank",
    ]


def test_data_files_are_read_regardless_of_name(spark, tmp_path):
    files = {
        "a/part-0": b"(<u:A>,1)\n",
        "a/_f": b"(<u:B>,9)\n",
        "a/_SUCCESS": b"",
        "b [1]/.r.bz2": bz2.compress(b"(<u:C>,2)\n"),
        "b [1]/_temporary/part-0": b"(<u:Z>,99)\n",
        "c/x._COPYING_": b"(<u:D>,3)\n",
    }
    root = write_tree(tmp_path, files)
    expected = [("a", "u:B", 9.0), ("b [1]", "u:C", 2.0), ("c", "u:D", 3.0)]
    assert_same_rows(find_best_pages(spark, root), expected)
    paths = {row.file_path for row in scan_runs(spark, root).collect()}
    assert paths == {"a/part-0", "a/_f", "b [1]/.r.bz2", "c/x._COPYING_"}


def test_imported_runs_can_be_queried(spark, run, tmp_path, caplog):
    # The "junk" line is intentionally malformed.
    files = {
        "done/_x": b"(<u:A>,1)\n('<u:A>', 2.5)\n(<v:B>,7)\n(<u:N>,inf)\njunk\n",
        "done/_SUCCESS": b"",
        "open/part-0": b"<u:A>\t4\n",
        "empty/_SUCCESS": b"",
        "loose": b"(<u:Z>,99)\n",
    }
    with caplog.at_level(logging.WARNING):
        named_ranks = run(
            "import", write_tree(tmp_path / "root", files), "u:", tmp_path / "tables"
        )
    assert_same_rows(
        named_ranks, [("done", "A", 2.5, 2, True), ("open", "A", 4.0, 1, False)]
    )
    assert "skipped 1 unreadable" in caplog.text
    audit = runs.run_folder_audit(spark, str(tmp_path / "tables")).select(
        "run", "status"
    )
    assert_same_rows(
        audit, [("done", "dirty"), ("open", "incomplete"), ("empty", "empty")]
    )


def test_best_page_stream_picks_up_new_ranking_output(run, dump, tmp_path):
    expected = []
    for name, iterations, best in [
        ("one", 2, ("u:A", 1.605625)),
        ("two", 3, ("u:C", 1.474671875)),
    ]:
        cli.main(
            [
                "rank",
                dump,
                str(iterations),
                str(tmp_path / "out" / name),
                "--dialect",
                "tuple",
            ]
        )
        expected.append((name, *best, 5))
        assert_same_rows(
            run("stream", "best", tmp_path / "out", tmp_path / "job", "--text"),
            expected,
        )


def test_edge_stream_reads_text_dumps(run, dump, tmp_path):
    edges = run("stream", "edges", tmp_path / "dump", tmp_path / "job", "--text")
    assert_same_rows(edges, brute_force.parse_dump_edges(SEVEN_PAGE_DUMP))


def test_resume_rejects_checkpoint_from_different_dump(run, dump, tmp_path, capsys):
    other_dump = write_tree(tmp_path / "other", {"links.nt": b"<a> <p> <b> .\n"})
    first_result = run("resume", dump, 1, tmp_path / "progress")
    with pytest.raises(SystemExit):
        run("resume", other_dump, 1, tmp_path / "progress")
    assert "holds the progress of" in capsys.readouterr().err
    assert_same_rows(run("resume", dump, 1, tmp_path / "progress"), first_result)
