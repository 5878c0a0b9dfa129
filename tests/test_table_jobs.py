"""Tests for the batch jobs that load and maintain stored tables."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from linkrank.jobs.dumps import (
    EdgeTable,
    PageDictionary,
    load_triples,
    write_sample_dump,
)
from linkrank.jobs.runs import RunRankTable, ServingTable
from linkrank.queries import dumps, dumps_sql
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.text import read_lines
from tests import brute_force
from tests.odd_tables import NOON, EDGE_CASE_DUMP, make_edge_case_rows
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    stop_before_commit,
    create_lines_df,
)


def test_load_triples_quarantines_malformed_lines(spark, tmp_path):
    # The second line is intentionally truncated.
    rows = [(1, "a.nt", "<s> <p> <o> ."), (2, "b.nt", "<s> <p>"), (3, "b.nt", "# note")]
    lines_df = create_df(spark, rows, SCHEMAS["link_lines"])
    triples_df = load_triples(lines_df, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    assert_same_rows(triples_df, [(1, "<s>", "<p>", "<o>")])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), [rows[1]])
    with pytest.raises((PySparkException, Py4JJavaError), match="broken dump line"):
        load_triples(lines_df, f"{tmp_path}/strict", f"{tmp_path}/unused", strict=True)


def test_sample_dump_samples_by_source_page_and_is_deterministic_per_seed(
    spark, tmp_path
):
    n_pages = 2000
    lines = [
        f" <u:{page}>\t<p> <u:{dst}> ." for page in range(n_pages) for dst in (1, 2, 2)
    ]

    def write_and_read_sample(name, dump_lines, seed):
        write_sample_dump(
            create_lines_df(spark, dump_lines), f"{tmp_path}/{name}", seed=seed
        )
        return sorted(
            row.value for row in read_lines(spark, f"{tmp_path}/{name}").collect()
        )

    sampled_lines = write_and_read_sample("first", lines, seed=1)
    sources = {line.split()[0] for line in sampled_lines}
    assert abs(len(sources) - n_pages / 10) < 1.5 * math.sqrt(n_pages)
    assert sampled_lines == sorted(line for line in lines if line.split()[0] in sources)
    assert write_and_read_sample("reversed", lines[::-1], seed=1) == sampled_lines
    assert write_and_read_sample("other", lines, seed=2) != sampled_lines


def test_edge_merge_is_atomic_idempotent_and_order_independent(
    spark, tmp_path, odd_tables
):
    feed = make_edge_case_rows()["link_changes"]
    newer_df, older_df = (
        create_df(spark, batch, SCHEMAS["link_changes"])
        for batch in (feed[1::2], feed[::2])
    )
    initial_edges = brute_force.parse_dump_edges(EDGE_CASE_DUMP)
    table = EdgeTable(spark, f"{tmp_path}/edges")
    table.create(create_df(spark, initial_edges, "src STRING, dst STRING"))

    with stop_before_commit("states/0000000001"):
        table.merge(newer_df)
    assert_same_rows(table.edges(), [(*edge, None) for edge in initial_edges])

    for changes_df in (newer_df, older_df, newer_df):
        table.merge(changes_df)
    assert table.states.latest_version() == 2
    _, expected = run_sql(dumps_sql.MERGED_EDGES, odd_tables)
    assert_same_rows(table.edges(), expected)
    assert_same_rows(table.quarantine.read(), feed[7:11])


def test_upsert_assigns_unused_ids_to_new_urls(spark, odd_tables):
    rows = dumps.page_id_upsert(spark, odd_tables).collect()
    existing_ids = {
        url: page_id
        for page_id, url, _, _ in reversed(make_edge_case_rows()["page_catalog"])
    }
    nodes = brute_force.get_nodes(brute_force.parse_dump_edges(EDGE_CASE_DUMP))
    dump_urls = {node[1:-1] for node in nodes if node[0] + node[-1] == "<>"}
    expected = [
        (url, existing_ids.get(url), url in dump_urls)
        for url in dump_urls | existing_ids.keys()
    ]
    assert_same_rows([(row.url, row.old_id, row.in_dump) for row in rows], expected)
    assert len({row.page_id for row in rows}) == len(rows)
    for row in rows:
        assert row.page_id > 999 if row.old_id is None else row.page_id == row.old_id


def test_encoded_edges_decode_to_original_url_pairs(spark, odd_tables):
    pages = dumps.page_id_upsert(spark, odd_tables).collect()
    node_by_id = {page.page_id: f"<{page.url}>" for page in pages}
    encoded = dumps.encoded_edges(spark, odd_tables).collect()
    expected = [
        edge
        for edge in brute_force.parse_dump_edges(EDGE_CASE_DUMP)
        if {*edge} <= {*node_by_id.values()}
    ]
    assert_same_rows(
        [(node_by_id[src], node_by_id[dst]) for src, dst in encoded], expected
    )


def test_page_ids_are_stable_across_upserts(spark, tmp_path):
    def upsert_and_read_ids(*urls):
        dictionary = PageDictionary(spark, str(tmp_path))
        dictionary.create(
            create_df(spark, [(-7, "m", None, None)], SCHEMAS["page_catalog"])
        )
        dictionary.upsert(create_lines_df(spark, urls).toDF("url"))
        return dict(dictionary.read().collect())

    assert (
        upsert_and_read_ids("m", "z")
        == upsert_and_read_ids("m", "z")
        == {"m": -7, "z": -6}
    )
    assert upsert_and_read_ids("a", "z") == {"m": -7, "z": -6, "a": -5}


def test_reloading_run_overwrites_only_that_run(spark, tmp_path):
    # Synthetic rank lines; "junk" is intentionally malformed.
    schema = "line_id BIGINT, run STRING, value STRING"
    table = RunRankTable(spark, str(tmp_path))
    initial_rows = [
        (1, "kept", "(<a>,1)"),
        (2, "fixed", "junk"),
        (3, "spoilt", "(<c>,3)"),
    ]
    table.load(create_df(spark, initial_rows, schema))
    table.load(
        create_df(spark, [(4, "fixed", "<b>\t2"), (5, "spoilt", "junk")], schema)
    )
    expected = [(1, "kept", "compact", "a", 1.0), (4, "fixed", "tab", "b", 2.0)]
    assert_same_rows(table.ranks.read(), expected)
    assert_same_rows(table.quarantine.read(), [(5, "spoilt", "junk", "bad_shape")])


def test_run_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("linkrank.jobs.runs.RUNS_PER_UPSERT", 1)
    ranks = [
        ("one", "a", 1.0),
        ("one", "b", 2.0),
        ("two", "a", 3.0),
        ("open", "a", 9.0),
    ]
    entries_df = create_df(spark, ranks, "run STRING, node STRING, rank DOUBLE")
    folder_rows = [
        ("one", True, NOON),
        ("two", True, NOON),
        ("open", False, NOON + timedelta(days=1)),
    ]
    folders_df = create_df(spark, folder_rows, SCHEMAS["run_folders"])
    table = ServingTable(spark, str(tmp_path))

    with stop_before_commit("0000000001"):
        table.apply_runs(entries_df, folders_df)
    assert_same_rows(
        table.read(), [("a", "one", 1.0, None, 1), ("b", "one", 2.0, None, 1)]
    )

    for _ in range(2):
        table.apply_runs(entries_df, folders_df)
        assert_same_rows(
            table.read(), [("a", "two", 3.0, 1.0, 2), ("b", "one", 2.0, None, 1)]
        )


def test_late_finishing_runs_are_merged_in_run_order(spark, tmp_path):
    ranks = [("a", "x", 1.0), ("b", "x", 2.0), ("b", "y", 5.0), ("c", "x", 3.0)]
    entries_df = create_df(spark, ranks, "run STRING, node STRING, rank DOUBLE")
    table = ServingTable(spark, str(tmp_path))
    for finished_runs in ("c", "ca", "cab", "cabd", "cabd"):
        folder_rows = [(run, run in finished_runs, NOON) for run in "abcd"]
        table.apply_runs(
            entries_df, create_df(spark, folder_rows, SCHEMAS["run_folders"])
        )
    assert_same_rows(table.read(), [("x", "c", 3.0, 2.0, 3), ("y", "b", 5.0, None, 1)])
