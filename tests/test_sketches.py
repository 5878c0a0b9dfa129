"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from linkrank.operators import sketches
from linkrank.operators.graph import LinkGraph
from linkrank.queries import dumps, inputs
from tests import brute_force
from tests.support import get_data_folder, create_df, create_links_df


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_approx_graph_size_is_within_tolerance_per_file_and_overall(
    spark, odd_tables, tables
):
    folder = odd_tables if tables == "odd" else get_data_folder("sf0.01")
    triples = (
        inputs.load_dump_triples(spark, folder)
        .select("file_name", "subject", "object")
        .collect()
    )
    estimates = dumps.approx_graph_size(spark, folder).collect()
    assert {row.scope for row in estimates} == {
        "(all)",
        *(name for name, _, _ in triples),
    }
    for scope, n_triples, *approx_counts in estimates:
        links = [(src, dst) for name, src, dst in triples if scope in (name, "(all)")]
        exact_counts = [
            len(set(values)) for values in (*zip(*links, strict=True), links)
        ]
        assert n_triples == len(links)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_finds_frequent_targets_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    target_counts = {"third": total // 3, "just enough": 800, "too few": 399}
    links_df = spark.range(total - sum(target_counts.values())).selectExpr(
        "string(id) AS dst"
    )
    for name, count in target_counts.items():
        links_df = links_df.union(spark.range(count).selectExpr(f"'{name}'"))
    rows = sketches.find_frequent_targets(links_df.repartition(4)).collect()
    del target_counts["too few"]
    assert {row.dst: row.est_lines for row in rows} == pytest.approx(
        target_counts, abs=total / 2000
    )
    assert {row.n_triples for row in rows} == {total}


def test_quantile_estimates_are_within_position_tolerance(spark):
    ranks_by_run = {
        "one": [2.5],
        "tied": [1.0] * 95 + [7.0] * 5,
        "long": [i**1.5 for i in range(60_000)],
    }
    entries = [(run, rank) for run, ranks in ranks_by_run.items() for rank in ranks]
    rows = sketches.estimate_rank_quantiles(
        create_df(spark, entries, "run STRING, rank DOUBLE")
    ).collect()
    assert {row[:2] for row in rows} == {
        (run, pct) for run in ranks_by_run for pct in (50, 90, 99)
    }
    for run, pct, count, estimate in rows:
        first_pos = bisect_left(ranks_by_run[run], estimate) + 1
        last_pos = bisect_right(ranks_by_run[run], estimate)
        tolerance = count / 1000 + 1
        assert count == len(ranks_by_run[run])
        assert (
            first_pos <= last_pos
            and first_pos - tolerance <= count * pct / 100 <= last_pos + tolerance
        )


@pytest.mark.usefixtures("any_size")
def test_supporter_counts_approximate_three_hop_in_neighborhood_size(spark):
    links = brute_force.make_edge_case_graph(size=1000)
    in_neighbors = brute_force.build_adjacency((dst, src) for src, dst in links)
    rows = sketches.estimate_supporter_counts(
        LinkGraph.build(create_links_df(spark, links))
    ).collect()
    assert Counter(row.node for row in rows) == Counter(brute_force.get_nodes(links))
    for node, in_degree, estimate in rows:
        supporters = {node}
        for _ in range(3):
            supporters = supporters.union(
                *(in_neighbors.get(page, ()) for page in supporters)
            )
        assert in_degree == len(in_neighbors.get(node, ()))
        assert estimate == pytest.approx(len(supporters), rel=0.15, abs=1)
