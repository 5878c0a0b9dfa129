"""Test PageRank, its variants and their physical plans."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from linkrank import LinkGraph, dump_graph, pagerank
from linkrank.jobs.dumps import load_graph, write_adjacency_tables
from linkrank.operators import pagerank_variants as variants
from linkrank.operators.degrees import compute_partition_sizes
from linkrank.operators.pagerank import (
    compute_rank_history,
    get_ranks_at_iteration,
    seed_ranks,
)
from linkrank.queries.ranking import pagerank_normalized
from linkrank.queries.reports import preview_stages
from tests import brute_force
from tests.odd_tables import EDGE_CASE_CRAWL, EDGE_CASE_DUMP
from tests.support import (
    LARGE_SCALE_SETTINGS,
    LOW_HOT_KEY_THRESHOLD_SETTINGS,
    SEVEN_PAGE_DUMP,
    assert_same_rows,
    create_links_df,
    get_physical_plan,
    create_lines_df,
    write_parquet,
)

# Computed with exact fractions. Pages omitted from an iteration must have no output row.
SEVEN_PAGE_RANKS = [
    {"A": 1.0, "B": 1.0, "C": 1.0, "E": 1.0, "F": 1.0, "G": 1.0},
    {"A": 1.425, "B": 0.575, "C": 1.425, "D": 0.575, "F": 1.0, "G": 1.0},
    {"A": 1.605625, "B": 0.755625, "C": 1.244375, "D": 0.755625, "G": 1.0},
    {"A": 0.678859375, "B": 0.832390625, "C": 1.474671875, "D": 0.678859375, "G": 1.0},
    {
        "A": 0.776735546875,
        "B": 0.438515234375,
        "C": 1.146047265625,
        "D": 0.776735546875,
        "G": 1.0,
    },
]

LINKS = brute_force.make_edge_case_graph()


def build_graph(spark, links):
    return LinkGraph.build(create_links_df(spark, links))


@pytest.mark.parametrize("iterations", range(len(SEVEN_PAGE_RANKS)))
def test_ranks_match_hand_calculation(spark, iterations):
    ranks = pagerank(dump_graph(create_lines_df(spark, SEVEN_PAGE_DUMP)), iterations)
    expected = SEVEN_PAGE_RANKS[iterations]
    assert_same_rows(ranks, [(f"<u:{page}>", rank) for page, rank in expected.items()])


def test_single_link_graph_has_no_ranks_after_two_iterations(spark):
    graph = build_graph(spark, [(1, 2), (3, None)])
    assert_same_rows(pagerank(graph, 1), [(2, 1.0)])
    assert_same_rows(pagerank(graph, 2), [])


def test_cycle_preserves_rank(spark):
    ranks = pagerank(build_graph(spark, [(1, 2), (2, 3), (3, 1)]), 7, damping=0.5)
    assert_same_rows(ranks, [(1, 1.0), (2, 1.0), (3, 1.0)])


@pytest.mark.parametrize("arguments", [{"iterations": -1}, {"damping": 1.5}])
def test_invalid_arguments_are_rejected(spark, arguments):
    with pytest.raises(ValueError):
        pagerank(build_graph(spark, [(1, 2)]), **arguments)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("partitions", [None, 3])
def test_partitioning_does_not_change_ranks(spark, partitions):
    links = create_links_df(spark, LINKS)
    graph = (
        LinkGraph.partitioned(links, partitions)
        if partitions
        else LinkGraph.build(links)
    )
    assert_same_rows(pagerank(graph, 0), brute_force.pagerank(LINKS, 0).items())
    assert_same_rows(pagerank(graph, 6), brute_force.pagerank(LINKS, 6).items())
    history = compute_rank_history(graph, seed_ranks(graph), 2)
    assert_same_rows(
        get_ranks_at_iteration(history, 1), brute_force.pagerank(LINKS, 1).items()
    )


@pytest.mark.parametrize(
    "settings", [LOW_HOT_KEY_THRESHOLD_SETTINGS, LARGE_SCALE_SETTINGS]
)
def test_hot_source_is_distributed_across_partitions(spark, settings):
    links = [(0, target) for target in range(2500)]
    with settings.applied_to(spark):
        graph = build_graph(spark, links)
    assert_same_rows(pagerank(graph, 2), brute_force.pagerank(links, 2).items())
    blocks = graph.blocks.select(
        spark_partition_id(), F.size("dsts"), "out_degree"
    ).collect()
    assert len({partition for partition, _, _ in blocks}) == 8
    assert max(size for _, size, _ in blocks) < 100
    assert {degree for _, _, degree in blocks} == {2500}


@pytest.mark.usefixtures("any_size")
def test_partitioned_graph_keeps_each_source_in_one_partition(spark):
    graph = LinkGraph.partitioned(create_links_df(spark, LINKS), 5)
    edge_counts = Counter(graph.edges().select("src", spark_partition_id()).collect())
    assert len(edge_counts) == len(brute_force.build_adjacency(LINKS))
    degrees_by_partition = [
        [n for (_, partition), n in edge_counts.items() if partition == i]
        for i in range(5)
    ]
    expected = [
        (i, len(degrees), sum(degrees), max(degrees))
        for i, degrees in enumerate(degrees_by_partition)
    ]
    assert_same_rows(compute_partition_sizes(graph.edges(), 5), expected)


def test_partition_sizes_include_empty_partitions(spark):
    sizes = compute_partition_sizes(
        create_links_df(spark, [(1, 2), (1, 3)]), 16
    ).collect()
    assert sorted(row.partition for row in sizes) == [*range(16)]
    assert sorted(row[1:] for row in sizes) == [(0, 0, 0)] * 15 + [(1, 2, 2)]


@pytest.mark.usefixtures("any_size")
def test_partitioned_iteration_uses_one_shuffle_and_spillable_join(spark):
    plan = get_physical_plan(
        pagerank(LinkGraph.partitioned(create_links_df(spark, LINKS), 5), 4)
    )
    assert (
        plan.count("Exchange"),
        plan.count("SortMergeJoin"),
        plan.count("Sort ["),
    ) == (4, 3, 3)
    assert "HashJoin" not in plan


@pytest.mark.usefixtures("any_size")
def test_stored_adjacency_lists_are_complete_and_blocks_can_be_ranked(spark, tmp_path):
    links = [*LINKS, *((0, target) for target in range(1000, 1400))]
    write_adjacency_tables(build_graph(spark, links), str(tmp_path))
    expected_lists = [
        (src, sorted(dsts), len(dsts))
        for src, dsts in brute_force.build_adjacency(links).items()
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/lists"), expected_lists)
    keys = spark.read.parquet(f"{tmp_path}/blocks").select("src", "block_no").collect()
    assert len(keys) == len(set(keys))
    ranks = pagerank(load_graph(spark, str(tmp_path)), 3)
    assert_same_rows(ranks, brute_force.pagerank(links, 3).items())


def test_iteration_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        pagerank(dump_graph(create_lines_df(spark, SEVEN_PAGE_DUMP)), 4)
    )
    assert plan.count("Exchange") == 4
    assert not re.search("Python|Broadcast|Sort", plan)


def test_ranks_survive_loss_of_shuffle_files_and_input(spark, tmp_path):
    path = tmp_path / "links.parquet"
    write_parquet(path, LINKS, "src BIGINT, dst BIGINT")
    ranks = pagerank(LinkGraph.build(spark.read.parquet(str(path))), 7)
    write_parquet(path, [], "src BIGINT, dst BIGINT")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(ranks, brute_force.pagerank(LINKS, 7).items())


@pytest.mark.parametrize("tolerance", [0.5, 0.02])
def test_convergence_loop_stops_at_first_iteration_within_tolerance(spark, tolerance):
    def has_converged(iteration):
        old, new = (brute_force.pagerank(LINKS, i) for i in (iteration - 1, iteration))
        l1_delta = sum(abs(new.get(node, 0) - old.get(node, 0)) for node in old | new)
        return l1_delta <= tolerance * sum(new.values())

    last_iteration = next(filter(has_converged, range(1, 100)))
    expected = [
        (node, rank, last_iteration)
        for node, rank in brute_force.pagerank(LINKS, last_iteration).items()
    ]
    assert_same_rows(
        variants.pagerank_until_converged(build_graph(spark, LINKS), tolerance),
        expected,
    )


def test_convergence_loop_stops_when_all_rank_has_leaked(spark):
    assert_same_rows(
        variants.pagerank_until_converged(build_graph(spark, [(1, 2), (2, 3)])), []
    )


def test_normalized_ranks_match_reference_pagerank(spark, odd_tables):
    ranks = dict(pagerank_normalized(spark, odd_tables).collect())
    assert ranks == pytest.approx(
        brute_force.reference_pagerank(EDGE_CASE_CRAWL), rel=0.001
    )
    assert sum(ranks.values()) == pytest.approx(1)


def test_preview_rows_are_consistent_with_full_graph(spark, odd_tables):
    links = brute_force.parse_dump_edges(EDGE_CASE_DUMP)
    degree = {
        src: len(targets) for src, targets in brute_force.build_adjacency(links).items()
    }
    expected = {
        "edge": dict.fromkeys(links),
        "degree": {(src, None): count for src, count in degree.items()},
        "start": {(src, None): 1 for src in degree},
        "share": {(src, dst): 1 / degree[src] for src, dst in links},
        "rank": {
            (node, None): rank for node, rank in brute_force.pagerank(links, 1).items()
        },
    }
    rows = set(preview_stages(spark, odd_tables).collect())
    sizes = [sum(row.stage == stage for row in rows) for stage in expected]
    assert sizes == [5, 5, 5, 5, len(expected["rank"])]
    for stage, node, target, amount in rows:
        assert amount == pytest.approx(expected[stage][node, target])
