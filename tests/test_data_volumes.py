"""Tests for the shuffle and checkpoint volumes of iterative algorithms and lookups."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from linkrank.jobs.ranking import ResumableRanking
from linkrank.models.link_farms import find_link_farms
from linkrank.operators.communities import detect_communities
from linkrank.operators.graph import LinkGraph, symmetrize_links
from linkrank.operators.matrix import LinkMatrix
from linkrank.operators.pagerank import pagerank
from linkrank.operators.pagerank_variants import (
    normalized_pagerank,
    pagerank_until_converged,
)
from linkrank.operators.regions import compute_bow_tie_regions, partition_by_community
from linkrank.plans.settings import TemporarySettings
from linkrank.plans.skew import HOT_KEY_ROWS_SETTING
from linkrank.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    checkpointed_rows,
    create_df,
    create_links_df,
    create_random_links_df,
    measure_shuffle_bytes,
    with_addresses,
)


def test_hub_edges_are_balanced_across_shards(spark):
    links_df = symmetrize_links(
        spark.range(1, 4_001).selectExpr("0L AS src", "id AS dst")
    )
    with TemporarySettings({HOT_KEY_ROWS_SETTING: "2000"}).applied_to(spark):
        matrix = LinkMatrix.build(links_df, 8_000)

    def count_edges(shard):
        return {"edges": [len(shard.edges["src_node"]) + len(shard.edges["dst_node"])]}

    edge_counts = matrix.rows(
        matrix.start(lambda shard: {}), "edges BIGINT", count_edges
    ).collect()
    assert max(row.edges for row in edge_counts) < 1.2 * 8_000 / matrix.shards


def test_link_farm_detection_does_not_join_non_spam_links_to_supporters(spark):
    links_df = create_random_links_df(spark, 500, 15_000)
    farms = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: farms.extend(find_link_farms(links_df).collect())
        )
        < 2.2e6
    )
    assert farms == []


def test_community_partitioning_does_not_checkpoint_all_links(spark):
    links = [
        pair for start in (0, 30) for pair in combinations(range(start, start + 30), 2)
    ]
    with checkpointed_rows(spark) as row_counts:
        members_df = partition_by_community(create_links_df(spark, links), 2).members
    assert_same_rows(
        members_df.select("node", "label"), [(page, page // 30) for page in range(60)]
    )
    assert max(row_counts) <= 60


def test_community_detection_does_not_shuffle_one_row_per_link(spark):
    links_df = create_random_links_df(spark, 300, 10_000).selectExpr(
        "src", "dst - dst % 2 + src % 2 AS dst"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: detect_communities(links_df).collect())
        < 8e5
    )


def test_normalized_pagerank_shuffles_ranks_as_packed_arrays(spark):
    graph = LinkGraph.build(create_random_links_df(spark, 2_000, 20_000))
    assert (
        measure_shuffle_bytes(spark, lambda: normalized_pagerank(graph).collect()) < 5e6
    )


def test_pagerank_until_converged_does_not_shuffle_uris_every_iteration(spark):
    graph = LinkGraph.build(
        with_addresses(create_random_links_df(spark, 2_000, 20_000))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: pagerank_until_converged(graph).collect())
        < 4e6
    )


@pytest.mark.usefixtures("cluster_sized")
def test_matrix_and_graph_pagerank_match_with_custom_initial_ranks(spark):
    links_df = create_links_df(
        spark, [(1, 2), (1, 2), (2, 3), (3, 3), (4, 5), (5, 6), (7, 8), (8, None)]
    )
    initial_ranks_df = create_df(
        spark, [(1, 0.0), (4, -2.0), (99, 1.0)], "node INT, rank DOUBLE"
    )
    expected = pagerank(LinkGraph.build(links_df), 2, start=initial_ranks_df).collect()
    assert_same_rows(
        pagerank(LinkMatrix.build(links_df, 8), 2, start=initial_ranks_df), expected
    )


def test_dominant_bow_tie_core_is_traversed_once_per_direction(spark):
    peripheral_links = [
        (-1, 0),
        (0, -2),
        (-1, -3),
        (-3, -4),
        (-4, -2),
        (-5, -2),
        (-5, -6),
        (-7, -8),
    ]
    links_df = create_random_links_df(spark, 500, 20_000).union(
        create_links_df(spark, peripheral_links)
    )
    actual = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: actual.extend(compute_bow_tie_regions(links_df).collect())
        )
        < 1.2e6
    )
    regions = {"core": range(500), "in": [-1], "out": [-2], "tube": [-3, -4]}
    regions |= {"tendril": [-5, -6], "island": [-7, -8]}
    expected = [
        (page, name, len(pages)) for name, pages in regions.items() for page in pages
    ]
    assert_same_rows(actual, expected)


def test_resumable_ranking_does_not_shuffle_uris_every_iteration(spark, tmp_path):
    links_df = with_addresses(create_random_links_df(spark, 2_000, 20_000))
    assert (
        measure_shuffle_bytes(
            spark, ResumableRanking(links_df, 10, str(tmp_path)).finish
        )
        < 4e6
    )


def test_lookup_does_not_shuffle_unmatched_bucket_rows(spark, tmp_path):
    links_df = with_addresses(create_random_links_df(spark, 10**9, 20_000))
    table = VersionedTable(
        spark, str(tmp_path), "src STRING, dst STRING", links_df.columns, True
    )
    table.replace(links_df)
    keys_df = create_df(spark, links_df.take(50), "src STRING, dst STRING")
    actual = []
    with TemporarySettings({"spark.sql.autoBroadcastJoinThreshold": "-1"}).applied_to(
        spark
    ):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: actual.extend(table.read_around(keys_df).collect())
        )
    assert shuffle_bytes < 1e5
    assert_same_rows(actual, keys_df.collect())
