"""Test components, depths, cores, communities and page similarity against brute-force results."""

from __future__ import annotations

import math
import random
from itertools import combinations, pairwise

import pytest

from linkrank.operators import components, depth, similarity
from linkrank.operators.communities import detect_communities
from linkrank.operators.graph import LinkGraph
from tests import brute_force
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, create_df, create_links_df

LINKS = brute_force.make_edge_case_graph()


@pytest.fixture
def crawl(spark, tmp_path):
    """Return a function that writes links, plus one unresolved link, to a page_links table."""

    def write_crawl(links):
        rows = [(src, dst, None) for src, dst in [*links, (-9, None)]]
        return write_tables(tmp_path, {"page_links": rows})

    return write_crawl


def expected_wcc_rows(links):
    component_by_node = brute_force.strongly_connected_components(
        [*links, *brute_force.symmetrize_edges(links)]
    )
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def expected_scc_rows(links):
    def is_spider_trap(members):
        successors = {dst for src, dst in links if src in members}
        return bool(successors) and successors <= members

    component_by_node = brute_force.strongly_connected_components(links)
    return [
        (node, min(members), len(members), is_spider_trap(members))
        for node, members in component_by_node.items()
    ]


def test_long_chain_is_one_weak_component(spark):
    links = [*pairwise(range(1000, 1600)), (1, 2)]
    assert_same_rows(
        components.find_weak_components(create_links_df(spark, links)),
        expected_wcc_rows(links),
    )


def test_long_cycles_and_bidirectional_chains_are_strong_components(spark):
    cycle = [*pairwise(range(200)), (199, 0)]
    links = [
        *cycle,
        *brute_force.symmetrize_edges(pairwise(range(1000, 1200))),
        (7, 1100),
    ]
    assert_same_rows(
        components.find_strong_components(create_links_df(spark, links)),
        expected_scc_rows(links),
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_strong_components_of_sparse_random_graphs(spark, seed):
    rng = random.Random(seed)
    links = [(page, page + rng.choice([-3, -1, 1, 2, 3])) for page in [*range(150)] * 2]
    assert_same_rows(
        components.find_strong_components(create_links_df(spark, links)),
        expected_scc_rows(links),
    )


def test_components_reject_id_types_prone_to_hash_collisions(spark):
    with pytest.raises(TypeError):
        components.find_weak_components(
            create_df(spark, [("a", "b")], "src STRING, dst STRING")
        )


def generate_similar_pages():
    """Generate links for pages that are noisy copies of a few templates, one of them very long."""
    rng = random.Random(3)
    templates = [rng.sample(range(700), size) for size in (9, 12, 15, 15, 20, 400)]
    links = [
        (1000 + 10 * template_idx + copy_idx, target)
        for template_idx, template in enumerate(templates)
        for copy_idx in range(5)
        for target in [0, *template, rng.randrange(700)]
        if rng.random() > 0.06
    ]
    jaccard_boundary_links = [(2000, t) for t in range(15)] + [
        (2001, t) for t in range(12)
    ]
    return links + jaccard_boundary_links + LINKS


def compute_pairwise_overlaps(links):
    adjacency = brute_force.build_adjacency(links)
    for a, b in combinations(sorted(adjacency), 2):
        yield a, b, len(adjacency[a] & adjacency[b]), len(adjacency[a]), len(
            adjacency[b]
        )


@pytest.mark.usefixtures("any_size")
def test_similar_pairs_match_brute_force(spark):
    expected = [
        (a, b, shared, shared / (size_a + size_b - shared))
        for a, b, shared, size_a, size_b in compute_pairwise_overlaps(
            generate_similar_pages()
        )
        if min(size_a, size_b) >= 10 and 5 * shared >= 4 * (size_a + size_b - shared)
    ]
    assert (2000, 2001, 12, 0.8) in expected
    assert_same_rows(
        similarity.find_similar_link_pairs(
            create_links_df(spark, generate_similar_pages())
        ),
        expected,
    )


@pytest.mark.usefixtures("cluster_sized")
@pytest.mark.parametrize("min_shared", [2, 5])
def test_co_cited_pairs_match_brute_force(spark, min_shared):
    reversed_links = [(dst, src) for src, dst in generate_similar_pages() if src != dst]
    expected = [
        (a, b, shared, shared / math.sqrt(size_a * size_b))
        for a, b, shared, size_a, size_b in compute_pairwise_overlaps(reversed_links)
        if shared >= min_shared
    ]
    assert_same_rows(
        similarity.find_co_cited_pairs(
            create_links_df(spark, generate_similar_pages()), min_shared
        ),
        expected,
    )


def test_co_citation_avoids_pair_explosion_on_large_index_pages(spark):
    # Pairing the targets of either index page would produce five billion rows.
    links = spark.range(10, 100_000).selectExpr(
        "explode(array(1L, 2L, -greatest(id, 11))) AS src", "id AS dst"
    )
    assert_same_rows(similarity.find_co_cited_pairs(links), [(10, 11, 3, 1.0)])


def test_pages_sharing_only_template_links_are_not_paired(spark):
    # Each page has the same eight targets and two of its own; only pages 10 and 11 share those too.
    page_targets_expr = "array(greatest(id, 11), -greatest(id, 11))"
    links = spark.range(10, 60_000).selectExpr(
        "id AS src", f"explode(concat(sequence(1L, 8L), {page_targets_expr})) AS dst"
    )
    assert_same_rows(similarity.find_similar_link_pairs(links), [(10, 11, 10, 1.0)])


@pytest.mark.usefixtures("cluster_sized")
def test_hub_does_not_merge_cliques(spark):
    cliques = [range(start, start + 8) for start in range(10, 70, 10)]
    links = [pair for clique in cliques for pair in combinations(clique, 2)]
    links += [(page, 999) for clique in cliques for page in clique] + [
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    communities = {
        row.node: row.group_id
        for row in detect_communities(create_links_df(spark, links)).collect()
    }
    del communities[999]
    assert communities == {1: 1, 2: 1} | {
        page: clique[0] for clique in cliques for page in clique
    }
