"""Detection of link farms: groups of pages created to inflate a target page's rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, least

from linkrank.operators.graph import LinkGraph
from linkrank.operators.pagerank_variants import normalized_pagerank
from linkrank.plans.ordering import get_top_per_group
from linkrank.plans.skew import skew_join
from linkrank.plans.storage import (
    materialize,
    materialize_with_metrics,
    write_scratch_table,
)

# Number of supporters per page to check in the first pass. Affects performance only, not results.
_FIRST_SUPPORTERS = 9

# A page's signature is a 64-bit Bloom filter of its targets, with two hashes per target.
_TARGET_BITS = "(shiftleft(1L, hash(dst) & 63) | shiftleft(1L, hash(dst, 1) & 63))"


def find_link_farms(
    links: DataFrame, min_boosters: int = 10, min_share: float = 0.7
) -> DataFrame:
    """Return ``target, booster, n_boosters, boosted_share, lift`` for each booster of each target.

    A page *boosts* a target it links to if each of the page's in-links is either reciprocated or
    comes from a page that also links to the target. This matches stars (with or without backlinks),
    rings and cliques, regardless of the members' labels or any camouflage links. It excludes pages
    that cite a legitimate hub or belong to a small site, since those have external in-links.

    A farm has at least ``min_boosters`` boosters, which account for at least ``min_share`` of both
    the target's in-links and its votes. Each page's vote is split evenly across its out-links.
    ``lift`` is the target's normalized PageRank divided by the mean rank.
    """
    graph = LinkGraph.build(links.filter("src <> dst"))
    boost_edges = write_scratch_table(_find_boost_edges(graph))
    votes = graph.blocks.selectExpr("explode(dsts) AS dst", "out_degree")
    vote_aggs = count("*"), expr("sum(1 / out_degree)")
    farms = (
        boost_edges.groupBy("dst")
        .agg(*vote_aggs)
        .toDF("dst", "n_boosters", "boosted")
        .filter(col("n_boosters") >= min_boosters)
        .join(
            votes.groupBy("dst").agg(*vote_aggs).toDF("dst", "n_citers", "votes"), "dst"
        )
        .withColumn("booster_share", expr("n_boosters / n_citers"))
        .withColumn("boosted_share", expr("round(boosted / votes, 9)"))
        .filter(least("booster_share", "boosted_share") >= min_share)
    )
    ranks, metrics = materialize_with_metrics(
        normalized_pagerank(graph).toDF("dst", "rank"), pages="count(*)"
    )
    farms = farms.join(ranks, "dst").withColumn("lift", col("rank") * metrics["pages"])
    return skew_join(boost_edges, farms, ["dst"]).selectExpr(
        "dst AS target", "page AS booster", "n_boosters", "boosted_share", "lift"
    )


def _find_boost_edges(graph: LinkGraph) -> DataFrame:
    """Return ``page, dst, out_degree`` for each edge from a booster to its target.

    A page's *supporters* are the sources of its unreciprocated in-links. Targets missing from any
    supporter's Bloom filter signature are pruned, at the cost of one integer per edge. Remaining
    candidates are verified against the page's first few supporters, and then against all of them.
    """
    supporters = write_scratch_table(_find_supporters(graph))
    common_bits = supporters.groupBy(expr("page AS node")).agg(
        expr("bit_and(signature) AS common"), expr("count(*) AS n_supporters")
    )
    links = graph.attach(materialize(common_bits), "left").selectExpr(
        "src AS page", "explode(dsts) AS dst", "out_degree", "common", "n_supporters"
    )
    links = write_scratch_table(
        links.filter(f"({_TARGET_BITS} & ~nvl(common, -1)) = 0").drop("common")
    )

    pages = (
        links.filter("n_supporters > 0").select("page").distinct().hint("shuffle_hash")
    )
    supporters = write_scratch_table(
        skew_join(supporters.drop("signature"), pages, ["page"], "left_semi")
    )
    first_supporters = get_top_per_group(
        supporters, ["page"], ["src"], _FIRST_SUPPORTERS
    ).drop("position")
    required_edges = skew_join(links.select("page", "dst"), first_supporters, ["page"])
    links = write_scratch_table(_filter_verified_links(links, required_edges, graph))
    unverified = links.filter(f"n_supporters > {_FIRST_SUPPORTERS}").select(
        "page", "dst"
    )
    return _filter_verified_links(
        links, skew_join(supporters, unverified, ["page"]), graph
    ).drop("n_supporters")


def _find_supporters(graph: LinkGraph) -> DataFrame:
    """Return one row per ``page`` and supporter (``src``), with the supporter's ``signature``."""
    signature_expr = f"aggregate(dsts, 0L, (bits, dst) -> bits | {_TARGET_BITS})"
    blocks = graph.blocks.selectExpr(
        "*", f"IF(size(dsts) = out_degree, {signature_expr}, -1) AS signature"
    )
    edges = blocks.selectExpr("src", "explode(dsts) AS dst", "signature")
    endpoint_exprs = "least(src, dst) AS low", "greatest(src, dst) AS high"
    return (
        edges.selectExpr(*endpoint_exprs, "src < dst AS rises", "signature")
        .repartition("low", "high")
        .groupBy("low", "high")
        .agg(
            expr("count(*) n"),
            expr("max(rises) rises"),
            expr("max(signature) signature"),
        )
        .filter("n = 1")
        .selectExpr(
            "IF(rises, high, low) AS page", "IF(rises, low, high) AS src", "signature"
        )
    )


def _filter_verified_links(
    links: DataFrame, required_edges: DataFrame, graph: LinkGraph
) -> DataFrame:
    """Keep the ``page, dst`` links whose required edges all exist in ``graph``.

    Each row of ``required_edges`` requires the page's supporter ``src`` to also link to ``dst``.
    """
    required_edges = write_scratch_table(required_edges)
    sources = materialize(required_edges.selectExpr("src AS node").distinct())
    edges = graph.send(sources, "src").withColumnRenamed("node", "dst")
    missing_edges = skew_join(required_edges, edges, ["src", "dst"], "left_anti")
    return links.join(
        missing_edges.select("page", "dst").distinct(), ["page", "dst"], "left_anti"
    )
