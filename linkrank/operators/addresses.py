"""Host-level aggregations and URL variant detection for a dump's link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkrank.functions.addresses import normalize_url, extract_host
from linkrank.functions.text import is_bracketed
from linkrank.operators.degrees import degrees
from linkrank.plans.skew import skew_join
from linkrank.plans.storage import materialize, materialize_with_metrics


def aggregate_ranks_by_host(ranks: DataFrame) -> DataFrame:
    """Aggregate ``node, rank`` rows by host and compute each host's ``share`` of the total rank."""
    hosts = ranks.groupBy(extract_host("node").alias("host")).agg(
        expr("count(*) AS n_pages"),
        expr("sum(rank) AS total_rank"),
        expr("max(rank) AS max_rank"),
    )
    hosts, metrics = materialize_with_metrics(
        hosts, total="coalesce(sum(total_rank), 1)"
    )
    return hosts.withColumn("share", col("total_rank") / metrics["total"])


def aggregate_links_by_host(edges: DataFrame) -> DataFrame:
    """Aggregate distinct edges by source and destination host. Each host pair gets an edge count,
    a source page count and its ``share`` of the source host's outgoing edges."""
    page_counts = edges.groupBy("src", extract_host("dst").alias("dst_host")).count()
    host_pairs = materialize(
        page_counts.groupBy(extract_host("src").alias("src_host"), "dst_host").agg(
            expr("sum(count) AS n_edges"), expr("count(*) AS n_sources")
        )
    )
    outgoing_totals = host_pairs.groupBy("src_host").agg(
        expr("sum(n_edges) AS n_leaving")
    )
    return skew_join(host_pairs, outgoing_totals, ["src_host"]).selectExpr(
        *host_pairs.columns, "n_edges / n_leaving AS share"
    )


def find_url_variants(edges: DataFrame) -> DataFrame:
    """Find URLs that differ from another URL only in ASCII case or fragment.

    ``preferred`` is the variant with the highest in-degree; ties go to the URL that sorts first.
    """
    urls = materialize(
        degrees(edges)
        .filter(is_bracketed("node"))
        .select("node", normalize_url("node").alias("folded"), "in_degree")
    )
    preferred_urls = (
        urls.groupBy("folded")
        .agg(
            expr("count(*) AS spellings"), expr("min(struct(-in_degree, node)) AS best")
        )
        .filter("spellings > 1")
        .selectExpr("folded", "best.node AS preferred")
    )
    return skew_join(urls, preferred_urls, ["folded"]).select(
        *urls.columns, "preferred"
    )
