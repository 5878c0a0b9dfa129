"""Exact set-similarity joins on page links, without enumerating every pair that shares a link.

Each page is represented as a set of members: the pages that cite it, or those it links to.

Both joins use prefix filtering (Bayardo, Ma and Srikant, 2007). If two sets share k members, they
still share one after the last k - 1 of each are dropped under a global ordering. Sorting the most
frequent members last keeps the groups that would produce the most pairs out of the self-join. A
bitmask of each set then prunes most of the remaining candidate pairs before they are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr

from linkrank.operators.graph import deduplicate_edges
from linkrank.plans.ordering import SlicedWindow, get_top_per_group
from linkrank.plans.skew import HotKeys, get_hot_key_threshold, skew_join
from linkrank.plans.storage import materialize, checkpoint_partitioned

_MASK_COLUMNS = [f"mask_{word_index}" for word_index in range(4)]

# `hidden` counts the members lost to bit collisions within a set's mask; all of them may be shared.
_OVERLAP_UPPER_BOUND_SQL = " + ".join(
    [
        *(f"bit_count(a.{mask} & b.{mask})" for mask in _MASK_COLUMNS),
        "least(a.hidden, b.hidden)",
    ]
)


def find_co_cited_pairs(links: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return ``page_a, page_b, n_shared, similarity`` (cosine) for all pairs of pages that are
    co-cited by at least ``min_shared`` other pages.

    The overlap of the two prefixes is counted first. Any other shared citing page is in the short
    suffix of the page whose prefix ends first, so those suffix members are looked up individually.
    """
    if min_shared < 2:
        raise ValueError(f"min_shared must be at least 2, not {min_shared}")
    citations = checkpoint_partitioned(
        deduplicate_edges(links.filter("src <> dst")).toDF("member", "page")
    )
    members_with_stats, hot_pages = _add_set_stats(citations, min_shared)
    frequency_desc = [desc("count"), desc("member")]
    suffix_members = get_top_per_group(
        members_with_stats, ["page"], frequency_desc, min_shared - 1
    )
    suffixes = suffix_members.groupBy("page").agg(
        expr("min(struct(count, member)) AS boundary"),
        expr("collect_list(member) AS cut"),
    )
    prefixes = hot_pages.join(members_with_stats, suffixes, ["page"]).filter(
        "struct(count, member) < boundary"
    )

    candidates = checkpoint_partitioned(
        _generate_candidate_pairs(prefixes)
        .filter(f"a.page < b.page AND {_OVERLAP_UPPER_BOUND_SQL} >= {min_shared:d}")
        .selectExpr(
            "a.page AS page_a",
            "b.page AS page_b",
            "double(a.size) * b.size AS sizes",
            "IF(a.boundary <= b.boundary, a.cut, b.cut) AS cut",
            "IF(a.boundary <= b.boundary, b.page, a.page) AS page",
        )
        .groupBy("page_a", "page_b", "sizes", "cut", "page")
        .agg(expr("count(*) AS in_prefixes"))
    )
    suffix_lookups = candidates.withColumn("member", explode("cut")).drop("cut")
    citation_flags = citations.selectExpr("*", "true AS cites")
    lookup_results = skew_join(
        suffix_lookups, citation_flags, ["member", "page"], "left"
    )
    return (
        lookup_results.filter(f"cites OR in_prefixes >= {min_shared:d}")
        .groupBy("page_a", "page_b", "sizes")
        .agg(expr("max(in_prefixes) + count(cites) AS n_shared"))
        .filter(f"n_shared >= {min_shared:d}")
        .selectExpr(
            "page_a", "page_b", "n_shared", "n_shared / sqrt(sizes) AS similarity"
        )
    )


def find_similar_link_pairs(
    links: DataFrame, threshold: float = 0.8, min_targets: int = 10
) -> DataFrame:
    """Return ``page_a, page_b, n_shared, similarity`` for all pairs of pages whose target sets have
    at least ``min_targets`` members each and a Jaccard similarity of at least ``threshold``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    # Use a decimal literal so that 0.8 * 15 is exactly 12.
    threshold_sql = f"{threshold}BD"
    targets = checkpoint_partitioned(deduplicate_edges(links).toDF("page", "member"))
    members_with_stats, hot_pages = _add_set_stats(targets, min_targets)
    ordered = SlicedWindow.over(
        members_with_stats, ["page"], ["count", "member"]
    ).running_totals(rows="1")
    ordered = ordered.selectExpr(
        *members_with_stats.columns, "size - running_rows + 1 AS remaining"
    )
    # A member can be the first shared one only if enough members remain, itself included. The
    # smaller set of a pair must share a larger fraction of its members, so its prefix is shorter.
    prefixes = ordered.filter(f"remaining >= {threshold_sql} * size")
    in_short_prefix = (
        f"a.remaining * (1 + {threshold_sql}) >= 2 * {threshold_sql} * a.size"
    )
    candidates = (
        _generate_candidate_pairs(prefixes, in_short_prefix)
        .filter("a.size < b.size OR (a.size = b.size AND a.page < b.page)")
        .filter(
            f"({_OVERLAP_UPPER_BOUND_SQL}) * (1 + {threshold_sql}) >= {threshold_sql} * (a.size + b.size)"
        )
        .selectExpr("a.page AS page", "b.page AS partner", "a.size + b.size AS sizes")
        .distinct()
    )
    members = members_with_stats.select("page", "member")
    return (
        hot_pages.join(members, candidates, ["page"])
        .join(members.toDF("partner", "member"), ["partner", "member"], "left_semi")
        .selectExpr(
            "least(page, partner) AS page_a",
            "greatest(page, partner) AS page_b",
            "sizes",
        )
        .groupBy("page_a", "page_b", "sizes")
        .agg(expr("count(*) AS n_shared"))
        .filter(f"n_shared >= {threshold_sql} * (sizes - n_shared)")
        .selectExpr(
            "page_a",
            "page_b",
            "n_shared",
            "n_shared / (sizes - n_shared) AS similarity",
        )
    )


def _add_set_stats(members: DataFrame, min_size: int) -> tuple[DataFrame, HotKeys]:
    """Keep the ``page, member`` rows of pages with at least ``min_size`` members, and add the set's
    ``size`` and bitmasks and the member's frequency (``count``). Also return the hot page keys.
    """
    bit_index = f"pmod(xxhash64(member), {64 * len(_MASK_COLUMNS)})"
    mask_aggs = [
        expr(
            f"bit_or(IF({bit_index} DIV 64 = {word_index}, shiftleft(1L, int({bit_index})), 0L)) AS {mask}"
        )
        for word_index, mask in enumerate(_MASK_COLUMNS)
    ]
    bit_count_sql = " + ".join(f"bit_count({mask})" for mask in _MASK_COLUMNS)
    page_stats = (
        members.groupBy("page")
        .agg(expr("count(*) AS size"), *mask_aggs)
        .filter(f"size >= {min_size:d}")
        .selectExpr("*", f"size - ({bit_count_sql}) AS hidden")
    )
    members_with_counts = skew_join(
        members, members.groupBy("member").count(), ["member"]
    )
    hot_pages = HotKeys.find(members, ["page"])
    return (
        checkpoint_partitioned(
            hot_pages.join(members_with_counts, page_stats, ["page"])
        ),
        hot_pages,
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, left_filter: str = "true"
) -> DataFrame:
    """Self-join ``prefixes`` on ``member``, returning the two sides as structs ``a`` and ``b``.

    The join output is quadratic in the rows per key, so keys are salted at a lower threshold.
    """
    entries = materialize(
        prefixes.filter("count > 1").selectExpr("member", "struct(*) AS a")
    )
    hot_members = HotKeys.find(
        entries, ["member"], 4 * math.isqrt(get_hot_key_threshold(entries.sparkSession))
    )
    return hot_members.join(
        entries.filter(left_filter), entries.toDF("member", "b"), ["member"]
    )
