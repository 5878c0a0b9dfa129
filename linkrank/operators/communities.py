"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then
collapsed into one node and the process repeats. Modularity penalizes a community's total degree,
which prevents hubs from merging everything into one community. All decisions are based on integer
counts and hashes, so the result is deterministic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType

from linkrank.operators import community_moves as moves
from linkrank.operators.groups import Grouping
from linkrank.operators.matrix import STATE, LinkMatrix
from linkrank.plans.ordering import with_position
from linkrank.plans.skew import get_hot_key_threshold, skew_join
from linkrank.plans.storage import (
    checkpoint_partitioned,
    checkpoint_with_metrics,
    write_scratch_and_count,
)


def detect_communities(links: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Return ``node, n_neighbours, group_id, group_size`` for every node with a neighbour.

    Local moves and graph coarsening each repeat until the modularity gain is below ``min_gain``.
    """
    groupings = _build_community_hierarchy(links, min_gain)
    result = groupings.pop()
    while groupings:
        result = groupings.pop().merged_by(result)
    return result.named()


def compute_community_paths(links: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Return ``node, path``, listing community labels from the top level down to the node."""
    result, *parent_groupings = _build_community_hierarchy(links, min_gain)
    result = Grouping(
        result.members.selectExpr("node", "label", "array(node) AS path"), result.size
    )
    for parent in parent_groupings:
        members = result.merged_by(parent).members
        result = Grouping(
            members.withColumn("path", expr("array(label) || path")), result.size
        )
    return result.members.drop("label")


def _build_community_hierarchy(links: DataFrame, min_gain: float) -> list[Grouping]:
    """Return one grouping per level: singletons first, each later level grouping the previous."""
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, not {min_gain}")
    pairs = links.filter("src <> dst").selectExpr(
        "least(src, dst) src", "greatest(src, dst) dst"
    )
    graph = _CommunityGraph.of(pairs.distinct().selectExpr("*", "1L AS weight"))
    singletons = graph.nodes.selectExpr(
        "node", "volume AS n_neighbours", "node AS label"
    )
    groupings = [Grouping(singletons, graph.size)]
    while graph.size:
        grouping, coarse_graph = graph.regroup(min_gain)
        gain = coarse_graph.modularity - graph.modularity
        if gain > 0:
            groupings.append(grouping)
        if gain < min_gain:
            break
        graph = coarse_graph
    return groupings


@dataclass(frozen=True)
class _CommunityGraph:
    """A weighted graph whose nodes are the communities found so far.

    ``edges`` contains both directions, plus self-loops for intra-community weight. ``nodes`` has
    each node's weighted degree (``volume``), internal weight (``inside``) and ``is_hub`` flag.
    """

    edges: DataFrame
    nodes: DataFrame
    size: int
    n_edges: int
    n_hubs: int
    total_volume: int
    modularity: float

    @classmethod
    def of(cls, pairs: DataFrame) -> _CommunityGraph:
        """Build and store a graph from ``src, dst, weight`` edges given in one direction only."""
        pairs, n_pairs = write_scratch_and_count(pairs)
        symmetrize_expr = (
            "stack(2, src, dst, true, dst, src, src <> dst) AS (src, dst, counts)"
        )
        edges = (
            pairs.selectExpr(symmetrize_expr, "weight").filter("counts").drop("counts")
        )
        nodes, metrics = checkpoint_with_metrics(
            edges.groupBy(expr("src AS node")).agg(
                expr("sum(weight) AS volume"),
                expr("sum(IF(src = dst, weight, 0)) AS inside"),
                expr(
                    f"count(*) > {get_hot_key_threshold(pairs.sparkSession)} AS is_hub"
                ),
            ),
            size="count(*)",
            hubs="count_if(is_hub)",
            total="coalesce(sum(volume), 1)",
            inside="coalesce(sum(inside), 0)",
            squares="double(coalesce(sum(CAST(volume AS DECIMAL(18, 0)) * volume), 0))",
        )
        modularity = (
            metrics["inside"] / metrics["total"]
            - metrics["squares"] / metrics["total"] ** 2
        )
        counts = metrics["size"], 2 * n_pairs, metrics["hubs"], metrics["total"]
        return cls(edges, nodes, *counts, modularity)

    def regroup(self, min_gain: float) -> tuple[Grouping, _CommunityGraph]:
        """Run one Louvain pass, moving nodes from singleton communities until convergence.

        Returns the communities and the coarsened graph with one node per community.
        """
        if isinstance(self.nodes.schema["node"].dataType, IntegralType):
            singletons = self.nodes.selectExpr("*", "bigint(node) AS label")
            return self._regrouped(singletons, min_gain, None)
        singletons = with_position(self.nodes, ["node"]).withColumnRenamed(
            "position", "label"
        )
        return self._regrouped(singletons, min_gain, singletons.select("label", "node"))

    def _regrouped(
        self, singletons: DataFrame, min_gain: float, label_lookup: DataFrame | None
    ) -> tuple[Grouping, _CommunityGraph]:
        """Run a pass on integer labels; ``label_lookup`` maps them back to non-integer node ids."""

        def decode_labels(df: DataFrame, label_col: str) -> DataFrame:
            if label_lookup is None:
                return df.withColumn(
                    label_col, col(label_col).cast(singletons.schema["node"].dataType)
                )
            joined = skew_join(df, label_lookup.toDF(label_col, "name"), [label_col])
            return joined.withColumn(label_col, col("name")).select(*df.columns)

        matrix = self._matrix()
        best_state = self._settled(matrix, matrix.state_of(singletons), min_gain)
        members = checkpoint_partitioned(
            decode_labels(matrix.node_rows(best_state, label="BIGINT"), "label")
        )
        label_messages = matrix.exchange(
            best_state.filter(col("topic") == STATE), moves.tell_labels
        )
        community_edges = matrix.rows(
            label_messages, "src BIGINT, dst BIGINT, weight BIGINT", moves.merged_edges
        )
        pairs = community_edges.groupBy("src", "dst").agg(expr("sum(weight) AS weight"))
        return Grouping(members, self.size), _CommunityGraph.of(
            decode_labels(decode_labels(pairs, "src"), "dst")
        )

    def _matrix(self) -> LinkMatrix:
        """Build the link matrix, omitting edges from non-hubs to hubs to avoid shard skew."""
        edges = self.edges.filter("src <> dst")
        if self.n_hubs:
            hubs = self.nodes.filter("is_hub").select("node", "is_hub")
            for endpoint in ("src", "dst"):
                edges = skew_join(
                    edges,
                    hubs.toDF(endpoint, f"{endpoint}_hub"),
                    [endpoint],
                    "left",
                    self.n_hubs,
                )
            edges = edges.filter("src_hub OR dst_hub IS NULL").select(
                "src", "dst", "weight"
            )
        edges = edges.union(self.nodes.selectExpr("node", "node", "0L"))
        return LinkMatrix.build(edges, self.n_edges + self.size, summing=False)

    def _settled(
        self, matrix: LinkMatrix, initial_state: DataFrame, min_gain: float
    ) -> DataFrame:
        """Run local moves until convergence and return the state with the highest modularity.

        Each iteration also computes the modularity of its input state, up to a constant. Only about
        75% of nodes may move per iteration; otherwise neighbours would just swap communities.
        """
        state = checkpoint_partitioned(
            matrix.exchange(
                matrix.exchange(initial_state, moves.announce_hubs), moves.note_hubs
            )
        )
        best_state, best_score = state, -math.inf
        compute_volumes, assign_communities = (
            partial(step, self.total_volume) for step in (moves.weigh, moves.choose)
        )
        for iteration in count():
            candidates = matrix.exchange(
                matrix.exchange(state, compute_volumes), moves.offer
            )
            may_move = f"pmod(xxhash64(node, 'move {iteration}'), 4) > 0"
            next_state, metrics = checkpoint_with_metrics(
                matrix.exchange(candidates, assign_communities, may_move=may_move),
                inside="sum(figures[0])",
                squares="double(sum(CAST(figures[1] AS DECIMAL(28, 0))))",
            )
            score = (
                metrics["inside"] / self.total_volume
                - metrics["squares"] / self.total_volume**2
            )
            gain = score - best_score
            if gain > 0:
                best_state, best_score = state, score
            if gain < min_gain:
                return best_state
            state = next_state
