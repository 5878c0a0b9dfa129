"""Weakly and strongly connected components of a graph with BIGINT ids.

Both algorithms propagate the minimum label along the edges, contract the nodes known to share a
component, and recurse on the contracted graph. Contraction keeps the number of iterations far
below the diameter of a chain-like component.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkrank.operators.graph import (
    LinkGraph,
    symmetrize_links,
    deduplicate_edges,
    reverse_links,
)
from linkrank.operators.groups import Grouping
from linkrank.plans.concurrency import run_concurrently
from linkrank.plans.skew import HotKeys, get_hot_key_threshold, skew_join
from linkrank.plans.storage import (
    CHECKPOINT_INTERVAL,
    checkpoint_partitioned,
    checkpoint_with_metrics,
    write_scratch_and_count,
)

# Labels that have not converged after this many batches are assumed to be on long paths.
_MAX_PROPAGATION_BATCHES = 3

_MIN_LABEL = -(2**63)


def find_weak_components(links: DataFrame) -> DataFrame:
    """Return ``node, group_id, group_size`` for the weakly connected components. Edge direction is
    ignored, and ``group_id`` is the smallest node id in the component."""
    validate_id_types(links)
    return _group_weak_components(links).named()


def find_strong_components(links: DataFrame) -> DataFrame:
    """Return ``node, group_id, group_size, is_trap`` for the strongly connected components.

    A trap (rank sink) has an internal edge and no outgoing edge, so it retains all incoming rank.
    """
    validate_id_types(links)
    components = _group_strong_components(links)
    is_trap = expr("bool_and(src.label = dst.label) AS is_trap")
    trap_flags = (
        components.at_both_ends(deduplicate_edges(links))
        .groupBy("src.label")
        .agg(is_trap)
    )
    return components.named(trap_flags).fillna(False, ["is_trap"])


@dataclass(frozen=True)
class _LabelState:
    """``size`` rows of ``node, label, changed``; ``changed`` marks labels still to be propagated.

    ``moving`` is the minimum changed label, or None. All smaller labels have converged.
    """

    rows: DataFrame
    size: int
    moving: int | None = _MIN_LABEL

    @classmethod
    def unique(cls, nodes: DataFrame, scramble: bool) -> _LabelState:
        """Assign unique labels to ``node, weight`` rows; zero-weight nodes do not propagate theirs.

        Hashing a single BIGINT is a bijection, so ``scramble`` randomizes the id order without
        collisions. The highest-weight node gets the minimum label, so its component converges first.
        """
        nodes, metrics = checkpoint_with_metrics(
            nodes,
            size="count(*)",
            heaviest="coalesce(max_by(xxhash64(node), weight), 0)",
        )
        mask = metrics["heaviest"] ^ _MIN_LABEL
        label_sql = f"xxhash64(node) ^ bigint('{mask}')" if scramble else "node"
        labels_df = nodes.selectExpr(
            "node", f"{label_sql} AS label", "weight > 0 AS changed"
        )
        return cls(labels_df, metrics["size"])

    def spread(self, graph: LinkGraph) -> _LabelState:
        """Run one batch of minimum-label propagation iterations."""
        min_label = expr("min(label) AS label")
        changed = expr("min(label) < min(IF(own, label, NULL)) AS changed")
        labels_df = self.rows
        for _ in range(CHECKPOINT_INTERVAL):
            labels_df = (
                graph.send_and_keep(labels_df, "changed")
                .groupBy("node")
                .agg(min_label, changed)
            )
        labels_df, metrics = checkpoint_with_metrics(
            labels_df, moving="min(IF(changed, label, NULL))"
        )
        return _LabelState(labels_df, self.size, metrics["moving"])

    def jumped(self, initial: _LabelState) -> _LabelState:
        """Apply pointer jumping: replace each label with its ``initial`` owner's current label."""
        label_mapping = initial.rows.join(self.named("further"), "node").select(
            "label", "further"
        )
        labels_df = skew_join(
            self.rows, label_mapping, ["label"], lookup_rows=self.size
        ).selectExpr(
            "node", "further AS label", "changed OR further < label AS changed"
        )
        return _LabelState(*write_scratch_and_count(labels_df))

    def named(self, alias: str) -> DataFrame:
        """Return ``node`` and its label, renamed to ``alias``."""
        return self.rows.select("node", col("label").alias(alias))

    def may_become_equal(self, left: str, right: str) -> str:
        """Return a SQL predicate for whether two labels could be equal after convergence."""
        if self.moving is None:
            return f"{left} = {right}"
        return f"{left} = {right} OR least({left}, {right}) >= bigint('{self.moving}')"


def _group_weak_components(
    links: DataFrame, n_contracted_edges: int | None = None
) -> Grouping:
    """Group nodes by weak component; ``n_contracted_edges`` is set only for a contracted graph."""
    graph = _build_graph(symmetrize_links(links), n_contracted_edges)
    weights = graph.out_degrees().withColumnRenamed("out_degree", "weight")
    labels = _LabelState.unique(weights, scramble=n_contracted_edges is None)
    for _ in range(_MAX_PROPAGATION_BATCHES):
        labels = labels.spread(graph)
        groups = Grouping(labels.named("label"), labels.size)
        if labels.moving is None:
            return groups
    labelled_edges = groups.at_both_ends(graph.edges().filter("src < dst"))
    return groups.merged_by(_group_weak_components(*_contract_edges(labelled_edges)))


def _group_strong_components(
    links: DataFrame,
    n_contracted_edges: int | None = None,
    max_batches: int = _MAX_PROPAGATION_BATCHES,
) -> Grouping:
    """Group nodes by their minimum upstream and downstream labels, including their own.

    A node whose two labels match belongs to that label's component. An edge whose endpoints can
    never agree on one of the labels is not part of a cycle and is dropped.
    """
    forward, backward = run_concurrently(
        links.sparkSession,
        lambda: _build_graph(links, n_contracted_edges),
        lambda: _build_graph(reverse_links(links), n_contracted_edges),
    )
    in_degrees = backward.out_degrees().withColumnRenamed("out_degree", "in_degree")
    degrees = forward.out_degrees().join(in_degrees, "node", "full")
    weights = degrees.selectExpr(
        "node", "coalesce(double(in_degree) * out_degree, 0) AS weight"
    )
    initial = _LabelState.unique(weights, scramble=n_contracted_edges is None)
    upstream, downstream = run_concurrently(
        links.sparkSession,
        lambda: _propagate_with_pointer_jumping(initial, forward, max_batches),
        lambda: _propagate_with_pointer_jumping(initial, backward, max_batches),
    )

    labels_df = initial.rows.join(upstream.named("up"), "node").join(
        downstream.named("down"), "node"
    )
    label_sql = "IF(up = down, up, label) AS label"
    nodes = checkpoint_partitioned(
        labels_df.selectExpr("node", "up", "down", "changed AS passable", label_sql)
    )
    remaining_edges, n_remaining = _contract_edges(
        Grouping(nodes, initial.size)
        .at_both_ends(forward.edges())
        .filter("src.passable AND dst.passable")
        .filter(upstream.may_become_equal("src.up", "dst.up"))
        .filter(downstream.may_become_equal("src.down", "dst.down"))
    )
    groups = Grouping(nodes.select("node", "label"), initial.size)
    if not n_remaining:
        return groups
    return groups.merged_by(
        _group_strong_components(remaining_edges, n_remaining, 2 * max_batches)
    )


def _propagate_with_pointer_jumping(
    initial: _LabelState, graph: LinkGraph, max_batches: int
) -> _LabelState:
    """Propagate labels until convergence, for at most ``max_batches``. Long paths also use pointer
    jumping, which is valid because anything upstream of a node's label is upstream of the node.
    """
    labels = initial
    for batch in range(max_batches):
        labels = (
            labels if batch < _MAX_PROPAGATION_BATCHES else labels.jumped(initial)
        ).spread(graph)
        if labels.moving is None:
            break
    return labels


def validate_id_types(links: DataFrame) -> None:
    """Raise TypeError unless ``src`` and ``dst`` are both BIGINT."""
    if {dtype for _, dtype in links.select("src", "dst").dtypes} != {"bigint"}:
        raise TypeError(
            "components need BIGINT ids; see linkrank.jobs.dumps.PageDictionary"
        )


def _build_graph(links: DataFrame, n_edges: int | None) -> LinkGraph:
    skip_skew_detection = n_edges is not None and n_edges <= get_hot_key_threshold(
        links.sparkSession
    )
    return LinkGraph.build(links, HotKeys() if skip_skew_detection else None)


def _contract_edges(labelled_edges: DataFrame) -> tuple[DataFrame, int]:
    contracted = labelled_edges.selectExpr(
        "src.label AS src", "dst.label AS dst"
    ).filter("src <> dst")
    return write_scratch_and_count(contracted.distinct())
