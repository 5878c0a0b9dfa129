"""Near-duplicate detection for embeddings using a random projection forest.

1. Identical vectors are deduplicated into a single point.
2. The trees (see `projection_trees`) are built iteratively. A node that fits in one task is split
   down to its leaves there. For a larger node, the next few splits are fitted on a bounded sample
   and all its points are routed through them. A higher spill rate in the initial trees means more
   close pairs get separated, so more trees are added.
3. A dense cluster cannot be split and becomes a large leaf. Its *core* points are so close to the
   centre that the triangle inequality guarantees they are all linked, so those links are counted
   without pairwise comparison.
4. All other pairs in a leaf are compared exactly, in tiles. A pair is counted only in the first
   leaf containing both points, so tiles emit counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from linkrank.llm import projection_trees as trees
from linkrank.llm.arrays import runs
from linkrank.llm.rows import with_components
from linkrank.llm.tiles import replicate_to_tiles, assign_blocks
from linkrank.llm.workers import prepare_workers
from linkrank.plans.skew import salted_join, skew_join
from linkrank.plans.storage import materialize_with_metrics, write_scratch_table

# Approximate upper bound on the partitions a large node is split into per sampling pass.
_PARTITIONS_PER_PASS = 32

_LEAVES_SCHEMA = "point BIGINT, node BIGINT, in_core BOOLEAN"
_SPLIT_PLANS_SCHEMA = "node BIGINT, cuts BINARY, centre BINARY"


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the random projection forest.

    ``miss_rate`` is the target false negative rate for pairs exactly at the threshold, averaged
    over points. The tree count is chosen to roughly meet it regardless of dataset size or density;
    closer pairs are missed far less often. ``spill`` is the positive margin around a split,
    relative to the distance of a pair at the threshold. ``task_rows`` limits the points split in
    one task, and therefore the sample size for larger nodes. ``tile_rows`` limits each side of a
    tile.
    """

    miss_rate: float = 1e-3
    spill: float = 0.3
    leaf_size: int = 256
    task_rows: int = 8_192
    tile_rows: int = 512
    seed: int = 0

    def n_first_trees(self, n_points: int, distance: float) -> int:
        """Return the initial number of trees, which is sufficient for well-spread points."""
        depth = math.log(
            max(n_points / self.leaf_size, 2), 2 / (1 + 0.8 * self.spill * distance)
        )
        p_miss = min(0.5 * distance * math.exp(-3 * self.spill), 0.5)
        return max(
            2,
            math.ceil(math.log(self.miss_rate) / math.log1p(-((1 - p_miss) ** depth))),
        )

    def n_trees(self, n_built: int, leaf_count_histogram: Mapping[int, int]) -> int:
        """Estimate the total trees needed from a histogram of leaves per point in existing trees.

        The fraction of a node that a split spills and the probability that it separates a pair are
        both proportional to the density at the split, so their ratio is fixed. Each spill
        multiplies a point's leaf count, so its leaves per tree indicate how often a tree keeps it
        together with a neighbour.
        """
        gap = 2 * self.spill
        ratio = math.sqrt(2 / math.pi) * math.exp(-(gap**2) / 2) / gap - math.erfc(
            gap / 2**0.5
        )
        spill_fraction = trees.MAX_SPILL_FRACTION / max(
            1, 2 * ratio * trees.MAX_SPILL_FRACTION
        )
        exponent = math.log1p(-ratio * spill_fraction) / math.log1p(spill_fraction)
        n_leaves, n_points = np.reshape(sorted(leaf_count_histogram.items()), (-1, 2)).T
        p_miss = 1 - (n_leaves / n_built) ** exponent
        n_trees = n_built
        while n_points @ p_miss**n_trees > self.miss_rate * n_points.sum():
            n_trees += 1
        return n_trees


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.95, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every ``vec_id, embedding`` row.

    Two rows are linked if they share a leaf and their cosine similarity is at least ``threshold``.
    Each connected component is identified by its smallest id, which is the one kept. Vectors that
    are null, empty or all zeros, contain a null or non-finite value, or have a null id are never
    linked, nor are vectors of different dimensions. Duplicate rows link to each other, and rows
    with the same id share a component. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    if forest.spill <= 0:
        raise ValueError(
            "the spill must be positive, since the number of trees follows from it"
        )
    prepare_workers(vectors.sparkSession)
    is_valid = expr(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = array(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        "embedding",
        when(is_valid, digest).alias("digest"),
    )
    points = write_scratch_table(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *map(
                expr,
                ("min(vec_id) first_id", "count(*) copies", "first(embedding) vector"),
            )
        )
        .withColumn("point", monotonically_increasing_id())
    )
    leaves = _build_forest(points, forest, threshold)
    cores = leaves.filter("in_core").groupBy("point").agg(F.min("node").alias("label"))
    labelled_leaves = leaves.join(cores, "point", "left").selectExpr(
        "point", "node", "label", "1 AS weight"
    )
    tile_links = _compare_leaves(points, labelled_leaves, threshold, forest.tile_rows)
    links = write_scratch_table(
        tile_links.union(_count_core_links(points.drop("vector").join(cores, "point")))
    )

    link_counts = links.groupBy("point").agg(F.sum("n_links").alias("n_others"))
    link_counts = points.join(link_counts, "point", "left").selectExpr(
        "digest", "first_id", "coalesce(n_others, 0) + copies - 1 AS n_links"
    )
    rows = write_scratch_table(
        salted_join(rows.drop("embedding"), link_counts, "digest", "vec_id", "left")
    )
    edges = (
        links.select("src", "dst")
        .union(rows.select("vec_id", "first_id"))
        .filter("src <> dst")
    )
    return with_components(rows, "vec_id", edges).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _build_forest(
    points: DataFrame, forest: ForestConfig, threshold: float
) -> DataFrame:
    """Build the forest and return its leaf assignments as ``point, node, in_core``."""
    distance = math.sqrt(2 - 2 * threshold)
    builder = _TreeBuilder(forest, threshold, forest.spill * distance)
    n_initial = forest.n_first_trees(points.count(), distance)
    leaves = _build_trees(points, builder, 1, n_initial)
    histogram = (
        leaves.groupBy("point")
        .agg(expr("count(*) AS n_leaves"))
        .groupBy("n_leaves")
        .count()
    )
    n_trees = forest.n_trees(n_initial, dict(histogram.collect()))
    if n_trees == n_initial:
        return leaves
    return leaves.union(_build_trees(points, builder, n_initial + 1, n_trees))


def _build_trees(
    points: DataFrame, builder: _TreeBuilder, first: int, last: int
) -> DataFrame:
    """Return ``point, node, in_core`` leaf assignments for trees ``first`` through ``last``."""
    forest = builder.forest
    routed_schema = (
        f"{_LEAVES_SCHEMA}, vector {points.schema['vector'].dataType.simpleString()}"
    )
    tree_id = explode(sequence(lit(first), lit(last)))
    root_id = xxhash64(lit(forest.seed), "tree", size("vector")).alias("node")
    nodes = points.withColumn("tree", tree_id).select("point", root_id, "vector")
    leaves = []
    while True:
        large_nodes = (
            nodes.groupBy("node").count().filter(col("count") > forest.task_rows)
        )
        large_nodes, node_metrics = materialize_with_metrics(
            large_nodes, nodes="count(*)"
        )
        with_sizes = skew_join(
            nodes, large_nodes, ["node"], "left", node_metrics["nodes"]
        )
        small_nodes = with_sizes.filter("count IS NULL").groupBy("node")
        leaves.append(
            write_scratch_table(
                small_nodes.applyInArrow(
                    lambda node: builder.finish(node), _LEAVES_SCHEMA
                )
            )
        )
        if not node_metrics["nodes"]:
            return reduce(DataFrame.union, leaves)

        sample = with_sizes.filter(
            pmod(xxhash64("node", "vector"), "count") < forest.task_rows / 2
        )
        plans = sample.groupBy("node").applyInArrow(
            lambda node: builder.fit(node), _SPLIT_PLANS_SCHEMA
        )
        plans, plan_metrics = materialize_with_metrics(
            plans, size="sum(1 + (length(cuts) + length(centre)) DIV 32)"
        )
        with_plans = skew_join(
            with_sizes.dropna(subset="count"),
            plans,
            ["node"],
            "left",
            plan_metrics["size"],
        )
        routed = write_scratch_table(
            with_plans.mapInArrow(builder.route, routed_schema)
        )
        leaves.append(routed.filter("in_core IS NOT NULL").drop("vector"))
        nodes = routed.filter("in_core IS NULL").drop("in_core")


@dataclass(frozen=True)
class _TreeBuilder:
    """Executor-side tree building operations on a node's ``point, node, vector`` rows."""

    forest: ForestConfig
    threshold: float
    margin: float

    def finish(self, node: pa.Table) -> pa.Table:
        """Split a small node down to its leaves."""
        vectors, node_id = _get_node_vectors(node)
        splits = trees.fit_splits(vectors, node_id, self.margin, self.forest.leaf_size)
        rows, leaves = trees.route_to_leaves(vectors, node_id, self.margin, splits)
        in_core = np.zeros(len(rows), bool)
        for _, leaf_slice in runs(leaves):
            if len(leaf := vectors[rows[leaf_slice]]) > self.forest.tile_rows:
                in_core[leaf_slice] = trees.in_core(
                    leaf, trees.estimate_robust_centre(leaf), self.threshold
                )
        return pa.table(
            {"point": node["point"].take(rows), "node": leaves, "in_core": in_core}
        )

    def fit(self, sample: pa.Table) -> pa.Table:
        """Fit a large node's next splits on a sample, or its centre if it cannot be split."""
        vectors, node_id = _get_node_vectors(sample)
        leaf_fraction = max(
            self.forest.task_rows / 2 / sample["count"][0].as_py(),
            1 / _PARTITIONS_PER_PASS,
        )
        splits = trees.fit_splits(
            vectors, node_id, self.margin, leaf_fraction * len(vectors)
        ).tobytes()
        centre = b"" if splits else trees.estimate_robust_centre(vectors).tobytes()
        return pa.table({"node": [node_id], "cuts": [splits], "centre": [centre]})

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route points through their node's splits. ``in_core`` is null for non-leaf nodes."""
        for batch in (batch.sort_by("node") for batch in batches):
            for _, node_slice in runs(batch["node"].to_numpy()):
                group = batch[node_slice]
                vectors, node_id = _get_node_vectors(group)
                splits, centre = (
                    group[name][0].as_py() or b"" for name in ("cuts", "centre")
                )
                rows, nodes = trees.route_to_leaves(
                    vectors,
                    node_id,
                    self.margin,
                    np.frombuffer(splits, trees.SPLIT_DTYPE),
                )
                in_core = (
                    pa.nulls(len(rows), pa.bool_())
                    if splits
                    else np.zeros(len(rows), bool)
                )
                if centre:
                    in_core = trees.in_core(
                        vectors, np.frombuffer(centre), self.threshold
                    )
                columns = [
                    group["point"].take(rows),
                    nodes,
                    in_core,
                    group["vector"].take(rows),
                ]
                yield pa.record_batch(columns, ["point", "node", "in_core", "vector"])


def _get_node_vectors(node: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, int]:
    return trees.to_unit_vectors(node["vector"]), node["node"][0].as_py()


def _count_core_links(core_points: DataFrame) -> DataFrame:
    """Return ``point, n_links, src, dst`` for the links within each core."""
    cores = core_points.groupBy("label").agg(
        expr("sum(copies) size"), expr("min(first_id) dst")
    )
    joined = salted_join(core_points, cores, "label", "point")
    return joined.selectExpr(
        "point", "size - copies AS n_links", "first_id AS src", "dst"
    )


def _compare_leaves(
    points: DataFrame, leaves: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return ``point, n_links, src, dst``: new link counts and spanning forest edges per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        vectors, leaf_id = _get_node_vectors(tile)
        linked_rows, adjacency = _find_tile_links(tile, vectors, threshold)
        tile = tile.take(linked_rows)
        adjacency &= ~trees.shares_earlier_leaf(
            tile["leaves"].combine_chunks(), leaf_id
        )
        n_links = adjacency @ tile["copies"].to_numpy()
        ids = tile["first_id"].to_numpy()
        roots = trees.find_component_ids(adjacency, ids)
        result = pa.table(
            {"point": tile["point"], "n_links": n_links, "src": ids, "dst": roots}
        )
        return result.filter(n_links > 0)

    assignments = (
        assign_blocks(leaves, "node", "point", tile_rows)
        .groupBy("point")
        .agg(
            expr("min(label) AS label"),
            expr("collect_list(struct(node, block, n_partners)) AS visits"),
        )
    )
    assigned_points = points.join(assignments, "point").selectExpr(
        "point",
        "first_id",
        "copies",
        "vector",
        "label",
        "visits.node AS leaves",
        "inline(visits)",
    )
    tiles = replicate_to_tiles(assigned_points).groupBy("node", "tile")
    return tiles.applyInArrow(
        compare_tile, "point BIGINT, n_links BIGINT, src BIGINT, dst BIGINT"
    )


def _find_tile_links(
    tile: pa.Table, vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and adjacency matrix of rows linked across a tile's two blocks.

    Pairs within the same core are excluded.
    """
    blocks = tile["block"].to_numpy()
    left, right = (np.flatnonzero(blocks == block) for block in tile["tile"][0].as_py())
    cores = (
        pc.dictionary_encode(tile["label"].combine_chunks())
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_candidate = (cores[left, None] != cores[right]) | (cores[right] < 0)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = is_candidate & (
        vectors[left] @ vectors[right].T >= threshold
    )
    np.fill_diagonal(adjacency, False)
    linked_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    adjacency = adjacency[linked_rows][:, linked_rows]
    return linked_rows, adjacency | adjacency.T
