"""The adjacency-list representation of the link graph shared by all iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod

from linkrank.plans.skew import SALT_COLUMN, HotKeys, broadcast_once, fits_broadcast
from linkrank.plans.storage import materialize_with_metrics, checkpoint_partitioned

# The partition id column of a graph partitioned by source.
PARTITION = "partition"


def extract_crawl_links(crawl_links: DataFrame) -> DataFrame:
    """Convert a crawl's ``src_id, dst_id`` rows to ``src, dst`` links, dropping unresolved ones."""
    resolved = crawl_links.filter("src_id IS NOT NULL AND dst_id IS NOT NULL")
    return resolved.withColumnsRenamed({"src_id": "src", "dst_id": "dst"})


def deduplicate_edges(links: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst`` pairs."""
    return links.select("src", "dst").distinct()


def get_source_nodes(links: DataFrame) -> DataFrame:
    """Return each ``node`` that has an out-link."""
    return links.selectExpr("src AS node").distinct()


def get_all_nodes(links: DataFrame) -> DataFrame:
    """Return each ``node`` that is the source or target of a link."""
    return links.selectExpr("explode(array(src, dst)) AS node").distinct()


def reverse_links(links: DataFrame) -> DataFrame:
    """Reverse the direction of every link."""
    return links.selectExpr("dst AS src", "src AS dst")


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return every link in both directions."""
    return links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def get_neighbour_links(links: DataFrame) -> DataFrame:
    """Return every link in both directions, excluding self-loops."""
    return symmetrize_links(links.filter("src <> dst"))


def join_endpoint_values(
    edges: DataFrame, values: DataFrame, n_values: int | None = None
) -> DataFrame:
    """Replace ``src`` and ``dst`` with their rows in ``values``, as structs that include ``node``.

    Edges with an endpoint missing from ``values`` are dropped. ``edges`` is scanned twice, unless
    ``values`` is all numeric and its row count, ``n_values``, is small enough to broadcast.
    """
    if fits_broadcast(edges.sparkSession, n_values):
        hot_keys, values = HotKeys(), broadcast(values)
    else:
        hot_keys = HotKeys.find(
            edges.selectExpr("explode(array(src, dst)) AS node"), ["node"]
        )
    for endpoint in ("src", "dst"):
        lookup = values.selectExpr(
            f"node AS {endpoint}", f"struct(*) AS {endpoint}_values"
        )
        edges = hot_keys.join(edges, lookup, [endpoint])
    return edges.drop("src", "dst").withColumnsRenamed(
        {"src_values": "src", "dst_values": "dst"}
    )


def get_partition_id(node_col: str, partitions: int) -> Column:
    """Return the `PARTITION` id of a node's links: the hash of the node modulo ``partitions``."""
    if partitions < 1:
        raise ValueError(f"the number of partitions must be positive, not {partitions}")
    return pmod(F.hash(node_col), lit(partitions)).alias(PARTITION)


def partition_by_source(
    df: DataFrame, partitions: int, node_col: str = "src"
) -> DataFrame:
    """Hash-partition ``df`` by ``node_col``, adding or replacing the `PARTITION` column."""
    keyed_df = df.withColumn(PARTITION, get_partition_id(node_col, partitions))
    return keyed_df.repartitionById(partitions, PARTITION)


@dataclass(frozen=True)
class LinkGraph:
    """Distinct edges, grouped by source, checkpointed and never shuffled again.

    ``blocks`` has ``src, dsts, out_degree, is_first``. A typical source has one block. A hot source
    is salted into several, distributed across the cluster; each holds the source's total
    ``out_degree``, and one of them is flagged ``is_first``.

    Each iteration joins one row per node to the blocks and aggregates the messages by target.
    Partial aggregation before the shuffle handles skew from targets with a high in-degree, and the
    result is already partitioned for the next iteration's join.
    """

    blocks: DataFrame
    hot_sources: HotKeys
    partitions: int | None = None

    @classmethod
    def build(cls, links: DataFrame, hot_sources: HotKeys | None = None) -> LinkGraph:
        """Build a graph from ``src, dst`` links of any id type, removing duplicates.

        ``links`` is scanned twice unless ``hot_sources`` is provided.
        """
        links = links.select("src", "dst").dropna()
        hot_keys = HotKeys.find(links, ["src"]) if hot_sources is None else hot_sources
        grouped = hot_keys.split(links, ["src"]).groupBy("src", *hot_keys.columns)
        blocks = checkpoint_partitioned(grouped.agg(expr("collect_set(dst) AS dsts")))
        if not hot_keys:
            return cls(_as_full_adjacency_lists(blocks), hot_keys)
        totals, metrics = materialize_with_metrics(
            hot_keys.only_hot(blocks, ["src"])
            .groupBy("src")
            .agg(
                expr("sum(size(dsts)) AS total"),
                expr(f"min({SALT_COLUMN}) AS first_piece"),
            ),
            # Count a long URL as several numeric rows when estimating the broadcast size.
            size="sum(1 + octet_length(string(src)) DIV 32)",
        )
        columns = [
            *blocks.columns,
            "coalesce(total, size(dsts)) AS out_degree",
            f"{SALT_COLUMN} = coalesce(first_piece, 0) AS is_first",
        ]
        if fits_broadcast(links.sparkSession, metrics["size"]):
            return cls(
                blocks.join(broadcast_once(totals), "src", "left").selectExpr(*columns),
                hot_keys,
            )
        joined = blocks.join(
            hot_keys.replicate(totals, ["src"]), ["src", SALT_COLUMN], "left"
        )
        return cls(checkpoint_partitioned(joined.selectExpr(*columns)), hot_keys)

    @classmethod
    def partitioned(cls, links: DataFrame, partitions: int) -> LinkGraph:
        """Build a graph with a fixed number of partitions, co-locating all links of each source.

        A hot source is therefore processed by a single task, though still in many small blocks.
        Prefer `build` for skewed graphs. ``links`` is scanned twice. The blocks are sorted so that
        each iteration can use a sort-merge join, regardless of partition size.
        """
        links = links.select("src", "dst").dropna()
        if hot_keys := HotKeys.find(links, ["src"]):
            blocks = partition_by_source(cls.build(links, hot_keys).blocks, partitions)
        else:
            grouped = partition_by_source(links, partitions).groupBy(PARTITION, "src")
            blocks = _as_full_adjacency_lists(
                grouped.agg(expr("collect_set(dst) AS dsts"))
            )
        return cls(
            checkpoint_partitioned(blocks.sortWithinPartitions(PARTITION, "src")),
            HotKeys(),
            partitions,
        )

    @classmethod
    def load(cls, blocks: DataFrame) -> LinkGraph:
        """Build a graph from stored `numbered_blocks` without exploding the adjacency lists."""
        hot_keys = HotKeys.cut(
            blocks.filter("block_no > 0"), ["src"], "max(block_no) + 1"
        )
        columns = ["src", *hot_keys.columns, "dsts", "out_degree", "is_first"]
        salted = blocks.withColumnRenamed("block_no", SALT_COLUMN).select(*columns)
        return cls(
            checkpoint_partitioned(salted.repartition("src", *hot_keys.columns)),
            hot_keys,
        )

    def numbered_blocks(self) -> DataFrame:
        """Return the blocks for storage, keyed by ``src, block_no`` and with sorted targets."""
        block_no = SALT_COLUMN if SALT_COLUMN in self.blocks.columns else "0"
        return self.blocks.selectExpr(
            "src",
            f"{block_no} AS block_no",
            "sort_array(dsts) AS dsts",
            "out_degree",
            "is_first",
        )

    def edges(self) -> DataFrame:
        """Return the distinct ``src, dst`` edges."""
        return self.blocks.selectExpr("src", "explode(dsts) AS dst")

    def out_degrees(self) -> DataFrame:
        """Return ``node, out_degree`` for every node with out-edges."""
        return self.blocks.filter("is_first").selectExpr("src AS node", "out_degree")

    def edge_count(self) -> int:
        """Count the distinct edges."""
        return self.out_degrees().agg(F.sum("out_degree")).first()[0] or 0

    def attach(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``values``, keyed by ``node``, to the blocks on their source node."""
        replicated = self.hot_sources.replicate(
            values.withColumnRenamed("node", "src"), ["src"]
        )
        if not self.partitions:
            join_keys = ["src", *self.hot_sources.columns]
            return self.blocks.join(replicated.hint("shuffle_hash"), join_keys, how)
        if PARTITION not in replicated.columns:
            replicated = partition_by_source(replicated, self.partitions)
        return self.blocks.join(replicated.hint("merge"), [PARTITION, "src"], how)

    def without_sources(self, nodes: DataFrame) -> LinkGraph:
        """Return the graph without the out-edges of ``nodes``, preserving its partitioning."""
        return replace(
            self,
            blocks=checkpoint_partitioned(
                self.attach(nodes.select("node"), "left_anti")
            ),
        )

    def send(self, values: DataFrame, *message_exprs: str) -> DataFrame:
        """Return one row per out-edge of the nodes in ``values``: its target as ``node``, plus
        ``message_exprs``, SQL expressions over the value columns, ``src`` and ``out_degree``.
        """
        block_messages = self.attach(values).selectExpr("dsts", *message_exprs)
        return block_messages.selectExpr("explode(dsts) AS node", "* EXCEPT (dsts)")

    def send_and_keep(self, state: DataFrame, senders: str = "true") -> DataFrame:
        """Send each row of ``state`` to its own ``node`` and, where the SQL predicate
        ``senders`` is true, to the node's targets.

        The result has the columns of ``state``, with ``node`` as the recipient, plus ``src``,
        ``out_degree`` and ``own``, which flags a node's message to itself. ``state`` is referenced
        only once, so the query plan grows linearly when calls are chained.
        """
        is_primary_block = (
            f"{SALT_COLUMN} = 0" if self.hot_sources else "coalesce(is_first, true)"
        )
        self_target = f"IF({is_primary_block}, array(src), array())"
        recipients = f"IF(dsts IS NOT NULL AND ({senders}), concat({self_target}, dsts), {self_target})"
        messages = self.attach(state, "right").selectExpr(
            f"posexplode({recipients}) AS (slot, node)", "* EXCEPT (dsts)"
        )
        own_sql = f"slot = 0 AND {is_primary_block} AS own"
        return messages.selectExpr(*state.columns, "src", "out_degree", own_sql)


def _as_full_adjacency_lists(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr(
        "*", "bigint(size(dsts)) AS out_degree", "true AS is_first"
    )
