"""Jobs that load link dumps into tables and update those tables incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linkrank.functions.text import (
    add_brackets,
    strip_first_and_last_char,
    is_bracketed,
)
from linkrank.operators.changes import (
    EDGE_KEY,
    build_initial_states,
    filter_invalid_changes,
    get_latest_changes,
    get_state_updates,
)
from linkrank.operators.degrees import merge_adjacency_blocks
from linkrank.operators.graph import (
    LinkGraph,
    get_all_nodes,
    deduplicate_edges,
    join_endpoint_values,
)
from linkrank.operators.regions import partition_by_community
from linkrank.operators.triples import (
    get_malformed_lines,
    parse_triples,
    sample_sources,
)
from linkrank.plans.concurrency import run_concurrently
from linkrank.plans.ordering import with_position
from linkrank.plans.storage import materialize
from linkrank.sources.filesystem import escape_glob
from linkrank.sources.tables import SCHEMAS, write_table
from linkrank.sources.text import write_lines
from linkrank.sources.versioned import VersionedTable

EDGE_STATES_SCHEMA = (
    "src STRING, dst STRING, changed_at TIMESTAMP, change_id BIGINT, present BOOLEAN"
)


def load_triples(
    lines: DataFrame, table_path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Load ``line_id, file_name, value`` lines into a new table of triples and return it.

    Truncated lines are written to a new quarantine table, or fail the job if ``strict`` is set.
    """
    triples = parse_triples(lines, strict).select(
        "line_id", "subject", "predicate", "object"
    )
    table, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(triples, table_path),
        lambda: write_table(get_malformed_lines(lines), quarantine_path),
    )
    return table


def write_adjacency_tables(graph: LinkGraph, path: str) -> DataFrame:
    """Write a graph as two new adjacency tables under ``path`` and return ``lists``.

    ``lists`` has one ``src, dsts, out_degree`` row per page, with all its targets sorted.
    ``blocks`` has the same links in rows of bounded size, for `load_graph`.
    """
    blocks = graph.numbered_blocks()
    adjacency_lists, _ = run_concurrently(
        blocks.sparkSession,
        lambda: write_table(merge_adjacency_blocks(blocks), f"{path}/lists"),
        lambda: write_table(blocks, f"{path}/blocks"),
    )
    return adjacency_lists


def load_graph(spark: SparkSession, path: str) -> LinkGraph:
    """Load a graph written by `write_adjacency_tables`, ready for PageRank."""
    return LinkGraph.load(spark.read.parquet(f"{escape_glob(path)}/blocks"))


def write_locality_partitions(
    links: DataFrame, path: str, partitions: int = 16
) -> DataFrame:
    """Assign a crawl's pages to balanced partitions that co-locate linked pages.

    Writes two new tables under ``path`` and returns ``pages``. ``edges`` is partitioned by the
    source page's ``partition_no``. ``pages`` has ``page_id, partition_no, out_degree`` and
    ``n_local``, the number of the page's outgoing links that stay within its partition.
    """
    edges = materialize(deduplicate_edges(links))
    partitioning = partition_by_community(edges, partitions)
    labeled_edges = partitioning.at_both_ends(edges).selectExpr(
        "src.node AS src_id",
        "dst.node AS dst_id",
        "src.label = dst.label AS is_local",
        "src.label AS partition_no",
    )
    labeled_edges = write_table(labeled_edges, f"{path}/edges", "partition_no")
    local_counts = (
        labeled_edges.filter("is_local").groupBy(col("src_id").alias("node")).count()
    )
    assignments = partitioning.members.join(local_counts, "node", "left").selectExpr(
        "node AS page_id",
        "label AS partition_no",
        "out_degree",
        "coalesce(count, 0) AS n_local",
    )
    return write_table(assignments, f"{path}/pages")


def write_sample_dump(
    lines: DataFrame, output_path: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of source pages, write their lines as a dump and return the triples."""
    sampled_triples = materialize(sample_sources(parse_triples(lines), fraction, seed))
    write_lines(sampled_triples, output_path)
    return sampled_triples


class EdgeTable:
    """A persistent edge table maintained from the change feed.

    Deleted edges are kept as tombstones (``present`` is false), so a late-arriving older insert
    cannot restore them. Each merge atomically writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.states = VersionedTable(
            spark, f"{path}/states", EDGE_STATES_SCHEMA, keys=EDGE_KEY
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", SCHEMAS["link_changes"]
        )

    def create(self, links: DataFrame) -> None:
        """Initialize the table from a dump's ``src, dst`` links, unless it already exists."""
        self.states.replace(build_initial_states(links), version=0)

    def merge(self, changes: DataFrame) -> None:
        """Apply changes idempotently, regardless of arrival order, and quarantine invalid ones."""
        invalid = filter_invalid_changes(changes).join(
            self.quarantine.read(), "change_id", "left_anti"
        )
        self.quarantine.append(invalid)
        # Skip rows from the initial dump: only previously applied changes can supersede this batch.
        changed_states = self.states.read().filter("changed_at IS NOT NULL")
        self.states.upsert(
            get_state_updates(changed_states, materialize(get_latest_changes(changes)))
        )

    def edges(self) -> DataFrame:
        """Return the active ``src, dst`` edges; ``changed_at`` is null for initial dump rows."""
        return self.states.read().filter("present").select(*EDGE_KEY, "changed_at")


def extract_dump_urls(links: DataFrame) -> DataFrame:
    """Return a ``url`` row for each bracketed node in a dump, with the brackets stripped."""
    return (
        get_all_nodes(links)
        .filter(is_bracketed("node"))
        .select(strip_first_and_last_char("node").alias("url"))
    )


class PageDictionary:
    """A persistent ``url, page_id`` lookup table whose IDs never change once assigned."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, "url STRING, page_id BIGINT, is_alias BOOLEAN"
        )

    def create(self, catalog: DataFrame) -> None:
        """Initialize the dictionary from a page catalog, unless it already exists.

        Each URL maps to its minimum ID. Its maximum ID is also stored, as an alias, so that new
        URLs are assigned IDs above any used in the catalog.
        """
        id_bounds = catalog.groupBy("url").agg(
            expr("min(page_id) AS smallest"), expr("max(page_id) AS largest")
        )
        page_id_expr = "explode(array_distinct(array(smallest, largest))) AS page_id"
        entries = id_bounds.selectExpr("*", page_id_expr)
        self._table.replace(
            entries.withColumn("is_alias", expr("page_id > smallest")), version=0
        )

    def upsert(self, urls: DataFrame) -> None:
        """Assign the next sequential IDs to new URLs. The input ``url`` rows must be distinct."""
        existing = self._table.read()
        max_id = existing.agg(F.max("page_id")).first()[0] or 0
        new_urls = with_position(urls.join(existing, "url", "left_anti"), ["url"])
        self._table.append(
            new_urls.selectExpr(
                "url", f"position + {max_id}L AS page_id", "false AS is_alias"
            )
        )

    def read(self) -> DataFrame:
        """Return one ``url, page_id`` row per URL."""
        return self._table.read().filter("NOT is_alias").select("url", "page_id")

    def encode(self, links: DataFrame) -> DataFrame:
        """Encode a dump's links between known URLs as distinct ``src_id, dst_id`` edges."""
        node_ids = self.read().select(add_brackets("url").alias("node"), "page_id")
        edges_with_ids = join_endpoint_values(
            materialize(deduplicate_edges(links)), node_ids
        )
        return edges_with_ids.selectExpr(
            "src.page_id AS src_id", "dst.page_id AS dst_id"
        )
