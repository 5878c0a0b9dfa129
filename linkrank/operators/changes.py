"""Change data capture (CDC) for link additions and removals, and diffs between graphs.

Changes to an edge are applied in ``changed_at, change_id`` order, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from linkrank.functions.text import add_brackets
from linkrank.operators.graph import deduplicate_edges, join_endpoint_values
from linkrank.plans.ordering import SlicedWindow
from linkrank.plans.storage import materialize, checkpoint_partitioned

EDGE_KEY = ["src", "dst"]

_IS_VALID = """
    coalesce(op IN ('add', 'remove'), false)
    AND src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
"""


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """Keep valid add and remove events; ``present`` is true if the link exists after the event."""
    return feed.filter(_IS_VALID).withColumn("present", expr("op = 'add'"))


def filter_invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the distinct events rejected by `filter_valid_changes`."""
    return feed.filter(f"NOT ({_IS_VALID})").distinct()


def build_initial_states(links: DataFrame) -> DataFrame:
    """Convert a dump's links to the `get_latest_changes` schema, ordered before any change."""
    return deduplicate_edges(links).selectExpr(
        *EDGE_KEY,
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "true AS present",
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return ``src, dst, changed_at, change_id, present`` for each edge's latest valid change."""
    latest_change = expr("max(struct(changed_at, change_id, present)) AS last")
    return (
        filter_valid_changes(feed)
        .groupBy(*EDGE_KEY)
        .agg(latest_change)
        .select(*EDGE_KEY, "last.*")
    )


def get_state_updates(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep the `get_latest_changes` rows that are newer than their edge's row in ``states``.

    ``step`` is 1 if the link is created, -1 if it is deleted and 0 otherwise.
    """
    current_states = states.join(changes, EDGE_KEY, "left_semi").selectExpr(
        *EDGE_KEY, "struct(changed_at, change_id) AS decided", "present AS was_present"
    )
    return (
        changes.join(current_states, EDGE_KEY, "left")
        .filter("decided.changed_at IS NULL OR struct(changed_at, change_id) > decided")
        .selectExpr(
            *changes.columns, "int(present) - int(nvl(was_present, false)) AS step"
        )
    )


def apply_change_feed(links: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ``src, dst`` links that exist after applying the entire change feed."""
    changes = get_latest_changes(feed)
    return links.join(changes, EDGE_KEY, "left_anti").union(
        changes.filter("present").select(*EDGE_KEY)
    )


def build_link_history(links: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 link history with columns ``src, dst, period_no, valid_from, valid_to``.

    ``valid_from`` is null for links from the initial dump; ``valid_to`` is null for open periods.
    Only edges in the feed are sorted, and edges with very many changes are split across tasks.
    """
    columns = [*EDGE_KEY, "changed_at", "change_id", "present"]
    changes = materialize(filter_valid_changes(feed).select(*columns).distinct())
    changed_edges = deduplicate_edges(changes).withColumn("touched", lit(True))
    initial_states = checkpoint_partitioned(
        build_initial_states(links).join(
            changed_edges.hint("shuffle_hash"), EDGE_KEY, "left"
        )
    )

    events = initial_states.filter("touched").select(*columns).union(changes)
    # After dropping no-op events, each edge's events alternate between opening and closing a period.
    window = SlicedWindow.over(events, EDGE_KEY, ["changed_at", "change_id"])
    transitions = window.where_changed("present", initial=False)
    periods = (
        transitions.running_totals(openings="int(present)")
        .groupBy(*EDGE_KEY, expr("int(running_openings) AS period_no"))
        .agg(
            expr("max(IF(present, changed_at, NULL)) AS valid_from"),
            expr("max(IF(present, NULL, changed_at)) AS valid_to"),
        )
    )
    unchanged_edges = initial_states.filter("touched IS NULL").selectExpr(
        *EDGE_KEY, "1 AS period_no"
    )
    return periods.unionByName(unchanged_edges, allowMissingColumns=True)


def resolve_link_urls(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace page ids with bracketed URLs as used in dumps, dropping links with an unknown id."""
    pages = catalog.select(
        col("page_id").alias("node"), add_brackets("url").alias("address")
    )
    resolved_links = join_endpoint_values(materialize(deduplicate_edges(links)), pages)
    return resolved_links.selectExpr("src.address AS src", "dst.address AS dst")


def diff_links(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Return the edges present in only one input, with ``kind`` set to added or removed."""
    all_links = old_links.selectExpr(*EDGE_KEY, "false AS new").union(
        new_links.selectExpr(*EDGE_KEY, "true")
    )
    return (
        all_links.groupBy(*EDGE_KEY)
        .agg(expr("bool_or(new) AS in_new"), expr("bool_or(NOT new) AS in_old"))
        .filter("in_new <> in_old")
        .selectExpr(*EDGE_KEY, "IF(in_new, 'added', 'removed') AS kind")
    )
