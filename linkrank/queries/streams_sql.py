"""DuckDB SQL that reproduces the final results of `linkrank.queries.streams`."""

from linkrank.queries.inputs_sql import (
    CHANGED_EDGES,
    CHANGES,
    CRAWL,
    DUMP,
    RUNS,
    iterations,
)

INGESTED_EDGES = f"WITH {DUMP} SELECT * FROM edges"

PUBLISHED_RANKS = f"WITH {CRAWL}, {iterations(3)} SELECT node AS page_id, rank FROM r3"

BEST_ENTRIES = f"""
WITH {RUNS}
SELECT run, node, rank, count(*) OVER (PARTITION BY run) AS n_entries FROM entries
QUALIFY row_number() OVER (PARTITION BY run ORDER BY rank DESC, node) = 1"""

LIVE_DEGREES = f"""
WITH {DUMP}, {CHANGES}, {CHANGED_EDGES}
SELECT node, count(*) FILTER (is_in) AS in_degree, count(*) FILTER (NOT is_in) AS out_degree
FROM (SELECT src AS node, false AS is_in FROM changed_edges
      UNION ALL SELECT dst, true FROM changed_edges)
GROUP BY node"""

HOURLY_CHANGES = f"""
WITH {CHANGES}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (op = 'add') AS n_added, count(*) FILTER (op = 'remove') AS n_removed,
    count(DISTINCT src) AS n_sources,
    count(*) FILTER (published_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM changes GROUP BY 1"""

TRENDING_TARGETS = f"""
WITH {CHANGES},
gains AS (
    SELECT to_timestamp((floor(epoch(changed_at) / 21600) - back) * 21600) AS window_start,
        dst, count(DISTINCT src) AS n_sources
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM changes WHERE op = 'add') GROUP BY ALL)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY n_sources DESC, dst) AS position,
    dst, n_sources
FROM gains QUALIFY position <= 10"""
