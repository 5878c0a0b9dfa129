"""DuckDB reference queries for `linkrank.queries.ranking`."""

from linkrank.queries.inputs_sql import (
    CHANGED_EDGES,
    CHANGES,
    CRAWL,
    DUMP,
    NODES,
    RUNS,
    all_iterations_sql,
    iterations,
)

DUMP_RANKS = f"WITH {DUMP}, {iterations(3)} SELECT * FROM r3"

QUOTED_DUMP_RANKS = rf"""
WITH {DUMP}, {iterations(3)},
escaped AS (SELECT *, replace(node, '\', '\\') AS text FROM r3)
SELECT node,
    CASE WHEN contains(node, chr(39)) AND NOT contains(node, '"') THEN '"' || text || '"'
         ELSE chr(39) || replace(text, chr(39), '\' || chr(39)) || chr(39) END AS quoted_node,
    rank
FROM escaped"""

VARIANT_RUNS = rf"""
WITH {DUMP}, {iterations(3)},
best AS (
    SELECT regexp_replace(node, '^<(.*)>$', '\1') AS name, rank FROM r3
    ORDER BY round(rank + 1e-10, 6) DESC, name LIMIT 1)
SELECT run, (SELECT count(*) FROM r3) AS n_pages, name AS node, rank
FROM unnest(['compact', 'compact_partitioned', 'tuple', 'tuple_partitioned']) AS runs(run)
LEFT JOIN best ON true"""

RANKS_AFTER_TWENTY = f"WITH {DUMP}, {iterations(20)} SELECT * FROM r20"

CRAWL_RANKS = f"""
WITH {CRAWL}, {iterations(3)}
SELECT node AS page_id, url, rank FROM r3 LEFT JOIN page_catalog ON page_id = node"""

# Only valid for graphs that converge within 45 iterations.
CONVERGED_RANKS = f"""
WITH {DUMP}, {all_iterations_sql(45)},
totals AS (SELECT round_no, sum(rank) AS total FROM ranks GROUP BY round_no)
SELECT node, rank, round_no AS n_rounds FROM ranks
WHERE round_no = (
    SELECT min(round_no) FROM moved JOIN totals USING (round_no)
    WHERE total_change <= 0.001 * total)"""

_WARM_START_RANK_SQL = "coalesce((SELECT rank FROM earlier WHERE address = src), 1)"
WARM_START_RANKS = f"""
WITH {DUMP}, {RUNS},
earlier AS (SELECT '<' || node || '>' AS address, rank FROM run_ranks WHERE run = 'frames_keyed-4'),
{iterations(3, start=_WARM_START_RANK_SQL)}
SELECT * FROM r3"""

WEIGHTED_RANKS = f"WITH {DUMP}, {iterations(3, edges='triples')} SELECT * FROM r3"

DAMPING_SWEEP = f"""
WITH {DUMP}, {iterations(3, "low", damping=0.5)}, {iterations(3)},
{iterations(3, "high", damping=0.95)}
SELECT node, low3.rank AS rank_50, r3.rank AS rank_85, high3.rank AS rank_95
FROM low3 JOIN r3 USING (node) JOIN high3 USING (node)"""

RANKS_BEFORE_AND_AFTER = f"""
WITH {DUMP}, {CHANGES}, {CHANGED_EDGES}, {iterations(3)}, {iterations(3, "later", "changed_edges")}
SELECT node, r3.rank AS rank_before, later3.rank AS rank_after
FROM r3 FULL JOIN later3 USING (node)"""

_TOPIC_STEPS = ",".join(f"""
s{i + 1} AS (
    SELECT topic, page_id, sum(score) AS score
    FROM (SELECT topic, page_id, 0.15 * score AS score FROM s0
          UNION ALL
          SELECT topic, dst, 0.85 * score / out_degree
          FROM s{i} JOIN edges ON src = page_id JOIN nodes ON node = page_id)
    GROUP BY ALL)""" for i in range(3))
TOPIC_SCORES = f"""
WITH {CRAWL}, {NODES},
s0 AS (
    SELECT topic, page_id, 1 / count(*) OVER (PARTITION BY topic) AS score
    FROM page_catalog JOIN nodes ON node = page_id WHERE topic IS NOT NULL),
{_TOPIC_STEPS}
SELECT * FROM s3"""

QUARTERLY_RANKS = f"""
WITH seen AS (
    SELECT src_id, dst_id, date_trunc('quarter', make_timestamp(epoch_us(seen_at)))::DATE AS since
    FROM page_links WHERE dst_id IS NOT NULL AND seen_at IS NOT NULL),
edges AS (
    SELECT DISTINCT struct_pack(start, id := src_id) AS src, struct_pack(start, id := dst_id) AS dst
    FROM seen JOIN (SELECT DISTINCT since AS start FROM seen) ON since <= start),
{iterations(3)}
SELECT node.start AS quarter_start, node.id AS page_id, rank FROM r3"""

_HUB_STEPS = ",".join(f"""
a{i + 1} AS MATERIALIZED (
    SELECT dst AS node, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM edges JOIN h{i} ON src = node GROUP BY dst),
h{i + 1} AS MATERIALIZED (
    SELECT src AS node, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM edges JOIN a{i + 1} ON dst = node GROUP BY src)""" for i in range(10))
HUBS_AND_AUTHORITIES = f"""
WITH {CRAWL}, {NODES}, h0 AS (SELECT node, 1::DOUBLE AS hub FROM nodes), {_HUB_STEPS}
SELECT node AS page_id, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM nodes LEFT JOIN h10 USING (node) LEFT JOIN a10 USING (node)"""
