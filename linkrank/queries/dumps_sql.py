"""DuckDB reference queries for `linkrank.queries.dumps`."""

from linkrank.queries.inputs_sql import (
    CHANGED_EDGES,
    CHANGES,
    DUMP,
    NODES,
    host,
    lower_ascii_sql,
)

TRIPLES = (
    f"WITH {DUMP} SELECT line_id, src AS subject, predicate, dst AS object FROM triples"
)

COUNTED_EDGES = f"""
WITH {DUMP}
SELECT src, dst, count(*) AS n_lines, count(DISTINCT predicate) AS n_predicates
FROM triples GROUP BY ALL"""

ADJACENCY = f"""
WITH {DUMP}
SELECT src, list(dst ORDER BY dst) AS dsts, count(*) AS out_degree FROM edges GROUP BY src"""

SORTED_OUT_DEGREES = f"""
WITH {DUMP}
SELECT src, count(*) AS out_degree, row_number() OVER (ORDER BY count(*) DESC, src) AS position
FROM edges GROUP BY src"""

TOP_OUT_DEGREES = f"""
SELECT position, src, out_degree FROM ({SORTED_OUT_DEGREES}) WHERE position <= 10"""

QUALITY_REPORT = f"""
WITH {DUMP},
marked AS (
    SELECT line_id, src, dst, line_id > min(line_id) OVER (PARTITION BY src, dst) AS repeated
    FROM triples)
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (len(tokens) = 0) AS n_blank,
    count(*) FILTER (starts_with(tokens[1], '#')) AS n_comments,
    count(*) FILTER (len(tokens) < 3 AND NOT starts_with(tokens[1], '#')) AS n_short,
    count(src) AS n_triples,
    count(*) FILTER (dst NOT LIKE '<%>') AS n_odd_targets,
    count(*) FILTER (src = dst) AS n_self_links,
    count(*) FILTER (repeated) AS n_repeats
FROM split_lines LEFT JOIN marked USING (line_id) GROUP BY file_name"""

GRAPH_SUMMARY = f"""
WITH {DUMP}, {NODES}
SELECT count(*) AS n_nodes, (SELECT count(*) FROM edges) AS n_edges,
    (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
    count(*) FILTER (in_degree = 0) AS n_orphans, count(*) FILTER (out_degree = 0) AS n_dead_ends,
    coalesce(max(in_degree), 0) AS max_in_degree, coalesce(max(out_degree), 0) AS max_out_degree
FROM nodes"""

DEGREE_DISTRIBUTION = f"""
WITH {DUMP}, {NODES}
SELECT direction, degree, count(*) AS n_nodes,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
        / (SELECT count(*) FROM nodes) AS share_at_least
FROM (SELECT 'in' AS direction, in_degree AS degree FROM nodes
      UNION ALL SELECT 'out', out_degree FROM nodes)
GROUP BY direction, degree"""

SPELLING_VARIANTS = f"""
WITH {DUMP}, {NODES},
addresses AS (
    SELECT node, {lower_ascii_sql("split_part(node[2:-2], '#', 1)")} AS folded, in_degree
    FROM nodes WHERE node LIKE '<%>')
SELECT *, first(node) OVER (PARTITION BY folded ORDER BY in_degree DESC, node) AS preferred
FROM addresses QUALIFY count(*) OVER (PARTITION BY folded) > 1"""

HOST_LINKS = f"""
WITH {DUMP}
SELECT src_host, dst_host, count(*) AS n_edges, count(DISTINCT src) AS n_sources,
    count(*) / sum(count(*)) OVER (PARTITION BY src_host) AS share
FROM (SELECT src, {host("src")} AS src_host, {host("dst")} AS dst_host FROM edges)
GROUP BY src_host, dst_host"""

MERGED_EDGES = f"WITH {DUMP}, {CHANGES}, {CHANGED_EDGES} SELECT * FROM changed_edges"

LINK_HISTORY = f"""
WITH {DUMP}, {CHANGES},
edits AS (
    SELECT src, dst, changed_at, change_id, op FROM changes
    UNION ALL SELECT src, dst, NULL, NULL, 'add' FROM edges),
flips AS (
    SELECT * FROM edits
    QUALIFY op <> lag(op, 1, 'remove')
        OVER (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id))
SELECT src, dst, ((row_number() OVER in_order + 1) // 2)::INT AS period_no,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM flips WINDOW in_order AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op = 'add'"""

LINK_DIFFERENCES = f"""
WITH {DUMP},
crawled AS (
    SELECT '<' || linking.url || '>' AS src, '<' || linked.url || '>' AS dst
    FROM page_links
    JOIN page_catalog AS linking ON linking.page_id = src_id
    JOIN page_catalog AS linked ON linked.page_id = dst_id)
SELECT *, 'added' AS kind FROM (FROM edges EXCEPT FROM crawled)
UNION ALL SELECT *, 'removed' FROM (FROM crawled EXCEPT FROM edges)"""
