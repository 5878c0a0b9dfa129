"""DuckDB reference queries for `linkrank.queries.reports`."""

from linkrank.queries.inputs_sql import (
    CRAWL,
    DUMP,
    NODES,
    all_iterations_sql,
    host,
    iterations,
)

TOP_RANKED_PAGES = f"""
WITH {DUMP}, {iterations(3)}
SELECT row_number() OVER (ORDER BY round(rank + 1e-10, 6) DESC, node) AS position, node, rank
FROM r3 QUALIFY position <= 10"""

TOP_PAGES_PER_TOPIC = f"""
WITH {CRAWL}, {iterations(3)}
SELECT topic,
    row_number() OVER (PARTITION BY topic ORDER BY round(rank + 1e-10, 6) DESC, node) AS position,
    page_id, url, rank
FROM r3 JOIN page_catalog ON page_id = node WHERE topic IS NOT NULL QUALIFY position <= 10"""

RANK_STANDINGS = f"""
WITH {DUMP}, {iterations(3)}
SELECT node, rank, row_number() OVER best_first AS position,
    sum(rank) OVER best_first / sum(rank) OVER () AS cumulative_share
FROM r3 WINDOW best_first AS (ORDER BY round(rank + 1e-10, 6) DESC, node)"""

HOST_RANKS = f"""
WITH {DUMP}, {iterations(3)}
SELECT {host("node")} AS host, count(*) AS n_pages, sum(rank) AS total_rank, max(rank) AS max_rank,
    sum(rank) / (SELECT sum(rank) FROM r3) AS share
FROM r3 GROUP BY 1"""

PAGE_PROFILES = f"""
WITH {DUMP}, {NODES}, {iterations(3)}
SELECT node, in_degree, out_degree,
    if(in_degree = 0, 'orphan', if(out_degree = 0, 'dead_end', 'inner')) AS role, rank
FROM nodes LEFT JOIN r3 USING (node)"""

RANK_DROPOUTS = f"""
WITH {DUMP}, {all_iterations_sql(3)}
SELECT node, max(round_no) AS last_round, arg_max(rank, round_no) AS last_rank
FROM ranks GROUP BY node HAVING last_round < 3"""

ITERATION_TRACE = f"""
WITH {DUMP}, {NODES}, {all_iterations_sql(10)}
SELECT round_no::INT AS round_no, count(rank) AS n_ranked, coalesce(sum(rank), 0) AS total_rank,
    max(rank) AS max_rank, coalesce(sum(rank) FILTER (out_degree = 0), 0) AS dead_end_rank,
    if(round_no > 0, coalesce(any_value(total_change), 0), NULL) AS total_change
FROM range(11) AS steps(round_no)
LEFT JOIN ranks USING (round_no) LEFT JOIN nodes USING (node) LEFT JOIN moved USING (round_no)
GROUP BY round_no"""

TOP_CONTRIBUTORS = f"""
WITH {DUMP}, {iterations(2)},
shares AS (SELECT src, dst, rank / out_degree AS share FROM r_links JOIN r2 ON src = node)
SELECT dst,
    row_number() OVER (PARTITION BY dst ORDER BY round(share + 1e-10, 6) DESC, src) AS position,
    src, share, share / sum(share) OVER (PARTITION BY dst) AS fraction
FROM shares QUALIFY position <= 3"""
