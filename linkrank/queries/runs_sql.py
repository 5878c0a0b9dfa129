"""DuckDB reference queries for `linkrank.queries.runs`."""

from linkrank.queries.inputs_sql import RUNS

BEST_PER_RUN = f"""
WITH {RUNS},
best AS (
    SELECT run, node, rank FROM readable WHERE NOT isnan(rank) AND rank > '-inf'::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY rank DESC, node) = 1)
SELECT run, node, rank
FROM (SELECT run FROM run_folders UNION SELECT run FROM run_lines) LEFT JOIN best USING (run)"""

READABLE_LINES = f"WITH {RUNS} SELECT * FROM readable"

REJECTED_LINES = f"""
WITH {RUNS}
SELECT line_id, run, value, if(fields IS NULL, 'bad_shape', 'bad_number') AS reason
FROM run_lines WHERE rank IS NULL AND line <> ''"""

NAMED_RANKS = f"""
WITH {RUNS}
SELECT line_id, run, node[len(prefix) + 1:] AS name, rank
FROM (SELECT *, 'http://lore.example/resource/' AS prefix FROM readable)
WHERE starts_with(node, prefix)"""

IMPORTED_RANKS = f"""
WITH {RUNS}
SELECT run, node[len(prefix) + 1:] AS name, max(rank) AS rank, count(*) AS n_lines,
    coalesce(complete, false) AS complete
FROM (SELECT *, 'http://lore.example/resource/' AS prefix FROM entries)
LEFT JOIN run_folders USING (run)
WHERE starts_with(node, prefix) GROUP BY ALL"""

TOP_PAGES_PER_RUN = f"""
WITH {RUNS}
SELECT run, row_number() OVER (PARTITION BY run ORDER BY rank DESC, node) AS position, node, rank
FROM run_ranks QUALIFY position <= 10"""

RUN_AGREEMENT = f"""
WITH {RUNS},
sizes AS (SELECT run, count(*) AS n FROM run_ranks GROUP BY run),
shared AS (
    SELECT a.run AS run_a, b.run AS run_b, abs(a.rank - b.rank) AS gap,
        gap > 1e-9 * greatest(abs(a.rank), abs(b.rank)) AS differs
    FROM run_ranks AS a JOIN run_ranks AS b ON a.node = b.node AND a.run < b.run)
SELECT a.run AS run_a, b.run AS run_b, count(gap) AS n_shared,
    a.n - n_shared AS n_only_a, b.n - n_shared AS n_only_b,
    count(*) FILTER (differs) AS n_differing, max(gap) AS max_gap,
    n_only_a + n_only_b + n_differing = 0 AS agree
FROM sizes AS a JOIN sizes AS b ON a.run < b.run
LEFT JOIN shared ON shared.run_a = a.run AND shared.run_b = b.run
GROUP BY a.run, b.run, a.n, b.n"""

RANK_CORRELATIONS = f"""
WITH {RUNS},
newest AS (SELECT run AS baseline FROM finished WHERE age = 1),
positions AS (
    SELECT a.run,
        rank() OVER (PARTITION BY a.run ORDER BY a.rank)
            + (count(*) OVER (PARTITION BY a.run, a.rank) - 1) / 2 AS x,
        rank() OVER (PARTITION BY a.run ORDER BY b.rank)
            + (count(*) OVER (PARTITION BY a.run, b.rank) - 1) / 2 AS y
    FROM run_ranks AS a JOIN run_ranks AS b USING (node) JOIN newest ON b.run = baseline)
SELECT run, baseline, count(x) AS n_shared,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT DISTINCT run FROM run_ranks) JOIN newest ON run <> baseline
LEFT JOIN positions USING (run) GROUP BY ALL"""

RANK_MOVERS = f"""
WITH {RUNS},
placed AS (
    SELECT age, node, rank, rank() OVER (PARTITION BY run ORDER BY rank DESC) AS place
    FROM run_ranks JOIN finished USING (run) WHERE (SELECT count(*) FROM finished) >= 2)
SELECT node, older.rank AS old_rank, newer.rank AS new_rank,
    older.place AS old_position, newer.place AS new_position,
    CASE WHEN older.place IS NULL THEN 'new' WHEN newer.place IS NULL THEN 'gone'
         WHEN newer.place < older.place THEN 'up' WHEN newer.place > older.place THEN 'down'
         ELSE 'same' END AS move
FROM (FROM placed WHERE age = 2) AS older
FULL JOIN (FROM placed WHERE age = 1) AS newer USING (node)"""

FOLDER_AUDIT = f"""
WITH {RUNS}
SELECT run, count(DISTINCT file_path) AS n_files, count(line_id) AS n_lines,
    count(*) FILTER (isfinite(rank)) AS n_entries,
    count(DISTINCT node) FILTER (isfinite(rank)) AS n_nodes,
    CASE WHEN complete IS NULL THEN 'unlisted' WHEN NOT complete THEN 'incomplete'
         WHEN n_entries = 0 THEN 'empty' WHEN n_lines > n_nodes THEN 'dirty' ELSE 'ok' END AS status
FROM run_lines FULL JOIN run_folders USING (run) GROUP BY run, complete"""

LATEST_RANKS = f"""
WITH {RUNS}
SELECT node, run, rank, lead(rank) OVER latest_first AS previous_rank,
    count(*) OVER (PARTITION BY node) AS n_runs
FROM run_ranks JOIN finished USING (run)
WINDOW latest_first AS (PARTITION BY node ORDER BY age)
QUALIFY row_number() OVER latest_first = 1"""
