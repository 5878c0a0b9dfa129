"""Common table expressions (CTEs) and helpers shared by the DuckDB reference queries."""

import string

WHITESPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

# Defines split_lines, triples and edges.
DUMP = r"""
split_lines AS (
    SELECT *, regexp_extract_all(coalesce(value, ''), '[^ \t\n\v\f\r]+') AS tokens FROM link_lines),
triples AS (
    SELECT line_id, file_name, tokens[1] AS src, tokens[2] AS predicate, tokens[3] AS dst
    FROM split_lines WHERE len(tokens) >= 3 AND NOT starts_with(tokens[1], '#')),
edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM triples)"""

# Defines edges.
CRAWL = """
edges AS MATERIALIZED (
    SELECT DISTINCT src_id AS src, dst_id AS dst FROM page_links WHERE dst_id IS NOT NULL)"""

# Defines nodes; depends on edges.
NODES = """
nodes AS MATERIALIZED (
    SELECT node, sum(is_in)::BIGINT AS in_degree, sum(1 - is_in)::BIGINT AS out_degree
    FROM (SELECT src AS node, 0 AS is_in FROM edges UNION ALL SELECT dst, 1 FROM edges)
    GROUP BY node)"""

# Defines changes.
CHANGES = """
changes AS (
    SELECT DISTINCT * FROM link_changes
    WHERE op IN ('add', 'remove')
      AND src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL)"""

# Defines changed_edges; depends on edges and changes.
CHANGED_EDGES = """
deciding AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
changed_edges AS MATERIALIZED (
    SELECT src, dst, changed_at FROM edges FULL JOIN deciding USING (src, dst)
    WHERE op IS DISTINCT FROM 'remove')"""

# Defines run_lines, readable, entries, run_ranks and finished.
RUNS = rf"""
trimmed AS (
    SELECT *, split_part(file_path, '/', 1) AS run, trim(value, {WHITESPACE}) AS line
    FROM rank_lines WHERE regexp_full_match(file_path, '[^/]+/[^/]+')),
shaped AS (
    SELECT *, len(string_split(line, chr(9))) = 2 AS tabbed,
        CASE WHEN tabbed THEN string_split(line, chr(9))
             WHEN regexp_full_match(line, '(?s)\(.*,.*\)')
             THEN [regexp_extract(line, '(?s)^\((.*),', 1), regexp_extract(line, ',([^,]*)\)$', 1)]
        END AS fields
    FROM trimmed),
run_lines AS (
    SELECT *, lower(trim(fields[2], ' ')) AS number,
        CASE WHEN regexp_full_match(number, '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)')
             THEN try_cast(number AS DOUBLE) END AS rank,
        regexp_full_match(fields[1], '(?s)''.*''|".*"') AS quoted,
        regexp_replace(if(quoted, fields[1][2:-2], fields[1]), '(?s)^<(.*)>$', '\1') AS node
    FROM shaped),
readable AS (
    SELECT line_id, run, if(tabbed, 'tab', if(quoted, 'tuple', 'compact')) AS dialect, node, rank
    FROM run_lines WHERE rank IS NOT NULL),
entries AS (SELECT run, node, rank FROM readable WHERE isfinite(rank)),
run_ranks AS MATERIALIZED (SELECT run, node, max(rank) AS rank FROM entries GROUP BY ALL),
finished AS (
    SELECT run, row_number() OVER (ORDER BY written_at DESC, run DESC) AS age
    FROM run_folders WHERE complete AND written_at IS NOT NULL)"""

# Defines submissions and timings.
TIMINGS = rf"""
submissions AS (
    SELECT line_id, entry.process, try_cast(entry.seconds AS DOUBLE) AS seconds,
        entry.failure <> '' AS failed
    FROM (SELECT line_id,
                 regexp_extract(trim(value, {WHITESPACE}),
                                '^(error for )?\(''([^'']+)'', (\d+\.?\d*|\.\d+)\)',
                                ['failure', 'process', 'seconds']) AS entry
          FROM run_log_lines)
    WHERE entry.process <> ''),
timings AS (
    SELECT line_id, process, regexp_replace(process, '^[84]-', '') AS label, seconds
    FROM submissions WHERE NOT failed)"""


def iterations(
    n_iterations: int,
    prefix: str = "r",
    edges: str = "edges",
    damping: float = 0.85,
    start: str = "1",
) -> str:
    """Build rank CTEs for each iteration, ``<prefix>0`` (initial) to ``<prefix><n_iterations>``."""
    ctes = [
        f"""{prefix}_links AS MATERIALIZED (
            SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM {edges})""",
        f"""{prefix}0 AS (
            SELECT src AS node, ({start})::DOUBLE AS rank
            FROM (SELECT DISTINCT src FROM {edges}))""",
    ]
    ctes += [
        f"""{prefix}{i + 1} AS MATERIALIZED (
            SELECT dst AS node, (1 - {damping}) + {damping} * sum(rank / out_degree) AS rank
            FROM {prefix}_links JOIN {prefix}{i} ON src = node GROUP BY dst)"""
        for i in range(n_iterations)
    ]
    return ",\n".join(ctes)


def all_iterations_sql(n_iterations: int) -> str:
    """Build the CTEs ``ranks`` (all iterations) and ``moved`` (L1 rank change per iteration)."""
    ranks_sql = " UNION ALL ".join(
        f"SELECT {i} AS round_no, * FROM r{i}" for i in range(n_iterations + 1)
    )
    return f"""{iterations(n_iterations)},
    ranks AS MATERIALIZED ({ranks_sql}),
    moved AS (
        SELECT round_no, sum(abs(coalesce(rank, 0) - coalesce(previous, 0))) AS total_change
        FROM ranks
        FULL JOIN (SELECT round_no + 1 AS round_no, node, rank AS previous FROM ranks)
        USING (round_no, node)
        WHERE round_no BETWEEN 1 AND {n_iterations} GROUP BY round_no)"""


def lower_ascii_sql(expr: str) -> str:
    """Return a SQL expression that lowercases ASCII letters only."""
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def host(node_col: str) -> str:
    """Return a SQL expression that extracts a node's lowercase host, or ``(none)`` if absent."""
    host_expr = lower_ascii_sql(
        f"regexp_extract({node_col}, '^<https?://([^/?#:>]*)', 1)"
    )
    return f"coalesce(nullif({host_expr}, ''), '(none)')"
