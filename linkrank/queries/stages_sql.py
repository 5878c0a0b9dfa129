"""DuckDB SQL equivalents of the queries in `linkrank.queries.stages`."""

from linkrank.queries.inputs_sql import DUMP, RUNS, iterations

# Text files have no null lines, and a trailing carriage return is part of the line terminator.
_NORMALIZED_VALUE_SQL = r"regexp_replace(coalesce(value, ''), '\r$', '') AS value"

DUMP_LINES = f"SELECT {_NORMALIZED_VALUE_SQL} FROM link_lines"

LINKS = f"WITH {DUMP} SELECT src, dst FROM triples"

SOURCE_NODES = f"WITH {DUMP} SELECT DISTINCT src AS node FROM edges"

OUT_DEGREES = f"WITH {DUMP} SELECT src, count(*) AS out_degree FROM edges GROUP BY src"

INITIAL_RANKS = f"WITH {DUMP}, {iterations(0)} SELECT * FROM r0"

FIRST_SHARES = f"""
WITH {DUMP}, {iterations(0)} SELECT src, dst AS node, 1 / out_degree AS share FROM r_links"""

FIRST_TOTALS = f"SELECT node, sum(share) AS total FROM ({FIRST_SHARES}) GROUP BY node"

FIRST_RANKS = f"WITH {DUMP}, {iterations(1)} SELECT * FROM r1"

RANKED_SOURCES = f"""
WITH {DUMP}, {iterations(1)}
SELECT DISTINCT src, out_degree, rank FROM r_links JOIN r1 ON src = node"""

RUN_LINES = f"WITH {RUNS} SELECT run, {_NORMALIZED_VALUE_SQL} FROM run_lines"
