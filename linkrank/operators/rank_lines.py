"""Parse the lines of rank files, regardless of which job wrote them.

The dialect is detected per line:

* compact: ``(<url>,1.25)``
* tuple: ``('<url>', 1.25)``
* tab: ``<url>``, one tab and ``1.25``

The parsing functions read the line from ``value`` and preserve the other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, substring, substring_index, when

from linkrank.functions.text import (
    prevent_inlining,
    is_quoted,
    trim_whitespace,
    strip_brackets,
    strip_quotes,
)

# Split parenthesised lines on the last comma, because URLs can also contain commas.
_FIELDS_SQL = r"""
    CASE WHEN contains(_line, '\t') AND size(split(_line, '\t')) = 2 THEN
           named_struct('tabbed', true,
                        'node', substring_index(_line, '\t', 1),
                        'rank', trim(substring_index(_line, '\t', -1)))
         WHEN startswith(_line, '(') AND endswith(_line, ')') AND _tail <> _line THEN
           named_struct('tabbed', false,
                        'node', substring(_line, 2, length(_line) - length(_tail) - 2),
                        'rank', trim(left(_tail, length(_tail) - 1)))
    END
"""

# A plain cast would also accept formats such as 1d or 0x1p3, and would reject -nan.
_RANK_SQL = r"""
    CASE WHEN _fields.rank RLIKE r'(?i)\A[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity)\z'
           THEN double(_fields.rank)
         WHEN _fields.rank RLIKE r'(?i)\A[+-]?nan\z' THEN double('NaN')
    END
"""


def filter_run_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines whose ``file_path`` has the form ``run/file`` and add a ``run`` column."""
    run_lines = lines.filter(col("file_path").rlike(r"\A[^/]+/[^/]+\z"))
    return run_lines.withColumn("run", substring_index("file_path", "/", 1))


def classify_rank_lines(lines: DataFrame) -> DataFrame:
    """Add ``dialect``, ``node``, ``rank`` and ``problem`` (blank, bad_shape, bad_number or null).

    Enclosing quotes and then angle brackets are stripped from the node; nothing is unescaped.
    """
    parsed = (
        lines.withColumn("_line", trim_whitespace("value"))
        .withColumn("_tail", substring_index("_line", ",", -1))
        .withColumn("_fields", prevent_inlining(expr(_FIELDS_SQL)))
        .withColumn("rank", prevent_inlining(expr(_RANK_SQL)))
        .withColumn("_unquoted", strip_quotes("_fields.node"))
    )
    dialect = when(col("_fields.tabbed"), "tab").when(
        is_quoted("_fields.node"), "tuple"
    )
    problem_sql = """
        CASE WHEN rank IS NOT NULL THEN NULL
             WHEN _fields IS NOT NULL THEN 'bad_number'
             WHEN _line <> '' THEN 'bad_shape'
             ELSE 'blank' END
    """
    return parsed.select(
        *lines.columns,
        dialect.otherwise("compact").alias("dialect"),
        strip_brackets("_unquoted").alias("node"),
        "rank",
        expr(problem_sql).alias("problem"),
    )


def parse_rank_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines with ``dialect``, ``node`` and ``rank``, which may be non-finite."""
    return classify_rank_lines(lines).filter("rank IS NOT NULL").drop("problem")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that fail to parse, with the rejection ``reason``."""
    rejected = classify_rank_lines(lines).filter("problem <> 'blank'")
    return rejected.selectExpr(*lines.columns, "problem AS reason")


def parse_finite_ranks(lines: DataFrame) -> DataFrame:
    """Return the valid lines whose rank is finite."""
    return parse_rank_lines(lines).filter("abs(rank) < double('infinity')")


def extract_named_ranks(ranks: DataFrame, prefix: str) -> DataFrame:
    """Filter to rows whose ``node`` starts with ``prefix`` and add the remainder as ``name``."""
    node = col("node")
    name = substring(node, len(prefix) + 1, length(node))
    return ranks.filter(node.startswith(prefix)).withColumn("name", name)
