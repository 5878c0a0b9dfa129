"""Column expressions for sorting and formatting ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_replace, replace, when

from linkrank.functions.text import strip_first_and_last_char


def rank_desc(rank: str) -> Column:
    """Return a descending sort expression for a rank rounded to six decimal places.

    Floating-point sums vary slightly between runs, and that noise must not break ties. The 1e-10
    offset shifts values away from the rounding midpoints that ranks often fall on.
    """
    return expr(f"rint(({rank} + 1e-10) * 1e6)").desc()


def quote_node(node: Column) -> Column:
    """Quote and escape a node for the tuple dialect.

    Backslashes are escaped. Uses single quotes, or double quotes if the node contains ``'`` but
    no ``"``. If it contains both, each ``'`` is backslash-escaped.
    """
    escaped = replace(node, lit("\\"), lit("\\\\"))
    double_quoted = concat(lit('"'), escaped, lit('"'))
    single_quoted = concat(lit("'"), replace(escaped, lit("'"), lit("\\'")), lit("'"))
    return when(node.contains("'") & ~node.contains('"'), double_quoted).otherwise(
        single_quoted
    )


def unquote_node(quoted: Column | str) -> Column:
    """Remove the quoting and escaping applied by `quote_node`."""
    return regexp_replace(strip_first_and_last_char(quoted), r"\\([\\'])", "$1")


def compact_line(node: Column, rank: Column) -> Column:
    """Format a node and rank as ``(<url>,1.25)``, at full precision."""
    return concat(lit("("), node, lit(","), rank.cast("string"), lit(")"))


def tuple_line(node: Column, rank: Column) -> Column:
    """Format a node and rank as ``('<url>', 1.25)``, at full precision."""
    return concat(lit("("), quote_node(node), lit(", "), rank.cast("string"), lit(")"))


def format_rank_sentence(node: Column, rank: Column) -> Column:
    """Format a node and rank as ``<url> has rank: 1.25.``, at full precision."""
    return concat(node, lit(" has rank: "), rank.cast("string"), lit("."))
