"""Parse link dump lines: ``<subject> <predicate> <object> .`` is a link from subject to object.

Only the line format is checked. Tokens are kept verbatim, and those after the third are ignored.
The parsing functions read the line from ``value`` and preserve the other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit, shiftrightunsigned, xxhash64

from linkrank.functions.text import prevent_inlining, first_token, is_bracketed, tokens
from linkrank.operators.graph import LinkGraph
from linkrank.plans.skew import HotKeys

_LINE_KIND_SQL = """
    CASE WHEN get(_tokens, 0) IS NULL THEN 'blank'
         WHEN startswith(get(_tokens, 0), '#') THEN 'comment'
         WHEN size(_tokens) < 3 THEN 'short'
         ELSE 'triple' END
"""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``subject``, ``predicate``, ``object`` and ``kind``: blank, comment, short or triple."""
    return lines.withColumn("_tokens", prevent_inlining(tokens("value"))).selectExpr(
        "* EXCEPT (_tokens)",
        "get(_tokens, 0) AS subject",
        "get(_tokens, 1) AS predicate",
        "get(_tokens, 2) AS object",
        f"{_LINE_KIND_SQL} AS kind",
    )


def parse_triples(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines and keep only the triples. With ``strict``, a truncated line fails the job."""
    is_triple = "kind = 'triple'"
    if strict:
        is_triple = f"IF(kind = 'short', raise_error('broken dump line: ' || value), {is_triple})"
    return classify_lines(lines).filter(is_triple).drop("kind")


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-comment lines that have only one or two tokens."""
    return classify_lines(lines).filter("kind = 'short'").select(*lines.columns)


def to_edges(triples: DataFrame) -> DataFrame:
    """Project triples to ``src, dst`` edges, keeping duplicates."""
    return triples.selectExpr("subject AS src", "object AS dst")


def dump_links(lines: DataFrame) -> DataFrame:
    """Return one ``src, dst`` row per triple line."""
    return to_edges(parse_triples(lines))


def hot_sources(lines: DataFrame) -> HotKeys:
    """Detect hot source keys using only the first token of each line."""
    return HotKeys.find(lines.select(first_token("value").alias("src")), ["src"])


def dump_graph(lines: DataFrame) -> LinkGraph:
    """Build the link graph from a dump. The lines are scanned twice but parsed once."""
    return LinkGraph.build(dump_links(lines), hot_sources(lines))


def aggregate_edges(triples: DataFrame) -> DataFrame:
    """Return each edge with its line count and distinct predicate count."""
    return (
        triples.selectExpr("subject AS src", "object AS dst", "predicate")
        .groupBy("src", "dst")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count(DISTINCT predicate) AS n_predicates"),
        )
    )


def sample_sources(triples: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample a ``fraction`` of the sources by seeded hash and return all of their triples."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be between 0 and 1, not {fraction}")
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "subject"), 11) / float(
        2**53
    )
    return triples.filter(normalized_hash < fraction)


def build_quality_report(lines: DataFrame) -> DataFrame:
    """Count lines by kind, unbracketed targets, self-links and duplicates per ``file_name``.

    A triple is a duplicate unless it has the smallest ``line_id`` of its edge, so a file's
    duplicate count is its triple count minus its first occurrences.
    """
    classified = classify_lines(lines)
    is_triple = expr("kind = 'triple'")
    counts = classified.groupBy("file_name").agg(
        expr("count(*) AS n_lines"),
        expr("count_if(kind = 'blank') AS n_blank"),
        expr("count_if(kind = 'comment') AS n_comments"),
        expr("count_if(kind = 'short') AS n_short"),
        count_if(is_triple).alias("n_triples"),
        count_if(is_triple & ~is_bracketed("object")).alias("n_odd_targets"),
        count_if(is_triple & expr("subject = object")).alias("n_self_links"),
    )
    grouped_by_edge = classified.filter(is_triple).groupBy("subject", "object")
    first_occurrences = grouped_by_edge.agg(
        expr("min_by(file_name, line_id) AS file_name")
    )
    first_occurrence_counts = first_occurrences.groupBy("file_name").count()
    return counts.join(first_occurrence_counts, "file_name", "left").selectExpr(
        *counts.columns, "n_triples - coalesce(count, 0) AS n_repeats"
    )
