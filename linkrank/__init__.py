"""Link analysis on Spark: compute PageRank over a link graph and analyze the results."""

from linkrank.operators.graph import LinkGraph
from linkrank.operators.pagerank import pagerank
from linkrank.operators.triples import dump_graph, dump_links
from linkrank.session import build_session
from linkrank.sources.text import read_lines

__all__ = [
    "LinkGraph",
    "build_session",
    "dump_graph",
    "dump_links",
    "pagerank",
    "read_lines",
]
