"""Run a corpus query on a directory of Parquet tables and write the result as a new table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from linkrank.llm import queries
from linkrank.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.main_texts,
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.exact_copies,
        queries.near_copies,
        queries.repeated_passages,
        queries.similar_embeddings,
        queries.source_mix,
        queries.bpe_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected query."""
    parser = argparse.ArgumentParser(prog="linkrank.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
