"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key place score kept n_tokens ids spans cell weight label text_key _salt"
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_sample_folder(scale: str = "sf0.001") -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(f"{get_sample_folder(scale)}/{table}.parquet").to_pylist()


def query_sample_table(query: str, table: str, scale: str = "sf0.001") -> list[tuple]:
    """Run a SQL query on a sample table in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{get_sample_folder(scale)}/{table}.parquet"
        ).create_view(table)
        return sorted(connection.sql(query).fetchall())


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, following the operators' tokenization rules."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Return random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def make_near_duplicate(rng: random.Random, words: Sequence[str], n_edits: int) -> str:
    """Return a near-duplicate text with some words replaced, inserted or deleted."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, and duplicate ids and rows."""
    rng = random.Random(1)
    passage = " ".join(random_words(rng, 60))
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\x0b\x0c", "de", None),
        (4, "one", "en", "b"),
        (5, "ONE", "en", "b"),
        (6, "Größe É é   😀 \x00 \x1c 中文", "zh", "b"),
        (7, " ".join(random_words(rng, 120_000)), "en", "a"),
        (8, "x" * 300_000, "en", "a"),
        (9, passage, "en", "c"),
        (9, passage, "en", "c"),
        (10, " ".join(random_words(rng, 50)), "en", "c"),
        (10, " ".join(random_words(rng, 50)), "fr", "c"),
        (None, " ".join(random_words(rng, 50)), "en", "a"),
        (None, None, None, None),
        (-(2**63), passage.replace(" ", "\n "), "en", "a"),
        (2**63 - 1, "a " * 500, "en", "a"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples of id, text, and optionally language and source."""
    records = [dict(zip(DOCUMENT_COLUMNS, row)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(DOCUMENT_COLUMNS))
    return spark.createDataFrame(table).repartition(partitions, "doc_id")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's own columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES.split(), *names)}
    )


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}
