"""Helpers for joining per-document results back to the input rows, preserving other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
)

from linkrank.operators.components import find_weak_components

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_key() -> Column:
    """Return a text hash that distinguishes rows with a duplicate or null ``doc_id``."""
    return F.hash(text_or_empty()).alias("text_key")


def count_corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to size their groups."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return a null-safe join key, ``key``, and a ``row`` struct containing all input columns."""
    return docs.select(
        struct("doc_id", text_key()).alias("key"), struct("*").alias("row")
    )


def select_unique_rows(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one unmodified row of ``docs`` for each ``doc_id, text_key`` in ``selected``.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    dedup_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    keys = selected.select(struct("doc_id", "text_key").alias("key"))
    return (
        to_keyed_rows(docs)
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .join(keys.hint("merge"), "key", "left_semi")
        .select("row.*")
    )


def with_components(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum id connected via ``src, dst`` edges, or the row's own id."""
    components = find_weak_components(edges).select(
        col("node").alias(id_column), "group_id"
    )
    joined = df.join(components, id_column, "left")
    return joined.withColumn("component_id", coalesce("group_id", id_column)).drop(
        "group_id"
    )
