"""Exact deduplication by tree aggregation of sorted digest runs, using only DataFrame operations.

Digests are first partitioned into ``fan_in ** levels`` runs. At each level, groups of ``fan_in``
partitions whose ids differ in one digit exchange their runs, and each merges one share of the
digest space. Each digest is thus reduced along its own binomial tree, partitions do not grow, and
a merge step sees at most ``fan_in`` entries per digest regardless of the number of duplicates.
Document text is never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from linkrank.llm.rows import WHITE_SPACE, select_unique_rows, text_key, text_or_empty
from linkrank.plans.settings import shuffle_partitions
from linkrank.plans.skew import salted_join
from linkrank.plans.storage import write_scratch_table


def find_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITE_SPACE, max_fan_in: int = 16
) -> DataFrame:
    """Group documents whose text is identical after removing ``ignored_chars``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, text_key`` for every row. Each group
    keeps the text with the most code points, breaking ties by smallest id (nulls last). Null text
    is treated as empty, and exactly one copy of identical rows is kept. Other columns are ignored.
    """
    if max_fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    entries = write_scratch_table(_digest_entries(docs, ignored_chars))
    groups = _tree_aggregate_digests(
        entries, shuffle_partitions(docs.sparkSession), max_fan_in
    )
    return salted_join(entries, groups, "identity", "claim.serial").select(
        "claim.doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.serial") == col("best.serial")).alias("kept"),
        lower(F.hex("identity.digest")).alias("text_sha256"),
        "claim.text_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITE_SPACE
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns."""
    return select_unique_rows(
        docs, find_exact_duplicates(docs, ignored_chars).filter("kept")
    )


def _digest_entries(docs: DataFrame, ignored_chars: str) -> DataFrame:
    """Return each row's deduplication key (``identity``) and sort key (``claim``).

    The row with the smallest sort key is kept. To guard against digest collisions, every merge
    also compares the text's size and an independent checksum.
    """
    normalized_text = reduce(
        lambda text, char: replace(text, lit(char)), ignored_chars, text_or_empty()
    )
    sort_key = struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        text_key(),
        monotonically_increasing_id().alias("serial"),
    )
    dedup_key = struct(
        unhex(sha2("normal", 256)).alias("digest"),
        octet_length("normal").alias("size"),
        xxhash64("normal").alias("checksum"),
    )
    normalized_docs = docs.select(
        normalized_text.alias("normal"), sort_key.alias("claim")
    )
    return normalized_docs.select(dedup_key.alias("identity"), "claim")


def _tree_aggregate_digests(
    entries: DataFrame, partitions: int, max_fan_in: int
) -> DataFrame:
    """Return ``identity, best, group_size`` for each distinct text."""
    levels = max(1, math.ceil(math.log(partitions, max_fan_in)))
    fan_in = next(k for k in range(2, max_fan_in + 1) if k**levels >= partitions)
    n_runs = fan_in**levels

    def merge_runs(runs: DataFrame, partition_id: Column) -> DataFrame:
        return (
            runs.withColumn("run", partition_id.cast("int"))
            .repartitionById(n_runs, "run")
            .sortWithinPartitions("run", "identity")
            .groupBy("run", "identity")
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )

    singletons = entries.select(
        "identity", col("claim").alias("best"), lit(1).alias("group_size")
    )
    runs = merge_runs(singletons, pmod(xxhash64("best.serial"), lit(n_runs)))
    digest_prefix = conv(F.hex(substring("identity.digest", 1, 4)), 16, 10).cast(
        "bigint"
    )
    for level in range(1, levels + 1):
        span = fan_in**level
        runs = merge_runs(runs, col("run") - col("run") % span + digest_prefix % span)
    return runs.drop("run")
