"""Partition arbitrarily large groups into bounded-size tiles for pairwise comparison.

Members with the same ``label`` are already known to match, so those with a group's dominant label
are never compared with each other. Only the remaining members are compared with the whole group.
The cost of a hot group of near-duplicates is therefore linear in its size rather than quadratic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, sort_array

from linkrank.plans.skew import salted_join


def assign_blocks(
    df: DataFrame, group_col: str, member_col: str, block_weight: int
) -> DataFrame:
    """Add ``block`` and ``n_partners`` to rows that have a ``weight`` and a ``label``.

    Each row must be compared with the first ``n_partners`` blocks of its group. A null label is
    never dominant. Groups with no weight outside the dominant label are dropped.
    """
    dominant_expr = "max(IF(label IS NULL, NULL, struct(weight, label)))"
    dominant_weight_expr = f"nvl({dominant_expr}.weight, 0)"
    block_counts = (
        df.groupBy(group_col, "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(group_col)
        .agg(
            expr(f"{dominant_expr}.label AS main"),
            expr(f"ceil({dominant_weight_expr} / {block_weight:d}) AS n_main"),
            expr(
                f"ceil((sum(weight) - {dominant_weight_expr}) / {block_weight:d}) AS n_stray"
            ),
        )
        .filter("n_stray > 0")
    )
    hash_expr = f"xxhash64({member_col}, 'block')"
    return salted_join(df, block_counts, group_col, member_col).selectExpr(
        *df.columns,
        f"IF(label = main, n_stray + pmod({hash_expr}, n_main), pmod({hash_expr}, n_stray)) AS block",
        "n_stray + IF(label = main, 0, n_main) AS n_partners",
    )


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row from `assign_blocks` to every ``tile`` (pair of blocks) it belongs to."""
    exploded = df.withColumn("partner", expr("explode(sequence(0, n_partners - 1))"))
    return exploded.withColumn("tile", sort_array(array("block", "partner")))
