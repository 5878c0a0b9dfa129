"""Row numbers, running totals and medians without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from linkrank.plans.settings import shuffle_partitions
from linkrank.plans.storage import materialize

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"


def get_top_rows(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``; only those rows are numbered."""
    # A constant partition key avoids Spark's warning about an unpartitioned window.
    top_rows = (
        df.orderBy(*order).limit(limit).selectExpr("*", "explode(array(0)) AS _all")
    )
    return get_top_per_group(top_rows, ["_all"], order, limit).select(
        "position", *df.columns
    )


def get_top_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``position``.

    Spark also pushes a limit of up to 1,000 below the shuffle, so each task shuffles at most
    ``limit`` rows per group, regardless of the group's size.
    """
    position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    top_rows = df.withColumn("position", position).filter(f"position <= {limit:d}")
    return top_rows.withColumn("position", expr("bigint(position)"))


def with_position(df: DataFrame, order: Order) -> DataFrame:
    """Add ``position``, a global 1-based row number by ``order``, which should have few ties.

    Each task numbers one range partition, offset by the row counts of the preceding partitions.
    """
    partitioned = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order)
    numbered = materialize(
        partitioned.sortWithinPartitions(*order).selectExpr(
            "*",
            f"spark_partition_id() AS {_SLICE_COLUMN}",
            "monotonically_increasing_id() AS _row",
            "0 AS _all",
        )
    )
    # There is one row per partition, which bounds the size of both this window and the broadcast.
    cumulative_count_sql = (
        f"sum(size) OVER (PARTITION BY _all ORDER BY {_SLICE_COLUMN})"
    )
    offsets = (
        numbered.groupBy("_all", _SLICE_COLUMN)
        .agg(expr("count(*) AS size"), expr("max(_row) AS last_row"))
        .selectExpr(_SLICE_COLUMN, f"{cumulative_count_sql} - last_row AS _offset")
    )
    position = expr("_row + _offset AS position")
    return numbered.join(broadcast(offsets), _SLICE_COLUMN).select(
        *df.columns, position
    )


@dataclass(frozen=True)
class SlicedWindow:
    """An ordered window that scales to groups of any size.

    Rows are range-partitioned by group and order into evenly sized slices, so a large group spans
    many slices. A window function runs within each slice and is then adjusted with carry-over
    values from the group's other slices. Only the first and last group of a slice can span slices,
    so the broadcast carry-over table has at most two rows per shuffle partition.
    """

    rows: DataFrame
    groups: tuple[str, ...]
    order: tuple[Column | str, ...]

    @classmethod
    def over(
        cls, df: DataFrame, group_keys: Sequence[str], order: Order
    ) -> SlicedWindow:
        """Range-partition ``df`` into slices; ``order`` must not have ties within a group."""
        partitioned = df.repartitionByRange(
            shuffle_partitions(df.sparkSession), *group_keys, *order
        )
        sliced = materialize(
            partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        return cls(sliced, tuple(group_keys), tuple(order))

    def running_totals(self, **expressions: str) -> DataFrame:
        """For each named SQL expression, add ``running_<name>``, its cumulative sum including the
        current row, and ``total_<name>``, its sum over the row's group."""
        across_slices = Window.partitionBy(*self.groups).orderBy(_SLICE_COLUMN)
        preceding_slices = across_slices.rowsBetween(Window.unboundedPreceding, -1)
        all_slices = across_slices.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = self._inside_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        slice_aggs = []
        carryover_columns = []
        total_columns = []
        for name, expression in expressions.items():
            sum_expr = expr(f"sum({expression})")
            slice_aggs.append(sum_expr.alias(f"_own_{name}"))
            carryover_columns.append(
                F.sum(f"_own_{name}").over(preceding_slices).alias(f"_before_{name}")
            )
            carryover_columns.append(
                F.sum(f"_own_{name}").over(all_slices).alias(f"_all_{name}")
            )
            running_total = sum_expr.over(running_window) + expr(
                f"coalesce(_before_{name}, 0)"
            )
            total_columns.append(running_total.alias(f"running_{name}"))
            total_columns.append(
                coalesce(f"_all_{name}", sum_expr.over(full_window)).alias(
                    f"total_{name}"
                )
            )

        carryover = self._per_slice(*slice_aggs).select(
            _SLICE_COLUMN, *self.groups, *carryover_columns
        )
        return (
            self._with_carried(carryover)
            .select(*self.rows.columns, *total_columns)
            .drop(_SLICE_COLUMN)
        )

    def where_changed(self, column: str, initial: object) -> SlicedWindow:
        """Keep the rows whose ``column`` differs from the previous row, or from ``initial`` for the
        first row of a group. The order must be ascending and ``column`` must not be null.
        """
        across_slices = Window.partitionBy(*self.groups).orderBy(_SLICE_COLUMN)
        carryover = (
            self._per_slice(max_by(column, struct(*self.order)).alias("own"))
            .withColumn("_before", lag("own").over(across_slices))
            .drop("own")
        )
        previous_value = coalesce(
            lag(column).over(self._inside_slice()), "_before", lit(initial)
        )
        changed = self._with_carried(carryover).withColumn("_before", previous_value)
        changed = changed.filter(col(column) != col("_before")).drop("_before")
        return replace(self, rows=materialize(changed))

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, *self.groups).orderBy(*self.order)

    def _per_slice(self, *aggs: Column) -> DataFrame:
        """Aggregate by slice and group, keeping only the groups that span multiple slices."""
        return (
            self.rows.groupBy(_SLICE_COLUMN, *self.groups)
            .agg(*aggs)
            .withColumn("_slices", count("*").over(Window.partitionBy(*self.groups)))
            .filter("_slices > 1")
            .drop("_slices")
        )

    def _with_carried(self, carryover: DataFrame) -> DataFrame:
        # Joining on a struct lets null group keys match.
        join_key = struct(_SLICE_COLUMN, *self.groups)
        carryover = carryover.withColumn("_key", join_key).drop(
            _SLICE_COLUMN, *self.groups
        )
        partitioned = self.rows.repartitionById(
            shuffle_partitions(self.rows.sparkSession), _SLICE_COLUMN
        )
        joined = partitioned.withColumn("_key", join_key).join(
            broadcast(carryover), "_key", "left"
        )
        return joined.drop("_key")


def compute_value_positions(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    descending: bool = False,
) -> DataFrame:
    """Return the ``first`` and ``last`` position of each distinct value of ``value_column`` within
    its sorted group, and the group's ``total`` row count."""
    counts = df.groupBy(*group_keys, value_column).count()
    order = [desc(value_column) if descending else value_column]
    totals = SlicedWindow.over(counts, group_keys, order).running_totals(rows="count")
    return totals.selectExpr(
        *group_keys,
        value_column,
        "running_rows - count + 1 AS first",
        "running_rows AS last",
        "total_rows AS total",
    )


def compute_exact_medians(
    df: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's ``count`` of non-null values and their exact ``median``."""

    def value_at_sql(position: str) -> str:
        return f"max(IF({position} BETWEEN first AND last, {value_column}, NULL))"

    lower = value_at_sql("(total + 1) DIV 2")
    upper = value_at_sql("total DIV 2 + 1")
    return (
        compute_value_positions(
            df.filter(isnotnull(value_column)), group_keys, value_column
        )
        .groupBy(*group_keys)
        .agg(expr("max(total) AS count"), expr(f"({lower} + {upper}) / 2 AS median"))
    )
