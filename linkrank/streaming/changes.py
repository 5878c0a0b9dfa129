"""Streaming jobs over the link change feed. Late-arriving changes are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, window

from linkrank.functions.times import MICROS_PER_HOUR, period_start
from linkrank.jobs.dumps import EDGE_STATES_SCHEMA
from linkrank.operators.changes import (
    EDGE_KEY,
    build_initial_states,
    get_latest_changes,
    get_state_updates,
    filter_valid_changes,
)
from linkrank.operators.degrees import degrees
from linkrank.plans.concurrency import run_concurrently
from linkrank.plans.ordering import get_top_per_group
from linkrank.plans.storage import materialize
from linkrank.sources.versioned import VersionedTable
from linkrank.streaming.base import StreamJob, deduplicate_stream


def _apply_increments(
    current: DataFrame, increments: DataFrame, keys: list[str]
) -> DataFrame:
    """Return updated counts for the keys in ``increments``. Both inputs need the same columns."""
    combined = current.join(increments, keys, "left_semi").unionByName(increments)
    sum_exprs = [
        expr(f"sum({name}) AS {name}") for name in current.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*sum_exprs)


class LiveDegrees(StreamJob):
    """Incrementally maintains each page's in-degree and out-degree. A batch reads only the buckets
    containing its edges and upserts only the changed rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = "node STRING, in_degree BIGINT, out_degree BIGINT"
        self.states = VersionedTable(
            spark, f"{path}/states", EDGE_STATES_SCHEMA, EDGE_KEY, bucketed=True
        )
        self.degrees = VersionedTable(spark, f"{path}/degrees", schema, keys=["node"])

    def create(self, links: DataFrame) -> None:
        """Initialize the tables from a dump's ``src, dst`` links, unless already initialized."""
        self.states.replace(build_initial_states(links), version=0)
        self.degrees.replace(degrees(self.states.read(0)), version=0)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return get_latest_changes(batch_df)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        updates = materialize(
            get_state_updates(self.states.read_around(batch_df, version - 1), batch_df)
        )
        increments = degrees(updates.filter("step <> 0"), weight="step").drop(
            "self_loops"
        )

        def write_degrees() -> None:
            updated_degrees = _apply_increments(
                self.degrees.read(version - 1), materialize(increments), ["node"]
            )
            self.degrees.upsert(updated_degrees, version)

        run_concurrently(
            self.spark, lambda: self.states.upsert(updates, version), write_degrees
        )

    def read(self) -> DataFrame:
        return self.degrees.read().filter("in_degree > 0 OR out_degree > 0")


class HourlyChanges(StreamJob):
    """Counts additions, removals, source pages and late events per UTC hour of event time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = (
            "hour_start TIMESTAMP,"
            " n_added BIGINT, n_removed BIGINT, n_sources BIGINT, n_late BIGINT"
        )
        self.hours = VersionedTable(spark, f"{path}/hours", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Split each event into a change row and a source-page row, each deduplicated per hour.
        is_late = (
            f"unix_micros(published_at) - unix_micros(changed_at) > {MICROS_PER_HOUR}"
        )
        stack_expr = expr(
            f"stack(2, change_id, present, {is_late}, NULL, NULL, NULL, NULL, src)"
            " AS (change_id, present, late, src)"
        )
        hour_start = period_start("changed_at", 1).alias("hour_start")
        return deduplicate_stream(
            filter_valid_changes(stream_df).select(hour_start, stack_expr)
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        current = self.hours.read(version - 1)
        increments = batch_df.selectExpr(
            "hour_start",
            "int(present IS TRUE) AS n_added",
            "int(present IS FALSE) AS n_removed",
            "int(src IS NOT NULL) AS n_sources",
            "int(late IS TRUE) AS n_late",
        )
        # With one row per hour, the table is small enough to overwrite in full.
        hourly_counts = current.unionByName(increments).groupBy("hour_start").sum()
        self.hours.replace(hourly_counts.toDF(*current.columns), version)

    def read(self) -> DataFrame:
        return self.hours.read()


class TrendingTargets(StreamJob):
    """Maintains the top targets per sliding window, ranked by distinct pages adding a link."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        top_n: int = 10,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
    ) -> None:
        super().__init__(spark, path)
        self.count = top_n
        self.length = window_duration
        self.slide = slide_duration
        self._keys = ["window_start", "dst"]
        counts_schema = "window_start TIMESTAMP, dst STRING, n_sources BIGINT"
        leaders_schema = (
            "window_start TIMESTAMP, position BIGINT, dst STRING, n_sources BIGINT"
        )
        self.counts = VersionedTable(spark, f"{path}/counts", counts_schema, self._keys)
        self.leaders = VersionedTable(spark, f"{path}/leaders", leaders_schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        additions = filter_valid_changes(stream_df).filter("present")
        windowed = additions.select(
            window("changed_at", self.length, self.slide), *EDGE_KEY
        )
        return deduplicate_stream(
            windowed.selectExpr("window.start AS window_start", *EDGE_KEY)
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self._keys).agg(expr("count(*) AS n_sources"))

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        updated_counts = materialize(
            _apply_increments(self.counts.read(version - 1), batch_df, self._keys)
        )
        # Counts never decrease, so only the previous top N and the updated targets are candidates.
        candidates = (
            self.leaders.read(version - 1)
            .drop("position")
            .unionByName(updated_counts)
            .groupBy(*self._keys)
            .agg(expr("max(n_sources) AS n_sources"))
        )
        order_by = [desc("n_sources"), "dst"]
        top_targets = get_top_per_group(
            candidates, ["window_start"], order_by, self.count
        )
        run_concurrently(
            self.spark,
            lambda: self.counts.upsert(updated_counts, version),
            lambda: self.leaders.replace(top_targets, version),
        )

    def read(self) -> DataFrame:
        return self.leaders.read()
