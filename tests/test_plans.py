"""Test skew joins, global ordering and checkpointing."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from linkrank.plans import ordering, storage
from linkrank.plans.concurrency import run_concurrently
from linkrank.plans.settings import TemporarySettings
from linkrank.plans.skew import HotKeys, salted_join, skew_join
from tests.support import (
    LARGE_SCALE_SETTINGS,
    LOW_HOT_KEY_THRESHOLD_SETTINGS,
    assert_same_rows,
    create_df,
    get_physical_plan,
)

_rng = random.Random(1)
ROWS = [
    (_rng.choice(["hot", "hot", "hot", "warm", None, f"rare{i}"]), i, _rng.randrange(4))
    for i in range(400)
]
SCHEMA = "key STRING, id INT, amount INT"


def group_rows_by_key():
    return [[row for row in ROWS if row[0] == key] for key in {row[0] for row in ROWS}]


@pytest.mark.parametrize(
    "settings", [LOW_HOT_KEY_THRESHOLD_SETTINGS, LARGE_SCALE_SETTINGS]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how, settings):
    df = create_df(spark, ROWS, SCHEMA)
    lookup = create_df(
        spark, [("hot", 1), ("hot", 2), ("rare7", 3), (None, 4)], "key STRING, tag INT"
    )
    expected = df.join(lookup, "key", how).collect()
    with settings.applied_to(spark):
        assert_same_rows(skew_join(df, lookup, ["key"], how), expected)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = create_df(spark, ROWS, SCHEMA)
    lookup = create_df(spark, [("hot", 1)], "key STRING, tag INT")
    joined = storage.checkpoint_partitioned(
        salted_join(df, lookup, "key", "id", "left")
    )
    assert_same_rows(joined, df.join(lookup, "key", "left").collect())
    assert (
        max(Counter(joined.select(spark_partition_id()).collect()).values())
        < len(ROWS) / 4
    )


@pytest.mark.usefixtures("cluster_sized")
def test_all_hot_keys_are_salted_without_broadcast(spark):
    df = spark.range(600_000).selectExpr("id % 120000 AS key", "id")
    hot_keys = HotKeys.find(df, ["key"])
    assert (
        hot_keys.replicate(spark.range(130_000).toDF("key"), ["key"]).count()
        == 3 * 120_000 + 10_000
    )
    with TemporarySettings({"spark.sql.autoBroadcastJoinThreshold": "-1"}).applied_to(
        spark
    ):
        assert "Broadcast" not in get_physical_plan(hot_keys.split(df, ["key"]))


@pytest.mark.usefixtures("cluster_sized")
def test_skew_join_matches_int_and_bigint_keys(spark):
    df = create_df(spark, [(7, i) for i in range(50)], "key INT, id INT")
    lookup = create_df(spark, [(7,), (2**40,)], "key BIGINT")
    assert skew_join(df, lookup, ["key"]).count() == 50


@pytest.mark.usefixtures("cluster_sized")
def test_hot_key_salt_buckets_have_bounded_size(spark):
    df = create_df(spark, ROWS, SCHEMA)
    salted_keys = (
        HotKeys.find(df, ["key"]).split(df, ["key"]).select("key", "piece").collect()
    )
    assert len(salted_keys) == len(ROWS)
    assert max(Counter(salted_keys).values()) < 30


def test_lookup_is_broadcast_only_when_row_count_is_small(spark):
    df = create_df(spark, ROWS, SCHEMA)
    with TemporarySettings({"spark.sql.autoBroadcastJoinThreshold": "-1"}).applied_to(
        spark
    ):
        small_plan, large_plan, unknown_size_plan = (
            get_physical_plan(skew_join(df, df.select("id"), ["id"], lookup_rows=count))
            for count in (400, 10**9, None)
        )
    assert "Broadcast" in small_plan
    assert "Broadcast" not in large_plan + unknown_size_plan


def test_positions_follow_global_order_without_single_partition(spark):
    numbered = ordering.with_position(
        create_df(spark, ROWS, SCHEMA), [desc("amount"), "id"]
    )
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[1]))
    assert "SinglePartition" not in get_physical_plan(numbered)
    assert_same_rows(
        numbered,
        [(*row, position) for position, row in enumerate(sorted_rows, start=1)],
    )


def test_running_totals_accumulate_across_slices(spark):
    window = ordering.SlicedWindow.over(create_df(spark, ROWS, SCHEMA), ["key"], ["id"])
    expected = []
    for group in group_rows_by_key():
        sums = list(accumulate(amount for _, _, amount in group))
        expected += [
            (*row, running, sums[-1]) for row, running in zip(group, sums, strict=True)
        ]
    totals = window.running_totals(amount="amount")
    assert_same_rows(totals, expected)
    assert (
        max(Counter(totals.select(spark_partition_id()).collect()).values())
        < len(ROWS) / 4
    )


def test_changes_are_detected_across_slices(spark):
    window = ordering.SlicedWindow.over(create_df(spark, ROWS, SCHEMA), ["key"], ["id"])
    expected = []
    for group in group_rows_by_key():
        run_starts = [next(run) for _, run in groupby(group, key=lambda row: row[2])]
        expected += run_starts[1:] if run_starts[0][2] == 0 else run_starts
    changed = window.where_changed("amount", initial=0)
    assert_same_rows(changed.rows.select("key", "id", "amount"), expected)


def test_medians_are_exact(spark):
    medians = ordering.compute_exact_medians(
        create_df(spark, ROWS, SCHEMA), ["key"], "id"
    )
    expected = [
        (g[0][0], len(g), float(statistics.median(row[1] for row in g)))
        for g in group_rows_by_key()
    ]
    assert_same_rows(medians, expected)


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_rows = ordering.get_top_per_group(
        create_df(spark, ROWS, SCHEMA), ["key"], ["id"], 2
    )
    assert "Partial" in get_physical_plan(top_rows).split("Exchange")[1]
    assert_same_rows(
        top_rows,
        [
            (*row, i + 1)
            for group in group_rows_by_key()
            for i, row in enumerate(group[:2])
        ],
    )


def test_checkpoint_writes_files_and_preserves_partitioning(spark):
    original_conf = spark.conf.getAll
    counts = create_df(spark, ROWS, SCHEMA).groupBy("key").count()
    checkpointed, metrics = storage.checkpoint_with_metrics(counts, total="sum(count)")
    assert metrics == {"total": len(ROWS)}
    assert "Exchange" not in get_physical_plan(checkpointed.groupBy("key").sum())
    checkpoint_path = (
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert checkpoint_path.startswith(storage.get_shared_folder(spark))
    assert spark.conf.getAll == original_conf


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )


def test_temporary_settings_apply_until_outer_context_exits(spark):
    settings = TemporarySettings({"spark.linkrank.example": "on"})
    with pytest.raises(ZeroDivisionError), settings.applied_to(spark):
        with settings.applied_to(spark):
            pass
        assert spark.conf.get("spark.linkrank.example") == "on"
        raise ZeroDivisionError
    assert spark.conf.get("spark.linkrank.example", None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
