"""Tests for atomic, idempotent writes to versioned and partitioned tables."""

from __future__ import annotations

import pytest

from linkrank.sources import versioned
from linkrank.sources.versioned import PartitionedTable, VersionedTable
from tests.support import assert_same_rows, create_df, stop_before_commit

SCHEMA = "key STRING, amount INT"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a [table]"), SCHEMA, keys=["key"])


def test_table_is_empty_before_first_commit(table):
    assert table.latest_version() is None
    assert table.read().columns == ["key", "amount"]
    assert_same_rows(table.read(), [])


def test_upsert_replaces_rows_by_key_and_preserves_older_versions(spark, table):
    table.replace(create_df(spark, [("a", 1), ("b", 2)], SCHEMA))
    table.upsert(create_df(spark, [("b", 3), ("c", 4)], SCHEMA))
    table.upsert(create_df(spark, [("c", None)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 3), ("c", None)])
    assert_same_rows(table.read(1), [("a", 1), ("b", 3), ("c", 4)])


def test_writing_existing_version_is_noop(spark, table):
    table.upsert(create_df(spark, [("a", 1)], SCHEMA), version=1)
    table.upsert(create_df(spark, [("a", 2)], SCHEMA), version=1)
    assert_same_rows(table.read(), [("a", 1)])


def test_uncommitted_version_is_not_visible(spark, table):
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    with stop_before_commit("0000000001"):
        table.replace(create_df(spark, [("lost", 2)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(create_df(spark, [("b", 3)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_pending_upserts_are_compacted_into_full_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 2)
    for i in range(4):
        table.upsert(create_df(spark, [("same", i), (f"new{i}", i)], SCHEMA))
    assert all("0000000003-full" in path for path in table.read().inputFiles())
    assert_same_rows(table.read(), [("same", 3), *((f"new{i}", i) for i in range(4))])


def test_appends_are_compacted_without_rewriting_large_base_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 2)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(spark.range(50_000).selectExpr("string(id) AS key", "-1 AS amount"))
    for i in range(9):
        table.append(create_df(spark, [("new", i)], SCHEMA))
    version_folders = sorted(
        {path.split("/")[-2] for path in table.read().inputFiles()}
    )
    assert len(version_folders) <= 3 and version_folders[0].startswith(
        "0000000000-full"
    )
    assert_same_rows(table.read().filter("amount >= 0"), [("new", i) for i in range(9)])
    assert table.read(4).count() == 50_004


def test_key_lookup_prunes_unneeded_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keys=["key"], bucketed=True)
    table.replace(create_df(spark, [(str(i), i) for i in range(100)], SCHEMA))
    table.upsert(create_df(spark, [("7", -7), ("8", -8)], SCHEMA))
    lookup_keys_df = create_df(spark, [("7",), ("9",)], "key STRING")
    required_buckets = {
        f"_bucket={row[0]}"
        for row in lookup_keys_df.selectExpr("pmod(hash(key), 8)").collect()
    }
    for path in tmp_path.glob("*/_bucket=*/*.parquet"):
        if path.parent.name not in required_buckets:
            # Corrupt the file so the read fails if this bucket is not pruned.
            path.write_bytes(b"not a Parquet file")
    assert_same_rows(table.read_around(lookup_keys_df), [("7", -7), ("9", 9)])


def test_overwrites_only_specified_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "key")
    rows = [("007", 1), ("a b=%", 2), ("gone", 3)]
    table.replace_partitions(["007", "a b=%", "gone"], create_df(spark, rows, SCHEMA))
    table.replace_partitions(
        ["a b=%", "gone"], create_df(spark, [("a b=%", 4)], SCHEMA)
    )
    assert_same_rows(table.read(), [("007", 1), ("a b=%", 4)])
