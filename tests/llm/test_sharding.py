"""Tests that single-stage and multi-stage shuffles route packed records to their shards intact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm.arrays import assign_shards
from linkrank.llm.sharding import BLOCKS_SCHEMA, Sharding
from linkrank.llm.workers import prepare_workers


@pytest.mark.parametrize("max_fan_out", [4, 100])
def test_routes_each_record_to_its_shard_exactly_once(spark, max_fan_out):
    sharding = Sharding(50, max_fan_out)

    def partition_batches(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield sharding.deal(ids, [ids, ids**5], pa.array(ids).cast(pa.string()))
            yield sharding.deal(ids, [ids, ids**5, ids * 0])

    def unpack_blocks(shard, blocks):
        for numeric_columns, strings in blocks:
            ids, powers = numeric_columns[:2].view(np.int64)
            texts = (pa.nulls(len(ids)) if strings is None else strings).cast(
                pa.string()
            )
            yield pa.record_batch(
                [np.full_like(ids, shard), ids, powers, texts], list("abcd")
            )

    prepare_workers(spark)
    blocks_df = spark.range(-900, 900, 1, 3).mapInArrow(
        partition_batches, BLOCKS_SCHEMA
    )
    ids = np.arange(-900, 900)
    assert blocks_df.count() <= 3 * 2 * max_fan_out
    actual = sharding.apply(
        blocks_df, unpack_blocks, "a BIGINT, b BIGINT, c BIGINT, d STRING"
    ).collect()
    shard_assignments = zip(assign_shards(ids, 50).tolist(), ids.tolist())
    expected = [
        (shard, i, i**5, text)
        for shard, i in shard_assignments
        for text in (str(i), None)
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
