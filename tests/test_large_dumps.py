"""Test the optimizations for large text dumps and that they preserve all lines and ranks."""

from __future__ import annotations

import bz2
import hashlib

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from linkrank.jobs import ranking
from linkrank.operators import numbering
from linkrank.plans.settings import TemporarySettings
from linkrank.sources.archive import restore_lines
from linkrank.sources.text import read_lines, read_ranks, write_ranks
from tests import brute_force
from tests.support import assert_same_rows, create_df, measure_shuffle_bytes

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Long, hard-to-compress synthetic URIs, and a synthetic dump of links between them.
PAGE_URIS = [
    f"<u:{hashlib.shake_128(str(page).encode()).hexdigest(100)}>" for page in range(401)
]
LINKS = [(PAGE_URIS[i % 397], PAGE_URIS[i * i * i % 401]) for i in range(4_000)]
LINES = [f"{src} <p:link> {dst} ." for src, dst in LINKS]


@pytest.fixture
def dump(tmp_path):
    """Write the synthetic dump, a quarter as plain text and the rest as bzip2."""
    folder = tmp_path / "dump"
    folder.mkdir()
    (folder / "a.nt").write_text("\n".join(LINES[:1_000]))
    (folder / "b.nt.bz2").write_bytes(
        bz2.compress("\n".join(LINES[1_000:]).encode(), 1)
    )
    return str(folder)


def test_restored_lines_are_standard_bzip2_in_small_blocks(spark, tmp_path):
    values = [*LINES, None, "", "zero\0byte\0", "\U0001f600 "]
    lines = create_df(spark, enumerate(values), "line_id BIGINT, value STRING")
    with TemporarySettings({ARROW_BATCH_SIZE_KEY: "99"}).applied_to(spark):
        path = restore_lines(lines, str(tmp_path / "packed"), "bzip2")
    compressed_parts = [
        part.read_bytes() for part in (tmp_path / "packed").glob("part-*")
    ]
    assert {content[:4] for content in compressed_parts} == {b"BZh1"}
    expected = sorted(value or "" for value in values)
    assert (
        sorted(bz2.decompress(b"".join(compressed_parts)).decode().splitlines())
        == expected
    )
    for split_size in ("128m", "50k", "9k"):
        with TemporarySettings({MAX_PARTITION_BYTES_KEY: split_size}).applied_to(spark):
            assert (
                sorted(row.value for row in read_lines(spark, path).collect())
                == expected
            )


@pytest.mark.parametrize("partitions", [None, 16])
def test_rank_dump_does_not_shuffle_uris_per_iteration(
    spark, dump, tmp_path, partitions
):
    def run_job():
        ranking.rank_dump(spark, dump, 3, f"{tmp_path}/out", partitions=partitions)

    assert measure_shuffle_bytes(spark, run_job) < 1e6
    actual = read_ranks(spark, f"{tmp_path}/out").select("node", "rank")
    assert_same_rows(actual, brute_force.pagerank(set(LINKS), 3).items())


def test_uris_with_colliding_hashes_remain_distinct(spark, dump, tmp_path, monkeypatch):
    monkeypatch.setattr(numbering, "number_of", lambda uri: xxhash64(uri) % 100)
    ranking.rank_dump(spark, dump, 2, f"{tmp_path}/out")
    actual = read_ranks(spark, f"{tmp_path}/out").select("node", "rank")
    assert_same_rows(actual, brute_force.pagerank(set(LINKS), 2).items())


def test_encoding_preserves_all_links_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(numbering, "STRETCH_BYTES", 100_000)
    links = create_df(spark, LINKS, ranking.LINKS_SCHEMA)
    with TemporarySettings({ARROW_BATCH_SIZE_KEY: "70"}).applied_to(spark):
        encoded = numbering.EncodedLinks.build(links)
    uri_by_id = dict(encoded.addresses.collect())
    assert_same_rows(
        [(uri_by_id[src], uri_by_id[dst]) for src, dst in encoded.links.collect()],
        LINKS,
    )


def test_variant_summary_breaks_rounded_rank_ties_by_node(spark, tmp_path):
    ranks = [
        ("<u:Z>", 2.0000004),
        ("<u:O'Hare>", 1.9999996),
        ("<u:A>", 1.9999994),
        ("<u:B>", 1.0),
    ]
    for run, (dialect, _) in ranking.VARIANTS.items():
        write_ranks(
            create_df(spark, ranks, ranking.RANKS_SCHEMA), str(tmp_path / run), dialect
        )
    expected = [(run, 4, "u:O'Hare", 1.9999996) for run in ranking.VARIANTS]
    assert_same_rows(ranking._summarise_variants(spark, str(tmp_path)), expected)


def test_decompressed_splits_are_not_much_larger_than_plain_splits(spark, tmp_path):
    # Synthetic 100-byte lines with the compression ratio of a real dump.
    lines = [
        f"<u:{i // 5:039}> <p:link> <u:{i * i % 9973:040}> .\n" for i in range(40_000)
    ]
    (tmp_path / "a.nt").write_text("".join(lines[:10_000]))
    (tmp_path / "b.nt.bz2").write_bytes(
        bz2.compress("".join(lines[10_000:]).encode(), 1)
    )
    with TemporarySettings({MAX_PARTITION_BYTES_KEY: "400k"}).applied_to(spark):
        links = ranking.read_links(spark, str(tmp_path))
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "400k"
    partition_sizes = [
        row["count"] for row in links.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 10_000
