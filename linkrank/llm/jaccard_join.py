"""An exact Jaccard self-join on word shingles, using prefix filtering on parity sketches.

1. Sketch each document per size band (see `parity_sketches`). Documents that share a sketch block
   form a *bucket*.
2. Keep each document only in the buckets of its rarest blocks, as many as the pigeonhole principle
   requires. This prevents boilerplate from making unrelated documents candidates.
3. Compare buckets with the same minimum id, the *pivot*, as one neighbourhood, so a text is
   shuffled once per pivot instead of once per block. Split large neighbourhoods into tiles.
4. In each tile, filter by Hamming distance, verify, and emit a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, desc, inline, struct

from linkrank.llm import arrays
from linkrank.llm.parity_sketches import (
    BandSketches,
    ShingleSets,
    SimilarityConfig,
    merge_linked_labels,
)
from linkrank.llm.rows import (
    select_unique_rows,
    text_key,
    text_or_empty,
    with_components,
)
from linkrank.llm.sharding import BLOCKS_SCHEMA, Block, Sharding
from linkrank.llm.tiles import replicate_to_tiles, assign_blocks
from linkrank.llm.words import iter_text_slices
from linkrank.llm.workers import prepare_workers, release_memory
from linkrank.plans.skew import salted_join
from linkrank.plans.storage import write_scratch_table

_KEYS_PER_BATCH = 1_000_000

# Fixed per-document weight added to its shingle count; this bounds the number of rows per tile.
_ROW_WEIGHT = 2_000

# Approximate number of members, besides the pivot, replicated to all tiles of a large neighbourhood.
_MAX_EXTERNAL_MEMBERS = 8

_PROFILES_SCHEMA = (
    "doc_id BIGINT, text_key INT, n_shingles BIGINT, digest BINARY,"
    " sketches ARRAY<STRUCT<band BIGINT, spare BIGINT>>"
)
_MEMBERSHIP_COLUMNS = ("doc_id", "crowd", "band", "bucket", "frequency", "n_keys")


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, text_key`` for every row.

    Each text is ASCII-lowercased and converted to a set of shingles; a text shorter than a shingle
    counts as one. Texts match at a Jaccard similarity of at least ``threshold``, and
    ``component_id`` is the minimum id in the connected component. There are no false negatives,
    and every match is verified against the actual words.

    Null and empty texts match nothing. Rows with the same id are treated as one document with the
    union of their matches. A row with a null id matches nothing and has a null component. Other
    columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    similarity = SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    texts = docs.select(
        col("doc_id").cast("bigint"), text_key(), text_or_empty().alias("text")
    )
    profiles = write_scratch_table(
        texts.mapInArrow(
            lambda batches: _build_profiles(batches, similarity), _PROFILES_SCHEMA
        )
    )

    # Deduplicate identical shingle sets: only the one with the minimum id (`original`) is compared.
    shingle_sets = profiles.where("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = shingle_sets.groupBy("digest").agg(
        F.min("doc_id").alias("original")
    )
    shingle_sets = write_scratch_table(
        salted_join(shingle_sets, canonical_ids, "digest", "doc_id").drop("digest")
    )
    duplicate_edges = shingle_sets.where("doc_id <> original").selectExpr(
        "doc_id AS src", "original AS dst"
    )

    texts = texts.where("doc_id IS NOT NULL")
    memberships = _find_shared_blocks(
        texts, similarity, shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0
    )
    buckets = write_scratch_table(
        _select_rarest_buckets(memberships, shingle_sets.where("doc_id = original"))
    )
    edges = _links(
        _build_neighbourhoods(buckets, texts, tile_shingles), similarity, tile_shingles
    )
    return with_components(profiles, "doc_id", edges.union(duplicate_edges)).select(
        "doc_id", "n_shingles", "component_id", "text_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each component, and deduplicate repeated rows."""
    components = find_jaccard_components(docs, shingle_words, threshold)
    return select_unique_rows(docs, components.where("doc_id <=> component_id"))


def _build_profiles(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for docs, shingle_sets, sketches in _sketch_batches(batches, similarity):
        hashes_per_doc = np.split(
            shingle_sets.hashes, np.cumsum(shingle_sets.sizes)[:-1]
        )
        bands = pa.StructArray.from_arrays(
            [sketches.band, sketches.spare], ["band", "spare"]
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text_key": docs["text_key"],
                "n_shingles": shingle_sets.sizes,
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in hashes_per_doc],
                "sketches": pa.ListArray.from_arrays(
                    arrays.lengths_to_offsets(sketches.n_bands), bands
                ),
            }
        )


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[pa.RecordBatch, ShingleSets, BandSketches]]:
    for batch in batches:
        release_memory()
        for row_slice in iter_text_slices(batch["text"]):
            shingle_sets = ShingleSets.of(batch["text"][row_slice], similarity.words)
            yield batch[row_slice], shingle_sets, BandSketches(shingle_sets, similarity)


def _find_shared_blocks(
    texts: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Self-join the sketches on their block keys and return the memberships of shared blocks.

    A bucket's id is the sum of its members' hashed ids, so blocks with the same members map to one
    bucket. To avoid hot keys, documents that share a block within a task are shuffled as a single
    group (``crowd``). Each row maps a document or a group to a bucket, or a document to a group.
    """
    sharding = Sharding.of(texts.sparkSession, n_shingles / 2 / _KEYS_PER_BATCH)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, doc_ids = [], []
        for docs, _, sketches in _sketch_batches(batches, similarity):
            batch_keys, doc_indices = sketches.keys()
            keys.append(batch_keys)
            doc_ids.append(docs["doc_id"].to_numpy().view(np.uint64)[doc_indices])
            if sum(map(len, keys)) >= _KEYS_PER_BATCH:
                yield from _build_postings(
                    np.concatenate(keys), np.concatenate(doc_ids), sharding
                )
                keys, doc_ids = [], []
        if keys:
            yield from _build_postings(
                np.concatenate(keys), np.concatenate(doc_ids), sharding
            )

    # Sort for determinism, so that a retried task produces the same groups.
    postings = texts.sortWithinPartitions("doc_id", "text_key").mapInArrow(
        emit_postings, BLOCKS_SCHEMA
    )
    schema = ", ".join(f"{name} BIGINT" for name in _MEMBERSHIP_COLUMNS)
    return write_scratch_table(sharding.apply(postings, _join_postings, schema))


def _build_postings(
    keys: np.ndarray, doc_ids: np.ndarray, sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of (key, document or group id, count) and (group id, document id) records."""
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    doc_ids = doc_ids[sort_indices]
    run_starts = arrays.find_run_starts(keys)
    counts = np.diff(run_starts, append=len(keys))
    group_ids = np.add.reduceat(arrays.mix64(doc_ids), run_starts)
    owner_ids = np.where(counts > 1, group_ids, doc_ids[run_starts])
    for runs in (
        np.flatnonzero(counts == 1),
        shared_runs := np.flatnonzero(counts > 1),
    ):
        run_keys = keys[run_starts[runs]]
        yield sharding.deal(run_keys, [run_keys, owner_ids[runs], counts[runs]])

    shared_runs = shared_runs[np.unique(group_ids[shared_runs], return_index=True)[1]]
    member_group_ids = np.repeat(group_ids[shared_runs], counts[shared_runs])
    member_ids = doc_ids[
        arrays.concat_ranges(run_starts[shared_runs], counts[shared_runs])
    ]
    yield sharding.deal(member_group_ids, [member_group_ids, member_ids])


def _join_postings(shard: int, blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    blocks_by_width = {width: [np.zeros((width, 0), np.uint64)] for width in (2, 3)}
    for block, _ in blocks:
        blocks_by_width[len(block)].append(block)
    group_ids, member_ids = np.concatenate(blocks_by_width.pop(2), axis=1)
    yield _build_membership_batch(doc_id=member_ids, crowd=group_ids)

    postings = np.concatenate(blocks_by_width.pop(3), axis=1)
    keys, owner_ids, counts = postings.take(np.argsort(postings[0]), axis=1)
    run_starts = arrays.find_run_starts(keys)
    run_lengths = np.diff(run_starts, append=len(keys))
    frequency = np.repeat(np.add.reduceat(counts, run_starts), run_lengths)
    owner_hashes = np.where(counts > 1, owner_ids, arrays.mix64(owner_ids))
    bucket_ids = np.repeat(np.add.reduceat(owner_hashes, run_starts), run_lengths)
    for owner_col, mask in (
        ("doc_id", (counts == 1) & (frequency > 1)),
        ("crowd", counts > 1),
    ):
        memberships = {
            owner_col: owner_ids,
            "band": keys >> 32,
            "bucket": bucket_ids,
            "frequency": frequency,
        }
        table = pa.table({name: column[mask] for name, column in memberships.items()})
        table = table.group_by(list(memberships), use_threads=False).aggregate(
            [([], "count_all")]
        )
        columns = {name: table[name].to_numpy() for name in memberships}
        yield _build_membership_batch(**columns, n_keys=table["count_all"].to_numpy())


def _build_membership_batch(**columns: np.ndarray) -> pa.RecordBatch:
    null_column = pa.nulls(len(next(iter(columns.values()))), pa.int64())
    signed_columns = {name: column.view(np.int64) for name, column in columns.items()}
    return pa.record_batch(
        {name: signed_columns.get(name, null_column) for name in _MEMBERSHIP_COLUMNS}
    )


def _select_rarest_buckets(
    memberships: DataFrame, canonical_docs: DataFrame
) -> DataFrame:
    """Return ``bucket, doc_id, weight``, dropping each sketch's ``spare`` most frequent blocks.

    All sketches use the same block ordering, so two matching sketches keep their first shared block.
    """
    sketches = (
        canonical_docs.select("doc_id", "n_shingles", inline("sketches"))
        .groupBy("doc_id", "band")
        .agg(
            F.min("spare").alias("spare"),
            (F.max("n_shingles") + _ROW_WEIGHT).alias("weight"),
        )
    )
    group_members = memberships.where("bucket IS NULL").select("crowd", "doc_id")
    group_members = group_members.join(canonical_docs, "doc_id", "left_semi").distinct()
    expanded_groups = (
        memberships.where("doc_id IS NULL").drop("doc_id").join(group_members, "crowd")
    )
    most_frequent_first = Window.partitionBy("doc_id", "band").orderBy(
        desc("frequency"), "bucket"
    )
    return (
        memberships.where("crowd IS NULL")
        .unionByName(expanded_groups)
        .join(sketches, ["doc_id", "band"])
        .withColumn("passed", F.sum("n_keys").over(most_frequent_first))
        .where("passed > spare")
        .dropDuplicates(["doc_id", "band", "bucket"])
        .select("bucket", "doc_id", "weight")
    )


def _build_neighbourhoods(
    buckets: DataFrame, texts: DataFrame, tile_shingles: int
) -> DataFrame:
    """Return ``doc_id, text, weight, pivot, n_members, n_tiles``; each text is materialized once."""
    pivots = (
        buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
        .where("pivot < last")
    )
    members = write_scratch_table(
        salted_join(buckets, pivots, "bucket", "doc_id")
        .groupBy("pivot", "doc_id")
        .agg(F.max("weight").alias("weight"))
    )
    sizes = members.groupBy("pivot").agg(
        count("*").alias("n_members"),
        ceil(F.sum("weight") / tile_shingles).alias("n_tiles"),
    )
    assignments = (
        salted_join(members, sizes, "pivot", "doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("weight", *sizes.columns)).alias("visits"))
    )
    # The candidates grow with the corpus, so never broadcast them, whatever their estimated size.
    candidates = write_scratch_table(
        texts.drop("text_key").join(assignments.hint("shuffle_hash"), "doc_id")
    )
    return candidates.select("doc_id", "text", inline("visits"))


def _links(
    neighbours: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return ``src, dst`` edges that connect all similar texts within each neighbourhood.

    In a large neighbourhood, the first pass connects texts within each tile, and across tiles via a
    few members replicated to all of them (``is_guest``). The second pass compares only the texts
    outside the largest component against the other tiles.
    """
    is_replicated_expr = f"doc_id = pivot OR pmod(xxhash64(doc_id), n_members) < {_MAX_EXTERNAL_MEMBERS} AS is_guest"
    first_pass = _connect_tiles(
        neighbours.selectExpr(
            "*", is_replicated_expr, "pmod(hash(doc_id), n_tiles) AS home"
        )
        .selectExpr(
            "*", "explode(IF(is_guest, sequence(0, n_tiles - 1), array(home))) AS tile"
        )
        .selectExpr("*", "doc_id AS label", "n_tiles > 1 AND tile = home AS goes_on"),
        similarity,
    )
    multi_tile_members = first_pass.where("text IS NOT NULL").withColumnRenamed(
        "dst", "label"
    )
    if multi_tile_members.isEmpty():
        return first_pass.select("src", "dst")

    tiles = replicate_to_tiles(
        assign_blocks(multi_tile_members, "pivot", "src", tile_shingles)
    )
    tiles = tiles.selectExpr("*", "false AS is_guest", "false AS goes_on")
    second_pass = _connect_tiles(tiles, similarity)
    return first_pass.union(second_pass).select("src", "dst").where("src <> dst")


def _connect_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Merge labels within each tile, returning the old ``label`` as ``src`` and the new as ``dst``.

    A component takes the label of a replicated member (``is_guest``) if it has one. Rows flagged
    ``goes_on`` keep their text for the second pass.
    """

    def connect_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_guest", "descending"), ("label", "ascending")])
        codes, labels = pd.factorize(tile["label"].to_numpy())
        merged_codes = merge_linked_labels(
            tile["text"].combine_chunks(), codes, similarity
        )
        texts = pc.if_else(tile["goes_on"], tile["text"], None)
        output_columns = [
            labels[codes],
            labels[merged_codes],
            tile["pivot"],
            tile["weight"],
            texts,
        ]
        keep_mask = (merged_codes != codes) | tile["goes_on"].to_numpy()
        return pa.table(
            output_columns, ["src", "dst", "pivot", "weight", "text"]
        ).filter(keep_mask)

    tile_rows = tiles.select(
        "pivot", "tile", "label", "is_guest", "goes_on", "weight", "text"
    )
    schema = "src BIGINT, dst BIGINT, pivot BIGINT, weight BIGINT, text STRING"
    return write_scratch_table(
        tile_rows.groupBy("pivot", "tile").applyInArrow(connect_tile, schema)
    )
