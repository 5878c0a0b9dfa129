"""Substring deduplication using a prefix-partitioned suffix tree.

1. Estimate the size of the suffixes (see `suffix_trees`) per prefix of one word, two words, etc.
2. Group each suffix by its shortest prefix whose data fits in a task's memory.
3. Build a subtree per group; its deep internal nodes identify the duplicate substrings.
4. Join the duplicate spans back to their documents and remove them.

Hashes are only used to select anchors and groups. The trees compare the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, lit, struct

from linkrank.llm.arrays import (
    hash_rows,
    is_duplicated,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    assign_shards,
)
from linkrank.llm.rows import count_corpus_bytes, text_or_empty
from linkrank.llm.sharding import BLOCKS_SCHEMA, Block, Sharding
from linkrank.llm.suffix_trees import Suffixes, find_anchors, find_maximal_repeats
from linkrank.llm.words import Words, as_binary, iter_text_slices
from linkrank.llm.workers import prepare_workers

# A longer stem is shared by fewer unrelated suffixes, but makes anchors denser.
_STEM_WORDS = 7

# Data size per prefix is summed in hash buckets (cells). The cell count bounds the data collected
# and broadcast; a collision only makes a prefix longer than necessary.
_CELLS_PER_GROUP = 64
_MAX_CELLS = 1 << 24

_SUFFIXES_PER_BATCH = 20_000

_REMOVAL_SCHEMA = "n_words BIGINT, n_removed BIGINT, kept_text BINARY, removed ARRAY<STRUCT<start INT, end INT>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, group_bytes: int = 24 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Adds or replaces ``n_words``, ``n_removed``, ``kept_text`` (remaining words, joined by spaces)
    and ``removed`` (half-open ranges of word indices). All occurrences are removed, including
    repeats within one document, and windows are matched against the original input.
    ``group_bytes`` is the target amount of text that a task holds in memory at once.

    Each row is a separate document regardless of its id, so duplicate rows match each other. Null
    and empty texts have no words, and texts shorter than a window keep all their words.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    prepare_workers(docs.sparkSession)
    keyed_docs = docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("doc_id"),
        F.hash("doc_id", text_or_empty()).alias("version"),
        struct("*").alias("row"),
    )
    spans = _find_repeated_spans(
        keyed_docs.select("doc_id", "version", "row.text"), window, group_bytes
    )
    spans_by_doc = spans.groupBy("doc_id", "version").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    removal_result = arrow_udf(_remove_spans, _REMOVAL_SCHEMA)("row.text", "spans")
    output_columns = ["n_words", "n_removed", "kept_text", "removed"]
    return (
        keyed_docs.join(spans_by_doc, ["doc_id", "version"], "left")
        .select(
            col("row").dropFields(*output_columns).alias("row"),
            removal_result.alias("cut"),
        )
        .select("row.*", "cut.*")
        .withColumn("kept_text", col("kept_text").cast("string"))
    )


def _find_repeated_spans(texts: DataFrame, window: int, group_bytes: int) -> DataFrame:
    partitioner_bc = texts.sparkSession.sparkContext.broadcast(
        _SuffixPartitioner.weigh(texts, window, group_bytes)
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _partition_suffixes(batches, partitioner_bc.value)

    # Sort so that a retried task picks the same representative among duplicate suffixes.
    return partitioner_bc.value.groups.apply(
        texts.sortWithinPartitions("doc_id", "version").mapInArrow(
            partition_batches, BLOCKS_SCHEMA
        ),
        lambda _, blocks: _find_group_repeats(blocks, window, group_bytes),
        "doc_id BIGINT, version INT, start INT, end INT",
    )


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Partitions suffixes by prefix. A prefix is extended if its cell is flagged in ``is_heavy``."""

    window: int
    stem: int
    group_bytes: int
    groups: Sharding
    n_cells: int
    is_heavy: np.ndarray | None = None

    @classmethod
    def weigh(
        cls, texts: DataFrame, window: int, group_bytes: int
    ) -> _SuffixPartitioner:
        stem_length = min(_STEM_WORDS, (window + 1) // 2)
        windows_per_anchor = (window - stem_length + 2) / 2
        estimated_bytes = count_corpus_bytes(texts) * (
            1 + (window - 1) / windows_per_anchor
        )
        sharding = Sharding.of(texts.sparkSession, estimated_bytes / group_bytes)
        n_cells = min(_CELLS_PER_GROUP * sharding.n_shards, _MAX_CELLS)
        partitioner = cls(window, stem_length, group_bytes, sharding, n_cells)

        def compute_cell_loads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loads = np.zeros(n_cells, np.int64)
            for anchored in _AnchoredTexts.read(batches, partitioner):
                sizes = anchored.context_bytes()
                for prefixes in anchored.prefixes:
                    np.add.at(loads, assign_shards(prefixes, n_cells), sizes)
            cells = np.flatnonzero(loads)
            yield pa.record_batch({"cell": cells, "load": loads[cells]})

        heavy_cells = (
            texts.mapInArrow(compute_cell_loads, "cell BIGINT, load BIGINT")
            .groupBy("cell")
            .agg(F.sum("load").alias("load"))
            .filter(col("load") > 2 * stem_length * estimated_bytes / n_cells)
        )
        is_heavy = np.zeros(n_cells, bool)
        is_heavy[heavy_cells.select("cell").toArrow()["cell"].to_numpy()] = True
        return replace(partitioner, is_heavy=is_heavy)


class _AnchoredTexts:
    """A slice of documents with their anchors. ``prefixes[n]`` hashes the first n + 1 words."""

    def __init__(self, docs: pa.RecordBatch, partitioner: _SuffixPartitioner) -> None:
        words = Words.split(docs["text"])
        self._docs = docs
        self._layout = partitioner
        self._bounds = words.bounds
        self._hashes = words.hashes()
        self._text, self._offsets = words.spaced()
        self._anchors, self._starts, self._n_windows = find_anchors(
            self._hashes, words.bounds, partitioner.window, partitioner.stem
        )
        self.prefixes = self._hashes[
            self._anchors + np.arange(partitioner.stem)[:, None]
        ]
        for length in range(1, partitioner.stem):
            self.prefixes[length] += mix64(self.prefixes[length - 1])

    @classmethod
    def read(
        cls, batches: Iterable[pa.RecordBatch], partitioner: _SuffixPartitioner
    ) -> Iterator[_AnchoredTexts]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield cls(batch[row_slice], partitioner)

    def context_bytes(self) -> np.ndarray:
        ends = self._starts + self._n_windows + self._layout.window - 1
        return self._offsets[ends] - self._offsets[self._starts]

    def grouped_suffixes(self) -> Iterator[tuple[np.ndarray, Suffixes]]:
        """Yield batches of prefix hashes (the partition keys) and their suffixes.

        If even the full stem is a hot key, each of its windows becomes a separate suffix, keyed by
        the hash of the entire window.
        """
        partitioner = self._layout
        is_light = ~partitioner.is_heavy[
            assign_shards(self.prefixes, partitioner.n_cells)
        ]
        has_light_prefix = is_light.any(axis=0)
        shortest_prefixes = self.prefixes[
            is_light.argmax(axis=0), np.arange(len(has_light_prefix))
        ]
        anchor_columns = (
            shortest_prefixes,
            self.prefixes[-1],
            self._anchors,
            self._starts,
            self._n_windows,
        )
        columns = [column[has_light_prefix] for column in anchor_columns]
        if not has_light_prefix.all():
            starts = concat_ranges(
                self._starts[~has_light_prefix], self._n_windows[~has_light_prefix]
            )
            window_hashes = hash_rows(
                [self._hashes[starts + offset] for offset in range(partitioner.window)]
            )
            window_columns = (
                window_hashes,
                window_hashes,
                starts,
                starts,
                np.ones_like(starts),
            )
            columns = [
                np.concatenate(pair)
                for pair in zip(columns, window_columns, strict=True)
            ]
        for batch_start in range(0, len(columns[0]), _SUFFIXES_PER_BATCH):
            prefixes, *suffix_columns = (
                column[batch_start : batch_start + _SUFFIXES_PER_BATCH]
                for column in columns
            )
            yield prefixes, self._suffixes(*suffix_columns)

    def _suffixes(
        self,
        stems: np.ndarray,
        anchors: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray,
    ) -> Suffixes:
        text = self._text.tobytes()
        ends = starts + n_windows + self._layout.window - 1
        byte_ranges = zip(self._offsets[starts].tolist(), self._offsets[ends].tolist())
        doc_indices = np.searchsorted(self._bounds, starts, "right") - 1
        return Suffixes(
            doc_id=self._docs["doc_id"].to_numpy()[doc_indices],
            version=self._docs["version"].to_numpy().view(np.uint32)[doc_indices],
            position=starts - self._bounds[doc_indices],
            lead=anchors - starts,
            n_windows=n_windows,
            stem=stems >> 40,
            context=pa.array(
                [text[start:end] for start, end in byte_ranges], pa.large_binary()
            ),
        )


def _partition_suffixes(
    batches: Iterable[pa.RecordBatch], partitioner: _SuffixPartitioner
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for anchored in _AnchoredTexts.read(batches, partitioner):
        for prefixes, suffixes in anchored.grouped_suffixes():
            buffer.append((prefixes, suffixes))
            buffered_bytes += suffixes.context.nbytes
            if buffered_bytes >= partitioner.group_bytes:
                yield from _pack_suffix_blocks(buffer, partitioner.groups)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield from _pack_suffix_blocks(buffer, partitioner.groups)


def _pack_suffix_blocks(
    buffer: list[tuple[np.ndarray, Suffixes]], sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    """Pack suffixes by group, deduplicating map-side so that frequent passages do not cause skew.
    The duplicates are already known repeats, so any group can emit their spans."""
    prefixes = np.concatenate([chunk for chunk, _ in buffer])
    suffixes = Suffixes.concatenate([chunk for _, chunk in buffer])
    buffer.clear()
    unique_indices, duplicates = suffixes.twins()
    suffixes = suffixes[unique_indices]
    yield sharding.deal(prefixes[unique_indices], suffixes.numbers(), suffixes.context)
    yield sharding.deal(
        np.full(len(duplicates), prefixes.sum()),
        duplicates.numbers(),
        duplicates.context,
    )


def _find_group_repeats(
    blocks: Iterable[Block], window: int, group_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one group's repeated spans, deduplicating suffixes whenever the buffer is full."""
    buffer = []
    buffered_bytes = 0
    max_bytes = 2 * group_bytes
    for numbers, contexts in blocks:
        buffer.append(Suffixes(*numbers.view(np.int64), contexts))
        buffered_bytes += contexts.nbytes
        if buffered_bytes > max_bytes:
            suffixes = Suffixes.concatenate(buffer)
            unique_indices, duplicates = suffixes.twins()
            yield duplicates.spans(window)
            buffer = [suffixes[unique_indices]]
            buffered_bytes = buffer[0].context.nbytes
            max_bytes = max(max_bytes, 2 * buffered_bytes)
    if not buffer:
        return
    suffixes = Suffixes.concatenate(buffer)
    buffer.clear()
    unique_indices, duplicates = suffixes.twins()
    yield duplicates.spans(window)
    # Skip suffixes with a unique stem: they branch off above every deep internal node.
    suffixes = suffixes[unique_indices[is_duplicated(suffixes.stem[unique_indices])]]
    if len(suffixes):
        yield find_maximal_repeats(suffixes, window)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_slice(texts[row_slice], spans[row_slice])
            for row_slice in iter_text_slices(texts)
        ]
    )


def _remove_spans_in_slice(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = Words.split(texts)
    # Pad each text with one trailing slot so that ranges never merge across documents.
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    span_offsets = np.repeat(
        doc_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(span_offsets + endpoints.to_numpy(), minlength=doc_offsets[-1])
        for endpoints in spans.flatten().flatten()
    )
    is_covered = np.cumsum(start_counts - end_counts) > 0

    boundaries = np.flatnonzero(np.diff(is_covered, prepend=False))
    n_boundaries = np.diff(np.searchsorted(boundaries, doc_offsets))
    boundaries = (boundaries - np.repeat(doc_offsets[:-1], n_boundaries)).astype(
        np.int32
    )
    removed_spans = pa.StructArray.from_arrays(
        [boundaries[::2], boundaries[1::2]], ["start", "end"]
    )

    keep_mask = ~np.delete(is_covered, doc_offsets[1:] - 1)
    text, offsets = words.spaced()
    word_sizes = np.diff(offsets)
    kept_text = as_binary(
        text[np.repeat(keep_mask, word_sizes)],
        lengths_to_offsets(word_sizes * keep_mask)[words.bounds],
    )
    results = {
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(~keep_mask)[words.bounds]),
        "kept_text": pc.binary_slice(kept_text, 0, -1).cast(pa.binary()),
        "removed": pa.ListArray.from_arrays(
            lengths_to_offsets(n_boundaries // 2), removed_spans
        ),
    }
    return pa.StructArray.from_arrays(list(results.values()), list(results))
