"""Shuffle records and per-group sparse suffix trees for substring deduplication.

Suffixes start only at anchors. A window's anchor is the start of its minimizer (``stem``), the
word n-gram with the smallest hash. The minimizer depends only on the window's words, so identical
windows have the same anchor offset, and the sparse tree finds every repeat the full tree would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from linkrank.llm.arrays import is_duplicated, concat_ranges, find_run_starts
from linkrank.llm.words import as_binary, hash_ngrams


def find_anchors(
    hashes: np.ndarray, text_offsets: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor, the start of its first window, and its number of consecutive windows."""
    starts = concat_ranges(
        text_offsets[:-1], np.maximum(np.diff(text_offsets) - window_size + 1, 0)
    )
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    # Pack the position into the low bits so that ties resolve to the leftmost n-gram.
    minimizers = ngram_hashes >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    anchors = minimizers[starts].astype(np.uint32)
    run_starts = find_run_starts(anchors)
    return (
        anchors[run_starts].astype(np.int64),
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )


@dataclass(frozen=True)
class Suffixes:
    """A columnar batch of suffixes. Each ``context`` holds the words of the windows it anchors.

    A context starts at word ``position`` of its document, ``lead`` words before the suffix. An
    empty context marks a known duplicate.
    """

    doc_id: np.ndarray
    version: np.ndarray
    position: np.ndarray
    lead: np.ndarray
    n_windows: np.ndarray
    stem: np.ndarray
    context: pa.Array

    @classmethod
    def concatenate(cls, batches: Sequence[Suffixes]) -> Suffixes:
        """Concatenate several batches of suffixes."""
        numeric_columns = map(
            np.concatenate, zip(*(batch.numbers() for batch in batches))
        )
        return cls(
            *numeric_columns, pa.concat_arrays([batch.context for batch in batches])
        )

    def __len__(self) -> int:
        return len(self.context)

    def __getitem__(self, indices: np.ndarray) -> Suffixes:
        return Suffixes(
            *(column[indices] for column in self.numbers()), self.context.take(indices)
        )

    def twins(self) -> tuple[np.ndarray, Suffixes]:
        """Return the first index of each distinct non-empty context, and all duplicated suffixes."""
        context_ids = pc.dictionary_encode(self.context).indices.to_numpy()
        _, first_indices, counts = np.unique(
            context_ids, return_index=True, return_counts=True
        )
        is_known_duplicate = pc.binary_length(self.context).to_numpy() == 0
        without_context = replace(self, context=as_binary(b"", np.zeros(len(self) + 1)))
        duplicate_indices = np.flatnonzero(
            is_known_duplicate | (counts[context_ids] > 1)
        )
        return (
            first_indices[~is_known_duplicate[first_indices]],
            without_context[duplicate_indices],
        )

    def spans(self, window_size: int) -> pa.RecordBatch:
        """Return the word range covered by each context."""
        ends = self.position + self.n_windows + window_size - 1
        columns = [
            self.doc_id,
            *(c.astype(np.int32) for c in (self.version, self.position, ends)),
        ]
        return pa.record_batch(columns, ["doc_id", "version", "start", "end"])

    def numbers(self) -> list[np.ndarray]:
        """Return the numeric columns, i.e. all except ``context``."""
        return [getattr(self, column.name) for column in fields(self)[:-1]]


class Subtree:
    """A compacted word trie, stored as sorted leaves and a longest common prefix (LCP) array.

    Each internal node is an interval of leaves bounded by LCP values smaller than its depth.
    """

    def __init__(
        self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        depth = int(lengths.max()) + 1
        paths = sliding_window_view(np.pad(word_ids, (0, depth)), depth)[starts]
        paths[np.arange(depth) >= lengths[:, None]] = -1
        self._leaves = np.argsort(paths.view(f"V{depth * paths.itemsize}").ravel())
        paths = paths[self._leaves]
        mismatches = (paths[1:] != paths[:-1]) | (paths[1:] < 0)
        self._branch_depths = np.append(0, mismatches.argmax(axis=1))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the ID of the shallowest node on each path that is at least ``depth`` words deep."""
        node_ids = np.empty_like(self._leaves)
        node_ids[self._leaves] = np.cumsum(self._branch_depths < depth)
        return node_ids


def find_maximal_repeats(suffixes: Suffixes, window_size: int) -> pa.RecordBatch:
    """Build the subtree for a group of suffixes and return the spans of its repeats.

    Suffixes under an internal node of depth d share their first d words. If they also share the
    preceding ``window_size - d`` words, checked with a trie of the reversed left contexts, a whole
    window repeats. Consecutive repeated windows merge into a maximal repeat within the context.
    """
    words = pc.split_pattern(suffixes.context, b" ")
    word_ids = pc.dictionary_encode(words.flatten()).indices.to_numpy()
    anchors = words.offsets.to_numpy()[:-1] + suffixes.lead
    right_tree = Subtree(
        word_ids, anchors, suffixes.n_windows + window_size - 1 - suffixes.lead
    )
    left_tree = Subtree(word_ids[::-1], len(word_ids) - anchors, suffixes.lead)

    is_repeat = np.zeros((len(suffixes), int(suffixes.lead.max()) + 1), bool)
    for lead in range(is_repeat.shape[1]):
        has_window = (suffixes.lead - suffixes.n_windows < lead) & (
            lead <= suffixes.lead
        )
        window_keys = right_tree.nodes_at(window_size - lead) * (
            len(suffixes) + 1
        ) + left_tree.nodes_at(lead)
        is_repeat[has_window, lead] = is_duplicated(window_keys[has_window])

    suffix_indices, edges = np.nonzero(
        np.diff(is_repeat, axis=1, prepend=False, append=False)
    )
    matches = replace(suffixes, context=pa.nulls(len(suffixes)))[suffix_indices[::2]]
    first_window = matches.position + matches.lead - edges[1::2] + 1
    return replace(
        matches, position=first_window, n_windows=edges[1::2] - edges[::2]
    ).spans(window_size)
