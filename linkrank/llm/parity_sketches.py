"""Shingle sets and their parity sketches.

A sketch XORs each shingle into one position. Shared shingles cancel out when two sketches are
compared, and every other shingle changes at most one position. The Hamming distance between two
sketches is therefore a lower bound on the size of the symmetric difference of their sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from linkrank.llm.words import Words, hash_ngrams

_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``words``-word shingles reach the Jaccard ``threshold``."""

    words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.words < 1 or not Fraction(1, 2) < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0.5 and up to 1"
            )

    def allowed_difference(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference at which two sets still match."""
        max_ratio = (1 - self.threshold) / (1 + self.threshold)
        return summed_sizes * max_ratio.numerator // max_ratio.denominator

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set for each of ``sizes``."""
        return sizes * self.threshold.denominator // self.threshold.numerator

    def blocks_in(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's block count, sized so a set fills more blocks than a match can change."""
        max_diff_ratio = float(2 * (1 - self.threshold) / (1 + self.threshold))
        return (1.2 * max_diff_ratio / (1 - max_diff_ratio) * 2.0**bands).astype(
            np.int64
        ) + 16


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text, concatenated into a flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Shingle the lowercased words. A text shorter than a shingle is padded to form one."""
        words = Words.split(pc.ascii_lower(texts))
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], shingle_words - 1), 0
        )
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        text_starts = words.bounds[:-1] + (shingle_words - 1) * np.arange(len(counts))
        hashes = hash_ngrams(padded, shingle_words)[concat_ranges(text_starts, counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        unique_indices = find_run_starts(
            hashes, np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        )
        return cls(
            hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))
        )

    def bit_sketches(self) -> np.ndarray:
        """Return one row of 64-bit words per set, in which each shingle flips one bit."""
        width = int(_BITS_PER_SHINGLE * self.sizes.mean()) // 64 + 1
        sketches = np.zeros(len(self.sizes) * width, np.uint64)
        row_offsets = np.repeat(np.arange(len(self.sizes)) * width, self.sizes)
        bit_masks = np.uint64(1) << (self.hashes & 63)
        np.bitwise_xor.at(
            sketches, row_offsets + _hash_to_position(self.hashes, width), bit_masks
        )
        return sketches.reshape(-1, width)


class BandSketches:
    """One sketch of 64-bit blocks for each set and each size band in which it may have a match.

    Band b covers the pairs whose larger set has more than 2^(b-1) and at most 2^b shingles. A
    matching set differs in at most d blocks, so it shares at least one of any d + 1 non-empty
    blocks. ``spare`` is the number of non-empty blocks in excess of d + 1.
    """

    def __init__(self, shingle_sets: ShingleSets, similarity: SimilarityConfig) -> None:
        max_match_sizes = similarity.largest_partner(shingle_sets.sizes)
        min_band = _get_size_band(shingle_sets.sizes)
        max_band = _get_size_band(max_match_sizes)
        self.n_bands = (max_band - min_band + 1) * (shingle_sets.sizes > 0)
        self.band = concat_ranges(min_band, self.n_bands)
        self._text = np.repeat(np.arange(len(shingle_sets.sizes)), self.n_bands)

        sizes = shingle_sets.sizes[self._text]
        n_blocks = similarity.blocks_in(self.band)
        hashes = shingle_sets.hashes[
            concat_ranges(lengths_to_offsets(shingle_sets.sizes)[self._text], sizes)
        ]
        offsets = lengths_to_offsets(n_blocks)
        blocks = np.zeros(offsets[-1], np.uint64)
        positions = np.repeat(offsets[:-1], sizes) + _hash_to_position(
            hashes, np.repeat(n_blocks, sizes)
        )
        np.bitwise_xor.at(blocks, positions, hashes)

        filled_indices = np.flatnonzero(blocks)
        self._blocks = blocks[filled_indices]
        self._n_filled = np.diff(np.searchsorted(filled_indices, offsets))
        max_sizes_in_band = np.minimum(max_match_sizes[self._text], 1 << self.band)
        self.spare = (
            self._n_filled
            - similarity.allowed_difference(sizes + max_sizes_in_band)
            - 1
        )

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-empty block's join key, with the band in the high 32 bits, and text index.

        In the rare case that a sketch has too few non-empty blocks, it also gets one key that
        represents its empty blocks.
        """
        sparse_indices = np.flatnonzero(self.spare < 0)
        sketch_indices = np.append(
            np.repeat(np.arange(len(self.band)), self._n_filled), sparse_indices
        )
        block_hashes = np.append(
            mix64(self._blocks) >> 32, np.zeros(len(sparse_indices), np.uint64)
        )
        return (
            self.band.view(np.uint64)[sketch_indices] << 32 | block_hashes,
            self._text[sketch_indices],
        )


def merge_linked_labels(
    texts: pa.Array, labels: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Merge the labels of matching texts into the smaller one, and return the new labels.

    Texts that already share a label are not compared. Other pairs are filtered by the Hamming
    bound, then verified against their actual words in order of increasing distance.
    """

    @lru_cache(maxsize=64)
    def get_shingles(index: int) -> set[tuple[bytes, ...]]:
        words = texts[index].as_buffer().to_pybytes().lower().split()
        return set(
            zip(
                *(words[offset:] for offset in range(min(similarity.words, len(words))))
            )
        )

    def is_match(left: int, right: int) -> bool:
        intersection_size = len(get_shingles(left) & get_shingles(right))
        union_size = (
            len(get_shingles(left)) + len(get_shingles(right)) - intersection_size
        )
        return (
            intersection_size > 0
            and intersection_size >= similarity.threshold * union_size
        )

    shingle_sets = ShingleSets.of(texts, similarity.words)
    sketches = shingle_sets.bit_sketches()
    labels = labels.copy()
    for index in range(1, len(texts)):
        candidates = np.flatnonzero(labels[:index] != labels[index])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[index]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = distances <= similarity.allowed_difference(
            shingle_sets.sizes[candidates] + shingle_sets.sizes[index]
        )
        candidates = candidates[within_bound][np.argsort(distances[within_bound])]
        while len(candidates):
            if is_match(index, int(candidates[0])):
                label_pair = labels[[index, candidates[0]]]
                labels[labels == label_pair.max()] = label_pair.min()
                candidates = candidates[labels[candidates] != labels[index]]
            else:
                candidates = candidates[1:]
    return labels


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _hash_to_position(hashes: np.ndarray, n_positions: np.ndarray | int) -> np.ndarray:
    return (hashes >> 33).view(np.int64) * n_positions >> 31
