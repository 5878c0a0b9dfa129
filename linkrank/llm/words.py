"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.arrays import (
    GOLDEN_GAMMA,
    hash_rows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)

# Process texts in slices of about this size so that the per-word arrays fit in the CPU cache.
SLICE_BYTES = 256 << 10

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def is_not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``target_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    for _, text_slice in runs(lengths_to_offsets(lengths)[:-1] // target_bytes):
        yield text_slice


def as_binary(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """View a buffer as an Arrow binary array with the given offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all strings and their offsets. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_white_space,
    ) -> Words:
        """Split texts into runs of bytes that satisfy ``is_word_byte``. Null texts have no words."""
        content, offsets = as_buffer(texts)
        # Insert a space before each text, and eight after the last so `load` stays in bounds.
        data = np.insert(content, np.append(offsets[:-1], [len(content)] * 8), 0x20)
        mask = is_word_byte(data)
        edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each position as one integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[positions] & _BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.load(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        offsets = 8 * concat_ranges(1, n_chunks)
        chunks = self.load(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, mix64(chunks ^ mix64(offsets)))
        return hashes

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets in it."""
        mask = is_not_white_space(self.data)
        mask[self.ends] = True
        data = self.data[mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = 0x20
        return data, offsets


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``ngram_size`` values, indexed by start position."""
    count = max(len(hashes) - ngram_size + 1, 0)
    return hash_rows([hashes[offset : offset + count] for offset in range(ngram_size)])
