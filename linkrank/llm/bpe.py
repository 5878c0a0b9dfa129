"""Byte-level BPE encoding and decoding in linear time.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning the pair is the encoding of its own bytes. The encoder therefore never runs merges over the
full text: it greedily takes the longest token at each position and backtracks to shorter ones when
a pair is incompatible. Bytes are represented as Latin-1 characters because the Aho-Corasick
automaton matches strings.
"""

from __future__ import annotations

import base64
import os
import re
import weakref
from array import array
from collections.abc import Callable, Hashable
from functools import cached_property
from pathlib import Path
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from linkrank.llm.arrays import lengths_to_offsets
from linkrank.llm.words import as_binary
from linkrank.llm.workers import prepare_workers, release_memory

# Letters and digits added after Unicode 16. The regex module recognises them, but tiktoken, whose
# ids we must reproduce, treats them as unassigned and splits them like other symbols.
_NEWER_LETTERS = re.compile(
    r"[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4"
    r"\ua7dd-\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee"
    r"\U00011b0a\U00011db0-\U00011df1\U0001246f-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    r"\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    r"\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_BEYOND_CYRILLIC = re.compile(r"[^\x00-\u052f]")

# Pre-tokenization pattern: splits text into contractions, words, numbers, symbols and whitespace.
# Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker size limit, applied separately to the piece cache and the token pair cache.
_MAX_CACHE_ENTRIES = 250_000

_ROWS_PER_BATCH = 256


class _BoundedCache(dict):
    """Method result cache that clears when full and holds only a weak reference to its owner."""

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        super().__init__()
        self._compute = weakref.WeakMethod(compute)

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self[key] = self._compute()(key)
        return result


class Vocabulary:
    """BPE vocabulary that uses merge ranks as token ids. Special tokens are treated as text."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        """Accept one Base64 token and its rank per line. Lookup tables are built lazily."""
        self._rank_file = rank_file
        self._pattern = regex.compile(pattern)

    @classmethod
    def read(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a rank file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes(), pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        encode_piece = self._pieces.__getitem__
        split = self._split
        encoded = [
            b"".join(map(encode_piece, split((text or b"").decode(errors="replace"))))
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        offsets = lengths_to_offsets(np.array([len(ids) // 4 for ids in encoded]))
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ``ids``, the ids ``packed`` as bytes, and ``decoded`` bytes."""
        ids = self.encode(texts)
        packed = as_binary(
            ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
        )
        results = [ids, packed.cast(pa.binary()), self.decode(ids)]
        return pa.StructArray.from_arrays(results, ["ids", "packed", "decoded"])

    def _encode_piece(self, piece: str) -> bytes:
        byte_chars = piece.encode().decode("latin-1")
        tokens = (
            [byte_chars] if byte_chars in self._ranks else self._backtrack(byte_chars)
        )
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _split(self, text: str) -> list[str]:
        if not (_BEYOND_CYRILLIC.search(text) and _NEWER_LETTERS.search(text)):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(_NEWER_LETTERS.sub("\ufffd", text))
        return [text[match.start() : match.end()] for match in matches]

    def _backtrack(self, byte_chars: str) -> list[str]:
        """Find the unique sequence of compatible tokens that encodes ``byte_chars``.

        The tokens up to any position are the unique encoding of that prefix, so no position is
        reached twice and each automaton match is tried at most once.
        """
        candidates: list[list[str]] = [[] for _ in byte_chars]
        for end_index, token in self._automaton.iter(byte_chars):
            candidates[end_index + 1 - len(token)].append(token)
        tokens = [""]
        pos = 0
        compatible = self._compatible
        while pos < len(byte_chars):
            if not candidates[pos]:
                pos -= len(tokens.pop())
            elif compatible[tokens[-1], (longest := candidates[pos].pop())]:
                tokens.append(longest)
                pos += len(longest)
        return tokens[1:]

    def _merges_to(self, pair: tuple[str, str]) -> bool:
        """Check whether merging a token pair's bytes by rank, leftmost first, reproduces the pair.

        The first token is empty at the start of a piece.
        """
        parts = list("".join(pair))
        get_rank = self._ranks.get
        no_merge = 1 << 32
        pair_ranks = [
            get_rank(left + right, no_merge) for left, right in zip(parts, parts[1:])
        ]
        while (min_rank := min(pair_ranks, default=no_merge)) < no_merge:
            pos = pair_ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del pair_ranks[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(pair_ranks))):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return parts == [token for token in pair if token]

    @cached_property
    def _ranks(self) -> dict[str, int]:
        fields = self._rank_file.split()
        tokens = (base64.b64decode(token).decode("latin-1") for token in fields[::2])
        ranks = {token: int(rank) for token, rank in zip(tokens, fields[1::2]) if token}
        if any(chr(byte) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        return ranks

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _pieces(self) -> _BoundedCache:
        return _BoundedCache(self._encode_piece)

    @cached_property
    def _compatible(self) -> _BoundedCache:
        return _BoundedCache(self._merges_to)

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens = {rank: token.encode("latin-1") for token, rank in self._ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )


class Tokenizer:
    """DataFrame tokenizer using a broadcast vocabulary. Works row by row, without a shuffle."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``ids``, the token ids of the full ``text`` (empty if null or empty)."""
        return docs.withColumn(
            "ids", self._apply(Vocabulary.encode, "text", "ARRAY<INT>")
        )

    def decode(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``decoded``, the bytes decoded from ``ids``.

        A null array decodes to empty bytes. An array with a null or unknown id decodes to null.
        """
        return docs.withColumn(
            "decoded", self._apply(Vocabulary.decode, "ids", "BINARY")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run `encode` and `decode` in a single UDF, and also add or replace ``packed``: the ids as
        little-endian 32-bit integers, the format used in training shards."""
        schema = "ids ARRAY<INT>, packed BINARY, decoded BINARY"
        df = docs.withColumn("ids", self._apply(Vocabulary.round_trip, "text", schema))
        return df.withColumns(
            {name: df["ids"][name] for name in ("ids", "packed", "decoded")}
        )

    def _apply(
        self,
        method: Callable[[Vocabulary, pa.Array], pa.Array],
        column: str,
        return_type: str,
    ) -> Column:
        vocabulary = self._vocabulary

        def apply_in_batches(values: pa.Array) -> pa.Array:
            release_memory()
            offsets = range(0, len(values), _ROWS_PER_BATCH)
            results = [
                method(vocabulary.value, values.slice(i, _ROWS_PER_BATCH))
                for i in offsets
            ]
            return pa.concat_arrays(results)

        # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each use of its result.
        return arrow_udf(apply_in_batches, return_type).asNondeterministic()(column)
