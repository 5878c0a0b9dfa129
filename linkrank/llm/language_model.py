"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

N-grams are counted from the highest order down, with one shuffle per order. Records are aggregated
map-side and partitioned by the hash of the whole n-gram, so frequent words and contexts cause no
skew. Each shard is written as a sorted hash array and emits its continuation counts and context
totals for the next lower order. Scoring needs no shuffle: the workers memory-map the arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, least, lit

from linkrank.llm import arrays
from linkrank.llm.hash_arrays import ShardedHashTable
from linkrank.llm.rows import count_corpus_bytes
from linkrank.llm.sharding import BLOCKS_SCHEMA, Block, Sharding
from linkrank.llm.words import Words, iter_text_slices
from linkrank.llm.workers import prepare_workers
from linkrank.plans.storage import new_scratch_path

# Reserved token ids for start-of-text padding and out-of-vocabulary words; word ids follow them.
_START, _UNKNOWN, _FIRST_WORD = 1, 0, 2

# End-of-text is a regular token that uses this sentinel in place of a word hash.
_END_HASH = 0

_TEXT_BYTES_PER_BATCH = 2 << 20
_TEXT_BYTES_PER_NEW_WORD = 40

_SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, perplexity DOUBLE"

Records = np.ndarray
"""A matrix with one record per column: the key fields, then the counts that are summed per key.

Below the highest order, an n-gram has its own count and four context counts: the total count of its
successors, and the number of successors with a count of 1, of 2, and of 3 or more.
"""

CountHistogram = dict[int, tuple[int, int]]
"""Maps each count from 1 to 5 (meaning 5 or more) to the number of table entries and their sum."""


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Tokens are ASCII-lowercased words, plus one end-of-text token per text.

    ``vocabulary`` maps a token to its count and id. ``tables[n - 1]`` holds the n-grams, and
    ``discounts[n - 1]`` their discounts for counts of 0, 1, 2, and 3 or more. ``root`` holds the
    context counts of the empty context.
    """

    vocabulary: ShardedHashTable
    n_tokens: int
    n_types: int
    tables: tuple[ShardedHashTable, ...]
    discounts: tuple[np.ndarray, ...]
    root: tuple[int, ...]

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, shard_records: int = 1_000_000
    ) -> LanguageModel:
        """Train on every row's full ``text``, including duplicates; nulls are treated as empty.

        ``shard_records`` is the approximate number of records a task holds in memory at once.
        Empty input produces an empty vocabulary.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        texts = docs.select("text")
        prepare_workers(spark)

        def create_table(
            n_records: float, n_values: int, remainder_bits: int = 32
        ) -> ShardedHashTable:
            sharding = Sharding.of(spark, n_records / shard_records)
            return ShardedHashTable(
                new_scratch_path(spark, "grams"), sharding, n_values, remainder_bits
            )

        vocabulary = create_table(
            count_corpus_bytes(texts) / _TEXT_BYTES_PER_NEW_WORD, 2, 64
        )
        _write_vocabulary(texts, vocabulary, shard_records)
        (vocab_histogram,) = _compute_counts_of_counts(spark, [vocabulary])
        n_tokens, *type_counts = _to_context_counts(vocab_histogram)

        tables = [
            create_table(n_tokens, 1 if n == order else 5) for n in range(2, order + 1)
        ]
        tables.insert(0, create_table(8 * sum(type_counts), 1 if order == 1 else 5))
        _count_ngrams(texts, vocabulary, tables, shard_records)
        histograms = _compute_counts_of_counts(spark, tables)
        discounts = tuple(_estimate_discounts(histogram) for histogram in histograms)
        root = _to_context_counts(histograms[0])
        return cls(
            vocabulary, n_tokens, sum(type_counts), tuple(tables), discounts, root
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``n_tokens, n_known, base_score, score, perplexity``.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under
        an add-one unigram model. A null or empty text has only the end-of-text token. All
        out-of-vocabulary words count as one additional type. Rows are scored independently.
        """
        prepare_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf(_SCORES_SCHEMA)
        def score_texts(texts: pa.Array) -> pa.Array:
            row_slices = iter_text_slices(texts, _TEXT_BYTES_PER_BATCH)
            return pa.concat_arrays(
                [
                    broadcast_model.value._score(texts[row_slice])
                    for row_slice in row_slices
                ]
            )

        scores = score_texts("text")
        return docs.withColumns(
            {name: scores[name] for name in score_texts.returnType.names}
        )

    def _score(self, texts: pa.Array) -> pa.StructArray:
        tokens = _Tokens(texts, self.vocabulary, len(self.tables))
        probability = np.full(len(tokens.counts), 1 / (self.n_types + 1))
        context_counts = np.array(self.root)[:, None]
        for n, (table, discounts) in enumerate(
            zip(self.tables, self.discounts, strict=True), 1
        ):
            values = table.look_up(arrays.hash_rows(tokens.grams(n)))
            counts = values[0, tokens.places]
            total = context_counts[0]
            backoff_mass = sum(
                discount * size
                for discount, size in zip(discounts[1:], context_counts[1:])
            )
            mass = (
                counts
                - discounts.take(counts, mode="clip")
                + backoff_mass * probability
            )
            np.divide(mass, total, out=probability, where=total > 0)
            context_counts = values[1:].take(tokens.places - 1, axis=1)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                values, arrays.lengths_to_offsets(tokens.lengths)[:-1]
            )

        score = sum_per_text(np.log10(probability))
        unigram_probability = (tokens.counts + 1) / (self.n_tokens + self.n_types + 1)
        results = {
            "n_tokens": tokens.lengths,
            "n_known": sum_per_text((tokens.counts > 0).astype(np.int64)),
            "base_score": sum_per_text(np.log10(unigram_probability)),
            "score": score,
            "perplexity": 10 ** (-score / tokens.lengths),
        }
        return pa.StructArray.from_arrays(list(results.values()), list(results))


class _Tokens:
    """Token ids for a batch of left-padded texts; ``places`` holds the non-padding positions."""

    def __init__(
        self, texts: pa.Array, vocabulary: ShardedHashTable, order: int
    ) -> None:
        hashes, self.lengths = _hash_tokens(texts)
        self.counts, token_ids = vocabulary.look_up(hashes)
        self._padding = order - 1
        padding_offsets = np.repeat(
            self._padding * np.arange(1, len(texts) + 1), self.lengths
        )
        self.places = np.arange(len(token_ids)) + padding_offsets
        self._ids = np.full(
            len(token_ids) + self._padding * (len(texts) + 1), _START, np.uint64
        )
        self._ids[self._padding + self.places] = token_ids

    def grams(self, n: int) -> list[np.ndarray]:
        """Return the n id columns of the n-gram ending at each position, including padding."""
        return [
            self._ids[self._padding - lag : len(self._ids) - lag] for lag in range(n)
        ][::-1]


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens, and the number of tokens in each text."""
    hashes, lengths = [], []
    for row_slice in iter_text_slices(texts):
        words = Words.split(pc.ascii_lower(texts[row_slice]))
        hashes.append(np.insert(words.hashes(), words.bounds[1:], _END_HASH))
        lengths.append(words.counts + 1)
    return np.concatenate(hashes), np.concatenate(lengths)


def _iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            yield batch["text"][row_slice]


def _write_vocabulary(
    texts: DataFrame, vocabulary: ShardedHashTable, batch_size: int
) -> None:
    """Write the vocabulary. Frequent tokens get small ids, which compress well in shuffles."""

    def count_tokens(text_batch: pa.Array) -> Records:
        hashes, counts = np.unique(_hash_tokens(text_batch)[0], return_counts=True)
        return np.stack([hashes, counts.view(np.uint64)])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_records(
            map(count_tokens, _iter_text_batches(batches)), batch_size
        ):
            records = _sum_counts_by_key(records, 1, records[0])
            yield vocabulary.sharding.deal(records[0], records)

    def write_shard(shard: int, blocks: Iterator[Block]) -> Iterable[pa.RecordBatch]:
        chunks = (block.numbers for block in blocks)
        hashes, counts = _merged(chunks, 1, 2, lambda key: key[0], batch_size)
        ranks = np.argsort(np.argsort(~counts, kind="stable")).view(np.uint64)
        token_ids = _FIRST_WORD + shard + ranks * vocabulary.sharding.n_shards
        vocabulary.write(shard, hashes, np.stack([counts, token_ids]))
        return ()

    vocabulary.sharding.apply(
        texts.mapInArrow(count_partition, BLOCKS_SCHEMA), write_shard, BLOCKS_SCHEMA
    ).count()
    vocabulary.publish(texts.sparkSession)


def _count_ngrams(
    texts: DataFrame,
    vocabulary: ShardedHashTable,
    tables: list[ShardedHashTable],
    batch_size: int,
) -> None:
    order = len(tables)

    def extract_ngrams(text_batch: pa.Array) -> Records:
        tokens = _Tokens(text_batch, vocabulary, order)
        ngrams = [column[tokens.places] for column in tokens.grams(order)]
        return _downcast_records(np.stack([*ngrams, np.ones_like(ngrams[0])]))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_records(
            map(extract_ngrams, _iter_text_batches(batches)), batch_size
        ):
            yield _shard_ngram_counts(records, order, tables[-1])

    blocks = texts.mapInArrow(count_partition, BLOCKS_SCHEMA)
    for n in range(order, 0, -1):
        blocks = _write_ngram_table(blocks, n, tables, batch_size)
    blocks.count()
    for table in tables:
        table.publish(texts.sparkSession)


def _write_ngram_table(
    blocks: DataFrame, n: int, tables: list[ShardedHashTable], batch_size: int
) -> DataFrame:
    """Write the table of n-grams, and return the blocks for the next lower order."""
    table = tables[n - 1]

    def pad_counts(block: Records) -> Records:
        """Zero-fill missing fields; a block has either n-gram counts or the four context counts."""
        n_missing = n + table.n_values - len(block)
        return np.insert(block, [n if n_missing == 1 else n + 1] * n_missing, 0, axis=0)

    def write_shard(
        shard: int, shard_blocks: Iterator[Block]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            pad_counts(_downcast_records(block.numbers)) for block in shard_blocks
        )
        records = _merged(chunks, n, n + table.n_values, arrays.hash_rows, batch_size)
        table.write(shard, arrays.hash_rows(records[:n]), records[n:])
        if n > 1:
            *ngrams, counts = records[: n + 1].compress(records[n] > 0, axis=1)
            yield _shard_ngram_counts(
                np.stack([*ngrams[1:], np.ones_like(counts)]), n - 1, tables[n - 2]
            )
            context_counts = counts, counts == 1, counts == 2, counts > 2
            yield _shard_ngram_counts(
                np.stack([*ngrams[:-1], *context_counts]), n - 1, tables[n - 2]
            )

    return table.sharding.apply(blocks, write_shard, BLOCKS_SCHEMA)


def _shard_ngram_counts(
    records: Records, n: int, table: ShardedHashTable
) -> pa.RecordBatch:
    """Aggregate n-gram records and partition them by shard, sorted by first token id."""
    sort_keys = records[0].astype(np.uint64) << 32 | arrays.hash_rows(records[:n]) >> 32
    records = _sum_counts_by_key(records, n, sort_keys)
    return table.sharding.deal(arrays.hash_rows(records[:n]), records)


def _coalesce_records(chunks: Iterable[Records], batch_size: int) -> Iterator[Records]:
    """Concatenate small chunks into batches of about ``batch_size`` records."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= batch_size:
            batch = np.concatenate(buffer, axis=1)
            buffer = []
            n_buffered = 0
            yield batch
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _merged(
    chunks: Iterable[Records],
    n_key_fields: int,
    n_fields: int,
    hash_key: Callable[[Records], np.ndarray],
    batch_size: int,
) -> Records:
    """Incrementally sum a shard's records by key, and return them sorted by key hash."""
    records = np.zeros((n_fields, 0), np.uint32)
    for batch in _coalesce_records(chunks, batch_size):
        records = np.concatenate([records, batch], axis=1)
        records = _sum_counts_by_key(
            records, n_key_fields, hash_key(records[:n_key_fields])
        )
    return records


def _sum_counts_by_key(
    records: Records, n_key_fields: int, sort_keys: np.ndarray
) -> Records:
    """Sort by ``sort_keys`` and sum the counts of adjacent records with equal key fields."""
    if records[n_key_fields:].sum(dtype=np.uint64) >> 32:
        records = records.astype(np.uint64)
    records = records.take(np.argsort(sort_keys), axis=1)
    run_ends = (
        np.append(arrays.find_run_starts(*records[:n_key_fields]), records.shape[1])[1:]
        - 1
    )
    np.cumsum(
        records[n_key_fields:], axis=1, dtype=records.dtype, out=records[n_key_fields:]
    )
    records = records.take(run_ends, axis=1)
    records[n_key_fields:, 1:] -= records[n_key_fields:, :-1]
    return records


def _downcast_records(records: Records) -> Records:
    return records if records.max(initial=0) >> 32 else records.astype(np.uint32)


def _compute_counts_of_counts(
    spark: SparkSession, tables: list[ShardedHashTable]
) -> list[CountHistogram]:
    def count_shard_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for table_index, table in enumerate(tables):
                if shard_id < table.sharding.n_shards:
                    shard = table.shard(shard_id)
                    counts = shard.values[0].astype(np.int64)
                    n_entries = np.bincount(shard.codes, minlength=len(counts))
                    columns = [np.full_like(counts, table_index), counts, n_entries]
                    yield pa.record_batch(columns, ["index", "count", "entries"])

    counts_of_counts = (
        spark.range(max(table.sharding.n_shards for table in tables))
        .mapInArrow(count_shard_entries, "index BIGINT, count BIGINT, entries BIGINT")
        .filter("count > 0")
        .groupBy("index", least("count", lit(5)))
        .agg(F.sum("entries"), expr("sum(entries * count)"))
    )
    histograms: list[CountHistogram] = [{} for _ in tables]
    for table_index, count, n_entries, total in counts_of_counts.collect():
        histograms[table_index][count] = n_entries, total
    return histograms


def _to_context_counts(histogram: CountHistogram) -> tuple[int, ...]:
    n1, n2, *n3_plus = (histogram.get(count, (0, 0))[0] for count in range(1, 6))
    return sum(total for _, total in histogram.values()), n1, n2, sum(n3_plus)


def _estimate_discounts(histogram: CountHistogram) -> np.ndarray:
    """Estimate the discounts, using half the count for sparse data or non-positive estimates."""
    n = [histogram.get(count, (0, 0))[0] for count in range(5)]
    discounts = np.arange(4) / 2
    if all(n[1:]):
        for count in (1, 2, 3):
            estimate = (
                count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            )
            if estimate > 0:
                discounts[count] = estimate
    return discounts
