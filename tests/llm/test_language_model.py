"""Tests for the Kneser-Ney model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from linkrank.llm.arrays import assign_shards
from linkrank.llm.hash_arrays import ShardedHashTable
from linkrank.llm.language_model import LanguageModel
from linkrank.llm.queries import language_model_scores
from linkrank.llm.sharding import Sharding
from tests.llm import corpora

START, END = object(), object()


def tokenize(text):
    return [*corpora.split_words(text, lower=True), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.levels = []
        for _ in range(order):
            discounts = self.discounts(counts)
            contexts = defaultdict(lambda: [0, 0])
            for ngram, count in counts.items():
                contexts[ngram[:-1]][0] += count
                contexts[ngram[:-1]][1] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, dict(contexts)))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discounts(counts):
        n = Counter(counts.values())
        if not all(n[count] for count in range(1, 5)):
            return [0, 0.5, 1, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        estimates = {k: k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)}
        return [0, *(value if value > 0 else k / 2 for k, value in estimates.items())]

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        probability = 1 / (len(self.tokens) + 1)
        for n, (counts, discounts, contexts) in enumerate(self.levels, 1):
            if ngram[-n:][:-1] in contexts:
                (total, discount_mass), count = (
                    contexts[ngram[-n:][:-1]],
                    counts[ngram[-n:]],
                )
                probability = (
                    count - discounts[min(count, 3)] + discount_mass * probability
                ) / total
        return probability

    def scores(self, text):
        counts = [self.tokens[token] for token in tokenize(text)]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return pytest.approx(
            (len(counts), sum(map(bool, counts)), base_score, score), rel=1e-9
        )


def get_scores(row):
    return row.n_tokens, row.n_known, row.base_score, row.score


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_and_probabilities_sum_to_one(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(80)))
        for _ in range(200)
    ]
    docs_df = corpora.create_documents_df(spark, enumerate(texts))
    model = LanguageModel.train(
        docs_df.filter("doc_id < 150"), order, shard_records=500
    )
    reference = ReferenceModel(texts[:150], order)
    for row in model.score(docs_df).collect():
        assert get_scores(row) == reference.scores(row.text)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    continuations = [
        ("w1",) * (order - 1) + (token,) for token in [*reference.tokens, "unseen"]
    ]
    assert sum(map(reference.probability, continuations)) == pytest.approx(1)


def test_edge_case_rows_and_conflicting_columns(spark):
    docs_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows())
    )
    reference = ReferenceModel([row[1] for row in corpora.make_edge_case_rows()], 3)
    actual = LanguageModel.train(docs_df).score(docs_df).collect()
    assert len(actual) == len(corpora.make_edge_case_rows())
    for row in actual:
        assert get_scores(row) == reference.scores(row.text)


def test_model_trained_on_empty_table_has_no_known_tokens(spark):
    empty_df = corpora.create_documents_df(spark, [])
    model = LanguageModel.train(empty_df)
    assert model.score(empty_df).collect() == []
    assert get_scores(
        model.score(corpora.create_documents_df(spark, [(1, "a b")])).first()
    ) == (3, 0, 0, 0)


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_hash_table_returns_written_values_and_zero_for_missing_keys(tmp_path, size):
    rng = np.random.default_rng(size)
    hashes = np.unique(rng.integers(2**64, size=size, dtype=np.uint64))
    values = rng.integers(1, 2**40, (2, len(hashes)), dtype=np.uint64)
    table = ShardedHashTable(f"file:{tmp_path}/a table", Sharding(3), 2)
    for shard in range(3):
        shard_mask = assign_shards(hashes, 3) == shard
        table.write(shard, hashes[shard_mask], values[:, shard_mask])
    assert (table.look_up(hashes[::-1].copy()) == values[:, ::-1]).all()
    assert not table.look_up(rng.integers(2**64, size=10_000, dtype=np.uint64)).any()


def test_query_trains_only_on_training_split_and_beats_baseline(spark):
    texts = {
        doc["doc_id"]: doc["text"] for doc in corpora.read_sample_rows("documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for i, text in texts.items() if i not in held_out_ids], 3
    )
    actual = language_model_scores(spark, corpora.get_sample_folder()).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        i: i in held_out_ids for i in texts
    }
    for row in actual:
        assert get_scores(row) == reference.scores(texts[row.doc_id])
        assert row.train_tokens == reference.tokens.total()
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
