"""Tests for substring deduplication against a brute-force n-gram count."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from linkrank.llm.queries import repeated_passages
from linkrank.llm.sharding import FAN_OUT_CONFIG_KEY
from linkrank.llm.substring_dedup import remove_duplicate_substrings
from linkrank.plans.settings import TemporarySettings
from tests.llm import corpora


def expected_dedup_results(texts, window):
    documents = [corpora.split_words(text) for text in texts]
    doc_ngrams = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in documents
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for words, ngrams in zip(documents, doc_ngrams):
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        yield len(words), len(removed_indices), " ".join(
            w for i, w in enumerate(words) if i not in removed_indices
        )


def assert_dedup_matches(docs_df, window, **options):
    actual = remove_duplicate_substrings(docs_df, window, **options).collect()
    assert len(actual) == docs_df.count()
    for row, expected in zip(
        actual, expected_dedup_results([row.text for row in actual], window)
    ):
        assert (row.n_words, row.n_removed, row.kept_text) == expected
        assert sum(span.end - span.start for span in row.removed) == row.n_removed
    return actual


@pytest.mark.parametrize("window, vocabulary", [(1, 9_000), (2, 150), (8, 4), (13, 2)])
def test_removes_random_duplicates_with_small_vocabulary(spark, window, vocabulary):
    rng = random.Random(window)
    texts = [
        " ".join(corpora.random_words(rng, rng.randrange(90), vocabulary))
        for _ in range(150)
    ]
    actual = assert_dedup_matches(
        corpora.create_documents_df(spark, enumerate(texts)), window, group_bytes=4_000
    )
    assert 0 < sum(row.n_removed for row in actual) < sum(row.n_words for row in actual)


@pytest.mark.parametrize("group_bytes", [10_000, 1 << 24])
def test_frequent_passages_and_near_duplicates(spark, group_bytes):
    rng = random.Random(2)
    passages = [corpora.random_words(rng, length) for length in (12, 34, 35, 36, 200)]
    texts = [
        corpora.make_near_duplicate(rng, passages[-1], rng.randrange(8))
        for _ in range(40)
    ]
    for i in range(240):
        filler = corpora.random_words(rng, rng.randrange(60))
        texts.append(
            " ".join([*filler, f"a{i}", *passages[i % 4], f"b{i}", *filler[::-1]])
        )
    with TemporarySettings({FAN_OUT_CONFIG_KEY: "16"}).applied_to(spark):
        actual = assert_dedup_matches(
            corpora.create_documents_df(spark, enumerate(texts)),
            35,
            group_bytes=group_bytes,
        )
    assert {row.n_removed for row in actual if row.doc_id >= 40} == {0, 35, 36}


def test_edge_case_rows_and_conflicting_columns(spark):
    docs_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows()),
        "n_words",
        "version",
    )
    assert {(row.row, row.version) for row in assert_dedup_matches(docs_df, 35)} == {
        ("extra", "extra")
    }


def test_result_is_unchanged_after_shuffle_file_loss(spark):
    deduplicated_df = remove_duplicate_substrings(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows()[8:])
    )
    expected = deduplicated_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(deduplicated_df.collect(), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert assert_dedup_matches(corpora.create_documents_df(spark, []), 35) == []


def test_query_returns_sha256_of_deduplicated_text(spark):
    docs = corpora.read_sample_rows("documents", "sf0.01")
    expected = {
        (
            doc["doc_id"],
            n_words,
            n_removed,
            hashlib.sha256(kept_text.encode()).hexdigest(),
        )
        for doc, (n_words, n_removed, kept_text) in zip(
            docs, expected_dedup_results([d["text"] for d in docs], 35)
        )
    }
    assert (
        set(repeated_passages(spark, corpora.get_sample_folder("sf0.01")).collect())
        == expected
    )
