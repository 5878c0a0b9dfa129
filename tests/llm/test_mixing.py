"""Tests for raking (iterative proportional fitting) and sampling to target marginals."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from linkrank.llm.mixing import (
    MixTarget,
    classify_by_keywords,
    mix_to_targets,
    sample_to_targets,
)
from linkrank.llm.queries import source_mix
from tests.llm import corpora


def generate_skewed_rows(count=6_000):
    rng = random.Random(1)
    for doc_id in range(count):
        source = rng.choices("abc", [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "a" else [1, 1])[0]
        word = rng.choices(["goal", "word"], [1, 3] if lang == "en" else [1, 1])[0]
        yield doc_id, f"{word} " * rng.randint(1, 40), lang, source


def compute_token_shares(rows, group_column, weight_column="probability"):
    token_counts = Counter()
    for row in rows:
        token_counts[row[group_column]] += row.n_tokens * row[weight_column]
    return {name: total / token_counts.total() for name, total in token_counts.items()}


def test_matches_three_target_marginals_simultaneously(spark):
    target_shares = {
        "source": {"a": 0.4, "b": 0.4, "c": 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"sport": 0.3, "general": 0.7},
    }
    topic = classify_by_keywords({"sport": ["goal", "match"]})
    docs_df = corpora.create_documents_df(spark, generate_skewed_rows()).withColumn(
        "topic", topic
    )
    actual = mix_to_targets(
        docs_df, [(c, MixTarget(w)) for c, w in target_shares.items()], 0.4
    ).collect()
    for column, weights in target_shares.items():
        assert compute_token_shares(actual, column) == pytest.approx(weights, abs=1e-3)
        assert compute_token_shares(actual, column, "sampled") == pytest.approx(
            weights, abs=0.03
        )
    expected_tokens = sum(row.n_tokens * row.probability for row in actual)
    assert expected_tokens == pytest.approx(
        0.4 * sum(row.n_tokens for row in actual), rel=1e-3
    )
    assert all(0 < row.probability <= 1 for row in actual)


def test_probabilities_match_hand_computed_values(spark, any_size):
    token_counts = {("en", "a"): 9, ("de", "a"): 3, ("en", None): 3, ("de", None): 1}
    docs_df = corpora.create_documents_df(
        spark,
        [(i, "w " * n, *cell) for i, (cell, n) in enumerate(token_counts.items())],
    )
    actual = mix_to_targets(
        docs_df, [("source", MixTarget()), ("lang", MixTarget())], 0.125
    ).collect()
    expected = {cell: 0.5 / count for cell, count in token_counts.items()}
    assert {(row.lang, row.source): row.probability for row in actual} == pytest.approx(
        expected
    )


def test_small_class_is_fully_sampled_and_zero_weight_class_is_excluded(spark):
    docs_df = corpora.create_documents_df(spark, generate_skewed_rows(600))
    targets = [("source", MixTarget({"a": 1, "c": 1}, default=0))]
    sample = sample_to_targets(docs_df, targets).collect()
    assert {row.source for row in sample} == {"a", "c"}
    assert (
        sum(row.source == "c" for row in sample)
        == docs_df.filter("source = 'c'").count()
    )
    assert sorted(sample) == sorted(
        sample_to_targets(docs_df.repartition(5), targets).collect()
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    docs_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows()),
        "sampled",
        "classes",
    )
    targets = [("source", MixTarget(exponent=0.5)), ("lang", MixTarget(exponent=1))]
    actual = mix_to_targets(docs_df, targets).collect()
    assert len(actual) == len(corpora.make_edge_case_rows())
    for row in actual:
        assert (
            row.n_tokens == len(corpora.split_words(row.text))
            and 0 <= row.probability <= 1
        )
    sample = sample_to_targets(docs_df, targets).collect()
    assert set(sample) <= set(docs_df.collect()) and len(sample) == sum(
        row.sampled for row in actual
    )


def test_empty_table(spark):
    assert (
        mix_to_targets(
            corpora.create_documents_df(spark, []), [("source", MixTarget())]
        ).collect()
        == []
    )


def test_query_applies_temperature_sampling_to_languages(spark):
    actual = (
        source_mix(spark, corpora.get_sample_folder("sf0.01"))
        .selectExpr("*", "1 AS one")
        .collect()
    )
    scaled_weights = {
        lang: share**0.7
        for lang, share in compute_token_shares(actual, "lang", "one").items()
    }
    expected = {
        lang: weight / sum(scaled_weights.values())
        for lang, weight in scaled_weights.items()
    }
    assert compute_token_shares(actual, "lang") == pytest.approx(expected, abs=1e-3)
