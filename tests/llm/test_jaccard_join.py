"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from linkrank.llm.parity_sketches import BandSketches, ShingleSets, SimilarityConfig
from linkrank.llm.queries import near_copies
from tests.llm import corpora


def shingles(text, length=5):
    words = corpora.split_words(text, lower=True)
    return {
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    }


def links(shingle_sets, percent):
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if (
            100 * min(len(left_set), len(right_set))
            >= percent * max(len(left_set), len(right_set))
            > 0
        ):
            overlap = len(left_set & right_set)
            if 100 * overlap >= percent * (len(left_set) + len(right_set) - overlap):
                yield left_id, right_id


def expected_rows(texts, length=5, percent=80):
    shingle_sets = {doc_id: shingles(text, length) for doc_id, text in texts}
    components = corpora.connected_components(
        shingle_sets, links(shingle_sets, percent)
    )
    return {
        (doc_id, len(shingle_sets[doc_id]), component)
        for doc_id, component in components.items()
    }


def generate_near_duplicates(rng, count):
    """Yield near-duplicates of varying length, edited or truncated so many are near the threshold."""
    for _ in range(count):
        words = corpora.random_words(rng, round(3 * 150 ** rng.random()))
        yield " ".join(words)
        yield " ".join(words[: 4 + (len(words) - 4) * 4 // 5]).upper()
        for _ in range(3):
            yield corpora.make_near_duplicate(
                rng, words, rng.randint(1, 1 + len(words) // 20)
            )


def test_hamming_distance_never_exceeds_symmetric_difference():
    texts = list(generate_near_duplicates(random.Random(1), 20))
    sketches = ShingleSets.of(pa.array(texts), 5).bit_sketches()
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(map(shingles, texts)), 2
    ):
        assert np.bitwise_count(sketches[left_id] ^ sketches[right_id]).sum() <= len(
            left_set ^ right_set
        )


@pytest.mark.parametrize("percent", [51, 80, 100])
def test_similar_pairs_exceed_shared_key_threshold(percent):
    texts = [*generate_near_duplicates(random.Random(2), 150), "a b", "A  B"]
    similarity = SimilarityConfig(5, Fraction(percent, 100))
    sketches = BandSketches(ShingleSets.of(pa.array(texts), 5), similarity)
    keys, doc_ids = sketches.keys()
    spare_key_counts = dict(
        zip(
            zip(np.repeat(range(len(texts)), sketches.n_bands), sketches.band),
            sketches.spare,
        )
    )
    for i, j in links(dict(enumerate(map(shingles, texts))), percent):
        shared_keys = np.intersect1d(keys[doc_ids == i], keys[doc_ids == j])
        band_counts = zip(*np.unique(shared_keys >> 32, return_counts=True))
        assert any(
            count > max(spare_key_counts[i, band], spare_key_counts[j, band])
            for band, count in band_counts
        )


@pytest.mark.parametrize("length, percent", [(5, 80), (2, 65)])
def test_components_match_brute_force_near_threshold(spark, length, percent):
    texts = list(enumerate(generate_near_duplicates(random.Random(3), 120)))
    components_df = find_jaccard_components(
        corpora.create_documents_df(spark, texts), length, percent / 100
    )
    assert set(components_df.drop("text_key").collect()) == expected_rows(
        texts, length, percent
    )


def test_tiling_large_groups_preserves_components(spark):
    rng = random.Random(4)
    original = corpora.random_words(rng, 120)
    boilerplate = corpora.random_words(rng, 70)
    variants = [
        corpora.make_near_duplicate(rng, original, rng.randint(2, 6))
        for _ in range(150)
    ]
    variants += [
        corpora.make_near_duplicate(rng, text.split(), 1) for text in variants[:50]
    ]
    variants += variants[:1] * 90
    variants += [
        " ".join(boilerplate + corpora.random_words(rng, n % 30)) for n in range(90)
    ]
    texts = list(zip(rng.sample(range(10**6), len(variants)), variants))
    components_df = find_jaccard_components(
        corpora.create_documents_df(spark, texts), tile_shingles=20_000
    )
    assert set(components_df.drop("text_key").collect()) == expected_rows(texts)


def test_edge_case_rows_and_conflicting_columns(spark):
    docs_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows()),
        "component_id",
    )
    duplicate_to_component = {5: 4, 9: -(2**63)}
    expected = [
        (i, len(shingles(text)), duplicate_to_component.get(i, i))
        for i, text, *_ in corpora.make_edge_case_rows()
    ]
    actual = find_jaccard_components(docs_df).drop("text_key").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        (row for row in docs_df.collect() if row.doc_id not in duplicate_to_component),
        key=str,
    )


def test_empty_table(spark):
    assert drop_near_duplicates(corpora.create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark):
    texts = [
        (doc["doc_id"], doc["text"])
        for doc in corpora.read_sample_rows("documents", "sf0.01")
    ]
    components_df = near_copies(spark, corpora.get_sample_folder("sf0.01"))
    assert set(components_df.collect()) == expected_rows(texts)
