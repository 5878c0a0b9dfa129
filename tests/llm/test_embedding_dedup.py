"""Test projection forest deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm.embedding_dedup import ForestConfig, find_embedding_duplicates
from linkrank.llm.queries import similar_embeddings
from linkrank.plans.storage import write_scratch_table
from tests.llm import corpora

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_df(spark, vectors):
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    return write_scratch_table(spark.createDataFrame(table))


def expected_rows(vectors):
    adjacency = (
        normalize(vectors.astype(float)) @ normalize(vectors.astype(float)).T >= 0.95
    )
    components = corpora.connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return {
        (i, int(adjacency[i].sum()) - 1, root, i == root)
        for i, root in components.items()
    }


@pytest.mark.parametrize(
    "forest", [ForestConfig(), ForestConfig(leaf_size=32, task_rows=300, tile_rows=128)]
)
def test_matches_brute_force_on_clusters_duplicates_and_chains(spark, forest):
    rng = np.random.default_rng(1)
    centres = normalize(rng.normal(size=(600, 32)))
    chain = [centres[:1]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.97))
    tight, loose = (
        make_vectors_at_cosine(rng, centres[[1] * n], c)
        for n, c in [(470, 0.998), (30, 0.985)]
    )
    cluster = np.concatenate([tight, loose])
    above_threshold = make_vectors_at_cosine(rng, centres[100:200], 0.98)
    below_threshold = make_vectors_at_cosine(rng, centres[200:300], 0.949)
    vectors = np.concatenate(
        [
            centres,
            *chain,
            cluster,
            cluster[[0] * 60],
            3 * above_threshold,
            below_threshold,
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    actual = find_embedding_duplicates(
        create_embeddings_df(spark, vectors), forest=forest
    )
    assert set(actual.collect()) == expected_rows(vectors)


def test_handles_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(3)
    originals = normalize(rng.normal(size=(6_000, 48)))
    vectors = np.concatenate(
        [make_vectors_at_cosine(rng, originals[[0] * 3_000], 0.997), originals[1:]]
    )
    actual = find_embedding_duplicates(
        create_embeddings_df(spark, vectors), forest=ForestConfig(task_rows=2_000)
    )
    counts = actual.groupBy("n_links", "kept").count().collect()
    assert sorted(counts) == [(0, True, 5_999), (2_999, False, 2_999), (2_999, True, 1)]


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    originals = normalize(rng.normal(size=(3_000, 64)) + 0.7)
    vectors = np.concatenate(
        [originals, make_vectors_at_cosine(rng, originals, 0.9501)]
    )
    actual = find_embedding_duplicates(
        create_embeddings_df(spark, vectors), forest=ForestConfig(leaf_size=64)
    ).collect()
    assert max(row.n_links for row in actual) == 1
    assert np.mean([row.n_links for row in actual]) >= 0.99


def test_recall_at_threshold_with_high_baseline_similarity(spark):
    # Unrelated vectors have cosine similarity near 0.83 here, so a split separates many more pairs.
    rng = np.random.default_rng(4)
    originals = normalize(rng.normal(size=(3_000, 128)) + 2.2)
    vectors = np.concatenate(
        [originals, make_vectors_at_cosine(rng, originals, 0.9501)]
    )
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    rows = sorted(
        find_embedding_duplicates(create_embeddings_df(spark, vectors)).collect()
    )
    actual = np.array([row.n_links for row in rows])
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.999


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
        (22, 3, 20, False),
    ]
    rows += [(None, [1.0, 1.0]), (23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0])]
    expected += [(None, 0, None, True), (23, 0, 23, True), (24, 0, 24, True)]
    vectors = corpora.add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "digest", "node", "n_links"
    )
    actual = find_embedding_duplicates(vectors).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_brute_force_on_sample_data(spark):
    rows = sorted(corpora.read_sample_rows("embeddings"), key=lambda row: row["vec_id"])
    expected = expected_rows(np.array([row["embedding"] for row in rows]))
    assert (
        set(similar_embeddings(spark, corpora.get_sample_folder()).collect())
        == expected
    )
