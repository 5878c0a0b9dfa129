"""Tests for the toxicity classifier on held-out labels. All toxic terms are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm.queries import toxicity_scores
from linkrank.llm.text_cnn import TextCnn
from linkrank.llm.toxicity import (
    drop_toxic,
    classify_toxicity,
    calibrate_language_thresholds,
    train_classifier,
)
from tests.llm import corpora

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def make_text_with_phrase(rng, phrase):
    words = corpora.random_words(rng, rng.randint(5, 40), 300)
    words.insert(rng.randint(0, len(words)), phrase)
    return " ".join(words)


def make_labeled_examples(count, clean="", toxic="grobnak{}"):
    rng = random.Random(count)
    labels = np.array([int(i % 4 == 0) for i in range(count)])
    texts = [
        make_text_with_phrase(rng, (clean, toxic)[label].format(rng.randrange(999)))
        for label in labels
    ]
    return pa.array(texts), labels


def test_detects_unseen_word_variant_anywhere_in_long_text():
    model = TextCnn.fit(*make_labeled_examples(400))
    filler = "w1 w2 w3 " * 100_000
    texts = [
        filler,
        filler + "“GROBNAKISH”",
        "grobnaks, " + filler,
        "",
        "grobnak",
        "w5",
    ]
    scores = model.predict(pa.array(texts))
    assert list(scores >= 0.3) == [False, True, True, False, True, False]
    assert scores == pytest.approx(
        [model.predict(pa.array([text]))[0] for text in texts], abs=1e-5
    )


def test_wider_filters_learn_word_order():
    phrases = {"clean": "snarf you", "toxic": "you snarf"}
    model, (texts, labels) = TextCnn.fit(
        *make_labeled_examples(1_500, **phrases)
    ), make_labeled_examples(200, **phrases)
    assert np.mean((model.predict(texts) >= 0.3) == labels) >= 0.95


def test_per_language_thresholds_separate_classes(spark):
    groups = [
        ("de", 0.555, 0),
        ("de", 0.9, 1),
        ("fr", 0.02, 0),
        ("fr", 0.125, 1),
        (None, 0.95, 1),
    ]
    rows = [(doc_id, *group) for doc_id, group in enumerate(groups * 10)]
    scores_df = spark.createDataFrame(
        rows, "doc_id BIGINT, lang STRING, score DOUBLE, toxic INT"
    )
    thresholds = dict(calibrate_language_thresholds(scores_df, scores_df).collect())
    assert thresholds == {"de": 0.56, "fr": 0.12, None: 0.3}


def test_edge_case_rows_and_labels_with_conflicting_columns(spark):
    texts, labels = make_labeled_examples(400)
    rows = [(100 + i, text, "en") for i, text in enumerate(texts.to_pylist())]
    rows += [*corpora.make_edge_case_rows(), (None, "grobnak"), (10, "a grobnak", "xx")]
    doc_labels = [(100 + i, int(label)) for i, label in enumerate(labels)]
    doc_labels = spark.createDataFrame(
        [*doc_labels, (1, 0), (2, None), (None, 1), (100, 0), (77, 1)], LABEL_SCHEMA
    )
    docs_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, rows), "toxic", "rejected"
    )
    clean = [row for row in docs_df.collect() if "grobnak" not in (row.text or "")]
    assert sorted(drop_toxic(docs_df, doc_labels).collect(), key=str) == sorted(
        clean, key=str
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    texts, labels = make_labeled_examples(400)
    docs_df = corpora.create_documents_df(spark, enumerate(texts.to_pylist()))
    labels_df = spark.createDataFrame(enumerate(labels.tolist()), LABEL_SCHEMA)
    # A word gets an embedding only if it appears in at least three sampled documents.
    assert len(train_classifier(docs_df, labels_df, max_rows=2).embeddings) == 1
    assert len(train_classifier(docs_df, labels_df, max_bytes=50).embeddings) == 1


def test_empty_labels_and_empty_table(spark):
    docs_df = corpora.create_documents_df(spark, [(1, "grobnak")])
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    assert not classify_toxicity(docs_df, labels_df).first().rejected
    assert drop_toxic(corpora.create_documents_df(spark, []), labels_df).collect() == []


def test_query_predicts_held_out_labels(spark):
    labels_by_id = {
        row["doc_id"]: row["toxic"]
        for row in corpora.read_sample_rows("labels", "sf0.1")
    }
    actual = toxicity_scores(spark, corpora.get_sample_folder("sf0.1")).collect()
    for row in actual:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    predictions_and_labels = [
        (row.predicted, labels_by_id[row.doc_id])
        for row in actual
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        >= 0.95
    )
