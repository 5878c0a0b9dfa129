"""Toxicity scores from a convolutional classifier, with thresholds calibrated by language.

The classifier (see `text_cnn`) is trained on a bounded sample and uses only the text. Scores and
thresholds cover all documents, and scoring does not shuffle the text.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from linkrank.llm.parity_sketches import ShingleSets
from linkrank.llm.rows import to_keyed_rows, text_key, text_or_empty
from linkrank.llm.text_cnn import TextCnn
from linkrank.llm.words import iter_text_slices
from linkrank.llm.workers import prepare_workers, release_memory
from linkrank.plans.skew import salted_join
from linkrank.plans.storage import write_scratch_table

DEFAULT_THRESHOLD = 0.3

# Thresholds are searched on a fixed grid. Each step away from the default adds a penalty to the
# error count, so languages with few labels stay close to the default.
_THRESHOLD_STEPS = 100
_PENALTY_PER_STEP = 0.05


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, max_bytes: int = 32 << 20
) -> TextCnn:
    """Train the classifier on ``doc_id, toxic`` labels.

    Training uses a deterministic sample of at most ``max_rows`` texts and ``max_bytes`` bytes, with
    each class capped at half of ``max_rows``. Null labels are ignored, and a document is toxic if
    any of its labels is. Without toxic examples, nothing scores as toxic.
    """
    doc_labels = _normalize_labels(labels).withColumn("lot", xxhash64("doc_id"))
    clean, toxic = (
        doc_labels.filter(f"toxic = {n}").orderBy("lot").limit(max_rows // 2)
        for n in (0, 1)
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    sample = write_scratch_table(texts.join(broadcast(clean.union(toxic)), "doc_id"))

    def fit_classifier(examples: pa.Table) -> pa.Table:
        release_memory()
        examples = _deduplicate_by_minhash(examples)
        classifier = TextCnn.fit(
            examples["text"].chunk(0), examples["toxic"].to_numpy()
        )
        return pa.table({"classifier": [pickle.dumps(classifier)]})

    grouped_sample = _sample_within_limits(sample, max_rows, max_bytes).groupBy(
        lit(True)
    )
    model_rows = grouped_sample.applyInArrow(
        fit_classifier, "classifier BINARY"
    ).collect()
    return (
        pickle.loads(model_rows[0][0])
        if model_rows
        else TextCnn.fit(pa.array([]), np.zeros(0))
    )


def score_toxicity(docs: DataFrame, classifier: TextCnn) -> DataFrame:
    """Add or replace a 0-1 ``score`` computed on the full ``text``. Null is treated as empty."""
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(classifier)

    @arrow_udf("DOUBLE")
    def score(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(broadcast_model.value.predict(texts))

    return docs.withColumn("score", score(make_valid_utf8(text_or_empty())))


def calibrate_language_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``lang, threshold``, minimising penalised errors on each language's labelled scores."""
    step = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    counts = (
        scores.select("doc_id", "lang", step)
        .join(_normalize_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum(2 * col("toxic") - 1).alias("excess"))
    )
    languages = counts.select("lang").distinct()
    grid = languages.selectExpr(
        "lang", f"explode(sequence(0, {_THRESHOLD_STEPS - 1}))", "0"
    )
    # Raising the threshold past a step adds a false negative for each toxic document in that step
    # and removes a false positive for each clean one.
    lower_steps = (
        Window.partitionBy("lang")
        .orderBy("step")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    penalty = (
        F.abs(col("step") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS) * _PENALTY_PER_STEP
    )
    return (
        counts.union(grid)
        .withColumn("errors", F.sum("excess").over(lower_steps) + penalty)
        .filter("step > 0")
        .groupBy("lang")
        .agg(
            (F.min(struct("errors", "step"))["step"] / _THRESHOLD_STEPS).alias(
                "threshold"
            )
        )
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train, score and calibrate; return ``doc_id, score, threshold, rejected, text_key`` per row.

    A null ``lang`` is treated as its own language, and unlabelled languages use the default
    threshold. Duplicate rows and rows with a null ID are classified normally. Other columns are
    ignored.
    """
    scored = score_toxicity(
        docs.select("doc_id", "lang", "text"), train_classifier(docs, labels)
    )
    scores = write_scratch_table(
        scored.select("doc_id", struct("lang").alias("lang"), "score", text_key())
    )
    with_thresholds = salted_join(
        scores, calibrate_language_thresholds(scores, labels), "lang", "doc_id", "left"
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    rejected = (col("score") >= threshold).alias("rejected")
    return with_thresholds.select(
        "doc_id", "score", threshold.alias("threshold"), rejected, "text_key"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out the rows rejected by `classify_toxicity`, preserving all columns."""
    rejected = classify_toxicity(docs, labels).filter("rejected")
    keys = rejected.select(struct("doc_id", "text_key").alias("key")).distinct()
    return (
        to_keyed_rows(docs)
        .join(keys.hint("shuffle_hash"), "key", "left_anti")
        .select("row.*")
    )


def _normalize_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(
        F.max(expr("int(int(toxic) <> 0)")).alias("toxic")
    )


def _sample_within_limits(
    sample: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample documents in hash order up to both limits. The window has at most ``max_rows`` rows."""
    sizes = sample.groupBy("lot").agg(
        expr("count(*) rows"), expr("sum(octet_length(text)) bytes")
    )
    sizes = sizes.withColumn(
        "fits", (col("rows") <= max_rows) & (col("bytes") <= max_bytes)
    )
    window = Window.partitionBy("fits").orderBy(xxhash64("lot"))
    within_limits = (F.sum("rows").over(window) <= max_rows) & (
        F.sum("bytes").over(window) <= max_bytes
    )
    selected = sizes.withColumn("within", within_limits).filter("within")
    return sample.join(broadcast(selected), "lot", "left_semi")


def _deduplicate_by_minhash(sample: pa.Table) -> pa.Table:
    """Keep one text per (label, MinHash), so rare words in duplicated texts aren't learned as toxic."""
    minhashes = []
    for texts in sample["text"].chunks:
        for text_slice in iter_text_slices(texts):
            shingle_sets = ShingleSets.of(texts[text_slice], 3)
            hashes_per_text = np.split(
                shingle_sets.hashes, np.cumsum(shingle_sets.sizes)[:-1]
            )
            minhashes += [hashes[:1].tobytes() for hashes in hashes_per_text]
    labels = sample["toxic"].to_pylist()
    first_row_by_key = {}
    for row in pc.sort_indices(
        sample, [("lot", "ascending"), ("text", "ascending")]
    ).to_pylist():
        first_row_by_key.setdefault((labels[row], minhashes[row]), row)
    return sample.take(list(first_row_by_key.values())).combine_chunks()
