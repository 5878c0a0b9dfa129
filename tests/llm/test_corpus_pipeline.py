"""Test the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkrank.llm.queries import read_corpus_table
from linkrank.plans.storage import write_scratch_table
from tests.llm import corpora
from tests.llm.test_jaccard_join import expected_rows


def test_each_stage_produces_expected_output(spark):
    data_dir = corpora.get_sample_folder("sf0.01")
    docs = read_corpus_table(spark, data_dir, "documents")
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = write_scratch_table(stage(spark, docs, data_dir))
        results.append(docs.collect())
    *filtered, encoded = results
    for before, after in zip(filtered, filtered[1:]):
        assert set(after) < set(before) and len(set(after)) == len(after)

    _, non_toxic, exact_deduped, near_deduped, mixed = (
        {r.doc_id: r.text for r in rows} for rows in filtered
    )
    labels = corpora.read_sample_rows("labels", "sf0.01")
    assert sum(
        (row["doc_id"] in non_toxic) == row["toxic"] for row in labels
    ) <= 0.02 * len(labels)
    assert len(exact_deduped) == len(
        {"".join(corpora.split_words(text)) for text in non_toxic.values()}
    )
    assert set(near_deduped) == {
        component for *_, component in expected_rows(exact_deduped.items())
    }
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in mixed.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in encoded} == digests


@pytest.mark.parametrize(
    "rows", [corpora.make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    docs = corpora.add_conflicting_columns(corpora.create_documents_df(spark, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [4, 6], "toxic": [0, None]}), tmp_path / "labels.parquet"
    )
    actual = (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert len(actual) == len(set(actual)) and bool(actual) == bool(rows)
    assert set(actual) <= {
        (i, hashlib.sha256((text or "").encode()).hexdigest()) for i, text, *_ in rows
    }
