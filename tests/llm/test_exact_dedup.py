"""Test exact deduplication against the reference SQL and on edge-case rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from linkrank.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from linkrank.llm.queries import exact_copies
from linkrank.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.llm import corpora
from tests.support import get_physical_plan


def expected_rows(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(corpora.split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        members.sort()
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (*_, doc_id) in enumerate(members):
            yield doc_id, members[0][-1], len(members), rank == 0, digest


def assert_dedup_matches(docs, rows, **options):
    actual = find_exact_duplicates(docs, **options).drop("text_key").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected_rows(rows), key=str)


@pytest.mark.parametrize("max_fan_in", [2, 3, 16])
def test_keeps_longest_text_then_lowest_id_for_any_fan_in(spark, max_fan_in):
    rng = random.Random(max_fan_in)
    texts = [f"é{rng.choice([0, rng.randrange(200)])}😀" for _ in range(900)]
    rows = [
        (i, rng.choice(["", " ", "\t\n"]).join(text)) for i, text in enumerate(texts)
    ]
    assert_dedup_matches(
        corpora.create_documents_df(spark, rows), rows, max_fan_in=max_fan_in
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows()),
        "normal",
        "claim",
    )
    assert_dedup_matches(docs, corpora.make_edge_case_rows())
    deduplicated = drop_exact_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    expected = [
        doc_id
        for doc_id, _, _, is_kept, _ in expected_rows(corpora.make_edge_case_rows())
        if is_kept
    ]
    assert sorted((row.doc_id for row in deduplicated), key=str) == sorted(
        expected, key=str
    )


def test_keeps_one_row_when_id_and_text_are_duplicated(spark):
    docs = corpora.create_documents_df(
        spark, [(1, "a", "fr"), (1, "a", "de"), (1, "a", "de")]
    )
    assert drop_exact_duplicates(docs).collect() == [(1, "a", "de", None)]


def test_empty_table(spark):
    assert drop_exact_duplicates(corpora.create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql_without_python_udfs(spark):
    actual = exact_copies(spark, corpora.get_sample_folder("sf0.01"))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(actual))
    assert sorted(actual.collect()) == corpora.query_sample_table(
        EXACT_DUPLICATES_SQL, "documents", "sf0.01"
    )
