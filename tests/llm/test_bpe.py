"""Test the backtracking BPE encoder against tiktoken and verify encode/decode round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm.bpe import SPLIT_PATTERN, Tokenizer, Vocabulary
from linkrank.llm.queries import VOCABULARY_FILE, bpe_round_trip
from tests.llm import corpora


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@cache
def encoders():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return Vocabulary.read(VOCABULARY_FILE), build_reference_encoder(ranks)


def assert_encoding_matches(texts, vocabulary, reference_encoder):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert [
        text
        for text, actual in zip(texts, ids.to_pylist())
        if actual != reference_encoder(text)
    ] == []
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text("ab 's\n\t\x1c\x85\u00a0É1.<|>"))
def test_matches_tiktoken_on_arbitrary_text(text):
    assert_encoding_matches([text], *encoders())


def test_pretokenization_matches_tiktoken_across_unicode():
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    assert_encoding_matches(
        [f"{chr(code_point)}'s" for code_point in code_points], *encoders()
    )


def test_matches_tiktoken_on_long_pretokens():
    rng = random.Random(1)
    assert_encoding_matches(
        [" " * 5_000, "a" * 5_001, "".join(rng.choices("etaoin", k=20_000))],
        *encoders(),
    )


@pytest.mark.parametrize("seed", range(10))
def test_handles_shuffled_merge_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 30)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(300)]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    )
    assert_encoding_matches(
        texts, Vocabulary(b"".join(lines)), build_reference_encoder(ranks)
    )


def test_unknown_ids_decode_to_null():
    ids = pa.array([[0, 60_000], [-1], [None], None, []], pa.list_(pa.int32()))
    assert encoders()[0].decode(ids).to_pylist() == [None, None, None, b"", b""]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, rows), "decoded"
    )
    tokenizer = Tokenizer(spark, Vocabulary.read(VOCABULARY_FILE))
    actual = tokenizer.decode(tokenizer.encode(docs)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.decoded == (row.text or "").encode()
        # Skip doc 8: tiktoken is too slow on a single 300,000-character word.
        assert row.doc_id == 8 or row.ids == encoders()[1](row.text or "")
    assert tokenizer.encode(corpora.create_documents_df(spark, [])).collect() == []


def test_query_digests_match_reference(spark):
    expected = set()
    for doc in corpora.read_sample_rows("documents"):
        ids = encoders()[1](doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        expected.add(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert set(bpe_round_trip(spark, corpora.get_sample_folder()).collect()) == expected
