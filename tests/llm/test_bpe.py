"""Tests that BPE encoding matches tiktoken on unchunked text and that decoding restores the original bytes."""

from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, frame, read_records
from tests.support import assert_rows_equal
from waymark.llm import queries
from waymark.llm.bpe import (
    SPLIT_PATTERN,
    BytePairTokenizer,
    read_ranks,
    split_at_safe_boundaries,
)

EDGE_CASE_FRAGMENTS = [
    "a",
    "the",
    "'s",
    "'",
    "re",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
    "7",
    "!",
    "é",
    "漢",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(queries.RANK_FILE)
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer.load(spark, queries.RANK_FILE)


@settings(database=None, deadline=None, max_examples=300)
@given(
    strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
    strategies.integers(1, 5),
)
def test_chunking_preserves_split_pattern_matches(text, chunk_size):
    matches = [
        match
        for chunk in split_at_safe_boundaries(text, chunk_size)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("chunk_chars", [40, 8192])
def test_chunked_encoding_matches_tiktoken(spark, tokenizer, library, chunk_chars):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(rng.sample(EDGE_CASE_FRAGMENTS, 3), k=400))
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "".join(rng.choices("etaoinshr", k=20_000)),
    ]
    encoded_df = documents(spark, texts).select(
        "doc_id", replace(tokenizer, chunk_chars=chunk_chars).encode("text")
    )
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, library.encode_ordinary(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_round_trips_very_long_whitespace_run(spark, tokenizer):
    text = " " * 1_100_000 + "x"
    assert (
        documents(spark, [text])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .first()[0]
        == text.encode()
    )


def test_decode_returns_raw_bytes_for_partial_utf8_sequence(spark, tokenizer, library):
    token_ids_df = frame(
        spark,
        [(0, None), (1, []), (2, [library.encode_single_token(b"\xf0")])],
        "n int, ids array<int>",
    )
    assert_rows_equal(
        token_ids_df.select("n", tokenizer.decode(F.col("ids"))),
        [(0, None), (1, b""), (2, b"\xf0")],
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert documents(spark, []).select(tokenizer.round_trip("text")).collect() == []


def test_query_hashes_token_ids_and_decoded_bytes(spark, library, sample_folder):
    expected = []
    for row in read_records(sample_folder, "documents"):
        token_ids = library.encode_ordinary(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, sample_folder), expected)
