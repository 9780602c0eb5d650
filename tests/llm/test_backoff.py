"""Tests for stupid-backoff scoring against a Counter-based reference implementation."""

import math
from collections import Counter
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, frame
from tests.support import assert_rows_equal
from waymark.llm import backoff, queries, queries_sql

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(Random(seed).choices("abcdefgh", k=seed)) for seed in range(30)),
]


def extract_ngrams(text, order):
    words = (text or "").encode().lower().split()
    return [
        [tuple(words[end - n : end]) for n in range(min(order, end), -1, -1)]
        for end in range(1, len(words) + 1)
    ]


def reference_ngram_counts(texts, order):
    return Counter(
        ngram
        for text in texts
        for backoff_chain in extract_ngrams(text, order)
        for ngram in backoff_chain
    )


def reference_score(text, counts, order):
    backoff_chains = extract_ngrams(text, order)
    log_score = 0.0
    n_oov = 0
    n_full_matches = 0
    for backoff_chain in backoff_chains:
        n_backoffs, ngram = next(
            (i, ngram)
            for i, ngram in enumerate(backoff_chain)
            if counts[ngram] or not ngram
        )
        log_score += math.log10(
            0.4**n_backoffs
            * (counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(counts[()], 1))
        )
        n_oov = n_oov + (not ngram)
        n_full_matches = n_full_matches + (n_backoffs == 0)
    return (
        len(backoff_chains),
        n_oov,
        n_full_matches,
        log_score,
        10 ** (-log_score / len(backoff_chains)) if backoff_chains else None,
    )


def test_leave_one_out_scores_match_reference_with_null_and_duplicate_ids(spark):
    ids = [None, 7, 7, *range(3, len(TEXTS))]
    df = frame(spark, zip(ids, TEXTS), "doc_id long, text string").withColumn(
        "block", F.lit("own")
    )
    corpus_counts = reference_ngram_counts(TEXTS, 3)
    expected = [
        (
            doc_id,
            *reference_score(
                text, corpus_counts - reference_ngram_counts([text], 3), 3
            ),
        )
        for doc_id, text in zip(ids, TEXTS)
    ]
    assert_rows_equal(backoff.score_leave_one_out(df, block_bytes=200), expected)


@pytest.mark.parametrize(("order", "corpus"), [(4, TEXTS[::2]), (1, [])])
def test_scores_documents_against_separate_corpus(spark, order, corpus):
    scores_df = backoff.score_documents(
        documents(spark, TEXTS), backoff.count_ngrams(documents(spark, corpus), order)
    )
    counts = reference_ngram_counts(corpus, order)
    assert_rows_equal(
        scores_df,
        [
            (doc_id, *reference_score(text, counts, order))
            for doc_id, text in enumerate(TEXTS)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert backoff.score_leave_one_out(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        assert_rows_equal(
            queries.backoff_scores(spark, sample_folder),
            connection.sql(queries_sql.BACKOFF_SCORES).fetchall(),
        )
