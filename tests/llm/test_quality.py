"""Tests for quality signals, unsupervised estimation of rule accuracies, and filtering by posterior probability."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_sentence,
    read_records,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from waymark.llm import queries
from waymark.llm.quality import (
    LabelingRule,
    assess_quality,
    fit_label_model,
    compute_quality_signals,
)


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference(spark):
    texts = EDGE_CASE_TEXTS + [
        "".join(Random(n).choices(["a ", "a ", "b|\n", "a\n"], k=n)) for n in range(70)
    ]
    signals_df = compute_quality_signals(
        documents(spark, texts).withColumn("words", F.lit("own")), ["doc_id", "words"]
    )
    counts_df = signals_df.select(
        "doc_id",
        "words",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_rows_equal(
        counts_df,
        [
            (doc_id, "own", *reference_signals(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_sentence_end_detection_ignores_trailing_whitespace(spark):
    lines = ["It ends.", 'It "ends!"', "終わり。", "It does not", "It trails off..."]
    paddings = [*(" " * width for width in range(12)), " \t\x0b\x0c\r" * 40]
    texts = ["\n".join(line + padding for line in lines) for padding in paddings]
    assert_rows_equal(
        compute_quality_signals(documents(spark, texts)).select(
            "n_lines", "n_sentence_lines"
        ),
        [(5, 3)] * len(texts),
    )


def test_label_model_recovers_accuracies_from_votes_despite_duplicates(spark):
    rng = Random(2)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.8, "d": 0.7, "e": 0.6}
    rows = [(-1, 1, -1, 1, -1, 1)] * 5000
    for text_hash in range(10_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies.values()
        ]
        rows.append((text_hash, *(vote if rng.random() < 0.8 else 0 for vote in votes)))
    signals_df = frame(spark, rows, "text_hash long, a int, b int, c int, d int, e int")
    model = fit_label_model(
        signals_df,
        {name: LabelingRule(f"{name} < 0", f"{name} > 0") for name in accuracies},
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    for name, accuracy in accuracies.items():
        assert model.accuracies[name] == pytest.approx((accuracy, accuracy), abs=0.04)


def test_keeps_documents_failing_one_rule_and_rejects_those_failing_several(spark):
    clean_texts = [generate_sentence(Random(seed), 80) for seed in range(200)]
    # Deliberately corrupted synthetic texts.
    corrupted_texts = [
        text.replace(" ", separator).upper()[:-1]
        for text in clean_texts[:10]
        for separator in ("$$$ ", " | ")
    ]
    texts = [clean_texts[0][:-1], *clean_texts, *corrupted_texts, None, ""]
    results = collect_sorted_rows(
        assess_quality(documents(spark, texts)).select("doc_id", "kept", "objections")
    )
    assert results[0] == (0, True, "sentences")
    assert [is_kept for _, is_kept, _ in results] == [True] * 201 + [False] * 22


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_predictions_agree_with_held_out_labels(spark, sample_folder):
    is_good_by_doc_id = {
        row["doc_id"]: row["quality"] == 1
        for row in read_records(sample_folder, "labels")
    }
    rows = queries.quality_verdicts(spark, sample_folder).collect()
    assert not any(row.kept for row in rows if row.base_failed)
    agreements = [
        row.kept == is_good_by_doc_id[row.doc_id]
        for row in rows
        if row.doc_id in is_good_by_doc_id and not row.base_failed
    ]
    assert sum(agreements) >= 0.98 * len(agreements)
