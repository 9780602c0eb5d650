"""Check SimHash fingerprints and clusters against brute-force reference implementations."""

from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    brute_force_component_ids,
    generate_sentence,
    read_records,
    split_words,
)
from tests.support import assert_rows_equal
from waymark.llm import queries, simhash


def reference_fingerprint(text):
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def reference_component_ids(ids, fingerprints, max_distance=4):
    return brute_force_component_ids(
        ids,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    fingerprints_df = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", simhash.fingerprint("text")
    )
    assert_rows_equal(
        fingerprints_df,
        enumerate(
            to_signed_int64(reference_fingerprint(text)) for text in EDGE_CASE_TEXTS
        ),
    )


@pytest.mark.parametrize("max_distance", [0, 4, 5])
@pytest.mark.usefixtures("as_if_huge")
def test_clustering_finds_all_pairs_for_any_split_of_bit_flips_across_halves(
    spark, max_distance
):
    rng, fingerprints = Random(5), []
    for low, high in [(low, high) for low in range(7) for high in range(7 - low)] * 6:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(32), low) + rng.sample(range(32, 64), high)
        )
        fingerprints += [base := rng.getrandbits(64), base ^ flip_mask]
    fingerprints += [
        sum(1 << bit for bit in rng.sample(range(28, 64), 3)) for _ in range(80)
    ] + [0] * 40
    rows = list(enumerate(map(to_signed_int64, fingerprints)))
    clusters_df = simhash.cluster_fingerprints(
        frame(spark, rows, "doc_id long, fingerprint long"), max_distance
    )
    assert_rows_equal(
        clusters_df.drop("fingerprint"),
        enumerate(
            reference_component_ids(range(len(rows)), fingerprints, max_distance)
        ),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (
        generate_sentence(Random(seed), 3000) for seed in range(3)
    )
    expected = [
        (2, text_a),
        (5, text_b),
        (None, text_c),
        (7, None),
        (2, "the same id with another text"),
    ]
    duplicates = [
        (3, text_a.upper()),
        (4, f"{text_a} more"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (8, " "),
    ]
    df = frame(spark, duplicates + expected, "doc_id long, text string")
    df = df.withColumns(dict.fromkeys(["key", "row", "fingerprint"], F.lit("own")))
    assert_rows_equal(
        simhash.drop_near_duplicates(df),
        [(*row, "own", "own", "own") for row in expected],
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_query_matches_brute_force(spark, sample_folder):
    ids, fingerprints = zip(
        *(
            (row["doc_id"], reference_fingerprint(row["text"]))
            for row in read_records(sample_folder, "documents")
        )
    )
    expected = zip(
        ids,
        (f"{fingerprint:016x}" for fingerprint in fingerprints),
        reference_component_ids(ids, fingerprints),
    )
    assert_rows_equal(queries.simhash_classes(spark, sample_folder), expected)
