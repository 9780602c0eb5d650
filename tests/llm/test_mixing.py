"""Tests that source weights meet the mixture target and that sampled mixtures meet their token budgets."""

import math
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.support import frame
from tests.support import assert_rows_equal, collect_sorted_rows
from waymark.llm.mixing import MixtureTarget, mix_sources, compute_source_budgets

SOURCE_SIZES = [("hot", 900_000), ("middle", 90_000), ("small", 5_000), ("twin", 5_000)]
SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 16 + ["middle"] * 3 + [None]
ROWS = [(doc_id, "word " * (doc_id % 7), SOURCES[doc_id % 20]) for doc_id in range(600)]
EDGE_CASE_ROWS = [(None, None, "hot"), (1, "word ", "hot"), (9000, "", "blank")]


def collect_budgets(spark, target, source_sizes=SOURCE_SIZES):
    return compute_source_budgets(
        frame(spark, source_sizes, "source string, source_tokens long"), target
    ).collect()


def test_weights_are_temperature_scaled_to_target_entropy(spark):
    budgets = collect_budgets(spark, MixtureTarget(entropy_bits=1.5, max_epochs=1000))
    assert -sum(row.weight * math.log2(row.weight) for row in budgets) == pytest.approx(
        1.5
    )
    raw_weights = [row.source_tokens**row.exponent for row in budgets]
    assert [row.weight for row in budgets] == pytest.approx(
        [raw_weight / sum(raw_weights) for raw_weight in raw_weights]
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    budgets = collect_budgets(spark, MixtureTarget(evenness=1, max_epochs=3))
    assert max(row.budget / row.source_tokens for row in budgets) == 3
    assert sum(row.budget for row in budgets) == pytest.approx(1_000_000, abs=2)


@pytest.mark.usefixtures("as_if_huge")
def test_mixture_fills_budgets_in_contiguous_blocks_regardless_of_partitioning(spark):
    df = frame(spark, ROWS + EDGE_CASE_ROWS, SCHEMA)
    target = MixtureTarget(max_epochs=3.5)
    mixture = mix_sources(df, target, block_tokens=20).orderBy("position").collect()
    assert_rows_equal(mix_sources(df.repartition(3), target, block_tokens=20), mixture)

    source_sizes = Counter()
    for _, text, source in ROWS + EDGE_CASE_ROWS:
        source_sizes[source] += len((text or "").split())
    for allocation in collect_budgets(spark, target, list(source_sizes.items())):
        sampled_rows = [row for row in mixture if row.source == allocation.source]
        assert 0 <= allocation.budget - sum(row.n_tokens for row in sampled_rows) < 6
        sample_counts = Counter(row.doc_id for row in sampled_rows)
        epochs = allocation.budget / allocation.source_tokens
        assert {
            sample_counts[row[0]] for row in ROWS[2:] if row[2] == allocation.source
        } <= {math.floor(epochs), math.ceil(epochs)}
    assert "blank" not in {row.source for row in mixture}

    blocks = [
        block
        for block, _ in groupby(
            mixture, lambda row: (row.source, row.epoch, row.block_no)
        )
    ]
    first_epoch, second_epoch = (
        [block[2] for block in blocks if block[:2] == (None, epoch)] for epoch in (0, 1)
    )
    assert (
        len(blocks) == len(set(blocks))
        and first_epoch != second_epoch
        and sorted(first_epoch) == sorted(second_epoch)
    )


def test_zero_evenness_samples_each_row_once_and_preserves_input_columns(spark):
    df = frame(spark, ROWS + EDGE_CASE_ROWS[:2], SCHEMA).withColumns(
        dict.fromkeys(["row", "weight", "rank"], F.lit("own"))
    )
    mixture_df = mix_sources(
        df.withColumn("EPOCH", F.lit("replaced")), MixtureTarget(evenness=0)
    )
    assert_rows_equal(
        mixture_df.select(*df.columns, "epoch"),
        [(*row, 0) for row in collect_sorted_rows(df)],
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(frame(spark, [], SCHEMA)).collect() == []
