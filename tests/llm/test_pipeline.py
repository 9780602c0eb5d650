"""End-to-end tests that each pipeline stage's output propagates to the next stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, frame, read_records
from waymark.llm import queries
from waymark.runtime import materialize, override_conf


@pytest.fixture(autouse=True)
def keyed(spark):
    with override_conf(spark, {queries.SURROGATE_KEY_SETTING: "made up for the test"}):
        yield


def test_all_stages_apply_with_edge_case_rows_and_conflicting_column_names(
    spark, sample_folder
):
    edge_case_rows = [
        (None if i == 4 else -i, text, None, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    docs = docs.union(frame(spark, edge_case_rows * 2, queries.SCHEMAS["documents"]))
    docs = docs.withColumns(
        dict.fromkeys(
            ["score", "row", "key", "n_replaced", "epoch", "coded"], F.lit("own")
        )
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_folder))
        stage_outputs.append(docs.collect())
    non_toxic, deduplicated, pseudonymized, mixed, tokenised = stage_outputs

    non_toxic_ids = {row.doc_id for row in non_toxic}
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in non_toxic_ids)
        for row in read_records(sample_folder, "labels")
    )
    assert (
        confusion_matrix[1, False] > 2 * confusion_matrix[1, True]
        and confusion_matrix[0, False] < 0.02 * confusion_matrix[0, True]
    )
    assert len({row.text for row in deduplicated}) == len(deduplicated) < len(
        non_toxic
    ) and set(deduplicated) <= set(non_toxic)
    changed_rows = set(pseudonymized) - set(deduplicated)
    assert (
        len(pseudonymized) == len(deduplicated)
        and changed_rows
        and all(row.n_chars == len(row.text) for row in changed_rows)
    )
    assert set(mixed) < set(pseudonymized) and len(set(mixed)) < len(mixed)
    assert Counter(row.doc_id for row in tokenised) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in tokenised
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for table_name in ("documents", "labels"):
        frame(spark, [], queries.SCHEMAS[table_name]).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
